"""Incremental loads from the change feed into stored dimensions and facts.

Stored rows and keys never change except where a load says so; new rows
get keys above the stored maximum from :func:`assign_surrogate_keys`, so
the new-key pass is distributed too. Progress is kept as written tables
(applied deliveries, appended identities), so a restart after a stop
applies every delivery once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart import workspace
from starmart.functions.dates import CALENDAR_START, epoch_text_to_date, in_calendar
from starmart.functions.keys import NO_DATA, natural_key
from starmart.functions.text import join_list
from starmart.operators.history import latest_per_key
from starmart.operators.lookup import join_dimension
from starmart.operators.surrogate import assign_surrogate_keys
from starmart.plans import model
from starmart.plans.feed import SNAPSHOT_ORDER, snapshots
from starmart.schemas import POSTING_COLUMNS
from starmart.sources.tables import overwrite_parquet, read_source
from starmart.sources.versions import Versions

COMPANY_COLUMNS = ["companyid", "firmidcrc32", "city", "company", "sector"]
ADVERT_COLUMNS = ["advertid", "dateadvertid", "publicationdatetime", "id", "activedays", "applyurl",
                  "status", "benefits", "title"]
IDENTITY = ["advert_id", "first_name", "last_name", "application_text", "age"]


def _next_keys(new_rows: DataFrame, stored: DataFrame, key: str, buckets: int | None = None
               ) -> DataFrame:
    """Keys for ``new_rows`` above every stored key, dense from max + 1."""
    top = stored.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    keyed = assign_surrogate_keys(new_rows, "_k", buckets, int_keys=False)
    return keyed.select((F.col("_k") + top).alias(key), *new_rows.columns)


def new_companies(stored: DataFrame, postings: DataFrame, buckets: int | None = None) -> DataFrame:
    """Exact (company, city, sector) spellings of the postings that aren't stored, with new keys."""
    spelling = ["company", "city", "sector"]
    new = model.company_rows(postings).join(stored.select(*spelling), spelling, "left_anti")
    return _next_keys(new, stored, "companyid", buckets).select(*COMPANY_COLUMNS)


def merge_companies(stored: DataFrame, postings: DataFrame, buckets: int | None = None) -> DataFrame:
    """Stored company rows unchanged plus the new spellings of the postings.

    ``is_new`` marks rows that a merge has added, this one or one before.
    """
    added = F.col("is_new") if "is_new" in stored.columns else F.lit(False)
    return stored.select(*COMPANY_COLUMNS, added.alias("is_new")).unionByName(
        new_companies(stored, postings, buckets).withColumn("is_new", F.lit(True)))


_SNAPSHOT_VALUES = ["dateadvertid", "publicationdatetime", "activedays", "applyurl", "status", "benefits", "title",
                    *SNAPSHOT_ORDER]


def latest_advert_snapshots(feed: DataFrame) -> DataFrame:
    """Last snapshot per advert id among those whose publication day is in the calendar,
    shaped as advert dimension values."""
    s = snapshots(feed)
    day = epoch_text_to_date(F.col("adverts.publicationDateTime"))
    s = s.where(in_calendar(day)).select(
        "advert_id", "captured_at", "delivery_id",
        (F.datediff(day, F.lit(CALENDAR_START)) + 1).cast("int").alias("dateadvertid"),
        F.coalesce(F.col("adverts.publicationDateTime"), F.lit(NO_DATA)).alias("publicationdatetime"),
        F.col("adverts.activeDays").cast("string").alias("activedays"),
        F.coalesce(F.col("adverts.applyUrl"), F.lit(NO_DATA)).alias("applyurl"),
        F.coalesce(F.col("adverts.status"), F.lit(NO_DATA)).alias("status"),
        F.coalesce(join_list("benefits"), F.lit(NO_DATA)).alias("benefits"),
        F.coalesce(F.col("title"), F.lit(NO_DATA)).alias("title"))
    return latest_per_key(s, "advert_id", SNAPSHOT_ORDER, _SNAPSHOT_VALUES, "id")


def upsert_adverts(stored: DataFrame, feed: DataFrame, buckets: int | None = None) -> DataFrame:
    """Stored adverts updated from the latest feed snapshot per id; new ids inserted."""
    return apply_snapshots(as_stored(stored), latest_advert_snapshots(feed), stored, buckets).drop(*SNAPSHOT_ORDER)


def as_stored(loaded: DataFrame) -> DataFrame:
    """A loaded advert dimension with what later runs keep beside it: the snapshot behind a row, and its ``change``."""
    return loaded.select(*ADVERT_COLUMNS, F.lit(None).cast("timestamp").alias("captured_at"),
                         F.lit(None).cast("bigint").alias("delivery_id"), F.lit("unchanged").alias("change"))


def apply_snapshots(stored: DataFrame, latest: DataFrame, keyed: DataFrame, buckets: int | None = None) -> DataFrame:
    """Stored adverts with the values of their ``latest`` snapshot, unless they have a later one already.

    Ids that aren't stored are inserted, with keys above all in ``keyed``. ``change`` tells what has become of a
    row since the table was loaded, over all runs.
    """
    values = [c for c in ADVERT_COLUMNS if c not in ("advertid", "id")] + SNAPSHOT_ORDER
    new = latest.select("id", F.struct(*values).alias("_new"))
    later = F.col("_new").isNotNull() & (F.col("delivery_id").isNull() | (
        F.struct(*(F.col("_new")[c] for c in SNAPSHOT_ORDER)) > F.struct(*SNAPSHOT_ORDER)))
    change = F.when(later & (F.col("change") == "unchanged"), "updated").otherwise(F.col("change"))
    kept = stored.join(new, "id", "left").select("advertid", "id", *(
        F.when(later, F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in values), change.alias("change"))
    inserted = _next_keys(latest.join(stored.select("id"), "id", "left_anti"), keyed, "advertid", buckets)
    return kept.unionByName(inserted.withColumn("change", F.lit("inserted"))).select(*ADVERT_COLUMNS, *SNAPSHOT_ORDER, "change")


def application_identities(feed: DataFrame) -> DataFrame:
    """Applications of the feed with their identity and first arrival (time, delivery)."""
    e = feed.select("ingested_at", "delivery_id", F.col("adverts.id").alias("advert_id"),
                    F.explode("applicants").alias("a")).where(F.col("a").isNotNull())
    e = e.select("ingested_at", "delivery_id", "advert_id",
                 F.col("a.firstName").alias("first_name"), F.col("a.lastName").alias("last_name"),
                 F.col("a.applicationDate").alias("application_text"), F.col("a.age").alias("age"))
    g = e.groupBy(*IDENTITY).agg(F.min(F.struct("ingested_at", "delivery_id")).alias("_first"))
    return g.select(*IDENTITY, F.col("_first.ingested_at").alias("first_ingested_at"),
                    F.col("_first.delivery_id").alias("first_delivery_id"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new_applications(spark: SparkSession, feed_run: DataFrame, sink: str) -> DataFrame:
    """Append applications of a run of deliveries that the sink does not hold yet.

    Deliveries already recorded as applied are skipped; identities already in
    the sink (null-safe on every identity column) are not appended again, so a
    run repeated after a failure between the two writes adds nothing twice.
    Returns the rows appended by this run.
    """
    applied = _read_or_none(spark, f"{sink}/_applied")
    pending = feed_run
    if applied is not None:
        pending = pending.join(applied, "delivery_id", "left_anti")
    new = application_identities(pending)
    existing = _read_or_none(spark, f"{sink}/rows")
    if existing is not None:
        cond = [new[c].eqNullSafe(existing[c]) for c in IDENTITY]
        new = new.join(existing.select(*IDENTITY), cond, "left_anti")
    staged = f"{sink}/_staging/{uuid.uuid4().hex}"
    overwrite_parquet(new, staged)
    added = spark.read.parquet(staged)
    if not added.isEmpty():
        added.write.mode("append").parquet(f"{sink}/rows")
    pending.select("delivery_id").distinct().write.mode("append").parquet(f"{sink}/_applied")
    return added


def state_area(spark: SparkSession, source_dir: str, name: str) -> str:
    """The folder where a job keeps its results and progress for a source."""
    return workspace.area(spark, "state", workspace.source_tag(source_dir), name)


# ---------------------------------------------------------------- jobs (spark, source_dir)

def incremental_company_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the postings' companies into the stored company dimension and publish it.

    The first run starts from the loaded dimension, later ones from what the last run published.
    """
    return publish_company_merge(read_source(spark, source_dir, "loaded_companies"),
                                 read_source(spark, source_dir, "postings"), state_area(spark, source_dir, "dt_company"))


def publish_company_merge(loaded: DataFrame, postings: DataFrame, root: str) -> DataFrame:
    """Merge companies into the dimension last published under ``root``, or into ``loaded`` if there is none."""
    spark = postings.sparkSession
    versions = Versions(spark, root)
    state = versions.latest()
    stored = spark.read.parquet(state["dt_company"]) if state else loaded
    target = versions.new_folder()
    overwrite_parquet(merge_companies(stored, postings), target)
    versions.publish({"dt_company": target})
    return spark.read.parquet(target)


def incremental_advert_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the feed's latest advert snapshots into the stored advert dimension.

    The first run starts from the loaded dimension, later ones from what the last run published.
    """
    return publish_advert_upsert(read_source(spark, source_dir, "loaded_adverts"),
                                 read_source(spark, source_dir, "posting_feed"), state_area(spark, source_dir, "dt_advert"))


def publish_advert_upsert(loaded: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """Apply the deliveries of ``feed`` that weren't applied to the advert dimension under ``root`` before.

    The table and the applied deliveries are published together, so a run that stops counts as not begun.
    """
    spark = feed.sparkSession
    versions = Versions(spark, root)
    state = versions.latest()
    target = versions.new_folder()
    stored, before = as_stored(loaded), []
    if state:
        stored, before = spark.read.parquet(state["dt_advert"]), state["applied"]
        feed = feed.join(spark.read.parquet(*before), "delivery_id", "left_anti")
    overwrite_parquet(apply_snapshots(stored, latest_advert_snapshots(feed), stored), f"{target}/rows")
    overwrite_parquet(feed.select("delivery_id").distinct(), f"{target}/applied")
    versions.publish({"dt_advert": f"{target}/rows", "applied": [*before, f"{target}/applied"]})
    return spark.read.parquet(f"{target}/rows").select(*ADVERT_COLUMNS, "change")


def incremental_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the feed's applications once each to the source's sink, whichever runs came before."""
    sink = state_area(spark, source_dir, "applications")
    append_new_applications(spark, read_source(spark, source_dir, "posting_feed"), sink)
    return spark.read.parquet(f"{sink}/rows")


def feed_applications(feed: DataFrame) -> DataFrame:
    """One row per application identity, with the values of the delivery that first carried it."""
    e = feed.select("ingested_at", "delivery_id", F.col("adverts.id").alias("advert_id"), "id",
                    natural_key("company", "city", "sector").cast("string").alias("firmidcrc32"),
                    F.explode("applicants").alias("a")).where(F.col("a").isNotNull())
    first = F.min(F.struct("ingested_at", "delivery_id", "firmidcrc32", F.col("id").alias("posting_id"),
                           join_list("a.skills").alias("skills"))).alias("_first")
    g = e.groupBy("advert_id", F.col("a.firstName").alias("first_name"), F.col("a.lastName").alias("last_name"),
                  F.col("a.applicationDate").alias("application_text"), F.col("a.age").alias("age")).agg(first)
    return g.select(*IDENTITY, "_first.firmidcrc32", "_first.posting_id", "_first.skills")


def key_applications(applications: DataFrame, companies: DataFrame, adverts: DataFrame) -> DataFrame:
    """Fact rows (without their own key) of applications whose company and advert are stored."""
    firms = companies.select("companyid", F.col("firmidcrc32").alias("_crc"))
    ids = adverts.select("advertid", F.col("id").alias("_id"))
    rows = join_dimension(applications, firms, "firmidcrc32", "_crc", "inner", firms.count())
    rows = join_dimension(rows, ids, "advert_id", "_id", "inner", ids.count())
    day = epoch_text_to_date("application_text")

    def filled(column: str):
        return F.coalesce(column, F.lit(NO_DATA))

    return rows.select(
        "companyid", "advertid",
        F.when(in_calendar(day), F.datediff(day, F.lit(CALENDAR_START)) + 1).otherwise(0).cast("int").alias("dateid"),
        filled("application_text").alias("applicationdate"), F.coalesce("age", F.lit(0)).alias("age"),
        filled("posting_id").alias("postingid"), filled("first_name").alias("firstname"),
        filled("last_name").alias("lastname"), filled("skills").alias("skills"))


# Parts of the tables that a run changes or compares with; only those of the adverts at hand are read and written.
ADVERT_BUCKETS = 64


def _read_all(spark: SparkSession, folders: list[str], like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(*folders) if folders else like.limit(0)


def _bucket(advert_id: str) -> Column:
    return F.pmod(F.xxhash64(advert_id), F.lit(ADVERT_BUCKETS)).cast("int").alias("bucket")


def _buckets_of(rows: DataFrame, advert_id: str) -> list[str]:
    """Buckets of the rows' adverts, ``ADVERT_BUCKETS`` at most."""
    return [str(r.bucket) for r in rows.select(_bucket(advert_id)).distinct().collect()]


def apply_feed(spark: SparkSession, feed: DataFrame, companies: DataFrame, adverts: DataFrame, root: str) -> DataFrame:
    """Apply the deliveries of ``feed`` that the warehouse under ``root`` hasn't seen.

    ``companies`` and ``adverts`` are the dimensions to start from; later runs go on from
    the stored ones. New companies are added in a folder of their own. Adverts and the applications seen so
    far lie in buckets by advert id, and a run touches only those of its own adverts. An application whose
    advert isn't loaded waits and is tried again by the next run. Dimensions, fact, waiting applications and
    applied deliveries are published together at the end, so a run that stops anywhere before counts as not
    begun. Returns each table's rows and the rows this run added.
    """
    versions = Versions(spark, root)
    state = versions.latest()
    out = versions.new_folder()

    def stored(name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        overwrite_parquet(df, f"{out}/{name}", partition_by)
        # Without rows there is no file to tell the schema.
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    if state is None:
        stored("first_companies", companies.select(*COMPANY_COLUMNS))
        first = as_stored(adverts).withColumn("bucket", _bucket("id"))
        buckets = _buckets_of(stored("first_adverts", first, ["bucket"]), "id")
        state = {"dt_company": [f"{out}/first_companies"], "fact": [], "applied": [], "waiting": [], "seen": {},
                 "dt_advert": {b: f"{out}/first_adverts/bucket={b}" for b in buckets}}
    companies = spark.read.parquet(*state["dt_company"])
    like_advert = as_stored(adverts)
    adverts = _read_all(spark, list(state["dt_advert"].values()), like_advert)
    deliveries = feed.select("delivery_id").distinct()
    applied = _read_all(spark, state["applied"], deliveries)
    pending = feed.join(applied, "delivery_id", "left_anti")
    stored("applied", deliveries.join(applied, "delivery_id", "left_anti"))

    added_companies = stored("dt_company", new_companies(companies, pending.select(*POSTING_COLUMNS)))
    latest = stored("latest", latest_advert_snapshots(pending))
    touched = _buckets_of(latest, "id")
    old = _read_all(spark, [state["dt_advert"][b] for b in touched if b in state["dt_advert"]], like_advert)
    stored("dt_advert", apply_snapshots(old, latest, adverts).withColumn("bucket", _bucket("id")), ["bucket"])
    advert_folders = state["dt_advert"] | {b: f"{out}/dt_advert/bucket={b}" for b in touched}
    upserted = _read_all(spark, list(advert_folders.values()), like_advert)

    found = stored("found", feed_applications(pending))
    at_hand = _buckets_of(found, "advert_id")
    seen = _read_all(spark, [f for b in at_hand for f in state["seen"].get(b, [])], found.select(*IDENTITY)).alias("seen")
    unseen = stored("new_applications", found.alias("found").join(
        seen, [F.col(f"found.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in IDENTITY], "left_anti")
        .withColumn("bucket", _bucket("advert_id")), ["bucket"])
    seen_folders = dict(state["seen"])
    for bucket in _buckets_of(unseen, "advert_id"):
        seen_folders[bucket] = [*seen_folders.get(bucket, []), f"{out}/new_applications/bucket={bucket}"]
    candidates = unseen.drop("bucket").unionByName(_read_all(spark, state["waiting"], found))
    known = upserted.select(F.col("id").alias("advert_id")).distinct()
    stored("waiting", candidates.where(F.col("advert_id").isNotNull()).join(known, "advert_id", "left_anti"))
    all_companies = companies.unionByName(added_companies)
    rows = stored("unkeyed", key_applications(candidates, all_companies, upserted))
    top = spark.read.parquet(*state["fact"]) if state["fact"] else spark.createDataFrame([], "applicantid bigint")
    added = stored("ft_applicants", _next_keys(rows, top, "applicantid"))

    fact = [*state["fact"], f"{out}/ft_applicants"]
    versions.publish({
        "dt_company": [*state["dt_company"], f"{out}/dt_company"], "dt_advert": advert_folders, "fact": fact,
        "waiting": [f"{out}/waiting"], "applied": [*state["applied"], f"{out}/applied"], "seen": seen_folders})
    summary = [
        ("dt_company", all_companies.count(), added_companies.count()),
        ("dt_advert", upserted.count(), upserted.count() - adverts.count()),
        ("ft_applicants", spark.read.parquet(*fact).count(), added.count()),
    ]
    return spark.createDataFrame(summary, "table_name string, rows bigint, new_rows bigint")


def warehouse_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply new feed deliveries to the source's stored dimensions and fact: merge companies,
    upsert adverts, append new applications with keys. One row per table: rows and new_rows."""
    return apply_feed(spark, read_source(spark, source_dir, "posting_feed"),
                      read_source(spark, source_dir, "loaded_companies"),
                      read_source(spark, source_dir, "loaded_adverts"), state_area(spark, source_dir, "warehouse"))
