"""How employers hire: vacancy spells, employer retention, and advert states at application time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import epoch_seconds, epoch_text_to_date, in_calendar
from starmart.functions.text import collapse_spaces_lower, normalize_token
from starmart.functions.keys import NO_DATA, natural_key
from starmart.operators.asof import join_last_state
from starmart.operators.calendar import calendar, role_copy
from starmart.plans import model
from starmart.plans.feed import SNAPSHOT_ORDER, snapshots
from starmart.sources.tables import read_source


# Far beyond any calendar, and small enough that sums of days fit a long integer.
MOST_DAYS = 1 << 62


def _published(postings: DataFrame) -> DataFrame:
    """Postings with a publication day in the calendar, as ``day``."""
    day = epoch_text_to_date("adverts.publicationDateTime")
    return postings.withColumn("day", day).where(in_calendar(F.col("day")))


def vacancy_spells(postings: DataFrame) -> DataFrame:
    """Stretches of days on which a firm advertised the same job without a free day.

    Days are counted as long integers, and no advert counts for more than ``MOST_DAYS``. Copies and
    adverts with equal periods are merged before periods are put in order.
    """
    rows = _published(postings).where(F.col("adverts.id").isNotNull() & (F.col("adverts.activeDays") >= 1))
    vacancy = ["firmidcrc32", "normalized_title"]
    start = F.unix_date("day").cast("bigint")
    open_ = rows.select(
        natural_key("company", "city", "sector").cast("string").alias("firmidcrc32"),
        collapse_spaces_lower(F.coalesce("title", F.lit(NO_DATA))).alias("normalized_title"),
        start.alias("start"), (start + F.least(F.col("adverts.activeDays"), F.lit(MOST_DAYS)) - 1).alias("end"), F.col("adverts.id").alias("id"),
    ).distinct()
    periods = open_.select(*vacancy, "start", "end").distinct()
    in_order = Window.partitionBy(*vacancy).orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (before.isNull() | (F.col("start") > before + 1)).cast("int")
    spells = periods.withColumn("_new", begins).withColumn("_spell", F.sum("_new").over(in_order))
    found = open_.join(spells, [*vacancy, "start", "end"]).groupBy(*vacancy, "_spell").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count_distinct("id").alias("adverts"))
    return found.select(*vacancy, F.date_from_unix_date(F.col("start").cast("int")).cast("string").alias("start_day"),
                        (F.col("end") - F.col("start") + 1).alias("days_open"), "adverts")


def retention_cohorts(postings: DataFrame) -> DataFrame:
    """Of the employers that first advertised in a month, how many did so in each later month."""
    month = (F.year("day") * 12 + F.month("day") - 1).alias("month")
    seen = _published(postings).where(F.col("company").isNotNull()).select(
        collapse_spaces_lower("company").alias("employer"), month).distinct()
    started = seen.groupBy("employer").agg(F.min("month").alias("cohort"))
    active = seen.join(started, "employer").groupBy(
        "cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    last = seen.agg(F.max("month")).first()[0] or 0
    months = started.groupBy("cohort").agg(F.count(F.lit(1)).alias("employers")).select(
        "cohort", "employers", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))).alias("months_since"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return months.join(active, ["cohort", "months_since"], "left").select(
        name.alias("cohort_month"), "months_since", "employers", F.coalesce("active", F.lit(0)).alias("active"))


def status_at_application(postings: DataFrame, feed: DataFrame) -> DataFrame:
    """Every application with the last snapshot of its advert captured by then."""
    text = F.col("a.applicationDate")
    applied = postings.select(F.col("id").alias("posting_id"), F.col("adverts.id").alias("advert_id"),
                              F.explode("applicants").alias("a")).where(F.col("a").isNotNull()).select(
        "posting_id", "advert_id", F.col("a.firstName").alias("first_name"), F.col("a.lastName").alias("last_name"),
        F.when(epoch_text_to_date(text).isNotNull(), F.timestamp_seconds(epoch_seconds(text))).alias("applied_at"))
    # Only these fields are moved when copies are dropped.
    told = feed.select("captured_at", "delivery_id", F.struct("adverts.id", "adverts.status").alias("adverts"))
    states = snapshots(told).select("advert_id", "captured_at", "delivery_id", F.col("adverts.status").alias("status"))
    return join_last_state(applied, states, "advert_id", "applied_at", SNAPSHOT_ORDER, ["delivery_id", "status"])


CLOSED = ("inactive", "closed")


def advert_survival(feed: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long a sector's adverts stay open after publication.

    An advert never seen to close counts as at risk up to its last snapshot. Redelivered snapshots change
    nothing, as only an advert's first and last ones matter.
    """
    day = F.unix_date(epoch_text_to_date("adverts.publicationDateTime"))
    seen = F.floor(F.unix_seconds("captured_at") / 86_400)
    order = F.struct(*SNAPSHOT_ORDER)
    published = in_calendar(epoch_text_to_date("adverts.publicationDateTime"))
    adverts = feed.where(F.col("captured_at").isNotNull() & F.col("adverts.id").isNotNull()).groupBy("adverts.id").agg(
        F.max_by(F.struct(day.alias("day"), F.coalesce("sector", F.lit(NO_DATA)).alias("sector")),
                 F.when(published, order)).alias("advert"),
        F.min(F.when(normalize_token("adverts.status").isin(*CLOSED), seen)).alias("closed"), F.max(seen).alias("last"))
    lasted = F.greatest(F.coalesce("closed", "last") - F.col("advert.day"), F.lit(0)).cast("int")
    counts = adverts.where(F.col("advert").isNotNull()).groupBy("advert.sector", lasted.alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("closed").alias("closed"))
    # One row per sector and length, however many adverts there are.
    longer = Window.partitionBy("sector").orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("ended").over(longer)).where("closed > 0")
    shorter = Window.partitionBy("sector").orderBy("days")
    return at_risk.select("sector", "days", "at_risk", "closed",
                          F.product(1 - F.col("closed") / F.col("at_risk")).over(shorter).alias("share_open"))


COMPARED = ["dateadvertid", "publicationdatetime", "activedays", "applyurl", "status", "benefits", "title"]


def reload_diff(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Advert ids whose rows differ between the stored dimension and a fresh one, and in which columns."""
    both = stored.select("id", *COMPARED, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        fresh.select("id", *COMPARED, F.lit(0).alias("old"), F.lit(1).alias("new")))
    rows = both.groupBy("id", *COMPARED).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    def values(column: str, side: str):
        # Wrapped, so that a null counts as a value.
        return F.array_sort(F.collect_set(F.when(F.col(side) > 0, F.struct(column))))

    changed = F.array(*[F.when(values(c, "old") != values(c, "new"), F.lit(c)) for c in COMPARED])
    ids = rows.groupBy("id").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
        F.max(((F.col("old") > 0) != (F.col("new") > 0))).alias("_differs"), F.array_compact(changed).alias("_columns"))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return ids.where("_differs").select("id", change.alias("change"), "old_rows", "new_rows",
                                        F.when(change == "changed", F.col("_columns")).alias("changed_columns"))


# ---------------------------------------------------------------- jobs (spark, source_dir)

def vacancy_spells_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each vacancy was really open, adverts for the same job merged."""
    return vacancy_spells(read_source(spark, source_dir, "postings"))


def employer_retention_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employers that keep advertising in the months after their first advert."""
    return retention_cohorts(read_source(spark, source_dir, "postings"))


def status_at_application_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of each application's advert at the moment of applying."""
    return status_at_application(read_source(spark, source_dir, "postings"),
                                 read_source(spark, source_dir, "posting_feed"))


def advert_survival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each sector's adverts that is still open some days after publication."""
    return advert_survival(read_source(spark, source_dir, "posting_feed"))


def advert_reload_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a reload from the postings would change in the stored advert dimension."""
    postings = read_source(spark, source_dir, "postings")
    fresh = model.shape_adverts(model.advert_versions(postings), role_copy(calendar(spark), "dateadvertid"))
    return reload_diff(read_source(spark, source_dir, "loaded_adverts"), fresh)
