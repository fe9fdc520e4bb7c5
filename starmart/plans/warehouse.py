"""Warehouse loads: full refresh, trial (sample) refresh, and the written tables.

A load writes the four dimensions first, reads the key maps back from the
written dimensions and builds the fact from them, so fact keys always point
at stored rows. Every load of a managed warehouse writes new folders and then
publishes them together. Readers therefore always see one whole load, two
applications may load at the same time, and a failed load changes nothing.
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import workspace
from starmart.functions.dates import CALENDAR_END, CALENDAR_START
from starmart.operators.calendar import calendar, role_copy
from starmart.operators.surrogate import KeyedRows, assign_surrogate_keys, key_rows
from starmart.plans import model
from starmart.schemas import DEV_NAMES, LOAD_ORDER
from starmart.sources.json_lines import is_blank, parse_records, read_json_postings
from starmart.sources.tables import (
    INT_MAX,
    INT_MIN,
    check_fits,
    conform,
    fit_checks,
    overwrite_parquet,
    raise_unfit,
    read_source,
)
from starmart.sources.versions import Versions

log = logging.getLogger(__name__)


class Warehouse:
    """The five written tables: all under one root folder, or each in the folder given for it."""

    def __init__(self, spark: SparkSession, root: str, names: dict[str, str] | None = None,
                 folders: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names = names or {t: t for t in LOAD_ORDER}
        self.folders = folders or {}

    def path(self, table: str) -> str:
        return f"{self.folders.get(table, self.root)}/{self.names.get(table, table)}"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def counts(self) -> dict[str, int]:
        return {t: self.table(t).count() for t in LOAD_ORDER}

    def write(self, table: str, df: DataFrame, checked_rows: int | None = None, widths: bool = False) -> int:
        """Check, conform and write one table, replacing its content; return its row count.

        ``checked_rows`` says the values were already checked in a counting
        pass that found that many rows; otherwise a check pass runs first.
        ``widths`` enforces the declared text widths as well.
        """
        if checked_rows is None:
            check_fits(df, table, widths)
        overwrite_parquet(conform(df, table, widths), self.path(table))
        rows = checked_rows if checked_rows is not None else self.table(table).count()
        log.info("loaded %s: %d rows", self.names.get(table, table), rows)
        return rows

    def write_keyed(self, table: str, unkeyed: DataFrame, key: str) -> int:
        """Key, check and write a dimension or fact.

        The rows are written once without keys, so that the passes which count and
        place them read stored rows instead of building them again.
        """
        path = self.staging(table)
        overwrite_parquet(unkeyed, path)
        keyed = key_rows(self.spark.read.parquet(path), key, checks=fit_checks(table, unkeyed.columns))
        raise_unfit(table, keyed.checks)
        return self.write(table, keyed.rows, checked_rows=keyed.count)

    def staging(self, name: str) -> str:
        """Folder of a table's rows before they got their keys."""
        return f"{self.folders.get(name, self.root)}/_staging/{name}"


def load_calendars(wh: Warehouse, max_days: int | None = None) -> dict[str, int]:
    """Write both calendar roles. Generated days always fit the declared types."""
    cal = calendar(wh.spark)
    days = (CALENDAR_END - CALENDAR_START).days + 1
    if max_days is not None:
        cal = cal.where(F.col("dateid") <= max_days)
        days = min(days, max_days)
    return {
        "dt_date": wh.write("dt_date", cal, checked_rows=days),
        "dt_date_advert": wh.write("dt_date_advert", role_copy(cal, "dateadvertid"), checked_rows=days),
    }


def load_dim_company(wh: Warehouse, postings: DataFrame) -> int:
    return wh.write_keyed("dt_company", model.company_rows(postings), "companyid")


def load_dim_advert(wh: Warehouse, postings: DataFrame, calendar_advert: DataFrame) -> int:
    shaped = model.shape_adverts(model.advert_versions(postings), calendar_advert)
    return wh.write_keyed("dt_advert", shaped, "advertid")


def load_fact(wh: Warehouse, postings: DataFrame, calendar_dates: DataFrame,
              advert_rows: int | None = None, company_rows: int | None = None) -> int:
    """Build the fact from the written dimensions' key maps and write it.

    Dimension sizes decide between broadcast and shuffled lookups; when not
    given they are read from the stored tables (a footer-only count).
    """
    advert_map = wh.table("dt_advert").select("advertid", "id")
    company_map = wh.table("dt_company").select("companyid", "firmidcrc32")
    advert_rows = advert_rows if advert_rows is not None else advert_map.count()
    company_rows = company_rows if company_rows is not None else company_map.count()
    overwrite_parquet(model.fact_postings(postings, advert_map, company_map, advert_rows, company_rows),
                      wh.staging("ft_applicants"))
    keyed = _keyed_postings(wh, "applicantid")
    raise_unfit("ft_applicants", keyed.checks)
    return wh.write("ft_applicants", model.unfold(keyed.rows, "applicantid", calendar_dates), checked_rows=keyed.count)


def _keyed_postings(wh: Warehouse, key: str) -> KeyedRows:
    """The fact's rows before they are unfolded, each with the first of its keys, and whether all ages fit."""
    unfit = F.exists("age", lambda a: ~F.coalesce(a, F.lit(0)).between(INT_MIN, INT_MAX))
    return key_rows(wh.spark.read.parquet(wh.staging("ft_applicants")), key, size="n_rows",
                    checks={"age": F.max(unfit.cast("int"))})


def load_fact_with_keys(postings: DataFrame, companies: DataFrame, adverts: DataFrame, root: str) -> DataFrame:
    """Write and return the fact of ``postings`` with keys that another system assigned.

    ``companies`` has companyid and firmidcrc32, ``adverts`` advertid and id. Rows get no key of their own.
    """
    rows = model.fact_rows(model.stage_applications(postings), adverts, companies, calendar(postings.sparkSession),
                           adverts.count(), companies.count())
    versions = Versions(postings.sparkSession, root)
    target = versions.new_folder()
    overwrite_parquet(rows, target)
    versions.publish({"ft_applicants": target})
    return postings.sparkSession.read.parquet(target)


def refresh(wh: Warehouse, postings: DataFrame, calendar_days: int | None = None
            ) -> dict[str, int]:
    """Rebuild all five tables from ``postings``, dimensions first.

    The calendars and the two dimensions do not depend on each other, so
    their jobs are submitted together and share the cluster; the fact starts
    once all four are written.
    """
    # Keys are resolved against the full calendar even when fewer days are stored.
    full_cal = calendar(wh.spark)
    with ThreadPoolExecutor(max_workers=3) as pool:
        cal = pool.submit(load_calendars, wh, calendar_days)
        company = pool.submit(load_dim_company, wh, postings)
        advert = pool.submit(load_dim_advert, wh, postings, role_copy(full_cal, "dateadvertid"))
        counts = cal.result()
        counts["dt_company"] = company.result()
        counts["dt_advert"] = advert.result()
    counts["ft_applicants"] = load_fact(
        wh, postings, full_cal, counts["dt_advert"], counts["dt_company"])
    return counts


def counts_frame(spark: SparkSession, counts: dict[str, int], names: dict[str, str] | None = None
                 ) -> DataFrame:
    names = names or {}
    return spark.createDataFrame(
        [(names.get(t, t), int(counts[t])) for t in LOAD_ORDER if t in counts],
        "table_name string, rows bigint")


# ---------------------------------------------------------------- managed warehouse

def _code_version() -> str:
    """Digest of the modules that build the warehouse, so a changed build reloads it."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for path in sorted([root / "schemas.py", root / "plans" / "model.py", Path(__file__).resolve(), *(
            path for package in ("functions", "operators", "sources") for path in (root / package).glob("*.py"))]):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


_CODE_VERSION = _code_version()


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Number, total size and latest change time of the postings files, and the library build.

    Taken from the file listing alone (no file is opened), so checking a
    large source costs a listing, not a scan.
    """
    files = spark.read.format("binaryFile").load(f"{source_dir.rstrip('/')}/postings.parquet")
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"),
                    F.max("modificationTime").alias("changed")).first()
    return json.dumps({"files": row["n"], "bytes": row["bytes"], "changed": str(row["changed"]),
                       "code": _CODE_VERSION})


def _publish(wh: Warehouse, fingerprint: str, counts: dict[str, int]) -> None:
    """Make ``wh`` the warehouse that readers find, and point the session's report views at it."""
    Versions(wh.spark, wh.root).publish({"fingerprint": fingerprint, "counts": counts, "folders": wh.folders})
    if any(wh.spark.catalog.tableExists(view_source(t)) for t in LOAD_ORDER):
        name_tables(wh)


def view_source(table: str) -> str:
    """Name under which SQL views read a warehouse table."""
    return f"current_{table}"


def name_tables(wh: Warehouse) -> None:
    """Let the names that SQL views read stand for the tables of ``wh``."""
    for table in LOAD_ORDER:
        wh.table(table).createOrReplaceTempView(view_source(table))


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    return workspace.area(spark, "warehouse", workspace.source_tag(source_dir))


def _new_folders(spark: SparkSession, root: str, tables: list[str]) -> dict[str, str]:
    return dict.fromkeys(tables, Versions(spark, root).new_folder())


def full_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                 postings: DataFrame | None = None) -> tuple[Warehouse, dict[str, int]]:
    """Rebuild the warehouse of ``source_dir``'s postings and publish it.

    The source's state is noted before it is read, so postings that arrive during the
    load make the next reader load again. ``postings`` are rows already read from the
    source, e.g. from raw files.
    """
    root = root or warehouse_root(spark, source_dir)
    fingerprint = _fingerprint(spark, source_dir)
    if postings is None:
        postings = read_source(spark, source_dir, "postings")
    wh = Warehouse(spark, root, folders=_new_folders(spark, root, LOAD_ORDER))
    counts = refresh(wh, postings)
    _publish(wh, fingerprint, counts)
    return wh, counts


def refresh_from_json(spark: SparkSession, path: str, root: str) -> tuple[Warehouse, dict[str, int]]:
    """Rebuild the warehouse under ``root`` from raw JSON posting files (a file, folder or glob).

    The files are parsed once into a table next to the warehouse's own.
    """
    wh = Warehouse(spark, root, folders=_new_folders(spark, root, LOAD_ORDER))
    staged = wh.staging("postings")
    overwrite_parquet(read_json_postings(spark, path), staged)
    counts = refresh(wh, spark.read.parquet(staged))
    _publish(wh, path, counts)
    return wh, counts


_REFRESH_LOCK = threading.Lock()


def stored_warehouse(spark: SparkSession, root: str) -> Warehouse | None:
    """The warehouse last published under ``root``."""
    manifest = Versions(spark, root).latest()
    return Warehouse(spark, root, folders=manifest["folders"]) if manifest else None


def current_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The written warehouse of ``source_dir``, loading it first if it is missing or stale.

    Jobs of one application that ask at the same time wait for a single load.
    """
    return _found_or_loaded(spark, source_dir)[0]


def _found_or_loaded(spark: SparkSession, source_dir: str) -> tuple[Warehouse, bool]:
    """The current warehouse, and whether this call has loaded it."""
    root = warehouse_root(spark, source_dir)
    with _REFRESH_LOCK:
        manifest = Versions(spark, root).latest()
        if manifest is None or manifest["fingerprint"] != _fingerprint(spark, source_dir):
            return full_refresh(spark, source_dir, root)[0], True
    return Warehouse(spark, root, folders=manifest["folders"]), False


def reload_table(spark: SparkSession, source_dir: str, table: str, load: Callable[[Warehouse], int]) -> DataFrame:
    """Let ``load`` write one table into a new folder, publish it and return it.

    The other tables stay as they are. A load that fails leaves the stored table readable.
    Where the whole warehouse has to be loaded first, that has just written the table, so it
    isn't loaded a second time.
    """
    wh, loaded = _found_or_loaded(spark, source_dir)
    if loaded:
        return wh.table(table)
    new = _new_folders(spark, wh.root, [table])
    rows = load(Warehouse(spark, wh.root, folders=wh.folders | new))
    # Read again, as another application may have published a table meanwhile.
    manifest = Versions(spark, wh.root).latest()
    target = Warehouse(spark, wh.root, folders=manifest["folders"] | new)
    _publish(target, manifest["fingerprint"], manifest["counts"] | {table: rows})
    return target.table(table)


def sample_refresh(spark: SparkSession, source_dir: str, postings_sample: int = 20,
                   calendar_days: int = 100, root: str | None = None) -> dict[str, int]:
    """Trial load into the development namespace.

    The sample is taken once (the first ``postings_sample`` postings in a
    stable order) and written, so every table is built from the same rows.
    The calendar tables keep the first ``calendar_days`` days, while keys
    are resolved against the full calendar.
    """
    postings = read_source(spark, source_dir, "postings")
    root = root or workspace.area(spark, "dev", workspace.source_tag(source_dir))
    wh = Warehouse(spark, root, DEV_NAMES)
    order = [F.col("id").asc_nulls_first(), F.hash(*postings.columns)]
    sample_path = wh.staging("postings_sample")
    overwrite_parquet(postings.orderBy(*order).limit(postings_sample), sample_path)
    sample = spark.read.parquet(sample_path)
    return refresh(wh, sample, calendar_days=calendar_days)


def trial_load_from_json(spark: SparkSession, path: str, root: str, records: int = 20, calendar_days: int = 100
                         ) -> dict[str, int]:
    """Trial load of the first ``records`` records of one raw JSON file into the development tables under ``root``.

    Records are taken in the order of the file's lines, and within a line in that of its array. Records of
    lines that don't parse count like any other.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_block_start").alias("block"),
                                         F.monotonically_increasing_id().alias("place"), "value")
    found = lines.where(~is_blank(F.col("value"))).select(
        "block", "place", F.posexplode(parse_records(F.col("value"))).alias("item", "record"))
    wh = Warehouse(spark, root, DEV_NAMES)
    sample = wh.staging("json_sample")
    overwrite_parquet(found.orderBy("block", "place", "item").limit(records).select("record.*"), sample)
    return refresh(wh, spark.read.parquet(sample), calendar_days=calendar_days)


# ---------------------------------------------------------------- jobs (spark, source_dir)

def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all five tables from the postings; one row per table with its row count."""
    _, counts = full_refresh(spark, source_dir)
    return counts_frame(spark, counts)


def warehouse_sample_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trial load of 20 postings and 100 calendar days into the development tables."""
    counts = sample_refresh(spark, source_dir)
    return counts_frame(spark, counts, DEV_NAMES)


def load_company_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write dt_company from the postings and return the stored table."""
    postings = read_source(spark, source_dir, "postings")
    return reload_table(spark, source_dir, "dt_company", lambda wh: load_dim_company(wh, postings))


def load_advert_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write dt_advert from the postings and return the stored table."""
    postings = read_source(spark, source_dir, "postings")
    return reload_table(spark, source_dir, "dt_advert",
                        lambda wh: load_dim_advert(wh, postings, wh.table("dt_date_advert")))


def load_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ft_applicants from the staged applications and the written dimensions."""
    postings = read_source(spark, source_dir, "postings")
    return reload_table(spark, source_dir, "ft_applicants", lambda wh: load_fact(wh, postings, calendar(spark)))


def staged_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """One flat row per application of the postings (before key lookups)."""
    return model.stage_applications(read_source(spark, source_dir, "postings"))


def surrogate_key_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign keys to the unkeyed company, advert and fact rows; report count and key range."""
    wh = current_warehouse(spark, source_dir)
    parts = []
    for target in ("dt_company", "dt_advert", "ft_applicants"):
        if target == "ft_applicants":
            keyed = model.unfold(_keyed_postings(wh, "_key").rows, "_key", calendar(spark))
        else:
            keyed = assign_surrogate_keys(spark.read.parquet(wh.staging(target)), "_key")
        parts.append(keyed.agg(
            F.count(F.lit(1)).alias("row_count"), F.min("_key").cast("bigint").alias("min_key"),
            F.max("_key").cast("bigint").alias("max_key"),
        ).select(F.lit(target).alias("target"), "row_count", "min_key", "max_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_key_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural-to-surrogate maps of the stored company and advert dimensions."""
    companies = read_source(spark, source_dir, "loaded_companies")
    adverts = read_source(spark, source_dir, "loaded_adverts")
    return key_maps(companies, adverts)


def key_maps(companies: DataFrame, adverts: DataFrame) -> DataFrame:
    """(dimension, surrogate, natural) rows of both dimensions, not deduplicated."""
    return companies.select(
        F.lit("company").alias("dimension"), F.col("companyid").cast("bigint").alias("surrogate"),
        F.col("firmidcrc32").cast("string").alias("natural"),
    ).unionByName(adverts.select(
        F.lit("advert").alias("dimension"), F.col("advertid").cast("bigint").alias("surrogate"),
        F.col("id").cast("string").alias("natural"),
    ))


def typed_columns(wh: Warehouse) -> DataFrame:
    """(table_name, position, column_name, data_type) of the stored tables, read back."""
    rows = []
    for t in LOAD_ORDER:
        for i, f in enumerate(wh.table(t).schema.fields, start=1):
            rows.append((wh.names.get(t, t), i, f.name, f.dataType.simpleString()))
    return wh.spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def write_typed_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the five tables with their declared types (failing on values that do not
    fit) to the typed export folder; the stored column types, read back."""
    source = current_warehouse(spark, source_dir)
    target = Warehouse(spark, workspace.area(spark, "typed", workspace.source_tag(source_dir)))
    sizes = source.counts()
    for t in LOAD_ORDER:
        check_fits(source.table(t), t, widths=True)
    for t in LOAD_ORDER:
        target.write(t, source.table(t), checked_rows=sizes[t], widths=True)
    return typed_columns(target)
