"""Audits of the load: key checks, checksum collisions, advert versions, silent drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_END, CALENDAR_START, epoch_seconds, epoch_text_to_date
from starmart.functions.keys import NO_DATA
from starmart.operators.checks import key_violations, orphan_count, union_all
from starmart.operators.lookup import join_dimension, maybe_broadcast
from starmart.plans import model
from starmart.plans.warehouse import Warehouse, current_warehouse
from starmart.sources.tables import read_source
from starmart.workspace import shared_dir

KEYS_CHECKED = [("dt_company", "companyid"), ("dt_company", "firmidcrc32"), ("dt_advert", "advertid"),
                ("dt_advert", "id"), ("dt_date", "dateid"), ("ft_applicants", "applicantid")]

RELATIONSHIPS = [("ft_applicants", "companyid", "dt_company", "companyid"),
                 ("ft_applicants", "advertid", "dt_advert", "advertid"),
                 ("ft_applicants", "dateid", "dt_date", "dateid"),
                 ("dt_advert", "dateadvertid", "dt_date_advert", "dateadvertid")]


def check_key_uniqueness(wh: Warehouse) -> DataFrame:
    """Null or repeated values of the keys the warehouse relies on."""
    return union_all([key_violations(wh.table(t).select(c), c, f"{t}.{c}") for t, c in KEYS_CHECKED])


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Child rows without a parent for the four warehouse relationships."""
    return union_all([
        orphan_count(wh.table(ct).select(ck), ck, wh.table(pt).select(pk), pk, f"{ct}.{ck} -> {pt}.{pk}")
        for ct, ck, pt, pk in RELATIONSHIPS])


def checksum_collisions(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Checksums on two or more company rows and the fact rows they multiply."""
    shared = wh.table("dt_company").groupBy("firmidcrc32").agg(F.count(F.lit(1)).alias("spellings")) \
        .where(F.col("spellings") >= 2)
    per_key = staged.groupBy(F.col("firmidcrc32").cast("string").alias("firmidcrc32")).agg(
        F.count(F.lit(1)).alias("_staged"))
    j = shared.join(per_key, "firmidcrc32", "left")
    return j.select("firmidcrc32", "spellings",
                    (F.coalesce("_staged", F.lit(0)) * (F.col("spellings") - 1)).alias("extra_fact_rows"))


_VERSION_COLUMNS = ["activedays", "applyurl", "benefits", "publicationdatetime", "status", "title"]


def advert_versions(wh: Warehouse) -> DataFrame:
    """Advert ids on several rows and the columns (sorted) whose values differ.

    The ids are counted first, so only rows of repeated ones are compared. Spark's own estimate takes
    every id for repeated and would move all rows of a large dimension to find them, so the repeated
    ones are stored and their real number decides.
    """
    shared_dir(wh.spark)
    a = wh.table("dt_advert")
    repeated = a.groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("versions")).where(
        F.col("versions") > 1).select("_id").checkpoint()
    rows = a.join(maybe_broadcast(repeated, repeated.count()), F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    # A null counts as a value of its own.
    differs = [(F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1) for c in _VERSION_COLUMNS]
    names = F.array(*[F.when(d, F.lit(c)) for c, d in zip(_VERSION_COLUMNS, differs, strict=True)])
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("versions"),
                                  F.array_sort(F.filter(names, lambda x: x.isNotNull())).alias("differing"))


def dropped_applications(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Staged applications that never reach the fact, by first matching reason."""
    ids = wh.table("dt_advert").select(F.col("id").alias("_id")).distinct().withColumn("_has_advert", F.lit(True))
    crcs = wh.table("dt_company").select(F.col("firmidcrc32").cast("bigint").alias("_crc")).distinct() \
        .withColumn("_has_company", F.lit(True))
    s = staged.groupBy("advert_id", "firmidcrc32").agg(F.count(F.lit(1)).alias("_n"))
    # Stored row counts bound the distinct key sets, so small dimensions are broadcast.
    s = join_dimension(s, ids, "advert_id", "_id", "left", wh.table("dt_advert").count())
    s = join_dimension(s, crcs, "firmidcrc32", "_crc", "left", wh.table("dt_company").count())
    reason = (F.when((F.col("advert_id") == NO_DATA) & F.col("_has_advert").isNull(), "no_advert_id")
              .when(F.col("_has_advert").isNull(), "advert_not_loaded")
              .when(F.col("_has_company").isNull(), "no_company"))
    return s.select(reason.alias("reason"), "_n").where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.sum("_n").alias("applications"))


def unknown_day_causes(wh: Warehouse) -> DataFrame:
    """Fact rows with an unknown day (key 0), by the kind of text behind it."""
    t = F.col("applicationdate")
    day = epoch_text_to_date(t)
    numeric = t.rlike(r"^\s*-?[0-9]+(\.[0-9]+)?\s*$")
    cause = (F.when(t == NO_DATA, "missing")
             .when(~numeric, "not_numeric")
             .when(epoch_seconds(t).isNull(), "out_of_range")
             .when(day < F.lit(CALENDAR_START), "before_calendar")
             .when(day > F.lit(CALENDAR_END), "after_calendar"))
    f = wh.table("ft_applicants").where(F.col("dateid") == 0)
    return f.select(cause.alias("cause")).groupBy("cause").agg(F.count(F.lit(1)).alias("fact_rows"))


# ---------------------------------------------------------------- jobs (spark, source_dir)

def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.stage_applications(read_source(spark, source_dir, "postings"))


def check_key_uniqueness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated values of the keys the warehouse relies on."""
    return check_key_uniqueness(current_warehouse(spark, source_dir))


def check_foreign_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows without a parent for the four warehouse relationships."""
    return check_foreign_keys(current_warehouse(spark, source_dir))


def checksum_collisions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums on two or more company rows and the fact rows they multiply."""
    return checksum_collisions(current_warehouse(spark, source_dir), _staged(spark, source_dir))


def advert_versions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advert ids on several rows and the columns (sorted) whose values differ."""
    return advert_versions(current_warehouse(spark, source_dir))


def dropped_applications_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged applications that never reach the fact, by first matching reason."""
    return dropped_applications(current_warehouse(spark, source_dir), _staged(spark, source_dir))


def unknown_day_applications_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with an unknown day (key 0), by the kind of text behind it."""
    return unknown_day_causes(current_warehouse(spark, source_dir))
