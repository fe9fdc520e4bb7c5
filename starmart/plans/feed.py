"""Change-feed jobs: redeliveries, as-of state, status transitions and history.

A snapshot of an advert is a feed row with a non-null advert id and capture
time; redelivered rows (equal delivery_id) count once; snapshots of one
advert are ordered by capture time, then delivery id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import workspace
from starmart.functions.keys import NO_DATA
from starmart.functions.text import normalize_token
from starmart.operators.history import latest_per_key, one_per_key, type2_history
from starmart.sources.tables import overwrite_parquet, read_source

SNAPSHOT_ORDER = ["captured_at", "delivery_id"]


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "posting_feed")


def snapshots(feed: DataFrame) -> DataFrame:
    """One row per delivery with an advert id and a capture time; adds advert_id."""
    s = feed.where(F.col("captured_at").isNotNull() & F.col("adverts.id").isNotNull())
    return one_per_key(s, "delivery_id").withColumn("advert_id", F.col("adverts.id"))


def dedup_deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery_id with its message fields and the number of copies."""
    return feed.groupBy("delivery_id").agg(
        F.first("ingested_at").alias("ingested_at"), F.first("source_file").alias("source_file"),
        F.first(F.col("adverts.id")).alias("advert_id"), F.count(F.lit(1)).alias("copies"))


def state_as_of(feed: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Each advert's last snapshot captured and received by ``as_of``."""
    t = F.lit(as_of).cast("timestamp")
    known = feed.where((F.col("captured_at") <= t) & (F.col("ingested_at") <= t))
    s = snapshots(known).select("advert_id", "captured_at", "delivery_id",
                                F.col("adverts.status").alias("status"),
                                F.col("adverts.activeDays").alias("active_days"))
    latest = latest_per_key(s, "advert_id", SNAPSHOT_ORDER,
                            ["status", "active_days", "captured_at", "delivery_id"], "advert_id")
    return latest.select("advert_id", "status", "active_days", "captured_at", "delivery_id")


def status_transitions(feed: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive snapshots (trimmed, lower-cased)."""
    from starmart.operators.history import change_runs
    s = snapshots(feed)
    status = F.coalesce(normalize_token(F.col("adverts.status")), F.lit("missing"))
    runs = change_runs(s, "advert_id", SNAPSHOT_ORDER, status)
    moves = runs.where(F.col("_prev").isNotNull() & (F.col("_value") != F.col("_prev")))
    return moves.groupBy(F.col("_prev").alias("from_status"), F.col("_value").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"))


def status_history(feed: DataFrame) -> DataFrame:
    """Type-2 status history per advert: a new version whenever the status changes."""
    return history_from_log(snapshot_log_rows(feed))


def snapshot_log_rows(feed: DataFrame) -> DataFrame:
    """Rows kept in the snapshot log of the status history: one per delivery."""
    return snapshots(feed).select("advert_id", "captured_at", "delivery_id",
                                  F.coalesce(F.col("adverts.status"), F.lit(NO_DATA)).alias("status"))


def history_from_log(log_rows: DataFrame) -> DataFrame:
    h = type2_history(log_rows, "advert_id", "captured_at", "delivery_id", F.col("status"), "status")
    return h.select("advert_id", "version", "status", "valid_from", "valid_to", "is_current")


def update_status_history(history: DataFrame, log_rows: DataFrame, new_feed: DataFrame
                          ) -> tuple[DataFrame, DataFrame]:
    """Apply new deliveries to a stored type-2 history.

    ``log_rows`` is the stored snapshot log (one row per delivery). Adverts
    without new snapshots keep their history rows untouched; the history of
    every advert with a new snapshot is rebuilt from its full log, so a late
    snapshot captured before the current version still lands in order and
    the previous current version is closed when a new one starts. Returns
    (new history, new log).
    """
    new_rows = snapshot_log_rows(new_feed).join(log_rows.select("delivery_id"), "delivery_id", "left_anti")
    log_all = log_rows.unionByName(new_rows)
    touched = new_rows.select("advert_id").distinct()
    kept = history.join(touched, "advert_id", "left_anti")
    redone = history_from_log(log_all.join(touched, "advert_id", "left_semi"))
    return kept.unionByName(redone), log_all


# ---------------------------------------------------------------- jobs (spark, source_dir)

AS_OF_DEFAULT = _dt.datetime(2022, 1, 1, tzinfo=_dt.timezone.utc)


def feed_dedup_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivery_id with its message fields and the number of copies."""
    return dedup_deliveries(_feed(spark, source_dir))


def advert_state_as_of(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF_DEFAULT
                       ) -> DataFrame:
    """Each advert's last snapshot captured and received by ``as_of``."""
    return state_as_of(_feed(spark, source_dir), as_of)


def advert_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of status changes between consecutive snapshots (trimmed, lower-cased)."""
    return status_transitions(_feed(spark, source_dir))


def advert_status_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the type-2 status history table and return it."""
    target = workspace.area(spark, "history", workspace.source_tag(source_dir), "advert_status_scd2")
    overwrite_parquet(status_history(_feed(spark, source_dir)), target)
    return spark.read.parquet(target)
