"""Streaming aggregates over the posting change feed.

Running results are tables that each batch updates in place (see
:mod:`starmart.streaming.upsert`). Where a redelivered message must not count
again, the stream's own state remembers the deliveries it has seen, so a
batch is never compared with a log of all earlier ones; a restart goes on from
the saved state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import epoch_text_to_date
from starmart.operators.history import latest_per_key
from starmart.plans.people import SESSION_COLUMNS, application_sessions, applications_with_time
from starmart.streaming.upsert import read_table, upsert


def feed_stream(spark: SparkSession, landing: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream of feed rows from Parquet files arriving under ``landing`` (declared schema).

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema).format("parquet").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def _start(stream: DataFrame, root: str, checkpoint: str, summary: Callable[[DataFrame], DataFrame],
           merge: Callable[[DataFrame], DataFrame], bucket_by: list[str], dedup: bool = True,
           available_now: bool = True) -> StreamingQuery:
    """Keep ``summary`` of all deliveries so far in the table at ``root``.

    ``stream`` should have no other columns than ``summary`` and ``delivery_id``
    need, as every batch reads, shuffles and hands over all of them.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(summary(batch), f"{checkpoint} {batch_id}", root, bucket_by, merge)

    deliveries = stream.dropDuplicates(["delivery_id"]) if dedup else stream
    w = deliveries.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ------------------------------------------------------------ daily applications

def _daily_counts(rows: DataFrame) -> DataFrame:
    e = rows.select(F.explode("applicants").alias("a")).where(F.col("a").isNotNull())
    d = e.select(epoch_text_to_date("a.applicationDate").cast("string").alias("day")).where(F.col("day").isNotNull())
    return d.groupBy("day").agg(F.count(F.lit(1)).alias("applications"))


def _daily_sum(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.sum("applications").alias("applications"))


def start_daily_applications(stream: DataFrame, root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Count each delivery's applications on their application day, once per delivery."""
    return _start(stream.select("delivery_id", "applicants"), root, checkpoint, _daily_counts, _daily_sum, ["day"], **kw)


def daily_applications(spark: SparkSession, root: str) -> DataFrame:
    """Applications per application day over every batch so far."""
    return read_table(spark, root, "day string, applications bigint")


# ------------------------------------------------------------ latest advert status

_LATEST_VALUES = ["status", "active_days", "title", "captured_at", "delivery_id"]


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "advert_id", ["captured_at", "delivery_id"], _LATEST_VALUES, "advert_id")


def _latest_snapshots(rows: DataFrame) -> DataFrame:
    return _latest(rows.where(F.col("captured_at").isNotNull() & F.col("adverts.id").isNotNull()).select(
        F.col("adverts.id").alias("advert_id"), F.col("adverts.status").alias("status"),
        F.col("adverts.activeDays").alias("active_days"), "title", "captured_at", "delivery_id"))


def start_latest_status(stream: DataFrame, root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the latest snapshot per advert; an older late snapshot never wins."""
    return _start(stream, root, checkpoint, _latest_snapshots, _latest, ["advert_id"], dedup=False, **kw)


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot per advert over every batch so far."""
    return read_table(spark, root, "advert_id string, status string, active_days bigint, title string, "
                                   "captured_at timestamp, delivery_id bigint")


# ------------------------------------------------------------ late arrivals

def utc_day(ts) -> F.Column:
    """UTC calendar day (yyyy-MM-dd) of an instant, whatever the session zone."""
    micros = F.unix_micros(ts)
    day_micros = 86400 * 1_000_000
    days = ((micros - F.pmod(micros, F.lit(day_micros))) / day_micros).cast("int")
    return F.date_from_unix_date(days).cast("string")


def _late_counts(rows: DataFrame, late_seconds: int = 86400) -> DataFrame:
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros("captured_at")
    r = rows.select(utc_day(F.col("ingested_at")).alias("arrival_day"), lag_micros.alias("_lag"))
    whole_seconds = (F.col("_lag") / 1_000_000).cast("bigint")  # truncated toward zero
    return r.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("_lag") > late_seconds * 1_000_000).alias("late"),
        F.max(whole_seconds).alias("max_lag_seconds"))


def _late_sum(rows: DataFrame) -> DataFrame:
    return rows.groupBy("arrival_day").agg(F.sum("deliveries").alias("deliveries"), F.sum("late").alias("late"),
                                           F.max("max_lag_seconds").alias("max_lag_seconds"))


def start_late_arrivals(stream: DataFrame, root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Per UTC arrival day: deliveries, late ones (over a day after capture), largest lag."""
    times = stream.select("delivery_id", "ingested_at", "captured_at")
    return _start(times, root, checkpoint, _late_counts, _late_sum, ["arrival_day"], **kw)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, late deliveries and largest lag per arrival day over every batch so far."""
    return read_table(spark, root, "arrival_day string, deliveries bigint, late bigint, max_lag_seconds bigint")


# ------------------------------------------------------------ applications and their sessions

def _identities(rows: DataFrame) -> DataFrame:
    return applications_with_time(rows).select(*SESSION_COLUMNS)


def start_applications(stream: DataFrame, root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep every dated application of a named person once, however often snapshots repeat it."""
    return _start(stream, root, checkpoint, _identities, DataFrame.distinct, ["first_name", "last_name"], dedup=False, **kw)


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """Job searches over every batch so far; see :func:`starmart.plans.people.application_sessions`."""
    schema = ("advert_id string, first_name string, last_name string, application_text string, age bigint, "
              "applied_at timestamp")
    return application_sessions(read_table(spark, root, schema))


# ------------------------------------------------------------ hourly counts with a watermark

def start_hourly_snapshots(stream: DataFrame, table: str, checkpoint: str, lateness: str = "2 hours",
                           available_now: bool = True) -> StreamingQuery:
    """Hourly snapshot counts by capture time, each delivery once; an hour closes once the watermark passes
    its end plus ``lateness`` and later arrivals for it are dropped."""
    s = stream.where(F.col("captured_at").isNotNull()).withWatermark("captured_at", lateness)
    s = s.dropDuplicatesWithinWatermark(["delivery_id"])
    g = s.groupBy(F.window("captured_at", "1 hour")).agg(F.count(F.lit(1)).alias("snapshots"))
    out = g.select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"),
                   "snapshots")
    w = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint) \
        .option("path", table)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
