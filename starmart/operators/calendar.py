"""Calendar dimension and its role-playing copies."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_END, CALENDAR_START


def calendar(spark: SparkSession, start: _dt.date = CALENDAR_START,
             end: _dt.date = CALENDAR_END, key: str = "dateid",
             num_partitions: int | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed from 1.

    The key is the day's offset from ``start`` plus one, so it does not
    depend on partitioning. Columns: key, day_date (yyyy-MM-dd), day, month, year.
    """
    n = (end - start).days + 1
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, n, 1, num_partitions)
        .select(
            (F.col("id") + 1).cast("int").alias(key),
            day.cast("string").alias("day_date"),
            F.dayofmonth(day).alias("day"),
            F.month(day).alias("month"),
            F.year(day).alias("year"),
        )
    )


def role_copy(cal: DataFrame, key: str) -> DataFrame:
    """The calendar in another role: same rows, key column renamed."""
    return cal.withColumnRenamed(cal.columns[0], key)
