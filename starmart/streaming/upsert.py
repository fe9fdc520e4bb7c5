"""A table kept up to date by a stream, batch by batch.

Rows are spread over buckets by key. A batch reads and rewrites only the buckets that its
rows belong to, so the folder always holds the whole current table and any Parquet reader
can use it. The new buckets are written aside before they replace the old ones. A batch
that is run again after a failure finds them and only repeats the replacement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKETS = 64


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's columns; no rows before its first batch."""
    try:
        return spark.read.schema(f"{schema}, bucket int").parquet(path).drop("bucket")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _prepared(spark: SparkSession, path: str) -> str | None:
    """The batch whose new buckets were last written aside in full."""
    try:
        row = spark.read.schema("batch string").json(f"{path}/_next/done").first()
    except AnalysisException:
        return None
    return row["batch"] if row else None


def upsert(rows: DataFrame, batch: str, path: str, bucket_by: list[str], merge: Callable[[DataFrame], DataFrame],
           buckets: int = BUCKETS) -> None:
    """Merge a batch's ``rows`` into the table at ``path``.

    ``batch`` names the batch among all that are ever written to the table. ``merge`` gets stored and new
    rows together and returns one row for each key, with the same columns. Rows of one key must be equal in
    ``bucket_by``. ``buckets`` is fixed by the first batch.
    """
    spark = rows.sparkSession
    if _prepared(spark, path) != batch:
        bucket = F.pmod(F.xxhash64(*bucket_by), F.lit(buckets)).cast("int").alias("bucket")
        # Stored first, as a batch's rows can be read only once.
        rows.write.mode("overwrite").parquet(f"{path}/_next/rows")
        new = spark.read.parquet(f"{path}/_next/rows")
        touched = new.select(bucket).distinct()
        try:
            stored = spark.read.schema(f"{rows.schema.toDDL()}, bucket int").parquet(path)
        except AnalysisException:
            merged = merge(new)
        else:
            # At most one row per bucket is sent, and only these buckets are read.
            merged = merge(new.unionByName(stored.join(F.broadcast(touched), "bucket", "left_semi").drop("bucket")))
        merged.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{path}/_next/buckets")
        spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("overwrite").json(f"{path}/_next/done")
    spark.read.schema(f"{rows.schema.toDDL()}, bucket int").parquet(f"{path}/_next/buckets").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
