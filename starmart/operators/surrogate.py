"""Dense surrogate keys 1..N without funnelling a table through one task.

Rows are hash-partitioned on all their columns into a fixed number of
buckets and sorted inside each bucket, so a row's bucket and place depend
only on the row itself. The bucket is also known without moving the row, so
a scan with a map-side aggregate counts the rows of each (a small table of
one row per bucket, brought to the driver); a running sum over it gives each
bucket's offset, which is broadcast back: key = offset + place in bucket + 1.
The rows are shuffled once, when they get their keys. A rerun with the same bucket count gives every row the
same key; only identical rows can trade keys. Checks on the values (widths,
ranges) can ride along in the same pass, so a table is validated before
anything is written.

Copies of one row share a bucket. When the counting pass shows a bucket far
above the mean, copies are folded into (row, count) pairs map-side first,
and their key ranges are expanded in chunks spread over the cluster, so a
row repeated a third of the table never lands in one task.

Rows that stand for several later ones (a posting with its applications) can
take a range of keys each, so they are moved and sorted before they are unfolded.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PLACE_BITS = 33  # monotonically_increasing_id keeps the row's place in the low 33 bits
INT_MAX = 2**31 - 1
# A bucket holding more than this many times the mean (and at least SKEW_FLOOR rows)
# switches to the copy-safe path; CHUNK_KEYS keys are expanded per task there.
SKEW_FACTOR = 2.0
SKEW_FLOOR = 100_000
CHUNK_KEYS = 1_000_000
# Buckets of rows with key ranges are dealt to tasks by hash; with several for each, tasks get about as much.
BUCKETS_A_TASK = 16


@dataclass
class KeyedRows:
    """Rows with their key column, the row count and the values of the ride-along checks."""

    rows: DataFrame
    count: int
    checks: dict = field(default_factory=dict)
    copy_safe: bool = False


def key_buckets(rows: int) -> int:
    """Buckets for a table of ``rows`` rows.

    The number follows the rows alone, so keys are the same on any cluster. Buckets and
    rows per bucket both grow with the root: 20 of 20,000 for 400 thousand rows, 3,000
    of 3 million for 10 billion.
    """
    return 1 + isqrt(rows) // 32


def _offsets(spark, stats: list, size: str) -> tuple[DataFrame, int, list]:
    stats = sorted(stats, key=lambda r: r["_bucket"])
    offsets, running = [], 0
    for r in stats:
        offsets.append((r["_bucket"], running))
        running += r[size]
    # One row per bucket: the broadcast is bounded by the bucket count.
    return spark.createDataFrame(offsets or [(0, 0)], "_bucket int, _offset bigint"), running, stats


def _check_values(stats: list, checks: dict) -> dict:
    values = {}
    for i, name in enumerate(checks):
        vals = [r[f"_c{i}"] for r in stats if r[f"_c{i}"] is not None]
        values[name] = max(vals) if vals else None
    return values


def _is_skewed(stats: list, factor: float = SKEW_FACTOR, floor: int = SKEW_FLOOR) -> bool:
    sizes = [r["_n"] for r in stats]
    if not sizes:
        return False
    mean = sum(sizes) / len(sizes)
    return max(sizes) > max(floor, factor * mean)


def key_rows(df: DataFrame, key: str, buckets: int | None = None, int_keys: bool = True,
             checks: dict[str, Column] | None = None, size: str | None = None) -> KeyedRows:
    """Prepend a dense key column ``key`` (1..N) to ``df``.

    ``size`` names a column with the number of keys that each row takes; ``key`` is then the
    first of them, and N and the returned count are the sum of all.

    ``checks`` maps names to aggregate expressions evaluated over ``df`` in
    the counting pass (the largest value over buckets is returned with the
    count). Raises before any key is assigned when ``int_keys`` and N does
    not fit ``int``. When the counting pass finds a bucket far above the
    mean (many copies of one row), keys are assigned by the copy-safe path
    of :func:`_key_copies` instead.
    """
    n = buckets or key_buckets(df.count()) * (BUCKETS_A_TASK if size else 1)
    cols = df.columns
    spark = df.sparkSession
    checks = checks or {}
    # Where repartition(n, *cols) puts a row.
    bucket = F.pmod(F.hash(*cols), F.lit(n)).alias("_bucket")
    keys = F.sum(size) if size else F.count(F.lit(1))
    aggs = [F.count(F.lit(1)).alias("_n"), keys.alias("_keys")] + [expr.alias(f"_c{i}") for i, expr in enumerate(checks.values())]
    stats = df.groupBy(bucket).agg(*aggs).collect()
    off, total, stats = _offsets(spark, stats, "_keys")
    if int_keys and total > INT_MAX:
        raise ValueError(f"{key}: {total} rows do not fit int keys")
    check_values = _check_values(stats, checks)
    if _is_skewed(stats):
        return KeyedRows(_key_copies(df, key, n, int_keys, size=size), total, check_values, copy_safe=True)
    if size:
        before = Window.partitionBy("_bucket").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
        placed = df.select(bucket, *cols).withColumn("_before", F.coalesce(F.sum(size).over(before), F.lit(0)))
        k = F.col("_offset") + F.col("_before") + 1
        k = k.cast("int") if int_keys else k
        return KeyedRows(placed.join(F.broadcast(off), "_bucket").select(k.alias(key), *cols), total, check_values)
    numbered = df.repartition(n, *cols).sortWithinPartitions(*cols).select(F.spark_partition_id().alias("_bucket"),
                             F.monotonically_increasing_id().alias("_mid"), *cols)
    place = F.col("_mid") - F.shiftleft(F.col("_bucket").cast("bigint"), _PLACE_BITS)
    k = F.col("_offset") + place + 1
    k = k.cast("int") if int_keys else k
    keyed = numbered.join(F.broadcast(off), "_bucket").select(k.alias(key), *cols)
    return KeyedRows(keyed, total, check_values)


def _key_copies(df: DataFrame, key: str, n: int, int_keys: bool, chunk: int = CHUNK_KEYS,
                size: str | None = None) -> DataFrame:
    """Keys when copies of one row would overload a bucket.

    Identical rows are first counted (the map-side combine folds copies
    before any shuffle), distinct rows are bucketed and numbered by the
    running sum of the keys that their copies take, and the copies of each row are cut
    into chunks of at most ``chunk`` keys that are spread over the cluster before
    being expanded into rows.
    """
    cols = df.columns
    spark = df.sparkSession
    each = F.col(size) if size else F.lit(1)
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m")) \
        .withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")).withColumn("_keys", F.col("_m") * each)
    stats = distinct.groupBy("_bucket").agg(F.sum("_keys").alias("_n")).collect()
    off, _, _ = _offsets(spark, stats, "_n")
    within = Window.partitionBy("_bucket").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    ranged = distinct.withColumn("_end", F.sum("_keys").over(within)).join(F.broadcast(off), "_bucket")
    first = F.col("_offset") + F.col("_end") - F.col("_keys") + 1
    copies = F.floor(F.lit(chunk) / F.greatest(F.lit(1), F.least(each, F.lit(chunk))))
    pieces = ranged.select(*cols, first.alias("_first"), "_m", copies.alias("_copies"), F.explode(F.sequence(
        F.lit(0), ((F.col("_m") - 1) / copies).cast("bigint"))).alias("_piece"))
    pieces = pieces.repartition(n, F.xxhash64(*cols, "_piece"))
    lo = F.col("_piece") * F.col("_copies")
    hi = F.least(F.col("_m"), lo + F.col("_copies")) - 1
    keys = pieces.select(*cols, "_first", F.explode(F.sequence(lo, hi)).alias("_copy"))
    k = F.col("_first") + F.col("_copy") * each
    k = k.cast("int") if int_keys else k
    return keys.select(k.alias(key), *cols)


def assign_surrogate_keys(df: DataFrame, key: str, buckets: int | None = None,
                          int_keys: bool = True) -> DataFrame:
    """``df`` with a dense key column ``key`` (1..N) in front."""
    return key_rows(df, key, buckets, int_keys).rows
