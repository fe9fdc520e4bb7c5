"""Snapshot history operators: dedup, latest per key, change runs (type-2 history).

Latest-per-key uses ``max_by`` over a composite ordering key, which has a
partial (map-side) phase, so a key with very many snapshots never lands in
one task whole. Run detection uses a window per entity unless one entity
holds far more than its share of the rows; then that entity is spread over
range partitions and its runs are stitched across partition edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.workspace import shared_dir


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` where rows with equal keys are copies (redeliveries)."""
    return df.dropDuplicates([key])


def latest_per_key(df: DataFrame, key: str | Column, order: list[str], values: list[str],
                   key_name: str = "key") -> DataFrame:
    """Per key, the ``values`` of the row with the largest ``order`` tuple."""
    k = F.col(key) if isinstance(key, str) else key
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in values])
    g = df.groupBy(k.alias(key_name)).agg(F.max_by(payload, ordering).alias("_v"))
    return g.select(key_name, *[F.col(f"_v.{c}").alias(c) for c in values])


# A key holding more than this many times a partition's share (and at least
# HOT_KEY_FLOOR rows) is split over range partitions.
HOT_KEY_FACTOR = 2.0
HOT_KEY_FLOOR = 100_000


def change_runs(df: DataFrame, key: str, order: list[str], value: Column,
                partitions: int | None = None, split: bool | None = None) -> DataFrame:
    """Number runs of equal ``value`` per key in ``order``; adds _value, _prev, _start and _run.

    A run starts at the first row of a key and wherever the value differs
    from the previous row's (null-safe). A counting pass finds the largest
    key; when no key exceeds twice a partition's share, a window per key
    does the work. Otherwise (or with ``split=True``) the rows are
    range-partitioned on (key, order) and written to the checkpoint folder,
    which splits a hot key over several partitions in order; runs are
    numbered inside each (partition, key) piece and a table of one row per
    partition carries the previous value and run count of a key into the
    next partition.
    """
    spark = df.sparkSession
    n = partitions or max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                 spark.sparkContext.defaultParallelism))
    if split is None:
        sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")) \
            .agg(F.max("_n").alias("top"), F.sum("_n").alias("total")).first()
        top, total = sizes["top"] or 0, sizes["total"] or 0
        split = top > max(HOT_KEY_FLOOR, HOT_KEY_FACTOR * total / n)
    if not split:
        w = Window.partitionBy(key).orderBy(*order)
        v = df.withColumn("_value", value).withColumn("_prev", F.lag("_value").over(w))
        start = (F.row_number().over(w) == 1) | ~F.col("_value").eqNullSafe(F.col("_prev"))
        v = v.withColumn("_start", start.cast("int"))
        return v.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    shared_dir(spark)
    ordered = [F.col(key)] + [F.col(c) for c in order]
    v = df.withColumn("_value", value).repartitionByRange(n, *ordered).sortWithinPartitions(*ordered)
    v = v.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    piece = Window.partitionBy("_pid", key).orderBy(*order)
    v = v.withColumn("_lprev", F.lag("_value").over(piece)) \
        .withColumn("_first", F.row_number().over(piece) == 1)
    rest = F.when(F.col("_first"), F.lit(0)).otherwise(
        (~F.col("_value").eqNullSafe(F.col("_lprev"))).cast("int"))
    v = v.withColumn("_rest", rest) \
        .withColumn("_lcum", F.sum("_rest").over(piece.rowsBetween(Window.unboundedPreceding, 0)))

    # Per partition: first row, last row and the starts of the last key after its first row.
    order_struct = F.struct(*ordered)
    edges = v.groupBy("_pid").agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col("_value").alias("v")), order_struct).alias("f"),
        F.max_by(F.struct(F.col(key).alias("k"), F.col("_value").alias("v"), F.col("_lcum").alias("c")),
                 order_struct).alias("l")).collect()
    carries, cur_key, cur_val, cur_runs, seen = [], None, None, 0, False
    for e in sorted(edges, key=lambda r: r["_pid"]):
        fk, fv, lk, lv, lc = e["f"]["k"], e["f"]["v"], e["l"]["k"], e["l"]["v"], e["l"]["c"]
        carry = seen and fk == cur_key
        first_start = 1 if not carry else int(fv != cur_val)
        base = cur_runs if carry else 0
        carries.append((e["_pid"], carry, fk, cur_val if carry else None, base))
        cur_runs = (base + first_start + lc) if lk == fk else 1 + lc
        cur_key, cur_val, seen = lk, lv, True
    value_type = v.schema["_value"].dataType.simpleString()
    key_type = v.schema[key].dataType.simpleString()
    carry_df = spark.createDataFrame(
        carries or [(0, False, None, None, 0)],
        f"_pid int, _carry boolean, _fk {key_type}, _cprev {value_type}, _base bigint")
    # One row per partition: bounded by the partition count.
    v = v.join(F.broadcast(carry_df), "_pid")
    continues = F.col("_carry") & F.col(key).eqNullSafe(F.col("_fk"))
    piece_first_value = F.first(F.col("_value")).over(piece.rowsBetween(Window.unboundedPreceding, 0))
    first_start = F.when(continues, (~piece_first_value.eqNullSafe(F.col("_cprev"))).cast("int")) \
        .otherwise(F.lit(1))
    out = v.withColumn("_fs", first_start) \
        .withColumn("_b", F.when(continues, F.col("_base")).otherwise(F.lit(0)))
    return out.select(
        *df.columns, "_value",
        F.when(F.col("_first") & continues, F.col("_cprev")).otherwise(F.col("_lprev")).alias("_prev"),
        F.when(F.col("_first"), F.col("_fs")).otherwise(F.col("_rest")).alias("_start"),
        (F.col("_b") + F.col("_fs") + F.col("_lcum")).alias("_run"))


def type2_history(df: DataFrame, key: str, order_ts: str, tiebreak: str, value: Column,
                  value_name: str) -> DataFrame:
    """Type-2 history: one row per (key, version) with valid_from/valid_to/is_current.

    The next version's start comes from an equi-join on (key, version + 1),
    so no window has to hold all versions of one key.
    """
    runs = change_runs(df, key, [order_ts, tiebreak], value)
    v = runs.groupBy(key, "_run").agg(
        F.min_by(F.col("_value"), F.struct(order_ts, tiebreak)).alias(value_name),
        F.min(order_ts).alias("valid_from"))
    nxt = v.select(key, (F.col("_run") - 1).alias("_run"), F.col("valid_from").alias("valid_to"))
    out = v.join(nxt, [key, "_run"], "left")
    return out.select(key, F.col("_run").cast("int").alias("version"), value_name, "valid_from",
                      "valid_to", F.col("valid_to").isNull().alias("is_current"))
