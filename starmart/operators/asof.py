"""As-of join: each event with the last state of its key at that time.

Events and states are put together once, by key, and the last state is carried forward in order
of time. Only a key with more rows than a task should hold takes another way: its rows are split
into ranges, and one row per range carries the last state into the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.history import HOT_KEY_FLOOR
from starmart.workspace import shared_dir

# Keys are first counted in groups, by hash: this many for each partition.
GROUPS_A_PARTITION = 16


def join_last_state(events: DataFrame, states: DataFrame, key: str, event_time: str, state_order: list[str],
                    values: list[str], ranges: int | None = None, floor: int = HOT_KEY_FLOOR) -> DataFrame:
    """``events`` with the ``values`` of the last row of ``states`` with the same ``key`` at or before ``event_time``.

    States are ordered by ``state_order``, whose first column is their time; all its columns are in turn
    compared from the smallest on. Events without a key, a time or a state before it get nulls. States
    without a key or time don't count. A key with more than one of ``ranges`` equal shares of the rows, and
    more than ``floor``, is spread over several tasks.
    """
    n = ranges or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = states.where(F.col(key).isNotNull() & F.col(state_order[0]).isNotNull())
    hot = _hot_keys(events.select(key).unionAll(known.select(key)), key, n, floor)
    if not hot:
        return _join_by_key(events, known, key, event_time, state_order, values)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    rest = _join_by_key(events.where(~is_hot), known.where(~is_hot), key, event_time, state_order, values)
    return rest.unionAll(_join_by_range(events.where(is_hot), known.where(is_hot), key, event_time, state_order, values, n))


def _hot_keys(keys: DataFrame, key: str, n: int, floor: int) -> list:
    """Keys with more than an ``n``-th of the rows and more than ``floor``: fewer than ``n``.

    Single keys are counted only in groups that are large enough to hold one.
    """
    group = F.pmod(F.hash(key), F.lit(n * GROUPS_A_PARTITION))
    present = keys.where(F.col(key).isNotNull())
    sizes = present.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n")).collect()
    most = max(floor, sum(s["n"] for s in sizes) / n)
    large = [s["group"] for s in sizes if s["n"] > most]
    if not large:
        return []
    found = present.where(group.isin(large)).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    return [r[0] for r in found.collect()]


def _join_by_key(events: DataFrame, known: DataFrame, key: str, event_time: str, state_order: list[str],
                 values: list[str]) -> DataFrame:
    """The join with all rows of a key in one task."""
    time, *ties = state_order
    # Events that can't have a state need no company, so they are spread by their content.
    alone = F.when(F.col(key).isNull() | F.col(event_time).isNull(), F.xxhash64(*events.columns))
    rows = events.withColumn("_alone", alone).unionByName(known.select(
        key, F.col(time).alias(event_time), F.struct(F.lit(0).alias("tie"), *ties).alias("_tie"),
        F.struct(*values).alias("_state")), allowMissingColumns=True)
    # At one time states come first.
    in_order = Window.partitionBy(key, "_alone").orderBy(event_time, F.col("_state").isNull(), "_tie").rowsBetween(
        Window.unboundedPreceding, 0)
    done = rows.withColumn("_last", F.last("_state", ignorenulls=True).over(in_order)).where(F.col("_state").isNull())
    return done.select(*events.columns, *[F.col("_last")[v].alias(v) for v in values])


def _join_by_range(events: DataFrame, known: DataFrame, key: str, event_time: str, state_order: list[str],
                   values: list[str], n: int) -> DataFrame:
    """The join with the rows of a key spread over ``n`` ranges."""
    spark = events.sparkSession
    shared_dir(spark)
    time, *ties = state_order
    tie = F.struct(*ties) if ties else F.struct(F.lit(0).alias("tie"))
    found = F.struct(*values)
    at = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.struct(*events.columns).alias("_event"))
    past = known.select(F.col(key).alias("_key"), F.col(time).alias("_time"), tie.alias("_tie"), found.alias("_state"))
    # At one time states come first; equal events are put in any order, but always in the same one.
    rows = past.unionByName(at, allowMissingColumns=True).withColumn("_is_event", F.col("_event").isNotNull()) \
        .withColumn("_spread", F.xxhash64("_event"))
    order = ["_key", "_time", "_is_event", "_tie", "_spread"]
    placed = rows.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    in_order = Window.partitionBy("_range", "_key").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    last_state = F.max_by("_state", F.when(F.col("_state").isNotNull(), F.struct("_time", "_tie")))
    ends = placed.groupBy("_range", "_key").agg(last_state.alias("state")).groupBy("_range").agg(
        F.min_by(F.struct("_key"), F.struct("_key")).alias("first"),
        F.max_by(F.struct("_key", "state"), F.struct("_key")).alias("last")).collect()
    carried, key_before, state_before = [], None, None
    for end in sorted(ends, key=lambda e: e["_range"]):
        first, last = end["first"]["_key"], end["last"]["_key"]
        if first is not None and first == key_before and state_before is not None:
            carried.append((end["_range"], first, state_before))
        if last != key_before or end["last"]["state"] is not None:
            key_before, state_before = last, end["last"]["state"]
    fields = placed.schema
    carry = spark.createDataFrame(carried, f"_range int, _key {fields['_key'].dataType.simpleString()}, "
                                           f"_carried {fields['_state'].dataType.simpleString()}")
    # One row per range at most.
    done = placed.withColumn("_last", F.last("_state", ignorenulls=True).over(in_order)).where("_is_event") \
        .join(F.broadcast(carry), ["_range", "_key"], "left")
    state = F.when(F.col("_time").isNotNull(), F.coalesce("_last", "_carried"))
    return done.select("_event.*", *[state[v].alias(v) for v in values])
