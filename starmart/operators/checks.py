"""Key checks: null or repeated key values, and child rows without a parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, label: str) -> DataFrame:
    """(key_column, key_value, rows) for values of ``key`` that are null or repeated."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    bad = g.where(F.col(key).isNull() | (F.col("rows") > 1))
    return bad.select(F.lit(label).alias("key_column"), F.col(key).cast("string").alias("key_value"),
                      "rows")


def orphan_count(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                 label: str) -> DataFrame:
    """One row (relationship, orphan_rows): child rows whose key has no parent (nulls included).

    Child rows are counted per key before the join, so a hot key is one row there.
    """
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    counts = child.groupBy(F.col(child_key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
    # An anti join would be moved below the count.
    orphans = counts.join(parents, F.col("_ck") == F.col("_pk"), "left").where(F.col("_pk").isNull())
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows")).select(
        F.lit(label).alias("relationship"), "orphan_rows")


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
