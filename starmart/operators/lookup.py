"""Key lookups against dimensions, with a broadcast only where its size is checked.

A dimension is sent to every task when both its row count and the bytes of its
columns are under a limit. Otherwise both sides are shuffled once. Spark then
splits the partitions of a hot key (a firm with a tenth of all postings, the
placeholder of postings without an advert) over several tasks, which these
inner and left joins allow, so the fact is read once whatever its skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows and in bytes of text, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 200_000_000


def maybe_broadcast(dim: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``rows`` (a checked count) is at most ``limit`` and the texts are small enough."""
    if rows is None or rows > limit:
        return dim
    texts = [F.sum(F.octet_length(c)) for c, kind in dim.dtypes if kind == "string"]
    size = sum(n or 0 for n in dim.agg(*texts).first()) if texts else 0
    return F.broadcast(dim) if size <= BROADCAST_BYTE_LIMIT else dim


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner",
                   dim_rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``fact_key == dim_key``; all dimension columns are kept."""
    dim = maybe_broadcast(dim, dim_rows, limit)
    return fact.join(dim, fact[fact_key] == dim[dim_key], how)
