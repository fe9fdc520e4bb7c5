"""Joins on keys of which a few may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in so many rows is frequent, so there are always fewer frequent keys than this.
SHARES = 1000


def join_counted(rows: DataFrame, values: DataFrame, key: str, copies: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has each ``key`` once and its number of rows in ``copies``.

    ``total`` is the number of ``rows``. Frequent keys are fewer than ``SHARES`` and are sent to
    where their rows are; only rows of other keys are shuffled, so no key fills a task.
    """
    frequent = F.col(copies) * SHARES > total
    few = F.broadcast(values.where(frequent))
    rest = rows.join(F.broadcast(values.where(frequent).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(values.where(~frequent), key))
