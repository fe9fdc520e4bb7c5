"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most three. To find the links without comparing all pairs, a
covering code supplies anchor points: the first 46 bits are read as two words
of the perfect binary Golay code of length 23, whose code words lie within 3
bits of every 23-bit value, the covering radius. Between two fingerprints that
differ in at most 3 bits there is a point 1 bit from the one and 2 from the other,
and the anchor of that point lies within the radius plus 1 of the one and the
radius plus 2 of the other. So every fingerprint is replicated to all anchors
within the radius plus its share of the threshold, and those that meet at an anchor
are compared. That takes about 70 rows for each distinct fingerprint, however many
there are; copies of a text share one fingerprint and add nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import star_roots
from starmart.sources.tables import read_source
from starmart.workspace import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# The binary Golay code: word length, covering radius, generator x^11+x^10+x^6+x^5+x^4+x^2+1.
LENGTH, RADIUS, GENERATOR = 23, 3, 0b110001110101
CHECK_BITS = 11
# Shingles whose bits are counted at once, so a very long text needs little memory.
BLOCK = 1 << 14
# Fingerprints whose anchors are worked out at once.
ROWS_AT_ONCE = 1000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(shingle_words: int = SHINGLE_WORDS) -> Callable:
    """Column function: text to fingerprint, as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprint.asNondeterministic()


def _check_bits(values: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit value by the generator; 0 for code words."""
    rest = values.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return rest


@lru_cache(maxsize=4)
def _flips(beyond: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """How to reach code words: per number of bits beyond the radius, 0 to ``beyond``,
    a table of bit flips by check bits, and which of its entries are filled."""
    tables = []
    for extra in range(beyond + 1):
        weights = range(RADIUS + 1) if extra == 0 else [RADIUS + extra]
        flips = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(LENGTH), w)])
        checks = _check_bits(flips)
        order = np.argsort(checks, kind="stable")
        flips, checks = flips[order], checks[order]
        rank = np.arange(len(checks)) - np.searchsorted(checks, checks)
        table = np.zeros((1 << CHECK_BITS, rank.max() + 1), np.int64)
        filled = np.zeros(table.shape, bool)
        table[checks, rank], filled[checks, rank] = flips, True
        tables.append((table, filled))
    return tables


def near_anchors(prints: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within the covering radius plus ``beyond`` bits of each fingerprint.

    Returns (row, anchor) arrays. With ``beyond`` 0 each fingerprint has one anchor, its home.
    """
    halves = [(prints >> shift) & ((1 << LENGTH) - 1) for shift in (0, LENGTH)]
    checks = [_check_bits(h) for h in halves]
    tables = _flips(beyond)
    rows, anchors = [], []
    for first in range(beyond + 1):
        for second in range(beyond + 1 - first):
            codes, there = [], []
            for half, check, (table, filled) in zip(halves, checks, (tables[first], tables[second]), strict=True):
                codes.append((half[:, None] ^ table[check]) >> CHECK_BITS)
                there.append(filled[check])
            row, i, j = np.nonzero(there[0][:, :, None] & there[1][:, None, :])
            rows.append(row)
            anchors.append(codes[0][row, i] << (LENGTH - CHECK_BITS) | codes[1][row, j])
    return np.concatenate(rows), np.concatenate(anchors)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, low) for all pairs of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` has one row for each distinct value of column ``fingerprint``. A pair may come more than once.
    """

    def placed(name: str, beyond: int) -> DataFrame:
        @F.pandas_udf("array<int>")
        def anchors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for values in batches:
                found = []
                for start in range(0, len(values), ROWS_AT_ONCE):
                    part = values.to_numpy()[start:start + ROWS_AT_ONCE]
                    row, anchor = near_anchors(part, beyond)
                    order = np.argsort(row, kind="stable")
                    found += np.split(anchor[order].astype(np.int32),
                                      np.searchsorted(row[order], np.arange(1, len(part))))
                yield pd.Series(found, dtype=object)

        return prints.select(F.col("fingerprint").alias(name), F.explode(anchors("fingerprint")).alias("anchor"))

    differ = F.bit_count(F.col("node").bitwiseXOR(F.col("low")))
    near, far = placed("low", max_bits // 2), placed("node", max_bits - max_bits // 2)
    # Spark takes the rows at the anchors for as few as the fingerprints, and would send them all to every task.
    return near.join(far.hint("merge"), "anchor").where((F.col("low") < F.col("node")) & (differ <= max_bits)).select("node", "low")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's id with its group: columns ``id``, ``text_hash``, ``fingerprint``, ``root`` (the
    group's smallest fingerprint) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and a
    group holds all that links reach; ``component_id`` is its smallest id. Null and empty texts
    have fingerprint 0 and link like any other. Repeated rows are returned as often as they come.
    A null id is kept but names no group; ``component_id`` is null only where a whole group has no id.
    An empty table gives an empty result, and further columns of ``documents`` are ignored.
    """
    shared_dir(documents.sparkSession)
    text = F.col(text_column)
    found = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"),
                             fingerprints(shingle_words)(text).alias("fingerprint")).checkpoint(eager=True)
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = found.groupBy("fingerprint").agg(F.min("id").alias("first_id")).repartition(tasks, "fingerprint")
    roots = star_roots(fingerprint_links(prints.select("fingerprint"), max_bits))
    # These tables have a row for each text or group. Spark would send them through the driver while they look small.
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.select("fingerprint", "root").join(groups.hint("merge"), "root")
    return found.join(members.hint("merge"), "fingerprint").select(
        "id", "text_hash", "fingerprint", "root", "component_id")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with the columns it came with.

    The row with the smallest id stays; rows without an id give way to others.
    """

    def order(row_id: Column, text_hash: Column) -> Column:
        return F.struct(row_id.isNull().alias("no_id"), row_id.alias("id"), text_hash.alias("text_hash"))

    kept = near_duplicates(documents, id_column, text_column, shingle_words, max_bits).groupBy("root").agg(
        F.min(order(F.col("id"), F.col("text_hash"))).alias("key")).select("key")
    rows = documents.select(F.struct("*").alias("row"), order(F.col(id_column), F.xxhash64(text_column)).alias("key"))
    return rows.dropDuplicates(["key"]).join(kept.hint("merge"), "key", "left_semi").select("row.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    found = near_duplicates(read_source(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
