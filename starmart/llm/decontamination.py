"""Benchmark passages in training documents, found with suffix arrays.

Each batch of documents is a shard with its own suffix array: the positions where
a benchmark passage could start, sorted by the words that follow. All passages are
looked up in it by binary search, which gives every place where one stands word for
word. From these places the search is turned round, in a suffix array of the
benchmark, to see how far the longest match reaches. Documents stay where they are;
only the benchmark is sent to them, in blocks of bounded size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import shards
from starmart.sources.tables import read_source
from starmart.workspace import area

# A passage is this many consecutive words of an item, or the whole of a shorter item.
WINDOW_WORDS = 13
# A document is contaminated when at least one word in so many stands in a passage.
WORDS_PER_HIT = 20
# Characters of benchmark text sent to the documents at once.
BLOCK_CHARS = 16_000_000

# Words hold digits, letters in lower case and everything beyond ASCII; the rest separates them.
SEPARATE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(SEPARATE).split()


def suffix_order(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` sorted by the ``depth`` words from each on. ``words`` ends with so many zeros."""
    bits = int(words.max(initial=1)).bit_length()
    step = 63 // bits
    group = np.zeros(len(starts), np.int64)
    for offset in range(0, depth, step):
        key = np.zeros(len(starts), np.int64)
        for i in range(offset, min(offset + step, depth)):
            key = key << bits | words[starts + i]
        order = np.lexsort((key, group))
        starts, key, group = starts[order], key[order], group[order]
        group = np.cumsum(np.r_[False, (key[1:] != key[:-1]) | (group[1:] != group[:-1])][:len(starts)])
        if len(starts) == 0 or group[-1] == len(starts) - 1:
            break
    return starts


def agreement(a: np.ndarray, a_at: np.ndarray, b: np.ndarray, b_at: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Number of equal words from each pair of positions on, up to ``most``."""
    length = np.zeros(len(a_at), np.int64)
    open_ = np.flatnonzero(most > 0)
    while len(open_):
        same = a[a_at[open_] + length[open_]] == b[b_at[open_] + length[open_]]
        open_ = open_[same]
        length[open_] += 1
        open_ = open_[length[open_] < most[open_]]
    return length


def first_not_below(words: np.ndarray, order: np.ndarray, queries: np.ndarray, at: np.ndarray,
                    most: np.ndarray, after_equal: bool = False) -> np.ndarray:
    """Binary search: for each query, where it belongs among the sorted suffixes.

    A query is the ``most`` words from ``at`` on; with ``after_equal`` it goes behind
    the suffixes that start with it.
    """
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
    while (busy := np.flatnonzero(low < high)).size:
        middle = (low[busy] + high[busy]) // 2
        place, query = order[middle], at[busy]
        n = agreement(words, place, queries, query, most[busy])
        whole = n == most[busy]
        n = np.minimum(n, most[busy] - 1)
        below = np.where(whole, after_equal, words[place + n] < queries[query + n])
        low[busy[below]] = middle[below] + 1
        high[busy[~below]] = middle[~below]
    return low


class Passages:
    """A block of benchmark items: their words as numbers, their passages and whose these are."""

    def __init__(self, items: list[tuple[str, str]], window_words: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        texts = [np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)),
                             np.int32) for _, text in items]
        lengths = np.array([len(t) for t in texts], np.int64)
        self.longest = int(lengths.max(initial=0)) + 1
        gap = np.zeros(1, np.int32)
        self.words = np.concatenate([x for t in texts for x in (t, gap)] + [np.zeros(self.longest, np.int32)])

        ids = sorted({item for item, _ in items})
        number = {item: i for i, item in enumerate(ids)}
        item_ids = np.array([number[item] for item, _ in items], np.int64)
        firsts = np.cumsum(lengths + 1) - lengths - 1
        sizes = np.minimum(lengths, window_words)
        starts, widths, pairs, count = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            windows = lengths[own] - size + 1
            at = np.arange(windows.sum()) + np.repeat(firsts[own] - np.cumsum(windows) + windows, windows)
            # Equal passages are neighbours once sorted.
            at = suffix_order(self.words, at, size)
            same = agreement(self.words, at[:-1], self.words, at[1:], np.full(len(at) - 1, size)) == size
            new = np.r_[True, ~same]
            passage = np.cumsum(new) - 1 + count
            pairs.append(np.unique(passage * len(ids) + item_ids[np.searchsorted(firsts, at, "right") - 1]))
            starts.append(at[new])
            widths.append(np.full(int(new.sum()), size))
            count += int(new.sum())
        self.starts, self.sizes = np.concatenate(starts), np.concatenate(widths)
        self._own(np.concatenate(pairs), ids)

    def _own(self, pairs: np.ndarray, ids: list[str]) -> None:
        """Number the sets of items that share a passage; the first sets are the single items."""
        passage, item = np.divmod(pairs, max(1, len(ids)))
        bounds = np.searchsorted(passage, np.arange(len(self.starts) + 1))
        self.owners = item[bounds[:-1]]
        shared: dict[tuple[int, ...], int] = {}
        for i in np.flatnonzero(np.diff(bounds) > 1).tolist():
            self.owners[i] = len(ids) + shared.setdefault(tuple(item[bounds[i]:bounds[i + 1]].tolist()), len(shared))
        self.owner_sets = [(i,) for i in ids] + [tuple(ids[k] for k in group) for group in shared]

    @cached_property
    def order(self) -> np.ndarray:
        return suffix_order(self.words, np.flatnonzero(self.words), int(self.longest))

    def numbers(self, text: str | None) -> np.ndarray:
        """A document's words as numbers; 0 for words that no item has."""
        words = split_words(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))

    def find(self, texts: list[str | None]) -> pd.DataFrame:
        """For each text its number of words, the spans found in items, these items, and the longest match."""
        numbered = [self.numbers(t) for t in texts]
        sizes = np.array([len(n) for n in numbered], np.int64)
        found = pd.DataFrame({"n_words": sizes, "longest": 0, "longest_at": -1})
        for name in ("starts", "ends", "items"):
            found[name] = [[] for _ in texts]
        if not len(self.starts):
            return found
        depth = int(self.sizes.max())
        gap = np.zeros(1, np.int32)
        words = np.concatenate([x for n in numbered for x in (n, gap)] + [np.zeros(max(depth, self.longest), np.int32)])
        firsts = np.cumsum(sizes + 1) - sizes - 1

        # No passage starts where fewer known words follow than the shortest has.
        breaks = np.flatnonzero(words == 0)
        known = np.repeat(breaks, np.diff(breaks, prepend=-1)) - np.arange(len(words))
        order = suffix_order(words, np.flatnonzero(known >= self.sizes.min()), depth)
        low = first_not_below(words, order, self.words, self.starts, self.sizes)
        high = first_not_below(words, order, self.words, self.starts, self.sizes, after_equal=True)
        times = high - low
        if not times.sum():
            return found
        passage = np.repeat(np.arange(len(times)), times)
        place = order[np.arange(len(passage)) - np.repeat(np.cumsum(times) - times, times) + low[passage]]
        document = np.searchsorted(firsts, place, "right") - 1

        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, place, 1)
        np.add.at(edges, place + self.sizes[passage], -1)
        inside = np.diff(np.cumsum(edges) > 0, prepend=False)
        starts, ends = np.flatnonzero(inside).reshape(-1, 2).T
        owner = np.searchsorted(firsts, starts, "right") - 1
        for i, start, end in zip(owner.tolist(), (starts - firsts[owner]).tolist(), (ends - firsts[owner]).tolist(),
                                 strict=True):
            found.at[i, "starts"].append(start)
            found.at[i, "ends"].append(end)
        items: dict[int, set[str]] = {}
        for i, group in np.unique(np.c_[document, self.owners[passage]], axis=0).tolist():
            items.setdefault(i, set()).update(self.owner_sets[group])
        for i, ids in items.items():
            found.at[i, "items"].extend(sorted(ids))

        place = np.unique(place)
        most = np.minimum(known[place], self.longest)
        near = first_not_below(self.words, self.order, words, place, most)
        length = np.zeros(len(place), np.int64)
        for neighbour in (near - 1, near):
            there = self.order[np.clip(neighbour, 0, len(self.order) - 1)]
            length = np.maximum(length, agreement(self.words, there, words, place, most))
        document = np.searchsorted(firsts, place, "right") - 1
        best = np.lexsort((place, -length, document))
        best = best[np.unique(document[best], return_index=True)[1]]
        found.loc[document[best], "longest"] = length[best]
        found.loc[document[best], "longest_at"] = place[best] - firsts[document[best]]
        return found


FOUND = ("n_words bigint, longest bigint, longest_at bigint, starts array<bigint>, ends array<bigint>, "
         "items array<string>")


def find_passages(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """Look up all passages of ``benchmark`` (columns item_id and text) in each document.

    Returns ``row`` (the document as it came), ``n_words``, ``spans`` (start and end of the parts found in
    items, in words), ``items`` (ids as text, sorted) and ``longest``, the number of words of the longest
    match with any item that starts with a passage, at word ``longest_at`` (-1 if there is none). Null and empty texts have no words and
    no matches, on either side. An item without an id counts under an empty one.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.length("text") > 0).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS

    def sent(block: int) -> Broadcast:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        return spark.sparkContext.broadcast(Passages([tuple(r) for r in part], window_words))

    rows = documents.select(F.struct("*").alias("row"))
    text = F.col("row")[text_column]
    if blocks == 1:
        return rows.withColumn("found", _finder(sent(0))(text)).select(
            "row", "found.n_words", F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.ends").alias("end")).alias("spans"),
            "found.items", "found.longest", "found.longest_at")

    # What a block finds is written before the next one is sent, so there is one in memory at a time.
    folder = area(spark, "passages", uuid.uuid4().hex)
    key = F.sha2(text, 256).alias("key")
    for block in range(blocks):
        passages = sent(block)
        rows.select(key, _finder(passages)(text).alias("found")).where(F.size("found.items") > 0).write.parquet(
            f"{folder}/block={block}")
        passages.destroy()
    once = spark.read.schema(f"key string, found struct<{FOUND}>, block int").parquet(folder).groupBy(
        "key", "block").agg(F.any_value("found").alias("found"))
    best = F.max(F.struct("found.longest", "found.longest_at")).alias("best")
    spans = F.flatten(F.collect_list(F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.ends").alias("end"))))
    merged = once.groupBy("key").agg(F.array_sort(spans).alias("spans"), F.flatten(F.collect_list("found.items")).alias("items"), best)
    none = F.array()
    return rows.withColumn("key", key).join(merged, "key", "left").select(
        "row", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("spans", none).alias("spans"), F.array_sort(F.array_distinct(F.coalesce("items", none))).alias("items"),
        F.coalesce("best.longest", F.lit(0)).alias("longest"), F.coalesce("best.longest_at", F.lit(-1)).alias("longest_at"))


def _finder(passages):
    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([passages.value.find(shard) for shard in shards(texts)], ignore_index=True)

    return find.asNondeterministic()


def words_inside(spans: Column) -> Column:
    """Number of words in sorted spans, which may overlap."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n"),
        F.greatest(a["upto"], s["end"]).alias("upto")), lambda a: a["n"])


def judge_documents(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_hit`` (words in passages) and ``contaminated`` to what ``find_passages`` returns."""
    found = find_passages(documents, benchmark, text_column).withColumn("n_hit", words_inside(F.col("spans")))
    return found.withColumn("contaminated",
                            (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their columns."""
    return judge_documents(documents, benchmark, text_column).where(~F.col("contaminated")).select("row.*")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    documents = read_source(spark, source_dir, "documents").select("doc_id", "text")
    judged = judge_documents(documents, read_source(spark, source_dir, "benchmark"))
    return judged.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                         "longest", "longest_at")
