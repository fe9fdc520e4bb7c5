"""Language-model scores from a probabilistic suffix tree.

The tree predicts a text character by character. A context, the characters just
before, gets a node only if what follows it diverges clearly from what follows its
longest known ending; so contexts are long where that helps and short elsewhere.
Each node's distribution is smoothed with that of its ending. The branches of the tree,
one for each pair of last characters, are grown side by side in Spark. For scoring, the
tree is a sorted table of what its nodes say about the characters seen after them. It is
sent to the texts in parts of bounded size, and each part scores the characters that
follow its branches; so the tree grows with the corpus.

A second, simpler score serves as a yardstick: words drawn independently, with
their frequencies in the corpus. Frequent words, of bounded number, are sent to all
tasks, and the counts of rare ones come by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import shards
from starmart.sources.tables import read_source
from starmart.workspace import shared_dir

# Longest context, in UTF-8 bytes.
DEPTH = 5
# A context is looked at from so many occurrences on, whatever the size of the corpus.
LEAST_COUNT = 64
# Divergence from the longest known ending, in nats, times the context's count.
LEAST_DIVERGENCE = 8.0
# Entries of the tree that are sent to the texts at once.
PART_ENTRIES = 4_000_000
# Frequent words sent to all tasks.
MOST_SENT_WORDS = 1 << 17
# Distinct words that a task counts before it passes them on.
MOST_HELD_WORDS = 200_000

SPACE, END = b" ", b"\n"
# A byte that no text has. Its entry tells how much of a node's chances is left to the node's ending.
REST = 255


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def plain_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of bytes, one space between words and END behind each text; and their sizes."""
    parts = [SPACE.join(text_words(t)) + END for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.fromiter(map(len, parts), np.int64, len(parts))


def context_grams(data: np.ndarray) -> np.ndarray:
    """Each character with the ``DEPTH`` before it, packed into one integer.

    A context reaches back to the end before the text and is 0 beyond.
    """
    data = np.concatenate([np.frombuffer(END, np.uint8), data])
    grams = data[1:].astype(np.int64)
    open_ = np.ones(len(grams), bool)
    for back in range(1, DEPTH + 1):
        before = data[max(0, 1 - back):len(data) - back]
        before = np.concatenate([np.zeros(len(grams) - len(before), np.uint8), before])
        grams |= np.where(open_, before, 0).astype(np.int64) << (8 * back)
        open_ &= before != END[0]
    return grams


def context_keys(grams: np.ndarray, depth: int) -> np.ndarray:
    """The last ``depth`` characters of each context with the character after it, marked with the depth; -1 if it is shorter."""
    keys = (grams & ((1 << 8 * (depth + 1)) - 1)) | depth << 8 * (DEPTH + 1)
    return np.where((grams >> 8 * depth & 255 > 0) | (depth == 0), keys, -1)


class Entries(NamedTuple):
    """Part of the tree: for each known context and character after it (a sorted key) the log10 of its chance."""

    keys: np.ndarray
    logs: np.ndarray
    part: int
    parts: int

    def _add(self, logs: np.ndarray, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Add the logs of those ``keys`` that have an entry; returns which."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (keys >= 0)
        logs[places[known]] += self.logs[at[known]]
        return known

    def score(self, texts: list[str | None]) -> np.ndarray:
        """log10 probability of the characters in each text that this part stands for."""
        data, sizes = plain_stream(texts)
        if not len(data):
            return np.zeros(0)
        grams, place = np.unique(context_grams(data), return_inverse=True)
        logs = np.zeros(len(grams))
        left = np.flatnonzero((grams >> 8 & 0xFFFF) % self.parts == self.part)
        for depth in range(DEPTH, -1, -1):
            keys = context_keys(grams[left], depth)
            known = self._add(logs, left, keys)
            left, keys = left[~known], keys[~known]
            # What a known context leaves to its ending for characters never seen after it.
            self._add(logs, left, keys | REST)
        return np.add.reduceat(logs[place], np.cumsum(sizes) - sizes)


def _node(seen: np.ndarray, counts: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Chances of all characters after a context, and the logs of those seen and of the rest; None if its ending does as well."""
    n, followers = counts.sum(), len(seen)
    if (counts * np.log(counts / n / ending[seen])).sum() < LEAST_DIVERGENCE:
        return None
    chances = followers * ending
    chances[seen] += counts
    chances /= n + followers
    return chances, np.log10(np.append(chances[seen], followers / (n + followers)))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys from 0 on, sorted, with the sums of their counts."""
    found, place = np.unique(keys, return_inverse=True)
    sums = np.bincount(place, counts, len(found))
    return found[found >= 0], sums[found >= 0]


def grow(grams: np.ndarray, counts: np.ndarray, endings: dict[int, np.ndarray], depths: range
         ) -> tuple[np.ndarray, np.ndarray]:
    """Keys and logs of the nodes of ``depths``; ``endings`` has the chances after known shorter contexts and gets the new ones."""
    all_keys, all_logs = [], []
    for depth in depths:
        keys, n = _summed(context_keys(grams, depth), counts)
        starts = np.flatnonzero(np.diff(keys >> 8, prepend=-1))
        ends = np.append(starts[1:], len(keys))
        often = np.add.reduceat(n, starts) >= LEAST_COUNT if len(starts) else starts > 0
        for start, end in zip(starts[often].tolist(), ends[often].tolist(), strict=True):
            context = int(keys[start]) >> 8
            shorter = next(endings[k] for k in (context & (1 << 8 * d) - 1 | d << 8 * DEPTH for d in range(depth - 1, -1, -1))
                           if k in endings)
            if found := _node(keys[start:end] & 255, n[start:end], shorter):
                endings[context] = found[0].astype(np.float32)
                all_keys += [keys[start:end], [context << 8 | REST]]
                all_logs.append(found[1])
    return (np.concatenate(all_keys), np.concatenate(all_logs)) if all_keys else (np.zeros(0, np.int64), np.zeros(0))


def learn_tree(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The tree's entries (``key`` and ``log``), from all contexts of the texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in shards(batch.text):
                grams, n = np.unique(context_grams(plain_stream(shard)[0]), return_counts=True)
                yield pd.DataFrame({"gram": grams, "n": n})

    grams = documents.select(F.col(text_column).alias("text")).mapInPandas(count, "gram bigint, n bigint").groupBy(
        "gram").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    # The shortest contexts have 65,536 grams at most; all branches start from them.
    short = grams.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("gram")).agg(F.sum("n").alias("n")).toPandas()
    root = np.ones(256)
    np.add.at(root, short.gram.to_numpy(np.int64) & 255, short.n)
    root /= root.sum()
    endings = {0: root}
    trunk = grow(short.gram.to_numpy(np.int64), short.n.to_numpy(), endings, range(1, 2))
    first = pd.DataFrame({"key": np.append(np.arange(REST), trunk[0]), "log": np.append(np.log10(root[:REST]), trunk[1])})

    def branch(group: pd.DataFrame) -> pd.DataFrame:
        keys, logs = grow(group.gram.to_numpy(), group.n.to_numpy(), dict(endings), range(2, DEPTH + 1))
        return pd.DataFrame({"key": keys, "log": logs})

    tail = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    branches = grams.groupBy(tail.alias("tail")).applyInPandas(branch, "key bigint, log double")
    return documents.sparkSession.createDataFrame(first, "key bigint, log double").unionByName(branches).checkpoint(eager=True)


def tree_parts(entries: DataFrame, most: int = PART_ENTRIES) -> Iterator[Entries]:
    """The tree in parts of about ``most`` entries. Nodes of the shortest contexts are in every part."""
    parts = 1 + entries.count() // most
    depth = F.shiftright("key", 8 * (DEPTH + 1))
    for part in range(parts):
        tail = F.shiftright("key", 8).bitwiseAND(0xFFFF)
        # Arrow keeps rows as plain numbers on the way.
        rows = entries.where((depth < 2) | (tail % parts == part)).select("key", F.col("log").cast("float")).toArrow()
        keys, logs = rows["key"].to_numpy(), rows["log"].to_numpy()
        order = np.argsort(keys)
        yield Entries(keys[order], logs[order], part, parts)


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n) over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch.text:
                counts.update(text_words(text))
                if len(counts) > MOST_HELD_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts = Counter()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return documents.select(F.col(text_column).alias("text")).mapInPandas(count, "word binary, n bigint").groupBy(
        "word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int) -> dict[bytes, int]:
    """The most frequent words with their counts, ``most`` at most."""
    size = F.floor(8 * F.log2("n"))
    sizes = words.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, None
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    if least is None:
        return {}
    rows = words.where(size >= least).toPandas()
    return dict(zip(map(bytes, rows.word), rows.n.tolist(), strict=True))


def _scorer(part):
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([Entries(*part.value).score(shard) for shard in shards(texts)]))

    return score.asNondeterministic()


def score_texts(documents: DataFrame, training: DataFrame, text_column: str = "text",
                most_sent: int = MOST_SENT_WORDS, most_entries: int = PART_ENTRIES) -> DataFrame:
    """Each document by the suffix tree and by single words, both learned from ``training``.

    Returns ``row`` (the document without its text), ``score`` and ``base_score`` (log10 probabilities),
    ``n_tokens``, ``n_known`` and ``train_tokens``. A token is a word in lower case or the end of a text. For
    ``base_score`` its chance is its count in the training texts plus one, divided by all their tokens and
    distinct tokens plus one; ``n_known`` tokens occur there. A null text is an empty one.
    """
    shared_dir(documents.sparkSession)
    words = count_words(training, text_column).checkpoint(eager=True)
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    ends = training.count()
    tokens, kinds = known.n + ends, known.kinds + (ends > 0)
    scale = float(np.log10(tokens + kinds + 1))
    context = documents.sparkSession.sparkContext
    parts = tree_parts(learn_tree(training, text_column), most_entries)
    shared = context.broadcast((frequent_words(words, most_sent), tuple(next(parts))))

    @F.pandas_udf("score double, n_tokens bigint, n_known bigint, logs double, "
                  "rare array<struct<word:binary,times:bigint>>")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        frequent, tree = shared.value[0], Entries(*shared.value[1])
        for texts in batches:
            rows = []
            for text in texts:
                found = text_words(text)
                counts = np.fromiter(map(frequent.get, found, repeat(0)), np.int64, len(found))
                rare = Counter(found[i] for i in np.flatnonzero(counts == 0).tolist())
                rows.append((len(found) + 1, np.count_nonzero(counts) + (ends > 0),
                             np.log10(counts[counts > 0] + 1).sum() + np.log10(ends + 1),
                             [{"word": w, "times": n} for w, n in rare.items()]))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs", "rare"])
            out.insert(0, "score", np.concatenate([tree.score(shard) for shard in shards(texts)]))
            yield out

    text = F.col("row")[text_column]
    # The same text has the same rare words and the same score, so its hash can stand for the row.
    found = documents.select(F.struct("*").alias("row")).select(
        F.col("row").dropFields(text_column).alias("row"), F.xxhash64(text, F.length(text)).alias("key"),
        look_up.asNondeterministic()(text).alias("found")).checkpoint(eager=True)
    shared.unpersist()
    for part in parts:
        # One part is in memory at a time.
        further = context.broadcast(tuple(part))
        scores = documents.select(F.xxhash64(text_column, F.length(text_column)).alias("key"),
                                  _scorer(further)(text_column).alias("score")).groupBy("key").agg(
            F.max("score").alias("score")).withColumnRenamed("key", "scored")
        total = F.col("found.score") + F.col("score")
        found = found.join(scores, F.col("key") == F.col("scored")).select(
            "row", "key", F.col("found").withField("score", total).alias("found")).checkpoint(eager=True)
        further.unpersist()
    rare = found.select("key", F.explode("found.rare").alias("at")).select("key", "at.word", "at.times").join(
        words, "word").groupBy("key", "word").agg(F.max(F.struct("times", "n")).alias("at"))
    sums = rare.groupBy("key").agg(F.sum("at.times").alias("more"),
                                   F.sum(F.col("at.times") * F.log10(F.col("at.n") + 1)).alias("more_logs"))
    nothing = F.lit(0)
    return found.join(sums, "key", "left").select(
        "row", "found.score", "found.n_tokens", (F.col("found.n_known") + F.coalesce("more", nothing)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("found.logs") + F.coalesce("more_logs", nothing) - F.col("found.n_tokens") * scale).alias("base_score"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document by the tree and by single words, learned from six sevenths of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    documents = read_source(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_texts(documents.withColumn("held_out", F.coalesce(fold == 2, F.lit(False))), documents.where(fold != 2))
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
