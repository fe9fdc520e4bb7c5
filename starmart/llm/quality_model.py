"""Quality of a text, learned by gradient-boosted trees over its statistics.

Statistics are cut into bins once, so a tree is grown from histograms of gradients
rather than from sorted values. All trees have the same depth and are laid out in
flat arrays: a whole batch of texts walks down a tree with a few numpy operations.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import shards
from starmart.sources.tables import read_source

# Labelled texts to learn from: those whose ids have the smallest hashes. Bounds the learner's memory.
MOST_SAMPLES = 20_000
TREES, DEPTH, BINS = 80, 4, 64
RATE = 0.15
# Added to the sum of second derivatives in each node, and the least sum a leaf may have.
PENALTY, LEAST_WEIGHT = 1.0, 1.0
# Texts that score at least this much count as good.
GOOD_SCORE = 0.3

CHARACTERS = {
    "capitals": "A-Z", "small letters": "a-z", "beyond ASCII": "\u0080-\U0010ffff", "digits": "0-9",
    "symbols": r"#*$%&|<>@=+^~\\{}\[\]_/", "exclamation marks": "!", "line ends": "\n",
}
STATISTICS = ["characters", "words", "word length", "lines", "repeated lines", "distinct words", "commonest word",
              "long words", "sentence ends", *CHARACTERS]
BYTES = {name: bytes(b for b in range(256) if re.match(f"[{chars}]", chr(b))) for name, chars in CHARACTERS.items()}


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; counts of lengths as logarithms, all else as shares."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    size, n = max(1, len(data)), max(1, len(words))
    counts = Counter(words)
    commonest = max(counts.values(), default=0)
    return [
        np.log1p(len(data)), np.log1p(len(words)), (len(data) - data.count(b" ")) / n, np.log1p(len(lines)),
        1 - len(set(lines)) / len(lines), len(counts) / n, commonest / n, sum(map((20).__lt__, map(len, counts))) / n,
        (data.count(b". ") + data.count(b".\n")) / n,
        *[(len(data) - len(data.translate(None, some))) / size for some in BYTES.values()]]


def statistics_of(texts: list[str | None]) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], np.float64).reshape(-1, len(STATISTICS))


class Trees(NamedTuple):
    """Boosted trees as arrays (trees x nodes); the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(values), self.start)
        rows = np.arange(len(values))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (values[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow_trees(values: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees to rows of statistics and 0/1 labels. Without both labels, all scores equal their share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    features, inner = values.shape[1], 2 ** DEPTH - 1
    start = float(np.log(share / (1 - share)))
    trees = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), start)
    if len(np.unique(labels)) < 2:
        return trees
    # Bin b of a feature holds the values above limits[b - 1] up to limits[b].
    limits = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T
    bins = np.stack([np.searchsorted(edge, column) for edge, column in zip(limits, values.T, strict=True)], axis=1)
    cells = bins + np.arange(features) * BINS
    total = np.full(len(values), start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slopes, weights = labels - chance, chance * (1 - chance)
        node = np.zeros(len(values), np.int64)
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * features * BINS + cells).ravel()
            below = [np.bincount(at, np.repeat(x, features), nodes * features * BINS).reshape(
                nodes, features, BINS).cumsum(axis=2) for x in (slopes, weights)]
            whole = [x[:, :, -1:] for x in below]
            gain = sum(g ** 2 / (h + PENALTY) for g, h in (below, [w - b for w, b in zip(whole, below, strict=True)]))
            gain -= whole[0] ** 2 / (whole[1] + PENALTY)
            gain[(below[1] < LEAST_WEIGHT) | (whole[1] - below[1] < LEAST_WEIGHT)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            useful = gain[np.arange(nodes), feature, cut] > 1e-9
            trees.feature[tree, first:first + nodes] = feature
            trees.limit[tree, first:first + nodes] = np.where(useful, limits[feature, cut], np.inf)
            own = node - first
            node = 2 * node + 1 + (values[np.arange(len(values)), feature[own]] > trees.limit[tree, node])
        leaf = node - inner
        sums = [np.bincount(leaf, x, inner + 1) for x in (slopes, weights)]
        trees.leaf[tree] = RATE * sums[0] / (sums[1] + PENALTY)
        total += trees.leaf[tree][leaf]
    return trees


def learn_quality(documents: DataFrame, labels: DataFrame, most_samples: int = MOST_SAMPLES) -> Trees:
    """Trees learned from ``labels`` (doc_id, quality), on at most ``most_samples`` labelled ids.

    Null ids and labels are left out; an id with both labels counts by their mean, rounded.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.round(F.avg("quality")).alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_samples)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch.quality, "found": list(statistics_of(batch.text))})

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select(
        "text", "quality").mapInPandas(measure, "quality double, found array<double>").toPandas()
    found = np.array(rows.found.tolist(), np.float64).reshape(-1, len(STATISTICS))
    order = np.lexsort((*found.T, rows.quality))
    return grow_trees(found[order], rows.quality.to_numpy(np.float64)[order])


def score_quality(documents: DataFrame, trees: Trees, text_column: str = "text") -> DataFrame:
    """``row`` (the document as it came) and ``score``, 0 to 1; null texts score like empty ones."""
    model = documents.sparkSession.sparkContext.broadcast(tuple(trees))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trees = Trees(*model.value)
        for texts in batches:
            yield pd.Series(np.concatenate([trees.score(statistics_of(shard)) for shard in shards(texts)]))

    return documents.select(F.struct("*").alias("row")).withColumn("score", score.asNondeterministic()(F.col("row")[text_column]))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = read_source(spark, source_dir, "documents").select("doc_id", "text")
    tested = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trees = learn_quality(documents, read_source(spark, source_dir, "labels").where(~tested))
    scored = score_quality(documents.withColumn("held_out", F.coalesce(tested, F.lit(False))), trees)
    return scored.select("row.doc_id", "row.held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
