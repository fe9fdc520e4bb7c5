"""Languages of a text as a mixture, fitted by expectation-maximisation.

Each known language is a distribution over short runs of letters. A text is taken as
a mixture of languages, and expectation-maximisation finds the shares that make its
runs most likely. The search starts with the likeliest languages, drops the weakest one at a
time, and keeps the set with the best likelihood after a penalty for each language,
so a quotation doesn't count as noise nor noise as a second language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import shards
from starmart.sources.tables import read_source

# Letters in a run, and the number of classes that runs are hashed to.
RUN_LETTERS = 3
CLASSES = 1 << 15
# Added to each class's count, as a share of the language's mean count.
SMOOTHING = 0.1
# Languages that a text's mixture is sought among: those that would each explain the whole text best.
CANDIDATES = 6
# Rounds of expectation-maximisation over these, and after each one that is dropped.
ROUNDS, FURTHER_ROUNDS = 10, 4
# Characters whose mixtures are sought at once: each of their runs takes a row of numbers for the candidates.
MIXTURE_CHARS = 250_000
UNKNOWN = "und"

# Class of each UTF-8 byte: lower case for letters, one value for all that is no letter.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def only_words(text: Column) -> Column:
    """The text with a space for all between its words; empty for null and for texts without any letter.

    Marks belong to the letter before them, but not to a symbol.
    """
    return F.when(F.rlike(text, F.lit(r"\p{L}")), F.regexp_replace(text, r"[^\p{L}\p{M}]+\p{M}*", " ")).otherwise("")


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text, class) for every run of letters, word starts and ends included."""
    joined = [b" " + (t or "").lower().encode().translate(LETTERS) + b" " for t in texts]
    sizes = np.fromiter(map(len, joined), np.int64, len(joined))
    data = np.frombuffer(b"".join(joined), np.uint8)
    owner = np.repeat(np.arange(len(joined), dtype=np.int32), sizes)
    runs = np.zeros(max(0, len(data) - RUN_LETTERS + 1), np.uint32)
    for i in range(RUN_LETTERS):
        runs = runs << np.uint32(8) | data[i:i + len(runs)]
    # Runs need a letter in the middle and one text.
    inside = (data[1:1 + len(runs)] != 32) & (owner[:len(runs)] == owner[RUN_LETTERS - 1:])
    runs = runs[inside] * np.uint32(2654435761) >> np.uint32(32 - CLASSES.bit_length() + 1)
    return owner[:len(inside)][inside], runs


def run_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, class, count), sorted by text."""
    owner, runs = letter_runs(texts)
    pairs, counts = np.unique(owner.astype(np.int64) * CLASSES + runs, return_counts=True)
    return pairs // CLASSES, pairs % CLASSES, counts


def mixtures(texts: list[str | None], logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each language (texts x languages), and which texts have letters.

    ``logs`` holds each language's log probability of each class.
    """
    texts_n, languages = len(texts), min(len(logs), CANDIDATES)
    owner, runs, counts = run_counts(texts)
    total = np.bincount(owner, counts, texts_n)
    alone = np.stack([np.bincount(owner, counts * log[runs], texts_n) for log in logs], axis=1)
    candidates = np.sort(np.argsort(-alone, axis=1, kind="stable")[:, :languages], axis=1)
    likely = np.exp(logs[candidates[owner], runs[:, None]])
    firsts = np.searchsorted(owner, np.arange(texts_n))
    filled = total > 0

    def summed(values: np.ndarray) -> np.ndarray:
        out = np.zeros((texts_n, *values.shape[1:]))
        out[filled] = np.add.reduceat(values, firsts[filled], axis=0) if filled.any() else 0
        return out

    active = np.ones((texts_n, languages), bool)
    best = np.full(texts_n, -np.inf)
    chosen = np.zeros((texts_n, languages))
    shares = np.full((texts_n, languages), 1 / languages)
    for left in range(languages, 0, -1):
        for _ in range(ROUNDS if left == languages else FURTHER_ROUNDS if left > 1 else 1):
            part = likely * shares[owner]
            chance = part.sum(axis=1)
            shares = summed(part * (counts / chance)[:, None]) / np.maximum(total, 1)[:, None]
        chance = (likely * shares[owner]).sum(axis=1)
        # Each further language costs half the logarithm of the text's length.
        score = summed(counts * np.log(np.maximum(chance, 1e-300))) - left * np.log(np.maximum(total, 1)) / 2
        better = filled & (score > best)
        best[better], chosen[better] = score[better], shares[better]
        weakest = np.where(active, shares, np.inf).argmin(axis=1)
        active[np.arange(texts_n), weakest] = False
        shares = np.where(active, np.maximum(shares, 1e-9), 0)
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)
    found = np.zeros((texts_n, len(logs)))
    np.put_along_axis(found, candidates, chosen, axis=1)
    return found, filled


def learn_languages(documents: DataFrame, text_column: str = "text", language_column: str = "lang"
                    ) -> tuple[list[str], np.ndarray]:
    """Names and log probabilities of all languages that a text with a letter is labelled with.

    Runs are counted per language within each task, so what is shuffled and what reaches the driver
    is at most ``CLASSES`` counts for each language, however many texts there are.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, group in batch.groupby("language"):
                total = sums.setdefault(language, np.zeros(CLASSES, np.int64))
                for shard in shards(group.text):
                    total += np.bincount(letter_runs(shard)[1], minlength=CLASSES)
        for language, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"language": language, "run": used.astype(np.int32), "n": total[used]})

    labelled = documents.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).where(
        F.col("language").isNotNull() & F.col("text").isNotNull())
    words = labelled.withColumn("text", only_words(F.col("text"))).where("text <> ''")
    sums = words.mapInPandas(count, "language string, run int, n bigint")
    found = sums.groupBy("language", "run").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found.language.unique())
    counts = np.zeros((len(names), CLASSES))
    counts[pd.Categorical(found.language, names).codes, found.run] = found.n
    counts += SMOOTHING * np.maximum(1, counts.sum(axis=1, keepdims=True)) / CLASSES
    return names, np.log(counts / counts.sum(axis=1, keepdims=True))


def identify(documents: DataFrame, names: list[str], logs: np.ndarray, text_column: str = "text") -> DataFrame:
    """``row`` (the document as it came), ``languages`` (the set found, largest share first) and their ``shares``.

    Both are empty for null texts and those without letters, or if no language was learned.
    """
    model = documents.sparkSession.sparkContext.broadcast((np.array(names, object), logs))

    @F.pandas_udf("languages array<string>, shares array<double>")
    def mixture(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, logs = model.value
        for texts in batches:
            languages, shares = [], []
            for shard in shards(texts, MIXTURE_CHARS):
                found = mixtures(shard, logs)[0] if len(names) else np.zeros((len(shard), 0))
                for row in found:
                    order = np.argsort(-row, kind="stable")[:np.count_nonzero(row)]
                    languages.append(names[order].tolist())
                    shares.append(row[order].tolist())
            size = len(texts)
            yield pd.DataFrame({"languages": languages[:size], "shares": shares[:size]})

    found = documents.select(F.struct("*").alias("row")).withColumn(
        "found", mixture.asNondeterministic()(only_words(F.col("row")[text_column])))
    return found.select("row", "found.languages", "found.shares")


def main_language() -> tuple[Column, Column]:
    """Language with the largest share, "und" if there is none, and that share."""
    return (F.coalesce(F.get("languages", F.lit(0)), F.lit(UNKNOWN)),
            F.coalesce(F.get("shares", F.lit(0)), F.lit(0.0)))


def name_languages(documents: DataFrame, training: DataFrame, text_column: str = "text",
                   language_column: str = "lang") -> DataFrame:
    """The documents with a letter, with the main language found where ``language_column`` is null.

    Null and empty texts go, repeated rows stay. If ``training`` has no labelled text, languages stay null.
    """
    found = identify(documents, *learn_languages(training, text_column, language_column), text_column)
    language = F.coalesce(F.col("row")[language_column], F.get("languages", F.lit(0)))
    return found.where(F.rlike(F.col("row")[text_column], F.lit(r"\p{L}"))).select(
        F.col("row").withField(language_column, language).alias("row")).select("row.*")


def learning_part(documents: DataFrame) -> DataFrame:
    """Two thirds of the documents, chosen by id; the others can test what is learned."""
    return documents.where(fold() != 1)


def fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main language of every document, learned from two thirds of them."""
    documents = read_source(spark, source_dir, "documents").select("doc_id", "text", "lang")
    names, logs = learn_languages(learning_part(documents))
    language, share = main_language()
    found = identify(documents.select("doc_id", "text"), names, logs)
    return found.select("row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 3 == 1, F.lit(False)).alias(
        "held_out"), language.alias("lang_pred"), share.alias("score"), "languages", "shares")
