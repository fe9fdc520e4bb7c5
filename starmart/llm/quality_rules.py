"""Quality rules that compare a document's make-up with that of its language.

Two histograms describe a text: its classes of characters, and how often the most
common words of its language occur among its words. Both the words and the references
are counted over all documents of a language, so any language can be judged. A text
that lies far from its reference, by Jensen-Shannon distance, is not prose. Texts too short for a stable histogram are
not judged by it. Everything is computed by Spark's own functions, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_source
from starmart.workspace import shared_dir

SPACES = " \t\n\u000b\f\r"
SYMBOLS = r"[#*$%&|<>]"
# Fewer words than this, or a greater share of words in repeated runs of words, fails outright.
LEAST_WORDS = 10
MOST_REPEATED = 0.2
RUN_WORDS = 5
# Histograms of texts with fewer words than this are not judged.
LEAST_JUDGED_WORDS = 50
# A text goes when its mean distance from its language is greater.
MOST_DISTANCE = 0.2
# A language needs so many words for a reference: chance then moves it by less than a quarter of MOST_DISTANCE.
LEAST_REFERENCE_WORDS = 5000
# A language's common words: its most frequent ones, each with at least this share of all words. Rarer words
# would add more chance than knowledge to the histogram of a short text.
COMMON_WORDS = 20
COMMON_SHARE = 0.005
CLASSES = ["white space", "capitals", "other letters", "digits", "rest"]
# Code of the first common word; that before it stands for all other words.
FIRST_CODE = 33


def text_words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare != "", F.split(bare, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>"))


def _without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _repeat_words(out: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``hashes``: words within runs that occur at least twice."""
    run = F.transform(
        F.slice("hashes", F.lit(1), F.greatest(F.lit(0), F.size("hashes") - (RUN_WORDS - 1))),
        lambda first, i: F.xxhash64(first, *[F.get("hashes", i + k) for k in range(1, RUN_WORDS)]))
    out = out.withColumn("runs", run)
    # Only texts with an equal pair of runs need to know where these are.
    placed = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    out = out.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    twice = F.filter("placed", lambda x, i: (x["run"] == F.get("placed", i - 1)["run"])
                     | F.coalesce(x["run"] == F.get("placed", i + 1)["run"], F.lit(False)))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    covered = F.aggregate(F.array_sort(F.transform(twice, lambda x: x["at"])), start, lambda a, at: F.struct(
        (a["n"] + at + RUN_WORDS - F.greatest(a["upto"], at)).alias("n"), (at + RUN_WORDS).alias("upto")),
        lambda a: a["n"])
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))


def common_words(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                 least_words: int = LEAST_REFERENCE_WORDS) -> DataFrame:
    """(language, words, shares): the common words of each language and their shares, and last that of all others.

    Words are compared in lower case and have a letter. Languages with fewer than ``least_words`` are left out,
    as are documents without a language. Counts are added up before they are shuffled.
    """
    counts = documents.where(F.col(language_column).isNotNull()).select(
        F.col(language_column).alias("language"), F.explode(text_words(F.lower(text_column))).alias("word")).groupBy(
        "language", "word").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total")).where(F.col("total") >= least_words)
    is_common = (F.col("n") >= COMMON_SHARE * F.col("total")) & F.rlike("word", F.lit(r"\p{L}"))
    entry = F.struct((-F.col("n") / F.col("total")).alias("share"), "word")
    # Only common words are gathered, at most 200; a language's other words are dropped as they come.
    listed = F.slice(F.array_sort(F.collect_list(F.when(is_common, entry))), 1, COMMON_WORDS)
    found = counts.join(F.broadcast(totals), "language").groupBy("language").agg(listed.alias("listed"))
    shares = F.transform("listed", lambda x: -x["share"])
    rest = F.aggregate(shares, F.lit(1.0), lambda a, x: a - x)
    return found.select("language", F.transform("listed", lambda x: x["word"]).alias("words"),
                        F.concat(shares, F.array(F.greatest(F.lit(0.0), rest))).alias("shares"))


def _by_language(references: DataFrame) -> DataFrame:
    """(language, references): what texts of a language are held against; those without one, against all."""
    entry = F.struct("*")
    every = references.agg(F.array_sort(F.collect_list(entry)).alias("references"))
    return references.select("language", F.array(entry).alias("references")).unionByName(
        every.select(F.lit(None).cast("string").alias("language"), "references"))


def _with_references(rows: DataFrame, references: DataFrame, language: Column) -> DataFrame:
    table = _by_language(references).withColumnRenamed("language", "known")
    return rows.join(F.broadcast(table), language.eqNullSafe(F.col("known")), "left").drop("known")


def text_statistics(documents: DataFrame, common: DataFrame, text_column: str = "text",
                    language_column: str = "lang") -> DataFrame:
    """``row`` (the document as it came) with counts and histograms of its text; a null text counts as empty.

    ``n_repeat_words`` are the words within runs of five words that occur twice or more, ``n_dup_lines`` the
    lines with a word that equal an earlier one. ``classes`` counts characters by class. ``common`` has a list
    for each language in ``common`` that the text is held against: how often each of its common words occurs,
    and last all other words.
    """
    out = _with_references(documents.select(F.struct("*").alias("row")), common.select("language", "words"),
                           F.col("row")[language_column])
    out = out.withColumn("text", F.coalesce(F.col("row")[text_column], F.lit("")))
    out = out.withColumn("words", text_words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(f"[^{SPACES}]")))
    # Common words as a string with one character for each.
    other = chr(FIRST_CODE - 1)
    codes = F.transform("references", lambda known: F.replace(F.array_join(F.transform("words", lambda w: F.char(
        F.array_position(known["words"], F.lower(w)) + (FIRST_CODE - 1))), ""), F.lit(other), F.lit("")))
    out = out.select(
        "row", "text", "references", F.array_join("words", "").alias("solid"), codes.alias("codes"), lines.alias("lines"),
        F.size("words").cast("bigint").alias("n_words"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    out = _repeat_words(out.withColumn("marks", _without(F.col("solid"), r"\p{L}+")))
    capitals = F.length(_without(F.col("solid"), r"\P{Lu}+"))
    digits = F.length("marks") - F.length(_without(F.col("marks"), "[0-9]+"))
    size = F.length("solid")

    def counted(found: Column, known: Column) -> Column:
        times = F.transform(known["words"], lambda _, i: F.length(found) - F.length(
            F.replace(found, F.char(i + FIRST_CODE), F.lit(""))))
        return F.concat(times, F.array(F.col("n_words").cast("int") - F.length(found)))

    return out.select(
        "row", "n_words", size.cast("bigint").alias("word_chars"),
        F.regexp_count("marks", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"), "n_repeat_words",
        F.array(F.length("text") - size, capitals, size - F.length("marks") - capitals, digits,
                F.length("marks") - digits).alias("classes"),
        F.zip_with("codes", "references", counted).alias("common"))


def class_shares(statistics: DataFrame, language: Column) -> DataFrame:
    """(language, classes): the share of each class of characters in a language's texts."""
    sums = [F.sum(F.col("classes")[i]) for i in range(len(CLASSES))]
    found = statistics.where(language.isNotNull()).groupBy(language.alias("language")).agg(F.array(*sums).alias("sums"))
    total = F.greatest(F.lit(1), F.aggregate("sums", F.lit(0).cast("bigint"), lambda a, x: a + x))
    return found.select("language", F.transform("sums", lambda x: x / total).alias("classes"))


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of a histogram of counts from a reference that adds up to 1."""
    total = F.aggregate(counts, F.lit(0), lambda a, x: a + x)
    own = F.transform(counts, lambda x: x / total)
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    both = F.zip_with(own, reference, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(both, F.lit(0.0), lambda a, x: a + x) / 2))


def judge_quality(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                  most_distance: float = MOST_DISTANCE) -> DataFrame:
    """Add ``distance``, ``base_failed`` and ``kept`` to the statistics of each document.

    ``distance`` is the mean of both histograms' distances from the text's language. It is null, and the
    text kept, where the text is too short to tell or its language has no reference; a text without a
    language is held against all references there are, and the nearest counts. Empty and null texts fail
    for lack of words.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select(*[c for c in documents.columns if c not in (text_column, language_column)],
                                 F.col(language_column).cast("string").alias(language_column), text_column)
    common = common_words(documents, text_column, language_column).checkpoint(eager=True)
    counted = text_statistics(documents, common, text_column, language_column).withColumn(
        "row", F.col("row").dropFields(text_column)).checkpoint(eager=True)
    language = F.col("row")[language_column]
    references = common.select("language", "shares").join(class_shares(counted, language), "language")
    distances = F.zip_with("common", "references", lambda words, known: (
        divergence(F.col("classes"), known["classes"]) + divergence(words, known["shares"])) / 2)
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = _with_references(counted, references, language).withColumn("distance", F.when(
        F.col("n_words") >= LEAST_JUDGED_WORDS, F.array_min(distances))).withColumn("base_failed", failed)
    return judged.drop("references").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= most_distance, F.lit(True)))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts behind the quality rules, and the verdict, for every document."""
    judged = judge_quality(read_source(spark, source_dir, "documents").select("doc_id", "lang", "text"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")
