"""The corpus pipeline's stages: each takes the session, documents and the input folder, and returns a table.

All of them take null texts as empty, give an empty table for an empty one, and allow null and repeated ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, decontamination, language_mix, line_dedup, simhash
from starmart.sources.tables import read_source


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter, each with its language: as labelled, or else as found by what the labelled texts tell.

    Null and empty texts go. Repeated rows stay, and so does every text if none is labelled.
    """
    return language_mix.name_languages(docs, docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur across their source; repeated rows stay."""
    done = line_dedup.drop_boilerplate(docs)
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("bigint"))
    return done.select(row.alias("row")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Of repeated rows one stays.

    Texts without words are duplicates of one another.
    """
    return simhash.drop_near_duplicates(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't contain benchmark passages to speak of; texts without words and repeated rows stay."""
    return decontamination.drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text. An empty text has no ids."""
    done = byte_bpe.encode_documents(docs, byte_bpe.rank_file())
    return done.select("row.doc_id", "row.source", "row.lang", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                       "ids", (F.col("decoded") == F.coalesce("row.text", F.lit(""))).alias("restored"))
