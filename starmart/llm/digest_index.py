"""Exact duplicates by a stored index of text digests.

The index is a Spark table with one row for each different text: its SHA-256 digest
and the id of the document that stays. It is bucketed and sorted by digest, so new
documents are compared with it by a sort-merge anti-join that moves only the new
digests, and those not found are appended. Texts themselves are never shuffled.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frequent_keys import join_counted
from starmart.sources.tables import read_source
from starmart.workspace import area

# What exact_copies returns, in SQL.
REFERENCE_SQL = Path(__file__).with_name("exact_copies.sql").read_text()


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def open_index(spark: SparkSession, table: str, folder: str, buckets: int, id_type: str = "bigint") -> str:
    """Name of the index stored in ``folder``, which becomes ``table`` in the session's catalog.

    A new folder starts an empty index. Later sessions open it with the same number of
    ``buckets``: about one for each 10 million texts, so that a bucket fits a task.
    """
    path = folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return table


def add_documents(documents: DataFrame, index: str, buckets: int, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Add documents to the index; returns each row's ``id``, ``digest``, ``keep_id``, ``copies`` and ``kept``.

    The document that came into the index first stays, and of those added together the one with the
    smallest id. ``copies`` counts the equal texts among ``documents``. Adding documents again
    changes nothing, so a job that was stopped can be run again.

    Null and empty texts are equal. A row without an id stays only if no equal text has one, and
    then ``keep_id`` is null. Rows that repeat both id and text are one document and are all marked alike.
    An empty table adds nothing and gives an empty result; further columns are ignored.
    """
    spark = documents.sparkSession
    folder = area(spark, "digests", uuid.uuid4().hex)
    documents.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest")) \
        .write.parquet(f"{folder}/documents")
    added = spark.read.parquet(f"{folder}/documents")
    added.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")) \
        .repartition(buckets, "digest").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts").repartition(buckets, "digest")

    stored = spark.table(index).hint("merge")
    texts.join(stored, "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id")) \
        .write.insertInto(index)
    stays = texts.join(spark.table(index).hint("merge"), "digest").select("digest", "keep_id", "copies")
    return join_counted(added, stays, "digest", "copies", added.count()).select(
        "id", "digest", "keep_id", "copies", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(documents: DataFrame, index: str, buckets: int, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The documents that :func:`add_documents` keeps, each once, with the columns they came with."""
    kept = add_documents(documents, index, buckets, id_column, text_column).where("kept") \
        .select("id", "digest").distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("_id"),
                            text_digest(F.col(text_column)).alias("_digest"))
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_digest") == F.col("digest"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["_id", "_digest"]).select("row.*")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of them stays, from a new index."""
    name = uuid.uuid4().hex
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = open_index(spark, f"text_digests_{name}", area(spark, "digest_index", name), buckets)
    found = add_documents(read_source(spark, source_dir, "documents"), index, buckets)
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
