"""Boilerplate lines, found by how often they recur within one site.

A menu entry or licence notice stands on many pages of its host, but hardly
anywhere else. For each host the pages that contain a line are counted and
divided by the host's pages; lines above a ratio are dropped from its texts.
Copies of a text count as one page, or an article with many copies would lose
its lines in all of them.
Counts are added up per host and line before they are shuffled, so a host that
holds most of the corpus is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_source

# A line goes when more than this share of the host's pages has it, and at least so many pages. Template
# lines of a site's sections stand on a few hundredths of its pages, sentences of articles on far fewer.
BOILERPLATE_RATIO = 0.01
LEAST_PAGES = 5


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """Compared form of a line: without white space around it."""
    return F.xxhash64(F.trim(F.translate(line, "\t\r", "  ")))


def has_text(line: Column) -> Column:
    return F.rlike(line, F.lit(r"\S"))


def boilerplate_lines(pages: DataFrame, ratio: float = BOILERPLATE_RATIO,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, lines): per host the keys of its boilerplate lines.

    ``pages`` has columns host and text. As each line is on a share of the host's pages above
    ``ratio``, a host has at most its mean number of lines per page divided by ``ratio``.
    """
    keys = F.array_distinct(F.transform(F.filter(text_lines(F.col("text")), has_text), line_key))
    # Copies are told by their hash; the keys of their lines are the same.
    pages = pages.select("host", F.xxhash64("text", F.length("text")).alias("copy"), keys.alias("keys")).groupBy(
        "host", "copy").agg(F.any_value("keys").alias("keys"))
    counts = pages.select("host", F.explode("keys").alias("line")).groupBy("host", "line").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_pages)
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    return counts.join(totals, "host").where(F.col("n") > ratio * F.col("pages")).groupBy("host").agg(
        F.collect_list("line").alias("lines"))


def drop_boilerplate(documents: DataFrame, host_column: str = "source", text_column: str = "text",
                     ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``row`` (the document as it came), ``text`` without boilerplate lines, ``n_lines`` and ``n_dropped``.

    Lines stay in order and blank lines are kept. Null hosts count as one host. A null text stays
    null with no lines. Documents with the same text count as one page. Hosts with fewer than
    ``least_pages`` pages lose nothing.
    """
    host = F.coalesce(F.col(host_column), F.lit("")).alias("host")
    known = boilerplate_lines(documents.select(host, F.col(text_column).alias("text")), ratio, least_pages)
    marked = documents.select(F.struct("*").alias("row"), host).join(known, "host", "left").withColumn(
        "parts", text_lines(F.col("row")[text_column]))
    kept = F.when(F.col("lines").isNull(), F.col("parts")).otherwise(
        F.filter("parts", lambda x: ~(has_text(x) & F.array_contains(F.col("lines"), line_key(x)))))
    return marked.withColumn("kept", kept).select(
        "row", F.array_join("kept", "\n").alias("text"),
        F.coalesce(F.size("parts"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("parts") - F.size("kept"), F.lit(0)).cast("bigint").alias("n_dropped"))


def clean_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    done = drop_boilerplate(read_source(spark, source_dir, "documents").select("doc_id", "source", "text"))
    return done.select("row.doc_id", "row.source", "text", "n_lines", "n_dropped")
