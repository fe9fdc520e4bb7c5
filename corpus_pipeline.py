"""Turn crawled documents into token ids for language-model training.

Each stage reads what the one before it has written, as Parquet in the shared
folder, so a lost executor or a restart never goes back to the crawl.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import stages
from starmart.sources.tables import read_source
from starmart.workspace import area

STAGES = [
    ("language ID", stages.keep_known_languages),
    ("line dedup", stages.without_boilerplate),
    ("SimHash near-dedup", stages.one_of_each_group),
    ("benchmark decontamination", stages.without_benchmark_texts),
    ("byte-level BPE encoding and decoding", stages.encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last one's table."""
    docs = read_source(spark, sf_dir, "documents")
    folder = area(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
