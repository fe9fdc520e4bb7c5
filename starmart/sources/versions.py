"""Tables that change together, all at once.

Each change is written to a new folder. A line added to a log afterwards names
the folders that make up the new state, so readers see the old state or the new
one, a stopped job leaves no trace in either, and running it again starts from
the state before. Old folders are left to the storage's retention rules.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = "written_at bigint, state string"


class Versions:
    """The states of the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> dict | None:
        """The state published last."""
        try:
            row = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.root}/_log").orderBy(F.desc("written_at")).first()
        except AnalysisException:
            return None
        return json.loads(row.state) if row else None

    def new_folder(self) -> str:
        return f"{self.root}/{uuid.uuid4().hex}"

    def publish(self, state: dict) -> None:
        row = (time.time_ns(), json.dumps(state))
        self.spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_log")
