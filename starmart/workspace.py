"""Where jobs keep the tables they write.

The cluster names a shared, fault-tolerant folder in ``spark.checkpoint.dir``;
every written table and every streaming progress record lives under it, so a
lost executor or a restarted job finds its state again. Nothing is written to
machine-local folders.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

_ROOT = "starmart"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Also makes it the SparkContext checkpoint directory when that is unset,
    so ``DataFrame.checkpoint()`` writes to the same place.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured is None and current is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables")
    if current is None:
        sc.setCheckpointDir(configured)
    base = configured if configured is not None else os.path.dirname(current)
    return base.rstrip("/")


def source_tag(source: str) -> str:
    """Short stable name for a source location, used to key derived tables."""
    location = source.rstrip("/") if "://" in source else os.path.abspath(source)
    name = os.path.basename(location) or "source"
    digest = hashlib.sha1(location.encode()).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{safe}-{digest}"


def area(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder, e.g. ``area(spark, 'warehouse', tag)``."""
    return "/".join([shared_dir(spark), _ROOT, *parts])
