"""Rows made up for the tests, with what real tables hold now and then: nulls, copies, ties, odd columns."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, host string, ids string"


def odd_documents(spark, texts, lang="en"):
    """Documents with the given texts, further columns whose names clash, a null id and a repeated row."""
    rows = [(i, t, lang, f"s{i % 2}", "r", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None, None, None, None)], SCHEMA)


def prose(seed: int, words: int = 120) -> str:
    """Sentences of invented words."""
    r = random.Random(seed)
    parts = ["".join(r.choice(["ba", "lo", "mi", "tu", "ren", "sho", "qua"]) for _ in range(r.randrange(1, 4)))
             for _ in range(words)]
    return " ".join(w + "." * (i % 11 == 10) for i, w in enumerate(parts))
