"""Helpers for batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

# Characters of text that are worked on at once, so memory doesn't depend on Spark's batch size.
SHARD_CHARS = 1_000_000


def shards(texts: Iterable[str | None], most_chars: int = SHARD_CHARS) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about ``most_chars`` characters; a longer text is a list of its own.

    There is at least one list, be it empty.
    """
    shard, chars = [], 0
    for text in texts:
        size = len(text or "")
        if shard and chars + size > most_chars:
            yield shard
            shard, chars = [], 0
        shard.append(text)
        chars += size
    yield shard
