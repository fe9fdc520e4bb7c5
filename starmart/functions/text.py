"""Text helpers shared by the model and the analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_alnum_lower(c) -> Column:
    """Remove every character other than ASCII letters and digits, then lower-case."""
    return F.lower(F.regexp_replace(_col(c), "[^A-Za-z0-9]+", ""))


def join_list(c, sep: str = "|") -> Column:
    """Join a list of strings in order, skipping null elements.

    An empty or all-null list gives empty text; only a null list gives null.
    """
    return F.array_join(_col(c), sep)


# White space trimmed from both ends of a text: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(c) -> Column:
    """Remove surrounding white space (no regular expression involved)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def normalize_token(c) -> Column:
    """Trim surrounding white space and lower-case (Unicode)."""
    return F.lower(trim_space(c))


def collapse_spaces_lower(c) -> Column:
    """Trim, make inner runs of white space one space, lower-case (Unicode)."""
    return F.lower(F.regexp_replace(trim_space(c), r"\s+", " "))
