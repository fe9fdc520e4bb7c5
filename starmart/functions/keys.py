"""Company checksum natural key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ascii_alnum_lower

NO_DATA = "no_data"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def natural_key_text(company, city, sector, fill: str = NO_DATA) -> Column:
    """Normalised text behind the checksum.

    Nulls are filled first, then the three parts are concatenated with no
    separator, everything but ASCII letters and digits is removed and the
    rest lower-cased. So case, spaces and punctuation never change the key,
    and ('ab', 'c') and ('a', 'bc') share it.
    """
    parts = [F.coalesce(_col(c), F.lit(fill)) for c in (company, city, sector)]
    return ascii_alnum_lower(F.concat(*parts))


def natural_key(company, city, sector, fill: str = NO_DATA) -> Column:
    """Unsigned CRC-32 (IEEE) of the normalised text, as bigint."""
    return F.crc32(natural_key_text(company, city, sector, fill).cast("binary"))
