"""Column functions: natural keys, epoch parsing, text normalisation, labels.

All are built from Spark's own expressions, so they stay inside whole-stage
code generation and behave the same under any session time zone or ANSI mode.
"""

from starmart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    age_band,
    epoch_seconds,
    epoch_text_to_date,
    epoch_text_to_day,
    in_calendar,
    zero_pad,
)
from starmart.functions.keys import natural_key, natural_key_text
from starmart.functions.text import (
    ascii_alnum_lower,
    collapse_spaces_lower,
    join_list,
    normalize_token,
)

__all__ = [
    "CALENDAR_END", "CALENDAR_START", "age_band", "epoch_seconds", "epoch_text_to_date",
    "epoch_text_to_day", "in_calendar", "zero_pad", "natural_key", "natural_key_text",
    "ascii_alnum_lower", "collapse_spaces_lower", "join_list", "normalize_token",
]
