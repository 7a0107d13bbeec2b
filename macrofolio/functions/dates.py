"""Parse timestamps and years from strings.

All results are timezone-naive, so they do not depend on the session time zone.
Unparseable strings and invalid dates return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    substring,
    upper,
    when,
)

from macrofolio.functions.text import matches, anchor_pattern

YEAR = "[0-9]{4}"
QUARTER = f"{YEAR}Q[1-4]"
MONTH = f"{YEAR}-(?:0[1-9]|1[0-2])"

_DATETIME_FIELD = "[0-9]{1,2}+"
_CALENDAR_YEAR = f"(?!0000){YEAR}"
_YEAR_FIRST_DATE = (
    f"{_CALENDAR_YEAR}(?:-{_DATETIME_FIELD}-|/{_DATETIME_FIELD}/){_DATETIME_FIELD}"
)
_TIME = (
    rf"[ T]{_DATETIME_FIELD}:{_DATETIME_FIELD}(?::{_DATETIME_FIELD}(?:\.[0-9]++)?+)?+"
)
_ZONE = f"Z|[+-]{_DATETIME_FIELD}(?::?{_DATETIME_FIELD})?"
# A zone offset is only valid after a time, not after a date alone.
_YEAR_FIRST_TIMESTAMP = rf"\s*+({_YEAR_FIRST_DATE}(?:{_TIME}|(?!\S)))(?:{_ZONE})?\s*+"

_MONTH_FIRST_DATE = f"({_DATETIME_FIELD})/({_DATETIME_FIELD})/({_CALENDAR_YEAR})"
_TIMESTAMP_24H = rf"\s*+{_MONTH_FIRST_DATE} ({_DATETIME_FIELD}:{_DATETIME_FIELD}:{_DATETIME_FIELD})\s*+"
_TIMESTAMP_12H = rf"\s*+{_MONTH_FIRST_DATE} ((?:1[0-2]|0?[1-9]):{_DATETIME_FIELD}:{_DATETIME_FIELD}) [AaPp][Mm]\s*+"
_TIMESTAMP_24H_LENGTH = len("MM/DD/YYYY hh:mm:ss")
_SLASH_DATE = rf"\s*+{_MONTH_FIRST_DATE}(?:{_TIME}(?: [AaPp][Mm])?)?\s*+"
_DOTTED_DATE = rf"\s*+({_DATETIME_FIELD})\.({_DATETIME_FIELD})\.({_CALENDAR_YEAR})\s*+"


def parse_year_first(text: Column) -> Column:
    """Parse ``2020-01-31`` or ``2020/1/31`` with an optional time, ignoring any zone offset."""
    local_timestamp = regexp_extract(text, anchor_pattern(_YEAR_FIRST_TIMESTAMP), 1)
    return replace(local_timestamp, lit("/"), lit("-")).try_cast("timestamp_ntz")


def _reorder_groups(text: Column, pattern: str, replacement: str) -> Column:
    """Reorder capture groups. Non-matching text leaves them empty, so it casts to a null date."""
    return regexp_replace(text, anchor_pattern(f"{pattern}|(?s:.*+)"), replacement)


def _parse_month_first(text: Column, pattern: str) -> Column:
    return _reorder_groups(text, pattern, "$3-$1-$2 $4").try_cast("timestamp_ntz")


def parse_month_first_12h(text: Column) -> Column:
    """Read ``12/31/2020 01:30:00 PM``."""
    half_day_offset = upper(text).contains("PM").cast("int") - text.contains(
        " 12:"
    ).cast("int")
    return _parse_month_first(text, _TIMESTAMP_12H) + half_day_offset * expr(
        "INTERVAL 12 HOURS"
    )


def parse_month_first_24h(text: Column) -> Column:
    """Read the fixed-width field ``12/31/2020 13:30:00``.

    Whatever follows the field is ignored, so a trailing ``PM`` does not shift the hour.
    """
    return _parse_month_first(substring(text, 1, _TIMESTAMP_24H_LENGTH), _TIMESTAMP_24H)


def parse_year_last(text: Column) -> Column:
    """Parse ``12/31/2020`` (with an optional time) or ``31.12.2020`` as a date."""
    return coalesce(
        _reorder_groups(text, _SLASH_DATE, "$3-$1-$2").try_cast("date"),
        _reorder_groups(text, _DOTTED_DATE, "$3-$2-$1").try_cast("date"),
    )


def extract_slash_date_year(text: Column) -> Column:
    """Extract the year field from a slash-delimited, month-first date.

    The result is not cleaned: it includes any trailing time and is empty if the field is missing.
    """
    return split_part(text, lit("/"), lit(3))


def parse_four_digit_year(text: Column) -> Column:
    """Parse a four-digit year as an integer; return null for any other text."""
    return when(matches(text, YEAR), text.try_cast("int"))
