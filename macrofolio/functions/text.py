"""String normalization for codes, names and labels."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    trim,
    upper,
    when,
)

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)

# Missing-value placeholders used in the source data, in normalized form.
PLACEHOLDERS = ("NULL", "NA", "")


def trim_unicode_spaces(text: Column | str) -> Column:
    """Trim leading and trailing Unicode space separators."""
    # Fast path: ASCII text can only contain plain spaces, which Spark trims several times faster.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, trim(text)).otherwise(btrim(text, lit(SPACE_SEPARATORS)))


def normalize(text: Column | str) -> Column:
    """Trim and uppercase a code for use in comparisons and join keys."""
    return upper(trim_unicode_spaces(text))


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to the entire string. Avoids ``$``, which allows a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Nulls propagate."""
    return text.rlike(anchor_pattern(pattern))


def normalizes_to(text: Column, values: Sequence[str]) -> Column:
    """Check whether the normalized text is in ``values``.

    Optimized for long strings that rarely match.
    """
    is_candidate = matches(
        text, rf"\p{{Zs}}*+(?iu:{'|'.join(map(re.escape, values))})\p{{Zs}}*+"
    )
    return is_candidate & normalize(text).isin(*values)


def normalize_name(text: Column | str) -> Column:
    """Uppercase a name, collapse ASCII whitespace to single spaces and trim it."""
    return trim(regexp_replace(upper(text), r"\s+", " "))


def surrogate_key(code: Column | str) -> Column:
    """Hash a normalized code into a surrogate key that any table can derive without a lookup."""
    return md5(code)
