"""Numeric parsing and safe arithmetic helpers that never raise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, when

from macrofolio.functions.text import matches

# Stricter than Spark's cast, which also accepts Java literals such as 1.5d and 0x1p3.
_NUMBER = (
    r"\s*+[+-]?+"
    r"(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:nan|infinity|inf))"
    r"\s*+"
)
_COMMA_GROUPED = r"-?[0-9]{1,3}(?:,[0-9]{3})*+(?:\.[0-9]{1,2})?"
_DOT_GROUPED = r"-?[0-9]{1,3}(?:\.[0-9]{3})*+(?:,[0-9]{1,2})?"


def replace_commas_with_dots(text: Column | str) -> Column:
    """Replace every comma with a decimal point."""
    return replace(text, lit(","), lit("."))


def remove_spaces(text: Column | str) -> Column:
    """Remove all ASCII spaces."""
    return replace(text, lit(" "))


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number, ``nan`` or ``inf``. Nulls propagate."""
    return matches(text, _NUMBER)


def cast_validated_number(text: Column) -> Column:
    """Cast text already validated by :func:`is_number` to double."""
    # Signed NaN is the only valid format that the cast rejects.
    return coalesce(text.try_cast("double"), lit(math.nan))


def parse_number(text: Column) -> Column:
    """Parse the text as a double; return null if it is not numeric."""
    return when(is_number(text), cast_validated_number(text))


def parse_grouped_amount(text: Column) -> Column:
    """Read an amount like ``1,234,567.89`` or ``US$ 1.234.567,89``; null for other text."""
    amount = regexp_replace(remove_spaces(text), r"\AUS\$", "")
    return (
        when(matches(amount, _COMMA_GROUPED), replace(amount, lit(",")))
        .when(
            matches(amount, _DOT_GROUPED),
            replace_commas_with_dots(replace(amount, lit("."))),
        )
        .cast("double")
    )


def is_finite(number: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Nulls propagate."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def share(part: Column, total: Column) -> Column:
    """Return ``part / total``, or null unless ``total`` is positive."""
    return when(total > 0, part / total)


def round_half_away(number: Column, decimals: int) -> Column:
    """Round half away from zero.

    Uses the binary value rather than its shortest decimal representation, so 1.005 rounds to 1.0.
    """
    scale = 10.0**decimals
    return F.round(number * scale) / scale
