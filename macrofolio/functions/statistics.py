"""Statistical expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    get,
    shiftright,
    stddev_pop,
    try_divide,
    when,
)


def has_variation(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) != F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null for a constant input, where ``corr`` would raise."""
    std_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_variation(x) & has_variation(y), try_divide(covar_pop(x, y), std_product)
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Nulls propagate."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def array_median(ascending: Column) -> Column:
    """Return the median of a sorted array of non-null values, or null if it is empty."""
    size = F.size(ascending)
    lower, upper = (get(ascending, shiftright(n, 1)) for n in (size - 1, size))
    return (lower + upper) / 2
