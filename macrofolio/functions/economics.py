"""Economic formulas and status labels shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Status values exactly as they appear in the project register.
ACTIVE = "Implementación"
CLOSED = "Cerrado"
CANCELLED = "Cancelado"

# Weights of the two components of a risk index.
UNEMPLOYMENT_WEIGHT = 0.4
PRICE_WEIGHT = 0.6


def is_active(status: Column) -> Column:
    """Check whether a project is in implementation. Sensitive to case, accents and whitespace."""
    return status == ACTIVE


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change, or null unless ``previous`` is positive. NaN propagates."""
    return when(previous > 0, (current - previous) / previous * 100)


def risk_index(unemployment_rate: Column, price_pressure: Column) -> Column:
    """Return the weighted sum of unemployment and price pressure, or null if either is null."""
    return unemployment_rate * UNEMPLOYMENT_WEIGHT + price_pressure * PRICE_WEIGHT


def simple_risk_index(unemployment_rate: Column, cpi_value: Column) -> Column:
    """Compute the headline risk index using the CPI level, treating null inputs as 0."""
    zero = lit(0.0)
    return risk_index(
        coalesce(unemployment_rate, zero), coalesce(cpi_value, zero) / 100
    )
