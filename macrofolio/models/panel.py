"""The analysis panel: one row per country and year.

Years have four digits, so each country has at most 10,000 rows regardless of its raw row count.
This bound makes per-country windows and arrays safe in downstream jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import col, lag, when

from macrofolio.functions.economics import percent_change, risk_index
from macrofolio.models.countries import CountryLookup
from macrofolio.models.current import (
    annual_readings,
    latest_reading_agg,
    read_annual_readings,
)
from macrofolio.models.rules import INDICATORS, IndicatorSourceRules
from macrofolio.models.staging import read_indicators
from macrofolio.sources.readers import Source, read_prepared

PANEL = "panel"
MEASURES = ("unemployment_rate", "inflation_pct", "risk_index")


def economy_year_window() -> WindowSpec:
    """Return a window partitioned by country and ordered by year."""
    return Window.partitionBy("country_code").orderBy("year")


def previous_year_value(value: Column | str) -> Column:
    """Return the country's value for the prior calendar year, or null if that year is missing."""
    window = economy_year_window()
    return when(lag("year").over(window) == col("year") - 1, lag(value).over(window))


def valid_index_or_null(value: Column) -> Column:
    """Return the price index if it is positive, otherwise null."""
    return when(value > 0, value)


def valid_rate_or_null(value: Column) -> Column:
    """Return the rate if it is between 0 and 100 percent inclusive, otherwise null."""
    return when(value.between(0, 100), value)


def year_over_year_change(price_index: Column) -> Column:
    """Compute the percent change in a price index from the previous calendar year."""
    return percent_change(price_index, previous_year_value(price_index))


def build_panel(readings: DataFrame) -> DataFrame:
    """Pivot the latest readings per country-year, null invalid ones, and add inflation and risk."""
    latest_value_aggs = [
        latest_reading_agg(col("indicator") == rules.indicator)["value"].alias(
            rules.measure
        )
        for rules in INDICATORS
    ]
    cpi = col("cpi_value")
    unemployment_rate = col("unemployment_rate")
    return (
        readings.groupBy("country_code", "year")
        .agg(*latest_value_aggs)
        .withColumn("cpi_value", valid_index_or_null(cpi))
        .withColumn("unemployment_rate", valid_rate_or_null(unemployment_rate))
        .withColumn("inflation_pct", year_over_year_change(cpi))
        .withColumn("risk_index", risk_index(unemployment_rate, col("inflation_pct")))
    )


def read_panel(
    spark: SparkSession,
    source: Source,
    indicators: Sequence[IndicatorSourceRules] = INDICATORS,
) -> DataFrame:
    """Load the panel for all countries, reading raw tables only for the requested indicators."""
    if (prepared := read_prepared(spark, source, PANEL)) is not None:
        return prepared
    return build_panel(read_annual_readings(spark, source, indicators))


def read_member_panel(
    spark: SparkSession,
    source: Source,
    indicators: Sequence[IndicatorSourceRules] = INDICATORS,
) -> DataFrame:
    """Load the panel for member countries, dropping non-members before parsing."""
    countries = CountryLookup.read(spark, source)
    if (prepared := read_prepared(spark, source, PANEL)) is not None:
        return countries.only_members(prepared)
    raw = read_indicators(spark, source, indicators)
    return build_panel(annual_readings(raw, countries.exclusive()))


def unpivot_measures(panel: DataFrame) -> DataFrame:
    """Unpivot to one row per country, year and ``measure``, dropping rows with a null ``value``."""
    unpivoted = panel.unpivot(
        ["country_code", "year"], list(MEASURES), "measure", "value"
    )
    return unpivoted.filter(col("value").isNotNull())


def country_year_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per country and year, with year-over-year inflation and a derived risk index.

    Non-positive price indexes and rates outside 0 to 100 are set to null. Inflation is null unless
    the previous calendar year also has a CPI value, so it never spans a gap.
    """
    panel = CountryLookup.read(spark, source).flag_members(read_panel(spark, source))
    return panel.select("country_code", "year", "is_member", "cpi_value", *MEASURES)
