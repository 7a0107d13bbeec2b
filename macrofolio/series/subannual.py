"""Monthly and quarterly readings, which annual staging drops or collapses by year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regexp_extract,
    substring_index,
    try_divide,
    when,
)

from macrofolio.functions.dates import MONTH, QUARTER, YEAR
from macrofolio.functions.economics import percent_change
from macrofolio.functions.numbers import is_finite
from macrofolio.functions.text import matches
from macrofolio.models.countries import CountryLookup
from macrofolio.models.current import read_latest_readings
from macrofolio.models.panel import valid_index_or_null, valid_rate_or_null
from macrofolio.models.rules import CPI, UNEMPLOYMENT, IndicatorSourceRules
from macrofolio.models.staging import with_standard_country
from macrofolio.operators.frames import max_row_per_key
from macrofolio.sources.readers import Source, read_table
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN


def _get_latest_by_period(
    raw: DataFrame,
    rules: IndicatorSourceRules,
    countries: CountryLookup,
    predicate: Column,
) -> DataFrame:
    """Return the latest ``value`` per country and period from valid rows matching ``predicate``."""
    valid_rows = raw.filter(predicate & rules.passes("code", "name", "value"))
    readings = with_standard_country(valid_rows, rules, countries).select(
        "country_code", "period", LOAD_TIMESTAMP_COLUMN, rules.value.alias("value")
    )
    latest = max_row_per_key(
        readings, ["country_code", "period"], [LOAD_TIMESTAMP_COLUMN]
    )
    return latest.withColumn("year", regexp_extract("period", YEAR, 0).try_cast("int"))


def _month_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-economy range window bounded by calendar month offsets from the current row."""
    month_index = col("year") * 12 + col("month")
    return (
        Window.partitionBy("country_code").orderBy(month_index).rangeBetween(start, end)
    )


def monthly_prices(raw: DataFrame, countries: CountryLookup) -> DataFrame:
    """Return the latest positive price index per economy and month."""
    is_valid_monthly = matches(col("period"), MONTH) & is_finite(
        valid_index_or_null(CPI.value)
    )
    return _get_latest_by_period(raw, CPI, countries, is_valid_monthly).select(
        "country_code",
        "year",
        substring_index("period", "-", -1).try_cast("int").alias("month"),
        col("value").alias("cpi_value"),
    )


def monthly_changes(prices: DataFrame) -> DataFrame:
    """Add month-on-month and year-on-year percentage changes."""

    def compute_change(months: int) -> Column:
        lagged_value = F.max("cpi_value").over(_month_range_window(-months, -months))
        return percent_change(col("cpi_value"), lagged_value)

    return prices.withColumns(
        {"monthly_pct": compute_change(1), "yearly_pct": compute_change(12)}
    )


def seasonally_adjust(prices: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition using a centred 12-month moving average."""
    value = col("cpi_value")
    raw_factor = col("raw_factor")
    # Both sums include the 11 inner months, so the two outer months get half the weight.
    moving_avg = (
        F.sum(value).over(_month_range_window(-6, 6))
        + F.sum(value).over(_month_range_window(-5, 5))
    ) / 24
    month_window = Window.partitionBy("country_code", "month")
    economy_window = Window.partitionBy("country_code")
    deduplicated_factor = when(col("year") == col("first_year"), raw_factor)
    seasonal_factor = when(
        count(deduplicated_factor).over(economy_window) == 12,
        try_divide(raw_factor, avg(deduplicated_factor).over(economy_window)),
    )
    month_stats = {
        "raw_factor": avg(try_divide(value, "trend")).over(month_window),
        "first_year": F.min("year").over(month_window),
    }
    return (
        prices.withColumn(
            "trend",
            when(count(value).over(_month_range_window(-6, 6)) == 13, moving_avg),
        )
        .withColumns(month_stats)
        .withColumn("seasonal_factor", seasonal_factor)
        .withColumn("adjusted_cpi", try_divide(value, "seasonal_factor"))
        .drop(*month_stats)
    )


def annual_rates(raw: DataFrame, countries: CountryLookup) -> DataFrame:
    """Return one unemployment rate per economy and year, from the lowest available frequency."""
    period = col("period")
    per_year = col("per_year")
    periods_per_year = (
        when(matches(period, YEAR), 1)
        .when(matches(period, QUARTER), 4)
        .when(matches(period, MONTH), 12)
    )
    frequency = (
        when(per_year == 1, "annual")
        .when(per_year == 4, "quarterly")
        .otherwise("monthly")
    )
    is_valid = (
        periods_per_year.isNotNull()
        & valid_rate_or_null(UNEMPLOYMENT.value).isNotNull()
    )
    # A year has at most 17 periods, so each window partition is small.
    lowest_frequency = F.min(per_year).over(Window.partitionBy("country_code", "year"))
    return (
        _get_latest_by_period(raw, UNEMPLOYMENT, countries, is_valid)
        .withColumn("per_year", periods_per_year)
        .withColumn("coarsest", lowest_frequency)
        .filter(per_year == col("coarsest"))
        .groupBy("country_code", "year", per_year)
        .agg(
            frequency.alias("frequency"),
            count("*").alias("periods"),
            avg("value").alias("unemployment_rate"),
            (count("*") == per_year).alias("complete"),
        )
        .drop("per_year")
    )


def compare_annual_to_monthly(
    annual: DataFrame, monthly: DataFrame, tolerance_pct: float
) -> DataFrame:
    """Check each annual price against the monthly price range, for years with all 12 months."""
    monthly_stats = (
        monthly.groupBy("country_code", "year")
        .agg(
            count("*").alias("months"),
            F.min("cpi_value").alias("lowest_month"),
            avg("cpi_value").alias("mean_month"),
            F.max("cpi_value").alias("highest_month"),
        )
        .filter(col("months") == 12)
        .drop("months")
    )
    tolerance_factor = 1 + tolerance_pct / 100
    low = col("lowest_month") / tolerance_factor
    high = col("highest_month") * tolerance_factor
    return (
        annual.select("country_code", "year", col("value").alias("cpi_value"))
        .join(monthly_stats, ["country_code", "year"])
        .withColumn("consistent", col("cpi_value").between(low, high))
    )


def _read_monthly_prices(spark: SparkSession, source: Source) -> DataFrame:
    return monthly_prices(
        read_table(spark, source, CPI.table), CountryLookup.read(spark, source)
    )


def monthly_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly prices with their month-on-month and year-on-year changes.

    Annual staging drops these rows. The latest positive value for each month is used, and a change
    is null if the comparison month is missing.
    """
    return monthly_changes(_read_monthly_prices(spark, source))


def seasonally_adjust_cpi(spark: SparkSession, source: Source) -> DataFrame:
    """Divide each monthly price by the seasonal factor for its economy and calendar month.

    The 12 factors average 1. They are null for an economy whose series is too short or has too
    many gaps to compute a ``trend`` for every calendar month.
    """
    return seasonally_adjust(_read_monthly_prices(spark, source))


def annual_mean_unemployment(spark: SparkSession, source: Source) -> DataFrame:
    """Return one unemployment rate per economy and year, regardless of reporting frequency.

    The annual figure takes precedence, then the quarterly mean, then the monthly mean.
    ``complete`` indicates whether the year has every period at the selected frequency.
    """
    raw = read_table(spark, source, UNEMPLOYMENT.table)
    return annual_rates(raw, CountryLookup.read(spark, source))


def check_annual_prices(
    spark: SparkSession, source: Source, tolerance_pct: float = 5.0
) -> DataFrame:
    """Validate each annual price against the monthly prices of the same year.

    An annual mean or year-end figure must fall within the monthly range, allowing
    ``tolerance_pct`` for revisions. Unlike a comparison with the neighbouring years, this also
    catches errors in the last year of a series. ``mean_month`` provides a replacement value.
    """
    annual = read_latest_readings(spark, source, [CPI])
    monthly = _read_monthly_prices(spark, source)
    return compare_annual_to_monthly(annual, monthly, tolerance_pct)
