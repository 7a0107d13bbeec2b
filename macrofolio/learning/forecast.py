"""One-year-ahead inflation forecasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    try_divide,
    when,
)

from macrofolio.functions.numbers import finite_or_null
from macrofolio.functions.statistics import array_median
from macrofolio.models.panel import economy_year_window, read_panel, previous_year_value
from macrofolio.models.rules import CPI
from macrofolio.series.gaps import SPIKE_FACTOR
from macrofolio.settings import RECENT_START_YEAR
from macrofolio.sources.readers import Source
from macrofolio.sources.scratch import checkpoint


def _null_if_outlier(change: Column, ordinary_pct: float) -> Column:
    return when(F.abs(change) <= ordinary_pct, change)


def _add_lag_features(
    panel: DataFrame, memory_years: int, ordinary_pct: float
) -> DataFrame:
    """Build lag features for rows that have both current and previous-year inflation.

    ``departure`` is the deviation of the previous year's inflation from the rolling median.
    """
    window = economy_year_window()
    history = collect_list("inflation_pct").over(window.rangeBetween(-memory_years, -1))
    deviation = _null_if_outlier(col("previous_pct") - col("usual_pct"), ordinary_pct)
    return (
        panel.select(
            "country_code",
            "year",
            previous_year_value("inflation_pct").alias("previous_pct"),
            col("inflation_pct").alias("actual_pct"),
            F.max("inflation_pct")
            .over(window.rangeBetween(-2, -2))
            .alias("two_back_pct"),
            sort_array(history).alias("history"),
        )
        .dropna(subset=["previous_pct", "actual_pct"])
        .withColumn("usual_pct", array_median(col("history")))
        .withColumn("departure", coalesce(deviation, lit(0.0)))
        .drop("history")
    )


def _fit_mean_reversion(train_df: DataFrame, ordinary_pct: float) -> float:
    """Estimate the change in inflation per point of ``departure`` by pooled least squares."""
    change = _null_if_outlier(col("actual_pct") - col("previous_pct"), ordinary_pct)
    deviation = col("departure")
    # A ridge penalty of 1 shrinks the slope toward 0 when there is little data.
    slope = F.sum(deviation * change) / (F.sum(deviation**2) + 1)
    # Round so the result does not depend on floating-point summation order across tasks.
    return round(train_df.filter(change.isNotNull()).agg(slope).first()[0] or 0.0, 6)


def backtest(
    panel: DataFrame,
    first_year: int,
    memory_years: int = 15,
    ordinary_pct: float = 20.0,
) -> DataFrame:
    """Forecast each year from ``first_year`` onward with a model trained on earlier years.

    Inflation is assumed to partially revert to the economy's rolling median. A price spike after
    a stable year is instead treated as a decimal point error: the forecast reverses the spike,
    and uses the median for the year after a reversal.
    """
    features_df = checkpoint(_add_lag_features(panel, memory_years, ordinary_pct))
    reversion_coef = _fit_mean_reversion(
        features_df.filter(col("year") < first_year), ordinary_pct
    )
    lag1 = col("previous_pct")
    lag2 = col("two_back_pct")
    rolling_median = col("usual_pct")

    def to_ratio(pct: Column) -> Column:
        return 1 + pct / 100

    def is_spike(ratio: Column) -> Column:
        return ~ratio.between(1 / SPIKE_FACTOR, SPIKE_FACTOR)

    is_decimal_error = is_spike(to_ratio(lag1)) & (F.abs(lag2) <= ordinary_pct)
    is_spike_reversal = is_spike(to_ratio(lag1)) & ~is_spike(
        to_ratio(lag1) * to_ratio(lag2)
    )
    forecast = (
        when(
            is_decimal_error,
            (try_divide(to_ratio(lag2) ** 2, to_ratio(lag1)) - 1) * 100,
        )
        .when(is_spike_reversal, rolling_median)
        .otherwise(lag1 + reversion_coef * col("departure"))
    )
    return features_df.filter(col("year") >= first_year).select(
        "country_code",
        "year",
        lag1,
        "actual_pct",
        coalesce(finite_or_null(forecast), lit(0.0)).alias("predicted_pct"),
    )


def forecast_inflation(
    spark: SparkSession,
    source: Source,
    first_year: int = RECENT_START_YEAR,
    memory_years: int = 15,
    ordinary_pct: float = 20.0,
) -> DataFrame:
    """Forecast annual inflation from ``first_year`` onward using only prior years' data.

    The output includes actual and previous-year inflation for evaluation. An economy's baseline is
    its median inflation over the last ``memory_years``. Changes larger than ``ordinary_pct``
    percentage points are treated as regime changes or data errors and excluded from training;
    pass infinity to include them all.
    """
    return backtest(
        read_panel(spark, source, [CPI]), first_year, memory_years, ordinary_pct
    )
