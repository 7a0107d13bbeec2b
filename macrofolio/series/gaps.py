"""Gap detection, outlier detection and interpolation for the annual series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    exp,
    explode,
    last,
    lead,
    lit,
    log,
    sequence,
    when,
)

from macrofolio.models.current import READING_KEY, latest_indicators
from macrofolio.models.panel import valid_index_or_null, valid_rate_or_null
from macrofolio.models.rules import CPI
from macrofolio.sources.readers import Source

SPIKE_FACTOR = 5.0


def _series_window() -> WindowSpec:
    return Window.partitionBy("indicator", "country_code").orderBy("year")


def outlier_kind(
    value: Column, previous_value: Column, next_value: Column, factor: float
) -> Column:
    """Return ``spike``/``dip`` if over ``factor`` times above/below both neighbours, else null."""
    is_spike = (value > factor * previous_value) & (value > factor * next_value)
    is_dip = (factor * value < previous_value) & (factor * value < next_value)
    return when(is_spike, "spike").when(is_dip, "dip")


def find_gaps(readings: DataFrame) -> DataFrame:
    """Return one row per range of missing years between two observations of a series."""
    year = col("year")
    next_year = lead("year").over(_series_window())
    return readings.select(
        "indicator",
        "country_code",
        (year + 1).alias("gap_start"),
        (next_year - 1).alias("gap_end"),
        (next_year - year - 1).alias("missing_years"),
        col("value").alias("value_before"),
        lead("value").over(_series_window()).alias("value_after"),
    ).filter(col("missing_years") > 0)


def flag_spikes(readings: DataFrame, factor: float) -> DataFrame:
    """Return readings that are non-positive or outliers against both nearest positive values."""
    value = col("value")
    positive_value = when(value > 0, value)

    def get_nearest_positive(order: Column) -> Column:
        preceding_window = (
            _series_window().orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(positive_value, ignorenulls=True).over(preceding_window)

    outlier_flag = outlier_kind(value, col("previous_value"), col("next_value"), factor)
    return (
        readings.select(
            *READING_KEY,
            value,
            get_nearest_positive(asc("year")).alias("previous_value"),
            get_nearest_positive(desc("year")).alias("next_value"),
        )
        .withColumn("flag", when(value <= 0, "non_positive").otherwise(outlier_flag))
        .dropna(subset="flag")
    )


def fill_gaps(readings: DataFrame) -> DataFrame:
    """Return a row for every year from the first to the last valid value of each series.

    Prices are interpolated log-linearly (constant growth rate) and unemployment linearly.
    """
    is_price = col("indicator") == CPI.indicator
    value = col("value")
    next_value = col("target")
    valid_value = when(is_price, valid_index_or_null(value)).otherwise(
        valid_rate_or_null(value)
    )
    years_to_next = coalesce(lead("year").over(_series_window()) - col("year"), lit(1))
    exploded = (
        readings.filter(valid_value.isNotNull())
        .withColumns(
            {"span": years_to_next, "target": lead("value").over(_series_window())}
        )
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
    )
    is_interpolated = col("step") > 0
    fraction = col("step") / col("span")
    interpolated_value = (
        when(~is_interpolated, value)
        .when(is_price, exp(log(value) + (log(next_value) - log(value)) * fraction))
        .otherwise(value + (next_value - value) * fraction)
    )
    return exploded.select(
        "indicator",
        "country_code",
        (col("year") + col("step")).alias("year"),
        interpolated_value.alias("value"),
        is_interpolated.alias("filled"),
    )


def series_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the ranges of missing years in each indicator series, with the values on either side.

    The inflation mart reports the change across such a gap as a single-year change.
    """
    return find_gaps(latest_indicators(spark, source))


def indicator_spikes(
    spark: SparkSession, source: Source, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """List the latest readings that are numeric but implausible.

    ``flag`` is ``non_positive`` for sentinel values such as 0 and -99. It is ``spike`` or ``dip``
    for a value more than ``factor`` times above or below both its nearest positive neighbours.
    """
    return flag_spikes(latest_indicators(spark, source), factor)


def interpolate_series(spark: SparkSession, source: Source) -> DataFrame:
    """Interpolate the gaps in each annual series, for methods that need consecutive years.

    Interpolated years are flagged as ``filled``. Series are not extrapolated at either end.
    """
    return fill_gaps(latest_indicators(spark, source))
