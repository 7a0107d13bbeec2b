"""Annual price indices: rebasing, splicing across base changes, and high-inflation episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    exp,
    greatest,
    last,
    lead,
    lit,
    log,
    max_by,
    median,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from macrofolio.functions.economics import percent_change
from macrofolio.functions.statistics import array_median
from macrofolio.models.panel import economy_year_window, read_panel, previous_year_value
from macrofolio.models.rules import CPI
from macrofolio.series.gaps import SPIKE_FACTOR, outlier_kind
from macrofolio.sources.readers import Source

BASE_LEVEL = 100.0

# Thresholds for base change detection, on the natural log scale of the index.
_NEAR_BASE_TOLERANCE = 0.02
_ABOVE_BASE_THRESHOLD = 0.05
_MIN_NOISE = 0.01
# Minimum jump size in standard deviations. Weaker supporting evidence requires a larger jump.
_SIGMAS_AT_SECOND_BASE = 1.0
_SIGMAS_DOWN_TO_BASE = 2.0
_SIGMAS_DEFAULT = 5.0
# An isolated jump must exceed this multiple of the range of the neighbouring growth rates.
_VOLATILITY_MULTIPLIER = 2.0
# The ratio of the standard deviation to the median absolute deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def _non_null_prices(panel: DataFrame) -> DataFrame:
    return panel.select("country_code", "year", "cpi_value").dropna(subset="cpi_value")


def rebase(panel: DataFrame, base_year: int) -> DataFrame:
    """Rebase each index to 100 in ``base_year`` or the nearest available year (earlier if tied)."""
    candidate = struct(F.abs(col("year") - base_year), "year", "cpi_value")
    base = F.min(candidate).over(Window.partitionBy("country_code"))
    rebased = col("cpi_value") / col("base.cpi_value") * BASE_LEVEL
    return (
        _non_null_prices(panel)
        .withColumn("base", base)
        .withColumns({"base_year": col("base.year"), "rebased_cpi": rebased})
        .drop("base")
    )


def find_high_inflation_spells(panel: DataFrame, threshold_pct: float) -> DataFrame:
    """Return one row per run of consecutive years with inflation of at least ``threshold_pct``."""
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    run_id = col("year") - row_number().over(economy_year_window())
    cumulative_pct = percent_change(
        max_by("cpi_value", "year"), min_by("cpi_before", "year")
    )
    return (
        panel.withColumn("cpi_before", previous_year_value("cpi_value"))
        .filter(col("inflation_pct") >= threshold_pct)
        .withColumn("run", run_id)
        .groupBy("country_code", "run")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            count("*").cast("int").alias("years"),
            min_by("year", struct(-col("inflation_pct"), "year")).alias("peak_year"),
            F.max("inflation_pct").alias("peak_pct"),
            cumulative_pct.alias("cumulative_pct"),
        )
        .drop("run")
    )


def _with_jumps(prices: DataFrame) -> DataFrame:
    """Add the local growth ``trend``, the detrended log change ``jump`` and its scale ``noise``.

    Spikes and dips from misplaced decimal points are flagged as ``outlier`` and skipped.
    """
    window = economy_year_window()
    value = col("cpi_value")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    kind = outlier_kind(
        value, F.lag(value).over(window), lead(value).over(window), SPIKE_FACTOR
    )

    def diff_from_last_valid(measure: Column) -> Column:
        valid_value = when(~col("outlier"), measure)
        return valid_value - last(valid_value, ignorenulls=True).over(preceding_window)

    growth = col("change") / col("span")
    nearby_growth = array_compact(
        array(*[F.lag(growth, n).over(window) for n in (-2, -1, 1, 2)])
    )
    robust_sigma = (
        median(F.abs("jump")).over(Window.partitionBy("country_code")) * _MAD_TO_SIGMA
    )
    return (
        prices.withColumn("outlier", kind.isNotNull())
        .withColumn("change", diff_from_last_valid(log(value)))
        .withColumn("span", diff_from_last_valid(col("year")))
        .withColumn("around", sort_array(nearby_growth))
        .withColumn("trend", array_median(col("around")))
        .withColumn("jump", col("change") - col("trend") * col("span"))
        .withColumn("noise", greatest(robust_sigma, lit(_MIN_NOISE)))
    )


def splice_price_index(panel: DataFrame, max_base_age: int) -> DataFrame:
    """Chain-link the segments of each price index into one series on its latest base.

    A base change is detected where an index jumps from its trend *and* resets to 100, either in
    that year or, extrapolating back along the trend, in a missing year just before it. It is also
    detected where the index drops and the new segment, backcast with the old growth rates, reaches
    100 within ``max_base_age`` years. Such a drop, like a rise to 100 from below, must be a
    persistent, isolated shift in a low-volatility period. A rise to any other level is treated as
    a real shock and preserved.

    The true growth across a base change is unknown and is imputed from the trend. All other
    year-on-year changes are preserved.
    """
    window = economy_year_window()
    log_level = log(col("cpi_value") / BASE_LEVEL)
    trend = col("trend")
    noise = col("noise")
    resets_to_base = exists(
        sequence(lit(0), col("span") - 1),
        lambda lag: F.abs(log_level - lag * trend)
        <= _NEAR_BASE_TOLERANCE + 3 * noise * lag,
    )
    is_at_base = col("cpi_value") == BASE_LEVEL
    history_window = window.rowsBetween(Window.unboundedPreceding, -2)
    had_reached_base = bool_or(~col("outlier") & (log_level >= 0)).over(history_window)
    min_sigmas = (
        when(
            is_at_base & bool_or(is_at_base).over(history_window),
            _SIGMAS_AT_SECOND_BASE,
        )
        .when(
            is_at_base & (col("change") < -_ABOVE_BASE_THRESHOLD), _SIGMAS_DOWN_TO_BASE
        )
        .otherwise(_SIGMAS_DEFAULT)
    )
    jump, span = col("jump"), col("span")
    volatility = array_max("around") - array_min("around")
    is_isolated_jump = (
        (
            F.abs(jump)
            > greatest(_SIGMAS_DEFAULT * noise, _VOLATILITY_MULTIPLIER * volatility)
            * span
        )
        & F.lag("change").over(window).isNotNull()
        & lead("change").over(window).isNotNull()
    )
    recent_levels = collect_list(log_level).over(window.rangeBetween(-max_base_age, -1))
    has_backdated_base = (jump < 0) & exists(
        "recent_levels",
        lambda level: F.abs(level + jump) <= _NEAR_BASE_TOLERANCE + 3 * noise * span,
    )
    is_base_reset = (
        had_reached_base & resets_to_base & (F.abs(jump) > min_sigmas * noise * span)
    )
    is_base_change = is_base_reset | (
        is_isolated_jump & (has_backdated_base | is_at_base)
    )

    descending_window = Window.partitionBy("country_code").orderBy(desc("year"))
    later_jump_sum = F.sum(when(col("base_change"), col("jump"))).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_jumps(_non_null_prices(panel))
        .withColumn("recent_levels", recent_levels)
        .withColumn("base_change", coalesce(is_base_change, lit(False)))
        .select(
            "country_code",
            "year",
            "cpi_value",
            "outlier",
            "base_change",
            (count_if("base_change").over(window) + 1).cast("int").alias("segment"),
            exp(coalesce(later_jump_sum, lit(0.0))).alias("link_factor"),
        )
        .withColumn("spliced_cpi", col("cpi_value") * col("link_factor"))
    )


def rebase_cpi(spark: SparkSession, source: Source, base_year: int = 2015) -> DataFrame:
    """Rebase every price series to 100 in ``base_year``, since raw levels are not comparable.

    A series missing that year uses the nearest available one, reported in the ``base_year`` column.
    """
    return rebase(read_panel(spark, source, [CPI]), base_year)


def high_inflation_episodes(
    spark: SparkSession, source: Source, threshold_pct: float = 20.0
) -> DataFrame:
    """List each economy's runs of consecutive years with inflation of ``threshold_pct`` or more.

    A run ends when inflation is missing or below the threshold. ``cumulative_pct`` is the total
    price increase over the run.
    """
    return find_high_inflation_spells(read_panel(spark, source, [CPI]), threshold_pct)


def splice_cpi_base_changes(
    spark: SparkSession, source: Source, max_base_age: int = 10
) -> DataFrame:
    """Splice each price series into a continuous index across undeclared base year changes.

    Without splicing, a base reset looks like a price collapse. Every observed year is returned:
    ``base_change`` flags the first year of a new ``segment`` and ``spliced_cpi`` is the index on
    the latest base. ``outlier`` flags misplaced decimal points, which are not base changes. A new
    base year may be up to ``max_base_age`` years before the year in which it is first used.
    """
    return splice_price_index(read_panel(spark, source, [CPI]), max_base_age)
