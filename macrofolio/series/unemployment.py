"""Unemployment decompositions: trend and cycle, and two-way (economy and year) fixed effects."""

from __future__ import annotations

import json
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    inline,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
)

from macrofolio.functions.kernels import apply_by_length, hodrick_prescott
from macrofolio.models.current import read_latest_readings
from macrofolio.models.panel import read_panel
from macrofolio.models.rules import UNEMPLOYMENT
from macrofolio.operators.frames import create_literal_df, with_computed_columns
from macrofolio.series.gaps import fill_gaps
from macrofolio.sources.readers import Source
from macrofolio.sources.scratch import checkpoint

# Convergence tolerance for the mean residual per year, in percentage points.
_TOLERANCE = 1e-11
# In exact arithmetic, one iteration per year is enough. Well-connected panels need about 12 in all.
_ITERATIONS_PER_YEAR = 10


def apply_hp_filter(readings: DataFrame, smoothing: float) -> DataFrame:
    """Compute the Hodrick-Prescott ``trend`` of each economy's ``value`` over consecutive years."""

    @pandas_udf("array<double>")
    def compute_trend_udf(series: pd.Series) -> pd.Series:
        return apply_by_length(partial(hodrick_prescott, smoothing=smoothing), series)

    return (
        readings.groupBy("country_code")
        .agg(sort_array(collect_list(struct("year", "value"))).alias("observed"))
        .withColumn("trend", compute_trend_udf("observed.value"))
        .select("country_code", inline(arrays_zip("observed", "trend")))
        .select("country_code", "observed.*", "trend")
    )


def _demeaned_year_effects(
    coverage: DataFrame, years: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Demean the year effects within each economy and sum the results by year."""
    effects_by_offset = np.zeros(years[-1] - years[0] + 1)
    effects_by_offset[years - years[0]] = effects
    effect_lookup = from_json(
        lit(json.dumps(effects_by_offset.tolist())), "array<double>"
    )

    def get_effect(year: Column) -> Column:
        return get(effect_lookup, year - int(years[0]))

    effect_sum = aggregate("years", lit(0.0), lambda acc, year: acc + get_effect(year))
    means = with_computed_columns(coverage, mean=effect_sum / size("years"))
    demeaned_sum = F.sum(col("economies") * (get_effect(col("year")) - col("mean")))
    sums = dict(
        means.withColumn("year", explode("years"))
        .groupBy("year")
        .agg(demeaned_sum)
        .collect()
    )
    return np.array([sums[year] for year in years])


def _solve_year_effects(rates: DataFrame) -> list[tuple[int, float]]:
    """Solve for the year effects with the preconditioned conjugate gradient method.

    Each iteration runs one aggregation and collects one value per year. Economy effects are
    eliminated by demeaning, and economies that cover the same years are grouped together.
    Preconditioning by each year's row count keeps the row-weighted mean effect at 0 within every
    connected set of years, at every iteration.
    """
    rate = col("unemployment_rate")
    demeaned_rate = rate - avg(rate).over(Window.partitionBy("country_code"))
    by_year = rates.withColumn("excess", demeaned_rate).groupBy("year")
    totals = sorted(by_year.agg(count("*"), F.sum("excess")).collect())
    if not totals:
        return []
    years, row_counts, residual = map(np.array, zip(*totals))
    year_sets = rates.groupBy("country_code").agg(
        sort_array(collect_list("year")).alias("years")
    )
    coverage = checkpoint(year_sets.groupBy("years").agg(count("*").alias("economies")))

    effects = np.zeros(len(years))
    direction = residual / row_counts
    residual_norm_sq = residual @ direction
    for _ in range(_ITERATIONS_PER_YEAR * len(years)):
        if residual_norm_sq <= _TOLERANCE**2 * row_counts.sum():
            return list(zip(years.tolist(), effects.tolist()))
        matvec = _demeaned_year_effects(coverage, years, direction)
        step_size = residual_norm_sq / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        residual_norm_sq, previous_norm_sq = (
            residual @ (residual / row_counts),
            residual_norm_sq,
        )
        direction = (
            residual / row_counts + residual_norm_sq / previous_norm_sq * direction
        )
    raise ArithmeticError("the year effects did not converge")


def fit_two_way_fixed_effects(panel: DataFrame) -> DataFrame:
    """Fit each unemployment rate as an economy effect plus a year effect, by least squares."""
    rate = col("unemployment_rate")
    effect = col("effect")
    rates = checkpoint(
        panel.where(rate.isNotNull()).select("country_code", "year", rate)
    )
    solution = _solve_year_effects(rates)
    # Safe to broadcast: at most one row per four-digit year.
    effects = broadcast(
        create_literal_df(panel.sparkSession, solution, "year int, effect double")
    )
    level = avg(rate - effect).over(Window.partitionBy("country_code"))
    return rates.join(effects, "year").select(
        *rates.columns,
        level.alias("economy_level"),
        (level + effect).alias("fitted_rate"),
    )


def unemployment_trend(
    spark: SparkSession, source: Source, smoothing: float = 100.0
) -> DataFrame:
    """Interpolate the gaps in each unemployment series and apply the Hodrick-Prescott filter.

    The rate minus ``trend`` is the cyclical component. A larger ``smoothing`` value makes the
    trend closer to linear.
    """
    interpolated = fill_gaps(read_latest_readings(spark, source, [UNEMPLOYMENT]))
    return apply_hp_filter(interpolated, smoothing).withColumnRenamed(
        "value", "unemployment_rate"
    )


def unemployment_year_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose unemployment into economy-specific levels and common year effects.

    A simple mean would be biased low for an economy observed mostly in low-unemployment years, so
    levels and year effects are fitted jointly. ``fitted_rate`` is their sum.
    """
    return fit_two_way_fixed_effects(read_panel(spark, source, [UNEMPLOYMENT]))
