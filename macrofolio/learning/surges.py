"""Estimate the economic effect of bank investment surges with matched difference-in-differences.

The change in a measure around a surge is compared with its change over the same years in control
economies that had a similar starting level and no surge. The estimate is causal only under the
parallel trends assumption. Controls are aggregated by year and starting-level band (coarsened
exact matching), so surges are never paired with individual economies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    asinh,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
    row_number,
    sequence,
    size,
    sort_array,
    split_part,
    sqrt,
    try_divide,
    when,
)

from macrofolio.functions.numbers import finite_or_null
from macrofolio.functions.statistics import array_median
from macrofolio.models.current import current_projects
from macrofolio.models.marts import COUNTRY_YEAR
from macrofolio.models.panel import economy_year_window, unpivot_measures, read_panel
from macrofolio.operators.joins import LookupTable
from macrofolio.portfolio.investment import yearly_investment
from macrofolio.sources.readers import Source
from macrofolio.sources.scratch import checkpoint

OUTCOMES = ("unemployment_rate", "inflation_pct")

_BASELINE_YEARS = 5
_MIN_BASELINE_YEARS = 3
_MIN_CONTROLS = 5
# The ratio of the interquartile range to the standard deviation of a normal distribution.
_IQR_PER_SIGMA = 1.349
# Starting levels share a band if they are within about 40% of each other.
_BAND_WIDTH = 0.35


def find_surges(projects: DataFrame, factor: float, horizon: int) -> DataFrame:
    """Return country-years whose investment is at least ``factor`` times the trailing average.

    ``onset`` flags surges with no other surge in the preceding ``horizon`` years.
    """
    window = economy_year_window()
    trailing = window.rangeBetween(-_BASELINE_YEARS, -1)
    has_baseline = count("investment").over(trailing) >= _MIN_BASELINE_YEARS
    baseline = col("baseline_investment")
    return (
        yearly_investment(projects)
        .withColumn(
            "baseline_investment", when(has_baseline, avg("investment").over(trailing))
        )
        .filter((baseline > 0) & (col("investment") >= factor * baseline))
        .withColumn("onset", count("*").over(window.rangeBetween(-horizon, -1)) == 0)
        .drop("projects")
    )


def _compute_outcome_changes(panel: DataFrame, horizon: int) -> DataFrame:
    """Compute rolling medians ``before`` and ``after`` each year, per economy and outcome.

    ``earlier`` is the median of the window preceding ``before``. Each median requires values for
    more than half of the years in its window.
    """
    outcomes = unpivot_measures(panel).filter(col("measure").isin(*OUTCOMES))
    series_window = Window.partitionBy("country_code", "measure").orderBy("year")
    windows = {
        "earlier": series_window.rangeBetween(-2 * horizon, -horizon - 1),
        "before": series_window.rangeBetween(-horizon, -1),
        "after": series_window.rangeBetween(1, horizon),
    }
    values = collect_list(finite_or_null(col("value")))
    return (
        outcomes.withColumns(
            {n: sort_array(values.over(w)) for n, w in windows.items()}
        )
        .withColumns(
            {n: when(size(n) > horizon // 2, array_median(col(n))) for n in windows}
        )
        .dropna(subset=["before", "after"])
        .withColumn("band", floor(asinh("before") / _BAND_WIDTH))
        .drop("value")
    )


def _compute_control_changes(
    changes: DataFrame, surges: DataFrame, horizon: int, area_separator: str
) -> DataFrame:
    """Compute median changes per outcome, year and band for countries not exposed to a surge.

    Medians are robust to outliers such as hyperinflation. A null band is the rollup across all
    bands. Local areas share their country's surges and shocks, so a country and its local areas
    count as a single control.
    """

    def quantile(column: str, probability: float) -> Column:
        return percentile_approx(column, probability)

    year = col("year")
    exposed_years = surges.select(
        col("country_code").alias("country"),
        explode(sequence(year - horizon, year + horizon)).alias("year"),
        lit(True).alias("touched"),
    ).distinct()
    parent_code = split_part("country_code", lit(area_separator), lit(1))
    changes_with_country = changes.withColumn("country", parent_code)
    country_keys = ["measure", "year", "country"]
    return (
        LookupTable(exposed_years, ["country", "year"])
        .attach(changes_with_country)
        .filter(col("touched").isNull())
        .groupingSets([[*country_keys, "band"], country_keys], *country_keys, "band")
        .agg(
            avg(col("after") - col("before")).alias("change"),
            avg(col("before") - col("earlier")).alias("run_up"),
        )
        .groupBy("measure", "year", col("band").alias("control_band"))
        .agg(
            count("*").alias("controls"),
            quantile("change", 0.5).alias("control_change"),
            (quantile("change", 0.75) - quantile("change", 0.25)).alias(
                "control_range"
            ),
            quantile("run_up", 0.5).alias("control_run_up"),
        )
    )


def _pool_effects(effects: DataFrame) -> DataFrame:
    """Pool effects into one row per outcome, with standard errors clustered by country.

    Unmatched surges are excluded because they start from extreme levels that revert to the mean.
    """
    total = col("total")
    surges = col("surges")
    n_countries = count("*")
    mean = F.sum(total) / F.sum(surges)
    sum_sq = (
        F.sum(total**2) - 2 * mean * F.sum(total * surges) + mean**2 * F.sum(surges**2)
    )
    variance = (
        try_divide(F.abs(sum_sq) * n_countries, n_countries - 1) / F.sum(surges) ** 2
    )
    return (
        effects.filter("matched")
        .groupBy("measure", "country_code")
        .agg(
            count("*").alias("surges"),
            F.sum("effect").alias("total"),
            count("placebo").alias("placebos"),
            F.sum("placebo").alias("placebo_total"),
        )
        .groupBy("measure")
        .agg(
            mean.alias("mean_effect"),
            sqrt(variance).alias("mean_std_error"),
            try_divide(F.sum("placebo_total"), F.sum("placebos")).alias("mean_placebo"),
        )
    )


def estimate_surge_effects(
    projects: DataFrame,
    panel: DataFrame,
    factor: float,
    horizon: int,
    area_separator: str,
) -> DataFrame:
    """Return one row per surge and outcome, with the estimated ``effect`` in percentage points.

    ``matched`` is false when the surge's band had too few controls and all controls for that year
    were used instead. ``std_error`` is the typical deviation of an untreated economy from its
    controls. ``placebo`` is the same comparison over the pre-surge years; a value far from 0
    suggests that the parallel trends assumption does not hold.
    """
    surges = checkpoint(find_surges(projects, factor, horizon))
    changes = checkpoint(_compute_outcome_changes(panel, horizon))
    treated = LookupTable(surges.filter("onset"), COUNTRY_YEAR).attach(changes, "inner")

    # Safe to broadcast: the size is bounded by two outcomes, four-digit years and log-scale bands.
    controls = broadcast(
        _compute_control_changes(changes, surges, horizon, area_separator)
    )
    is_matched = (col("control_band") == col("band")) & (
        col("controls") >= _MIN_CONTROLS
    )
    surge_window = Window.partitionBy(*COUNTRY_YEAR, "measure")
    priority_window = surge_window.orderBy(asc_nulls_last("control_band"))
    control_stddev = when(col("controls") > 1, col("control_range") / _IQR_PER_SIGMA)
    effects = checkpoint(
        treated.join(controls, ["measure", "year"])
        .filter(is_matched | col("control_band").isNull())
        .withColumn("choice", row_number().over(priority_window))
        .filter(col("choice") == 1)
        .select(
            "country_code",
            col("year").alias("surge_year"),
            "measure",
            "investment",
            "baseline_investment",
            "before",
            "after",
            col("control_band").isNotNull().alias("matched"),
            "controls",
            "control_change",
            (col("after") - col("before") - col("control_change")).alias("effect"),
            (control_stddev * sqrt(1 + 1 / col("controls"))).alias("std_error"),
            (col("before") - col("earlier") - col("control_run_up")).alias("placebo"),
        )
    )
    # The pooled statistics have one row per outcome, so they are safe to broadcast.
    median = percentile_approx("effect", 0.5).alias("median_effect")
    medians = effects.filter("matched").groupBy("measure").agg(median)
    pooled = broadcast(_pool_effects(effects).join(medians, "measure"))
    columns = [*effects.columns, *pooled.drop("measure").columns]
    return effects.join(pooled, "measure", "left").select(columns)


def investment_causal_effect(
    spark: SparkSession,
    source: Source,
    factor: float = 2.0,
    horizon: int = 3,
    area_separator: str = "-",
) -> DataFrame:
    """Estimate the effect of each investment surge relative to economies without one.

    A surge is a year with at least ``factor`` times the baseline investment; the ``horizon`` years
    before and after it are compared. Returns one row per surge and outcome, with the ``effect`` in
    percentage points. Individual effects are noisy, so interpret them alongside the pooled
    ``mean_effect`` and the ``median_effect``, which is robust to outliers such as hyperinflation.
    A code containing ``area_separator`` denotes a local area, prefixed by its country's code.
    """
    projects = current_projects(spark, source)
    panel = read_panel(spark, source)
    return estimate_surge_effects(projects, panel, factor, horizon, area_separator)
