"""Rolling volatility, risk rankings and percentile bands across economies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnan,
    rank,
    stddev_samp,
    when,
)

from macrofolio.models.panel import (
    country_year_panel,
    economy_year_window,
    unpivot_measures,
    read_panel,
    previous_year_value,
)
from macrofolio.operators.hot_keys import HotKeys, find_hot_keys
from macrofolio.operators.joins import skew_join
from macrofolio.operators.ordered import OrderedScan
from macrofolio.operators.sketches import approximate_quantiles
from macrofolio.sources.readers import Source
from macrofolio.sources.scratch import checkpoint


def trailing_statistics(panel: DataFrame, years: int) -> DataFrame:
    """Compute each measure's rolling count, mean and stddev over ``years`` calendar years."""
    trailing_window = economy_year_window().rangeBetween(1 - years, 0)
    measures = {"inflation": "inflation_pct", "unemployment": "unemployment_rate"}
    aggregations = {"years": count, "mean": avg, "volatility": stddev_samp}
    return panel.select(
        "country_code",
        "year",
        *[
            agg_func(column).over(trailing_window).alias(f"{measure}_{suffix}")
            for measure, column in measures.items()
            for suffix, agg_func in aggregations.items()
        ],
    )


def rank_by_risk(panel: DataFrame) -> DataFrame:
    """Rank economies within each year by descending risk index. Ties share a rank."""
    columns = ["country_code", "year", "risk_index"]
    scores = checkpoint(
        panel.filter(col("risk_index").isNotNull()).select(*columns, "is_member")
    )
    hot_keys = find_hot_keys(scores, ["year"])
    ranked = (
        _rank_in_windows(scores)
        if hot_keys is None
        else _rank_from_counts(scores, hot_keys)
    )
    return ranked.select(
        *columns,
        col("risk_rank").cast("long"),
        when(col("is_member"), col("member_rank")).cast("long").alias("member_rank"),
        "economies",
    ).withColumn("rank_change", previous_year_value("risk_rank") - col("risk_rank"))


def _rank_in_windows(scores: DataFrame) -> DataFrame:
    year_window = Window.partitionBy("year")
    risk_desc = desc("risk_index")
    membership_window = Window.partitionBy("year", "is_member").orderBy(risk_desc)
    return scores.withColumns(
        {
            "risk_rank": rank().over(year_window.orderBy(risk_desc)),
            "economies": count("*").over(year_window),
        }
    ).withColumn("member_rank", rank().over(membership_window))


def _rank_from_counts(scores: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Rank using running counts per risk index, for years too large for one window partition."""
    key_columns = ["year", "risk_index"]
    tie_counts = scores.groupBy(key_columns).agg(
        count("*").alias("tied"), count_if("is_member").alias("tied_members")
    )
    running_counts = OrderedScan(
        keys=["year"],
        order=[~isnan("risk_index"), -col("risk_index")],
        running={"so_far": col("tied"), "members_so_far": col("tied_members")},
    ).apply(tie_counts, hot_keys)
    # Safe to broadcast: at most one row per four-digit year.
    economy_counts = broadcast(
        scores.groupBy("year").agg(count("*").alias("economies"))
    )
    rank_columns = {
        "risk_rank": col("so_far") - col("tied") + 1,
        "member_rank": col("members_so_far") - col("tied_members") + 1,
    }
    joined = skew_join(scores, checkpoint(running_counts), key_columns, "inner")
    return joined.join(economy_counts, "year").withColumns(rank_columns)


def yearly_bands(panel: DataFrame) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles per year and measure."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    bands = approximate_quantiles(
        unpivot_measures(panel), ["year", "measure"], "value", quantiles
    )
    return bands.withColumnRenamed("count", "economies")


def rolling_volatility(
    spark: SparkSession, source: Source, years: int = 5
) -> DataFrame:
    """Compute the rolling mean and standard deviation of inflation and unemployment per panel row.

    The window covers the trailing ``years`` calendar years, so gaps reduce the number of
    observations. The ``_years`` columns report that number.
    """
    return trailing_statistics(read_panel(spark, source), years)


def risk_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each year's economies by descending risk, both overall and among member countries.

    Ties share a rank. A positive ``rank_change`` means a riskier rank than in the previous year.
    """
    return rank_by_risk(country_year_panel(spark, source))


def approx_indicator_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compute percentile bands per year and measure, for benchmarking individual countries.

    The 10th, 50th and 90th percentiles across all economies are estimated with a mergeable sketch.
    """
    return yearly_bands(read_panel(spark, source))
