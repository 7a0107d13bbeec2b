"""Aggregations of the bank's investment by country, sector and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    grouping_id,
    lag,
    lead,
    row_number,
    sequence,
    when,
)

from macrofolio.functions.economics import is_active, percent_change
from macrofolio.functions.numbers import is_finite, share
from macrofolio.models.current import current_projects
from macrofolio.models.marts import COUNTRY_YEAR
from macrofolio.models.panel import economy_year_window
from macrofolio.models.staging import load_staged_projects
from macrofolio.operators.frames import alias_columns
from macrofolio.operators.sketches import approximate_quantiles
from macrofolio.sources.readers import Source
from macrofolio.sources.scratch import checkpoint

_SHARE_TIE_TOLERANCE = 1e-12


def yearly_investment(projects: DataFrame) -> DataFrame:
    """Return the project count and total cost for each country-year that has projects."""
    return (
        projects.dropna(subset="year")
        .groupBy(*COUNTRY_YEAR)
        .agg(
            F.count("*").alias("projects"), F.sum("total_cost_usd").alias("investment")
        )
    )


def cube(projects: DataFrame) -> DataFrame:
    """Build a cube of totals over country, sector and year, with the grouping ID as ``level``."""
    dimensions = ["country_code", "sector", "year"]
    measures = {
        "projects": F.count("*"),
        "active_projects": count_if(is_active(col("status"))),
        "investment": F.sum("total_cost_usd"),
    }
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    pre_aggregated = projects.groupBy(dimensions).agg(*alias_columns(measures))
    totals = {name: F.sum(name) for name in measures}
    return (
        pre_aggregated.cube(*dimensions)
        .agg(grouping_id().cast("int").alias("level"), *alias_columns(totals))
        .select("level", *dimensions, *measures)
        .withColumn("avg_cost", col("investment") / col("projects"))
    )


def growth(projects: DataFrame) -> DataFrame:
    """Compute cumulative investment and year-over-year growth per country, zero-filling gap years."""
    year_window = economy_year_window()
    year = col("year")
    investment = col("investment")

    def zero_fill_gaps(name: str) -> Column:
        return when(col("covered") == year, col(name)).otherwise(0)

    return (
        yearly_investment(projects)
        .withColumn("until", coalesce(lead(year).over(year_window) - 1, year))
        .withColumn("covered", explode(sequence(year, "until")))
        .withColumns(
            {name: zero_fill_gaps(name) for name in ("projects", "investment")}
        )
        .select("country_code", col("covered").alias("year"), "projects", investment)
        .withColumn("cumulative_investment", F.sum(investment).over(year_window))
        .withColumn(
            "growth_pct", percent_change(investment, lag(investment).over(year_window))
        )
    )


def top_projects_by_cost(projects: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` projects by cost per country-year, with their share of its total.

    Each task keeps only its local top rows before the shuffle, which avoids sending a whole
    country-year to one task. Spark applies this optimization for a ``count`` of up to 1,000.
    """
    cost = col("total_cost_usd")
    rank_window = Window.partitionBy(*COUNTRY_YEAR).orderBy(cost.desc(), "project_id")
    projects_with_year = checkpoint(
        projects.dropna(subset="year").select(
            *COUNTRY_YEAR, "project_id", "project_name", cost
        )
    )
    return (
        projects_with_year.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .join(yearly_investment(projects_with_year), list(COUNTRY_YEAR))
        .select(
            *COUNTRY_YEAR, "position", "project_id", "project_name", cost, "investment"
        )
        .withColumn("share", share(cost, col("investment")))
        .drop("investment")
    )


def concentration(projects: DataFrame) -> DataFrame:
    """Compute the Herfindahl index of sector investment and the top sector per country-year."""
    cost = col("total_cost_usd")
    amount = col("amount")
    total = col("investment")
    sector_totals = (
        projects.filter(col("year").isNotNull() & (cost > 0) & (col("sector") != ""))
        .groupBy(*COUNTRY_YEAR, "sector")
        .agg(F.sum(cost).alias("amount"))
    )
    country_year_totals = sector_totals.groupBy(*COUNTRY_YEAR).agg(
        F.sum(amount).alias("investment"), F.max(amount).alias("top_amount")
    )
    is_top = col("top_amount") / total - amount / total <= _SHARE_TIE_TOLERANCE
    return (
        sector_totals.join(country_year_totals, list(COUNTRY_YEAR))
        .groupBy(*COUNTRY_YEAR)
        .agg(
            F.max(total).alias("investment"),
            F.count("*").alias("sectors"),
            F.sum((amount / total) ** 2).alias("concentration"),
            F.min(when(is_top, col("sector"))).alias("top_sector"),
            F.max(amount / total).alias("top_share"),
        )
    )


def cost_quantiles(staged_projects: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of project cost per country."""
    quantiles = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}
    finite_costs = staged_projects.filter(is_finite("total_cost_usd"))
    estimates = approximate_quantiles(
        finite_costs, ["country_code"], "total_cost_usd", quantiles
    )
    return estimates.withColumnRenamed("count", "projects")


def investment_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Precompute project totals for any grouping by country, sector and year.

    ``level`` is a bitmask of the rolled-up dimensions (country 4, sector 2, year 1), which
    distinguishes a subtotal from a group whose sector or year is null.
    """
    return cube(current_projects(spark, source))


def investment_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Report each country's yearly investment, running total and year-over-year growth.

    Gap years between a country's first and last project count as 0, and growth from 0 is null.
    """
    return growth(current_projects(spark, source))


def top_projects(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """List the top ``count`` projects by cost for each country and year.

    ``share`` is relative to the whole country-year total, not just the listed projects.
    """
    return top_projects_by_cost(current_projects(spark, source), count)


def sector_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Report the sector concentration of each country-year's investment.

    ``concentration`` is the sum of the squared sector shares, which is 1 for a single sector.
    Projects without a sector or a positive cost are excluded.
    """
    return concentration(current_projects(spark, source))


def approx_cost_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each country's median, 90th and 99th cost percentiles with a mergeable sketch.

    A few very large projects skew the mean, so it does not represent a typical project. All loaded
    versions of a project are included.
    """
    return cost_quantiles(load_staged_projects(spark, source))
