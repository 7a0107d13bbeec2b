"""Portfolio exposure to the macroeconomic conditions of the countries it invests in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from macrofolio.functions.economics import is_active
from macrofolio.functions.statistics import correlation
from macrofolio.models.countries import CountryLookup
from macrofolio.models.current import current_projects
from macrofolio.models.marts import COUNTRY_YEAR
from macrofolio.models.panel import (
    MEASURES,
    economy_year_window,
    unpivot_measures,
    read_member_panel,
    read_panel,
)
from macrofolio.operators.frames import alias_columns, named_struct
from macrofolio.operators.joins import LookupTable
from macrofolio.portfolio.investment import yearly_investment
from macrofolio.settings import RUN_YEAR, TRAILING_YEARS
from macrofolio.sources.readers import Source
from macrofolio.sources.scratch import checkpoint


def indicators_as_of_approval(projects: DataFrame, panel: DataFrame) -> DataFrame:
    """Join each project to its country's latest CPI and unemployment rate as of its approval year.

    The as-of lookup runs once per country-year that has projects, not once per project.
    """
    projects = checkpoint(
        projects.select("project_id", *COUNTRY_YEAR, "total_cost_usd")
    )
    lookup_keys = (
        projects.select(*COUNTRY_YEAR, lit(True).alias("asked")).dropna().distinct()
    )
    year = col("year")
    cpi = col("cpi_value")
    rate = col("unemployment_rate")
    observations = {
        "cpi": when(cpi.isNotNull(), named_struct(cpi_year=year, cpi_value=cpi)),
        "rate": when(
            rate.isNotNull(),
            named_struct(unemployment_year=year, unemployment_rate=rate),
        ),
    }
    as_of_values = (
        panel.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumns(
            {
                name: F.max(expr).over(economy_year_window())
                for name, expr in observations.items()
            }
        )
        .filter("asked")
        .select(*COUNTRY_YEAR, "cpi.*", "rate.*")
    )
    enriched = LookupTable(as_of_values, COUNTRY_YEAR).attach(projects)
    return enriched.select(*projects.columns, *as_of_values.drop(*COUNTRY_YEAR).columns)


def build_member_year_panel(
    projects: DataFrame, panel: DataFrame, countries: CountryLookup
) -> DataFrame:
    """Full outer join measures and project totals, returning one row per member country and year."""
    aggregations = {
        "projects": count("*"),
        "active_projects": count_if(is_active(col("status"))),
        "investment": F.sum("total_cost_usd"),
    }
    project_totals = (
        projects.dropna(subset="year")
        .groupBy(*COUNTRY_YEAR)
        .agg(*alias_columns(aggregations))
    )
    return countries.name_members(
        panel.join(project_totals, list(COUNTRY_YEAR), "full")
    ).select(
        "country_name",
        *COUNTRY_YEAR,
        *MEASURES,
        *[coalesce(name, lit(0)).alias(name) for name in aggregations],
    )


def lagged_correlations(
    projects: DataFrame, panel: DataFrame, max_lag: int
) -> DataFrame:
    """Correlate investment with each measure 0 to ``max_lag`` years later, per panel economy."""
    lagged_investment = (
        yearly_investment(projects)
        .withColumn("lag_years", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("year", col("year") + col("lag_years"))
    )
    return (
        lagged_investment.join(unpivot_measures(panel), list(COUNTRY_YEAR))
        .groupBy("country_code", "measure", "lag_years")
        .agg(
            count("*").alias("pairs"),
            when(count("*") >= 3, correlation("investment", "value")).alias(
                "correlation"
            ),
        )
    )


def member_volatility(
    projects: DataFrame, panel: DataFrame, countries: CountryLookup, first_year: int
) -> DataFrame:
    """Compute investment and indicator volatility per member country from ``first_year`` onward."""
    is_recent = col("year") >= first_year
    project_totals = checkpoint(
        countries.only_members(projects.filter(is_recent))
        .groupBy("country_code")
        .agg(count("*").alias("projects"), F.sum("total_cost_usd").alias("investment"))
    )
    volatility = (
        panel.filter(is_recent)
        .groupBy("country_code")
        .agg(
            stddev_samp("inflation_pct").alias("inflation_volatility"),
            stddev_samp("unemployment_rate").alias("unemployment_volatility"),
            avg("risk_index").alias("mean_risk_index"),
        )
    )
    total_investment = project_totals.agg(F.sum("investment")).scalar()
    return (
        countries.dimension.drop("country_key")
        .join(project_totals, "country_code", "left")
        .withColumns(
            {name: coalesce(name, lit(0)) for name in ("projects", "investment")}
        )
        .withColumn("investment_share", try_divide("investment", total_investment))
        .join(volatility, "country_code", "left")
    )


def compute_active_project_risk(projects: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute active exposure and its weighted latest risk per sector and environmental category."""
    group_keys = ["sector", "environmental_category"]
    amount = col("amount")
    risk = col("risk")
    latest_risk = (
        panel.filter(col("risk_index").isNotNull())
        .groupBy("country_code")
        .agg(max_by("risk_index", "year").alias("risk"))
    )
    # Pre-aggregate by country so that countries with many projects do not skew the join.
    country_totals = (
        projects.filter(is_active(col("status")) & (col("amount_approved_usd") > 0))
        .groupBy(*group_keys, "country_code")
        .agg(count("*").alias("projects"), F.sum("amount_approved_usd").alias("amount"))
    )
    rated_amount = F.sum(when(risk.isNotNull(), amount))
    return (
        country_totals.join(latest_risk, "country_code", "left")
        .groupBy(group_keys)
        .agg(
            F.sum("projects").alias("active_projects"),
            F.sum(amount).alias("exposure_usd"),
            F.sum(when(risk.isNull(), amount).otherwise(0.0)).alias("unrated_usd"),
            (F.sum(amount * risk) / rated_amount).alias("weighted_risk"),
        )
    )


def projects_with_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each current project with the economic indicators as of its approval year.

    CPI and unemployment rate each use the latest value up to that year, with no lookback limit,
    and include their observation year. Indicators with no such value are null.
    """
    return indicators_as_of_approval(
        current_projects(spark, source), read_panel(spark, source)
    )


def current_country_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Build a risk report with one row per member and year, safe to sum without double counting.

    Unlike the risk mart, it uses the latest observation and the latest version of each project,
    bases risk on inflation instead of the price level, and keeps years that have only projects.
    """
    projects = current_projects(spark, source)
    panel = read_member_panel(spark, source)
    return build_member_year_panel(projects, panel, CountryLookup.read(spark, source))


def investment_risk_correlation(
    spark: SparkSession, source: Source, max_lag: int = 3
) -> DataFrame:
    """Correlate each member's investment with its economic measures up to ``max_lag`` years later.

    Returns one row per member, measure and lag. The Pearson correlation is null if there are
    fewer than three ``pairs`` of years or if either series is constant.
    """
    panel = read_member_panel(spark, source)
    return lagged_correlations(current_projects(spark, source), panel, max_lag)


def investment_vs_volatility(
    spark: SparkSession, source: Source, run_year: int = RUN_YEAR
) -> DataFrame:
    """Compare each member country's recent investment with its economic volatility.

    Returns one row per member, covering the run year and the preceding ten years: project count,
    investment share, standard deviations of inflation and unemployment, and mean risk index.
    """
    return member_volatility(
        current_projects(spark, source),
        read_member_panel(spark, source),
        CountryLookup.read(spark, source),
        run_year - TRAILING_YEARS,
    )


def active_exposure_by_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Report the country risk exposure of active projects per sector and environmental category.

    Returns the approved amounts and the mean of the countries' latest risk indexes, weighted by
    those amounts. ``unrated_usd`` is the exposure in countries with no risk index.
    """
    return compute_active_project_risk(
        current_projects(spark, source), read_panel(spark, source)
    )
