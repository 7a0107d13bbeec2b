"""Source-to-mart reconciliation: dropped rows, join fan-out and year coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from macrofolio.functions.numbers import parse_number
from macrofolio.models.countries import CountryLookup
from macrofolio.models.current import current_projects, latest_indicators
from macrofolio.models.marts import COUNTRY_YEAR, country_year, has_approval_year
from macrofolio.models.rules import INDICATORS, PROJECTS
from macrofolio.models.staging import (
    read_indicators,
    stage_indicators,
    with_standard_country,
)
from macrofolio.settings import RUN_YEAR, TRAILING_YEARS
from macrofolio.sources.readers import Source, read_table

DATASETS = ("cpi", "unemployment", "projects")


def _load_staged_indicators(spark: SparkSession, source: Source) -> DataFrame:
    return stage_indicators(
        read_indicators(spark, source), CountryLookup.read(spark, source)
    )


def fact_row_counts(staged_indicators: DataFrame) -> DataFrame:
    """Count the fact rows that each country-year would produce, without building the fact table."""
    cpi, rate = (
        when(col("indicator") == r.indicator, col("value")) for r in INDICATORS
    )
    is_consistent = F.min(cpi).eqNullSafe(F.max(cpi)) & F.min(rate).eqNullSafe(
        F.max(rate)
    )
    one = lit(1)
    return staged_indicators.groupBy(*country_year()).agg(
        count(cpi).alias("cpi_rows"),
        count(rate).alias("unemployment_rows"),
        (greatest(count(cpi), one) * greatest(count(rate), one)).alias("fact_rows"),
        (~is_consistent).alias("conflicting"),
    )


def reconcile_projects(
    raw_df: DataFrame, staged_indicators: DataFrame, countries: CountryLookup
) -> DataFrame:
    """Aggregate raw project counts and costs by their first reason for exclusion from the risk mart."""
    drop_reason = (
        when(~PROJECTS.passes("value").eqNullSafe(True), "bad_cost")
        .when(~PROJECTS.passes("code").eqNullSafe(True), "bad_code")
        .when(~has_approval_year().eqNullSafe(True), "bad_year")
    )
    project_totals = (
        with_standard_country(raw_df, PROJECTS, countries)
        .withColumn(
            "approval_year", PROJECTS.approval_year(PROJECTS.parsed["apprvl_dt"])
        )
        .withColumn("dropped", drop_reason)
        .withColumn("year", when(col("dropped").isNull(), col("approval_year")))
        .groupBy("dropped", *country_year())
        .agg(
            count("*").alias("rows"),
            F.sum(parse_number(PROJECTS.value_text)).alias("cost"),
        )
    )
    fact_counts = fact_row_counts(countries.only_members(staged_indicators)).select(
        *COUNTRY_YEAR, "fact_rows"
    )
    outcome = coalesce(
        "dropped",
        when(~col("is_member"), "unmapped_country")
        .when(col("fact_rows").isNull(), "no_indicators")
        .otherwise("reported"),
    )
    return (
        countries.flag_members(project_totals)
        .join(fact_counts, list(COUNTRY_YEAR), "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("cost").alias("total_cost_usd"),
            F.sum(col("cost") * col("fact_rows")).alias("mart_cost_usd"),
        )
    )


def member_coverage(
    indicators: DataFrame, projects: DataFrame, countries: CountryLookup, run_year: int
) -> DataFrame:
    """Compute year coverage and the last load time per member country and dataset."""
    columns = ["country_code", "year", "loaded_at"]
    observed = indicators.select(
        col("indicator").alias("dataset"), *columns
    ).unionByName(
        projects.dropna(subset="year").select(
            lit("projects").alias("dataset"), *columns
        )
    )
    expected = countries.dimension.select(
        "country_code", explode(lit(list(DATASETS))).alias("dataset")
    )
    is_recent = col("year").between(run_year - TRAILING_YEARS, run_year)
    return (
        countries.only_members(observed)
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("country_code", "dataset", "year")
        .agg(F.max("loaded_at").alias("loaded_at"))
        .groupBy("country_code", "dataset")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("year").alias("years_covered"),
            (TRAILING_YEARS + 1 - count_if(is_recent)).alias("recent_years_missing"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def fact_key_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """List the duplicate country-year keys in the fact table, without building it.

    ``conflicting`` distinguishes differing values of a measure from exact duplicates.
    """
    return fact_row_counts(_load_staged_indicators(spark, source)).filter(
        col("fact_rows") > 1
    )


def investment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the raw project costs with the investment in the risk mart.

    Each raw row is counted under its first exclusion reason, or as ``reported``. For reported rows,
    ``mart_cost_usd`` is the mart total after the join fan-out from duplicate indicator rows.
    """
    return reconcile_projects(
        read_table(spark, source, PROJECTS.table),
        _load_staged_indicators(spark, source),
        CountryLookup.read(spark, source),
    )


def country_coverage(
    spark: SparkSession, source: Source, run_year: int = RUN_YEAR
) -> DataFrame:
    """Report year coverage and data freshness per member country and dataset.

    Members with no data are included. ``recent_years_missing`` covers the run year and the
    preceding ten years.
    """
    indicators = latest_indicators(spark, source)
    projects = current_projects(spark, source)
    return member_coverage(
        indicators, projects, CountryLookup.read(spark, source), run_year
    )
