"""Data marts for dashboards: indicator facts, annual inflation and country risk.

The marts do not deduplicate staged rows. A country-year that was loaded twice appears twice and
fans out in joins; see ``models.current`` for the deduplicated alternatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    length,
    lit,
)

from macrofolio.functions.dates import parse_four_digit_year
from macrofolio.functions.economics import is_active, percent_change, simple_risk_index
from macrofolio.functions.numbers import round_half_away
from macrofolio.functions.text import normalize, surrogate_key
from macrofolio.models.countries import CountryLookup
from macrofolio.models.rules import CPI, UNEMPLOYMENT, IndicatorSourceRules
from macrofolio.models.staging import (
    select_indicator,
    stage_indicator,
    stage_indicators,
    stage_projects,
    load_staged_projects,
)
from macrofolio.operators.frames import with_computed_columns
from macrofolio.operators.hot_keys import find_hot_keys, sample_rows
from macrofolio.operators.joins import LookupTable, skew_join
from macrofolio.operators.ordered import OrderedScan
from macrofolio.settings import RUN_YEAR, TRAILING_YEARS
from macrofolio.sources.readers import RawRows, Source, read_raw, read_table
from macrofolio.sources.schemas import RAW_PROJECTS
from macrofolio.sources.scratch import checkpoint
from macrofolio.sources.warehouse import Warehouse
from macrofolio.steps import run_concurrently

COUNTRY_DIMENSION = "dim_countries"
INDICATOR_FACTS = "fact_financial_indicators"
INFLATION_MART = "mart_annual_inflation"
RISK_MART = "mart_country_financial_risk"
MARTS = (COUNTRY_DIMENSION, INDICATOR_FACTS, INFLATION_MART, RISK_MART)

FACT_SCHEMA = (
    "country_key string, country_code string, year string,"
    " unemployment_rate double, cpi_value double, loaded_at timestamp_ntz"
)
RISK_SCHEMA = (
    "country_name string, country_code string, year string,"
    " unemployment_rate double, cpi_value double,"
    " total_projects_bid bigint, total_investment_bid double, avg_project_cost_bid double,"
    " active_projects bigint, simple_risk_index double"
)

COUNTRY_YEAR = ("country_code", "year")

# Additive measures behind the project totals. Unlike a mean, they can be merged from partial sums.
PROJECT_SUMS = ("rows", "ids", "cost", "active")

# Fallback load timestamp for an indicator that is missing from a fact row.
DEFAULT_LOAD_DATE = "1900-01-01"


def country_year(year_column: str = "year") -> list[Column]:
    """Return the normalized ``country_code`` and ``year`` key columns used by the marts."""
    return [
        normalize("country_code").alias("country_code"),
        normalize(year_column).alias("year"),
    ]


def has_approval_year(year_column: str = "approval_year") -> Column:
    """Check for the four-character year a staged project needs to count in the yearly totals."""
    return length(year_column) == 4


def _prepare_fact_join_inputs(
    unemployment: DataFrame, cpi: DataFrame
) -> tuple[DataFrame, DataFrame]:
    loaded_at = col("loaded_at")
    return (
        unemployment.select(
            *country_year(), "unemployment_rate", loaded_at.alias("rate_stamp")
        ),
        cpi.select(*country_year(), "cpi_value", loaded_at.alias("cpi_stamp")),
    )


def join_indicators(
    unemployment: DataFrame, cpi: DataFrame, samples: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Full outer join the staged indicators on country and year; missing measures are null."""
    left, right = _prepare_fact_join_inputs(unemployment, cpi)
    joined = skew_join(
        left,
        right,
        COUNTRY_YEAR,
        "full",
        samples and _prepare_fact_join_inputs(*samples),
    )
    default_ts = lit(DEFAULT_LOAD_DATE).cast("timestamp_ntz")
    load_timestamps = [
        coalesce(column, default_ts) for column in ("rate_stamp", "cpi_stamp")
    ]
    return joined.select(
        surrogate_key("country_code").alias("country_key"),
        *COUNTRY_YEAR,
        "unemployment_rate",
        "cpi_value",
        greatest(*load_timestamps).alias("loaded_at"),
    )


def build_fact_inputs(raw: RawRows, countries: CountryLookup) -> DataFrame:
    """Stage and union both indicators, selecting only the columns the fact table needs."""
    staged = stage_indicators(raw, countries)
    return staged.select("indicator", *country_year(), "value", "loaded_at")


def build_facts_from_inputs(inputs: DataFrame) -> DataFrame:
    """Build fact rows from the output of :func:`build_fact_inputs`."""
    return join_indicators(
        select_indicator(inputs, UNEMPLOYMENT), select_indicator(inputs, CPI)
    )


def annual_inflation(
    cpi: DataFrame, run_year: int, sample: DataFrame | None = None
) -> DataFrame:
    """Compute each recent staged CPI row's percent change from its country's previous row.

    The previous row may be several years earlier, or in the same year if that year was reloaded.
    """
    is_date_null = col("record_date").isNull()
    history = OrderedScan(
        keys=["country_code"],
        order=[
            "year",
            is_date_null,
            "record_date",
            "loaded_at",
            "cpi_value",
            "country_name",
        ],
        previous={"cpi_anterior": col("cpi_value")},
    ).apply(cpi, find_hot_keys(cpi, ["country_code"], sample))
    inflation_pct = percent_change(col("cpi_value"), col("cpi_anterior"))
    return history.filter(
        parse_four_digit_year(col("year")) >= run_year - TRAILING_YEARS
    ).select(
        "country_name",
        *COUNTRY_YEAR,
        col("cpi_value").alias("cpi_actual"),
        "cpi_anterior",
        round_half_away(inflation_pct, 2).alias("inflacion_anual_pct"),
    )


def project_sums(projects: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate staged projects into :data:`PROJECT_SUMS` by country and approval ``year``."""
    return (
        with_computed_columns(projects, year=col("approval_year"))
        .filter(has_approval_year("year"))
        .groupBy(*country_year(), *extra_keys)
        .agg(
            count("*").alias("rows"),
            count("project_id").alias("ids"),
            F.sum("total_cost_usd").alias("cost"),
            count_if(is_active(col("status"))).alias("active"),
        )
    )


def sums_to_totals(sums: DataFrame) -> DataFrame:
    """Convert country-year sums to the project metrics reported in the marts."""
    return sums.select(
        *COUNTRY_YEAR,
        col("ids").alias("total_projects_bid"),
        col("cost").alias("total_investment_bid"),
        (col("cost") / col("rows")).alias("avg_project_cost_bid"),
        col("active").alias("active_projects"),
    )


def aggregate_project_totals(projects: DataFrame) -> DataFrame:
    """Aggregate staged project counts and costs by country and approval year; supports streams."""
    return sums_to_totals(project_sums(projects)).withColumnRenamed(
        "year", "approval_year"
    )


def member_totals(projects: DataFrame, countries: CountryLookup) -> LookupTable:
    """Build a lookup table of member countries' project totals to join to the facts."""
    return LookupTable(
        countries.only_members(sums_to_totals(project_sums(projects))), COUNTRY_YEAR
    )


def member_readings(raw: RawRows, countries: CountryLookup) -> DataFrame:
    """Run :func:`build_fact_inputs` for member countries, dropping non-members before parsing."""
    return build_fact_inputs(raw, countries.exclusive())


def country_risk(
    facts: DataFrame, totals: LookupTable, countries: CountryLookup
) -> DataFrame:
    """Enrich member fact rows with a risk index and that year's :func:`member_totals`, or nulls."""
    risk = simple_risk_index(col("unemployment_rate"), col("cpi_value"))
    return totals.attach(countries.name_members(facts)).select(
        "country_name",
        *COUNTRY_YEAR,
        "unemployment_rate",
        "cpi_value",
        *totals.value_columns,
        risk.alias("simple_risk_index"),
    )


def build_risk_from_raw(raw: RawRows, countries: CountryLookup) -> DataFrame:
    """Build the risk mart in one scan of each raw table, without writing staging or fact tables."""
    projects = stage_projects(raw[RAW_PROJECTS], countries)
    facts, totals = run_concurrently(
        projects.sparkSession,
        lambda: build_facts_from_inputs(checkpoint(member_readings(raw, countries))),
        lambda: member_totals(projects, countries),
    )
    return country_risk(facts, totals, countries)


def _staged_with_probe(
    spark: SparkSession, source: Source, rules: IndicatorSourceRules
) -> tuple[DataFrame, DataFrame]:
    """Return a staged indicator and a sample of it for skew detection.

    The sample is taken before staging to avoid parsing every row.
    """
    raw_df = read_table(spark, source, rules.table)
    countries = CountryLookup.read(spark, source)
    return stage_indicator(raw_df, rules, countries), stage_indicator(
        sample_rows(raw_df), rules, countries
    )


def fact_financial_indicators(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the fact table of unemployment and CPI by country and year.

    Unmatched readings are kept with a null for the other measure. Duplicate keys fan out: two
    unemployment rows and three CPI rows for one year produce six rows. ``loaded_at`` is the later
    of the two load timestamps.
    """
    unemployment, unemployment_sample = _staged_with_probe(spark, source, UNEMPLOYMENT)
    cpi, cpi_sample = _staged_with_probe(spark, source, CPI)
    facts = join_indicators(unemployment, cpi, (unemployment_sample, cpi_sample))
    return Warehouse(spark, output).write(INDICATOR_FACTS, facts, database=database)


def mart_annual_inflation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_year: int = RUN_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Write each CPI row from the last eleven years with its change from the previous row.

    ``cpi_actual`` is the index value, ``cpi_anterior`` the previous value in the country's full
    history and ``inflacion_anual_pct`` the percent change, rounded to two decimals. The returned
    DataFrame is sorted by country, then by year descending.
    """
    cpi, cpi_sample = _staged_with_probe(spark, source, CPI)
    inflation = annual_inflation(cpi, run_year, cpi_sample)
    mart = Warehouse(spark, output).write(INFLATION_MART, inflation, database=database)
    # The last sort key lets a heavily skewed country-year be split across partitions.
    return mart.orderBy("country_code", desc("year"), "_metadata.row_index")


def project_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return staged project counts and costs by country and approval year.

    Includes every loaded version of a project, as well as unmapped countries. Rows with a null ID
    contribute to the cost but not to the project count.
    """
    return aggregate_project_totals(load_staged_projects(spark, source))


def mart_country_financial_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the main mart: indicators, investment and risk index by member country and year.

    Each member fact row produces one output row, which repeats the project totals for its
    country-year. Projects in years with no indicator data are excluded.
    """
    risk = build_risk_from_raw(
        read_raw(spark, source), CountryLookup.read(spark, source)
    )
    return Warehouse(spark, output).write(RISK_MART, risk, database=database)
