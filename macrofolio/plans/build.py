"""Build all staging models and marts.

Each model is built from the persisted output of its upstream models. If a model fails, its
downstream models are skipped and keep their existing data, and the error is raised.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from macrofolio.models import marts
from macrofolio.models.countries import CountryLookup
from macrofolio.models.current import (
    CURRENT_PROJECTS,
    LATEST_INDICATORS,
    annual_readings,
    get_latest_projects,
    get_latest_readings,
)
from macrofolio.models.panel import PANEL, build_panel
from macrofolio.models.rules import (
    CPI,
    INDICATORS,
    PROJECTS,
    UNEMPLOYMENT,
    IndicatorSourceRules,
)
from macrofolio.models.staging import (
    create_temp_view,
    validate_dates,
    stage_indicator,
    stage_projects,
)
from macrofolio.operators.frames import create_literal_df, union_all
from macrofolio.quality.audit import audit_report, enforce_audit
from macrofolio.settings import RUN_YEAR
from macrofolio.sources.readers import RawRows, Source, read_raw
from macrofolio.sources.schemas import COUNTRY_MAPPING
from macrofolio.sources.warehouse import Warehouse
from macrofolio.steps import run_concurrently

MAPPING_VIEW = "stg_country_mapping"
VIEWS = (MAPPING_VIEW, PROJECTS.model)

Models = dict[str, DataFrame]


def build_staging(
    raw_tables: RawRows, countries: CountryLookup, warehouse: Warehouse
) -> Models:
    """Create the two staging views and write the two staging tables."""

    def write_indicator(rules: IndicatorSourceRules) -> DataFrame:
        return warehouse.write(
            rules.model, stage_indicator(raw_tables[rules.table], rules, countries)
        )

    views = {
        MAPPING_VIEW: countries.mapping,
        PROJECTS.model: stage_projects(raw_tables[PROJECTS.table], countries),
    }
    for name, df in views.items():
        create_temp_view(name, df)
    tables = run_concurrently(
        warehouse.spark, *[partial(write_indicator, rules) for rules in INDICATORS]
    )
    return views | {rules.model: df for rules, df in zip(INDICATORS, tables)}


def build_marts(
    staging_models: Models,
    countries: CountryLookup,
    warehouse: Warehouse,
    run_year: int,
) -> Models:
    """Build and write the four marts."""
    cpi_df = staging_models[CPI.model]
    unemployment_df = staging_models[UNEMPLOYMENT.model]

    def write_dimension() -> None:
        warehouse.write(marts.COUNTRY_DIMENSION, countries.dimension)

    def write_facts() -> DataFrame:
        return warehouse.write(
            marts.INDICATOR_FACTS, marts.join_indicators(unemployment_df, cpi_df)
        )

    def write_risk_mart_and_dependencies() -> None:
        compute_totals = partial(
            marts.member_totals, staging_models[PROJECTS.model], countries
        )
        _, facts_df, annual_totals = run_concurrently(
            warehouse.spark, write_dimension, write_facts, compute_totals
        )
        warehouse.write(
            marts.RISK_MART, marts.country_risk(facts_df, annual_totals, countries)
        )

    def write_inflation_mart() -> None:
        warehouse.write(marts.INFLATION_MART, marts.annual_inflation(cpi_df, run_year))

    run_concurrently(
        warehouse.spark, write_risk_mart_and_dependencies, write_inflation_mart
    )
    return {name: warehouse.read(name) for name in marts.MARTS}


def build_models(
    raw_tables: RawRows, countries: CountryLookup, warehouse: Warehouse, run_year: int
) -> Models:
    """Build all eight models, overwriting existing data, and return them by name."""
    staging_models = build_staging(raw_tables, countries, warehouse)
    return staging_models | build_marts(staging_models, countries, warehouse, run_year)


def count_model_rows(spark: SparkSession, models: Models) -> DataFrame:
    """Return the row count and distinct country count for each ``model``."""

    def select_country_codes(name: str, df: DataFrame) -> DataFrame:
        code = col("iso3_code" if name == MAPPING_VIEW else "country_code")
        return df.select(
            lit(name).alias("model"), code.alias("code"), lit(1).alias("rows")
        )

    # Add a zero-count row per model so that empty models still appear in the result.
    placeholder_rows = [(name, None, 0) for name in models]
    return (
        union_all(select_country_codes(name, df) for name, df in models.items())
        .unionByName(
            create_literal_df(
                spark, placeholder_rows, "model string, code string, rows int"
            )
        )
        .groupBy("model")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("code").alias("country_count"),
        )
    )


def build_all_models(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_year: int = RUN_YEAR,
    strict: bool = False,
    audit: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Rebuild all staging models and marts from the raw tables.

    Returns one row per model with its layer, materialization, row count and country count.
    With ``strict``, an unparseable indicator date fails the job before anything is written; with
    ``audit``, so does a failed source test. If ``database`` is set, the marts are published to it
    as views.
    """
    raw_tables = read_raw(spark, source)
    warehouse = Warehouse(spark, output)
    if audit:
        enforce_audit(audit_report(raw_tables))
    if strict:
        for rules in INDICATORS:
            validate_dates(raw_tables[rules.table], rules)
    models = build_models(
        raw_tables, CountryLookup.read(spark, source), warehouse, run_year
    )
    for name in marts.MARTS:
        warehouse.publish(name, database)
    model = col("model")
    return count_model_rows(spark, models).select(
        model,
        when(model.isin(*marts.MARTS), "marts").otherwise("staging").alias("layer"),
        when(model.isin(*VIEWS), "view").otherwise("table").alias("materialization"),
        "row_count",
        "country_count",
    )


def prepare_analysis_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Materialize the current projects, latest indicators and panel used by the analyses.

    Cleaning and deduplication account for most of the cost of an analysis. Analyses run with the
    source ``prepared:<output>`` read these tables instead. Returns the row and country counts for
    each table.
    """
    raw_tables = read_raw(spark, source)
    countries = CountryLookup.read(spark, source)
    warehouse = Warehouse(spark, output)

    def write_project_tables() -> None:
        warehouse.write(COUNTRY_MAPPING.name, countries.mapping)
        warehouse.write(
            CURRENT_PROJECTS, get_latest_projects(raw_tables[PROJECTS.table], countries)
        )

    def write_indicator_tables() -> None:
        readings_df = annual_readings(raw_tables, countries)
        latest_df = warehouse.write(LATEST_INDICATORS, get_latest_readings(readings_df))
        # Readings are already deduplicated by key, so record_date is not needed as a tiebreaker.
        undated_df = latest_df.withColumn(
            "record_date", lit(None).cast("timestamp_ntz")
        )
        warehouse.write(PANEL, build_panel(undated_df))

    run_concurrently(spark, write_project_tables, write_indicator_tables)
    table_names = (CURRENT_PROJECTS, LATEST_INDICATORS, PANEL)
    return count_model_rows(spark, {name: warehouse.read(name) for name in table_names})
