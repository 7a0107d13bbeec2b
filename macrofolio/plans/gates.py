"""Audit-gated builds, and recovery from a failed audit by quarantining invalid rows."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from macrofolio.models.countries import CountryLookup
from macrofolio.models.marts import INDICATOR_FACTS, RISK_MART
from macrofolio.operators.frames import create_literal_df, union_all
from macrofolio.operators.hot_keys import find_hot_keys
from macrofolio.operators.ordered import OrderedScan
from macrofolio.plans.build import Models, build_all_models, build_models
from macrofolio.plans.publishing import publish_marts
from macrofolio.quality.audit import (
    EXPECTATIONS,
    AuditFailedError,
    audit_report,
    first_null_column,
    enforce_audit,
)
from macrofolio.settings import RUN_YEAR
from macrofolio.sources.readers import MissingColumnError, RawRows, Source, read_raw
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN, RawTable
from macrofolio.sources.warehouse import Warehouse
from macrofolio.steps import run_concurrently

log = logging.getLogger(__name__)


def flag_audit_failures(table: RawTable, df: DataFrame) -> DataFrame:
    """Add ``failed_test`` and ``failed_column``, which are null for rows that pass the audit.

    Among rows that share an id and pass the not-null checks, only the latest passes. Ties are
    broken by the greatest column values.
    """

    def build_failure_columns(test_name: str, column: Column) -> dict[str, Column]:
        return {
            "failed_test": when(column.isNotNull(), test_name),
            "failed_column": column,
        }

    null_column = first_null_column(table)
    flagged_df = df.withColumns(build_failure_columns("not_null", null_column))
    key = EXPECTATIONS[table].unique
    if key is None:
        return flagged_df

    complete_df = df.filter(null_column.isNull())
    versions_df = OrderedScan(
        [key],
        [LOAD_TIMESTAMP_COLUMN, *table.text_columns],
        following={"repeated": lit(key)},
    ).apply(complete_df, find_hot_keys(complete_df, [key]))
    return flagged_df.filter(null_column.isNotNull()).unionByName(
        versions_df.withColumns(build_failure_columns("unique", col("repeated"))).drop(
            "repeated"
        )
    )


def quarantine_invalid_rows(raw_tables: RawRows, warehouse: Warehouse) -> RawRows:
    """Write rows that fail the audit to ``quarantine_<table>`` and return the valid rows."""

    def quarantine_rows(table: RawTable) -> DataFrame:
        flagged_df = flag_audit_failures(table, raw_tables[table])
        if EXPECTATIONS[table].unique:
            # Materialize once so that the quarantine, audit and build share one shuffle.
            flagged_df = warehouse.write(f"screened_{table.name}", flagged_df)
        is_valid = col("failed_test").isNull()
        warehouse.write(f"quarantine_{table.name}", flagged_df.filter(~is_valid))
        return flagged_df.filter(is_valid).select(table.schema.names)

    return dict(
        zip(
            raw_tables,
            run_concurrently(
                warehouse.spark,
                *[partial(quarantine_rows, table) for table in raw_tables],
            ),
        )
    )


def audit_and_build(
    raw_tables: RawRows,
    countries: CountryLookup,
    warehouse: Warehouse,
    run_year: int,
    database: str | None,
) -> Models:
    """Build and publish all models, or raise :class:`AuditFailedError` before writing anything."""
    enforce_audit(audit_report(raw_tables))
    models = build_models(raw_tables, countries, warehouse, run_year)
    publish_marts(warehouse, database)
    return models


def attempt_build(
    spark: SparkSession,
    source: Source,
    output: str,
    run_year: int = RUN_YEAR,
    audit: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Run :func:`build_all_models` and return a status row instead of raising validation errors.

    ``status`` is ``bad_schema`` (with the first ``missing_column``), ``failed_audit`` or
    ``published``. The counts describe the marts stored after the attempt, and are null if either
    mart is missing.
    """
    status, missing_column = "published", None
    try:
        build_all_models(
            spark, source, output, run_year, audit=audit, database=database
        )
    except MissingColumnError as exc:
        log.error("nothing is built: %s", exc)
        status, missing_column = "bad_schema", exc.columns[0]
    except AuditFailedError as exc:
        log.error("nothing is built: %s", exc)
        status = "failed_audit"
    return _summarize_stored_marts(Warehouse(spark, output)).select(
        lit(status).alias("status"),
        lit(missing_column).cast("string").alias("missing_column"),
        "*",
    )


def _summarize_stored_marts(warehouse: Warehouse) -> DataFrame:
    if not (warehouse.exists(INDICATOR_FACTS) and warehouse.exists(RISK_MART)):
        schema = "fact_rows bigint, risk_rows bigint, risk_projects bigint"
        return create_literal_df(warehouse.spark, [(None, None, None)], schema)
    facts_df = warehouse.read(INDICATOR_FACTS).selectExpr(
        "true as is_fact", "0L as projects"
    )
    risk_df = warehouse.read(RISK_MART).selectExpr("false", "total_projects_bid")
    return facts_df.union(risk_df).agg(
        count_if("is_fact").alias("fact_rows"),
        count_if(~col("is_fact")).alias("risk_rows"),
        coalesce(F.sum("projects"), lit(0)).alias("risk_projects"),
    )


def quarantine_and_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_year: int = RUN_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Quarantine rows that fail the audit, then build and publish from the valid rows.

    Invalid rows are written unchanged to ``quarantine_<table>`` with the test they failed. For
    duplicate project ids, the latest row is kept. Returns the risk mart.
    """
    warehouse = Warehouse(spark, output)
    countries = CountryLookup.read(spark, source)
    valid_tables = quarantine_invalid_rows(read_raw(spark, source), warehouse)
    return audit_and_build(valid_tables, countries, warehouse, run_year, database)[
        RISK_MART
    ]


def _summarize_run(
    run_number: int, failed_tests: list[Row], risk_df: DataFrame
) -> DataFrame:
    return risk_df.agg(
        lit(run_number).alias("run"),
        lit("stopped" if failed_tests else "published").alias("status"),
        lit(len(failed_tests)).alias("failed_tests"),
        lit(sum(test.failures for test in failed_tests))
        .cast("bigint")
        .alias("failures"),
        count("*").alias("risk_rows"),
        coalesce(F.sum("total_projects_bid"), lit(0)).alias("risk_projects"),
    )


def gated_rebuild(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_year: int = RUN_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Publish from the valid rows, then rebuild from the full sources if they pass the audit.

    Returns one row per run summarizing the published risk mart. A run that fails the audit leaves
    the previous run's marts in place.
    """
    raw_tables = read_raw(spark, source)
    countries = CountryLookup.read(spark, source)
    warehouse = Warehouse(spark, output)
    summaries = []
    for run_number, input_tables in enumerate(
        [quarantine_invalid_rows(raw_tables, warehouse), raw_tables], start=1
    ):
        failed_tests = []
        try:
            audit_and_build(input_tables, countries, warehouse, run_year, database)
        except AuditFailedError as exc:
            log.warning("run %d is stopped: %s", run_number, exc)
            failed_tests = exc.failed
        summaries.append(
            _summarize_run(run_number, failed_tests, warehouse.read(RISK_MART))
        )
    return union_all(summaries)
