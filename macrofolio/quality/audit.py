"""Source audit: data quality checks that the raw tables must pass before models are built."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    when,
)

from macrofolio.errors import InvalidInputError
from macrofolio.operators.frames import (
    create_literal_df,
    alias_columns,
    named_struct,
    union_all,
)
from macrofolio.sources.readers import RawRows, Source, read_raw, read_table
from macrofolio.sources.schemas import (
    LOAD_TIMESTAMP_COLUMN,
    RAW_CPI,
    RAW_PROJECTS,
    RAW_UNEMPLOYMENT,
    RawTable,
)


@dataclass(frozen=True)
class Expectations:
    """Checks for one table. Strings are compared exactly; '' and 'NULL' do not count as null."""

    not_null: tuple[str, ...]
    unique: str | None = None


EXPECTATIONS = {
    RAW_PROJECTS: Expectations(not_null=("oper_num", "cntry_cd"), unique="oper_num"),
    RAW_UNEMPLOYMENT: Expectations(not_null=("country",)),
    RAW_CPI: Expectations(not_null=("country_name",)),
}


class AuditFailedError(InvalidInputError):
    """Raised when the sources fail any check; ``failed`` holds the failing report rows."""

    def __init__(self, failed: Sequence[Row], report: DataFrame):
        self.failed = list(failed)
        messages = (
            f"{row.test} on {row.source}.{row.column_name}: {row.failures}"
            for row in failed
        )
        super().__init__(f"the source audit failed ({'; '.join(messages)})", report)


def first_null_column(table: RawTable) -> Column:
    """Return the name of the first required column that is null, or null if there is none."""
    required_columns = EXPECTATIONS[table].not_null
    return coalesce(*[when(col(name).isNull(), name) for name in required_columns])


def raw_trace_columns(table: RawTable) -> list[Column]:
    """Return the raw columns used to trace a row, aliased consistently across sources."""
    return [
        col(table.code_column).alias("raw_code"),
        col(table.name_column).alias("raw_name"),
        col(table.period_column).alias("raw_period"),
        col(table.value_column).alias("raw_value"),
        col(LOAD_TIMESTAMP_COLUMN).alias("loaded_at"),
    ]


def _audit_table(table: RawTable, df: DataFrame) -> DataFrame:
    """Run all checks for one table in a single scan of the checked columns."""
    expectations = EXPECTATIONS[table]
    counts = {"rows_checked": count("*")}
    counts |= {
        f"not_null_{name}": count_if(col(name).isNull())
        for name in expectations.not_null
    }
    checks = [("not_null", name) for name in expectations.not_null]

    if expectations.unique:
        df = df.groupBy(expectations.unique).agg(*alias_columns(counts))
        counts = {name: coalesce(F.sum(name), lit(0)) for name in counts}
        is_duplicate = col(expectations.unique).isNotNull() & (col("rows_checked") > 1)
        counts[f"unique_{expectations.unique}"] = count_if(is_duplicate)
        checks.insert(0, ("unique", expectations.unique))

    results = [
        named_struct(
            column_name=lit(name),
            test=lit(check),
            rows_checked=col("rows_checked"),
            failures=col(f"{check}_{name}"),
            passed=col(f"{check}_{name}") == 0,
        )
        for check, name in checks
    ]
    totals = df.agg(*alias_columns(counts))
    return totals.select(lit(table.name).alias("source"), inline(array(*results)))


def audit_report(raw_dfs: RawRows) -> DataFrame:
    """Return one row per check, with its count of null rows or duplicated values."""
    return union_all(_audit_table(table, df) for table, df in raw_dfs.items())


def enforce_audit(report: DataFrame) -> DataFrame:
    """Materialize the report before a build and raise :class:`AuditFailedError` on any failure."""
    results = report.collect()
    materialized_report = create_literal_df(report.sparkSession, results, report.schema)
    if failed := [result for result in results if not result.passed]:
        raise AuditFailedError(failed, materialized_report)
    return materialized_report


def audit_sources(
    spark: SparkSession, source: Source, enforce: bool = False
) -> DataFrame:
    """Check that project IDs are unique, and that IDs and countries are never null.

    Returns one row per check, where ``failures`` counts null rows or duplicated IDs.
    With ``enforce``, which the CLI sets, a failing check raises :class:`AuditFailedError`.
    """
    report = audit_report(read_raw(spark, source))
    return enforce_audit(report) if enforce else report


def audit_duplicate_ids(spark: SparkSession, source: Source) -> DataFrame:
    """List the project IDs that fail the uniqueness check.

    ``n_records`` counts an ID's rows and ``n_versions`` its distinct rows, ignoring the load
    timestamp. A single version means that the same row was reloaded.
    """
    return (
        read_table(spark, source, RAW_PROJECTS)
        .filter(col("oper_num").isNotNull())
        .groupBy(RAW_PROJECTS.text_columns)
        .agg(count("*").alias("copies"))
        .groupBy("oper_num")
        .agg(F.sum("copies").alias("n_records"), count("*").alias("n_versions"))
        .filter(col("n_records") > 1)
    )


def audit_null_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List the raw rows that fail a not-null check, with the values needed to trace them.

    A row with nulls in multiple required columns appears once for each.
    """

    def find_null_violations(table: RawTable, df: DataFrame) -> DataFrame:
        null_columns = [
            when(col(name).isNull(), name) for name in EXPECTATIONS[table].not_null
        ]
        row_id = col(table.id_column) if table.id_column else lit(None).cast("string")
        return df.filter(first_null_column(table).isNotNull()).select(
            lit(table.name).alias("source"),
            explode(array_compact(array(*null_columns))).alias("column_name"),
            row_id.alias("raw_id"),
            *raw_trace_columns(table),
        )

    return union_all(
        find_null_violations(table, df) for table, df in read_raw(spark, source).items()
    )
