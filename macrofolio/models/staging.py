"""Staging models: filter out invalid rows, cast columns and standardize countries.

Staging uses only row-level transformations and never shuffles, so the same functions work for
batch and streaming. Duplicates and superseded versions are retained.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from macrofolio.errors import InvalidInputError
from macrofolio.functions.numbers import parse_number
from macrofolio.models.countries import CountryLookup
from macrofolio.models.rules import (
    CPI,
    INDICATORS,
    PROJECTS,
    UNEMPLOYMENT,
    IndicatorSourceRules,
    SourceRules,
)
from macrofolio.operators.frames import alias_columns, union_all, with_computed_columns
from macrofolio.sources.readers import RawRows, Source, read_table
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN
from macrofolio.sources.warehouse import Warehouse


class UnreadableDate(InvalidInputError):
    """Raised in strict mode when a date cannot be parsed."""


def with_standard_country(
    raw_df: DataFrame, rules: SourceRules, countries: CountryLookup
) -> DataFrame:
    """Add the standard ``country_code`` and ``country_name`` to the rows of a raw table."""
    return countries.harmonize(raw_df, rules.code, rules.own_name, rules.match_on)


def cast_projects(
    valid_df: DataFrame, countries: CountryLookup, *passthrough_cols: str
) -> DataFrame:
    """Cast validated project rows to the staging schema, with ``passthrough_cols`` first."""
    dated_df = valid_df.withColumn("approval_date", PROJECTS.parsed["apprvl_dt"])
    columns = {
        "project_id": col("oper_num"),
        "project_name": col("oper_nm"),
        "approval_year": PROJECTS.approval_year(col("approval_date")),
        "approval_date": col("approval_date"),
        "signature_date": PROJECTS.parsed["sign_dt"],
        "country_code": col("country_code"),
        "country_name": col("country_name"),
        "status": col("publc_sts_nm"),
        "sector": col("sector_nm"),
        "subsector": col("subsector_nm"),
        "operation_type": col("opertyp_nm"),
        "amount_approved_usd": PROJECTS.parsed["orig_apprvd_useq_amnt"],
        "total_cost_usd": PROJECTS.value,
        "local_counterpart_usd": PROJECTS.parsed["loc_cntrprt"],
        "environmental_category": col("envmntl_clssfctn_cd"),
        "status_code": col("sts_cd"),
        "loaded_at": col(LOAD_TIMESTAMP_COLUMN),
    }
    return with_standard_country(dated_df, PROJECTS, countries).select(
        *passthrough_cols, *alias_columns(columns)
    )


def stage_projects(
    raw_df: DataFrame, countries: CountryLookup, *passthrough_cols: str
) -> DataFrame:
    """Return typed project rows that have a country code and a parseable total cost."""
    return cast_projects(raw_df.filter(PROJECTS.passes()), countries, *passthrough_cols)


def stage_indicator(
    raw_df: DataFrame, rules: IndicatorSourceRules, countries: CountryLookup
) -> DataFrame:
    """Return typed observations that have a country, a parseable value and a year."""
    standardized_df = with_standard_country(
        raw_df.filter(rules.passes("code", "name")), rules, countries
    )
    typed_df = with_computed_columns(
        standardized_df, year=rules.year, number=parse_number(rules.value_text)
    )
    return typed_df.filter(
        col("number").isNotNull() & rules.accepts_year(col("year"))
    ).select(
        "country_name",
        "country_code",
        "year",
        rules.record_date.alias("record_date"),
        col("number").alias(rules.measure),
        col(LOAD_TIMESTAMP_COLUMN).alias("loaded_at"),
    )


def union_indicators(
    staged_tables: Mapping[IndicatorSourceRules, DataFrame],
) -> DataFrame:
    """Union staged tables in long format, with ``indicator`` first and the measure as ``value``."""
    return union_all(
        df.select(lit(rules.indicator).alias("indicator"), "*").withColumnRenamed(
            rules.measure, "value"
        )
        for rules, df in staged_tables.items()
    )


def select_indicator(
    indicators_df: DataFrame, rules: IndicatorSourceRules
) -> DataFrame:
    """Select one indicator from a long-format table and restore its staging schema."""
    df = indicators_df.filter(col("indicator") == rules.indicator)
    return df.drop("indicator").withColumnRenamed("value", rules.measure)


def stage_indicators(raw_tables: RawRows, countries: CountryLookup) -> DataFrame:
    """Stage and union the indicator tables present in ``raw_tables``."""
    available_rules = [rules for rules in INDICATORS if rules.table in raw_tables]
    return union_indicators(
        {r: stage_indicator(raw_tables[r.table], r, countries) for r in available_rules}
    )


def read_indicators(
    spark: SparkSession,
    source: Source,
    indicators: Sequence[IndicatorSourceRules] = INDICATORS,
) -> RawRows:
    """Read the raw tables for the given indicators."""
    return {rules.table: read_table(spark, source, rules.table) for rules in indicators}


def find_unparseable_dates(raw_df: DataFrame, rules: IndicatorSourceRules) -> DataFrame:
    """Return otherwise valid raw rows whose dates are rejected in strict mode."""
    return raw_df.filter(rules.passes() & rules.stops_strict_staging)


def validate_dates(raw_df: DataFrame, rules: IndicatorSourceRules) -> None:
    """Raise :class:`UnreadableDate` for invalid dates that non-strict mode stores as null."""
    invalid_row = find_unparseable_dates(raw_df, rules).select("date").first()
    if invalid_row is not None:
        raise UnreadableDate(
            f"{rules.table.name} has unreadable dates, such as {invalid_row['date']!r};"
            " strict_date_failures lists them all"
        )


def load_staged_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Read and stage projects without creating a view or writing a table."""
    return stage_projects(
        read_table(spark, source, PROJECTS.table), CountryLookup.read(spark, source)
    )


def load_staged_indicator(
    spark: SparkSession,
    source: Source,
    rules: IndicatorSourceRules,
    strict: bool = False,
) -> DataFrame:
    """Read and stage one indicator without writing it."""
    raw_df = read_table(spark, source, rules.table)
    if strict:
        validate_dates(raw_df, rules)
    return stage_indicator(raw_df, rules, CountryLookup.read(spark, source))


def create_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def stg_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Create and return the projects staging view, with typed columns and business names.

    Rows must have a parseable total cost and a non-placeholder country code; other unparseable
    values become null. Member countries get their standard code and official name.
    """
    return create_temp_view(PROJECTS.model, load_staged_projects(spark, source))


def stg_cpi(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the CPI rows that have a country, a parseable value and a four-character year.

    Header rows and most monthly and quarterly rows are filtered out. An unparseable date becomes
    null; with ``strict``, it fails the job before anything is written.
    """
    return Warehouse(spark, output).write(
        CPI.model, load_staged_indicator(spark, source, CPI, strict)
    )


def stg_unemployment(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the unemployment rows that have a country, a parseable value and a numeric year.

    Monthly and quarterly rows are assigned to their year. An unparseable date becomes null; with
    ``strict``, one that contains a slash fails the job before anything is written.
    """
    staged_df = load_staged_indicator(spark, source, UNEMPLOYMENT, strict)
    return Warehouse(spark, output).write(UNEMPLOYMENT.model, staged_df)
