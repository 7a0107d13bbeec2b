"""Reports on raw rows that staging rejects or that cause strict staging to fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from macrofolio.models.rules import INDICATORS, SOURCES, SourceRules
from macrofolio.models.staging import find_unparseable_dates
from macrofolio.operators.frames import union_all
from macrofolio.quality.audit import raw_trace_columns
from macrofolio.sources.readers import Source, read_table
from macrofolio.sources.schemas import LOAD_TIMESTAMP_COLUMN
from macrofolio.sources.warehouse import Warehouse


def rejected_rows(raw_df: DataFrame, rules: SourceRules) -> DataFrame:
    """Return the rows that staging rejects, each with the first check it fails."""
    return raw_df.filter(rules.reject_reason.isNotNull()).select(
        lit(rules.table.name).alias("source"),
        rules.reject_reason.alias("reason"),
        *raw_trace_columns(rules.table),
    )


def staging_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every raw row that staging rejects to the warehouse, so that none is dropped silently.

    ``reason`` is the first failed check: ``code``, ``name``, ``value`` or ``year``. The staged and
    rejected row counts add up to the raw row count.
    """
    rejects = union_all(
        rejected_rows(read_table(spark, source, r.table), r) for r in SOURCES
    )
    return Warehouse(spark, output).write("staging_rejects", rejects)


def strict_date_failures(spark: SparkSession, source: Source) -> DataFrame:
    """List the unparseable indicator dates that must be fixed before strict staging can succeed.

    Returns one row per table and raw date string, with its row count and first load time.
    """
    invalid_dates = union_all(
        find_unparseable_dates(read_table(spark, source, rules.table), rules).select(
            lit(rules.table.name).alias("source"),
            col("date").alias("raw_date"),
            LOAD_TIMESTAMP_COLUMN,
        )
        for rules in INDICATORS
    )
    return invalid_dates.groupBy("source", "raw_date").agg(
        count("*").alias("row_count"),
        F.min(LOAD_TIMESTAMP_COLUMN).alias("first_loaded_at"),
    )
