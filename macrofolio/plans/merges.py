"""Upsert a new extract into a stored table, keeping the latest row per key by load timestamp.

Each merge is a single full outer join that rewrites the table with each row's merge action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from macrofolio.models.countries import CountryLookup
from macrofolio.models.current import (
    READING_KEY,
    annual_readings,
    latest_indicators,
    get_latest_readings,
    read_latest_readings,
)
from macrofolio.models.panel import valid_index_or_null, year_over_year_change
from macrofolio.models.rules import CPI, INDICATORS, IndicatorSourceRules
from macrofolio.operators.frames import max_row_per_key
from macrofolio.sources.documents import decode_documents, landed_projects
from macrofolio.sources.lines import landed_indicator
from macrofolio.sources.readers import Source, read_table
from macrofolio.sources.schemas import (
    INDICATOR_LINES,
    LOAD_TIMESTAMP_COLUMN,
    PROJECT_DOCUMENTS,
    RAW_PROJECTS,
)
from macrofolio.sources.warehouse import Warehouse

PROJECT_REGISTER = "project_register"
INDICATOR_SERIES = "indicator_series"

_PROJECT_KEY = ("oper_num",)
_RESTATEMENT_TOLERANCE = 1e-9


def _merge_action(timestamp_column: str) -> Column:
    """Return an incoming row's merge action by comparing its timestamp with ``stored_at``."""
    stored_at = col("stored_at")
    return (
        when(stored_at.isNull(), "inserted")
        .when(col(timestamp_column) > stored_at, "updated")
        .otherwise("stale")
    )


def _keeps_stored_row(action: Column) -> Column:
    return action.isin("untouched", "stale")


def _deduplicate_projects(raw_df: DataFrame) -> DataFrame:
    return max_row_per_key(
        raw_df.dropna(subset=_PROJECT_KEY), _PROJECT_KEY, [LOAD_TIMESTAMP_COLUMN]
    )


def merge_projects(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Merge project documents into the stored register, and return it with each row's action."""
    incoming_df = _deduplicate_projects(
        landed_projects(decode_documents(documents)).drop("record_id")
    )
    columns = RAW_PROJECTS.schema.names
    stored_df = warehouse.read(PROJECT_REGISTER).select(
        *_PROJECT_KEY,
        struct(*columns).alias("stored"),
        col(LOAD_TIMESTAMP_COLUMN).alias("stored_at"),
    )
    incoming_df = incoming_df.select(*_PROJECT_KEY, struct(*columns).alias("incoming"))
    action = when(col("incoming").isNull(), "untouched")
    action = action.otherwise(_merge_action(f"incoming.{LOAD_TIMESTAMP_COLUMN}"))
    merged_row = when(_keeps_stored_row(action), col("stored")).otherwise(
        col("incoming")
    )
    merged_df = stored_df.join(incoming_df, list(_PROJECT_KEY), "full").select(
        merged_row.alias("row"), action.alias("action")
    )
    return warehouse.write(PROJECT_REGISTER, merged_df.select("row.*", "action"))


def get_latest_released_observations(
    lines: DataFrame,
    countries: CountryLookup,
    indicators: Sequence[IndicatorSourceRules] = INDICATORS,
) -> DataFrame:
    """Return the latest value per indicator, country and year from batch or streaming lines."""
    raw_tables = {
        rules.table: landed_indicator(lines, rules.indicator) for rules in indicators
    }
    return get_latest_readings(annual_readings(raw_tables, countries)).drop(
        "observations"
    )


def _rename_as_previous(stored_df: DataFrame) -> DataFrame:
    """Rename the stored value and timestamp to avoid ambiguous columns when joining a release."""
    return stored_df.select(
        *READING_KEY,
        col("value").alias("previous_value"),
        col("loaded_at").alias("stored_at"),
    )


def _release_merge_action() -> Column:
    return when(col("value").isNull(), "untouched").otherwise(
        _merge_action("loaded_at")
    )


def _merged(release_column: str, stored_column: str) -> Column:
    """Select the released or stored value according to the row's merge action."""
    return when(
        _keeps_stored_row(_release_merge_action()), col(stored_column)
    ).otherwise(col(release_column))


def merge_indicators(warehouse: Warehouse, release_df: DataFrame) -> DataFrame:
    """Merge a release into the stored series, and return it with previous values and actions."""
    stored_df = _rename_as_previous(warehouse.read(INDICATOR_SERIES))
    base_action = _release_merge_action()
    action = (
        when(base_action != "updated", base_action)
        .when(col("value") == col("previous_value"), "confirmed")
        .otherwise("revised")
    )
    merged_df = release_df.join(stored_df, list(READING_KEY), "full").select(
        *READING_KEY,
        _merged("value", "previous_value").alias("value"),
        _merged("loaded_at", "stored_at").alias("loaded_at"),
        "previous_value",
        action.alias("action"),
    )
    return warehouse.write(INDICATOR_SERIES, merged_df)


def find_restatements(stored_df: DataFrame, release_df: DataFrame) -> DataFrame:
    """Return the inflation rates that would change if a CPI release were merged."""
    old_index = col("previous_value")
    new_index = _merged("value", "previous_value")
    old_pct = col("old_pct")
    new_pct = col("new_pct")
    change_type = (
        when(old_pct.eqNullSafe(new_pct), None)
        .when(old_pct.isNull(), "added")
        .when(new_pct.isNull(), "removed")
        .when(F.abs(new_pct - old_pct) > _RESTATEMENT_TOLERANCE, "restated")
    )
    return (
        release_df.join(_rename_as_previous(stored_df), list(READING_KEY), "full")
        .withColumns(
            {
                "old_pct": year_over_year_change(valid_index_or_null(old_index)),
                "new_pct": year_over_year_change(valid_index_or_null(new_index)),
            }
        )
        .select("country_code", "year", old_pct, new_pct, change_type.alias("change"))
        .dropna(subset="change")
    )


def upsert_projects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert a new extract of project documents into the stored register, one row per id.

    Returns the full register. Each row's ``action`` is ``inserted``, ``updated`` (fully replaced by
    a newer document), ``stale`` (the incoming document is not newer) or ``untouched`` (no incoming
    document). If the register does not exist, it is initialized from the raw project table.
    """
    warehouse = Warehouse(spark, output)
    if not warehouse.exists(PROJECT_REGISTER):
        raw_df = read_table(spark, source, RAW_PROJECTS)
        warehouse.write(PROJECT_REGISTER, _deduplicate_projects(raw_df))
    return merge_projects(warehouse, read_table(spark, source, PROJECT_DOCUMENTS))


def upsert_indicators(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert a new release of indicator values into the stored series, recording revisions.

    Returns the full series, including the pre-merge values. The actions match those of
    :func:`upsert_projects`, except that ``updated`` is split into ``revised`` and ``confirmed``.
    If the series does not exist, it is initialized from the raw indicator tables.
    """
    warehouse = Warehouse(spark, output)
    if not warehouse.exists(INDICATOR_SERIES):
        warehouse.write(
            INDICATOR_SERIES, latest_indicators(spark, source).drop("observations")
        )
    lines = read_table(spark, source, INDICATOR_LINES)
    return merge_indicators(
        warehouse,
        get_latest_released_observations(lines, CountryLookup.read(spark, source)),
    )


def inflation_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the annual inflation rates that a new indicator release adds, removes or changes.

    Nothing is written, so a release can be reviewed before it is merged. A revised index can
    restate both its own year and the following year.
    """
    lines = read_table(spark, source, INDICATOR_LINES)
    release_df = get_latest_released_observations(
        lines, CountryLookup.read(spark, source), [CPI]
    )
    return find_restatements(read_latest_readings(spark, source, [CPI]), release_df)
