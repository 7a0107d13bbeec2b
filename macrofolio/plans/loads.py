"""Incremental load: append new feed records to the raw history and rebuild the marts.

Appended rows keep their source record id, so the raw tables themselves track what has been
loaded. This makes the load idempotent and safe to rerun after a failure at any point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macrofolio.models.countries import CountryLookup
from macrofolio.models.marts import MARTS, RISK_MART
from macrofolio.operators.frames import create_literal_df, union_all
from macrofolio.plans.build import build_models, count_model_rows
from macrofolio.plans.landing import (
    DOCUMENT_QUARANTINE,
    IMPORT_RETRIES,
    LINE_QUARANTINE,
    RETRY_DELAY_SECONDS,
    decode_for_landing,
)
from macrofolio.settings import RUN_YEAR
from macrofolio.sources.catalog import qualified_table_name
from macrofolio.sources.documents import landed_projects, unreadable_documents
from macrofolio.sources.lines import (
    DATASETS,
    classify_lines,
    landed_indicator,
    unreadable_lines,
)
from macrofolio.sources.readers import Source, read_raw, read_table
from macrofolio.sources.schemas import (
    INDICATOR_LINES,
    PROJECT_DOCUMENTS,
    RAW_PROJECTS,
    RAW_TABLES,
)
from macrofolio.sources.scratch import cached
from macrofolio.sources.warehouse import Warehouse
from macrofolio.steps import run_concurrently, with_retries

# Maps each target table to the transform that selects its rows from a decoded feed.
# Each record is routed to exactly one table.
Routes = Mapping[str, Callable[[DataFrame], DataFrame]]
_DOCUMENT_ROUTES: Routes = {
    RAW_PROJECTS.name: landed_projects,
    DOCUMENT_QUARANTINE: unreadable_documents,
}
_LINE_ROUTES: Routes = {
    **{
        table.name: partial(landed_indicator, dataset=name)
        for name, table in DATASETS.items()
    },
    LINE_QUARANTINE: unreadable_lines,
}


def _append_feed(
    feed: DataFrame,
    id_column: str,
    decode: Callable[[DataFrame], DataFrame],
    routes: Routes,
    warehouse: Warehouse,
) -> list[tuple[str, int]]:
    """Append records not yet in any ``routes`` table and return the appended count per table.

    Only the id column is read from existing tables, and previously loaded records are not decoded.
    """
    new_df = feed.dropDuplicates([id_column])
    existing_dfs = [warehouse.read(name) for name in routes if warehouse.exists(name)]
    if loaded_id_dfs := [
        df.select(id_column).dropna() for df in existing_dfs if id_column in df.columns
    ]:
        new_df = new_df.join(union_all(loaded_id_dfs), id_column, "left_anti")

    def append_rows(table_name: str, df: DataFrame) -> tuple[str, int]:
        warehouse.ensure_columns(table_name, df.schema)
        if row_count := df.count():
            warehouse.append(table_name, df)
        return table_name, row_count

    with cached(decode(new_df)) as parsed_df:
        steps = [
            partial(append_rows, name, route(parsed_df))
            for name, route in routes.items()
        ]
        return run_concurrently(warehouse.spark, *steps)


def append_feeds(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Append new records from both feeds to the stored raw tables.

    New records are identified by id alone, regardless of timestamp or content. Existing rows are
    preserved and unparseable records are quarantined. Returns the appended row count per table.
    """
    warehouse = Warehouse(spark, output)
    feeds = [
        (PROJECT_DOCUMENTS, "record_id", decode_for_landing, _DOCUMENT_ROUTES),
        (INDICATOR_LINES, "line_id", classify_lines, _LINE_ROUTES),
    ]
    import_steps = [
        partial(_append_feed, read_table(spark, source, table), *feed_args, warehouse)
        for table, *feed_args in feeds
    ]
    document_counts, line_counts = run_concurrently(
        spark,
        *[
            partial(with_retries, step, IMPORT_RETRIES, retry_delay)
            for step in import_steps
        ],
    )
    return create_literal_df(
        spark, document_counts + line_counts, "table_name string, appended_rows bigint"
    )


def _republish(
    warehouse: Warehouse, countries: CountryLookup, run_year: int, database: str
) -> None:
    build_models(
        read_raw(warehouse.spark, warehouse.root), countries, warehouse, run_year
    )
    for name in MARTS:
        warehouse.publish_table(name, database)
    warehouse.discard_own_superseded()


def _default_database_name(warehouse: Warehouse) -> str:
    """Return a deterministic database name that is unique to the output path."""
    return f"marts_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"


def republish_marts(
    spark: SparkSession,
    source: Source,
    output: str,
    run_year: int = RUN_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Rebuild from the raw tables in ``output`` and replace the published mart tables.

    ``source`` only supplies the country mapping. Returns each mart's row and country counts.
    """
    warehouse = Warehouse(spark, output)
    database = database or _default_database_name(warehouse)
    _republish(warehouse, CountryLookup.read(spark, source), run_year, database)
    return count_model_rows(
        spark,
        {name: spark.table(qualified_table_name(database, name)) for name in MARTS},
    )


def append_and_republish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_year: int = RUN_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Append both feeds to the raw history, rebuild, and replace the marts that dashboards read.

    Raw tables missing from the output are first bootstrapped from the source, followed by an
    initial publish. The marts are published as tables in ``database``, whose default name is
    derived from the output path. No audit is run, and reloading the same feeds is idempotent.
    Returns the risk mart, read from the catalog in a new session.
    """
    warehouse = Warehouse(spark, output)
    countries = CountryLookup.read(spark, source)
    database = database or _default_database_name(warehouse)
    missing_tables = [table for table in RAW_TABLES if not warehouse.exists(table.name)]
    if bootstrap_tables := {
        table.name: read_table(spark, source, table) for table in missing_tables
    }:
        run_concurrently(
            spark,
            *[partial(warehouse.write, *table) for table in bootstrap_tables.items()],
        )
        _republish(warehouse, countries, run_year, database)
    append_feeds(spark, source, warehouse.root)
    _republish(warehouse, countries, run_year, database)
    return spark.newSession().table(qualified_table_name(database, RISK_MART))
