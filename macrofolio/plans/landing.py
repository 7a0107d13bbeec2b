"""Ingest the project and indicator feeds, or flat exports, into string-typed raw tables.

Each import overwrites its raw tables with the feed's contents, so reruns never add duplicates.
No cleaning happens here; unparseable records go to a quarantine table.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from macrofolio.operators.frames import union_all
from macrofolio.sources.documents import (
    decode_documents,
    landed_projects,
    unreadable_documents,
)
from macrofolio.sources.lines import (
    DATASETS,
    FIELDS,
    classify_lines,
    landed_indicator,
    unreadable_lines,
)
from macrofolio.sources.readers import (
    CORRUPT_RECORD_COLUMN,
    Source,
    read_export,
    read_table,
)
from macrofolio.sources.schemas import (
    INDICATOR_LINES,
    LOAD_TIMESTAMP_COLUMN,
    PROJECT_DOCUMENTS,
    RAW_PROJECTS,
    RAW_TABLES,
    RawTable,
)
from macrofolio.sources.scratch import cached
from macrofolio.sources.warehouse import Warehouse
from macrofolio.steps import run_concurrently, with_retries

DOCUMENT_QUARANTINE = "quarantine_project_documents"
LINE_QUARANTINE = "quarantine_indicator_lines"

IMPORT_RETRIES = 3
RETRY_DELAY_SECONDS = 5.0


def decode_for_landing(documents: DataFrame) -> DataFrame:
    """Decode documents, keeping ``body`` only for records that will be quarantined."""
    body_if_unreadable = when(col("fields").isNull(), col("body"))
    return decode_documents(documents).withColumn("body", body_if_unreadable)


def _import_documents(documents: DataFrame, warehouse: Warehouse) -> DataFrame:
    with cached(
        decode_for_landing(documents.dropDuplicates(["record_id"]))
    ) as parsed_df:
        warehouse.write(DOCUMENT_QUARANTINE, unreadable_documents(parsed_df))
        return warehouse.write(RAW_PROJECTS.name, landed_projects(parsed_df))


def _import_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    def land_dataset(parsed_df: DataFrame, dataset: str) -> DataFrame:
        landed_df = warehouse.write(
            DATASETS[dataset].name, landed_indicator(parsed_df, dataset)
        )
        return landed_df.toDF("line_id", *FIELDS, LOAD_TIMESTAMP_COLUMN).select(
            "line_id", lit(dataset).alias("dataset"), *FIELDS, LOAD_TIMESTAMP_COLUMN
        )

    with cached(classify_lines(lines.dropDuplicates(["line_id"]))) as parsed_df:
        *landed_dfs, _ = run_concurrently(
            warehouse.spark,
            *[partial(land_dataset, parsed_df, dataset) for dataset in DATASETS],
            partial(warehouse.write, LINE_QUARANTINE, unreadable_lines(parsed_df)),
        )
    return union_all(landed_dfs)


def land_projects(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Flatten the JSON document feed into ``raw_projects`` and return that table.

    Records are deduplicated by id and use their extraction time as the load timestamp. Fields keep
    their original text; missing fields are null and unknown fields are dropped. A body that is not
    exactly one JSON object is quarantined. Failed imports are retried.
    """
    warehouse = Warehouse(spark, output)
    return with_retries(
        lambda: _import_documents(
            read_table(spark, source, PROJECT_DOCUMENTS), warehouse
        ),
        IMPORT_RETRIES,
        retry_delay,
    )


def land_indicators(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Split the CSV line feed into ``raw_cpi`` and ``raw_unemployment`` and return their union.

    Lines are deduplicated by id and use their extraction time as the load timestamp. Lines from an
    unknown dataset, or without exactly five correctly quoted fields, are quarantined. Failed
    imports are retried.
    """
    warehouse = Warehouse(spark, output)
    return with_retries(
        lambda: _import_lines(read_table(spark, source, INDICATOR_LINES), warehouse),
        IMPORT_RETRIES,
        retry_delay,
    )


def export_to_raw_table(
    export_df: DataFrame, table: RawTable, loaded_at: str
) -> DataFrame:
    """Cast a flat export to the raw schema, filling missing load timestamps with ``loaded_at``."""
    load_timestamp = lit(loaded_at).cast("timestamp_ntz")
    if LOAD_TIMESTAMP_COLUMN in export_df.columns:
        load_timestamp = coalesce(
            col(LOAD_TIMESTAMP_COLUMN).cast("timestamp_ntz"), load_timestamp
        )
    string_columns = [col(name).cast("string") for name in table.text_columns]
    return export_df.select(
        *string_columns, load_timestamp.alias(LOAD_TIMESTAMP_COLUMN)
    )


def _import_export(
    export_df: DataFrame, table: RawTable, loaded_at: str, warehouse: Warehouse
) -> DataFrame:
    if CORRUPT_RECORD_COLUMN not in export_df.columns:
        return warehouse.write(
            table.name, export_to_raw_table(export_df, table, loaded_at)
        )
    is_corrupt = col(CORRUPT_RECORD_COLUMN).isNotNull()
    with cached(export_df):
        warehouse.write(
            f"quarantine_export_{table.name}",
            export_df.filter(is_corrupt).select(CORRUPT_RECORD_COLUMN),
        )
        return warehouse.write(
            table.name,
            export_to_raw_table(export_df.filter(~is_corrupt), table, loaded_at),
        )


def land_flat_exports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loaded_at: str | None = None,
) -> DataFrame:
    """Import the three sources from flat tables, such as downloaded CSV files or a database.

    Columns are cast to strings and undeclared columns are dropped. Missing load timestamps are set
    to ``loaded_at``, which defaults to the current UTC time. Missing JSON fields are null, and
    corrupt CSV or JSON records are quarantined. Returns each table's row count and load timestamp
    range.
    """
    warehouse = Warehouse(spark, output)
    loaded_at = loaded_at or datetime.now(UTC).isoformat()

    def land_table(table: RawTable) -> DataFrame:
        return _import_export(
            read_export(spark, source, table), table, loaded_at, warehouse
        ).agg(
            lit(table.name).alias("source"),
            count("*").alias("row_count"),
            F.min(LOAD_TIMESTAMP_COLUMN).alias("first_loaded_at"),
            F.max(LOAD_TIMESTAMP_COLUMN).alias("last_loaded_at"),
        )

    return union_all(
        run_concurrently(spark, *[partial(land_table, table) for table in RAW_TABLES])
    )
