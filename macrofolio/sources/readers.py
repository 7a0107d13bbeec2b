"""Locate and read the input tables.

A *source* is one location, or several that are searched in order. A location is

* a folder containing a file or folder ``<table>.parquet``, ``.orc``, ``.json`` or ``.csv``,
* the output folder of an upstream job, such as an import,
* ``catalog:<database>``, for tables in any catalog that the session is configured with,
* ``<table>=<file>`` or ``<table>=catalog:<name>``, for one table stored under another name, or
* ``prepared:<folder>``, the output of ``prepare_analysis_tables``, whose tables are reused to
  avoid cleaning and deduplicating the raw rows again.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from macrofolio import settings
from macrofolio.errors import InvalidInputError
from macrofolio.sources import files
from macrofolio.sources.members import DEFAULT_MEMBERS
from macrofolio.sources.schemas import (
    COUNTRY_MAPPING,
    INPUTS,
    RAW_TABLES,
    RawTable,
    Table,
)
from macrofolio.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Source = str | Sequence[str]
RawRows = dict[RawTable, DataFrame]

CORRUPT_RECORD_COLUMN = "unreadable_record"

_CATALOG_PREFIX = "catalog:"
_PREPARED_PREFIX = "prepared:"
_TYPED_FORMATS = ("parquet", "orc")
_FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
}


class MissingTableError(InvalidInputError):
    """Raised when a table is not found in any source location."""


class MissingColumnError(InvalidInputError):
    """A declared column is missing. Reading it as null would silently produce empty marts."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(f"{table} has no column {', '.join(columns)}")
        self.columns = [f"{table}.{column}" for column in columns]


def _reader_options(spark: SparkSession, fmt: str) -> dict[str, str]:
    multiline_options = (
        {"multiLine": settings.csv_line_breaks(spark)} if fmt == "csv" else {}
    )
    return _FORMAT_OPTIONS[fmt] | multiline_options


def _locations(source: Source) -> Sequence[str]:
    return [source] if isinstance(source, str) else source


def _candidate_locations(location: str, table: Table) -> list[tuple[str, str]]:
    """Return the ``(format, path)`` candidates that :func:`_locate_table` checks for a location."""
    name, _, path = location.partition("=")
    if path and name in INPUTS:
        if name != table.name:
            return []
        if path.startswith(_CATALOG_PREFIX):
            return [("catalog", path.removeprefix(_CATALOG_PREFIX))]
        return [(fmt, path) for fmt in _FORMAT_OPTIONS if path.endswith(f".{fmt}")]
    if location.startswith(_CATALOG_PREFIX):
        return [("catalog", f"{location.removeprefix(_CATALOG_PREFIX)}.{table.name}")]
    folder = location.removeprefix(_PREPARED_PREFIX).rstrip("/")
    file_candidates = [(fmt, f"{folder}/{table.name}.{fmt}") for fmt in _FORMAT_OPTIONS]
    return [*file_candidates, ("warehouse", folder)]


def _locate_table(spark: SparkSession, source: Source, table: Table) -> tuple[str, str]:
    """Return the table's format (a file format, ``warehouse`` or ``catalog``) and path or name."""

    def table_exists(fmt: str, path: str) -> bool:
        if fmt == "catalog":
            return spark.catalog.tableExists(path)
        if fmt == "warehouse":
            return Warehouse(spark, path).exists(table.name)
        return files.exists(spark, path)

    for location in _locations(source):
        for fmt, path in _candidate_locations(location, table):
            if table_exists(fmt, path):
                return fmt, path
    raise MissingTableError(f"no table {table.name} in {source}")


def _read_named_table(
    spark: SparkSession, fmt: str, path: str, table: Table
) -> DataFrame:
    return (
        spark.table(path)
        if fmt == "catalog"
        else Warehouse(spark, path).read(table.name)
    )


def _require_columns(
    table: Table, actual_columns: Sequence[str], required_columns: Sequence[str]
) -> None:
    available = {name.lower() for name in actual_columns}
    if missing := [name for name in required_columns if name.lower() not in available]:
        raise MissingColumnError(table.name, missing)


def _require_columns_in_every_file(
    spark: SparkSession, fmt: str, path: str, table: Table, required_schema: StructType
) -> None:
    for file_path in files.find_files_possibly_missing_columns(
        spark, path, fmt, required_schema
    ):
        _require_columns(
            table, files.column_names(spark, file_path, fmt), required_schema.names
        )


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    _require_columns(table, df.columns, table.schema.names)
    return df.select([col(field.name).cast(field.dataType) for field in table.schema])


def _stored_schema(
    spark: SparkSession, fmt: str, path: str, table: Table
) -> StructType:
    """Infer the schema from the files. In CSV and JSON, string columns get their declared type."""
    inferred_schema = spark.read.load(path, fmt, **_reader_options(spark, fmt)).schema
    if fmt in _TYPED_FORMATS:
        return inferred_schema
    declared_fields = {field.name: field for field in table.schema}
    return StructType(
        [
            (
                declared_fields.get(field.name, field)
                if field.dataType == StringType()
                else field
            )
            for field in inferred_schema
        ]
    )


def _scan_schema(
    spark: SparkSession,
    fmt: str,
    path: str,
    table: Table,
    required_columns: Sequence[str],
) -> StructType:
    """Validate that the files have ``required_columns``, and return the read schema.

    Spark matches CSV columns by position, so the schema follows the header order. For Parquet and
    ORC, every file is checked. JSON omits null fields, so only the table's essential columns are
    checked, and a column counts as missing only if it is null in every row.
    """
    if fmt == "csv":
        schema = _stored_schema(spark, fmt, path, table)
        _require_columns(table, schema.names, required_columns)
        return schema
    if fmt in _TYPED_FORMATS:
        required_schema = StructType([table.schema[name] for name in required_columns])
        _require_columns_in_every_file(spark, fmt, path, table, required_schema)
        return table.schema
    df = spark.read.load(path, fmt, table.schema)
    if not df.isEmpty():
        populated = [
            name for name in table.essential if not df.dropna(subset=name).isEmpty()
        ]
        _require_columns(table, populated, table.essential)
    return table.schema


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table with its declared schema, or raise :class:`MissingColumnError`."""
    fmt, path = _locate_table(spark, source, table)
    if fmt not in _FORMAT_OPTIONS:
        return _cast_to_schema(_read_named_table(spark, fmt, path, table), table)
    schema = _scan_schema(spark, fmt, path, table, table.schema.names)
    df = spark.read.load(path, fmt, schema, **_reader_options(spark, fmt))
    return df.selectExpr(*table.schema.names)


def read_with_stored_schema(
    spark: SparkSession, source: Source, table: Table
) -> DataFrame:
    """Read a table with its stored schema, including any undeclared columns."""
    fmt, path = _locate_table(spark, source, table)
    if fmt not in _FORMAT_OPTIONS:
        return _read_named_table(spark, fmt, path, table)
    schema = _stored_schema(spark, fmt, path, table)
    return spark.read.load(path, fmt, schema, **_reader_options(spark, fmt))


def read_export(spark: SparkSession, source: Source, table: RawTable) -> DataFrame:
    """Read a flat export, which may have typed columns and may omit the load timestamp.

    For CSV and JSON, :data:`CORRUPT_RECORD_COLUMN` holds the raw text of each malformed record.
    """
    fmt, path = _locate_table(spark, source, table)
    if fmt in _TYPED_FORMATS or fmt not in _FORMAT_OPTIONS:
        df = read_with_stored_schema(spark, source, table)
        _require_columns(table, df.columns, table.text_columns)
        if fmt in _TYPED_FORMATS:
            stored_schema = df.select(table.text_columns).schema
            _require_columns_in_every_file(spark, fmt, path, table, stored_schema)
        return df
    data_schema = _scan_schema(spark, fmt, path, table, table.text_columns)
    schema = StructType(
        [*data_schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    permissive_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return spark.read.load(
        path, fmt, schema, **_reader_options(spark, fmt) | permissive_options
    )


def read_raw(spark: SparkSession, source: Source) -> RawRows:
    """Read the three raw tables."""
    return {table: read_table(spark, source, table) for table in RAW_TABLES}


def read_mapping(spark: SparkSession, source: Source) -> DataFrame:
    """Read the country mapping, falling back to the default members if the table is missing."""
    try:
        return read_table(spark, source, COUNTRY_MAPPING)
    except MissingTableError:
        log.warning(
            "%s has no %s; using the default members", source, COUNTRY_MAPPING.name
        )
        members = array(*[struct(*map(lit, member)) for member in DEFAULT_MEMBERS])
        return spark.tvf.inline(members).toDF(*COUNTRY_MAPPING.schema.names)


def read_prepared(spark: SparkSession, source: Source, name: str) -> DataFrame | None:
    """Read a derived table from the ``prepared:`` location, or return None if none is set."""
    for location in _locations(source):
        if location.startswith(_PREPARED_PREFIX):
            return Warehouse(spark, location.removeprefix(_PREPARED_PREFIX)).read(name)
    return None


def stream_table(
    spark: SparkSession, source: Source, table: Table, files_per_batch: int
) -> DataFrame:
    """Read a table's existing and new files as a stream, using its declared schema."""
    fmt, path = _locate_table(spark, source, table)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "catalog":
        return _cast_to_schema(reader.table(path), table)
    if fmt == "warehouse":
        raise ValueError(
            f"{table.name} in {path} is replaced whole, so it cannot be streamed"
        )
    # Unlike a plain path, a glob lets the file source read a single file as well as a folder.
    glob_pattern = re.sub(r"(\w)$", r"[\1]", path)
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    schema = _scan_schema(spark, fmt, path, table, table.schema.names)
    df = reader.load(glob_pattern, fmt, schema, **_reader_options(spark, fmt))
    return df.selectExpr(*table.schema.names)
