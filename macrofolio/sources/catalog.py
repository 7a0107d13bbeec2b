"""Register Parquet directories as persistent views and tables in the shared catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_or_replace_view(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    base_path: str,
    subdirs: Sequence[str],
) -> None:
    """Create or replace a view over ``subdirs`` of ``base_path``.

    Active sessions see the change immediately.
    """
    if subdirs:
        pattern = subdirs[0] if len(subdirs) == 1 else "{" + ",".join(subdirs) + "}"
        query = f"SELECT * FROM parquet.{_quote_identifier(f'{base_path}/{pattern}')}"
    else:
        query = f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>))"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_table_name(database, name)} AS {query}"
    )


def register_external_table(
    spark: SparkSession, database: str, name: str, schema: StructType, path: str
) -> None:
    """Register an external table at ``path``, replacing any view with the same name.

    An existing external table's location is updated atomically, so its name always resolves. As
    with any Parquet table, other sessions that have already read it must run ``REFRESH TABLE``.
    """
    table = qualified_table_name(database, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    table_type = get_table_type(spark, database, name)
    if table_type == "EXTERNAL":
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        return
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {table}")
    spark.catalog.createTable(table, path, "parquet", schema)


def get_table_type(spark: SparkSession, database: str, name: str) -> str | None:
    """Return ``MANAGED``, ``EXTERNAL`` or ``VIEW``, or None if the table does not exist."""
    table = qualified_table_name(database, name)
    return (
        spark.catalog.getTable(table).tableType
        if spark.catalog.tableExists(table)
        else None
    )


def qualified_table_name(database: str, name: str) -> str:
    """Return the database-qualified table name, with both identifiers quoted for SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
