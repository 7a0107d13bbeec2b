"""Publish the stored marts for dashboards as queryable views with a column catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit

from macrofolio.models.countries import CountryLookup
from macrofolio.models.marts import MARTS
from macrofolio.models.staging import create_temp_view
from macrofolio.operators.frames import named_struct, union_all
from macrofolio.plans.build import build_models
from macrofolio.settings import RUN_YEAR
from macrofolio.sources.readers import Source, read_raw
from macrofolio.sources.warehouse import Warehouse

MART_CATALOG = "mart_catalog"


def publish_marts(warehouse: Warehouse, database: str | None = None) -> None:
    """Register the stored marts as temporary views in this session.

    If ``database`` is given, also create permanent views there for any tool that shares the
    metastore. Any job that later rewrites a mart also updates its view.
    """
    for name in MARTS:
        create_temp_view(name, warehouse.read(name))
        warehouse.publish(name, database)


def describe_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, row count and null count."""
    column_stats = [
        named_struct(
            column_name=lit(column),
            data_type=lit(data_type),
            row_count=count("*"),
            null_count=count_if(col(column).isNull()),
        )
        for column, data_type in df.dtypes
    ]
    stats_df = df.agg(array(*column_stats).alias("columns"))
    return stats_df.select(lit(table_name).alias("table_name"), inline("columns"))


def refresh_mart_catalog(spark: SparkSession, output: str) -> DataFrame:
    """Rebuild the column catalog from the stored marts."""
    warehouse = Warehouse(spark, output)
    catalog_df = union_all(
        describe_columns(name, warehouse.read(name)) for name in MARTS
    )
    return warehouse.write(MART_CATALOG, catalog_df)


def publish_mart_catalog(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_year: int = RUN_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Build the marts, register them as views and return their column catalog.

    The catalog describes the stored data for dashboard tools: one row per column with its data
    type, row count and null count. If ``database`` is given, permanent views are created there.
    """
    warehouse = Warehouse(spark, output)
    build_models(
        read_raw(spark, source), CountryLookup.read(spark, source), warehouse, run_year
    )
    publish_marts(warehouse, database)
    return refresh_mart_catalog(spark, warehouse.root)
