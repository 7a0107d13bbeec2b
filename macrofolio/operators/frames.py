"""DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to scan."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def named_struct(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return struct(*alias_columns(fields))


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With ``withColumn``, the expression would be inlined into every filter on the column.
    """
    return df.select("*", inline(array(named_struct(**columns))))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, then by the other columns in schema order.

    Nulls sort lowest. Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    sort_cols = [
        *order_by,
        *[name for name in df.columns if name not in (*keys, *order_by)],
    ]
    max_df = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_best"))
    return max_df.select(*keys, "_best.*").select(df.columns)
