"""Lightweight profiling of every raw column: one scan per table, and only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from macrofolio.operators.frames import create_literal_df, named_struct, union_all
from macrofolio.operators.sketches import group_by_salted_keys
from macrofolio.sources.readers import RawRows, Source, read_raw
from macrofolio.sources.schemas import RAW_TABLES, RawTable

_COLUMN_KEYS = ["source", "column_name"]
# 2**15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15


def _sketch_columns(
    raw_dfs: RawRows, build_aggs: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Compute partial aggregates, returning one row per raw text column and salt bucket."""

    def sketch_table(table: RawTable, df: DataFrame) -> DataFrame:
        column_structs = [
            named_struct(column_name=lit(c), **build_aggs(col(c)))
            for c in table.text_columns
        ]
        partial_aggs = group_by_salted_keys(df).agg(
            array(*column_structs).alias("columns")
        )
        return partial_aggs.select(lit(table.name).alias("source"), inline("columns"))

    return union_all(sketch_table(table, df) for table, df in raw_dfs.items())


def approx_distinct_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count each raw column's non-null values and estimate its cardinality to within about 1%.

    This reveals low-cardinality keys and high-cardinality labels without shuffling the rows.
    """

    def build_aggs(column: Column) -> dict[str, Column]:
        # Hash the values first, because the sketch would otherwise skip empty strings.
        hashed = when(column.isNotNull(), xxhash64(column))
        return {"rows": count(column), "sketch": hll_sketch_agg(hashed, _REGISTER_BITS)}

    # Add a zero-count seed row for each column, so that an empty table still lists its columns.
    seed_rows = [
        (table.name, name, 0) for table in RAW_TABLES for name in table.text_columns
    ]
    seed_df = create_literal_df(
        spark, seed_rows, "source string, column_name string, rows bigint"
    )
    # A self-union makes even a single sketch estimate from its registers alone, so that the
    # result does not depend on row order.
    merged_sketch = hll_union(hll_union_agg("sketch"), hll_union_agg("sketch"))
    return (
        _sketch_columns(read_raw(spark, source), build_aggs)
        .unionByName(seed_df, allowMissingColumns=True)
        .groupBy(_COLUMN_KEYS)
        .agg(
            F.sum("rows").alias("non_null_rows"),
            hll_sketch_estimate(merged_sketch).alias("approx_distinct"),
        )
    )


def approx_frequent_values(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """List each raw column's most frequent values to reveal placeholders and hot keys.

    Every value in more than ``min_share`` of a table's rows is listed, and none in less than
    half that share. The error in each count is less than ``min_share / 8`` of the table's rows.
    """
    # A frequent-items sketch that tracks m values has a count error below 3.5 / m of the rows.
    top_k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(28 / min_share))

    def build_aggs(column: Column) -> dict[str, Column]:
        sketch = call_function("approx_top_k_accumulate", column, max_items_tracked)
        return {"rows": count("*"), "sketch": sketch}

    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        _sketch_columns(read_raw(spark, source), build_aggs)
        .groupBy(_COLUMN_KEYS)
        .agg(F.sum("rows").alias("table_rows"), merged_sketch.alias("sketch"))
        .select("*", inline(frequent_items).alias("raw_value", "approx_rows"))
        .filter(col("raw_value").isNotNull())
        .filter(col("approx_rows") > 0.75 * min_share * col("table_rows"))
        .select(*_COLUMN_KEYS, "raw_value", "approx_rows")
    )
