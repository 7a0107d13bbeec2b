"""Skew-aware lag, lead and running totals."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from macrofolio import settings
from macrofolio.operators.hot_keys import HotKeys, max_splits, with_row_id
from macrofolio.sources.scratch import checkpoint


@dataclass(frozen=True)
class OrderedScan:
    """Lag, lead and running total columns computed over ordered groups.

    A window function sends a whole group to one task. Regular groups are processed that way,
    but hot groups are range-partitioned into slices. Each slice is scanned independently and then
    adjusted using one-row summaries of the other slices.

    ``order`` is ascending with nulls first. ``previous``, ``following`` and ``running`` map output
    column names to the input expressions for lag, lead and running totals respectively. Running
    totals include the current row, and their inputs must not be null.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)
    running: Mapping[str, Column] = field(default_factory=dict)

    def apply(self, df: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
        """Add the columns to ``df``, range-partitioning the groups in ``hot_keys``.

        With hot keys, ``df`` is evaluated three times; checkpoint it if that is expensive.
        """
        if hot_keys is None:
            return self._scan_whole(df)
        keys = list(self.keys)
        regular_df = self._scan_whole(df.join(hot_keys.table, keys, "left_anti"))
        skewed_df = self._scan_slices(
            df.join(hot_keys.table, keys, "left_semi"), hot_keys.rows
        )
        columns = [*df.columns, *self.previous, *self.following, *self.running]
        return regular_df.select(columns).union(skewed_df.select(columns))

    def _scan_whole(self, df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        running_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {name: lag(expr).over(group_window) for name, expr in self.previous.items()}
            | {
                name: lead(expr).over(group_window)
                for name, expr in self.following.items()
            }
            | {
                name: F.sum(expr).over(running_window)
                for name, expr in self.running.items()
            }
        )

    def _scan_slices(self, df: DataFrame, row_count: float) -> DataFrame:
        spark = df.sparkSession
        num_slices = min(
            math.ceil(row_count / settings.rows_per_task(spark)), max_splits(spark)
        )
        sort_cols = [*self.order, "_serial"]
        # Range boundaries are resampled on every evaluation; checkpoint to keep them stable.
        sliced_df = checkpoint(
            with_row_id(df)
            .repartitionByRange(num_slices, *self.keys, *sort_cols)
            .withColumn("_slice", spark_partition_id())
        )

        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*sort_cols)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        adjusted_cols = {
            name: col(name) + F.sum(expr).over(running_window)
            for name, expr in self.running.items()
        }
        for offset_fn, columns in ((lag, self.previous), (lead, self.following)):
            is_boundary = offset_fn("_serial").over(slice_window).isNull()
            for name, expr in columns.items():
                adjusted_cols[name] = when(is_boundary, col(name)).otherwise(
                    offset_fn(expr).over(slice_window)
                )

        # Safe to broadcast: there are fewer summaries than hot keys plus slices, both capped.
        carryover_df = broadcast(
            self._carried_into_slices(sliced_df, struct(*sort_cols))
        )
        return sliced_df.join(carryover_df, [*self.keys, "_slice"]).withColumns(
            adjusted_cols
        )

    def _carried_into_slices(self, sliced_df: DataFrame, sort_key: Column) -> DataFrame:
        """Return each slice's boundary lag and lead values and the totals of preceding slices."""
        summaries_df = sliced_df.groupBy(*self.keys, "_slice").agg(
            *[
                max_by(expr, sort_key).alias(name)
                for name, expr in self.previous.items()
            ],
            *[
                min_by(expr, sort_key).alias(name)
                for name, expr in self.following.items()
            ],
            *[F.sum(expr).alias(name) for name, expr in self.running.items()],
        )
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        return summaries_df.withColumns(
            {name: lag(name).over(group_window) for name in self.previous}
            | {name: lead(name).over(group_window) for name in self.following}
            | {
                name: coalesce(F.sum(name).over(preceding_window), lit(0))
                for name in self.running
            }
        )
