"""Skew-aware window aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast

from macrofolio.operators.frames import alias_columns
from macrofolio.operators.hot_keys import HotKeys


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's group.

    Regular groups use a window. Groups in ``hot_keys`` avoid shuffling their rows: they use
    partial aggregation, and the single result per hot key is broadcast and joined back.
    """
    keys = list(keys)
    window_exprs = {
        name: expr.over(Window.partitionBy(keys)) for name, expr in aggregates.items()
    }
    if hot_keys is None:
        return df.withColumns(window_exprs)
    regular_df = df.join(hot_keys.table, keys, "left_anti").withColumns(window_exprs)
    skewed_df = df.join(hot_keys.table, keys, "left_semi")
    aggregates_df = skewed_df.groupBy(keys).agg(*alias_columns(aggregates))
    return regular_df.unionByName(skewed_df.join(broadcast(aggregates_df), keys))
