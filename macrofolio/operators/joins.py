"""Equi-joins for skewed keys and for lookup tables of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from macrofolio import settings
from macrofolio.operators.hot_keys import (
    HotKeys,
    select_hot_keys,
    max_splits,
    sample_rows,
    weighted_keys,
    with_row_id,
)
from macrofolio.sources.scratch import checkpoint


def _measure_size_bytes(df: DataFrame) -> int:
    row_bytes = octet_length(concat_ws("", *df.columns)) + 8 * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    The data is scanned only if the optimizer's size estimate exceeds the threshold.
    """
    threshold = settings.broadcast_bytes(df.sparkSession)
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= threshold or _measure_size_bytes(df) <= threshold
    )


class LookupTable:
    """A computed lookup table that chooses its join strategy by size.

    The table is checkpointed and measured once. A small table is broadcast to avoid shuffling
    the other side; a larger one is joined with :func:`skew_join`.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._table = checkpoint(df)
        self._keys = list(keys)
        self.value_columns = [name for name in df.columns if name not in keys]
        self._small = _measure_size_bytes(self._table) <= settings.broadcast_bytes(
            df.sparkSession
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to ``df``: ``left`` keeps unmatched rows, ``inner`` drops them."""
        if self._small:
            return df.join(broadcast(self._table), self._keys, how)
        return skew_join(df, self._table, self._keys, how)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the keys in the lookup table, which must have unique keys."""
        return self.attach(df, "inner").select(df.columns)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    samples: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``right`` or ``full`` join, salting hot keys across tasks.

    Adaptive query execution (AQE) does not split full outer joins, and it detects skew from input
    size, whereas duplicate keys on both sides inflate the output. Each hot key gets a salt grid:
    a left row is replicated across one grid row and a right row across one grid column, so each
    pair matches in exactly one cell. All other keys use a regular join.
    """
    left_sample, right_sample = samples or (sample_rows(left), sample_rows(right))
    hot_keys = _find_hot_join_keys(left_sample, right_sample, keys)
    keys = list(keys)
    if hot_keys is None:
        return left.join(right, keys, how)
    regular_dfs = [
        side.join(hot_keys.table, keys, "left_anti") for side in (left, right)
    ]
    skewed_dfs = [
        side.join(hot_keys.table, keys, "left_semi") for side in (left, right)
    ]
    return (
        regular_dfs[0]
        .join(regular_dfs[1], keys, how)
        .union(_grid_join(*skewed_dfs, hot_keys, keys, how))
    )


def _grid_join(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys, keys: Sequence[str], how: str
) -> DataFrame:
    grids_df = _build_salt_grids(hot_keys, keys)
    salted_keys = [*keys, "_grid_row", "_grid_column"]
    # A fixed partition count stops AQE from coalescing cells with small input but large output.
    num_partitions = settings.shuffle_partitions(left.sparkSession)
    left_salted = _salt_and_replicate(
        left, grids_df, keys, "_grid_row", "_grid_column", "_left_copied"
    )
    right_salted = _salt_and_replicate(
        right, grids_df, keys, "_grid_column", "_grid_row", "_right_copied"
    )
    joined_df = left_salted.repartition(num_partitions, *salted_keys).join(
        right_salted.repartition(num_partitions, *salted_keys), salted_keys, how
    )

    # A row is replicated only if its key was seen on the other side. A replica with no match in
    # its own cell matches in another, so it must not be emitted as an unmatched row.
    left_replicated = col("_left_copied")
    right_replicated = col("_right_copied")
    is_matched = left_replicated.isNotNull() & right_replicated.isNotNull()
    return joined_df.filter(
        is_matched | ~coalesce(left_replicated, right_replicated)
    ).drop("_grid_row", "_grid_column", "_left_copied", "_right_copied")


def _find_hot_join_keys(
    left_sample: DataFrame, right_sample: DataFrame, keys: Sequence[str]
) -> HotKeys | None:
    """Return the keys that produce too many joined rows, with estimated row counts per side."""
    weighted_df = weighted_keys(left_sample, keys, "_left").unionByName(
        weighted_keys(right_sample, keys, "_right"), allowMissingColumns=True
    )
    side_counts = [
        greatest(F.sum(side), lit(1.0)).alias(side) for side in ("_left", "_right")
    ]
    counts_df = weighted_df.dropna(subset=list(keys)).groupBy(*keys).agg(*side_counts)
    return select_hot_keys(counts_df.withColumn("_rows", col("_left") * col("_right")))


def _build_salt_grids(hot_keys: HotKeys, keys: Sequence[str]) -> DataFrame:
    """Size each hot key's salt grid in proportion to the two sides, to minimize replication."""
    spark = hot_keys.table.sparkSession
    required_cells = ceil(col("_rows") / settings.rows_per_task(spark))
    num_cells = least(required_cells, lit(max_splits(spark)))
    ideal_height = floor(sqrt(num_cells * col("_left") / col("_right")))
    height = least(num_cells, greatest(ideal_height, lit(1)))
    return hot_keys.table.select(
        *keys,
        height.alias("_grid_rows"),
        ceil(num_cells / height).alias("_grid_columns"),
    )


def _salt_and_replicate(
    df: DataFrame,
    grids_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    replica_col: str,
    flag_col: str,
) -> DataFrame:
    """Assign each row a salt in ``salt_col`` and replicate it for every ``replica_col`` value."""
    num_salts, num_replicas = (col(f"{axis}s") for axis in (salt_col, replica_col))
    return (
        with_row_id(df)
        .join(grids_df, list(keys))
        .select(
            *df.columns,
            pmod(xxhash64("_serial"), num_salts).alias(salt_col),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_col),
            (num_replicas > 1).alias(flag_col),
        )
    )
