"""Hot key detection: find keys with too many rows for a single task.

Row counts are estimated from a sample. The estimate only affects partitioning: every row is
processed and the results are the same regardless of which keys are detected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, monotonically_increasing_id

from macrofolio import settings
from macrofolio.operators.frames import create_literal_df

# Cap the list so that it can be broadcast. Any key beyond the cap accounts for less than
# 1/10,000 of the work and is processed as a regular key.
MAX_HOT_KEYS = 10_000

_MIN_HOT_KEY_ROWS = 100


@dataclass(frozen=True)
class HotKeys:
    """A broadcastable table of hot keys and their total row count."""

    table: DataFrame
    rows: float


def _sampling_rate(spark: SparkSession) -> float:
    # A join key becomes hot once both sides have sqrt(rows_per_task) rows. At this rate, a key
    # of that size appears about 30 times in the sample.
    return min(1.0, 30 / math.sqrt(settings.rows_per_task(spark)))


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample rows for estimating the row count per key.

    Operators sample their input by default. If the input comes from expensive row-level
    transformations, it is cheaper to sample first, transform the sample and pass it in.
    """
    return df.sample(_sampling_rate(df.sparkSession), seed=0)


def weighted_keys(
    sample_df: DataFrame, keys: Sequence[str], weight_col: str = "_rows"
) -> DataFrame:
    """Select the sampled keys with a ``weight_col`` that sums to each key's estimated row count."""
    return sample_df.select(
        *keys, lit(1 / _sampling_rate(sample_df.sparkSession)).alias(weight_col)
    )


def select_hot_keys(
    counts_df: DataFrame, threshold: float | None = None
) -> HotKeys | None:
    """Return the keys whose ``_rows`` exceeds ``threshold`` (default: rows per task), if any."""
    spark = counts_df.sparkSession
    hot_key_rows = (
        counts_df.filter(col("_rows") > (threshold or settings.rows_per_task(spark)))
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_key_rows:
        return None
    hot_keys_df = broadcast(create_literal_df(spark, hot_key_rows, counts_df.schema))
    return HotKeys(hot_keys_df, sum(row["_rows"] for row in hot_key_rows))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sample_df: DataFrame | None = None
) -> HotKeys | None:
    """Return the keys estimated to have more rows than one task should handle, if any."""
    weighted_df = weighted_keys(
        sample_rows(df) if sample_df is None else sample_df, keys
    )
    return select_hot_keys(
        weighted_df.groupBy(*keys).agg(F.sum("_rows").alias("_rows"))
    )


def straggler_threshold(spark: SparkSession, total_rows: int) -> float:
    """Return the row count above which a key causes a straggler when shuffling ``total_rows``."""
    rows_per_partition = max(
        _MIN_HOT_KEY_ROWS, total_rows / settings.shuffle_partitions(spark)
    )
    return min(rows_per_partition, settings.rows_per_task(spark))


def max_splits(spark: SparkSession) -> int:
    """Return the number of splits beyond which load balancing no longer improves."""
    return 4 * settings.shuffle_partitions(spark)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add ``_serial``, a row ID that is unique even across duplicate rows.

    Rows are sorted within each partition first, so a task retried after executor loss assigns
    the same IDs regardless of input order.
    """
    sorted_df = df.sortWithinPartitions(*df.columns)
    return sorted_df.withColumn("_serial", monotonically_increasing_id())
