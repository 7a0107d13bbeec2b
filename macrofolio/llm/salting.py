"""Salted joins for skewed data, where a single key may account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from macrofolio.operators.hot_keys import max_splits
from macrofolio.sources.scratch import checkpoint


def add_partition_salt(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame with a ``_salt`` column derived from the partition id.

    The checkpoint keeps the salt stable across task retries. The salt can also distinguish rows
    that are identical in every column.
    """
    salt = spark_partition_id() % max_splits(df.sparkSession)
    return checkpoint(df.withColumn("_salt", salt))


def attach(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df`` to the output of :func:`add_partition_salt`.

    ``lookup_df`` must have a small, bounded number of rows per key. Each is replicated once per
    salt value that occurs with its key, so a rare key costs one copy while the rows of a hot key
    stay distributed across many tasks. Nothing is broadcast.
    """
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")
