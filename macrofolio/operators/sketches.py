"""Two-stage sketch aggregation that avoids sending every task's sketch to one reducer.

A sketch takes tens of kilobytes, and a large scan has hundreds of thousands of tasks. Sketches
are first merged within salt buckets, so the final merge receives only one sketch per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
)

_NUM_SALT_BUCKETS = 512
# At this size, a KLL sketch has a rank error of at most about 0.15%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 2000


def group_by_salted_keys(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and a partition-based salt, for the first of two aggregation stages."""
    return df.withColumn(
        "_lane", pmod(spark_partition_id(), _NUM_SALT_BUCKETS)
    ).groupBy(*keys, "_lane")


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact ``count`` and named approximate quantiles of a double column per group.

    The column must not contain nulls or NaN. Every estimate is a value that occurs in the group.
    """
    sketch = col("sketch")
    estimates = kll_sketch_get_quantile_double(sketch, lit(list(quantiles.values())))
    return (
        group_by_salted_keys(df.select(*keys, value_col), *keys)
        .agg(kll_sketch_agg_double(value_col, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*keys)
        .agg(kll_merge_agg_double(sketch).alias("sketch"))
        .select(
            *keys,
            kll_sketch_get_n_double(sketch).alias("count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
