"""Connected components using alternating large-star and small-star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and even long chains converge in a logarithmic number of iterations in practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    when,
)

from macrofolio.operators.frames import named_struct
from macrofolio.operators.groups import with_group_aggregates
from macrofolio.operators.hot_keys import HotKeys, straggler_threshold, select_hot_keys
from macrofolio.sources.scratch import checkpoint


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` with its component's ID (the minimum node) and size."""
    edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    while True:
        edges = checkpoint(edges.distinct())
        converged, hubs = _check_convergence_and_hubs(edges)
        if converged:
            break
        edges = _small_star(_large_star(edges, hubs), hubs)

    stars_df = with_group_aggregates(
        edges, ["low"], hubs, leaves=count("*"), first=F.min("high")
    )
    root_on_first_edge = when(col("high") == col("first"), col("low"))
    return stars_df.select(
        explode(array_compact(array("high", root_on_first_edge))).alias("node"),
        col("low").alias("component"),
        (col("leaves") + 1).alias("size"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = col("high"), col("low")
    directions = array(
        named_struct(node=high, other=low), named_struct(node=low, other=high)
    )
    return edges.select(inline(directions))


def _check_convergence_and_hubs(edges: DataFrame) -> tuple[bool, HotKeys | None]:
    """Return whether every component is a star rooted at its minimum node, and any hub nodes."""
    degree = col("_rows")
    num_smaller_neighbours = col("lesser")
    is_smaller_neighbour = col("other") < col("node")
    degrees_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("_rows"), count_if(is_smaller_neighbour).alias("lesser"))
    )
    num_unconverged, max_degree, total_degree = degrees_df.agg(
        count_if((num_smaller_neighbours > 0) & (degree > 1)),
        F.max(degree),
        F.sum(degree),
    ).first()
    threshold = straggler_threshold(edges.sparkSession, total_degree or 0)
    if (max_degree or 0) <= threshold:
        return num_unconverged == 0, None
    hubs = select_hot_keys(degrees_df.select("node", degree), threshold)
    # Hubs are hot keys regardless of which edge endpoint is the grouping key.
    hub_keys_df = hubs.table.withColumns({"high": col("node"), "low": col("node")})
    return num_unconverged == 0, HotKeys(hub_keys_df, hubs.rows)


def _large_star(edges: DataFrame, hubs: HotKeys | None) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        with_group_aggregates(
            _symmetrize_edges(edges), ["node"], hubs, least=F.min("other")
        )
        .filter(col("other") > col("node"))
        .select(col("other").alias("high"), least("node", "least").alias("low"))
    )


def _small_star(edges: DataFrame, hubs: HotKeys | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return with_group_aggregates(edges, ["high"], hubs, least=F.min("low")).select(
        new_high.alias("high"), col("least").alias("low")
    )
