"""Compute exact neighbor counts for each shingle set without materializing the matching pairs.

Each set is queried against its own shard and every shard containing one of its prefix tokens.
Each search returns a single count. No match can be skipped here, so cost is quadratic in the size
of a group of distinct, mutually similar texts. That work is split into bounded-size batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema

from macrofolio.llm.jaccard.shards import ShardLayout, ShardIndex
from macrofolio.llm.jaccard.shingles import Similarity
from macrofolio.llm.salting import attach
from macrofolio.sources.scratch import checkpoint


def count_neighbors(
    shards: ShardLayout, sets_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each linked ``node`` with ``partners``, the total ``copies`` of its neighbor sets."""
    schema = sets_df.select("node").schema.toNullable().add("partners", "long")

    def count_batch_neighbors(table: pa.Table) -> pa.Table:
        return _count_shard_neighbors(table, similarity).cast(to_arrow_schema(schema))

    routes_df = checkpoint(_route_to_candidate_shards(shards.crossing))
    assignments_df = shards.home_seats().unionByName(shards.visiting_seats(routes_df))
    search_batches = shards.sittings(
        assignments_df.join(sets_df.select("node", "copies"), "node"), "node", "copies"
    )
    partial_counts_df = search_batches.applyInArrow(count_batch_neighbors, schema)
    return partial_counts_df.groupBy("node").agg(F.sum("partners").alias("partners"))


def _route_to_candidate_shards(cross_shard_df: DataFrame) -> DataFrame:
    """Route each node to every ``target`` shard where a set of compatible size shares a token."""
    token_groups_df = checkpoint(
        cross_shard_df.groupBy("token", "shard").agg(
            collect_list(struct("node", "load")).alias("members"),
            F.min("length").alias("length"),
            F.max("reach").alias("reach"),
        )
    )
    targets_df = token_groups_df.selectExpr(
        "token", "shard as target", "length as host_length", "reach as host_reach"
    )
    return (
        attach(token_groups_df.withColumn("_salt", col("shard")), targets_df, ["token"])
        .where("target != shard and host_length <= reach and length <= host_reach")
        .select(inline("members"), "shard", "target")
        .distinct()
    )


def _count_shard_neighbors(table: pa.Table, similarity: Similarity) -> pa.Table:
    shard_index = ShardIndex(table, similarity)
    copy_counts = table["copies"].to_numpy()[shard_index.indexed]
    neighbor_counts = np.zeros(len(table), np.int64)
    for query, list_ids, weights, min_overlaps, eligible in shard_index.queries():
        is_candidate = eligible & (shard_index.indexed != query)
        neighbor_counts[query] = copy_counts[
            list(
                shard_index.index.matches(list_ids, weights, min_overlaps, is_candidate)
            )
        ].sum()
    return pa.table({"node": table["node"], "partners": neighbor_counts}).filter(
        pa.array(neighbor_counts > 0)
    )
