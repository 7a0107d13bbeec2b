"""Cluster near-duplicate documents by shingle set without materializing all matching pairs.

1. Collapse documents with identical shingle sets into one node.
2. Filter out sets that cannot match and compute a prefix for the rest (see ``prefixes``).
3. Partition the candidates into bounded-size shards so that most matches are shard-local (see
   ``shards``). Each shard is indexed and self-joined (see ``divide_skip``).
4. Route each document whose prefix tokens occur in other shards to one of those shards. This
   connects even a very large group of near duplicates with one search per member.
5. Where documents in different groups still share a token, route the one in the smaller group to
   the other's shard. After this, no matches between groups can remain.

Searches skip documents already known to be in the query's group. The groups are identical to
those of an all-pairs comparison, barring 64-bit hash collisions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from macrofolio.llm.jaccard.links import count_neighbors
from macrofolio.llm.jaccard.prefixes import summarize_shingle_sets, find_prefixes
from macrofolio.llm.jaccard.shards import ShardLayout, ShardIndex
from macrofolio.llm.jaccard.shingles import Similarity
from macrofolio.llm.salting import attach, add_partition_salt
from macrofolio.llm.workers import prepare_workers, sanitize_text
from macrofolio.operators.components import connected_components
from macrofolio.operators.frames import named_struct
from macrofolio.sources.scratch import checkpoint

_SET_KEY_COLUMNS = ["set_key", "set_check"]


def link_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the near-duplicate ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component. Texts that are null or
    have no words match nothing. Rows with a null id also match nothing and get a null component.
    Texts are not truncated. Repeated rows are duplicates of each other, while rows that share only
    an id are each matched on their own text. Other columns are ignored, and an empty input gives
    an empty result.

    ``count_links`` adds ``n_links``, the exact number of other rows that directly match each row.
    Exact duplicates add no cost, but cost is quadratic in a group's distinct near duplicates.
    """
    columns = ["node.doc_id", "size as n_shingles", "group.doc_id as component_id"]
    count_columns = ["n_links"] if count_links else []
    return _assign_groups(docs, similarity, count_links).selectExpr(
        *columns, *count_columns
    )


def drop_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop near duplicates, keeping the first row of each :func:`link_near_copies` group as is.

    Rows with the same id and text as a retained row are also retained.
    """
    duplicates_df = (
        _assign_groups(docs, similarity)
        .filter("node != group")
        .select("node")
        .distinct()
    )
    rows_df = docs.select(struct("*").alias("row"), _node_id())
    return rows_df.join(checkpoint(duplicates_df), "node", "left_anti").select("row.*")


def _node_id() -> Column:
    """Build the graph node key: the document id, plus a text hash to disambiguate repeated ids."""
    return named_struct(
        doc_id=col("doc_id").cast("long"), text_hash=xxhash64("text")
    ).alias("node")


def _assign_groups(
    docs: DataFrame, similarity: Similarity, count_links: bool = False
) -> DataFrame:
    """Return each row's ``node``, ``size`` and ``group`` (the smallest node in its component)."""
    prepare_workers(docs.sparkSession)
    texts_df = docs.select(_node_id(), sanitize_text())
    summaries_df = add_partition_salt(summarize_shingle_sets(texts_df, similarity))
    can_link = (col("size") > 0) & col("node.doc_id").isNotNull()
    sets_df = checkpoint(
        summaries_df.filter(can_link)
        .groupBy(*_SET_KEY_COLUMNS, "size")
        .agg(F.min("node").alias("node"), count("*").alias("copies"))
    )
    shards = ShardLayout(
        texts_df, find_prefixes(texts_df, summaries_df, sets_df, similarity), similarity
    )
    linked_df = sets_df.join(
        _find_components(shards, similarity).drop("size"), "node", "left"
    )
    lookup_columns = [coalesce("component", "node").alias("leader")]
    output_columns = [coalesce(when(can_link, col("leader")), "node").alias("group")]
    if count_links:
        linked_df = linked_df.join(
            count_neighbors(shards, sets_df, similarity), "node", "left"
        )
        lookup_columns.append(
            (coalesce("partners", lit(0)) + col("copies") - 1).alias("links")
        )
        output_columns.append(
            coalesce(when(can_link, col("links")), lit(0)).alias("n_links")
        )
    linked_df = linked_df.filter("copies > 1 or component is not null").select(
        *_SET_KEY_COLUMNS, *lookup_columns
    )
    return attach(summaries_df, linked_df, _SET_KEY_COLUMNS).select(
        "node", "size", *output_columns
    )


def _find_components(shards: ShardLayout, similarity: Similarity) -> DataFrame:
    """Return each linked ``node`` with its ``component`` and that component's ``size``."""
    initial_routes_df = checkpoint(_route_to_main_shards(shards.crossing))
    assignments_df = shards.home_seats().unionByName(
        shards.visiting_seats(initial_routes_df)
    )
    edges_df = _search(
        shards, assignments_df.withColumn("label", col("node")), similarity
    )
    components_df = checkpoint(connected_components(edges_df, "node", "root"))

    routes_df = _route_to_remaining_shards(shards.crossing, components_df)
    routes_df = checkpoint(
        routes_df.join(initial_routes_df, ["node", "target"], "left_anti")
    )
    if routes_df.isEmpty():
        return components_df
    assignments_df = shards.visiting_seats(routes_df).join(
        components_df, "node", "left"
    )
    assignments_df = assignments_df.withColumn("label", coalesce("component", "node"))
    edges_df = _search(shards, assignments_df, similarity).union(
        components_df.select("node", "component")
    )
    return connected_components(edges_df, "node", "root")


def _route_to_main_shards(cross_shard_df: DataFrame) -> DataFrame:
    """Route each node to the main shard (``target``) of its most frequent token."""
    main_shard = F.max(struct("holders", "main_shard"))["main_shard"]
    routes_df = cross_shard_df.groupBy("node", "shard", "load").agg(
        main_shard.alias("target")
    )
    return routes_df.filter("target != shard")


def _route_to_remaining_shards(
    cross_shard_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Route each node to every ``target`` shard where a larger group shares one of its tokens.

    A token's largest group is not routed, nor are sets whose sizes rule out a match.
    """
    group_rank = named_struct(
        size=coalesce("size", lit(1)), group=coalesce("component", "node")
    )
    token_groups_df = checkpoint(
        cross_shard_df.join(components_df, "node", "left")
        .groupBy("token", "shard", group_rank.alias("standing"))
        .agg(
            collect_list(struct("node", "load")).alias("members"),
            F.min("length").alias("length"),
            F.max("reach").alias("reach"),
        )
    )
    targets_df = checkpoint(
        token_groups_df.groupBy("token", col("shard").alias("target")).agg(
            F.max("standing").alias("best"),
            F.min("length").alias("host_length"),
            F.max("reach").alias("host_reach"),
        )
    )
    max_rank_df = targets_df.groupBy("token").agg(F.max("best").alias("highest"))
    return (
        attach(
            token_groups_df.withColumn("_salt", col("shard")), max_rank_df, ["token"]
        )
        .filter("standing < highest")
        .join(targets_df, "token")
        .filter("standing < best and target != shard")
        .filter("host_length <= reach and length <= host_reach")
        .select(inline("members"), "shard", "target")
        .distinct()
    )


def _search(
    shards: ShardLayout, assignments_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a spanning forest of the search matches, as ``node``/``root`` pairs of labels."""
    node_type = assignments_df.schema["node"].dataType.simpleString()
    search_batches = shards.sittings(assignments_df, "label")
    return search_batches.applyInArrow(
        lambda table: _union_similar_sets(table, similarity),
        f"node {node_type}, root {node_type}",
    )


def _union_similar_sets(table: pa.Table, similarity: Similarity) -> pa.Table:
    label_keys = np.column_stack(
        [field.to_numpy() for field in table["label"].flatten()]
    )
    _, first_indices, labels = np.unique(
        label_keys, axis=0, return_index=True, return_inverse=True
    )
    shard_index = ShardIndex(table, similarity)
    index = shard_index.index
    indexed_rows = shard_index.indexed
    for query, list_ids, weights, min_overlaps, eligible in shard_index.queries():
        while True:
            eligible &= labels[indexed_rows] != labels[query]
            match = next(index.matches(list_ids, weights, min_overlaps, eligible), None)
            if match is None:
                break
            min_label, max_label = sorted((labels[query], labels[indexed_rows[match]]))
            labels[labels == max_label] = min_label
            eligible[:match] = False

    relabeled_rows = first_indices[
        labels[first_indices] != np.arange(len(first_indices))
    ]
    endpoints = (
        label_keys[relabeled_rows],
        label_keys[first_indices[labels[relabeled_rows]]],
    )
    nodes = [
        pa.StructArray.from_arrays(list(endpoint.T), ["doc_id", "text_hash"])
        for endpoint in endpoints
    ]
    return pa.table(nodes, ["node", "root"])
