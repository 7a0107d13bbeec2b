"""Partition candidate shingle sets into shards and route cross-shard queries to them.

The sets are sorted by their rarest token, so that most matches fall within a shard. Each *search
group* runs in one task, which indexes some of a shard's sets and probes the index with query sets.
A shard's incoming queries are split into batches, numbered by the ``turn`` column, so that no group
exceeds a task's capacity however hot a token is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    posexplode,
    shiftleft,
    spark_partition_id,
    struct,
)

from macrofolio.llm.arrays import lengths_to_offsets, take_rows
from macrofolio.llm.jaccard.divide_skip import InvertedIndex
from macrofolio.llm.jaccard.shingles import Similarity
from macrofolio.llm.salting import attach
from macrofolio.llm.sieve import BitmapFilter
from macrofolio.llm.workers import iter_chunk_slices
from macrofolio.operators.hot_keys import straggler_threshold
from macrofolio.sources.scratch import checkpoint

# Fixed load per document on top of its shingle count, to limit the short documents per shard.
_ROW_LOAD = 64
_HOME_MARKER = -1
_TURN_SALTS = 1024


class ShardLayout:
    """The home shard of every set with a prefix, and the cross-shard postings (``crossing``)."""

    def __init__(self, texts: DataFrame, prefixes: DataFrame, similarity: Similarity):
        prefixes = checkpoint(prefixes.withColumn("load", col("size") + _ROW_LOAD))
        total_load = prefixes.agg(F.sum("load")).first()[0] or 0
        self._capacity = straggler_threshold(texts.sparkSession, total_load)
        self._placed = _assign_shards(prefixes, self._capacity)
        candidates = (
            BitmapFilter(self._placed, "node")
            .sift(texts, "node")
            .dropDuplicates(["node"])
        )
        self._texts = checkpoint(
            candidates.join(self._placed.select("node", "shared"), "node")
        )
        self.crossing = _cross_shard_postings(self._placed, similarity)

    def home_seats(self) -> DataFrame:
        """Assign every ``node`` to its home ``shard``, as both an indexed set and a query."""
        batch = lit(_HOME_MARKER).alias("turn")
        return self._placed.select(
            "node", "shard", batch, *_role_columns(indexed=True, asks=True)
        )

    def visiting_seats(self, routes: DataFrame) -> DataFrame:
        """Assign every cross-shard query ``node`` to one batch of its ``target`` shard.

        The target's nodes with cross-shard postings are replicated to each batch for indexing.
        """
        route_loads = routes.groupBy("target", "shard").agg(F.sum("load").alias("load"))
        batch = _bucket_by_load(
            Window.partitionBy("target").orderBy("shard"), self._capacity
        )
        batches = checkpoint(route_loads.select("target", "shard", batch.alias("turn")))
        query_nodes = routes.join(batches, ["target", "shard"])
        # Salt the join so that a shard with very many batches replicates its nodes in two steps.
        groups = batches.select(
            "target", "turn", (col("turn") % _TURN_SALTS).alias("_salt")
        )
        target_nodes = self.crossing.select(
            "node", col("shard").alias("target")
        ).distinct()
        index_nodes = attach(groups.distinct(), target_nodes, ["target"])
        columns = ["node", col("target").alias("shard"), "turn"]
        queries = query_nodes.select(*columns, *_role_columns(indexed=False, asks=True))
        return queries.union(
            index_nodes.select(*columns, *_role_columns(indexed=True, asks=False))
        )

    def sittings(self, assignments: DataFrame, *extra_columns: str) -> GroupedData:
        """Return one group per :class:`ShardIndex`, with ``extra_columns`` from the assignments."""
        columns = ["shard", "turn", "indexed", "asks", *extra_columns, "shared", "text"]
        return (
            self._texts.join(assignments, "node")
            .select(columns)
            .groupBy("shard", "turn")
        )


class Query(NamedTuple):
    """A query row's posting lists, and the overlap it requires with each indexed set."""

    row: int
    lists: np.ndarray
    weights: np.ndarray
    required: np.ndarray
    eligible: np.ndarray


class ShardIndex:
    """A search group's task-local inverted ``index``; ``indexed`` maps its documents to rows."""

    def __init__(self, rows: pa.Table, similarity: Similarity):
        texts = rows["text"].combine_chunks()
        parts = [similarity.shingle(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        self._shingles, self._sizes = map(np.concatenate, zip(*parts))
        self._shared = rows["shared"].to_numpy()
        self._similarity = similarity
        self._asking = pc.indices_nonzero(rows["asks"]).to_pylist()

        # Documents with few unique shingles are the likeliest matches, so order them first.
        indexed = pc.indices_nonzero(rows["indexed"]).to_numpy()
        self.indexed = indexed[
            np.argsort((self._sizes - self._shared)[indexed], kind="stable")
        ]
        self.index = InvertedIndex(
            *take_rows(self._shingles, self._sizes, self.indexed)
        )

    def queries(self) -> Iterator[Query]:
        """Yield a :class:`Query` for each query row, in row order."""
        offsets = lengths_to_offsets(self._sizes)
        indexed_sizes = self._sizes[self.indexed]
        indexed_shared = self._shared[self.indexed]
        for row in self._asking:
            lists, weights = self.index.lists_of(
                self._shingles[offsets[row] : offsets[row + 1]]
            )
            required = self._similarity.required_overlap(
                self._sizes[row], indexed_sizes
            )
            eligible = required <= np.minimum(
                indexed_shared, min(self._shared[row], weights.sum())
            )
            yield Query(row, lists, weights, required, eligible)


def _bucket_by_load(window: WindowSpec, capacity: float) -> Column:
    """Number consecutive buckets of a window, each with a total ``load`` of about ``capacity``."""
    cumsum = F.sum("load").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return floor((cumsum - col("load")) / capacity)


def _assign_shards(prefixes: DataFrame, capacity: float) -> DataFrame:
    """Add each set's home ``shard``."""
    sort_keys = [col("prefix")[0], col("node")]
    ranged = prefixes.repartitionByRange(*sort_keys).withColumn(
        "range", spark_partition_id()
    )
    bucket = _bucket_by_load(Window.partitionBy("range").orderBy(sort_keys), capacity)
    shard = shiftleft(col("range").cast("long"), 32) + bucket
    return checkpoint(ranged.withColumn("shard", shard).drop("range"))


def _cross_shard_postings(sharded: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the prefix tokens that occur in several shards, with each ``node`` that has them.

    ``holders`` counts those nodes, and ``main_shard`` is the shard with the most of them. ``reach``
    is the largest set size a node can match if the two have no earlier token in common. Only a
    token's counts are shuffled to a single task; its nodes stay partitioned by shard.
    """
    postings = sharded.select("*", posexplode("prefix").alias("position", "token"))
    token_window = Window.partitionBy("token")
    token_stats = {
        "holders": F.sum("count").over(token_window),
        "main_shard": F.max(struct("count", "shard")).over(token_window)["shard"],
    }
    counts = postings.groupBy("token", "shard").count().withColumns(token_stats)
    tokens = checkpoint(counts.filter("holders > count").drop("count"))
    max_size = similarity.largest_partner(col("size"), col("shared") - col("position"))
    candidates = postings.select(
        "token",
        "shard",
        "node",
        "load",
        col("size").alias("length"),
        max_size.alias("reach"),
    )
    candidates = BitmapFilter(tokens, "token").sift(candidates, "token")
    return checkpoint(candidates.join(tokens, ["token", "shard"]))


def _role_columns(indexed: bool, asks: bool) -> list[Column]:
    return [lit(indexed).alias("indexed"), lit(asks).alias("asks")]
