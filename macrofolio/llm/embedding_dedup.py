"""Detect near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are deduplicated first. The distinct vectors are hash-partitioned into shards,
which spreads dense clusters evenly, and each shard's graph is built once. Each pair of shards is
then processed in a task that queries each shard's vectors against the other's graph. The task
measures recall against brute force and increases the beam width until it meets the target. It
verifies every cosine similarity in double precision and returns only link counts and a spanning
forest, never the matching pairs.

Every vector queries every shard, so the cost scales with rows times shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from macrofolio.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    to_binary,
    union_components,
)
from macrofolio.llm.hnsw import MAX_LINKS, NEW_LINKS, HnswGraph, cosines
from macrofolio.llm.salting import attach, add_partition_salt
from macrofolio.llm.workers import prepare_workers
from macrofolio.operators.components import connected_components
from macrofolio.operators.frames import named_struct
from macrofolio.operators.hot_keys import max_splits
from macrofolio.sources.scratch import checkpoint

_NODE_TYPE = "struct<vec_id: long, digest: struct<high: long, low: long>>"
_MAX_AUDIT_QUERIES = 200
_MAX_VALUES_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class SearchConfig:
    """Sharding and similarity search settings."""

    min_cosine: float = 0.9
    min_recall: float = 0.97
    """Minimum recall required in each audit, averaged over its queries."""
    first_beam: int = 32
    shard_numbers: int = 4_000_000
    """Target number of vector elements per shard, which bounds task memory."""
    min_shards: int = 4


def link_embeddings(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster near-duplicate rows by ``embedding``, identifying each row by its ``vec_id``.

    Returns ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the
    minimum id in the connected component) and ``kept`` (whether that is the row's own id). Null,
    empty, zero and non-finite vectors have no links. Rows with a null id have no links and a null
    component. Vectors of different dimensions never link. Duplicate rows link to each other, other
    columns are ignored, and empty input gives empty output.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    vector = col("embedding")
    vec_id = col("vec_id")
    digest = named_struct(high=xxhash64(lit(0), vector), low=xxhash64(lit(1), vector))
    hashed = embeddings.select(
        vec_id.cast("long"),
        vector,
        when(vec_id.isNotNull() & _is_finite_nonzero(vector), digest).alias("digest"),
    )
    salted = add_partition_salt(
        hashed.select("vec_id", "digest", size(vector).alias("width"))
    )
    n_elements = salted.where("digest is not null").agg(F.sum("width")).first()[0] or 0
    n_shards = max(config.min_shards, math.ceil(n_elements / config.shard_numbers))

    edges = checkpoint(
        _link_shard_pairs(
            checkpoint(_build_shard_graphs(hashed, n_shards)), n_shards, config
        )
    )
    components = connected_components(edges, "node", "root")
    node_stats = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node", "left")
        .select(
            "node.digest",
            "links",
            coalesce("component", "node")["vec_id"].alias("least"),
        )
    )
    component_id = coalesce("least", vec_id)
    return attach(salted, node_stats, ["digest"]).select(
        vec_id,
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        vec_id.eqNullSafe(component_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _build_shard_graphs(df: DataFrame, n_shards: int) -> DataFrame:
    """Return each distinct vector with its ``copies`` count, ``shard`` and HNSW graph ``links``."""
    nodes = (
        df.where("digest is not null")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .select(
            struct("vec_id", "digest").alias("node"),
            "copies",
            "embedding",
            size("embedding").alias("width"),
            pmod("digest.low", lit(n_shards)).alias("shard"),
        )
    )
    schema = nodes.schema.toNullable().add("place", "long").add("links", "binary")

    def build(shard: pa.Table) -> pa.Table:
        return _build_graph(shard).cast(to_arrow_schema(schema))

    return _repartition_and_group(nodes, "width", "shard").applyInArrow(build, schema)


def _link_shard_pairs(
    graphs: DataFrame, n_shards: int, config: SearchConfig
) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and ``root`` within each shard pair."""
    other_shard = explode(sequence(lit(0), lit(n_shards - 1))).alias("other")
    replicated = graphs.select("*", other_shard).withColumns(
        {"first": least("shard", "other"), "second": greatest("shard", "other")}
    )

    def search(table: pa.Table) -> pa.Table:
        return _search_shard_pair(table, config)

    schema = f"node {_NODE_TYPE}, links long, root {_NODE_TYPE}"
    return _repartition_and_group(replicated, "width", "first", "second").applyInArrow(
        search, schema
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count, since these groups are expensive for their byte size."""
    return df.repartition(max_splits(df.sparkSession), *keys).groupBy(*keys)


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        from_lists(table["embedding"])[0].astype(np.float64).reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_graph(table: pa.Table) -> pa.Table:
    """Build a shard's HNSW graph and append it as ``place`` and ``links`` columns.

    ``place`` is the node's index in a deterministic pseudorandom order, and ``links`` holds its
    adjacency lists from the bottom layer up.
    """
    table = table.take(
        pc.sort_indices(pc.struct_field(table["node"], ["digest", "high"]))
    )
    layers = HnswGraph.build(_unit_vectors(table).astype(np.float32)).layers[::-1]
    node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
    links = np.vstack(layers)[np.argsort(node_indices, kind="stable")].ravel()
    indexed = table.append_column("place", pa.array(np.arange(len(table))))
    return indexed.append_column(
        "links", to_binary(links, np.bincount(node_indices) * MAX_LINKS)
    )


class _Shard:
    """A shard's HNSW graph, with approximate and brute-force search."""

    def __init__(
        self, vectors: np.ndarray, stored_links: pa.ChunkedArray, config: SearchConfig
    ):
        links, sizes = from_binary(stored_links, np.int32)
        links, n_layers = links.reshape(-1, MAX_LINKS), sizes // MAX_LINKS
        offsets = lengths_to_offsets(n_layers)[:-1]
        layers = [
            links[offsets[n_layers > level] + level] for level in range(n_layers.max())
        ]
        self._graph = HnswGraph(vectors.astype(np.float32), layers[::-1])
        self._vectors, self._search = vectors, config

    def scan(self, queries: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Search by brute force, yielding each query batch's slice and mask of matching nodes."""
        step = max(1, _MAX_VALUES_PER_BATCH // len(self._vectors))
        for batch in (
            slice(start, start + step) for start in range(0, len(queries), step)
        ):
            yield batch, queries[batch] @ self._vectors.T >= self._search.min_cosine

    def query(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return verified (query, node) pairs and a mask of queries that need a full scan.

        Beam search cannot enumerate a dense cluster, and has no benefit once the beam width
        reaches the shard size.
        """
        pairs = [np.empty((0, 2), np.int64)]
        needs_scan = np.ones(len(queries), bool)
        if beam_width >= len(self._vectors):
            return pairs[0], needs_scan
        step = max(
            1, _MAX_VALUES_PER_BATCH // (NEW_LINKS * queries.shape[1] + beam_width)
        )
        for start in range(0, len(queries), step):
            batch = queries[start : start + step]
            nodes = self._graph.search(batch, beam_width)[:, :NEW_LINKS]
            linked = (nodes >= 0) & (
                cosines(self._vectors, nodes, batch) >= self._search.min_cosine
            )
            needs_scan[start : start + step] = 2 * linked.sum(axis=1) >= nodes.shape[1]
            pairs.append(
                np.column_stack([start + np.nonzero(linked)[0], nodes[linked]])
            )
        return np.vstack(pairs), needs_scan

    def audited_beam(self, queries: np.ndarray) -> int:
        """Double the beam width until sampled and synthetic hard queries meet the recall target."""
        sample = np.vstack([_sample_audit_queries(queries), self._hard_queries()])
        n_true = np.concatenate([linked.sum(axis=1) for _, linked in self.scan(sample)])
        sample, n_true = sample[n_true > 0], n_true[n_true > 0]
        beam_width = self._search.first_beam
        while True:
            pairs, needs_scan = self.query(sample, beam_width)
            recalls = np.where(
                needs_scan, 1, np.bincount(pairs[:, 0], minlength=len(sample)) / n_true
            )
            if recalls.sum() >= self._search.min_recall * len(recalls):
                return beam_width
            beam_width *= 2

    def _hard_queries(self) -> np.ndarray:
        """Generate queries by rotating sampled vectors to just within the similarity threshold.

        Real queries may have no true matches against which to measure recall.
        """
        sample = _sample_audit_queries(self._vectors)
        orthogonal = np.random.default_rng(0).normal(size=sample.shape)
        orthogonal -= sample * (orthogonal * sample).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        angle = 0.95 * math.acos(self._search.min_cosine)
        return math.cos(angle) * sample + math.sin(angle) * orthogonal


def _sample_audit_queries(vectors: np.ndarray) -> np.ndarray:
    return vectors[:: math.ceil(len(vectors) / _MAX_AUDIT_QUERIES)]


def _search_shard_pair(table: pa.Table, config: SearchConfig) -> pa.Table:
    """Find links between two shards or within one. Pairs found in both directions count once."""
    table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
    vectors = _unit_vectors(table)
    copies = table["copies"].to_numpy()
    row_shard_ids = table["shard"].to_numpy()
    shard_ids = sorted({table["first"][0].as_py(), table["second"][0].as_py()})
    shard_rows = [np.flatnonzero(row_shard_ids == shard) for shard in shard_ids]
    if not all(map(len, shard_rows)):
        return pa.table({})
    shards = [
        _Shard(vectors[idx], table["links"].take(idx), config) for idx in shard_rows
    ]
    directions = list(zip(shard_rows[::-1], shard_rows, shards))

    needs_scan = np.zeros(len(table), bool)
    matches = []
    for src, dst, shard in directions:
        pairs, needs_scan[src] = shard.query(
            vectors[src], shard.audited_beam(vectors[src])
        )
        matches.append(np.column_stack([src[pairs[:, 0]], dst[pairs[:, 1]]]))
    pairs = np.unique(np.sort(np.vstack(matches), axis=1), axis=0)
    left, right = pairs[(pairs[:, 0] != pairs[:, 1]) & ~needs_scan[pairs].any(axis=1)].T

    # Count links between exact duplicates only when their shard is paired with itself.
    link_counts = copies - 1 if len(shard_rows) == 1 else np.zeros_like(copies)
    roots = np.arange(len(table))
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    union_components(roots, left, right)
    for src, dst, shard in directions:
        scan_nodes = src[needs_scan[src]]
        for batch, linked in shard.scan(vectors[scan_nodes]):
            nodes = scan_nodes[batch]
            linked &= ~needs_scan[dst] | (nodes[:, None] < dst)
            link_counts[nodes] += linked @ copies[dst]
            link_counts[dst] += copies[nodes] @ linked
            node_idx, dst_idx = np.nonzero(
                linked & (roots[nodes][:, None] != roots[dst])
            )
            union_components(roots, nodes[node_idx], dst[dst_idx])
    result = pa.table(
        {"node": table["node"], "links": link_counts, "root": table["node"].take(roots)}
    )
    return result.filter(pa.array(link_counts > 0))
