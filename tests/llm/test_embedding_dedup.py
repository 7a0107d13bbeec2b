"""Tests for near-duplicate embedding detection against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from macrofolio.llm.embedding_dedup import SearchConfig, link_embeddings
from macrofolio.llm.hnsw import HnswGraph
from macrofolio.llm.queries import read_corpus_table, similar_embeddings
from macrofolio.operators.frames import create_literal_df
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import assert_rows_equal


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_dedup(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n)
        for n in range(len(vectors))
    ]


def test_hnsw_builds_layers_and_wider_beam_improves_recall():
    rng = np.random.default_rng(0)
    vectors, queries = (
        l2_normalize(rng.normal(size=(n, 32))).astype(np.float32) for n in (5000, 300)
    )
    graph = HnswGraph.build(vectors)
    nearest = (queries @ vectors.T).argmax(axis=1)
    narrow_recall, wide_recall = (
        (graph.search(queries, beam)[:, 0] == nearest).mean() for beam in (2, 64)
    )
    assert [len(layer) for layer in graph.layers] == [19, 312, 5000]
    assert narrow_recall < 0.8 and wide_recall > 0.97


def test_recall_checks_increase_insufficient_beam_width(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(3000, 48))
    vectors = np.vstack([originals, originals[:1000] + rng.normal(0, 0.45, (1000, 48))])
    df = table(spark, enumerate(vectors.tolist()))
    actual = sorted(
        link_embeddings(df, SearchConfig(first_beam=1, min_shards=2)).collect()
    )
    expected = brute_force_dedup(vectors)
    assert all(
        row.n_links <= expected_row[1] for row, expected_row in zip(actual, expected)
    )
    assert (
        sum(row.n_links for row in actual)
        >= 0.97 * sum(expected_row[1] for expected_row in expected)
        > 1000
    )


def test_counts_all_links_in_dense_clusters_duplicates_and_chains(spark):
    rng = np.random.default_rng(2)
    angles = np.arange(8) * 0.4
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    centroid = rng.normal(size=32)
    cluster = centroid + rng.normal(0, 0.25, (600, 32))
    vectors = np.vstack([rng.normal(size=(900, 32)), chain, cluster, [centroid] * 300])
    vectors = rng.permutation(vectors)
    df = table(spark, enumerate(vectors.tolist()))
    assert_rows_equal(
        link_embeddings(df, SearchConfig(shard_numbers=10_000)),
        brute_force_dedup(vectors),
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
    ]
    rows += [
        (2, [1e300, 1e299]),
        (4, [1.0, 0.0, 0.0]),
        (3, [0.0, 1e-300]),
        (5, [2.0]),
        (6, [3.0]),
    ]
    expected = [(n, 0, n, True) for n in range(10, 22)] + [(None, 0, None, True)]
    expected += [(3, 2, 2, False)] * 2 + [
        (2, 2, 2, True),
        (4, 0, 4, True),
        (3, 0, 3, True),
    ]
    expected += [(5, 1, 5, True), (6, 1, 5, False)]
    assert_rows_equal(
        link_embeddings(
            with_conflicting_columns(table(spark, rows), "digest node kept")
        ),
        expected,
    )


@pytest.mark.parametrize("rows, wanted", [([], []), ([(1, None)], [(1, 0, 1, True)])])
def test_handles_input_with_no_vectors(spark, rows, wanted):
    assert_rows_equal(link_embeddings(table(spark, rows)), wanted)


def test_similar_embeddings_matches_brute_force(spark, small_source):
    rows = (
        read_corpus_table(spark, small_source, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force_dedup(np.array([row.embedding for row in rows]))
    assert_rows_equal(similar_embeddings(spark, small_source), expected)
