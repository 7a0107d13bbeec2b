"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from macrofolio import settings
from macrofolio.llm.jaccard import Similarity, drop_near_copies, link_near_copies
from macrofolio.llm.jaccard.divide_skip import InvertedIndex, merge_skip
from macrofolio.llm.queries import near_copies, read_corpus_table
from tests.llm.corpus import (
    ascii_lower,
    documents,
    replace_random_words,
    reference_connected_components,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, configured, collect_sorted_rows


def compare_all_pairs(rows, similarity=Similarity(), count_links=False):
    def get_shingles(text):
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - similarity.words + 1, min(len(words), 1)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    sets = {(row[0], index): get_shingles(row[1]) for index, row in enumerate(rows)}
    eligible_nodes = [
        node for node, shingles in sets.items() if shingles and node[0] is not None
    ]
    edges = [
        (left, right)
        for left, right in combinations(eligible_nodes, 2)
        if (overlap := len(sets[left] & sets[right]))
        and 100 * overlap
        >= similarity.percent * (len(sets[left]) + len(sets[right]) - overlap)
    ]
    roots = reference_connected_components(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    result = [
        (node[0], len(shingles), roots[node][0], degrees[node])
        for node, shingles in sets.items()
    ]
    return result if count_links else [row[:3] for row in result]


def near_threshold_rows():
    """Generate near-threshold groups: a dense cluster, a chain and boilerplate-heavy pages."""
    original = generate_text("a", 120)
    boilerplate = generate_text("b", 60)
    chain_words = generate_text("c", 400).split()
    texts = [replace_random_words(original, seed, 1 + seed % 5) for seed in range(120)]
    texts += [
        " ".join(chain_words[start : start + 74])
        for start in [*range(0, 200, 10), 201, 211]
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, 1 + seed % 25)}" for seed in range(100)
    ]
    texts += [
        replace_random_words(generate_text(seed // 2, 80), seed, seed % 3)
        for seed in range(200, 260)
    ]
    texts += [original.upper()] * 50
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("shard_load", [400, 250_000])
def test_components_match_brute_force_across_shard_sizes(spark, shard_load):
    rows = near_threshold_rows() + edge_case_rows()
    docs = with_conflicting_columns(
        documents(spark, rows), "node size n_shingles component_id"
    )
    limits = {
        settings.ROWS_PER_TASK: shard_load,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, limits):
        assert_rows_equal(link_near_copies(docs), compare_all_pairs(rows))


@pytest.mark.parametrize("shard_load", [1500, 250_000])
def test_link_counts_match_brute_force(spark, shard_load):
    rows = near_threshold_rows() + edge_case_rows() + [(None, generate_text("a", 120))]
    docs = with_conflicting_columns(documents(spark, rows), "n_links copies partners")
    with configured(spark, {settings.ROWS_PER_TASK: shard_load}):
        actual = link_near_copies(docs, count_links=True)
        assert_rows_equal(actual, compare_all_pairs(rows, count_links=True))


def test_custom_threshold_and_shingle_size_with_small_vocabulary(spark):
    rng = random.Random(1)
    similarity = Similarity(percent=50, words=2)
    rows = [
        (n, " ".join(rng.choices("abcdefg", k=rng.randint(1, 12)))) for n in range(300)
    ]
    with configured(spark, {settings.ROWS_PER_TASK: 1000}):
        actual = link_near_copies(documents(spark, rows), similarity, count_links=True)
        assert_rows_equal(actual, compare_all_pairs(rows, similarity, count_links=True))


def test_dedup_keeps_min_id_and_threshold_is_inclusive(spark):
    rows = [
        (2, "a b c d e f g h"),
        (1, "a b c d e f g"),
        (3, "p q r s t u v"),
        (4, "p q r s t u"),
        (2, "another text under the same id"),
        (5, None),
        (6, None),
        (None, "a b c d e f g"),
        (1, "a b c d e f g"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "node group")
    deduplicated = drop_near_copies(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(deduplicated.select("doc_id", "text"), rows[1:])


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_input_with_no_words(spark, rows, count_links):
    actual = link_near_copies(documents(spark, rows), count_links=count_links)
    assert_rows_equal(actual, compare_all_pairs(rows, count_links=count_links))


def test_near_copies_matches_brute_force(spark, small_source):
    rows = collect_sorted_rows(
        read_corpus_table(spark, small_source, "documents"), "doc_id", "text"
    )
    assert_rows_equal(near_copies(spark, small_source), compare_all_pairs(rows))


@given(
    st.lists(st.tuples(st.sets(st.integers(0, 20)), st.integers(1, 4))),
    st.integers(1, 12),
)
def test_merge_skip_finds_all_documents_meeting_threshold(weighted_postings, threshold):
    totals = Counter(
        doc_id
        for doc_ids, weight in weighted_postings
        for doc_id in [*doc_ids] * weight
    )
    posting_lists = [sorted(pair[0]) for pair in weighted_postings]
    weights = [pair[1] for pair in weighted_postings]
    expected = sorted(
        (doc_id, total) for doc_id, total in totals.items() if total >= threshold
    )
    assert list(merge_skip(posting_lists, weights, threshold)) == expected


@given(st.lists(st.sets(st.integers(0, 15), min_size=1), min_size=2), st.integers(1, 8))
def test_inverted_index_finds_documents_meeting_min_overlap(sets, min_overlap):
    arrays = [np.array(sorted(shingles), np.uint64) for shingles in sets]
    index = InvertedIndex(
        np.concatenate(arrays), np.array([len(shingles) for shingles in sets])
    )
    candidate_mask = np.arange(len(sets)) > 0
    actual = index.matches(
        *index.lists_of(arrays[0]), np.full(len(sets), min_overlap), candidate_mask
    )
    expected = [n for n in range(1, len(sets)) if len(sets[0] & sets[n]) >= min_overlap]
    assert list(actual) == expected
