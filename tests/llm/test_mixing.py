"""Tests for source mixing against hand-computed budgets and a reference redistribution loop."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from macrofolio.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from macrofolio.llm.queries import source_mix
from macrofolio.operators.frames import create_literal_df
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    configured,
    group_by_key,
    plan_of,
    collect_sorted_rows,
)

# 1,400 words of web, 280 of books, 70 of news and 35 without a source.
SOURCES = ["web"] * 200 + ["books"] * 40 + ["news"] * 10 + [None] * 5
ROWS = [
    (doc_id, generate_text(doc_id, 7), "en", source)
    for doc_id, source in enumerate(SOURCES)
]
WEIGHTS = {"web": 1.0, "books": 1.0, "news": 0.3, None: 5.0}


def make_weights_df(spark, weights):
    return create_literal_df(spark, weights.items(), "source string, weight double")


def test_redistributes_excess_budget_from_capped_sources(spark):
    plan = plan_mix(documents(spark, ROWS), make_weights_df(spark, WEIGHTS))
    # The null source is capped at 105 words. News exceeds its cap of 210 only after redistribution.
    targets = {"web": 735, "books": 735, "news": 210, None: 105}
    assert dict(collect_sorted_rows(plan, "source", "target")) == pytest.approx(targets)
    by_source = group_by_key(collect_sorted_rows(plan, "source", "taken"))
    taken = {source: Counter(rows) for source, rows in by_source.items()}
    assert taken["web"] == {(7,): 105, (0,): 95}
    assert taken["books"] == {(21,): 25, (14,): 15}
    assert taken["news"] == {(21,): 10} and taken[None] == {(21,): 5}
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan_of(plan))


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, ROWS)
    weights = make_weights_df(spark, WEIGHTS)
    baseline = collect_sorted_rows(plan_mix(docs, weights), "doc_id", "taken")
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_sorted_rows(
                plan_mix(docs.repartition(5), weights), "doc_id", "taken"
            )
            == baseline
        )
    assert (
        collect_sorted_rows(plan_mix(docs, weights, seed=1), "doc_id", "taken")
        != baseline
    )


def test_mix_upsamples_and_truncates_to_exact_budget(spark):
    rows = [
        (1, " one  two\nthree four ", "en", "a"),
        (2, "x " * 16, "en", "b"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size key taken range origin remaining"
    )
    mixed_df = mix_documents(docs, make_weights_df(spark, {"a": 1.0}), share=0.55)
    assert mixed_df.dtypes == docs.dtypes
    full = (1, rows[0][1], 21, "extra")
    truncated = (1, " one  two\nthree", 15, "extra")
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "n_chars", "taken"), [full, full, truncated]
    )


def test_mix_word_counts_match_plan_with_edge_case_rows(spark):
    rows = ROWS + edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "size target")
    weights = make_weights_df(spark, WEIGHTS)
    plan = plan_mix(docs, weights).collect()
    assert_rows_equal(
        [row[:2] for row in plan], [(row[0], len(split_words(row[1]))) for row in rows]
    )
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan:
        planned_counts[row.doc_id] += row.taken
    for row in mix_documents(docs, weights).collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
    assert actual_counts == planned_counts and planned_counts.total() == sum(
        row.size for row in plan
    )


def test_mix_uses_broadcast_join_without_shuffling_text(spark):
    mixed_df = mix_documents(
        documents(spark, ROWS).cache(), make_weights_df(spark, WEIGHTS)
    )
    plan_above_scan = plan_of(mixed_df).partition("InMemoryTableScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    spark.catalog.clearCache()


def test_handles_budget_cutoff_within_duplicate_rows(spark, crowded):
    rows = [(1, "one two three", "en", None)] * 90 + [(2, "four five", "en", "")] * 15
    docs = with_conflicting_columns(
        documents(spark, rows), "epochs rest cut_key _salt"
    ).repartition(7)
    mixed_df = mix_documents(docs, make_weights_df(spark, {None: 233.0, "": 67.0}))
    expected = {"one two three": 77, "one two": 1, "four five": 33, "four": 1}
    assert Counter(row.text for row in mixed_df.collect()) == expected


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["B", "Z", "a10", "a2", "b", "é", "～", "🙂", None]
    docs = documents(spark, [(1, "text", "en", source) for source in sources * 2])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_rows_equal(
            assign_cyclic_weights(docs, (1, 2, 3)), zip(sources, (1, 2, 3) * 3)
        )


@pytest.mark.parametrize(
    "rows, wanted", [([], []), ([(1, " ")], [(1, 0, 0, 0.0, 0, "web")])]
)
def test_handles_empty_or_whitespace_only_input(spark, rows, wanted):
    docs = documents(spark, rows)
    assert_rows_equal(plan_mix(docs, assign_cyclic_weights(docs, (1, 2))), wanted)
    assert mix_documents(docs, assign_cyclic_weights(docs, (1, 2))).isEmpty()


def test_source_mix_meets_targets_to_nearest_word(spark, medium_source):
    plan = source_mix(spark, medium_source).collect()
    sizes = {row.source: row.source_size for row in plan}
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted(sizes))}
    targets = {}
    while len(targets) < len(sizes):
        remaining = sizes.keys() - targets.keys()
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, remaining)
        )
        capped = {
            name: 3 * sizes[name]
            for name in remaining
            if scale * weights[name] > 3 * sizes[name]
        }
        targets |= capped or {name: scale * weights[name] for name in remaining}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(0 <= row.taken <= 3 * row.size for row in plan)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan if row.source == source) - target) <= 0.5
        )
