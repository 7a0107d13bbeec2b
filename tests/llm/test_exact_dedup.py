"""Tests for exact deduplication against a simple group-by reference."""

from __future__ import annotations

import re

import pytest

from macrofolio.llm.exact_dedup import _with_digests, drop_copies, mark_copies
from macrofolio.llm.queries import exact_copies
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_spec,
    assert_rows_equal,
    group_by_key,
    plan_of,
    collect_sorted_rows,
)

LONG_TEXT = generate_text("shared", 3000)
ROWS = [
    *edge_case_rows(),
    (1, LONG_TEXT + " x"),
    (2, LONG_TEXT + " y"),
    (3, LONG_TEXT.upper() + " X"),
    (None, LONG_TEXT + " y"),
    (4, "É"),
    (5, "é"),
    *[(doc_id, "A common page") for doc_id in range(100, 400)],
]


def test_duplicate_flags_match_grouping_by_full_text(spark):
    expected = []
    for ids in group_by_key((ascii_lower(row[1]), row[0]) for row in ROWS).values():
        max_id = max((doc_id for (doc_id,) in ids if doc_id is not None), default=None)
        expected += [(doc_id, max_id, len(ids), doc_id == max_id) for (doc_id,) in ids]
    docs = with_conflicting_columns(
        documents(spark, ROWS), "kept digest length prefix suspect _slot"
    )
    marked = mark_copies(docs)
    assert_rows_equal(
        marked.select("doc_id", "keep_id", "group_size", "kept"), expected
    )
    assert set(collect_sorted_rows(marked, "digest", "row")) == {("extra", "extra")}
    assert not re.search("Python|Arrow|Pandas|Window", plan_of(marked))


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    docs = with_conflicting_columns(documents(spark, ROWS), "digest rank suspect")
    deduplicated = drop_copies(docs)
    rows = deduplicated.collect()
    assert deduplicated.dtypes == docs.dtypes
    texts = {ascii_lower(row[1]) for row in ROWS}
    assert sorted(ascii_lower(row.text) for row in rows) == sorted(texts)
    expected_subset = {
        (3, LONG_TEXT.upper() + " X"),
        (2, LONG_TEXT + " y"),
        (1001, ""),
        (1005, "ONE"),
    }
    assert expected_subset <= {row[:2] for row in rows}


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    rows = [(1, "aaaa1"), (2, "AAAA2"), (3, "bbbb1"), (4, "aaaa"), (5, "aaaa12")]
    hashed = _with_digests(documents(spark, rows), ignore_case=True, prefix_chars=4)
    assert collect_sorted_rows(hashed.where("digest is not null"), "row.doc_id") == [
        (1,),
        (2,),
    ]


def test_supports_case_sensitive_dedup(spark):
    assert (
        drop_copies(documents(spark, [(1, "a"), (2, "A")]), ignore_case=False).count()
        == 2
    )


@pytest.mark.parametrize("operator", [mark_copies, drop_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_exact_copies_matches_sql_spec(spark, medium_source):
    assert_matches_spec(
        exact_copies(spark, medium_source), medium_source, "exact_copies"
    )
