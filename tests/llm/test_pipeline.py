"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from macrofolio.sources.warehouse import Warehouse
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_bpe import reference_encode
from tests.support import assert_rows_equal

CONFLICTING_COLUMNS = "score rejected digest node size taken token_ids decoded n_tokens"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output):
    clean_rows = [
        (n, generate_text(n, 100), "en", "web" if n % 4 else "zine") for n in range(200)
    ]
    dirty_rows = [
        (200, clean_rows[0][1].upper()),
        (201, replace_random_words(clean_rows[1][1], 0, 1)),
        (202, "12 34"),
    ]
    dirty_rows += [
        (203, generate_text(0, 100, "ru"), None),
        (204, None, None, None),
        clean_rows[2],
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + dirty_rows), CONFLICTING_COLUMNS
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    tokenized = corpus_pipeline.run(spark, str(tmp_path), output).collect()
    tables = [
        Warehouse(spark, output).read(name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == docs.dtypes for table in tables)
    lang_filtered, exact_deduped, near_deduped, mixed = (
        table.collect() for table in tables
    )
    assert sorted(row.doc_id for row in lang_filtered) == sorted([*range(202), 2])
    assert sorted(row.doc_id for row in exact_deduped) == list(range(1, 202))
    assert sorted(row.doc_id for row in near_deduped) == list(range(1, 201))
    word_counts = Counter(row.source for row in mixed for _ in split_words(row.text))
    assert word_counts == {"web": 6667, "zine": 13333}
    expected = [(row.doc_id, reference_encode(row.text)) for row in mixed]
    assert_rows_equal([(row.doc_id, row.token_ids) for row in tokenized], expected)


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), CONFLICTING_COLUMNS
    )
    input_counts = Counter(row[0] for row in edge_case_rows())
    dropped = {
        name: input_counts
        - Counter(row.doc_id for row in stage(spark, docs, "").collect())
        for name, stage in corpus_pipeline.STAGES
    }
    assert dropped["language_id"].keys() >= {None, 1000, 1001, 1002, 1003}
    assert dropped["language_id"].keys().isdisjoint({1100, 1101, 1102, 1103})
    assert dropped["exact_dedup"] == {None: 1, 1000: 1, 1004: 1, 1102: 1}
    assert dropped["jaccard_join"] == {1005: 1}
    assert dropped["source_mixing"].keys() >= {None, 1000, 1001, 1002}
    assert not dropped["bpe_encoding"]


def test_empty_corpus_produces_empty_output(spark, output):
    documents(spark, []).write.parquet(f"{output}/documents.parquet")
    assert corpus_pipeline.run(spark, output).collect() == []
