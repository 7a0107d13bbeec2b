"""Tests for language identification, including accuracy on held-out data."""

from __future__ import annotations

import pytest

from macrofolio.llm.language import drop_rejected, fit_languages, identify_language
from macrofolio.llm.queries import document_languages, read_corpus_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, plan_of, collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two languages, one of which (``xx``) uses two scripts."""
    rows = [(n, generate_text(n, 5 + n % 80, "de"), "de") for n in range(150)]
    rows += [
        (n, generate_text(n, 5 + n % 80, "ru" if n % 3 else "en"), "xx")
        for n in range(150, 350)
    ]
    rows += [
        (350, "123", "digits"),
        (351, None, "de"),
        (352, generate_text(0, 50), None),
    ]
    return fit_languages(
        with_conflicting_columns(documents(spark, rows), "label level")
    )


def test_fits_separate_centroids_per_script(spark, model):
    rows = [
        (n, generate_text("new", 100, lang))
        for n, lang in enumerate(["de", "ru", "en"])
    ]
    predictions = identify_language(documents(spark, rows), model)
    results = collect_sorted_rows(predictions, "doc_id", "lang_pred", "score")
    assert [language.name for language in model.languages] == ["de", "xx"]
    assert [result[1] for result in results] == ["de", "xx", "xx"]
    assert all(0.9 < result[2] <= 1 for result in results)


def test_rejects_outliers_but_keeps_short_texts(spark, model):
    valid_rows = [
        (1, generate_text("short", 1, "de")),
        (2, generate_text("long", 50_000, "ru")),
    ]
    outlier_rows = [
        (3, "αβγ δεζη θικλ " * 30),
        (4, "qxqx jjwwq " * 50),
        (5, "42!"),
        (6, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, valid_rows + outlier_rows), "score rejected"
    )
    filtered = drop_rejected(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert_rows_equal(filtered.select("doc_id", "text"), valid_rows)


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "lang_pred score rejected"
    )
    predictions = identify_language(docs, model)
    assert plan_of(predictions).count("ArrowEvalPython") == 1
    rows = predictions.collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1
    assert len({(row.lang_pred, row.score) for row in rows if row.doc_id == 1102}) == 1


def test_empty_model_predicts_undetermined_and_rejects_only_blank_texts(spark):
    empty_df = documents(spark, [])
    empty_model = fit_languages(empty_df)
    predictions = identify_language(
        documents(spark, [(1, "text"), (2, "")]), empty_model
    )
    expected = [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred", "score", "rejected"), expected
    )
    assert identify_language(empty_df, empty_model).collect() == []


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    assert collect_sorted_rows(
        identify_language(docs, fit_languages(docs)), "lang_pred"
    ) == [("a",), ("a",)]


def test_document_languages_is_accurate_on_held_out_data(spark, medium_source):
    ground_truth = read_corpus_table(spark, medium_source, "documents")
    held_out = document_languages(spark, medium_source).filter("held_out")
    rows = held_out.join(ground_truth, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 200
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)
