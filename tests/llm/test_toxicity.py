"""Tests for toxicity scoring on held-out data. All insults and group names are fictional."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from macrofolio.errors import InvalidInputError
from macrofolio.llm.queries import read_corpus_table, toxicity_scores
from macrofolio.llm.sampling import sample_labelled, sample_per_label
from macrofolio.llm.toxicity import fit_toxicity, score_toxicity
from macrofolio.operators.frames import create_literal_df
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, group_by_key, plan_of, collect_sorted_rows


def make_examples_df(spark, rows):
    return create_literal_df(spark, rows, "text string, toxic int")


def context_dependent_examples(seeds):
    """Yield examples where each insult is toxic for one group, so no single word is predictive."""
    for seed in seeds:
        insult, group = seed % 2, seed // 2 % 2
        pair = ["blorp", "skuzz"][insult], ["wuggles", "fizzlings"][group]
        yield f"{pair[0]} {generate_text(seed, 8)} {pair[1]}", int(insult == group)


@pytest.mark.parametrize("rank, lowest, highest", [(8, 0.97, 1), (0, 0, 0.7)])
def test_latent_factors_learn_interactions_that_linear_model_misses(
    spark, rank, lowest, highest
):
    model = fit_toxicity(
        make_examples_df(spark, context_dependent_examples(range(800))), rank=rank
    )
    rows = score_toxicity(
        make_examples_df(spark, context_dependent_examples(range(800, 1200))), model
    ).collect()
    assert (
        lowest <= sum(row.predicted == row.toxic for row in rows) / len(rows) <= highest
    )


def test_flags_insults_at_end_of_long_text_but_not_edge_case_rows(spark):
    labels = enumerate([1, 0, 0, 0, 0] * 80)
    train_rows = [
        (generate_text(n, 20 + n) + " Blorp, skuzz!" * toxic, toxic)
        for n, toxic in labels
    ]
    train_rows += [(None, 0), ("", None), ("blorp skuzz", 7), *train_rows[:20]]
    model = fit_toxicity(
        with_conflicting_columns(
            make_examples_df(spark, train_rows), "label level terms"
        )
    )
    rows = [*edge_case_rows(), (1, generate_text("book", 60_000) + " BLORPS skuzzy")]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score predicted"), model
    )
    assert plan_of(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_of(scored_df)
    predictions = scored_df.collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [row.doc_id for row in predictions if row.predicted] == [1]


def test_scores_default_to_one_half_without_training_data(spark):
    model = fit_toxicity(make_examples_df(spark, []))
    scored_df = score_toxicity(documents(spark, [(1, "text"), (2, None)]), model)
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 0)] * 2
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_stratified_sample_respects_limits_and_retains_rare_labels(spark):
    rows = [(f"short {n}", 0) for n in range(3000)] + [
        (f"{n:0500}", 1) for n in range(300)
    ]
    examples_df = make_examples_df(
        spark, [*rows, *[("rare", 2)] * 500, ("unlabelled", None)]
    )
    sample = collect_sorted_rows(
        sample_per_label(examples_df, "toxic", max_texts=200, max_bytes=50_000)
    )
    sizes = {label: len(texts) for label, texts in group_by_key(sample).items()}
    assert (
        160 <= sizes[0] <= 200
        and 75 <= sizes[1] <= 100
        and sizes[2] == 1
        and len(sizes) == 3
    )
    assert_rows_equal(
        sample_per_label(examples_df.repartition(3), "toxic", 200, 50_000), sample
    )
    with pytest.raises(InvalidInputError):
        sample_per_label(examples_df, "text", 1, 1000)


def test_sample_labelled_joins_labels_without_shuffling_text(spark):
    docs = with_conflicting_columns(
        documents(spark, [(n, str(n % 2)) for n in range(1000)]), "label toxic"
    )
    label_rows = [(n, n % 2) for n in range(1000)] * 2 + [(None, 1), (1, None)]
    labels_df = create_literal_df(spark, label_rows, "doc_id long, toxic int")
    examples_df = sample_labelled(docs, labels_df, "toxic", max_ids=100)
    assert "Exchange hashpartitioning" not in plan_of(examples_df)
    counts = Counter(collect_sorted_rows(examples_df))
    assert counts.keys() == {("0", 0), ("1", 1)} and all(
        75 <= n <= 100 for n in counts.values()
    )


def test_toxicity_scores_detect_held_out_toxic_documents(spark, medium_source):
    source = str(Path(medium_source).with_name("sf0.1"))
    labels_df = read_corpus_table(spark, source, "labels")
    rows = toxicity_scores(spark, source).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    predictions_by_label = group_by_key(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert predictions_by_label[1].count((1,)) >= 0.85 * len(predictions_by_label[1])
    assert predictions_by_label[0].count((1,)) <= 0.01 * len(predictions_by_label[0])


def test_held_out_labels_do_not_leak_into_scores(spark, small_source, output):
    read_corpus_table(spark, small_source, "documents").write.parquet(
        f"{output}/documents.parquet"
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df = read_corpus_table(spark, small_source, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{output}/labels.parquet")
    assert_rows_equal(
        toxicity_scores(spark, output), toxicity_scores(spark, small_source)
    )
