"""Round-trip tests for Huffman coding and the token store."""

from __future__ import annotations

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from macrofolio.llm.huffman import HuffmanCode, code_lengths
from macrofolio.llm.queries import TOKENIZER, read_corpus_table, stored_tokens
from macrofolio.llm.token_files import read_token_store, write_token_store
from macrofolio.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import reference_encode
from tests.support import assert_rows_equal, configured, plan_of


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=7), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    lengths = code_lengths(np.array(counts), max_length)
    candidates = np.array(list(product(range(1, max_length + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert (decodable == lengths).all(axis=1).any()
    assert lengths @ counts == (decodable @ counts).min()


def test_rejects_insufficient_length_limit():
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical_and_packed_msb_first():
    code = HuffmanCode(np.array([2, 1, 3, 3]), block_ids=3)
    (payload, _), (checkpoints, _) = code.encode(np.array([0, 1, 2, 3]), np.array([4]))
    assert payload.tolist() == [0b10_0_110_11, 0b1_0000000]
    assert checkpoints.tolist() == [0, 6]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=50), min_size=1), st.integers(6, 20)
)
def test_token_ids_round_trip(rows, max_length):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_length), block_ids=7)
    ids = np.array(sum(rows, []), np.int64)
    counts = np.array([len(row) for row in rows])
    payloads, (checkpoints, _) = code.encode(ids, counts)
    assert code.decode(payloads, checkpoints, counts).tolist() == ids.tolist()


def test_block_decodes_independently_of_previous_blocks():
    ids = np.random.default_rng(0).zipf(1.5, 1000) % 300
    code = HuffmanCode(code_lengths(np.bincount(ids), 10), block_ids=100)
    (payload, size), (checkpoints, _) = code.encode(ids, np.array([1000]))
    # Simulate corruption by zeroing all bytes before the last block.
    payload[: checkpoints[-1] // 8] = 0
    assert (
        code.decode((payload, size), checkpoints[-1:], np.array([100])) == ids[900:]
    ).all()


def test_edge_case_rows_round_trip_in_order_across_files(spark, output):
    rows = edge_case_rows() + [
        (doc_id, generate_text(doc_id, 200)) for doc_id in range(50, -50, -1)
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids shard offset n_tokens")
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
    }
    with configured(spark, small_batch_conf):
        write_token_store(
            docs, output, tokenizer_file(TOKENIZER), 49407, 12, block_ids=64
        )

    store_df = read_token_store(spark, output)
    stored_rows = sorted(store_df.collect(), key=lambda row: row.start)
    assert_rows_equal(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        [(row[0], [*reference_encode(row[1]), 49407]) for row in rows],
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    files = sorted(Path(output, "records").glob("*.parquet"))
    file_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and file_doc_ids == [row.doc_id for row in stored_rows]
    assert file_doc_ids == [*sorted(file_doc_ids[:-2]), None, None]
    assert "EqualTo(doc_id,7)" in plan_of(store_df.filter("doc_id = 7"), "formatted")


@pytest.mark.parametrize(
    "rows, wanted", [([], []), ([(3, None)], [(3, 0, 1, b"\1\0\0\0")])]
)
def test_empty_and_single_token_stores_are_readable_and_reject_overwrite(
    spark, output, rows, wanted
):
    write_token_store(documents(spark, rows), output, tokenizer_file(TOKENIZER), 1)
    with pytest.raises(AnalysisException):
        write_token_store(
            documents(spark, [(1, "more")]), output, tokenizer_file(TOKENIZER), 1
        )
    assert_rows_equal(read_token_store(spark, output), wanted)


def test_stored_tokens_reports_offsets_and_checksums(spark, small_source):
    expected, offset = [], 0
    for row in (
        read_corpus_table(spark, small_source, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*reference_encode(row.text), 1], "<u4")
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(stored_tokens(spark, small_source), expected)
