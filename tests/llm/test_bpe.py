"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

from __future__ import annotations

import json
import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macrofolio.errors import InvalidInputError
from macrofolio.llm import tokenizing
from macrofolio.llm.arrays import to_lists
from macrofolio.llm.bpe import (
    BytePairCodec,
    MergeTable,
    decode_documents,
    encode_documents,
)
from macrofolio.llm.queries import TOKENIZER, read_corpus_table, token_digests
from macrofolio.llm.tokenizing import LibraryEncoder, tokenizer_file
from macrofolio.operators.frames import create_literal_df
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, plan_of

LOSSLESS_TOKENIZER = "byte_bpe_50k.json"
TEXT_FRAGMENTS = st.text() | st.sampled_from(
    [" ", "\n", "'s", "aaa", "́", "Σ", "<|endoftext|>"]
)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def encoder(kind, name):
    return kind(tokenizer_file(name))


def reference_encode(text, name=TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids


def reference_decode(ids, name=TOKENIZER):
    return library(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [TOKENIZER, LOSSLESS_TOKENIZER])
@pytest.mark.parametrize("kind", [BytePairCodec, LibraryEncoder])
@settings(deadline=None)
@given(texts=st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_encode_matches_reference_on_arbitrary_text(kind, name, texts):
    encoded = encoder(kind, name).encode(pa.array(texts))
    assert to_lists(*encoded).to_pylist() == [
        reference_encode(text, name) for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER, LOSSLESS_TOKENIZER])
def test_round_trip_handles_edge_cases_in_single_pass(spark, name):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "token_ids decoded"
    )
    encoded = encode_documents(docs, tokenizer_file(name), round_trip=True)
    assert plan_of(encoded).count("ArrowEvalPython") == 1 and "Exchange" not in plan_of(
        encoded
    )
    rows = encoded.collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert row.token_ids == reference_encode(row.text, name)
        assert row.decoded == reference_decode(row.token_ids, name)


@pytest.mark.parametrize("name", [TOKENIZER, LOSSLESS_TOKENIZER])
def test_encode_matches_reference_on_long_words(name):
    rng = random.Random(0)
    char_runs = "".join(rng.choice("aoz") * rng.randint(1, 700) for _ in range(100))
    words = [
        char_runs,
        *(generate_text(0, 10_000, lang).replace(" ", "") for lang in ("en", "ru")),
    ]
    encoded = encoder(BytePairCodec, name).encode(pa.array(words))
    assert to_lists(*encoded).to_pylist() == [
        reference_encode(word, name) for word in words
    ]


def apply_merges_sequentially(word, pairs):
    symbols = list(word)
    while candidates := [
        (pairs.index(pair), pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in pairs
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(40))
def test_vectorized_merges_match_sequential_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    pairs = []
    while len(pairs) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 3 + seed % 3:
            tokens.append(left + right)
            pairs.append((left, right))
    merges = [
        tokens.index(part)
        for left, right in pairs
        for part in (left, right, left + right)
    ]
    words = [
        "".join(
            rng.choice("abc") * rng.choice([1, 1, 2, 3, 17]) for _ in range(num_runs)
        )
        for num_runs in (1, 60, 3, 40)
    ]
    symbols = np.array([tokens.index(letter) for letter in "".join(words)])
    table = MergeTable(np.array(merges), len(tokens))
    merged = to_lists(
        *table.apply(symbols, np.array([len(word) for word in words]))
    ).to_pylist()
    actual = [[tokens[symbol] for symbol in word] for word in merged]
    assert actual == [apply_merges_sequentially(word, pairs) for word in words]


def test_lossless_tokenizer_round_trip_preserves_text(spark):
    path = tokenizer_file(LOSSLESS_TOKENIZER)
    rows = decode_documents(
        encode_documents(documents(spark, edge_case_rows()), path), path
    ).collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [([320, None, -1, 10**6, 321],), (None,), ([],)]
    df = create_literal_df(spark, rows, "token_ids array<int>")
    decoded = decode_documents(df, tokenizer_file(TOKENIZER)).select("decoded")
    assert_rows_equal(decoded, [("a</w> b</w>",), ("",), ("",)])


def test_full_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    codec = encoder(BytePairCodec, TOKENIZER)
    for text in [generate_text(seed // 2, 100) for seed in range(8)]:
        assert codec.encode(pa.array([text]))[0].tolist() == reference_encode(text)


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_file(TOKENIZER)).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(InvalidInputError):
        BytePairCodec(str(tmp_path / "random.json"))


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(documents(spark, []), tokenizer_file(TOKENIZER)).collect()
        == []
    )


def test_token_digests_hashes_ids_and_decoded_text(spark, small_source):
    expected = []
    for row in read_corpus_table(spark, small_source, "documents").collect():
        ids = reference_encode(row.text)
        texts = " ".join(map(str, ids)), reference_decode(ids)
        digests = [sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row.doc_id, len(ids), *digests))
    assert_rows_equal(token_digests(spark, small_source), expected)
