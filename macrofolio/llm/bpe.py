"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words.

The symbols of all new words in a batch are stored in one flat array. Each pass finds every word's
lowest-ranked pair by binary search over the sorted pair keys and merges all its occurrences; words
with no mergeable pair are removed from the array. Very long words are merged at many positions per
pass to keep the cost linear. The ``tokenizers`` library runs only the normalizer and pre-tokenizer
declared in the tokenizer file, because their behavior depends on its Unicode tables.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from macrofolio.errors import InvalidInputError
from macrofolio.llm.arrays import (
    Ragged,
    search_sorted,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_runs,
    take_rows,
    to_lists,
)
from macrofolio.llm.tokenizing import TextEncoder
from macrofolio.llm.workers import LARGE_CHUNK_BYTES, chunked_udf, sanitize_text

# Byte-level tokenizers map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(codepoint): byte for codepoint, byte in enumerate(_UNPRINTABLE, 0x100)
}
# Each added token is represented by a one-character placeholder word outside that alphabet.
_FIRST_PLACEHOLDER = 0x200


class MergeTable:
    """BPE merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, merges: np.ndarray, id_limit: int):
        left, right, self._merged = merges.reshape(-1, 3).T
        ranks = np.arange(len(left))
        rank_by_token = np.full(id_limit, -1)
        rank_by_token[self._merged] = ranks
        if (np.maximum(rank_by_token[left], rank_by_token[right]) > ranks).any():
            raise InvalidInputError("a merge ranks before one that makes its parts")
        keys = left * id_limit + right
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._id_limit = id_limit
        token_lengths = [1] * id_limit
        for left_id, right_id, merged_id in merges.reshape(-1, 3).tolist():
            token_lengths[merged_id] = token_lengths[left_id] + token_lengths[right_id]
        self._widest = max(token_lengths)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Merge each word's symbols until no rule applies. Words must be non-empty."""
        unmergeable = len(self._keys)
        result = np.zeros_like(symbols)
        result_lengths = np.zeros_like(lengths)
        result_offsets = lengths_to_offsets(lengths)[:-1]
        words = np.arange(len(lengths))
        ranks = np.zeros(len(symbols), np.int64)
        stale = np.ones(len(symbols), bool)
        while len(words):
            offsets = lengths_to_offsets(lengths)
            pos = np.flatnonzero(stale[:-1])
            idx, found = search_sorted(
                self._keys, symbols[pos] * self._id_limit + symbols[pos + 1]
            )
            ranks[pos] = unmergeable
            ranks[pos[found]] = self._ranks[idx[found]]
            ranks[offsets[1:] - 1] = unmergeable

            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == unmergeable
            keep_mask = np.repeat(~done, lengths)
            result[concat_ranges(result_offsets[words[done]], lengths[done])] = symbols[
                ~keep_mask
            ]
            result_lengths[words[done]] = lengths[done]

            eligible = ranks == np.repeat(min_ranks, lengths)
            # Searching for local minima is only worthwhile once the short words are finished.
            if len(symbols) > self._widest * len(words):
                eligible |= ranks == _min_rank_in_window(ranks, self._widest)
            pos = _drop_overlapping_pairs(
                np.flatnonzero(eligible & (ranks != unmergeable)), ranks
            )
            symbols[pos] = self._merged[ranks[pos]]
            keep_mask[pos + 1] = False
            stale[:] = False
            stale[pos], stale[pos - 1] = True, True
            words = words[~done]
            lengths = row_sums(keep_mask.astype(np.int64), lengths)[~done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale = stale[keep_mask]
        return result[concat_ranges(result_offsets, result_lengths)], result_lengths


def _min_rank_in_window(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return the minimum rank in a window of at least ``radius`` positions on each side.

    A pair with that rank can be merged independently of the rest of its word: any token that
    consumed one of its symbols earlier would have to originate from a lower-ranked pair within
    the maximum token length.
    """
    block_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), radius)), 1, "edge"
    )
    window_mins = np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]])
    return np.repeat(window_mins, radius)[: len(ranks)]


def _drop_overlapping_pairs(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run such as ``aaaa``, starting from the left.

    A run is skipped until its leftmost pair is eligible to merge.
    """
    starts, lengths = find_runs(positions - np.arange(len(positions)))
    is_leftmost = ranks[positions[starts] - 1] != ranks[positions[starts]]
    is_even_offset = concat_ranges(np.zeros_like(starts), lengths) % 2 == 0
    return positions[is_even_offset & np.repeat(is_leftmost, lengths)]


class BytePairCodec(TextEncoder):
    """Byte-level BPE encoder and decoder that matches the ``tokenizers`` library's output."""

    def __init__(self, path: str):
        super().__init__(path)
        config = json.loads(self.definition)
        tokenizer = self._load()
        model = _validate_model(config)
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            vocabulary[part]
            for left, right in pairs
            for part in (left, right, left + right)
        ]
        self._merges = MergeTable(np.array(merges, np.int64), self.id_limit)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._stand_ins = {
            token: chr(code) for code, token in enumerate(added, _FIRST_PLACEHOLDER)
        }
        added_pattern = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self._added = re.compile(f"({added_pattern or '(?!)'})")

        # Symbol ids by code point: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.zeros((2, _FIRST_PLACEHOLDER + len(added)), np.int64)
        self._symbols[:, _FIRST_PLACEHOLDER:] = list(added.values())
        for character in _BYTE_OF:
            self._symbols[:, ord(character)] = (
                vocabulary[character],
                vocabulary[character + suffix],
            )

        self._restores_bytes = config["decoder"] is not None
        tokens = map(tokenizer.id_to_token, range(self.id_limit))
        self._tokens = pa.array(
            [token and self._spelling(token) for token in tokens], pa.binary()
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode each row of ids to text, keeping special tokens and skipping unknown ids."""
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= self.id_limit))
        )
        if tokens.null_count:
            counts = row_sums(tokens.is_valid().cast(pa.int64()).to_numpy(), counts)
        rows = to_lists(tokens.drop_null(), counts)
        if not self._restores_bytes:
            return pc.binary_join(rows, b" ").view(pa.string())
        joined = pc.binary_join(rows, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _spelling(self, token: str) -> bytes:
        if self._restores_bytes and all(character in _BYTE_OF for character in token):
            return bytes(map(_BYTE_OF.get, token))
        return token.encode()

    def _split(self, text: str) -> list[str]:
        words = []
        for i, part in enumerate(self._added.split(text)):
            if i % 2:
                words.append(self._stand_ins[part])
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _encode_strings(self, strings: list[str]) -> Ragged:
        word_lists = pa.array(
            [self._split(text) for text in strings], pa.list_(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        lengths = pc.utf8_length(words.dictionary).to_numpy().astype(np.int64)
        joined = "".join(words.dictionary.to_numpy(zero_copy_only=False))
        codepoints = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        is_word_end = np.zeros(len(codepoints), np.int64)
        is_word_end[lengths_to_offsets(lengths)[1:] - 1] = 1
        merged = self._merges.apply(self._symbols[is_word_end, codepoints], lengths)
        ids, lengths = take_rows(*merged, words.indices.to_numpy())
        return ids.astype(self.id_type), row_sums(
            lengths, word_lists.value_lengths().to_numpy()
        )


def _validate_model(config: dict) -> dict:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        options += [token["lstrip"], token["rstrip"], token["single_word"]]
        options.append(token["normalized"] and config["normalizer"])
    is_byte_level = (
        "ByteLevel" in str(config["pre_tokenizer"]) and decoder["type"] == "ByteLevel"
    )
    if model.get("type") != "BPE" or not is_byte_level or any(options):
        raise InvalidInputError("only plain byte-level BPE tokenizers are supported")
    return model


def encode_documents(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Encode each full ``text`` into ``token_ids``; with ``round_trip``, also add ``decoded``.

    Null text is treated as empty and yields no ids. Special tokens in the text are encoded as
    their token ids. Duplicate rows get identical results, empty input gives empty output, and
    existing columns with the output names are overwritten. Does not trigger a shuffle.
    """
    codec_broadcast = docs.sparkSession.sparkContext.broadcast(
        BytePairCodec(tokenizer_path)
    )
    fields = {"token_ids": "array<int>"} | ({"decoded": "string"} if round_trip else {})

    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = codec_broadcast.value.encode(texts)
        columns = [to_lists(ids.astype(np.int32), counts)]
        if round_trip:
            columns.append(codec_broadcast.value.decode(ids, counts))
        return pa.StructArray.from_arrays(columns, list(fields))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encoded = chunked_udf(docs.sparkSession, encode, schema, LARGE_CHUNK_BYTES)(
        sanitize_text()
    )
    return docs.withColumns({name: encoded[name] for name in fields})


def decode_documents(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, overwriting it if present.

    Null and unknown ids are skipped, and a null array decodes to an empty string. If the
    tokenizer declares no decoder, tokens are joined with spaces.
    """
    codec_broadcast = df.sparkSession.sparkContext.broadcast(
        BytePairCodec(tokenizer_path)
    )

    def decode(token_ids: pa.Array) -> pa.Array:
        return codec_broadcast.value.decode(*from_lists(token_ids))

    non_null_ids = coalesce(array_compact("token_ids"), array())
    return df.withColumn(
        "decoded", chunked_udf(df.sparkSession, decode, "string")(non_null_ids)
    )
