"""Shared token encoder utilities: tokenizer loading and per-word caching."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from macrofolio.errors import InvalidInputError
from macrofolio.llm.arrays import Ragged, from_lists, row_sums, take_rows, to_lists
from macrofolio.llm.words import split_words

TOKENIZER_DIR = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 50
_PROBE_TEXT = " Two  words,\tit's 20 24 !\n\n? É ́x\r\n's\x0b\x0cend "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR)
    if not folder:
        raise InvalidInputError(f"name the folder of {name}, or set {TOKENIZER_DIR}")
    return str(Path(folder, name))


class TextEncoder(ABC):
    """Encodes batches of texts as token ids, without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids, so
    each word is encoded once and cached. Broadcast the encoder so that workers reuse their
    bounded word cache across tasks. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        tokenizer = self._load()
        self.id_limit = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.min_scalar_type(self.id_limit - 1)
        self._by_word = _splits_at_white_space(tokenizer)
        id_list_type = pa.list_(pa.from_numpy_dtype(self.id_type))
        self._remembered = pa.schema(
            {"word": pa.string(), "ids": id_list_type}
        ).empty_table()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the flattened token ids and the token count of each text."""
        if not self._by_word:
            return self._encode_strings(texts.to_pylist())
        words = split_words(texts)
        ids, lengths = take_rows(
            *self._encode_vocabulary(words.vocabulary), words.codes
        )
        return ids, row_sums(lengths, words.counts)

    @abstractmethod
    def _encode_strings(self, strings: list[str]) -> Ragged:
        """Encode the strings as token ids of type ``id_type``."""

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_vocabulary(self, vocabulary: pa.Array) -> Ragged:
        indices = pc.index_in(self._remembered["word"], vocabulary)
        cached = self._remembered.filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(vocabulary)), hits)
        words = vocabulary.take(misses)
        encoded = self._encode_strings(words.to_numpy(zero_copy_only=False).tolist())
        new_entries = pa.table({"word": words, "ids": to_lists(*encoded)})
        # Early words tend to be the common ones, so evict a full cache only if misses exceed hits.
        if self._remembered.nbytes < _REMEMBERED_BYTES:
            self._remembered = pa.concat_tables(
                [self._remembered, new_entries]
            ).combine_chunks()
        elif len(new_entries) > len(cached):
            self._remembered = new_entries
        ids, lengths = from_lists(pa.concat_tables([cached, new_entries])["ids"])
        return take_rows(ids, lengths, np.argsort(np.concatenate([hits, misses])))


class LibraryEncoder(TextEncoder):
    """Delegates encoding to the ``tokenizers`` library and supports any of its tokenizer files."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable library parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return self._load()

    def _encode_strings(self, strings: list[str]) -> Ragged:
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        if not (self._by_word and added_tokens):
            return self._encode_each(strings)
        # Call overhead equals the cost of one word, so batch words, delimited by an added token.
        sep_id = min(added_tokens)
        sep = added_tokens[sep_id].content
        starts = range(0, len(strings), _WORDS_PER_CALL)
        joined = [
            sep.join([*strings[start : start + _WORDS_PER_CALL], ""])
            for start in starts
        ]
        ids, _ = self._encode_each(joined)
        sep_positions = np.flatnonzero(ids == sep_id)
        if len(sep_positions) != len(strings):
            # A word produced the separator token itself, so encode the words individually.
            return self._encode_each(strings)
        return ids[ids != sep_id], np.diff(sep_positions, prepend=-1) - 1

    def _encode_each(self, strings: list[str]) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([string], add_special_tokens=False)[0].ids for string in strings]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), self.id_type), lengths


def _splits_at_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether pre-tokenizing a text is equivalent to pre-tokenizing each word separately."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or any(
        token.split() != [token] for token in added_tokens
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    return pre_tokenize(_PROBE_TEXT) == [
        piece for word in _PROBE_TEXT.split() for piece in pre_tokenize(word)
    ]
