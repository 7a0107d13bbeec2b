"""Tokenize batches of texts into words or characters on executors. Texts must be non-null."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macrofolio.llm.arrays import Ragged, row_sums


class WordBatch(NamedTuple):
    """Dictionary-encoded tokens of a batch, so expensive work runs once per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray
    """The vocabulary index of each token."""
    counts: np.ndarray
    """The number of tokens in each text."""


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts on runs of ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    non_empty = codes != encoded.dictionary.index("").as_py()
    counts = row_sums(non_empty.astype(np.int64), tokens.value_lengths().to_numpy())
    return WordBatch(encoded.dictionary, codes[non_empty], counts)


@cache
def _unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookups: lowercase form (0 unless a letter or mark) and is-letter flag."""
    lowercase_table = np.zeros(sys.maxunicode + 1, np.uint32)
    letter_mask = np.zeros(sys.maxunicode + 1, bool)
    for cp in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(cp))[0]
        if category in "LM":
            lowercase_table[cp], letter_mask[cp] = (
                ord(chr(cp).lower()[0]),
                category == "L",
            )
    return lowercase_table, letter_mask


def normalize_letters(texts: pa.Array) -> Ragged:
    """Convert texts to lowercase code points, padding each text with a 0 at both ends.

    Characters other than letters and marks also map to 0.
    """
    padded = [f" {text} " for text in texts.to_numpy(zero_copy_only=False)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return _unicode_tables()[0].take(code_points), np.fromiter(
        map(len, padded), np.int64, len(padded)
    )


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are letters in any script."""
    return _unicode_tables()[1].take(code_points)
