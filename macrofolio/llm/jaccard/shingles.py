"""Word shingling and overlap bounds for the Jaccard similarity of documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import floor
from xxhash import xxh3_64_intdigest

from macrofolio.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    splitmix64,
)
from macrofolio.llm.words import split_words


@dataclass(frozen=True)
class Similarity:
    """Two sets match when their intersection is at least ``percent`` of their union.

    A document's set holds its distinct n-grams of ``words`` words, or all its words as one shingle
    if it has fewer. Words are split on ASCII whitespace, and A to Z are lowercased. The threshold
    is an integer, so that rounding cannot affect a pair that lies exactly on it.
    """

    percent: int = 75
    words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "the percentage must be from 1 to 100, and a shingle needs a word"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of each size and any set that it matches."""
        return -(-sizes * self.percent // 100)

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the overlap required for sets of the given sizes to match."""
        return -(-(size + other_sizes) * self.percent // (100 + self.percent))

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size`` with this ``overlap``."""
        return floor(overlap * (100 + self.percent) / self.percent) - size

    def shingle(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingles of each text, as 64-bit hashes in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64).take(
            words.codes
        )

        # Zero-pad each text so that short ones fill a window and no shingle spans two texts.
        padded_offsets = lengths_to_offsets(words.counts + self.words - 1)
        padded = np.zeros(padded_offsets[-1] + self.words, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = word_hashes
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for position, factor in enumerate(splitmix64(np.arange(1, self.words + 1)) | 1):
            window_hashes += padded[position : position + len(window_hashes)] * factor
        counts = np.maximum(words.counts - self.words + 1, np.minimum(words.counts, 1))
        shingles = splitmix64(
            window_hashes.take(concat_ranges(padded_offsets[:-1], counts))
        )

        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], row_sums(is_first.astype(np.int64), counts)


def fingerprints(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent 64-bit hashes of each set: a partition key and a checksum."""
    key = row_sums(shingles, sizes)
    checksum = row_sums(splitmix64(shingles), sizes)
    return key.view(np.int64), checksum.view(np.int64)
