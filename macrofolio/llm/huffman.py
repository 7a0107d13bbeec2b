"""Canonical, length-limited Huffman coding of rows of token ids, inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from macrofolio.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_runs,
)

# A code that starts at any bit of a byte then still lies within four bytes.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """The best code lengths of at most ``max_bits``, by package-merge; 0 for an unused id.

    See Larmore and Hirschberg, "A fast algorithm for optimal length-limited Huffman codes" (1990).
    """
    used = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_LENGTH or len(used) > 1 << max_bits:
        raise ValueError(f"cannot code {len(used)} ids with a limit of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used]
    level = counts[:0]
    is_leaf = []
    for _ in range(max_bits):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        level = np.concatenate([leaves, packages])
        order = np.argsort(level, kind="stable")
        level = level[order]
        is_leaf.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.int64)
    taken = max(1, 2 * len(used) - 2)
    for flags in reversed(is_leaf):
        rarest = flags[:taken].sum()
        lengths[used[:rarest]] += 1
        taken = 2 * (taken - rarest)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """The canonical code with these lengths: codes ascend by length, and then by id.

    A row's codes are packed from the highest bit of its first byte on. Its checkpoints are the bit
    offsets of every ``block_ids``-th id, from each of which decoding can start.
    """

    lengths: np.ndarray
    block_ids: int

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[Ragged, Ragged]:
        """The bytes and the checkpoints of each row."""
        bits = self.lengths.take(ids)
        row_bits = row_sums(bits, counts)
        row_bytes = -(-row_bits // 8)
        padding = lengths_to_offsets(8 * row_bytes - row_bits)[:-1]
        positions = lengths_to_offsets(bits)[:-1] + np.repeat(padding, counts)

        # Codes are gathered per 32-bit word; the low half holds what spills into the next one.
        placed = self._codes.take(ids) >> (positions & 31).view(np.uint64)
        starts, sizes = find_runs(positions >> 5)
        gathered = row_sums(placed, sizes)
        targets = positions[starts] >> 5
        words = np.zeros(row_bytes.sum() // 4 + 2, np.uint32)
        words[targets] = gathered >> 32
        words[targets + 1] |= gathered.astype(np.uint32)
        payload = words.astype(">u4").view(np.uint8)[: row_bytes.sum()]

        blocks, first_ids = self._blocks(counts)
        absolute = positions[
            np.repeat(lengths_to_offsets(counts)[:-1], blocks) + first_ids
        ]
        checkpoints = absolute - 8 * np.repeat(
            lengths_to_offsets(row_bytes)[:-1], blocks
        )
        return (payload, row_bytes), (checkpoints, blocks)

    def decode(
        self, payloads: Ragged, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """The ids of all rows. All blocks advance together, by one table lookup per step."""
        payload, row_bytes = payloads
        blocks, first_ids = self._blocks(counts)
        sizes = np.minimum(np.repeat(counts, blocks) - first_ids, self.block_ids)
        positions = checkpoints + 8 * np.repeat(
            lengths_to_offsets(row_bytes)[:-1], blocks
        )
        padded = np.concatenate([payload, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(payload) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )

        decoded = np.empty((sizes.max(initial=0), len(sizes)), np.uint32)
        for step in decoded:
            # A block that has ended reads on into whatever follows; that is discarded below.
            ahead = windows.take(positions >> 3, mode="clip") << (positions & 7).astype(
                np.uint32
            )
            entries = self._table.take(ahead >> (32 - self._longest))
            step[:] = entries >> 5
            positions += entries & 31
        return decoded.T[np.arange(len(decoded)) < sizes[:, None]]

    def _blocks(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many blocks each row has, and with which of its row's ids each block begins."""
        blocks = -(-counts // self.block_ids)
        return blocks, concat_ranges(np.zeros_like(blocks), blocks) * self.block_ids

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in code order, and how many of the longest bit strings begin with each code."""
        used = np.flatnonzero(self.lengths)
        ordered = used[np.argsort(self.lengths[used], kind="stable")]
        return ordered, 1 << (self._longest - self.lengths[ordered])

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each id's code, in the highest of 64 bits."""
        ordered, spans = self._spans()
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ordered] = lengths_to_offsets(spans)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """For every longest bit string, the id that it begins with, above five bits of length."""
        ordered, spans = self._spans()
        return np.repeat(
            (ordered << 5 | self.lengths[ordered]).astype(np.uint32), spans
        )
