"""T-occurrence search in the inverted lists of one shard, inside tasks.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008). A query's lists are divided by length. The short ones are merged with a heap, skipping the
documents that cannot be on enough of them; the long ones are only probed, by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from macrofolio.llm.arrays import (
    search_sorted,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
    find_runs,
    splitmix64,
)

# The paper's estimate of what a probe costs in relation to a step of the merge.
_PROBE_COST = 0.0085


def merge_skip(
    lists: Sequence[Sequence[int]], weights: Sequence[int], needed: int
) -> Iterator[tuple[int, int]]:
    """In ascending order, each document whose lists weigh ``needed`` or more, and that weight."""
    heap = [
        (members[0], which, 0) for which, members in enumerate(lists) if len(members)
    ]
    heapify(heap)
    while heap:
        document, weight, popped = heap[0][0], 0, []
        while heap and (
            heap[0][0] == document or weight + weights[heap[0][1]] < needed
        ):
            popped.append(heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= needed:
            yield document, weight
            target = document + 1
        elif heap:
            # The popped lists are too light on their own, so nothing before this can qualify.
            target = heap[0][0]
        else:
            return
        for _, which, place in popped:
            place = bisect_left(lists[which], target, place)
            if place < len(lists[which]):
                heappush(heap, (lists[which][place], which, place))


class InvertedIndex:
    """The documents that hold each shingle.

    Shingles with the same documents, as those of a shared passage are, have one list between them.
    In a query it weighs as many shingles as lead to it.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        order = np.argsort(shingles, kind="stable")
        starts, lengths = find_runs(shingles[order])
        documents = lengths_to_row_indices(sizes)[order]
        signatures = row_sums(splitmix64(documents + 1), lengths)
        _, first, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._shingles = shingles[order[starts]]
        self._lengths = lengths[first]
        self._starts = lengths_to_offsets(self._lengths)
        self._documents = documents[concat_ranges(starts[first], self._lengths)]
        # With the list's number in front, one sorted array serves for probing any list.
        self._postings = lengths_to_row_indices(self._lengths) << 32 | self._documents

    def lists_of(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of a set's shingles, longest first, and their weights."""
        places, found = search_sorted(self._shingles, query)
        lists, weights = np.unique(self._list_of[places[found]], return_counts=True)
        order = np.argsort(-self._lengths[lists], kind="stable")
        return lists[order], weights[order]

    def matches(
        self,
        lists: np.ndarray,
        weights: np.ndarray,
        required: np.ndarray,
        eligible: np.ndarray,
    ) -> Iterator[int]:
        """In order, the ``eligible`` documents that share their ``required`` with a query."""
        if not eligible.any():
            return
        threshold = int(required[eligible].min())
        long_weight = threshold / (_PROBE_COST * math.log2(self._lengths[lists[0]]) + 1)
        divide = np.searchsorted(
            np.cumsum(weights), min(long_weight, threshold - 1), "right"
        )
        long_lists = lists[:divide] << 32
        long_weights = weights[:divide]
        needed = threshold - int(long_weights.sum())
        short_lists = self._members(lists[divide:], eligible)
        for document, overlap in merge_skip(
            short_lists, weights[divide:].tolist(), needed
        ):
            _, on_list = search_sorted(self._postings, long_lists | document)
            if overlap + long_weights[on_list].sum() >= required[document]:
                yield document

    def _members(self, lists: np.ndarray, eligible: np.ndarray) -> list[memoryview]:
        documents = self._documents[
            concat_ranges(self._starts[lists], self._lengths[lists])
        ]
        wanted = eligible[documents]
        bounds = lengths_to_offsets(wanted)[
            lengths_to_offsets(self._lengths[lists])
        ].tolist()
        view = memoryview(documents[wanted])
        return [view[start:stop] for start, stop in zip(bounds, bounds[1:])]
