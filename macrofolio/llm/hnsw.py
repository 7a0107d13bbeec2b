"""A hierarchical navigable small-world graph over one shard's unit vectors, inside tasks.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2016). Many vectors are inserted or searched for in
step, so that the work is done by array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from macrofolio.llm.arrays import concat_ranges, find_runs

NEW_LINKS = 16
MAX_LINKS = 2 * NEW_LINKS

_BUILD_BEAM_WIDTH = 48
_UPPER_BEAM_WIDTH = 4
_BATCH_SIZE = 256

# A place in a beam is one sortable number: the distance, then the node, then whether the node's
# links have been followed. An empty place is infinitely far and needs no following.
_EXPANDED_FLAG = 1
_EMPTY_SLOT = 0x7F800000 << 32 | _EXPANDED_FLAG


@dataclass(frozen=True)
class HnswGraph:
    """``layers`` holds the links of the first few vectors, of more of them, and at last of all.

    The vectors are in random order, so each layer is a random subset of the next. A node's unused
    links point to itself.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswGraph:
        """Insert all vectors. An upper layer is the graph as it was when it had that many."""
        count = len(vectors)
        links = np.repeat(np.arange(count, dtype=np.int32)[:, None], MAX_LINKS, axis=1)
        sizes = [count]
        while sizes[0] >= NEW_LINKS**2:
            sizes.insert(0, sizes[0] // NEW_LINKS)
        layers, inserted = [], 1
        for size in sizes:
            while inserted < size:
                new = np.arange(
                    inserted, min(size, 2 * inserted, inserted + _BATCH_SIZE)
                )
                found = cls(vectors, [*layers, links[:inserted]]).search(
                    vectors[new], _BUILD_BEAM_WIDTH
                )
                _insert_nodes(vectors, links, new, found)
                inserted += len(new)
            layers.append(links[:size].copy())
        return cls(vectors, layers)

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """For each query, up to ``width`` near nodes, nearest first and filled up with -1."""
        found = np.empty((len(queries), width), np.int64)
        for start in range(0, len(queries), _BATCH_SIZE):
            some = queries[start : start + _BATCH_SIZE].astype(np.float32)
            beam = self._places(some, np.zeros((len(some), 1), np.int64))
            for links in self.layers[:-1]:
                beam = self._search_layer(
                    links, some, beam, min(width, _UPPER_BEAM_WIDTH)
                )
            beam = self._search_layer(self.layers[-1], some, beam, width)
            found[start : start + _BATCH_SIZE] = np.where(
                beam == _EMPTY_SLOT, -1, _unpack_node_ids(beam)
            )
        return found

    def _places(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = 2 - cosines(self.vectors, nodes, queries)
        return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1

    def _search_layer(
        self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int
    ) -> np.ndarray:
        beam = np.full((len(queries), width), _EMPTY_SLOT)
        beam[:, : entries.shape[1]] = np.where(
            entries == _EMPTY_SLOT, _EMPTY_SLOT, entries & ~_EXPANDED_FLAG
        )
        active = np.arange(len(queries))
        seen = np.zeros(len(queries) * len(links), bool)
        seen[active[:, None] * len(links) + _unpack_node_ids(entries)] = True
        while True:
            waiting = beam[active] & _EXPANDED_FLAG == 0
            going_on = waiting.any(axis=1)
            if not going_on.any():
                return beam
            active = active[going_on]
            nearest = waiting[going_on].argmax(axis=1)
            beam[active, nearest] |= _EXPANDED_FLAG
            nodes = links[_unpack_node_ids(beam[active, nearest])].astype(np.int64)
            visits = active[:, None] * len(links) + nodes
            places = np.where(
                seen[visits], _EMPTY_SLOT, self._places(queries[active], nodes)
            )
            seen[visits] = True
            beam[active] = np.sort(np.hstack([beam[active], places]), axis=1)[:, :width]


def cosines(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The cosine of each query with each node in its row of ``nodes``."""
    return (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _unpack_node_ids(places: np.ndarray) -> np.ndarray:
    return (places & 0xFFFFFFFF) >> 1


def _insert_nodes(
    vectors: np.ndarray, links: np.ndarray, new: np.ndarray, found: np.ndarray
) -> None:
    """Link new nodes to what their search ``found`` and to each other, and link back."""
    companions = new[np.argsort(-vectors[new] @ vectors[new].T, axis=1)[:, :NEW_LINKS]]
    candidates = np.hstack([np.where(found < 0, new[:, None], found), companions])
    links[new, :NEW_LINKS] = _select_diverse_neighbors(
        vectors, new, candidates, NEW_LINKS
    )

    sources = np.repeat(new, NEW_LINKS)
    targets = links[new, :NEW_LINKS].ravel()
    lacking = np.flatnonzero((links[targets] != sources[:, None]).all(axis=1))
    lacking = lacking[np.argsort(targets[lacking], kind="stable")]
    starts, arrivals = find_runs(targets[lacking])
    nodes = targets[lacking][starts]
    degrees = (links[nodes] != nodes[:, None]).sum(axis=1)
    widened = np.hstack([links[nodes], np.repeat(nodes[:, None], NEW_LINKS, axis=1)])
    rows = np.repeat(np.arange(len(nodes)), arrivals)
    slots = concat_ranges(degrees, arrivals)
    fitting = slots < widened.shape[1]
    widened[rows[fitting], slots[fitting]] = sources[lacking][fitting]

    # A full node is pruned by more than it has to be, so that this happens less often.
    full = degrees + arrivals > MAX_LINKS
    spared = MAX_LINKS * 3 // 4
    widened[full, :spared] = _select_diverse_neighbors(
        vectors, nodes[full], widened[full], spared
    )
    widened[full, spared:] = nodes[full, None]
    links[nodes] = widened[:, :MAX_LINKS]


def _select_diverse_neighbors(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Choose near candidates, but last those that lie nearer to a chosen one than to the node."""
    around = vectors.take(candidates, axis=0)
    among = around @ around.transpose(0, 2, 1)
    nearness = cosines(vectors, candidates, vectors[nodes])
    priority = np.where(candidates == nodes[:, None], -np.inf, nearness)
    demoted = priority - 4
    rows = np.arange(len(nodes))
    chosen = np.empty((len(nodes), count), np.int32)
    for column in chosen.T:
        best = priority.argmax(axis=1)
        column[:] = np.where(
            priority[rows, best] > -np.inf, candidates[rows, best], nodes
        )
        priority[rows, best] = demoted[rows, best] = -np.inf
        priority = np.where(among[rows, best] > nearness, demoted, priority)
    return chosen
