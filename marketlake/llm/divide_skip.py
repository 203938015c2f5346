"""T-occurrence search: find the sets in a block that contain at least T of a query's elements.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). After excluding the query's L longest inverted lists, a match
must appear in at least T - L of the short lists. The short lists are merged with a heap, and only
the resulting candidates are looked up in the long lists, using binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from marketlake.llm.tokens import lengths_to_offsets, search_sorted

# Cost of a binary search probe relative to merging, used to choose L.
_PROBE_COST = 0.0085


class InvertedLists:
    """An inverted index from each element to the sorted ids of the sets that contain it.

    All lists are stored in one sorted array, with postings encoded as ``list_id * stride + set_id``.
    Each list ends with a sentinel, one past the last set id, so that cursors cannot overrun it.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets])
        self._stride = len(sets) + 1
        self._elements, list_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        postings = list_ids * self._stride + np.repeat(np.arange(len(sets)), self.sizes)
        sentinels = np.arange(len(lengths)) * self._stride + len(sets)
        self._postings = np.sort(np.concatenate([postings, sentinels]))
        self._sets = (self._postings % self._stride).tolist()
        self._starts = lengths_to_offsets(lengths + 1)

    def search(
        self, query: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlaps of the sets below ``id_limit`` with at least ``min_overlap`` query elements."""
        list_ids, is_indexed = search_sorted(self._elements, query)
        list_ids = list_ids[is_indexed]
        ends = np.searchsorted(self._postings, list_ids * self._stride + id_limit)
        lengths = ends - self._starts[list_ids]
        list_ids = list_ids[np.argsort(-lengths)[: np.count_nonzero(lengths)]]
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        merged = self._merge(
            self._starts[list_ids[n_long:]].tolist(), min_overlap - n_long, id_limit
        )
        candidates = np.array(list(merged), np.int64).reshape(-1, 2)
        set_ids, overlaps = candidates[self.sizes[candidates[:, 0]] >= min_overlap].T
        probes = list_ids[:n_long, None] * self._stride + set_ids
        overlaps = overlaps + search_sorted(self._postings, probes)[1].sum(axis=0)
        return set_ids[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _merge(
        self, cursors: list[int], min_count: int, id_limit: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for each set that appears in at least ``min_count`` of the cursors' lists."""
        set_ids = self._sets
        postings = memoryview(self._postings)
        cursors_by_set = _CursorHeap()
        heap = cursors_by_set.heap
        for pos in cursors:
            cursors_by_set[set_ids[pos]].append(pos)
        while True:
            lagging = []
            while len(lagging) + len(cursors_by_set[heap[0]]) < min_count:
                lagging += cursors_by_set.pop(heappop(heap))
            target = heap[0]
            if target >= id_limit:
                return
            # No set before the target appears in enough lists, so skip the lagging cursors ahead to it.
            for pos in lagging:
                pos = bisect_left(postings, postings[pos] + target - set_ids[pos], pos)
                cursors_by_set[set_ids[pos]].append(pos)
            if not lagging:
                matched = cursors_by_set.pop(heappop(heap))
                yield target, len(matched)
                for pos in matched:
                    cursors_by_set[set_ids[pos + 1]].append(pos + 1)


class _CursorHeap(dict):
    """Cursors grouped by their current set id, with a min-heap of those ids."""

    def __init__(self):
        self.heap = []

    def __missing__(self, set_id: int) -> list[int]:
        heappush(self.heap, set_id)
        return self.setdefault(set_id, [])
