"""A BM25 inverted index with block-max WAND retrieval (Ding and Suel, 2011).

Scores are normalized: an entry's BM25 score for a query is divided by its score against itself. A
single threshold therefore works for short and long entries, and a query containing an entry scores 1.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from marketlake.llm.tokens import Sequences, lengths_to_offsets, search_sorted

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 16

_FILTER_SHIFT = np.uint64(44)


class Bm25Index:
    """Posting lists sorted by entry, with the maximum weight per list and per block."""

    def __init__(self, entries: Sequences):
        n_entries = max(len(entries), 1)
        self.terms, term_ids = np.unique(entries.hashes, return_inverse=True)
        postings, term_freq = np.unique(
            term_ids * n_entries + entries.owners, return_counts=True
        )
        posting_terms, self._entries = np.divmod(postings, n_entries)
        doc_freq = np.bincount(posting_terms, minlength=len(self.terms))
        idf = np.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_ratio = (
            entries.lengths[self._entries] * n_entries / max(len(entries.hashes), 1)
        )
        weights = (
            idf[posting_terms]
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * length_ratio))
        )
        self._weights = weights / np.bincount(self._entries, weights)[self._entries]

        self._starts = lengths_to_offsets(doc_freq)
        is_block_start = (
            np.arange(len(postings)) - self._starts[posting_terms]
        ) % BLOCK_POSTINGS == 0
        block_starts = np.flatnonzero(is_block_start)
        self._blocks = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_last = np.maximum.reduceat(self._entries, block_starts)
        self.list_max = np.maximum.reduceat(self._weights, self._starts[:-1])

        self._may_be_term = np.zeros(1 << 64 - int(_FILTER_SHIFT), bool)
        self._may_be_term[self.terms >> _FILTER_SHIFT] = True

    def find_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes that are in the vocabulary, and their term ids."""
        positions = np.flatnonzero(
            self._may_be_term[(hashes >> _FILTER_SHIFT).view(np.int64)]
        )
        term_ids, is_term = search_sorted(self.terms, hashes[positions])
        return positions[is_term], term_ids[is_term]

    def search(
        self, term_ids: np.ndarray, min_score: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(entry, score)`` for entries scoring at least ``min_score``. Term ids must be distinct."""
        entries, weights, blocks, block_max, block_last = map(
            memoryview,
            (
                self._entries,
                self._weights,
                self._blocks,
                self._block_max,
                self._block_last,
            ),
        )
        starts = self._starts[term_ids].tolist()
        ends = self._starts[term_ids + 1].tolist()
        cursors = [
            (entries[pos], pos, end, max_weight)
            for pos, end, max_weight in zip(
                starts, ends, self.list_max[term_ids].tolist(), strict=True
            )
        ]
        while n_leading := _find_pivot(cursors, min_score):
            leading, cursors = cursors[:n_leading], cursors[n_leading:]
            pivot = leading[-1][0]
            advanced = [
                (bisect_left(entries, pivot, pos, end), end)
                for _, pos, end, _ in leading
            ]
            advanced = [pos for pos, end in advanced if pos < end]
            if sum(block_max[blocks[pos]] for pos in advanced) >= min_score:
                score = sum(weights[pos] for pos in advanced if entries[pos] == pivot)
                if score >= min_score:
                    yield pivot, score
                target = pivot + 1
            else:
                # No entry can reach min_score until one of these blocks ends or another list contributes.
                target = min(block_last[blocks[pos]] for pos in advanced) + 1
                target = min(target, cursors[0][0]) if cursors else target
            for _, pos, end, max_weight in leading:
                if (pos := bisect_left(entries, target, pos, end)) < end:
                    cursors.append((entries[pos], pos, end, max_weight))


def _find_pivot(cursors: list[tuple], min_score: float) -> int:
    """Sort the cursors in place and return how many are at or before the pivot, or 0 if there is none.

    The pivot is the first entry whose score upper bound reaches ``min_score``.
    """
    cursors.sort()
    upper_bound = 0.0
    for count, (entry, _, _, max_weight) in enumerate(cursors, 1):
        upper_bound += max_weight
        if upper_bound >= min_score and (
            count == len(cursors) or cursors[count][0] > entry
        ):
            return count
    return 0
