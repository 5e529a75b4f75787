"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). The L longest lists are handled separately. A match must appear
in at least T - L of the short lists, which are merged with a heap; the long lists are only probed
by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from rental_lake.llm.batches import Ragged, find_run_boundaries

# The paper's coefficient for choosing L from T and the length of the longest list.
_MU = 0.0085


class InvertedIndex:
    """Maps each token to the ids of the sets containing it. At least one set must be non-empty."""

    def __init__(self, sets: Ragged):
        order = np.argsort(sets.values, kind="stable")
        tokens = sets.values[order]
        set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)[order]
        self._bounds = find_run_boundaries(tokens)
        self._tokens = tokens[self._bounds[:-1]]
        self._holders = set_ids.tolist()
        # Pack each (list id, set id) posting into one sorted key to probe many lists at once.
        list_ids = np.repeat(np.arange(len(self._tokens)), np.diff(self._bounds))
        self._postings = (list_ids << 32) | set_ids

    def search(self, query: np.ndarray, min_overlaps: np.ndarray) -> Iterator[int]:
        """Yield the id of each set sharing at least ``min_overlaps[set_id]`` tokens with ``query``.

        Sets whose entry is 0 are skipped. The caller may set entries to 0 between results.
        """
        list_ids = _find_sorted_positions(self._tokens, query)
        if not min_overlaps.any() or (
            threshold := int(min_overlaps[min_overlaps > 0].min())
        ) > len(list_ids):
            return
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        num_long = min(
            int(threshold / (_MU * math.log2(lengths.max()) + 1)), threshold - 1
        )
        longest_first = list_ids[np.argsort(-lengths)]
        long_prefixes = np.sort(longest_first[:num_long]) << 32
        short_ids = longest_first[num_long:]

        def find_next_candidate(set_id: int) -> int:
            offsets = np.flatnonzero(min_overlaps[set_id:])
            return set_id + int(offsets[0]) if len(offsets) else len(min_overlaps)

        for set_id, count in self._merge_skip(
            short_ids, threshold - num_long, find_next_candidate
        ):
            missing = min_overlaps[set_id] - count
            if missing <= num_long and missing <= len(
                _find_sorted_positions(self._postings, long_prefixes | set_id)
            ):
                yield set_id
                if not min_overlaps[set_id + 1 :].any():
                    return

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        threshold: int,
        find_next_candidate: Callable[[int], int],
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, occurrence count) for candidates in at least ``threshold`` lists."""
        set_ids = self._holders
        spans = zip(
            self._bounds[list_ids].tolist(), self._bounds[list_ids + 1].tolist()
        )
        heap = [(set_ids[pos], pos, end) for pos, end in spans]
        heapify(heap)
        while len(heap) >= threshold:
            min_id = heap[0][0]
            target_id, popped = find_next_candidate(min_id), []
            while heap and heap[0][0] < max(target_id, min_id + 1):
                popped.append(heappop(heap))
            if target_id == min_id and len(popped) >= threshold:
                yield min_id, len(popped)
                target_id = find_next_candidate(min_id + 1)
            elif target_id == min_id:
                # Skip to the head of the threshold-th list: no smaller id can be in enough lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target_id = heap[0][0]
            for _, pos, end in popped:
                if (pos := bisect_left(set_ids, target_id, pos, end)) < end:
                    heappush(heap, (set_ids[pos], pos, end))


def _find_sorted_positions(
    sorted_values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the positions of ``targets`` in ``sorted_values``, omitting any that are absent."""
    positions = np.searchsorted(sorted_values, targets)
    return positions[sorted_values.take(positions, mode="clip") == targets]
