"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of one shard.

Suffixes are bucketed by their first two bytes, and multikey quicksort sorts each bucket to a shallow
depth. Groups still tied at that depth have long common prefixes. Each is sorted with a blind trie,
which skips from one branching byte to the next. Every step is vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import (
    is_run_start,
    counts_to_group_ids,
    run_starts_and_lengths,
    stable_argsort,
)
from tallyhouse.llm.texts import sliding_uint64_view

BUCKET_DEPTH = 2
# Multikey quicksort compares eight bytes at a time, up to three keys deep.
SHALLOW_DEPTH = BUCKET_DEPTH + 3 * 8
_COMPARISON_BATCH_BYTES = 1 << 20


class SuffixArray:
    """Selected suffixes of a text, truncated to positive lengths and sorted by length, then bytes.

    ``order`` holds the suffix indices in sorted order, with ties kept in input order. ``opens`` is
    a mask of the rows that differ from the previous row.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._starts, self._lengths = starts, lengths
        self._longest = int(lengths.max(initial=0))
        self._text = np.append(text, np.zeros(self._longest + 1, np.uint8))
        shallow_depth = int(lengths.min(initial=SHALLOW_DEPTH))
        bucket_depth = min(shallow_depth, BUCKET_DEPTH)
        buckets = lengths.astype(np.int64)
        for offset in range(bucket_depth):
            buckets = buckets << 8 | self._text[starts + offset]
        self.order = stable_argsort(buckets)
        self.opens = is_run_start(buckets[self.order])
        shallow_depth -= (shallow_depth - bucket_depth) % 8
        self._multikey_quicksort(bucket_depth, shallow_depth)
        self._order_by_blind_tries(shallow_depth)

    def is_repeat(self) -> np.ndarray:
        """Return a mask of the suffixes that duplicate an earlier one in input order."""
        repeats = np.empty(len(self.order), bool)
        repeats[self.order] = ~self.opens
        return repeats

    def _multikey_quicksort(self, sorted_depth: int, shallow_depth: int) -> None:
        """Three-way partition each group around a pivot; only the equal partition advances in depth."""
        key_view = sliding_uint64_view(self._text, ">")
        rng = np.random.default_rng(0)
        rows = np.arange(len(self.order))
        depth = np.full(len(rows), sorted_depth)
        while (is_active := self._is_tied(rows) & (depth < shallow_depth)).any():
            rows = rows.compress(is_active)
            depth = depth.compress(is_active)
            group_starts, sizes = run_starts_and_lengths(self.opens[rows])
            keys = key_view[self._starts[self.order[rows]] + depth].astype(np.uint64)
            group_ids = counts_to_group_ids(sizes)
            pivots = keys[
                group_starts + (rng.random(len(sizes)) * sizes).astype(np.int64)
            ][group_ids]
            partitions = (keys >= pivots).view(np.int8) + (keys > pivots)
            depth = (depth + 8 * (partitions == 1))[
                self._split(rows, group_ids * 3 + partitions)
            ]

    def _order_by_blind_tries(self, shallow_depth: int) -> None:
        """Sort each tied group by building its blind trie one root-to-leaf path at a time.

        A node stores only a depth and branching bytes. One comparison with the path's leaf finds
        the node where a suffix diverges, and suffixes that take the same branch form a subtrie.
        """
        rows = np.arange(len(self.order))
        rows = rows[self._is_tied(rows)]
        while len(rows):
            group_starts, sizes = run_starts_and_lengths(self.opens[rows])
            group_ids = counts_to_group_ids(sizes)
            starts = self._starts[self.order[rows]]
            leaves = starts[group_starts][group_ids]
            depth = self._common_prefix(starts, leaves, shallow_depth)
            matches_leaf = depth >= self._lengths[self.order[rows]]
            branch_byte = self._text[starts + depth]
            # Branches left of the path sort first (top-down), then those to its right (bottom-up).
            node_rank = np.where(
                branch_byte < self._text[leaves + depth],
                depth,
                2 * self._longest - depth,
            )
            branch_key = np.where(
                matches_leaf, self._longest << 8, node_rank << 8 | branch_byte
            )
            permutation = self._split(
                rows, group_ids * (2 * self._longest + 1 << 8) + branch_key
            )
            rows = rows[self._is_tied(rows) & ~matches_leaf[permutation]]

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, known_lcp: int
    ) -> np.ndarray:
        """Return each pair's longest common prefix (LCP) length, capped at the max suffix length."""
        tails = sliding_window_view(
            self._text[known_lcp:], self._longest - known_lcp + 1
        )
        lcp = np.empty_like(left)
        batch_size = max(1, _COMPARISON_BATCH_BYTES // tails.shape[1])
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            mismatches = tails[left[batch]] != tails[right[batch]]
            mismatches[:, -1] = True
            lcp[batch] = mismatches.argmax(axis=1) + known_lcp
        return lcp

    def _split(self, rows: np.ndarray, group_keys: np.ndarray) -> np.ndarray:
        """Sort rows into new groups by ``group_keys`` and return the permutation applied."""
        permutation = stable_argsort(group_keys)
        self.order[rows], self.opens[rows] = self.order[
            rows[permutation]
        ], is_run_start(group_keys[permutation])
        return permutation

    def _is_tied(self, rows: np.ndarray) -> np.ndarray:
        """Return a mask of the rows in non-singleton groups. ``rows`` must contain whole groups."""
        is_group_start = self.opens[rows]
        return ~(is_group_start & np.roll(is_group_start, -1))
