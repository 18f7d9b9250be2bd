"""A k²-treap with k = 2 (Brisaboa, de Bernardo, Konow and Navarro, 2014), with top-k search.

The treap is a quadtree over a sparse grid of values. Each node holds the maximum-valued point in
its cell, and the remaining points are split among its four quadrants. Nodes are numbered in level
order. A node is stored as a four-bit mask of non-empty quadrants, the delta from its parent's
maximum, and its point's offset in the cell. Positions are Morton codes, with the row in odd bits.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from tallyhouse.llm import arrays

# Number of highest-bound ranges expanded per query in each iteration.
RANGES_PER_ROUND = 64

_ROW_BITS = 0x2AAA_AAAA_AAAA_AAAA


def encode_levels(
    rows: np.ndarray, columns: np.ndarray, ranks: np.ndarray, height: int
) -> list[dict[str, bytes]]:
    """Encode the points of a grid of side ``2**height``, with values represented by ``ranks``.

    Each level uses the narrowest integer types that fit. Most cells are small and close to their
    parent in value, so a point takes about four bytes.
    """
    codes = _morton_spread(rows) << 1 | _morton_spread(columns)
    order = arrays.stable_argsort(codes)
    codes = codes[order]
    ranks = ranks[order].astype(np.int64)
    levels = []
    parent_maxima = ranks.max(keepdims=True)
    while len(codes):
        shift = 2 * (height - len(levels))
        starts = np.flatnonzero(arrays.is_run_start(codes >> shift))
        packed_maxima = np.maximum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
        max_idx = packed_maxima & 0xFFFF_FFFF
        maxima = packed_maxima >> 32
        quadrant_bits = np.uint8(1) << (codes >> max(shift - 2, 0)).astype(np.uint8) % 4
        quadrant_bits[max_idx] = 0
        child_masks = np.bitwise_or.reduceat(quadrant_bits, starts)
        padded_masks = np.pad(child_masks, (0, len(child_masks) % 2))
        levels.append(
            {
                "cells": len(starts),
                "quarters": (padded_masks[::2] | padded_masks[1::2] << 4).tobytes(),
                "drops": _pack_min_width(parent_maxima - maxima),
                "offsets": _pack_min_width(codes[max_idx] & (1 << shift) - 1),
            }
        )
        parent_maxima = np.repeat(maxima, np.bitwise_count(child_masks))
        remaining = np.flatnonzero(quadrant_bits)
        codes, ranks = codes[remaining], ranks[remaining]
    return levels


class K2Treap:
    """An encoded grid, unpacked for traversal. ``values`` holds the value of each rank, ascending.

    A *path* tracks one row within a column range. It is stored as an array column of four integers:
    term index, node index, rank of the node's maximum, and whether only the node's point remains.
    """

    def __init__(
        self, levels: Sequence[Mapping], values: np.ndarray, height: int
    ) -> None:
        def unpack_ints(level: Mapping, name: str) -> np.ndarray:
            return np.frombuffer(level[name], f"<u{len(level[name]) // level['cells']}")

        def unpack_child_masks(level: Mapping) -> np.ndarray:
            packed = np.frombuffer(level["quarters"], np.uint8)
            return np.stack([packed & 15, packed >> 4], axis=1).ravel()[
                : level["cells"]
            ]

        self.values, self.height = values, height
        self._quarters = np.concatenate([unpack_child_masks(level) for level in levels])
        self._first_child = (
            arrays.counts_to_offsets(np.bitwise_count(self._quarters), np.int32) + 1
        )
        self._drops, self._offsets = (
            np.concatenate([unpack_ints(level, name).astype(dtype) for level in levels])
            for name, dtype in (("drops", np.int32), ("offsets", np.int64))
        )

    def roots(self, terms: int) -> np.ndarray:
        """Return one initial path per term, positioned at the root."""
        paths = np.zeros((4, terms), np.int32)
        paths[0], paths[2] = np.arange(terms), len(self.values) - 1
        return paths

    def halve(
        self, paths: np.ndarray, rows: np.ndarray, heights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance paths into both halves of their ranges. ``rows`` holds their rows' Morton codes.

        Returns each new path's half and source index, and the new paths, sorted by those two keys.
        """
        node, shift = paths[1], 2 * heights - 2
        offset = self._offsets.take(node)
        child_masks = self._quarters.take(node)
        row_half = (rows >> shift).astype(np.uint8) & 2
        row_children = (child_masks >> row_half) * (paths[3] == 0)
        in_row = _is_in_row(offset, rows, shift + 2)
        is_right = offset >> shift & 1 == 1
        branch_mask = np.empty((2, len(node), 2), bool)
        branch_mask[0, :, 0], branch_mask[1, :, 0] = row_children & 1, row_children & 2
        branch_mask[0, :, 1], branch_mask[1, :, 1] = (
            in_row & ~is_right,
            in_row & is_right,
        )

        branches = np.flatnonzero(branch_mask)
        half = (branches >= 2 * len(node)).view(np.uint8)
        source = (branches >> 1) - half * np.int64(len(node))
        is_point = (branches & 1).astype(bool)
        new_paths = paths.take(source, axis=1)
        prior_siblings = (
            child_masks.take(source) & (np.uint8(1) << row_half.take(source) + half) - 1
        )
        new_paths[1] = np.where(
            is_point,
            new_paths[1],
            self._first_child.take(new_paths[1]) + np.bitwise_count(prior_siblings),
        )
        new_paths[2] -= self._drops.take(new_paths[1]) * ~is_point
        new_paths[3] = is_point
        active = np.flatnonzero(
            self._meets_row(new_paths[1], rows.take(source), shift.take(source))
        )
        return half.take(active), source.take(active), new_paths.take(active, axis=1)

    def _meets_row(
        self, node: np.ndarray, rows: np.ndarray, shift: np.ndarray
    ) -> np.ndarray:
        """Return whether each node's point or any of its non-empty quadrants intersects the row."""
        row_half = (rows >> np.maximum(shift - 2, 0)).astype(np.uint8) & 2
        has_child_in_row = self._quarters.take(node) >> row_half & 3 > 0
        return has_child_in_row | _is_in_row(self._offsets.take(node), rows, shift)


class TopKResults:
    """The running top-k scores and labels for each query. Ties go to the smaller label."""

    def __init__(self, num_queries: int, places: int) -> None:
        self.places = places
        self.query = self.score = self.label = np.empty(0, np.int64)
        self._least_score = np.zeros(num_queries, np.int64)
        self._last_label = np.full(num_queries, np.iinfo(np.int64).min)

    def would_admit(
        self, query: np.ndarray, score: np.ndarray, label: np.ndarray
    ) -> np.ndarray:
        """Return a mask of entries that have a positive score and beat the k-th result, if any."""
        threshold = self._least_score[query]
        return (score > threshold) | (
            (score == threshold) & (label < self._last_label[query])
        )

    def offer(self, query: np.ndarray, score: np.ndarray, label: np.ndarray) -> None:
        """Merge entries into the results, keeping only the top k for each query."""
        entries = np.hstack(
            [[self.query, self.score, self.label], [query, score, label]]
        )
        entries = entries[:, np.lexsort((entries[2], -entries[1], entries[0]))]
        rank = _positions_in_runs(entries[0])
        self.query, self.score, self.label = entries[:, rank < self.places]
        full_queries, score, label = entries[:, rank == self.places - 1]
        self._least_score[full_queries], self._last_label[full_queries] = score, label


def descend_best_first(
    treap: K2Treap,
    labels: np.ndarray,
    queries: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    top_k: TopKResults,
) -> None:
    """Update ``top_k`` with every qualifying column. ``labels`` holds column labels, ascending.

    Each term has a query (sorted ascending), a row and a weight. A column's score is the weighted
    sum of its values in a query's rows. These rows are traversed together, and their maxima give an
    upper bound on the scores in a column range. Ranges with the highest bounds are split first, and
    those that cannot reach the top k are pruned. For a single column, the bound is the exact score.
    """
    row_codes = _morton_spread(rows) << 1
    paths = treap.roots(len(rows))
    num_paths = len(rows)
    starts, counts = arrays.run_starts_and_lengths(arrays.is_run_start(queries))
    bounds = np.add.reduceat(weights, starts) * treap.values[-1]
    ranges = np.stack(
        np.broadcast_arrays(queries[starts], bounds, 0, treap.height, starts, counts)
    )
    while ranges.shape[1]:
        order = np.lexsort((-ranges[1], ranges[0]))
        is_best = _positions_in_runs(ranges[0, order]) < RANGES_PER_ROUND
        query, _, first_column, height, starts, counts = ranges[:, order[is_best]]
        selected = paths.take(arrays.expand_ranges(starts, counts), axis=1)
        parent = arrays.counts_to_group_ids(counts)
        half, source, new_paths = treap.halve(
            selected, row_codes.take(selected[0]), height.take(parent)
        )
        if num_paths + new_paths.shape[1] > paths.shape[1]:
            paths = np.pad(paths, ((0, 0), (0, num_paths + new_paths.shape[1])))
        paths[:, num_paths : num_paths + new_paths.shape[1]] = new_paths

        starts, counts = arrays.run_starts_and_lengths(
            arrays.is_run_start(half, parent.take(source))
        )
        bounds = np.add.reduceat(
            weights.take(new_paths[0]) * treap.values.take(new_paths[2]), starts
        )
        parent = parent[source[starts]]
        height = height[parent] - 1
        first_column = first_column[parent] + (half[starts] << height)
        subranges = np.stack(
            [query[parent], bounds, first_column, height, starts + num_paths, counts]
        )
        num_paths += new_paths.shape[1]

        ranges = np.hstack([ranges[:, order[~is_best]], subranges])
        ranges = ranges[:, top_k.would_admit(ranges[0], ranges[1], labels[ranges[2]])]
        if (is_leaf := ranges[3] == 0).any():
            query, score, column = ranges[:3, is_leaf]
            top_k.offer(query, score, labels[column])
            is_active = (
                top_k.would_admit(ranges[0], ranges[1], labels[ranges[2]]) & ~is_leaf
            )
            ranges = ranges[:, is_active]


def _morton_spread(values: np.ndarray) -> np.ndarray:
    """Move bit ``i`` of each value to bit ``2 * i``."""
    lookup = np.zeros(1, np.int64)
    for bit in range(int(values.max(initial=0)).bit_length()):
        lookup = np.append(lookup, lookup | 1 << 2 * bit)
    return lookup.take(values)


def _pack_min_width(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max()).newbyteorder("<")).tobytes()


def _is_in_row(
    offsets: np.ndarray, rows: np.ndarray, num_bits: np.ndarray
) -> np.ndarray:
    return (offsets ^ rows) & _ROW_BITS & (1 << num_bits) - 1 == 0


def _positions_in_runs(keys: np.ndarray) -> np.ndarray:
    return arrays.expand_ranges(
        0, arrays.run_starts_and_lengths(arrays.is_run_start(keys))[1]
    )
