"""Signature trees for finding candidate pairs of similar token sets using only their bitmaps.

A set's signature has one bit set per token. Each node stores the bitwise OR of the signatures in
its subtree, their range of set sizes, and their maximum collision count (``hidden``: tokens that
map to an already set bit). The overlap of any two sets under two nodes is at most the number of
bits the nodes share plus the collision count.
"""

from dataclasses import dataclass

import numpy as np

FAN_OUT = 4
_COMPARISON_BATCH_WORDS = 1 << 16


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree level. ``sizes`` and ``labels`` each have a min row and a max row."""

    bitmaps: np.ndarray
    hidden: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray

    def parents(self) -> "_Level":
        group_starts = np.arange(0, len(self.hidden), FAN_OUT)
        sizes, labels = (
            np.stack(
                [
                    np.minimum.reduceat(mins, group_starts),
                    np.maximum.reduceat(maxes, group_starts),
                ]
            )
            for mins, maxes in (self.sizes, self.labels)
        )
        bitmaps = np.bitwise_or.reduceat(self.bitmaps, group_starts)
        return _Level(
            bitmaps, np.maximum.reduceat(self.hidden, group_starts), sizes, labels
        )


class SignatureTree:
    """A tree of set bitmaps, given as rows of 64-bit words. Sets sharing a label are never paired."""

    def __init__(
        self, bitmaps: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> None:
        # Similar sets tend to share their leading bits, so sorting keeps the parent bitmaps sparse.
        self.members = np.lexsort((sizes, bitmaps[:, 0]))
        bitmaps, sizes, labels = (
            column[self.members] for column in (bitmaps, sizes, labels)
        )
        collisions = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [
            _Level(bitmaps, collisions, np.stack([sizes] * 2), np.stack([labels] * 2))
        ]
        while len(self.levels[-1].hidden) > 1:
            self.levels.append(self.levels[-1].parents())

    def level(self, height: int) -> _Level:
        """Return the nodes at the given height, clamped to the root level."""
        return self.levels[min(height, len(self.levels) - 1)]


def find_candidate_pairs(
    left_tree: SignatureTree, right_tree: SignatureTree, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse two trees together, pruning node pairs that cannot meet the similarity threshold.

    Returns the left and right set indices and an upper bound on each pair's similarity. A self-join
    returns each pair once.
    """
    left = right = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for height in reversed(range(max(len(left_tree.levels), len(right_tree.levels)))):
        left_level = left_tree.level(height)
        right_level = right_tree.level(height)
        left = (left[:, None] * FAN_OUT + left_child).ravel()
        right = (right[:, None] * FAN_OUT + right_child).ravel()
        is_valid = (left < len(left_level.hidden)) & (right < len(right_level.hidden))
        if left_tree is right_tree:
            is_valid &= left <= right
        left, right = left[is_valid], right[is_valid]
        labels_differ = (
            left_level.labels[:, left] != right_level.labels[::-1, right]
        ).any(axis=0)
        left = left[labels_differ]
        right = right[labels_differ]
        overlap, union = _overlap_union_bounds(left_level, right_level, left, right)
        is_candidate = 100 * overlap >= percent * union
        left = left[is_candidate]
        right = right[is_candidate]
    return (
        left_tree.members[left],
        right_tree.members[right],
        (overlap / union)[is_candidate],
    )


def _overlap_union_bounds(
    left_level: _Level, right_level: _Level, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum set overlap under each node pair, and the minimum union at that overlap."""
    overlap = np.minimum(left_level.hidden[left], right_level.hidden[right])
    batch_size = max(1, _COMPARISON_BATCH_WORDS // left_level.bitmaps.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        shared_bits = (
            left_level.bitmaps[left[batch]] & right_level.bitmaps[right[batch]]
        )
        overlap[batch] += np.bitwise_count(shared_bits).sum(axis=1, dtype=np.int64)
    (left_min, left_max), (right_min, right_max) = (
        left_level.sizes[:, left],
        right_level.sizes[:, right],
    )
    overlap = np.minimum(overlap, np.minimum(left_max, right_max))
    return (
        overlap,
        np.maximum(left_min, overlap) + np.maximum(right_min, overlap) - overlap,
    )
