"""NumPy array helpers shared by the executor-side code of several operators."""

from collections.abc import Iterator

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes (the SplitMix64 finalizer)."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the exclusive prefix sums of the counts, followed by their total."""
    offsets = np.zeros(len(counts) + 1, dtype)
    np.cumsum(counts, dtype=dtype, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's group id, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a new run of equal keys."""
    start_mask = np.zeros(len(keys[0]), bool)
    start_mask[:1] = True
    for key in keys:
        start_mask[1:] |= key[1:] != key[:-1]
    return start_mask


def run_starts_and_lengths(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort non-negative integer keys, preserving the order of ties."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of all elements whose key occurs more than once."""
    _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[group_ids] > 1


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    starts, sizes = run_starts_and_lengths(
        is_run_start(counts_to_offsets(weights)[:-1] // limit)
    )
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        yield slice(start, start + size)


class HashLookup:
    """A read-only map from uniformly distributed 64-bit hashes to their indices in the input."""

    def __init__(self, hashes: np.ndarray) -> None:
        hashes = hashes.view(np.uint64)
        self._places = np.append(np.argsort(hashes), -1).astype(np.int32)
        self._sorted = np.append(hashes[self._places[:-1]], ~np.uint64(0))
        bucket_bits = len(hashes).bit_length() + 1
        self._shift = 64 - bucket_bits
        buckets = (hashes >> self._shift).view(np.int64)
        self._directory = counts_to_offsets(
            np.bincount(buckets, minlength=1 << bucket_bits), np.int32
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash, or -1 if it is not found."""
        hashes = hashes.view(np.uint64)
        slots = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._sorted.take(slots) < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._sorted.take(slots[pending]) < hashes[pending]]
        return np.where(
            self._sorted.take(slots) == hashes, self._places.take(slots), -1
        )
