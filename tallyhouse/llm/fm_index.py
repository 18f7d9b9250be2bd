"""An FM-index over one shard's words, with matching statistics computed by backward search.

The index stores the Burrows-Wheeler transform in a bit-packed wavelet tree and keeps neither the
text nor its suffix array. The search follows Ohlebusch, Gog and Kügel (2010): backward steps
extend a match to the left, falling back to the parent LCP interval when it cannot be extended.
"""

import numpy as np

from tallyhouse.llm.arrays import counts_to_offsets, is_run_start, stable_argsort

SEPARATOR = 0
_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words), np.int32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        masked_words = self._words.take(word_idx) & _LOW_BITS.take(positions & 63)
        return self._before.take(word_idx) + np.bitwise_count(masked_words)


class WaveletTree:
    """A symbol sequence stored as one bit vector per level (pointerless wavelet matrix layout)."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols & 1 << level) > 0
            zeros = symbols.compress(~bits)
            self._levels.append((BitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, symbols.compress(bits)])

    def last_to_first(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: count all smaller symbols, plus equal ones before each position."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            ones_before = bits.rank(positions)
            positions = positions - ones_before
            positions += (symbols >> level & 1) * (num_zeros + ones_before - positions)
        return positions


class FmIndex:
    """Finds patterns of up to ``depth`` symbols in a text that ends with ``SEPARATOR``."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.depth, self._size = depth, len(text)
        suffixes, self._common = _sort_suffixes(text, depth)
        self._transform = WaveletTree(text[suffixes - 1])
        self._previous_smaller, self._next_smaller = _nearest_smaller(
            self._common, depth
        )
        # Sample the suffix array only at the first row of each repeated, full-length pattern.
        is_sampled = (self._common[:-1] < depth) & (self._common[1:] == depth)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled].astype(np.int32)

    def matching_statistics(
        self, query: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized backward search over non-empty, disjoint spans of ``query``.

        For each position, finds the longest substring of its span that starts there and occurs at
        least twice in the index, up to ``depth``. Returns its length and its interval's first row.
        """
        lengths, rows = np.zeros((2, len(query)), np.int64)
        pos, length = stops - 1, np.zeros_like(stops)
        interval = np.stack([length, length + self._size])
        while len(pos):
            extended = self._transform.last_to_first(query[pos], interval)
            is_repeated = extended[1] - extended[0] > 1
            interval = np.where(is_repeated, extended, interval)
            length = length + is_repeated
            lengths[pos], rows[pos] = length, interval[0]
            can_advance = is_repeated | (length == 0)
            to_shorten = np.flatnonzero(~can_advance | (length == self.depth))
            length[to_shorten], interval[:, to_shorten] = self._shorten(
                length[to_shorten], *interval[:, to_shorten]
            )
            pos = pos - can_advance
            active = pos >= starts
            pos = pos[active]
            starts = starts[active]
            length = length[active]
            interval = interval[:, active]
        return lengths, rows

    def first_occurrence(self, rows: np.ndarray) -> np.ndarray:
        """Locate the earliest occurrence of full-length matches, given their first rows."""
        return self._samples[self._sampled.rank(rows)]

    def _shorten(self, length: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
        """Shorten full-length matches by one symbol, and others to their parent LCP interval."""
        lcp_low = self._common[low]
        lcp_high = self._common[high]
        length = np.where(
            length == self.depth, length - 1, np.maximum(lcp_low, lcp_high)
        )
        low = np.where(lcp_low >= length, self._previous_smaller[low], low)
        high = np.where(lcp_high >= length, self._next_smaller[high], high)
        return length, (low, high)


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` symbols, then by position, using prefix doubling.

    Also returns the longest common prefix (LCP) length of each row and the previous row, capped at
    ``depth``, with a trailing 0 sentinel.
    """
    size, prefix_len = len(text), 1
    rank = np.append(text + 1, np.zeros(2 * depth, text.dtype))
    ranks_by_length = {}
    while True:
        ranks_by_length[prefix_len], step = rank, min(prefix_len, depth - prefix_len)
        keys = (
            rank[:size].astype(np.int64) * (int(rank.max()) + 1)
            + rank[step : size + step]
        )
        suffixes = stable_argsort(keys)
        prefix_len = prefix_len + step
        is_group_start = is_run_start(keys[suffixes])
        if prefix_len == depth:
            break
        rank = np.zeros_like(rank)
        rank[suffixes] = np.cumsum(is_group_start, dtype=rank.dtype)

    boundaries = np.flatnonzero(is_group_start)[1:]
    prev = suffixes[boundaries - 1]
    curr = suffixes[boundaries]
    match_len = np.zeros_like(boundaries)
    for prefix_len, rank in reversed(ranks_by_length.items()):
        match_len += prefix_len * (rank[prev + match_len] == rank[curr + match_len])
    lcp = np.full(size + 1, depth, np.min_scalar_type(depth))
    lcp[boundaries], lcp[[0, size]] = match_len, 0
    return suffixes, lcp


def _nearest_smaller(lcp: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return previous and next smaller value (PSV/NSV) indices for LCP values below ``depth``."""
    psv = np.zeros(len(lcp), np.int32)
    nsv = np.full(len(lcp), len(lcp) - 1, np.int32)
    rows = np.flatnonzero(lcp < depth)
    values = lcp[rows]
    for value in range(depth - 1, 0, -1):
        is_smaller = values < value
        equal_idx = np.flatnonzero(~is_smaller)
        equal_rows = rows[equal_idx]
        next_idx = equal_idx - np.arange(len(equal_idx))
        rows = rows.compress(is_smaller)
        values = values.compress(is_smaller)
        psv[equal_rows], nsv[equal_rows] = rows[next_idx - 1], rows[next_idx]
    return psv, nsv
