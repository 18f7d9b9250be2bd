"""Approximate string matching of item passages using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of n characters shares at least ``n + 1 - q * (k + 1)`` q-grams with
any text within edit distance k, and these lie on ``k + 1`` adjacent diagonals. Bands of diagonals
that overlap by k therefore produce no false negatives (Rasmussen, Stoye and Myers, 2006).
"""

import sys
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm import arrays
from tallyhouse.llm.texts import sliding_uint64_view

_SPACE_CODE_POINT = 32
# Scripts from the Thai Unicode block onwards often do not separate words with spaces.
_FIRST_UNSPACED_CODE_POINT = 0x0E00
_HITS_AT_ONCE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class MatchRule:
    """A text matches an item if it contains one of the item's passages within ``max_edits`` edits.

    Passages are sliding windows of ``passage_chars`` characters, regardless of word boundaries.
    A ``stride`` above 1 skips start positions, so it misses some excerpts near the edit limit.
    An item shorter than the window is a single passage with a proportionally smaller edit budget.
    An item shorter than ``min_chars`` must match exactly, on word boundaries.
    """

    passage_chars: int = 80
    max_edits: int = 7
    stride: int = 1
    min_chars: int = 24
    q: int = 8

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.q
            <= min(8, self.min_chars)
            <= self.min_chars
            <= self.passage_chars
        ):
            raise ValueError(
                "q must be from 1 to 8, within min_chars, and that within a passage"
            )
        if self.stride < 1 or not 0 <= self.max_edits < self.passage_chars // self.q:
            raise ValueError(
                "the stride must be positive, and the edits must leave a q-gram whole"
            )

    @property
    def band_step(self) -> int:
        """The distance between band starts. Adjacent bands overlap by ``max_edits`` diagonals."""
        return 4 * (self.max_edits + 1)

    @property
    def gap(self) -> int:
        """The padding between texts, wide enough that no alignment can span it."""
        return self.passage_chars + 2 * self.band_step

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            lengths * self.max_edits // self.passage_chars, lengths // self.q - 1
        )


class NormalizedTexts:
    """Texts as lowercase code points, with each non-alphanumeric run collapsed to one space.

    Texts are separated by zero padding, which matches nothing and is too wide for an alignment to
    span.
    """

    def __init__(self, texts: pa.Array, rule: MatchRule) -> None:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        strings = [text.decode(errors="replace") + " " for text in raw]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        lookup = np.zeros(sys.maxunicode + 1, np.uint32)
        for code in np.flatnonzero(np.bincount(code_points)).tolist():
            lookup[code] = (
                ord(chr(code).lower()[0]) if chr(code).isalnum() else _SPACE_CODE_POINT
            )
        code_points = lookup.take(code_points)
        is_alnum = np.append(False, code_points != _SPACE_CODE_POINT)
        extra_spaces = np.flatnonzero(~(is_alnum[1:] | is_alnum[:-1]))
        offsets = arrays.counts_to_offsets(
            np.array([len(text) for text in strings], np.int64)
        )
        code_points = np.delete(code_points, extra_spaces)
        offsets = offsets - np.searchsorted(extra_spaces, offsets)

        self.lengths = np.maximum(np.diff(offsets) - 1, 0)
        self.starts = arrays.counts_to_offsets(self.lengths + rule.gap) + rule.gap
        self.points = np.zeros(self.starts[-1], np.uint32)
        for start, offset, length in zip(
            self.starts, offsets, self.lengths, strict=False
        ):
            self.points[start : start + length] = code_points[offset : offset + length]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each position. Padding maps to the preceding text."""
        return np.searchsorted(self.starts[1:-1], positions, side="right")

    def spelled(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the substring of length ``size`` at each start position."""
        return sliding_window_view(self.points, size)[starts].view(f"U{size}").ravel()

    @cached_property
    def opens_word(self) -> np.ndarray:
        """Boolean mask of the characters that can start a word."""
        return self._edges(1)

    @cached_property
    def closes_word(self) -> np.ndarray:
        """Boolean mask of the characters that can end a word."""
        return self._edges(-1)

    def _edges(self, shift: int) -> np.ndarray:
        is_alnum = self.points > _SPACE_CODE_POINT
        is_spaced_script = is_alnum & (self.points < _FIRST_UNSPACED_CODE_POINT)
        return is_alnum & ~(is_spaced_script & np.roll(is_spaced_script, shift))

    def q_grams(self, q: int, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each q-gram's ``hash_bits``-bit hash and a mask of the q-grams within a text."""
        grams = sliding_uint64_view((self.points ^ self.points >> 8).astype(np.uint8))[
            : -q or None
        ]
        hashes = (grams << 64 - 8 * q) * arrays.GOLDEN_RATIO >> 64 - hash_bits
        is_text = self.points > 0
        return hashes.view(np.int64), is_text[: len(grams)] & is_text[q - 1 :]


class _ExactMatchIndex:
    """Exact-match index for items of a single length that are too short to allow edits."""

    def __init__(self, items: NormalizedTexts, size: int) -> None:
        item_idx = np.flatnonzero(items.lengths == size)
        strings = items.spelled(items.starts[item_idx], size)
        order = np.argsort(strings)
        self._size = size
        self._numbers = item_idx[order]
        self._spelled = strings[order]

    def search(self, texts: NormalizedTexts) -> np.ndarray:
        """Return whole-word matches in the same format as ``ItemIndex.search``."""
        starts = np.flatnonzero(texts.opens_word[: 1 - self._size or None])
        starts = starts[texts.closes_word[starts + self._size - 1]]
        substrings = texts.spelled(starts, self._size)
        lo, hi = (
            np.searchsorted(self._spelled, substrings, side)
            for side in ("left", "right")
        )
        item_idx = self._numbers[arrays.expand_ranges(lo, hi - lo)]
        return np.stack(
            [
                texts.text_of(np.repeat(starts, hi - lo)),
                item_idx,
                np.zeros_like(item_idx),
            ]
        )


class ItemIndex:
    """Inverted q-gram index for approximate matching of item passages."""

    def __init__(self, texts: pa.Array, rule: MatchRule) -> None:
        self.rule = rule
        self._items = NormalizedTexts(texts, rule)
        lengths = self._items.lengths
        self._passage = np.minimum(lengths, rule.passage_chars)
        self._budget = rule.edit_budget(self._passage)
        self._needed = self._passage + 1 - rule.q * (self._budget + 1)
        is_fuzzy = lengths >= rule.min_chars
        self._least_needed = int(self._needed[is_fuzzy].min(initial=rule.passage_chars))
        self._place_bits = len(self._items.points).bit_length()
        self._hash_bits = self._place_bits + 3
        hashes, is_valid = self._items.q_grams(rule.q, self._hash_bits)
        positions = np.flatnonzero(is_valid)
        positions = positions[is_fuzzy[self._items.text_of(positions)]]
        self._places = positions[arrays.stable_argsort(hashes[positions])].astype(
            np.int32
        )
        counts = np.bincount(hashes[positions], minlength=1 << self._hash_bits)
        self._directory = arrays.counts_to_offsets(counts, np.int32)
        short_lengths = np.unique(lengths[~is_fuzzy & (lengths > 0)]).tolist()
        self._short = [_ExactMatchIndex(self._items, size) for size in short_lengths]

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return matches as a (3, n) array of text index, item index and minimum edit distance.

        Once a (text, item) pair has an exact passage match, its remaining alignments are skipped.
        """
        rule = self.rule
        normalized = NormalizedTexts(texts, self.rule)
        hashes, is_valid = normalized.q_grams(rule.q, self._hash_bits)
        offsets = self._directory.take(hashes)
        counts = self._directory[1:].take(hashes) - offsets
        text_positions = np.flatnonzero(is_valid & (counts > 0))
        offsets = offsets[text_positions]
        counts = counts[text_positions]
        results = [
            np.empty((3, 0), np.int64),
            *(index.search(normalized) for index in self._short),
        ]
        exact_match_keys = np.empty(0, np.int64)
        n_items = len(self._passage)
        for chunk in arrays.slices_by_weight(counts, _HITS_AT_ONCE):
            chunk = slice(chunk.start, chunk.stop + rule.passage_chars + rule.max_edits)
            item_positions = self._places.take(
                arrays.expand_ranges(offsets[chunk], counts[chunk])
            )
            candidates = self._dense_regions(
                np.repeat(text_positions[chunk], counts[chunk]) - item_positions,
                item_positions,
            )
            for start in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                band, item_idx, passage_start = batch = candidates[
                    :, start : start + _ALIGNMENT_BATCH_SIZE
                ]
                pair_keys = (
                    self._holders(normalized, band, passage_start) * n_items + item_idx
                )
                if (needs_alignment := ~np.isin(pair_keys, exact_match_keys)).any():
                    text_idx, item_idx, edits = matches = self._verify(
                        normalized, *batch[:, needs_alignment]
                    )
                    exact_match_keys = np.union1d(
                        exact_match_keys, (text_idx * n_items + item_idx)[edits == 0]
                    )
                    results.append(matches)
        matches = np.unique(np.hstack(results), axis=1)
        return matches[:, arrays.is_run_start(matches[0], matches[1])]

    def _dense_regions(self, diagonals: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Find candidate passages that meet the q-gram hit threshold within a band.

        Returns a (3, n) array of band, item index and passage start.
        """
        rule, shift = self.rule, self._place_bits
        bands = diagonals // rule.band_step
        hits = bands << shift | places
        overlap_hits = hits.compress(
            diagonals - bands * rule.band_step < rule.max_edits
        )
        hits = np.sort(np.append(hits, overlap_hits - (1 << shift)))
        last_hits = hits[self._least_needed - 1 :]
        max_span = rule.passage_chars - rule.q
        first_hits = hits[: len(last_hits)]
        is_close = last_hits - first_hits <= max_span
        # A passage can only meet the threshold if it covers one of these runs of nearby hits.
        span_starts, span_stops = arrays.merge_spans(
            last_hits[is_close] - max_span, first_hits[is_close] + 1
        )
        candidate_keys = arrays.expand_ranges(span_starts, span_stops - span_starts)
        band = candidate_keys >> shift
        start = candidate_keys & (1 << shift) - 1
        item_idx = self._items.text_of(start)

        offset = start - self._items.starts[item_idx]
        max_offset = self._items.lengths[item_idx] - self._passage[item_idx]
        is_valid_start = (
            (offset >= 0) & (offset < max_offset) & (offset % rule.stride == 0)
        )
        is_valid_start |= offset == max_offset
        stop = np.searchsorted(
            hits, candidate_keys + self._passage[item_idx] - rule.q, side="right"
        )
        has_enough_hits = (
            stop - np.searchsorted(hits, candidate_keys) >= self._needed[item_idx]
        )
        return np.stack([band, item_idx, start])[:, is_valid_start & has_enough_hits]

    def _holders(
        self, texts: NormalizedTexts, band: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return the index of the only text each passage can align with in its band."""
        return texts.text_of(start + band * self.rule.band_step + self.rule.gap - 1)

    def _verify(
        self,
        texts: NormalizedTexts,
        band: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Compute each candidate's banded edit distance and keep those within the edit budget."""
        rule, length = self.rule, self._passage[item_idx]
        width = rule.band_step + rule.max_edits
        text_start = start + band * rule.band_step
        passage = self._items.points.take(
            start + np.arange(rule.passage_chars)[:, None]
        )
        text = texts.points.take(
            text_start + np.arange(rule.passage_chars + width)[:, None], mode="clip"
        )
        cost_dtype = np.min_scalar_type(rule.passage_chars + rule.max_edits)
        costs = np.zeros((width, len(item_idx)), cost_dtype)
        edits = np.zeros(len(item_idx), np.int64)
        # Power-of-two steps combine to cover any run of insertions within the edit budget.
        steps = [1 << bit for bit in range(rule.max_edits.bit_length())]
        for row in range(length.max()):
            prev_costs = costs
            costs = costs + (passage[row] != text[row : row + width]).view(np.uint8)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for step in steps:
                np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
            is_last_row = length == row + 1
            edits[is_last_row] = costs[:, is_last_row].min(axis=0)
        text_idx = self._holders(texts, band, start)
        return np.stack([text_idx, item_idx, edits])[:, edits <= self._budget[item_idx]]
