"""Word shingle sets for a batch of texts, with prefix filter sizes and bitmap signatures."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO,
    is_run_start,
    counts_to_group_ids,
    splitmix64,
)
from tallyhouse.llm.texts import Words


@dataclass(frozen=True)
class Similarity:
    """The shingle size (``words``) and minimum Jaccard similarity (``percent``) for a match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be from 1 to 100"
            )

    @property
    def spare_ratio(self) -> int:
        """The number of tokens a set needs for each prefix token it is allowed to skip."""
        return 220_000 // self.percent**2

    def largest_partner(self, size: int) -> int:
        """Return the size of the largest set that can match a set of this size."""
        return size * 100 // self.percent

    def prefix_size(self, size: int) -> int:
        """Return the prefix length guaranteed to find every match, under any fixed token order.

        Similar sets share a token within the standard prefix, plus one more for each token added
        to it. The prefix is extended by the total number of tokens the two sets may skip.
        """
        min_overlap = -(-size * self.percent // 100)
        max_skipped = (
            size // self.spare_ratio + self.largest_partner(size) // self.spare_ratio
        )
        return size - min_overlap + 1 + max_skipped

    def head_size(self, size: int) -> int:
        """Return the prefix length for matches of equal or larger size, which need more overlap.

        The prefix of such a match contains more than ``2 * (size // spare_ratio)`` of these tokens.
        """
        min_overlap = -(-size * 2 * self.percent // (100 + self.percent))
        return size - min_overlap + 1 + 2 * (size // self.spare_ratio)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    counts = words.counts
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.zeros(words.bounds[-1] + (len(counts) + 1) * width, np.uint64)
    padded[np.arange(words.bounds[-1]) + counts_to_group_ids(counts) * width] = (
        words.hashes()
    )
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ hashes >> 29) * GOLDEN_RATIO + padded[
            offset : offset - width
        ]
    hashes = splitmix64(hashes).view(np.int64)
    starts = words.bounds[:-1] + np.arange(len(counts)) * width
    stops = starts + np.maximum(counts - width + 1, counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:stop]) for start, stop in zip(starts, stops, strict=True)
    )
    return [tokens[is_run_start(tokens)] for tokens in sorted_hashes]


def signatures(tokens: np.ndarray, similarity: Similarity) -> list[bytes]:
    """Return a set's bitmap at its own width and at every width a larger matching set can have.

    Each width is a power of two with 8 to 16 bits per token, and at least 64 bits.
    """
    min_exponent, max_exponent = (
        max(6, (8 * size - 1).bit_length())
        for size in (len(tokens), similarity.largest_partner(len(tokens)))
    )
    bitmaps = []
    for exponent in range(min_exponent, max_exponent + 1):
        bits = np.zeros(1 << exponent, bool)
        bits[tokens & len(bits) - 1] = True
        bitmaps.append(np.packbits(bits).tobytes())
    return bitmaps
