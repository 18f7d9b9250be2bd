"""Remove duplicate byte sequences from a corpus using suffix arrays."""

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import expand_ranges, is_duplicated
from tallyhouse.llm.repeats import Pieces, RepeatSearchConfig, remove_repeats
from tallyhouse.llm.suffix_sort import SuffixArray
from tallyhouse.llm.texts import CHUNK_BYTES, Bytes


def dedup_by_suffix_array(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a sequence of ``min_bytes`` bytes with an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller ``doc_id``, or at a lower
    offset in the same document. Texts are compared as UTF-8. Matches may overlap, but never cross
    document boundaries.

    Returns every row with these columns added, overwriting any with the same name:

    - ``kept``: the remaining bytes, as binary because a removal may split a multibyte character.
    - ``n_bytes``, ``n_removed``: the original byte count and the number of bytes removed.
    - ``removed_spans``: the merged removed spans, as byte offsets ``[start, stop)``.

    A null text is treated as empty, and a null ``doc_id`` sorts last. Rows with the same id and
    text count as one document and get the same result. Different texts with the same id are ordered
    by digest. Texts are searched in full regardless of length, and empty input returns no rows.
    """
    search = RepeatSearchConfig(Bytes, min_bytes, repeated_windows, CHUNK_BYTES)
    return remove_repeats(docs, search, "bytes", "binary")


def repeated_windows(text: Bytes, pieces: Pieces, width: int) -> np.ndarray:
    """Return a mask of windows whose suffix shares ``width`` bytes with the previous sorted suffix.

    A sparse suffix array over the first suffix of each piece is built first. If an entire piece
    matches an earlier one, all of its windows are repeats and do not need to be sorted.
    """
    is_duplicate_piece = SuffixArray(
        text.data, pieces.first, pieces.windows + width - 1
    ).is_repeat()
    is_candidate = ~is_duplicate_piece
    is_candidate[is_candidate] = is_duplicated(pieces.core[is_candidate])
    starts = expand_ranges(pieces.first[is_candidate], pieces.windows[is_candidate])
    is_repeat = np.repeat(is_duplicate_piece, pieces.windows)
    suffixes = SuffixArray(text.data, starts, np.full(len(starts), width))
    is_repeat[np.repeat(is_candidate, pieces.windows)] = suffixes.is_repeat()
    return is_repeat
