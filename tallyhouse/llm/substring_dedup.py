"""Remove duplicate word sequences from a corpus using an FM-index."""

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    expand_ranges,
    counts_to_offsets,
    is_run_start,
    run_starts_and_lengths,
)
from tallyhouse.llm.fm_index import SEPARATOR, FmIndex
from tallyhouse.llm.repeats import Pieces, RepeatSearchConfig, remove_repeats
from tallyhouse.llm.texts import CHUNK_BYTES, Words

# Long runs are split into passages of this many windows so they can be searched in parallel.
PASSAGE_WINDOWS = 32


def dedup_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words with an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller ``doc_id``, or at a lower
    offset in the same document. Words are split on ASCII whitespace and are not normalized.

    Returns every row with these columns added, overwriting any with the same name:

    - ``kept``: the deduplicated text; whitespace around a removed span is preserved.
    - ``n_words``, ``n_removed``: the original word count and the number of words removed.
    - ``removed_spans``: the merged removed spans, as word offsets ``[start, stop)``.

    A null text is treated as empty, and a null ``doc_id`` sorts last. Rows with the same id and
    text count as one document and get the same result. Different texts with the same id are ordered
    by digest. Texts are searched in full regardless of length, and empty input returns no rows.
    """
    search = RepeatSearchConfig(Words, min_words, repeated_windows, 4 * CHUNK_BYTES)
    return remove_repeats(docs, search, "words", "string")


def repeated_windows(words: Words, pieces: Pieces, width: int) -> np.ndarray:
    """Match a shard's passages against their own FM-index and return a mask of repeated windows.

    A window is a repeat if its matching statistic equals ``width`` and it is not the first
    occurrence in its suffix array interval.
    """
    starts = expand_ranges(pieces.first, pieces.windows)
    _, run_lengths = run_starts_and_lengths(
        is_run_start(starts - np.arange(len(starts)))
    )
    passage_starts, window_counts = run_starts_and_lengths(
        expand_ranges(0, run_lengths) % PASSAGE_WINDOWS == 0
    )
    lengths = window_counts + width - 1
    offsets = counts_to_offsets(lengths + 1)
    text = np.full(offsets[-1], SEPARATOR, np.int32)
    text[expand_ranges(offsets[:-1], lengths)] = (
        words.ids(expand_ranges(starts[passage_starts], lengths)) + 1
    )

    index = FmIndex(text, width)
    match_lengths, rows = index.matching_statistics(text, offsets[:-1], offsets[1:] - 1)
    positions = expand_ranges(offsets[:-1], window_counts)
    is_repeat = match_lengths[positions] == width
    is_repeat[is_repeat] = (
        index.first_occurrence(rows[positions[is_repeat]]) < positions[is_repeat]
    )
    return is_repeat
