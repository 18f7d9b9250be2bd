"""Flat byte and word array representations of a task's texts, processed in bounded chunks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO,
    expand_ranges,
    counts_to_offsets,
    is_run_start,
    run_starts_and_lengths,
    splitmix64,
    slices_by_weight,
)

# Intermediate arrays are tens of times the input size. A text over this limit gets its own chunk.
CHUNK_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes in their ``text`` column."""
    for batch in batches:
        for chunk in text_slices(batch["text"], chunk_bytes):
            yield batch[chunk]


def chunk_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    payload_col: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by ``key`` into chunks of about ``chunk_bytes``, only at key boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts, _ = run_starts_and_lengths(is_run_start(rows[key].to_numpy()))
        if not len(starts):
            continue
        bytes_per_key = np.add.reduceat(
            pc.binary_length(rows[payload_col]).to_numpy(), starts
        )
        for chunk in slices_by_weight(bytes_per_key[:-1], chunk_bytes):
            yield rows[starts[chunk.start] : starts[chunk.stop]]
        pending = [rows[starts[-1] :]]
    yield from pending


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes between consecutive offsets as a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """View the eight bytes starting at each offset as a uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


class Bytes:
    """Concatenated UTF-8 byte tokens. Text ``i`` starts at token ``bounds[i]``; nulls are empty."""

    def __init__(self, texts: pa.Array) -> None:
        values = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = self.byte_bounds = offsets - offsets[0]

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.bounds, token_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a position-independent hash of each token."""
        return self.data

    def byte_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty token spans to byte spans."""
        return starts, stops

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract the bytes of non-empty token spans."""
        byte_starts, byte_ends = self.byte_spans(starts, stops)
        return to_binary_array(
            self.data.take(expand_ranges(byte_starts, byte_ends - byte_starts)),
            counts_to_offsets(byte_ends - byte_starts),
        )


class Words(Bytes):
    """Concatenated texts tokenized into words on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        is_word_byte = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = splitmix64(self.beginnings(8)) + lengths.view(np.uint64) * GOLDEN_RATIO
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        offsets = expand_ranges(1, extra_blocks) * 8
        word_indices = np.repeat(long_words, extra_blocks)
        block = (
            blocks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        prefix_sums = counts_to_offsets(
            splitmix64(block + splitmix64(offsets)), np.uint64
        )
        hashes[long_words] += np.diff(prefix_sums[counts_to_offsets(extra_blocks)])
        return hashes

    def beginnings(self, size: int) -> np.ndarray:
        """Pack the first ``size`` bytes (at most eight) of each word into a uint64."""
        prefix_masks = _LOW_BYTE_MASKS.take(np.minimum(self.ends - self.starts, size))
        return sliding_uint64_view(self.data)[self.starts] & prefix_masks

    def ids(self, word_indices: np.ndarray) -> np.ndarray:
        """Return zero-based dictionary IDs for the selected words, one ID per distinct word."""
        return self.encoded(word_indices).indices.to_numpy()

    def encoded(self, word_indices: np.ndarray) -> pa.DictionaryArray:
        """Dictionary-encode the selected words, mapping their ``ids`` to their bytes."""
        return self.spelled(word_indices).dictionary_encode()

    def spelled(
        self, word_indices: np.ndarray, missing: np.ndarray | None = None
    ) -> pa.Array:
        """Return the bytes of the selected words, with nulls where the ``missing`` mask is set."""
        words_and_gaps = to_binary_array(
            self.data, np.stack([self.starts, self.ends], 1).ravel()
        )
        return words_and_gaps.take(pa.array(2 * word_indices, mask=missing))

    def byte_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word spans to byte spans."""
        return self.starts[starts], self.ends[stops - 1]
