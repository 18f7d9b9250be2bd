"""Deduplicate substrings across a corpus, using one text index per shard.

A *window* is a fixed number of consecutive units (bytes or words) in one document. It is a repeat
if the same units also start earlier: in a document with a smaller id, or in the same document.

Sharding is content-based, so no document has to be sent to every shard. The *core* of a window is
its minimizer: the substring of a fixed shorter length with the smallest hash. Consecutive windows
with the same core form a *piece*. Equal windows have equal cores, so pieces are partitioned by
core, and a piece whose core occurs only once does not need to be shuffled. Hashes are only used
for partitioning; the index compares the actual text.

Skew from frequent cores is handled in three ways:

- Each input chunk is deduplicated locally first, so only one copy of each piece is shuffled.
- A core that occurs in many different contexts is extended until those contexts get distinct keys.
- A core that occurs in very many chunks is salted. Each salt bucket keeps at most one copy of a
  window. The remaining windows are searched again: first as runs, partitioned by their full text,
  and then as pieces, whose cores are extended until no salt bucket has multiple pieces per core.

These hot cores are detected by sampling, which affects load balancing but never the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import broadcast, with_document_keys, settled, unpack_rows
from tallyhouse.llm.texts import (
    Bytes,
    to_binary_array,
    text_chunks,
    text_slices,
    chunk_by_key,
)
from tallyhouse.operators.shaping import union_all
from tallyhouse.sources.scratch import materialize

SAMPLED_SHARE = 0.02
# Minimum sample count for a core to be hot. The most frequent cores are broadcast (at most 8 MB).
HOT_SIGHTINGS = 16
MAX_HOT_CORES = 2**18

_EXTEND_CORE = 0
_LOCATION_SCHEMA = "id long, tag long, start int, windows int"
_PASSAGE_SCHEMA = f"{_LOCATION_SCHEMA}, core long, text binary"
_CORE_COUNTS_SCHEMA = "core long, variants long"
_SORT_KEYS = [(name, "ascending") for name in ("id", "tag", "start")]
_REMOVAL_SCHEMA = "kept binary, n_units long, n_removed long, spans array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class Pieces:
    """Runs of consecutive windows, each with a start offset in units, window count and core hash."""

    first: np.ndarray
    windows: np.ndarray
    core: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> "Pieces":
        return Pieces(self.first[chosen], self.windows[chosen], self.core[chosen])


@dataclass(frozen=True)
class RepeatSearchConfig:
    """The window definition and the index function that finds repeated windows in a shard.

    ``repeated_windows(units, pieces, width)`` takes pieces in ascending order and returns a mask
    of the windows that equal an earlier window in those pieces.
    """

    units: type[Bytes]
    width: int
    repeated_windows: Callable[[Bytes, Pieces, int], np.ndarray]
    chunk_bytes: int


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig, unit: str, kept_type: str
) -> DataFrame:
    """Add ``kept``, ``n_<unit>``, ``n_removed`` and ``removed_spans``, all measured in units."""
    if search.width < 1:
        raise ValueError("a window needs at least one unit")
    keyed_df = with_document_keys(docs)
    repeats_df = _find_repeats(keyed_df.select("id", "tag", "row.text"), search)
    keyed_df = keyed_df.join(repeats_df.hint("shuffle_hash"), ["id", "tag"], "left")

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _remove_spans(search.units(texts[chunk]), spans[chunk])
            for chunk in text_slices(texts)
        ]
        return pa.concat_arrays(results)

    return unpack_rows(
        keyed_df.withColumn("cut", remove_spans_udf("row.text", "spans")),
        kept=F.col("cut.kept").cast(kept_type),
        **{f"n_{unit}": "cut.n_units"},
        n_removed="cut.n_removed",
        removed_spans="cut.spans",
    )


@settled
def _find_repeats(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the ``spans`` of units covered by repeated windows, for each document that has any."""
    core_lookup, salt_counts = _hot_cores(texts, search)
    hot_cores_bc = broadcast(texts.sparkSession, (core_lookup, salt_counts))
    routed_df = texts.mapInArrow(
        partial(_route_pieces, search, hot_cores_bc),
        f"{_LOCATION_SCHEMA}, core long, salt int, repeated boolean",
    )
    is_shared = (F.count("*").over(Window.partitionBy("core", "salt")) > 1) | (
        F.col("salt") > 0
    )
    routed_df = materialize(
        routed_df.withColumn("shared", is_shared).filter("shared OR repeated")
    )

    candidates = routed_df.filter("NOT repeated").groupBy("id", "tag")
    candidates = candidates.agg(
        F.collect_set(F.struct("start", "windows", "core", "salt")).alias("pieces")
    )
    passages_df = texts.join(candidates.hint("shuffle_hash"), ["id", "tag"]).mapInArrow(
        partial(_extract_passages, search),
        f"{_LOCATION_SCHEMA}, core long, salt int, text binary",
    )
    repeat_dfs = [routed_df.filter("repeated")]
    if salt_counts.max() > 1:
        by_salt_df = materialize(_search_shards(passages_df, search))
        unmatched_df = by_salt_df.filter("text IS NOT NULL")
        by_text_df = materialize(
            _search_shards(unmatched_df.withColumn("salt", F.lit(1)), search)
        )
        repeat_dfs += [df.filter("text IS NULL") for df in (by_salt_df, by_text_df)]
        multi_variant_bc = broadcast(
            texts.sparkSession, _find_multi_variant_cores(unmatched_df, search)
        )
        pieces_df = by_text_df.filter("text IS NOT NULL").mapInArrow(
            partial(_split_runs, search, hot_cores_bc, multi_variant_bc),
            _PASSAGE_SCHEMA,
        )
        passages_df = pieces_df.withColumn("salt", F.lit(0))
    repeat_dfs.append(_search_shards(passages_df, search))

    span = F.struct(
        "start", (F.col("start") + F.col("windows") + (search.width - 1)).alias("stop")
    )
    runs_df = union_all(df.select("id", "tag", "start", "windows") for df in repeat_dfs)
    return runs_df.groupBy("id", "tag").agg(F.collect_set(span).alias("spans"))


def _hot_cores(
    texts: DataFrame, search: RepeatSearchConfig
) -> tuple[arrays.HashLookup, np.ndarray]:
    """Return a lookup of hot cores and, for each, its salt bucket count or ``_EXTEND_CORE``.

    The last array element is the default for all other cores.
    """
    variants_df = texts.sample(SAMPLED_SHARE, seed=0).mapInArrow(
        partial(_count_core_variants, search), _CORE_COUNTS_SCHEMA
    )
    counts_df = variants_df.groupBy("core").agg(
        F.sum("variants").alias("seen"), F.sum(F.col("variants") - 1).alias("varied")
    )
    salt_count = F.when(F.col("varied") >= HOT_SIGHTINGS, _EXTEND_CORE).otherwise(
        F.ceil(F.sqrt(F.col("seen") / SAMPLED_SHARE))
    )
    hot_cores_df = (
        counts_df.filter(F.col("seen") >= HOT_SIGHTINGS)
        .orderBy(F.desc("seen"))
        .limit(MAX_HOT_CORES)
    )
    table = hot_cores_df.select("core", salt_count.alias("salts")).toArrow()
    return arrays.HashLookup(table["core"].to_numpy()), np.append(
        table["salts"].to_numpy(), 1
    )


def _find_multi_variant_cores(
    kept: DataFrame, search: RepeatSearchConfig
) -> arrays.HashLookup:
    """Return the cores that still have multiple distinct pieces within a salt bucket.

    Each bucket's runs must be contiguous in ``kept``. Only the ``MAX_HOT_CORES`` cores with the
    most variants are returned; the rest are searched without being extended.
    """
    variants_df = kept.select("text").mapInArrow(
        partial(_count_multi_variant_cores, search), _CORE_COUNTS_SCHEMA
    )
    counts_df = variants_df.groupBy("core").agg(F.sum("variants").alias("seen"))
    table = (
        counts_df.orderBy(F.desc("seen")).limit(MAX_HOT_CORES).select("core").toArrow()
    )
    return arrays.HashLookup(table["core"].to_numpy())


def _search_shards(passages: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return runs of repeated windows (null text) and unmatched salted runs (with their text)."""
    partitioned_df = passages.withColumn(
        "route", F.xxhash64("core", "salt")
    ).repartition("route")
    return partitioned_df.sortWithinPartitions("route").mapInArrow(
        partial(_search_passages, search), _PASSAGE_SCHEMA
    )


class _Windows:
    """Sliding windows over a batch of texts, with a rolling hash for any range of units."""

    def __init__(self, units: Bytes, width: int) -> None:
        self.units, self.width = units, width
        # Number of possible core offsets within a window.
        self.reach = max(1, 2 * width // 3)
        hashes, base = units.hashes(), arrays.GOLDEN_RATIO
        self._sums = arrays.counts_to_offsets(
            np.cumprod(np.full(len(hashes), base)) * hashes, np.uint64
        )
        self._unshift = np.full(len(hashes) + 1, pow(int(base), -1, 2**64), np.uint64)
        self._unshift[0] = 1
        np.cumprod(self._unshift, out=self._unshift)

    def fingerprint(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Return the polynomial hash of each range of units."""
        return (self._sums[stops] - self._sums[starts]) * self._unshift[starts]

    def pieces(self, should_extend: Callable[[Pieces], np.ndarray]) -> Pieces:
        """Return pieces sorted by offset, bisecting them while ``should_extend`` flags their core.

        Windows whose minimizer is ``min_offset`` to ``max_offset`` units from their start share
        more than just the minimizer. Narrowing that range extends their core.
        """
        start, stop, minimizer_pos = self._by_minimizer()
        min_offset = np.zeros_like(start)
        max_offset = np.full_like(start, self.reach - 1)
        results = [np.empty((3, 0), np.int64)]
        while len(start):
            overlap_hash = self.fingerprint(
                minimizer_pos - min_offset, minimizer_pos - max_offset + self.width
            )
            core = arrays.splitmix64(
                overlap_hash + arrays.splitmix64(min_offset << 32 | max_offset)
            ).view(np.int64)
            needs_split = should_extend(Pieces(start, stop - start, core)) & (
                min_offset < max_offset
            )
            results.append(np.stack([start, stop - start, core])[:, ~needs_split])
            mid = (min_offset[needs_split] + max_offset[needs_split]) // 2
            min_offset = np.append(min_offset[needs_split], mid + 1)
            max_offset = np.append(mid, max_offset[needs_split])
            start, stop, minimizer_pos = np.tile(
                np.stack([start, stop, minimizer_pos])[:, needs_split], 2
            )
            start = np.maximum(start, minimizer_pos - max_offset)
            stop = np.minimum(stop, minimizer_pos - min_offset + 1)
            start, stop, minimizer_pos, min_offset, max_offset = np.stack(
                [start, stop, minimizer_pos, min_offset, max_offset]
            )[:, start < stop]
        pieces = Pieces(*np.hstack(results))
        return pieces[arrays.stable_argsort(pieces.first)]

    def _by_minimizer(self) -> np.ndarray:
        """Group windows by minimizer and return each run's start, stop and minimizer position."""
        bounds = self.units.bounds
        minimizer_len = self.width - self.reach + 1
        n_windows = bounds[-1] - self.width + 1
        if n_windows <= 0:
            return np.empty((3, 0), np.int64)
        minimizers = self.fingerprint(
            slice(None, -minimizer_len), slice(minimizer_len, None)
        )
        minimizers &= 0xFFFFFFFF_00000000
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        covered = 1
        while step := min(covered, self.reach - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        is_start = arrays.is_run_start(minimizers)
        is_start[bounds[bounds < n_windows]] = True
        start, run_lengths = arrays.run_starts_and_lengths(is_start)
        stop = np.minimum(
            start + run_lengths, bounds[self.units.text_of(start) + 1] - self.width + 1
        )
        return np.stack([start, stop, minimizers[start].view(np.int64) & 0xFFFFFFFF])[
            :, start < stop
        ]


def _count_core_variants(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count distinct pieces per core in each chunk, extending cores that have more than one."""
    for chunk in text_chunks(batches, search.chunk_bytes):
        windows = _Windows(search.units(chunk["text"]), search.width)
        count_batches = []
        windows.pieces(partial(_has_variants, windows, count_batches))
        yield from count_batches


def _count_multi_variant_cores(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for counts in _count_core_variants(search, batches):
        yield counts.filter(pc.greater(counts["variants"], 1))


def _has_variants(windows: _Windows, sightings: list, pieces: Pieces) -> np.ndarray:
    piece_hashes = windows.fingerprint(
        pieces.first, pieces.first + pieces.windows + windows.width - 1
    )
    _, distinct_idx = np.unique(
        piece_hashes.view(np.int64) ^ pieces.core, return_index=True
    )
    cores, variant_counts = np.unique(pieces.core[distinct_idx], return_counts=True)
    sightings.append(pa.record_batch({"core": cores, "variants": variant_counts}))
    return arrays.HashLookup(cores[variant_counts > 1]).find(pieces.core) >= 0


def _route_pieces(
    search: RepeatSearchConfig, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each chunk's local repeats, and assign a shard key to its remaining pieces.

    Known repeats need no further comparison, so they are partitioned by document instead.
    """
    core_lookup, salt_counts = hot.value
    for chunk in text_chunks(batches, search.chunk_bytes):
        docs = _deduplicate_sorted(chunk, _SORT_KEYS[:2])
        units = search.units(docs["text"])
        windows = _Windows(units, search.width)
        pieces = windows.pieces(
            lambda candidates: salt_counts[core_lookup.find(candidates.core)]
            == _EXTEND_CORE
        )
        local_repeats, has_unmatched = _search_pieces(search, units, pieces)
        pieces = pieces[has_unmatched]
        n_salts = salt_counts[core_lookup.find(pieces.core)]
        salt = (n_salts > 1) * (
            1 + docs["tag"].to_numpy()[units.text_of(pieces.first)] % n_salts
        )
        for runs, is_repeat in ((pieces, False), (local_repeats, True)):
            locations = _places(docs, units, runs)
            yield pa.record_batch(
                {
                    **locations,
                    "core": (
                        locations["id"] ^ locations["tag"] if is_repeat else runs.core
                    ),
                    "salt": (np.zeros_like(runs.first) if is_repeat else salt).astype(
                        np.int32
                    ),
                    "repeated": np.full(len(runs.first), is_repeat),
                }
            )


def _extract_passages(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each document's candidate pieces into rows and attach their text."""
    for docs in text_chunks(batches):
        units = search.units(docs["text"])
        doc_idx = pc.list_parent_indices(docs["pieces"])
        start, windows, core, salt = docs["pieces"].flatten().flatten()
        unit_starts = units.bounds[doc_idx.to_numpy()] + start.to_numpy()
        unit_stops = unit_starts + windows.to_numpy() + search.width - 1
        columns = [
            docs["id"].take(doc_idx),
            docs["tag"].take(doc_idx),
            start,
            windows,
            core,
            salt,
        ]
        pieces = pa.record_batch(
            columns, ["id", "tag", "start", "windows", "core", "salt"]
        )
        byte_starts, byte_stops = units.byte_spans(unit_starts, unit_stops)
        for chunk in arrays.slices_by_weight(
            byte_stops - byte_starts, search.chunk_bytes
        ):
            yield pieces[chunk].append_column(
                "text", units.cut(unit_starts[chunk], unit_stops[chunk])
            )


def _split_runs(
    search: RepeatSearchConfig,
    hot: Broadcast,
    varied: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split unmatched runs into pieces, further extending cores that have multiple variants."""
    core_lookup, salt_counts = hot.value

    def should_extend(candidates: Pieces) -> np.ndarray:
        return (salt_counts[core_lookup.find(candidates.core)] == _EXTEND_CORE) | (
            varied.value.find(candidates.core) >= 0
        )

    for runs in text_chunks(batches):
        units = search.units(runs["text"])
        pieces = _Windows(units, search.width).pieces(should_extend)
        for chunk, text in _with_text(search, units, pieces):
            yield _to_passage_batch(runs, units, chunk, text)


def _search_passages(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index and search one shard at a time, never splitting a ``route`` key across shards."""
    for shard in chunk_by_key(batches, "route", "text"):
        shard = _deduplicate_sorted(shard, _SORT_KEYS)
        units = search.units(shard["text"])
        pieces = Pieces(
            units.bounds[:-1], shard["windows"].to_numpy(), shard["core"].to_numpy()
        )
        repeats, has_unmatched = _search_pieces(search, units, pieces)
        salted = pieces[has_unmatched & (shard["salt"].to_numpy() > 0)]
        unmatched = (
            _extract_unmatched_runs(search, units, salted, repeats)
            if len(salted.first)
            else ()
        )
        for runs, text in chain([(repeats, pa.nulls(len(repeats.first)))], unmatched):
            yield _to_passage_batch(shard, units, runs, text)


def _to_passage_batch(
    rows: pa.RecordBatch, units: Bytes, runs: Pieces, text: pa.Array
) -> pa.RecordBatch:
    """Convert runs within passages to a record batch with document-relative start offsets."""
    locations = _places(rows, units, runs)
    locations["start"] += rows["start"].to_numpy()[units.text_of(runs.first)]
    return pa.record_batch(
        {**locations, "core": runs.core, "text": text.cast(pa.binary())}
    )


def _extract_unmatched_runs(
    search: RepeatSearchConfig, units: Bytes, pieces: Pieces, repeated: Pieces
) -> Iterator[tuple[Pieces, pa.Array]]:
    """Yield the runs of non-repeated windows in ``pieces``, using each run's full hash as its core."""
    is_unmatched = np.zeros(units.bounds[-1], bool)
    is_unmatched[arrays.expand_ranges(pieces.first, pieces.windows)] = True
    is_unmatched[arrays.expand_ranges(repeated.first, repeated.windows)] = False
    positions = np.flatnonzero(is_unmatched)
    is_start = arrays.is_run_start(
        positions - np.arange(len(positions)), units.text_of(positions)
    )
    run_starts, run_lengths = arrays.run_starts_and_lengths(is_start)
    unhashed_runs = Pieces(
        positions[run_starts], run_lengths, np.zeros_like(run_starts)
    )
    for runs, text in _with_text(search, units, unhashed_runs):
        run_units = search.units(text)
        run_hashes = _Windows(run_units, search.width).fingerprint(
            run_units.bounds[:-1], run_units.bounds[1:]
        )
        yield Pieces(runs.first, runs.windows, run_hashes.view(np.int64)), text


def _with_text(
    search: RepeatSearchConfig, units: Bytes, pieces: Pieces
) -> Iterator[tuple[Pieces, pa.Array]]:
    """Yield the pieces with their text, in chunks of about ``search.chunk_bytes``."""
    unit_stops = pieces.first + pieces.windows + search.width - 1
    byte_starts, byte_stops = units.byte_spans(pieces.first, unit_stops)
    for chunk in arrays.slices_by_weight(byte_stops - byte_starts, search.chunk_bytes):
        yield pieces[chunk], units.cut(pieces.first[chunk], unit_stops[chunk])


def _search_pieces(
    search: RepeatSearchConfig, units: Bytes, pieces: Pieces
) -> tuple[Pieces, np.ndarray]:
    """Return the runs of repeated windows and a mask of the pieces that have unmatched windows."""
    candidate_idx = np.flatnonzero(arrays.is_duplicated(pieces.core))
    if not len(candidate_idx):
        return pieces[candidate_idx], np.ones(len(pieces.first), bool)
    candidates = pieces[candidate_idx]
    is_repeat = search.repeated_windows(units, candidates, search.width)
    starts = arrays.expand_ranges(candidates.first, candidates.windows)[is_repeat]
    piece_idx = np.repeat(candidate_idx, candidates.windows)[is_repeat]
    text_idx = units.text_of(pieces.first)[piece_idx]
    run_starts, run_lengths = arrays.run_starts_and_lengths(
        arrays.is_run_start(starts - np.arange(len(starts)), text_idx)
    )
    repeats = Pieces(
        starts[run_starts], run_lengths, pieces.core[piece_idx[run_starts]]
    )
    return repeats, np.bincount(piece_idx, minlength=len(pieces.first)) < pieces.windows


def _deduplicate_sorted(
    rows: pa.RecordBatch, order: list[tuple[str, str]]
) -> pa.RecordBatch:
    rows = rows.sort_by(order)
    return rows.filter(
        arrays.is_run_start(*(rows[name].to_numpy() for name, _ in order))
    )


def _places(
    rows: pa.RecordBatch, units: Bytes, pieces: Pieces
) -> dict[str, np.ndarray]:
    """Return each piece's document key, start offset within its text, and window count."""
    text_idx = units.text_of(pieces.first)
    return {
        "id": rows["id"].to_numpy()[text_idx],
        "tag": rows["tag"].to_numpy()[text_idx],
        "start": (pieces.first - units.bounds[text_idx]).astype(np.int32),
        "windows": pieces.windows.astype(np.int32),
    }


def _remove_spans(units: Bytes, spans: pa.Array) -> pa.Array:
    """Merge each text's spans of units and remove them from the text."""
    text_idx = pc.list_parent_indices(spans).to_numpy()
    # Pad each text by one unit so that spans in adjacent texts are not merged.
    padded_offsets = units.bounds + np.arange(len(units.bounds))
    merged_bounds = arrays.merge_spans(
        *(
            padded_offsets[text_idx] + bound.to_numpy()
            for bound in spans.flatten().flatten()
        )
    )
    span_offsets = np.searchsorted(merged_bounds[0], padded_offsets)
    text_idx = arrays.counts_to_group_ids(np.diff(span_offsets))
    unit_starts, unit_stops = (bound - text_idx for bound in merged_bounds)

    byte_starts, byte_stops = units.byte_spans(unit_starts, unit_stops)
    remaining_bytes = np.delete(
        units.data, arrays.expand_ranges(byte_starts, byte_stops - byte_starts)
    )
    relative_bounds = [
        unit_starts - units.bounds[text_idx],
        unit_stops - units.bounds[text_idx],
    ]
    columns = {
        "kept": to_binary_array(
            remaining_bytes,
            units.byte_bounds
            - arrays.counts_to_offsets(byte_stops - byte_starts)[span_offsets],
        ),
        "n_units": units.counts,
        "n_removed": np.diff(
            arrays.counts_to_offsets(unit_stops - unit_starts)[span_offsets]
        ),
        "spans": pa.ListArray.from_arrays(
            span_offsets.astype(np.int32),
            pa.StructArray.from_arrays(relative_bounds, ["start", "stop"]),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
