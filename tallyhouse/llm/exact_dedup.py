"""Two-pass exact deduplication, using Bloom filters to avoid shuffling most rows.

The first pass builds two filters of the same shape: one for bits set at least once, and one for
bits set at least twice. Each task builds partial filters, which are merged by shard. A hash with
any bit unset in the second filter is unique, so its row skips the shuffle in the second pass. Only
the remaining candidates are grouped by their full SHA-256 digest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import WHITE_SPACE, pack_rows, unpack_rows
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize

# Each hash sets its bits within one 64-bit word. The false positive rate is under 1%.
BITS_PER_HASH = 4
ROWS_PER_WORD = 4
SHARDS = 64
# Size limit for the broadcast filter, reached at 134 million rows. Beyond that, false positives
# increase and more unique rows are shuffled, but the result is unchanged.
MAX_BLOOM_FILTER_BYTES = 1 << 28


def exact_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_BLOOM_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
    empty. Exactly one row per group is kept, even among identical rows: the one with the most
    characters in its original text, then the smallest id, nulls last. Other columns are ignored.
    Texts are compared in full regardless of length, and empty input returns no rows.
    """
    rows = docs.select(
        "doc_id", _text_digest().alias("digest"), _dedup_sort_key().alias("rank")
    )
    rows = materialize(rows.withColumn("serial", F.monotonically_increasing_id()))
    is_candidate = _build_duplicate_prefilter(rows, max_filter_bytes)
    candidates = materialize(rows.filter(is_candidate))
    groups = candidates.groupBy("digest").agg(
        F.min(F.struct("rank", "serial", "doc_id")).alias("best"),
        F.count("*").alias("size"),
    )
    # Materialize groups to allow a broadcast and decouple the join from the aggregate's partitions.
    grouped = join_many_to_one(candidates, materialize(groups), "digest").select(
        "doc_id",
        "best.doc_id",
        "size",
        F.col("serial") == F.col("best.serial"),
        "digest",
    )
    unique = rows.filter(~is_candidate).select(
        "doc_id", "doc_id", F.lit(1), F.lit(True), "digest"
    )
    output_cols = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    result = grouped.toDF(*output_cols).union(unique.toDF(*output_cols))
    return result.withColumn("text_sha256", F.lower(F.hex("text_sha256")))


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_BLOOM_FILTER_BYTES
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` marks as kept, with all their columns."""
    rows = pack_rows(
        docs, _text_digest().alias("digest"), _dedup_sort_key().alias("rank")
    )
    is_candidate = _build_duplicate_prefilter(
        materialize(rows.select("digest")), max_filter_bytes
    )
    deduped = (
        rows.filter(is_candidate)
        .groupBy("digest")
        .agg(F.min_by("row", "rank").alias("row"))
    )
    return unpack_rows(rows.filter(~is_candidate)).union(unpack_rows(deduped))


def _text_digest() -> Column:
    text = F.coalesce("text", F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return F.unhex(F.sha2(text, 256))


def _dedup_sort_key() -> Column:
    """Return a sort key that puts the row to keep first in its duplicate group."""
    return F.struct(
        (-F.coalesce(F.length("text"), F.lit(0))).alias("shortness"),
        F.col("doc_id").isNull().alias("is_anonymous"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("spacing"),
    )


def _build_duplicate_prefilter(df: DataFrame, max_filter_bytes: int) -> Column:
    """Build the Bloom filters and return a predicate that matches every duplicated ``digest``."""
    shard_words = max(
        1, min(df.count() // ROWS_PER_WORD, max_filter_bytes // 8) // SHARDS
    )
    digest_hash = F.xxhash64("digest")
    partial_filters = df.select(digest_hash.alias("hash")).mapInArrow(
        partial(_build_bloom_filters, shard_words), "shard long, words binary"
    )
    shards = partial_filters.repartition("shard").mapInArrow(
        partial(_merge_bloom_filters, shard_words), "shard long, twice binary"
    )
    seen_twice = np.zeros((SHARDS, shard_words), np.int64)
    for shard, words in shards.collect():
        seen_twice[shard] = np.frombuffer(words, np.int64)
    filter_bc = df.sparkSession.sparkContext.broadcast(seen_twice.ravel())

    @F.arrow_udf("boolean")
    def might_be_duplicate(hashes: pa.Array) -> pa.Array:
        word_idx, masks = _bloom_positions(hashes.to_numpy(), len(filter_bc.value))
        return pa.array(filter_bc.value[word_idx] & masks == masks)

    return might_be_duplicate(digest_hash)


def _bloom_positions(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and bitmask for each hash."""
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> 6 * n & 63) for n in range(BITS_PER_HASH)]
    )
    return (hashes >> 6 * BITS_PER_HASH) % num_words, masks


def _build_bloom_filters(
    shard_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a task's partial filters by shard, as non-zero word indices and both filters' bits."""
    hashes = [np.empty(0, np.int64), *(batch["hash"].to_numpy() for batch in batches)]
    word_idx, masks = _bloom_positions(np.concatenate(hashes), SHARDS * shard_words)
    entries = np.stack([word_idx, masks, np.zeros_like(masks)])[:, np.argsort(word_idx)]
    while True:
        _, run_lengths = arrays.run_starts_and_lengths(arrays.is_run_start(entries[0]))
        odd_idx = np.flatnonzero(arrays.expand_ranges(0, run_lengths) % 2)
        if not len(odd_idx):
            break
        _update_bloom_filters(
            entries[1],
            entries[2],
            odd_idx - 1,
            entries[1, odd_idx],
            entries[2, odd_idx],
        )
        entries = np.delete(entries, odd_idx, axis=1)
    shards = np.split(
        entries, np.searchsorted(entries[0], np.arange(1, SHARDS) * shard_words), axis=1
    )
    yield pa.record_batch(
        {"shard": range(SHARDS), "words": [shard.tobytes() for shard in shards]}
    )


def _merge_bloom_filters(
    shard_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the partial filters by shard and emit the bits that were set at least twice."""
    filters = {}
    for batch in batches:
        for shard, words in zip(*batch.to_pydict().values(), strict=True):
            if shard not in filters:
                filters[shard] = np.zeros((2, shard_words), np.int64)
            word_idx, seen_once, seen_twice = np.frombuffer(words, np.int64).reshape(
                3, -1
            )
            _update_bloom_filters(
                *filters[shard], word_idx % shard_words, seen_once, seen_twice
            )
    for shard, (_, seen_twice) in filters.items():
        yield pa.record_batch({"shard": [shard], "twice": [seen_twice.tobytes()]})


def _update_bloom_filters(
    seen_once: np.ndarray,
    seen_twice: np.ndarray,
    idx: np.ndarray,
    new_once: np.ndarray,
    new_twice: np.ndarray,
) -> None:
    seen_twice[idx] |= new_twice | seen_once[idx] & new_once
    seen_once[idx] |= new_once
