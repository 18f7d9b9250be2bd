"""Join texts to the entries they need from lookup tables that are too large to broadcast.

Texts are hash-partitioned into groups and tables into shards, with counts based on data size.
Each group requests a key only once, so frequent keys do not cause skew. Keys and entries are
shuffled as packed binary, in one row per group and shard.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import settled
from tallyhouse.llm.texts import CHUNK_BYTES, Bytes, to_binary_array, text_slices
from tallyhouse.operators.shaping import union_all
from tallyhouse.sources.scratch import materialize

ENTRY_DTYPE = np.dtype([("key", "<i8"), ("ordinary", "<f4"), ("marked", "<f4")])
GROUP_BYTES = 8 * CHUNK_BYTES
SHARD_ENTRIES = 500_000
# Groups are split across at most this many passes; only one pass's shuffle data is on disk at once.
MAX_PASSES = 8

type ByTable = dict[str, np.ndarray]


def digest(text: Column) -> Column:
    """Return the SHA-256 ``digest`` column, the join key between a text and its result."""
    return F.unhex(F.sha2(text, 256)).alias("digest")


def to_entry_array(table: pa.Table) -> np.ndarray:
    """Convert an Arrow table with the fields of ``ENTRY_DTYPE`` to a structured array."""
    entries = np.empty(len(table), ENTRY_DTYPE)
    for name in ENTRY_DTYPE.names:
        entries[name] = table[name].to_numpy()
    return entries


def fetch_entries(table: DataFrame, keys: np.ndarray) -> np.ndarray:
    """Collect the table entries that match ``keys``."""
    keys_df = table.sparkSession.createDataFrame(pa.table({"key": keys}))
    return to_entry_array(table.join(keys_df, "key", "semi").toArrow())


@settled
def map_texts(
    texts: DataFrame,
    tables: dict[str, DataFrame],
    keys_of: Callable[[pa.Array], ByTable],
    compute: Callable[[pa.Array, ByTable], pa.Array],
    result_type: str,
) -> DataFrame:
    """Return the ``digest`` and ``result`` of each distinct ``text``, which must not be null.

    ``compute`` receives a batch of texts and all table entries matching the keys from ``keys_of``.
    """
    num_groups = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // GROUP_BYTES + 1
    num_passes = min(
        MAX_PASSES,
        math.ceil(num_groups / texts.sparkSession.sparkContext.defaultParallelism),
    )
    # A task holds a shard and all its requests. Odd counts avoid skew from zero-padded keys.
    shard_counts = {
        name: max(
            table.count() // SHARD_ENTRIES + 1, math.ceil(num_groups / num_passes)
        )
        | 1
        for name, table in tables.items()
    }
    shards = materialize(
        union_all(
            [_pack_shards(tables[name], name, shard_counts[name]) for name in tables]
        )
    )

    def build_group_requests(rows: pa.Table) -> pa.Table:
        group_texts = rows["text"].combine_chunks()
        chunk_keys = [keys_of(group_texts[chunk]) for chunk in text_slices(group_texts)]
        requests = pa.concat_tables(
            _build_requests(
                np.concatenate([keys[name] for keys in chunk_keys]), name, num_shards
            )
            for name, num_shards in shard_counts.items()
        )
        return requests.append_column(
            "group", pa.repeat(rows["group"][0], len(requests))
        )

    def compute_group_results(rows: pa.Table, responses: pa.Table) -> pa.Table:
        entries = {
            name: _unpack_entries(responses.filter(pc.field("table") == name))
            for name in shard_counts
        }
        results = compute(rows["text"].combine_chunks(), entries)
        return pa.table({"digest": rows["digest"], "result": results})

    @settled
    def run_pass(pass_df: DataFrame) -> DataFrame:
        grouped = pass_df.distinct().select("*", digest(F.col("text"))).groupBy("group")
        requests = grouped.applyInArrow(
            build_group_requests, "table string, shard long, keys binary, group long"
        )
        requests_with_shards = requests.groupBy("table", "shard").cogroup(
            shards.groupBy("table", "shard")
        )
        responses = requests_with_shards.applyInArrow(
            _resolve_requests, "group long, table string, entries binary"
        )
        texts_with_responses = grouped.cogroup(responses.groupBy("group"))
        return texts_with_responses.applyInArrow(
            compute_group_results, f"digest binary, result {result_type}"
        )

    bucketed_df = texts.select(
        "text", F.pmod(F.xxhash64("text"), F.lit(num_groups)).alias("group")
    )
    return union_all(
        [
            run_pass(bucketed_df.filter(F.col("group") % num_passes == n))
            for n in range(num_passes)
        ]
    )


def _pack_shards(table: DataFrame, table_name: str, num_shards: int) -> DataFrame:
    """Pack a table into one row per shard."""

    def pack_shard(rows: pa.Table) -> pa.Table:
        entries = to_entry_array(rows).tobytes()
        return pa.table(
            {"table": [table_name], "shard": rows["shard"][:1], "entries": [entries]}
        )

    by_shard = table.withColumn("shard", F.pmod("key", F.lit(num_shards))).groupBy(
        "shard"
    )
    return by_shard.applyInArrow(pack_shard, "table string, shard long, entries binary")


def _unpack_entries(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["entries"].to_pylist()), ENTRY_DTYPE)


def _build_requests(keys: np.ndarray, table_name: str, num_shards: int) -> pa.Table:
    """Deduplicate the keys and pack them into one request row per shard."""
    keys = np.sort(keys)
    keys = keys[arrays.is_run_start(keys)]
    shard_ids = keys % num_shards
    order = arrays.stable_argsort(shard_ids)
    starts, run_lengths = arrays.run_starts_and_lengths(
        arrays.is_run_start(shard_ids[order])
    )
    return pa.table(
        {
            "table": pa.repeat(table_name, len(starts)),
            "shard": shard_ids[order[starts]],
            "keys": to_binary_array(
                keys[order], arrays.counts_to_offsets(run_lengths) * keys.itemsize
            ),
        }
    )


def _resolve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Replace each request's keys with the matching entries from the shard."""
    entries = _unpack_entries(shard)
    packed_keys = Bytes(requests["keys"].combine_chunks())
    keys = packed_keys.data.view(np.int64)
    indices = arrays.HashLookup(arrays.splitmix64(entries["key"])).find(
        arrays.splitmix64(keys)
    )
    offsets = arrays.counts_to_offsets(indices >= 0)[
        packed_keys.bounds // keys.itemsize
    ]
    matches = to_binary_array(
        entries.take(indices[indices >= 0]).view(np.uint8),
        offsets * ENTRY_DTYPE.itemsize,
    )
    return requests.select(["group", "table"]).append_column("entries", matches)
