"""Exact top-k search with integer BM25 scores, using one k2-treap per document shard.

A shard is a sparse term-document matrix. Its values are *impacts*: a term's contribution to a
document's score before IDF weighting. Shards are built in the tasks that read the documents, so
postings are never shuffled and no term becomes a hot key. Searching shuffles only the document
frequencies of the query terms and each task's top-k results.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import broadcast, repartition_if_small, settled
from tallyhouse.llm.k2_treap import (
    K2Treap,
    TopKResults,
    descend_best_first,
    encode_levels,
)
from tallyhouse.llm.texts import CHUNK_BYTES, Bytes, Words, to_binary_array, text_chunks
from tallyhouse.operators.groups import top_n_per_group
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_BYTES = 4 * CHUNK_BYTES
# Approximate memory budget per broadcast block of queries, including their top-k results.
BLOCK_BYTES = 1 << 25
# Queries are batched until their term count times the shard's document count reaches this limit.
CELLS_AT_ONCE = 1 << 21

_NULL_ID_SENTINEL = 2**63 - 1
_LEVEL_FIELDS = {
    "cells": pa.int32(),
    **dict.fromkeys(("quarters", "drops", "offsets"), pa.binary()),
}
_SHARD_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "terms": pa.list_(pa.binary()),
        "holders": pa.list_(pa.int32()),
        "impacts": pa.list_(pa.int64()),
        "height": pa.int32(),
        "levels": pa.list_(pa.struct(_LEVEL_FIELDS)),
    }
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: ``k1`` in tenths and ``b`` as a percentage."""

    saturation_tenths: int = 8
    length_percent: int = 90

    def damping(
        self, doc_lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return length-normalized ``k1`` in thousandths, given corpus document and term totals."""
        length_norm = (
            doc_lengths.astype(object) * (self.length_percent * documents) // terms
        )
        return self.saturation_tenths * (
            100 - self.length_percent + length_norm.astype(np.int64)
        )


DEFAULT_BM25_PARAMS = Bm25Params()


@settled
def build_index(
    docs: DataFrame, scoring: Bm25Params = DEFAULT_BM25_PARAMS
) -> DataFrame:
    """Index every term in ``text``. Returns one row per shard, which can be saved as Parquet.

    A term that occurs ``tf`` times has the impact ``10**9 * tf // (1000 * tf + damping)``. Only A-Z
    are lowercased. Texts that are null or have no terms are skipped; long texts are not truncated.
    All other rows are indexed, including duplicates and rows with a null ``doc_id``.
    Other columns are ignored, and empty input produces an index that matches nothing.
    """

    def compute_corpus_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            counts = _tokenize(chunk["text"]).counts
            yield pa.record_batch(
                {"documents": [(counts > 0).sum()], "terms": [counts.sum()]}
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, SHARD_BYTES):
            yield _build_shard_index(
                chunk.sort_by("doc_id"), scoring, num_docs, num_terms
            )

    stats_df = docs.select("text").mapInArrow(
        compute_corpus_stats, "documents long, terms long"
    )
    num_docs, num_terms = stats_df.agg(F.sum("documents"), F.sum("terms")).first()
    texts = repartition_if_small(docs).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))


@settled
def search(index: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """Return each query's ``top`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    The score sums IDF times impact over all distinct terms in the query's ``text``. A term in
    ``df`` of ``N`` documents has IDF ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. Results are
    exact and include only positive scores. Ties are broken by ascending ``doc_id``, nulls last.

    Rows with the same ``item_id``, including null, are merged into one query. Empty input and
    queries with no indexed terms produce no rows. Other columns are ignored.
    """
    queries = materialize(_get_weighted_terms(index, items))
    query_bytes = F.aggregate(
        "terms.term", F.lit(0), lambda acc, term: acc + F.length(term) + 16
    )
    num_blocks = (
        queries.agg(F.sum(query_bytes.cast("long") + 24 * top)).first()[0] or 0
    ) // BLOCK_BYTES + 1
    block_results = []
    for block_id in range(num_blocks):
        block_queries = queries.where(
            F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)) == block_id
        )
        broadcast_queries = broadcast(index.sparkSession, block_queries.toArrow())
        candidates = index.drop("holders").mapInArrow(
            partial(_search_shards, broadcast_queries, top),
            "item_id long, doc_id long, score long",
        )
        block_results.append(materialize(candidates))
        broadcast_queries.destroy()
    order_by = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked_df = top_n_per_group(
        union_all(block_results), "rank", ["item_id"], order_by, top
    )
    return ranked_df.select("item_id", "rank", "doc_id", "score")


def _tokenize(texts: pa.Array) -> Words:
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[:128] = ord(" ")
    term_chars = string.ascii_letters + string.digits
    byte_map[list(term_chars.encode())] = list(term_chars.lower().encode())
    raw = Bytes(texts)
    return Words(to_binary_array(byte_map.take(raw.data), raw.bounds))


def _build_shard_index(
    rows: pa.RecordBatch, scoring: Bm25Params, documents: int, terms: int
) -> pa.RecordBatch:
    """Index rows sorted by ID. Rare terms get adjacent matrix rows, so their subtrees end early."""
    words = _tokenize(rows["text"])
    doc_lengths = words.counts[words.counts > 0]
    if not len(doc_lengths):
        return pa.RecordBatch.from_pylist([], _SHARD_SCHEMA)
    encoded = words.encoded(np.arange(words.bounds[-1]))
    cells = encoded.indices.to_numpy() * np.int64(
        len(doc_lengths)
    ) + arrays.counts_to_group_ids(doc_lengths)
    cells, term_freqs = np.unique(cells, return_counts=True)
    term_ids, doc_indices = np.divmod(cells, len(doc_lengths))
    impacts = (
        10**9
        * term_freqs
        // (
            1000 * term_freqs
            + scoring.damping(doc_lengths, documents, terms)[doc_indices]
        )
    )
    is_used = np.bincount(impacts) > 0
    impact_ranks = (np.cumsum(is_used) - 1)[impacts]

    doc_freqs = np.bincount(term_ids)
    frequency_order = arrays.stable_argsort(len(doc_lengths) - doc_freqs)
    term_rows = arrays.stable_argsort(frequency_order)[term_ids]
    height = max(len(doc_freqs), len(doc_lengths)).bit_length()
    list_values = [
        rows["doc_id"].filter(words.counts > 0),
        encoded.dictionary.take(frequency_order),
        pa.array(doc_freqs[frequency_order], pa.int32()),
        pa.array(np.flatnonzero(is_used)),
    ]
    columns = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in list_values
    ]
    levels = encode_levels(term_rows, doc_indices, impact_ranks, height)
    return pa.record_batch([*columns, [height], [levels]], _SHARD_SCHEMA)


def _get_weighted_terms(index: DataFrame, items: DataFrame) -> DataFrame:
    """Return each query's distinct ``terms`` that have a positive IDF weight."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = F.regexp_extract_all(lowered, F.lit(TERM_PATTERN), 0).cast("array<binary>")
    query_terms = items.select(
        F.col("item_id").cast("long"), F.explode(terms).alias("term")
    )
    query_terms = materialize(query_terms.distinct())
    doc_freqs = index.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    doc_freqs = doc_freqs.join(query_terms, "term", "left_semi")
    num_docs = index.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    idf = F.floor(1000 * F.log((2 * num_docs + 2) / (2 * F.sum("holders") + 1)))
    weights = materialize(
        doc_freqs.groupBy("term").agg(idf.alias("weight")).where("weight > 0")
    )
    by_query = join_many_to_one(query_terms, weights, "term").groupBy("item_id")
    return by_query.agg(F.collect_list(F.struct("term", "weight")).alias("terms"))


def _search_shards(
    block: Broadcast, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a partition's shards in sequence, using the running top-k to prune later shards."""
    queries = block.value
    term_lists = queries["terms"].combine_chunks()
    query_indices, (terms, weights) = (
        pc.list_parent_indices(term_lists).to_numpy(),
        term_lists.flatten().flatten(),
    )
    top_k = TopKResults(len(queries), top)
    has_null_id = False
    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        impacts = shard["impacts"].values.to_numpy()
        doc_ids = shard["doc_ids"].values
        treap = K2Treap(shard["levels"].as_py(), impacts, shard["height"].as_py())
        labels = doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()
        has_null_id = has_null_id or doc_ids.null_count > 0
        term_rows = pc.index_in(terms, shard["terms"].values).fill_null(-1).to_numpy()
        matched_terms = np.stack([query_indices, term_rows, weights.to_numpy()])[
            :, term_rows >= 0
        ]
        offsets = np.searchsorted(matched_terms[0], np.arange(len(queries) + 1))
        for query_slice in arrays.slices_by_weight(
            np.diff(offsets) * len(doc_ids), CELLS_AT_ONCE
        ):
            query_batch = matched_terms[
                :, offsets[query_slice.start] : offsets[query_slice.stop]
            ]
            descend_best_first(treap, labels, *query_batch, top_k)
    yield pa.record_batch(
        {
            "item_id": queries["item_id"].combine_chunks().take(top_k.query),
            "doc_id": pa.array(
                top_k.label, mask=(top_k.label == _NULL_ID_SENTINEL) & has_null_id
            ),
            "score": top_k.score,
        }
    )
