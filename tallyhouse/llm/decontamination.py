"""Benchmark decontamination: find documents that contain a passage from a benchmark item."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import broadcast, with_document_keys, pack_rows, unpack_rows
from tallyhouse.llm.qgram_filter import ItemIndex, MatchRule
from tallyhouse.llm.texts import text_slices
from tallyhouse.operators.shaping import union_all
from tallyhouse.sources.scratch import materialize

DEFAULT_MATCH_RULE = MatchRule()
# Characters per block. Each block's index takes about 80 MB, and a task holds at most two.
BLOCK_CHARS = 2_000_000
# Approximate bytes of benchmark items matched per corpus scan. Items are broadcast as text.
SCAN_BYTES = 1 << 27
_ID_BYTES = 12


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and the ``fewest_edits`` of a match.

    Matching ignores case, punctuation and whitespace. Null texts in either table never match. All
    other items are searched for, so exclude any that are short enough to match by chance. An item
    with a null id flags a document but is not listed. Each row is checked independently on its full
    text. The new columns replace any of the same name, and empty input returns no rows.
    """
    return unpack_rows(
        _with_matches(docs, benchmark, rule),
        contaminated=F.size("matches") > 0,
        item_ids=F.sort_array(F.array_distinct(F.array_compact("matches.item_id"))),
        fewest_edits=F.array_min("matches.edits"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Drop the rows that ``with_contamination`` flags as contaminated."""
    return unpack_rows(
        _with_matches(docs, benchmark, rule).filter(F.size("matches") == 0)
    )


class _BenchmarkBlocks:
    """Benchmark items in blocks. The first block's index is cached; others are built per search."""

    def __init__(self, items: pa.Table, rule: MatchRule) -> None:
        self.ids, self._texts = (column.combine_chunks() for column in items.columns)
        sizes = pc.utf8_length(self._texts).to_numpy() + rule.gap
        first_block, *self._later = list(
            arrays.slices_by_weight(sizes, BLOCK_CHARS)
        ) or [slice(0)]
        self._first = ItemIndex(self._texts[first_block], rule)

    def search(self, texts: pa.Array) -> np.ndarray:
        """Search all blocks and return matches in the same format as ``ItemIndex.search``."""

        def search_block(index: ItemIndex, offset: int) -> list[np.ndarray]:
            chunks = text_slices(texts)
            return [
                index.search(texts[chunk]) + [[chunk.start], [offset], [0]]
                for chunk in chunks
            ]

        results = search_block(self._first, 0)
        for block in self._later:
            results += search_block(
                ItemIndex(self._texts[block], self._first.rule), block.start
            )
        matches = np.hstack(results)
        return matches[:, arrays.stable_argsort(matches[0])]


def _with_matches(docs: DataFrame, benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return packed rows with their ``matches``, using one corpus scan per ``SCAN_BYTES`` of items.

    The final scan adds matches as a projection, so a single scan does not shuffle the corpus.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text != ''")
    num_scans = (
        items.agg(F.sum(F.octet_length("text") + _ID_BYTES)).first()[0] or 0
    ) // SCAN_BYTES + 1

    def broadcast_shard(scan_idx: int) -> Broadcast:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_scans)) == scan_idx
        )
        return broadcast(
            docs.sparkSession, _BenchmarkBlocks(shard.distinct().toArrow(), rule)
        )

    rows = with_document_keys(docs) if num_scans > 1 else pack_rows(docs)
    scan_results = []
    for items_bc in map(broadcast_shard, range(num_scans - 1)):
        scan_matches = rows.select(
            "id", "tag", F.explode(_match_items(items_bc)).alias("match")
        )
        scan_results.append(materialize(scan_matches))
        items_bc.destroy()
    rows = rows.withColumn("matches", _match_items(broadcast_shard(num_scans - 1)))
    if not scan_results:
        return rows
    prior_matches = (
        union_all(scan_results)
        .groupBy("id", "tag")
        .agg(F.collect_set("match").alias("more"))
    )
    all_matches = F.concat("matches", F.coalesce("more", F.array()))
    return rows.join(prior_matches, ["id", "tag"], "left").withColumn(
        "matches", all_matches
    )


def _match_items(items_bc: Broadcast) -> Column:
    @F.arrow_udf("array<struct<item_id: long, edits: long>>")
    def find_matches(texts: pa.Array) -> pa.Array:
        doc_idx, item_idx, edits = items_bc.value.search(texts)
        item_ids = items_bc.value.ids.take(item_idx)
        matches = pa.StructArray.from_arrays([item_ids, edits], ["item_id", "edits"])
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(texts) + 1)), matches
        )

    return find_matches("row.text")
