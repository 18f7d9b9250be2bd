"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees.

1. Prefix filtering assigns documents to *buckets*. Each shared prefix token maps to a bucket, so
   any two similar documents share at least one. Most documents end up in none. The smaller of two
   similar sets also has shared tokens in the shorter head of its prefix, flagged by ``leads``.
   Pages that only share a template do not get this flag and need not be compared with each other.
2. Exact duplicates are reduced to one representative, which gets a signature.
3. Each bucket is split into blocks of bounded size. A task builds a block's signature tree and
   traverses it against itself or against another block's tree.
4. The leaf pairs that are not pruned are verified against their shingle sets.

Shingles are compared by 64-bit hashes, so for two documents with n shingles each, the probability
that a collision puts their overlap off by one is about n² / 2**64.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import broadcast, with_document_keys, settled
from tallyhouse.llm.shingles import Similarity, shingle_sets, signatures
from tallyhouse.llm.signature_tree import SignatureTree, find_candidate_pairs
from tallyhouse.llm.texts import text_chunks, chunk_by_key
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize

DEFAULT_SIMILARITY = Similarity(words=5, percent=75)
# Tokens that are frequent in a sample are sorted last. Token order does not affect the result.
# The most frequent tokens are broadcast (32 MB at most).
SAMPLED_SHARE = 0.05
COMMON_TOKEN_THRESHOLD = 8
MAX_COMMON_TOKENS = 2**20
# Approximate per-block limits on signature bytes and number of sets.
BLOCK_BYTES = 1 << 22
BLOCK_SETS = 256


@settled
def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component of the similarity
    graph. A text that is null or has no words has no shingles and no edges. Rows that share an id
    count as one document, with the edges of all their texts. A row with a null id has no edges and
    a null component. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.

    The first pass links each set to its best candidate in its block. The second traverses all pairs
    still in different components, so a large cluster of near duplicates takes near-linear work.
    """
    rows = with_document_keys(docs)
    prefix_counts = _count_shared_prefix_tokens(rows, similarity)
    sets, duplicates = _build_candidate_sets(docs, prefix_counts, similarity)
    members = _build_group_signatures(sets)
    best_pairs = _generate_candidate_pairs(
        _build_self_join_tiles(members), similarity, likeliest_only=True
    )
    components = connected_components(
        _verify_pairs(best_pairs, sets, similarity).drop("jaccard")
    )
    labelled = members.drop("label").join(components, "id", "left")
    labelled = labelled.withColumn("label", F.coalesce("root", "id")).drop("root")
    new_edges = _verify_pairs(
        _generate_candidate_pairs(_block_pairs(labelled), similarity), sets, similarity
    )
    components = connected_components(
        components.union(new_edges.drop("jaccard")).union(duplicates)
    )

    sizes = prefix_counts.filter("tag IS NOT NULL").select("id", "tag", "size")
    doc_sizes = rows.select("row.doc_id", "id", "tag").join(sizes, ["id", "tag"])
    return join_many_to_one(
        doc_sizes, components, "id", "left", keys_from=sizes
    ).select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``near_duplicate_groups``."""
    duplicates = (
        near_duplicate_groups(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        duplicates.hint("shuffle_hash"), docs["doc_id"] == duplicates["doc_id"], "anti"
    )


@settled
def similar_pairs(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a smaller ``other_id``, ``jaccard`` and ``is_copy``.

    An exact duplicate is paired only with its representative, the smallest id with the same text.
    All similar pairs of representatives are returned. Edge cases follow ``near_duplicate_groups``.
    """
    sets, duplicates = _build_candidate_sets(
        docs,
        _count_shared_prefix_tokens(with_document_keys(docs), similarity),
        similarity,
    )
    edges = _verify_pairs(
        _generate_candidate_pairs(
            _block_pairs(_build_group_signatures(sets)), similarity
        ),
        sets,
        similarity,
    )
    pairs = edges.select("*", F.lit(False)).union(
        duplicates.select("*", F.lit(1.0), F.lit(True))
    )
    return pairs.distinct().toDF("doc_id", "other_id", "jaccard", "is_copy")


def _count_shared_prefix_tokens(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Count each document's shared prefix ``tokens`` per bucket, keyed by ``hub``.

    A token's bucket key is the smallest id of a document containing it, so the many tokens shared
    by near duplicates map to few buckets. Rows with a non-null ``tag`` only record a set's size.
    """
    texts = rows.select(
        "id", "tag", "row.text", F.col("row.doc_id").isNotNull().alias("has_id")
    )
    common = broadcast(rows.sparkSession, _find_common_tokens(texts, similarity))
    prefixes = texts.mapInArrow(
        partial(_emit_prefixes, similarity, common),
        "token long, id long, size int, tag long, hub long, in_head boolean",
    )
    token_window = Window.partitionBy("token")
    min_doc_id = F.when(
        F.count("*").over(token_window) > 1, F.min("id").over(token_window)
    )
    bucket = F.when(F.col("tag").isNull(), F.coalesce("hub", min_doc_id))
    shared = prefixes.withColumn("hub", bucket).filter(
        "hub IS NOT NULL OR tag IS NOT NULL"
    )
    counts = F.count("*").alias("tokens"), F.count_if("in_head").alias("head_tokens")
    return materialize(shared.groupBy("id", "size", "tag", "hub").agg(*counts))


def _find_common_tokens(
    texts: DataFrame, similarity: Similarity
) -> tuple[arrays.HashLookup, np.ndarray]:
    """Return the common tokens, rarest first, with bucket keys precomputed to avoid a shuffle."""

    def emit_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in text_chunks(batches):
            sets = shingle_sets(docs["text"], similarity.words)
            ids = np.repeat(docs["id"].to_numpy(), [len(tokens) for tokens in sets])
            yield pa.record_batch({"token": np.concatenate(sets), "id": ids})

    tokens = texts.sample(SAMPLED_SHARE, seed=0).mapInArrow(
        emit_tokens, "token long, id long"
    )
    counts = tokens.groupBy("token").agg(
        F.count("*").alias("seen"), F.min("id").alias("hub")
    )
    common = counts.filter(F.col("seen") >= COMMON_TOKEN_THRESHOLD).orderBy(
        F.desc("seen")
    )
    table = common.limit(MAX_COMMON_TOKENS).toArrow().sort_by("seen")
    return arrays.HashLookup(table["token"].to_numpy()), np.append(
        table["hub"].to_numpy(), 0
    )


def _emit_prefixes(
    similarity: Similarity, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each set's size and prefix. Rows needing no token match are partitioned by document."""
    lookup, buckets = common.value
    for docs in text_chunks(batches):
        sets = shingle_sets(docs["text"], similarity.words)
        sizes, tokens = np.array([len(tokens) for tokens in sets]), np.concatenate(sets)
        ranks = lookup.find(tokens)
        order = arrays.stable_argsort(
            arrays.counts_to_group_ids(sizes) * len(buckets) + ranks + 1
        )
        lengths = np.minimum(similarity.prefix_size(sizes), sizes) * np.asarray(
            docs["has_id"]
        )
        prefix_idx = order[
            arrays.expand_ranges(arrays.counts_to_offsets(sizes)[:-1], lengths)
        ]
        doc_idx = arrays.counts_to_group_ids(lengths)
        is_rare = ranks[prefix_idx] < 0
        in_head = (
            arrays.expand_ranges(0, lengths) < similarity.head_size(sizes)[doc_idx]
        )
        ids = docs["id"].to_numpy()
        sizes = sizes.astype(np.int32)
        names = ["token", "id", "size", "tag", "hub", "in_head"]
        doc_keys = ids ^ docs["tag"].to_numpy()
        null_buckets = pa.nulls(len(ids), pa.int64())
        all_false = np.zeros(len(ids), bool)
        yield pa.record_batch(
            [doc_keys, ids, sizes, docs["tag"], null_buckets, all_false], names
        )
        token = np.where(is_rare, tokens[prefix_idx], doc_keys[doc_idx])
        bucket = pa.array(buckets[ranks[prefix_idx]], mask=is_rare)
        null_tags = pa.nulls(len(doc_idx), pa.int64())
        yield pa.record_batch(
            [token, ids[doc_idx], sizes[doc_idx], null_tags, bucket, in_head], names
        )


def _build_candidate_sets(
    docs: DataFrame, prefix_counts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return shingle sets for distinct candidate texts, and each exact duplicate's representative.

    A document skips the buckets where it shares the fewest tokens, up to its spare-token budget.
    """
    running_window = Window.partitionBy("id", "size").orderBy("tokens", "hub")
    budget = F.floor(F.col("size") / similarity.spare_ratio)
    window_cols = {
        "spent": F.sum("tokens").over(running_window),
        "leads": F.sum("head_tokens").over(Window.partitionBy("id", "size"))
        > 2 * budget,
    }
    buckets = (
        prefix_counts.filter("hub IS NOT NULL")
        .repartition("id")
        .withColumns(window_cols)
    )
    buckets = buckets.filter(F.col("spent") > budget).groupBy("id")
    buckets = buckets.agg(
        F.collect_set("hub").alias("hubs"), F.bool_or("leads").alias("leads")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    candidates = texts.join(buckets.hint("shuffle_hash"), "id")
    candidates = materialize(
        candidates.withColumn("digest", F.unhex(F.sha2("text", 256)))
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches):
            sets = shingle_sets(rows["text"], similarity.words)
            computed_cols = {
                "size": [len(tokens) for tokens in sets],
                "tokens": [tokens.tobytes() for tokens in sets],
                "signatures": [signatures(tokens, similarity) for tokens in sets],
            }
            passthrough_cols = {
                name: rows[name] for name in ("digest", "id", "hubs", "leads")
            }
            yield pa.record_batch(passthrough_cols | computed_cols)

    deduplicated = candidates.groupBy("digest").agg(
        F.min_by(F.struct("id", "hubs", "leads", "text"), "id").alias("of")
    )
    sets = deduplicated.select("digest", "of.*").mapInArrow(
        compute_signatures,
        "digest binary, id long, hubs array<long>, leads boolean, size long, tokens binary, "
        "signatures array<binary>",
    )
    sets = materialize(sets)
    representatives = sets.select("digest", F.col("id").alias("other"))
    duplicates = join_many_to_one(
        candidates.select("digest", "id"), representatives, "digest"
    )
    return sets, duplicates.select("id", "other").filter("id != other")


def _build_group_signatures(sets: DataFrame) -> DataFrame:
    """Explode each set's signatures by ``group``, a hash of the bucket and signature width."""
    members = sets.select(
        "id", "leads", "size", "signatures", F.explode("hubs").alias("hub")
    )
    members = members.withColumn("signature", F.explode("signatures"))
    group = F.xxhash64("hub", F.length("signature")).alias("group")
    weight = F.greatest(
        F.length("signature") / BLOCK_BYTES, F.lit(1 / BLOCK_SETS)
    ).alias("weight")
    label = F.col("id").alias("label")
    return members.select(group, "id", label, "leads", "size", "signature", weight)


def _build_self_join_tiles(members: DataFrame) -> DataFrame:
    """Build one self-join tile per block. Block assignment is salted by group."""
    blocks = members.groupBy("group").agg(
        F.count("*"), F.ceil(F.sum("weight")), F.bool_or("leads")
    )
    blocks = materialize(
        blocks.toDF("group", "sets", "blocks", "led").filter("sets > 1 AND led")
    )
    block = F.pmod(F.xxhash64("id", "group"), F.col("blocks"))
    tile_cols = {"tile": F.xxhash64("group", block), "side": F.lit(0)}
    return join_many_to_one(members, blocks, "group").withColumns(tile_cols)


def _block_pairs(members: DataFrame) -> DataFrame:
    """Build a tile per block pair that may hold different labels. Sides 1 and 2 mark its blocks.

    Sets with the same label need no comparison, nor do two sets without the ``leads`` flag. The
    largest such subgroup in each group gets dedicated blocks, which are not paired with each other.
    """
    subgroup = F.when(F.col("leads"), F.col("label"))
    labels = members.groupBy("group", subgroup.alias("label")).agg(
        F.sum("weight").alias("weight")
    )
    plan = labels.groupBy("group").agg(
        F.count("*").alias("labels"),
        F.max_by("label", F.struct("weight", "label")).alias("main"),
        F.ceil(F.max("weight")).alias("main_blocks"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("other_blocks"),
    )
    joined = join_many_to_one(members, materialize(plan.filter("labels > 1")), "group")
    is_main = subgroup.eqNullSafe(F.col("main"))
    other_blocks = F.col("other_blocks")
    block = F.when(
        is_main, other_blocks + F.pmod(F.xxhash64("id"), F.col("main_blocks"))
    )
    block = block.otherwise(F.pmod(F.xxhash64("id"), other_blocks))
    num_partners = F.when(is_main, other_blocks).otherwise(
        other_blocks + F.col("main_blocks")
    )
    joined = joined.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    partner = F.col("partner")
    tile = F.xxhash64("group", F.least(block, partner), F.greatest(block, partner))
    side = F.when(block == partner, 0).when(block < partner, 1).otherwise(2)
    return joined.withColumns({"tile": tile, "side": side})


def _generate_candidate_pairs(
    tiles: DataFrame, similarity: Similarity, likeliest_only: bool = False
) -> DataFrame:
    """Return the pairs (``id`` and a smaller ``other``) that the signature trees cannot prune."""

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_key(batches, "tile", "signature"):
            candidates = [np.empty((2, 0), np.int64)]
            keys = (rows[name].to_numpy() for name in ("tile", "width"))
            starts, sizes = arrays.run_starts_and_lengths(arrays.is_run_start(*keys))
            for start, size in zip(starts, sizes, strict=True):
                candidates += _join_tile(
                    rows.slice(start, size), similarity, likeliest_only
                )
            yield pa.record_batch(list(np.hstack(candidates)), ["id", "other"])

    tiles = tiles.select(
        "tile", "side", "id", "label", "size", "signature"
    ).repartition("tile")
    tiles = tiles.withColumn("width", F.length("signature")).sortWithinPartitions(
        "tile", "width"
    )
    return tiles.mapInArrow(join_tiles, "id long, other long").distinct()


def _join_tile(
    tile: pa.RecordBatch, similarity: Similarity, likeliest_only: bool
) -> Iterator[np.ndarray]:
    sides, ids, labels, sizes = (
        tile[name].to_numpy() for name in ("side", "id", "label", "size")
    )
    bitmaps = np.stack(
        [np.frombuffer(bits, np.uint64) for bits in tile["signature"].to_pylist()]
    )
    blocks = {side: np.flatnonzero(sides == side) for side in set(sides.tolist())}
    trees = {
        s: SignatureTree(bitmaps[idx], sizes[idx], labels[idx])
        for s, idx in blocks.items()
    }
    for left_side, right_side in ((0, 0), (1, 2)):
        if left_side in trees and right_side in trees:
            left, right, bound = find_candidate_pairs(
                trees[left_side], trees[right_side], similarity.percent
            )
            pairs = np.sort(
                [ids[blocks[left_side][left]], ids[blocks[right_side][right]]], axis=0
            )[::-1]
            if likeliest_only:
                pairs = pairs[:, np.lexsort((pairs[1], -bound, pairs[0]))]
                pairs = pairs[:, arrays.is_run_start(pairs[0])]
            yield pairs


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the pairs that meet the similarity threshold, and add their ``jaccard`` index."""

    def compute_jaccard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            overlap, union = np.zeros((2, len(rows)), np.int64)
            for i, (left, right) in enumerate(
                zip(rows["tokens"], rows["theirs"], strict=True)
            ):
                merged = np.sort(np.frombuffer(left.as_py() + right.as_py(), np.int64))
                overlap[i] = np.count_nonzero(merged[1:] == merged[:-1])
                union[i] = len(merged) - overlap[i]
            edges = {
                "id": rows["id"],
                "other": rows["other"],
                "jaccard": overlap / union,
            }
            yield pa.record_batch(edges).filter(
                100 * overlap >= similarity.percent * union
            )

    pairs = materialize(pairs)
    tokens = sets.select("id", "tokens")
    rows = join_many_to_one(pairs, tokens.toDF("other", "theirs"), "other")
    rows = join_many_to_one(rows, tokens, "id", keys_from=pairs)
    return rows.mapInArrow(compute_jaccard, "id long, other long, jaccard double")
