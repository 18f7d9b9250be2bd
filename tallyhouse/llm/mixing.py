"""Mix sources to target weights, using only DataFrame functions.

Each source gets a word budget. Its documents are sampled in hash order until the budget is spent,
repeating for as many epochs as needed. The hash space is split into ranges. One prefix sum over the
ranges finds the range where the budget runs out, and a second within that range finds the cutoff
document. A source of n documents has about sqrt(n) ranges, so neither sum sends a large source to a
single task. Each row then compares its sort key with the cutoff key, so no text is shuffled for
the sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import WORD_PATTERN, pack_rows, unpack_rows
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, split across sources by weight.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources get zero,
    or a sequence assigned round-robin to the sources in code point order, nulls last.
    Each source is capped at ``max_epochs``; any excess is redistributed to the others by weight.
    """

    weights: DataFrame | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target`` and ``taken``.

    Counts are in words, and ``taken`` includes repeats. Per source, ``taken`` sums to the rounded
    target. Null texts have zero words, null is a valid source, and duplicate rows count separately.
    The result is deterministic for the same rows and seed. Other columns are ignored. Texts are
    counted in full regardless of length, and empty input produces no rows.
    """
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns(config)))
    return _allocate_words(doc_sizes, doc_sizes, config).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows selected by ``plan_mix``, once per zero-based ``epoch``, with ``n_words``.

    Each source's cutoff document is truncated to the remaining word budget, and ``n_chars`` is
    updated if present. Existing ``epoch`` and ``n_words`` columns are overwritten.
    """
    doc_sizes = materialize(docs.select(*_sampling_columns(config)))
    sampled_df = _allocate_words(
        pack_rows(docs, *_sampling_columns(config)), doc_sizes, config
    ).filter("taken > 0")
    sampled_df = sampled_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("(taken - 1) div size")))
    )
    word_count = F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
    is_truncated = word_count < F.col("size")
    truncated_text = F.array_join(
        F.slice(F.split("row.text", _WORD_END_PATTERN), 1, word_count.cast("int")), ""
    )
    row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    sampled_df = sampled_df.withColumn(
        "row", F.when(is_truncated, row).otherwise(F.col("row"))
    )
    return unpack_rows(sampled_df, epoch="epoch", n_words=word_count)


def _source_key() -> Column:
    """Return a non-null join key that sorts by source, nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("of")


def _sampling_columns(config: MixConfig) -> list[Column]:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 11)
        / 2.0**53
    )
    return [_source_key(), word_count.alias("size"), uniform_hash.alias("draw")]


def _allocate_words(
    df: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the ``taken`` word count. ``doc_sizes`` holds ``df``'s materialized sampling columns."""
    cutoffs = materialize(
        _find_budget_cutoffs(
            doc_sizes, materialize(_compute_source_targets(doc_sizes, config))
        )
    )
    joined_df = join_many_to_one(df, cutoffs, "of", keys_from=doc_sizes)
    sort_key = F.struct("draw", "size")
    remaining = F.col("left")
    if not cutoffs.filter("copies > 1").isEmpty():
        # Duplicates of the cutoff row must share the remaining budget.
        is_cutoff = sort_key.eqNullSafe(F.col("last"))
        cutoff_rows = joined_df.filter(is_cutoff).withColumn(
            "left", remaining - _words_before("size", "draw")
        )
        joined_df = joined_df.filter(~is_cutoff).unionByName(cutoff_rows)
    extra_words = F.when(sort_key < F.col("last"), F.col("size"))
    extra_words = extra_words.when(
        sort_key == F.col("last"), F.greatest(F.lit(0), F.least("size", remaining))
    )
    return joined_df.withColumn(
        "taken", F.col("epochs") * F.col("size") + extra_words.otherwise(0)
    )


def _find_budget_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and the cutoff of its final, partial epoch.

    ``last`` is the cutoff key, ``copies`` its row count, and ``left`` the budget remaining there.
    """

    def filter_to_cutoff(df: DataFrame, *order_by: str) -> DataFrame:
        remaining_df = df.withColumn(
            "left", F.col("left") - _words_before("words", *order_by)
        )
        return remaining_df.filter(F.col("left").between(1, F.col("words")))

    sources = sources.withColumn(
        "epochs", F.expr("budget div greatest(source_size, 1)")
    )
    bucketed_df = join_many_to_one(doc_sizes, sources, "of").select(
        *("of", "draw", "size"),
        F.floor(F.col("draw") * F.ceil(F.sqrt("documents"))).alias("range"),
        (F.col("budget") - F.col("epochs") * F.col("source_size")).alias("left"),
    )
    word_count = F.sum("size").alias("words")
    row_count = F.count("*").alias("copies")
    cutoff_ranges = filter_to_cutoff(
        bucketed_df.groupBy("of", "left", "range").agg(word_count), "range"
    ).drop("words")
    candidates = bucketed_df.drop("left").join(cutoff_ranges, ["of", "range"])
    keys = filter_to_cutoff(
        candidates.groupBy("of", "left", "draw", "size").agg(word_count, row_count),
        "draw",
        "size",
    )
    cutoffs = keys.select(
        "of", F.struct("draw", "size").alias("last"), "copies", "left"
    )
    return sources.join(cutoffs, "of", "left")


def _words_before(count_col: str, *order_by: str) -> Column:
    window = (
        Window.partitionBy("of")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(count_col).over(window) - F.col(count_col)


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's ``target`` and integer ``budget``, redistributing excess above caps."""
    sources = doc_sizes.groupBy("of").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = materialize(_with_weights(materialize(sources), config.weights))
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        unassigned = F.sum("source_size") * config.volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(unassigned, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = F.least(cap, weight * scale)
    budget = F.least(F.round(target).cast("long"), F.floor(cap))
    return sources.withColumns({"target": target, "budget": budget}).drop("weight")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
            _source_key()
        )
        valid_weights = valid_weights.agg(
            F.max("weight").cast("double").alias("weight")
        )
        return sources.join(valid_weights, "of", "left").fillna(0.0, "weight")
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given, and must not be negative")
    weight_index = (F.col("weight") - 1) % len(weights)
    assigned_weight = F.array(*(F.lit(float(weight)) for weight in weights))[
        weight_index
    ]
    return with_row_number(sources, "weight", ["of"]).withColumn(
        "weight", assigned_weight
    )
