"""Collocation mining, with all n-gram counts rolled up from the longest n-grams.

Each word starts exactly one sliding window of the maximum phrase length, padded at the end of its
text segment. Only these windows are counted. Shorter phrases are window prefixes, so a single
ROLLUP over the word columns yields counts for every length, down to the word total per language.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import is_small_corpus, repartition_if_small, settled
from tallyhouse.llm.texts import Bytes, Words, to_binary_array, text_chunks
from tallyhouse.operators.groups import top_n_per_group
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize

# Characters that a phrase cannot span, and the default language for documents without one.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
# The maximum score, reached when a phrase's parts only ever occur together.
SCORE_SCALE = 1_000_000
# Windows are hash-partitioned by first word into this many passes, so only one pass's shuffle
# files are on disk at a time. A corpus of a few megabytes uses a single pass.
NUM_PASSES = 3

_PAD_TOKEN = ""


@settled
def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``, with their ``rank``, counts and ``score``.

    A candidate has 2 to ``max_words`` words and occurs ``a`` times (at least ``min_count``) among
    the ``n`` words of its language. Each split into two parts, with counts ``l`` and ``r``, scores
    exactly ``floor(SCORE_SCALE * a * a / (l * r))``. The lowest-scoring split is used, with ties
    going to the first. A candidate is dropped if a longer candidate containing it has at least
    ``absorbed_percent`` percent of its count. Phrases are ranked by descending score, then
    descending ``a``, then byte order.

    See ``count_phrases`` for tokenization and edge cases. Languages without candidates are omitted.
    """
    counts = count_phrases(docs, max_words, min_count)
    candidates = counts.filter("length > 1").withColumnRenamed("occurrences", "a")
    retained = candidates.join(
        _max_extension_counts(candidates), ["lang", "phrase"], "left"
    )
    is_subsumed = 100 * _to_decimal("extended") >= absorbed_percent * _to_decimal("a")
    retained = materialize(retained.filter(F.col("extended").isNull() | ~is_subsumed))
    scored = _min_split_scores(
        retained, counts.filter(F.col("length").between(1, max_words - 1))
    )
    order_by = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = top_n_per_group(scored, "rank", ["lang"], order_by, top)
    word_totals = counts.filter("length = 0").select(
        "lang", F.col("occurrences").alias("n")
    )
    return ranked.join(word_totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def count_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10
) -> DataFrame:
    """Count phrases per language, keeping those that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, ``length`` and ``occurrences``. Texts are split into segments on
    ``PHRASE_DELIMITERS``, then into words on spaces and tabs, with A-Z lowercased. Overlapping
    occurrences are counted. The empty phrase holds the language's total word count.

    Texts are never truncated. Null text is treated as empty, and a null ``lang`` as ``und``.
    Duplicate rows are each counted, other columns are ignored, and empty input returns no rows.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("a phrase needs a word and an occurrence")
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = repartition_if_small(docs).select(language.alias("lang"), "text")
    leads = [f"word{n}" for n in range(max_words)]
    passes = 1 if is_small_corpus(docs) else NUM_PASSES
    schema = ", ".join(f"{name} string" for name in ("lang", *leads))

    def count_pass(turn: int) -> DataFrame:
        windows = texts.mapInArrow(
            partial(_build_padded_windows, leads, turn, passes), schema
        )
        return _count_prefixes(windows, leads, min_count)

    counts = union_all(map(count_pass, range(passes)))
    word_totals = (
        counts.filter("length = 0")
        .groupBy("lang", "phrase", "length")
        .sum("occurrences")
    )
    return counts.filter("length > 0").union(word_totals)


def _build_padded_windows(
    leads: list[str], turn: int, passes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row per word in pass ``turn``, with the next words of its segment as lead columns.

    A task already has each text's words in order, so computing ``lead`` needs no shuffle or sort.
    """
    delimiter_map = np.arange(256, dtype=np.uint8)
    delimiter_map[list(PHRASE_DELIMITERS.encode())] = ord("\n")
    for docs in text_chunks(batches):
        lowercased = Bytes(pc.ascii_lower(docs["text"]))
        words = Words(
            to_binary_array(delimiter_map.take(lowercased.data), lowercased.bounds)
        )
        doc_idx = arrays.counts_to_group_ids(words.counts)
        segment = doc_idx + np.searchsorted(
            np.flatnonzero(words.data == ord("\n")), words.starts
        )
        segment = np.pad(segment, (0, len(leads)), constant_values=-1)
        starts = np.flatnonzero(arrays.splitmix64(words.beginnings(8)) % passes == turn)
        if len(starts):
            columns = {"lang": docs["lang"].take(doc_idx[starts])}
            for offset, name in enumerate(leads):
                tokens = words.spelled(
                    starts + offset, missing=segment[starts + offset] != segment[starts]
                )
                columns[name] = tokens.view(pa.string()).fill_null(_PAD_TOKEN)
            yield pa.record_batch(columns)


@settled
def _count_prefixes(windows: DataFrame, leads: list[str], min_count: int) -> DataFrame:
    """Count the windows and roll the counts up to every prefix.

    A window below ``min_count`` only contributes to its prefixes, so its last word is replaced
    with padding. Spark filters out the padded groups before aggregating them.
    """
    window_counts = windows.groupBy("lang", *leads).agg(F.count("*").alias("windows"))
    last_word = F.when(F.col("windows") >= min_count, F.col(leads[-1])).otherwise(
        _PAD_TOKEN
    )
    prefixes = window_counts.withColumn(leads[-1], last_word).rollup("lang", *leads)
    totals = prefixes.agg(F.sum("windows").alias("occurrences")).filter(
        "lang IS NOT NULL"
    )
    for name in leads:
        totals = totals.filter(~F.col(name).eqNullSafe(_PAD_TOKEN))
    length = sum(F.col(name).isNotNull().cast("int") for name in leads)
    return totals.filter((F.col("occurrences") >= min_count) | (length == 0)).select(
        "lang",
        F.concat_ws(" ", *leads).alias("phrase"),
        length.alias("length"),
        "occurrences",
    )


def _max_extension_counts(candidates: DataFrame) -> DataFrame:
    """Return the highest count among each phrase's one-word extensions as ``extended``.

    Extensions at both ends are considered. No longer phrase containing it can be more frequent.
    """
    sub_length = F.col("length") - 1
    subphrase = F.explode(
        F.array(_slice_phrase(sub_length), _slice_phrase(-sub_length))
    )
    subphrases = candidates.filter("length > 2").select(
        "lang", subphrase.alias("phrase"), "a"
    )
    return subphrases.groupBy("lang", "phrase").agg(F.max("a").alias("extended"))


def _min_split_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each candidate.

    Both parts occur at least as often as the candidate, so they are always present in ``counts``.
    """
    split_pos = F.col("cut")
    splits = split_keys = (
        candidates.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))
        )
        .withColumn("first", _slice_phrase(split_pos))
        .withColumn("rest", _slice_phrase(split_pos - F.col("length")))
    )
    for part_col, count_col in (("first", "l"), ("rest", "r")):
        part_counts = counts.drop("length").toDF("lang", part_col, count_col)
        splits = join_many_to_one(
            splits, part_counts, ["lang", part_col], keys_from=split_keys
        )
    numerator = SCORE_SCALE * _to_decimal("a") * _to_decimal("a")
    denominator = _to_decimal("l") * _to_decimal("r")
    scored = F.struct(
        F.call_function("div", numerator, denominator).alias("score"),
        split_pos,
        "l",
        "r",
    )
    min_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.min(scored).alias("weakest")
    )
    return min_splits.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _slice_phrase(num_words: Column) -> Column:
    """Return the first ``num_words`` words of ``phrase``, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), num_words)


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(19,0)")
