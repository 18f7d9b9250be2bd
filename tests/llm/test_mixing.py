"""Tests for mixing sources according to their target word counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import MixConfig, mix_sources, plan_mix
from tallyhouse.llm.queries import TRAINING_MIX
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    generate_text,
)
from tests.support import to_multiset, executed_plan, make_df

# Sorted by code point with nulls last, the sources have weights 5, 2, 1, 5 and 2. Of the
# 15,000-word budget, "B" is capped at 200, "é" at 0, and then "a" at 5,800. The remaining
# 9,000 words are split 1:2 between "b" and null.
SOURCE_WORD_COUNTS = {"B": 100, "a": 2900, "b": 3500, "é": 0, None: 3500}
TARGETS = {"B": 200, "a": 5800, "b": 3000, "é": 0, None: 6000}


def make_docs_with_sources():
    docs = [(None, "", "é"), (-1, None, "a"), (-2, " \n", None)]
    for source, n_words in SOURCE_WORD_COUNTS.items():
        for _ in range(n_words // 100):
            duplicate = (
                len(docs),
                generate_text(len(docs), 37).replace(" ", "\n ", 3),
                source,
            )
            docs += [
                duplicate,
                duplicate,
                (len(docs) + 1, generate_text(len(docs), 26), source),
            ]
    return docs


def corpus(docs, partitions=3):
    df = make_df("doc_id long, text string, source string", docs).repartition(
        partitions
    )
    return df.withColumns(
        {"n_chars": F.length("text")}
        | {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def test_each_source_contributes_exactly_its_capped_target():
    docs = make_docs_with_sources()
    source_by_id = {doc_id: source for doc_id, _, source in docs}
    sampled_words = Counter()
    partial_docs = Counter()
    plan = plan_mix(corpus(docs), TRAINING_MIX)
    rows = plan.collect()
    for row in rows:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            SOURCE_WORD_COUNTS[source],
            TARGETS[source],
        )
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
        sampled_words[source] += row.taken
        partial_docs[source] += row.taken % max(row.size, 1) > 0
    assert (
        len(rows) == len(docs)
        and dict(sampled_words) == TARGETS
        and max(partial_docs.values()) == 1
    )
    assert to_multiset(plan_mix(corpus(docs[::-1], 5), TRAINING_MIX)) == to_multiset(
        rows
    )
    assert "Python" not in executed_plan(plan)


@pytest.mark.parametrize("repeats", [False, True])
@pytest.mark.parametrize("seed", [0, 1])
def test_plan_matches_sequential_sampling(repeats, seed):
    docs = corpus(
        3 * make_docs_with_sources()
        if repeats
        else list(dict.fromkeys(make_docs_with_sources()))
    )
    plan = plan_mix(
        docs, MixConfig((5, 2, 1), volume=1.3, max_epochs=2, seed=seed)
    ).collect()
    target_by_id = {row.doc_id: row.target for row in plan}
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    shuffled = docs.orderBy(sort_key).collect()
    expected = []
    for source in SOURCE_WORD_COUNTS:
        rows = [row for row in shuffled if row.source == source]
        remaining = int(target_by_id[rows[0].doc_id] + 0.5)
        sampled_words = [0] * len(rows)
        for i in 2 * list(range(len(rows))):
            n_words = min(remaining, len((rows[i].text or "").split()))
            sampled_words[i] += n_words
            remaining -= n_words
        expected += zip((row.doc_id for row in rows), sampled_words, strict=True)
    assert to_multiset((row.doc_id, row.taken) for row in plan) == to_multiset(expected)


def test_mixing_distinct_rows_does_not_shuffle_text():
    docs = materialize(corpus(list(dict.fromkeys(make_docs_with_sources()))))
    assert "hashpartitioning" not in executed_plan(mix_sources(docs, TRAINING_MIX))


def test_mix_word_counts_match_plan():
    docs = make_docs_with_sources()
    text_by_id = {doc_id: text for doc_id, text, _ in docs}
    word_counts = Counter()
    mixed = mix_sources(corpus(docs), TRAINING_MIX)
    for row in mixed.collect():
        assert text_by_id[row.doc_id].startswith(row.text) and row.epoch in (0, 1)
        assert (row.n_words, row.n_chars) == (len(row.text.split()), len(row.text))
        word_counts[row.doc_id] += row.n_words
    planned = (
        plan_mix(corpus(docs), TRAINING_MIX)
        .filter("taken > 0")
        .groupBy("doc_id")
        .sum("taken")
    )
    assert word_counts == dict(planned.collect())
    assert_extra_columns_preserved(mixed)


def test_supports_named_weights_and_multiple_epochs_of_long_text():
    weights = make_df(
        "source string, weight double", [("x", 1.0), (None, 3.0), ("z", None)]
    )
    docs = [
        (1, generate_text(1, 100_000), "x"),
        (2, generate_text(2, 20_000), None),
        (3, generate_text(3, 8), "z"),
    ]
    plan = plan_mix(corpus(docs), MixConfig(weights, volume=1, max_epochs=10))
    assert to_multiset(plan, "doc_id", "taken") == to_multiset(
        [(1, 30_002), (2, 90_006), (3, 0)]
    )


def test_empty_input_returns_no_rows_and_weights_are_validated():
    assert mix_sources(corpus([]), TRAINING_MIX).collect() == []
    assert plan_mix(corpus([]), TRAINING_MIX).collect() == []
    with pytest.raises(ValueError, match="weights"):
        plan_mix(corpus([]), MixConfig([1, -1]))
