"""Test collocation mining against brute-force n-gram counting."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.collocations import count_phrases, mine_collocations
from tallyhouse.registry import equivalent_sql
from tests.support import assert_matches_sql, to_multiset, make_df

WORDS = [
    "a",
    "A",
    "b",
    "new york",
    "new york city",
    "É",
    "é",
    "\U0001f600",
    "￮",
    "x\xa0y",
]
SEPARATORS = [" "] * 12 + ["\t", "  ", *".,;:!?\n\v\f\r"]


def corpus(docs):
    conflicting_columns = dict.fromkeys(
        ("phrase", "a", "n", "rank", "word0", "words", "piece"), F.lit(0)
    )
    return (
        make_df("lang string, text string", docs)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def generate_docs():
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(rng.randrange(90))
        )
        for _ in range(80)
    ]
    texts += [None, "", " .\t,", "la " * 40, texts[0], texts[0]]
    return [(rng.choice(["en", "", "und", None]), text) for text in texts] + [
        ("rare", "a b")
    ]


def phrase_counts(docs, max_words):
    counts = Counter()
    for lang, text in docs:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:stop])
                    ] += 1
    return counts


def brute_force_collocations(docs, top_k, max_words, min_count):
    counts = phrase_counts(docs, max_words)
    candidates = [
        (*key, count)
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    ]
    rows = []
    for lang, words, count in candidates:
        phrase = " ".join(words)
        containing_phrase_counts = (
            other_count
            for other_lang, other_words, other_count in candidates
            if other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
        )
        if 2 * max(containing_phrase_counts, default=0) < count:
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            scored_splits = [
                (left, right, 10**6 * count * count // (left * right))
                for left, right in split_counts
            ]
            left, right, score = min(scored_splits, key=lambda split: split[2])
            rows.append((lang, phrase, count, left, right, counts[lang, ()], score))
    ranks = Counter()
    for lang, *rest in sorted(
        rows, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *rest


@pytest.mark.parametrize(
    "top, max_words, min_count", [(2000, 3, 3), (25, 4, 2), (5, 2, 1)]
)
def test_collocations_match_brute_force_on_edge_cases(top, max_words, min_count):
    docs = generate_docs()
    actual = to_multiset(mine_collocations(corpus(docs), top, max_words, min_count))
    assert actual and actual == to_multiset(
        brute_force_collocations(docs, top, max_words, min_count)
    )


def test_multi_pass_marginals_match_ngram_counts(monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.corpus.SLIGHT_BYTES_PER_CORE", 0)
    docs = generate_docs()
    assert to_multiset(count_phrases(corpus(docs), min_count=4)) == to_multiset(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in phrase_counts(docs, 3).items()
        if count >= 4 or not words
    )


def test_long_segment_is_counted_in_full_without_int64_overflow():
    n = 3_100_000
    assert 10**6 * (n - 2) ** 2 > 2**63
    result_df = mine_collocations(corpus([("en", "la " * n)]))
    assert to_multiset(result_df) == to_multiset(
        [("en", 1, "la la la", n - 2, n, n - 1, n, 999_999)]
    )


def test_empty_input_returns_no_rows():
    assert mine_collocations(corpus([])).collect() == []


def test_top_collocations_matches_sql_on_sample_corpus(spark, sample):
    query = queries.top_collocations
    assert_matches_sql(query(spark, sample), equivalent_sql(query), sample)
