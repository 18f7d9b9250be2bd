"""Tests for BM25 search against a brute-force reference that scores every document for every item."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import k2_treap, lexical_search, queries
from tallyhouse.llm.k2_treap import (
    K2Treap,
    TopKResults,
    descend_best_first,
    encode_levels,
)
from tallyhouse.llm.lexical_search import Bm25Params, build_index, search
from tallyhouse.registry import equivalent_sql
from tests.llm.corpora import documents, make_edge_case_docs, generate_text
from tests.support import assert_matches_sql, to_multiset


def terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(docs, items, top, k1=8, b=90):
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def score(query_terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query_terms & counts.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        scores = [
            (doc_id, score(query_terms, counts)) for doc_id, counts in doc_term_counts
        ]
        scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(scores[:top], 1) if hit[1]
        )


def benchmark(items):
    return documents(items).withColumnRenamed("doc_id", "item_id")


def build_treap(grid):
    rows, columns = np.nonzero(grid)
    values, ranks = np.unique(grid[rows, columns], return_inverse=True)
    height = max(grid.shape).bit_length()
    return K2Treap(encode_levels(rows, columns, ranks, height), values, height)


def get_top_columns(grid, weights, top):
    results, (query, row) = TopKResults(len(weights), top), np.nonzero(weights)
    labels = np.arange(grid.shape[1])
    descend_best_first(
        build_treap(grid), labels, query, row, weights[query, row], results
    )
    return list(zip(results.query, results.score, results.label, strict=True))


EDGE_CASE_ITEMS = [
    *((n, generate_text(n, 3 * n)) for n in range(12)),
    *(
        (20, "ONE, two; one!"),
        (21, None),
        (22, "?!"),
        (23, "unheard"),
        (24, "TÖ \U0001f600"),
    ),
    *((25, "la"), (25, "la"), (25, "one"), (None, "ka"), (None, "lo_mi")),
]


@pytest.mark.parametrize("top", [1, 10])
def test_edge_case_ranking_matches_brute_force(top):
    docs = [
        *make_edge_case_docs(),
        (None, "one"),
        (None, "one"),
        (90, "ka_lo"),
        (90, "ka_lo"),
        (90, "la"),
    ]
    actual = search(build_index(documents(docs)), benchmark(EDGE_CASE_ITEMS), top)
    assert to_multiset(actual) == to_multiset(
        brute_force_bm25(docs, EDGE_CASE_ITEMS, top)
    )


def test_sharding_batching_and_index_persistence_preserve_results(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 3000)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", 500)
    monkeypatch.setattr(k2_treap, "RANGES_PER_ROUND", 1)
    ids = random.Random(0).sample(range(-500, 500), 300)
    docs = [(doc_id, generate_text(doc_id % 3 and doc_id, 30)) for doc_id in ids]
    build_index(documents(docs), Bm25Params(12, 75)).write.parquet(
        str(tmp_path / "index")
    )
    actual = search(
        spark.read.parquet(str(tmp_path / "index")), benchmark(EDGE_CASE_ITEMS)
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_bm25(docs, EDGE_CASE_ITEMS, 10, k1=12, b=75)
    )


def test_long_documents_and_items_are_not_truncated():
    long_text = f"{generate_text(1, 700_000)} finis"
    docs = [(1, long_text), (2, "finis"), (3, generate_text(2, 50))]
    items = [(1, "finis"), (2, long_text)]
    actual = search(build_index(documents(docs)), benchmark(items))
    assert to_multiset(actual) == to_multiset(brute_force_bm25(docs, items, 10))


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, None)], []), ([(1, "a")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_rows(docs, items):
    assert search(build_index(documents(docs)), benchmark(items)).collect() == []


def test_term_in_every_document_of_large_corpus_has_zero_idf():
    index = build_index(documents([(n, "la") for n in range(600)]))
    assert search(index, benchmark([(1, "la")])).collect() == []


@settings(deadline=None)
@given(st.integers(0, 999), st.integers(1, 40), st.integers(1, 70), st.integers(1, 5))
def test_best_first_search_finds_top_k_columns(seed, n_rows, n_columns, top):
    rng = np.random.default_rng(seed)
    grid = rng.integers(1, 6, (n_rows, n_columns)) * (
        rng.random((n_rows, n_columns)) < rng.random()
    )
    grid[0, 0] = 3
    weights = rng.integers(0, 3, (4, n_rows))
    assert get_top_columns(grid, weights, top) == [
        (query, scores[column], column)
        for query, scores in enumerate(weights @ grid)
        for column in np.argsort(-scores, kind="stable")[:top]
        if scores[column]
    ]


def test_upper_bounds_prune_most_of_the_grid(monkeypatch):
    grid = np.ones((2, 20_000), np.int64)
    path_counts = []
    original_halve = K2Treap.halve
    grid[:, 12_345] = 9

    def spy_halve(treap, paths, *args):
        path_counts.append(paths.shape[1])
        return original_halve(treap, paths, *args)

    monkeypatch.setattr(K2Treap, "halve", spy_halve)
    monkeypatch.setattr(k2_treap, "RANGES_PER_ROUND", 1)
    assert get_top_columns(grid, np.array([[1, 2]]), top=1) == [(0, 27, 12_345)]
    assert sum(path_counts) < grid.size / 100


def test_report_matches_sql_on_sample_corpus(spark, sample):
    query = queries.best_documents
    assert_matches_sql(query(spark, sample), equivalent_sql(query), sample)
