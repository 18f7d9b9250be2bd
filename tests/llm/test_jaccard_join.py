"""Tests for the Jaccard join and connected components against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tallyhouse.llm.shingles import Similarity
from tallyhouse.llm.signature_tree import SignatureTree, find_candidate_pairs
from tests.llm.corpora import (
    HASH_COLLISION_TEXTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
)
from tests.support import to_multiset, make_df, values


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, percent=75):
    return {
        (b, a)
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def roots(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def assert_matches_brute_force(docs, width=5, percent=75):
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    root = roots(sets, find_similar_pairs(sets, percent))
    actual = near_duplicate_groups(documents(docs), Similarity(width, percent))
    assert to_multiset(actual) == to_multiset(
        (doc_id, len(sets[doc_id]), root[doc_id]) for doc_id in sets
    )


def make_borderline_docs():
    """Build clusters of texts that straddle the similarity threshold and the signature widths."""
    rng, texts = random.Random(0), []
    for cluster, size in enumerate([12, 36, 70, 135]):
        words = generate_text(cluster, size).split()
        texts += [
            replace_random_words(" ".join(words), n, rng.randint(0, 1 + size // 30))
            for n in range(40)
        ]
        texts += [" ".join(words[: rng.randint(size // 2, size)]) for _ in range(15)]
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.fixture
def crowded(monkeypatch):
    """Force small neighbourhoods to span many blocks and some of their tokens to count as frequent."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 6)
    monkeypatch.setattr(jaccard_join, "SAMPLED_SHARE", 0.2)


def test_edge_case_groups_match_brute_force():
    assert_matches_brute_force(
        [
            *make_edge_case_docs(),
            (100, generate_text(9, 200_000)),
            (101, generate_text(9, 160_000)),
        ]
    )


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 90)])
def test_finds_similar_pairs_across_blocks(crowded, width, percent):
    assert_matches_brute_force(make_borderline_docs(), width, percent)


def test_threshold_is_inclusive_and_grouping_is_transitive():
    words = generate_text(1, 60).split()
    chain = [(20 - n, " ".join(words[n : n + 11])) for n in range(12)]
    assert_matches_brute_force(
        [*chain, (30, " ".join(words[40:48])), (31, " ".join(words[40:47]))]
    )


@pytest.mark.parametrize("percent", [40, 75])
def test_join_returns_all_similar_pairs_of_distinct_texts(crowded, percent):
    docs = make_borderline_docs()
    min_id_by_text = {text: doc_id for doc_id, text in sorted(docs, reverse=True)}
    sets = {doc_id: shingles(text) for text, doc_id in min_id_by_text.items()}
    near_duplicates = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]), False)
        for a, b in find_similar_pairs(sets, percent)
    ]
    exact_duplicates = [
        (doc_id, min_id_by_text[text], 1.0, True)
        for doc_id, text in docs
        if doc_id not in sets
    ]
    assert to_multiset(
        similar_pairs(documents(docs), Similarity(5, percent))
    ) == to_multiset(near_duplicates + exact_duplicates)


def test_templated_pages_scale_linearly_without_missing_pairs(crowded, monkeypatch):
    def make_page(seed, body_words=26):
        return f"{generate_text(0, 130)} {generate_text(seed, body_words)}"

    row_counts = []
    original_block_pairs = jaccard_join._block_pairs

    def spy_block_pairs(members):
        pairs_df = original_block_pairs(members)
        row_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_block_pairs", spy_block_pairs)
    for count in (200, 400):
        near_duplicates = [(-1, make_page(1, 25)), (-2, make_page(2, 24))]
        assert_matches_brute_force(
            [*near_duplicates, *((n, make_page(n)) for n in range(1, count))]
        )
    assert 0 < row_counts[1] < 2.2 * row_counts[0]


def test_treats_duplicate_ids_as_one_document_and_keeps_null_ids():
    text = generate_text(1, 50)
    docs = documents(
        [
            (None, text),
            (1, text),
            (1, text),
            (2, text),
            (2, generate_text(2, 9)),
            (3, generate_text(2, 9)),
        ]
    )
    expected = [
        (None, 46, None),
        (1, 46, 1),
        (1, 46, 1),
        (2, 46, 1),
        (2, 5, 1),
        (3, 5, 1),
    ]
    assert to_multiset(near_duplicate_groups(docs)) == to_multiset(expected)
    deduplicated = drop_near_duplicates(docs)
    assert values(deduplicated, "doc_id") == [1, 1, None]
    assert_extra_columns_preserved(deduplicated)


def test_hash_collisions_do_not_merge_null_id_texts():
    actual = near_duplicate_groups(
        documents([(None, text) for text in HASH_COLLISION_TEXTS])
    )
    assert values(actual, "n_shingles") == [1, 2]


def test_empty_input_returns_no_rows():
    assert near_duplicate_groups(documents([])).collect() == []


def test_signature_tree_finds_all_similar_pairs_with_few_false_positives():
    rng = random.Random(0)
    sets = {
        n: set(rng.sample(range(n % 9 * 99, n % 9 * 99 + 24), rng.randint(17, 24)))
        for n in range(150)
    }
    bits = np.zeros((len(sets), 128), bool)
    for n, tokens in sets.items():
        bits[n, [random.Random(token).randrange(128) for token in tokens]] = True
    sizes = np.array([len(tokens) for tokens in sets.values()])
    tree = SignatureTree(
        np.packbits(bits, axis=1).view(np.uint64), sizes, np.arange(len(sets))
    )
    candidates = [
        (max(a, b), min(a, b))
        for a, b, _ in zip(*find_candidate_pairs(tree, tree, 75), strict=True)
    ]
    assert find_similar_pairs(sets) <= set(candidates)
    assert len(candidates) == len(set(candidates)) < 2 * len(find_similar_pairs(sets))


def test_connected_components_of_long_chain_and_random_graph():
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(tuple(rng.choices(range(100, 300), k=2)) for _ in range(120)),
    ]
    expected = [pair for pair in roots(range(300), edges).items() if pair[0] != pair[1]]
    assert to_multiset(
        connected_components(make_df("a long, b long", edges))
    ) == to_multiset(expected)
