"""Tests for substring and suffix-array deduplication against a brute-force sliding-window scan."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, repeats
from tallyhouse.llm.arrays import HashLookup
from tallyhouse.llm.fm_index import SEPARATOR, FmIndex
from tallyhouse.llm.substring_dedup import dedup_substrings
from tallyhouse.llm.suffix_dedup import dedup_by_suffix_array
from tallyhouse.llm.suffix_sort import SuffixArray
from tests.llm.corpora import (
    HASH_COLLISION_TEXTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
)
from tests.support import to_multiset, fetch_duckdb_rows

BY_WORDS = (dedup_substrings, bytes.split)
BY_BYTES = (dedup_by_suffix_array, bytes)
PARAMETRIZE_METHODS = pytest.mark.parametrize(
    "method, width", [(BY_WORDS, 20), (BY_BYTES, 100)], ids=["words", "bytes"]
)


def brute_force_remove_repeats(docs, tokenize, width):
    """Yield each document's ID, token count, removed count, removed spans and retained tokens."""
    seen = set()
    for doc_id, text in sorted(docs):
        tokens = tuple(tokenize((text or "").encode()))
        removed = [False] * (len(tokens) + 1)
        for start in range(len(tokens) - width + 1):
            if (window_hash := hash(tokens[start : start + width])) in seen:
                removed[start : start + width] = [True] * width
            seen.add(window_hash)
        boundaries = [i for i in range(len(removed)) if removed[i] != removed[i - 1]]
        spans = tuple(zip(boundaries[::2], boundaries[1::2], strict=True))
        retained = tuple(
            token
            for token, is_removed in zip(tokens, removed, strict=False)
            if not is_removed
        )
        yield doc_id, len(tokens), sum(removed), spans, retained


def assert_matches_brute_force(method, docs, width, partitions=3):
    dedup, tokenize = method
    result = dedup(documents(docs, partitions), width)
    actual = []
    for doc_id, *_, retained, size, n_removed, spans in result.collect():
        retained = retained.encode() if isinstance(retained, str) else bytes(retained)
        actual.append(
            (
                doc_id,
                size,
                n_removed,
                tuple(map(tuple, spans)),
                tuple(tokenize(retained)),
            )
        )
    assert sorted(actual) == list(brute_force_remove_repeats(docs, tokenize, width))
    return result


@PARAMETRIZE_METHODS
def test_edge_case_dedup_matches_brute_force(method, width):
    assert_extra_columns_preserved(
        assert_matches_brute_force(method, make_edge_case_docs(), width)
    )


@pytest.mark.parametrize("method", [BY_WORDS, BY_BYTES], ids=["words", "bytes"])
@pytest.mark.parametrize("width", [1, 9])
def test_short_windows_over_small_alphabet(method, width):
    rng = random.Random(width)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(40)]
    assert_matches_brute_force(method, docs, width)


@PARAMETRIZE_METHODS
def test_extending_and_salting_hot_keys_preserves_results(monkeypatch, method, width):
    original_hot_cores = repeats._hot_cores
    salt_counts = []

    def spy_hot_cores(*args):
        result = original_hot_cores(*args)
        salt_counts.extend(result[1])
        return result

    monkeypatch.setattr(repeats, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(repeats, "HOT_SIGHTINGS", 4)
    monkeypatch.setattr(repeats, "_hot_cores", spy_hot_cores)
    base = generate_text(1, 90)
    shared_line = generate_text(2, 13)
    texts = [
        [
            base,
            replace_random_words(base, n, 2),
            f"{generate_text(n, 25)} {shared_line} {n % 3} {generate_text(n + 999, 25)}",
        ]
        for n in range(70)
    ]
    assert_matches_brute_force(
        method, list(enumerate(sum(texts, []))), width, partitions=8
    )
    assert min(salt_counts) == 0 and max(salt_counts) > 1


@PARAMETRIZE_METHODS
def test_each_salt_emits_one_row_per_shuffle_key_for_varied_passages(
    monkeypatch, method, width
):
    original_search_shards = repeats._search_shards
    max_rows_per_key = []

    def spy_search_shards(passages, *args):
        max_rows_per_key.append(max(to_multiset(passages, "core", "salt").values()))
        return original_search_shards(passages, *args)

    three_salts_per_core = HashLookup(np.empty(0, np.int64)), np.array([3])
    monkeypatch.setattr(repeats, "_hot_cores", lambda *_: three_salts_per_core)
    monkeypatch.setattr(repeats, "_search_shards", spy_search_shards)
    docs = [
        (
            n,
            f"{generate_text(n, 12)} {generate_text(0, 30)} {generate_text(n + 999, 12)}",
        )
        for n in range(1, 120)
    ]
    assert_matches_brute_force(method, docs, width, partitions=8)
    assert (
        max_rows_per_key[0] > 20
        and len(max_rows_per_key) == 3
        and max(max_rows_per_key[1:]) <= 3
    )


def test_near_duplicates_do_not_emit_one_row_per_window(monkeypatch):
    original_search_shards = repeats._search_shards
    input_sizes = []

    def spy_search_shards(passages, *args):
        input_sizes.append(passages.selectExpr("count(*)", "sum(windows)").first())
        return original_search_shards(passages, *args)

    three_salts_per_core = HashLookup(np.empty(0, np.int64)), np.array([3])
    monkeypatch.setattr(repeats, "_hot_cores", lambda *_: three_salts_per_core)
    monkeypatch.setattr(repeats, "_search_shards", spy_search_shards)
    docs = [(n, replace_random_words(generate_text(0, 150), n, 2)) for n in range(100)]
    assert_matches_brute_force(BY_BYTES, docs, 100, partitions=8)
    assert input_sizes and all(
        n_rows < n_windows / 4 for n_rows, n_windows in input_sizes
    )


@PARAMETRIZE_METHODS
def test_text_longer_than_chunk_is_fully_searched(method, width):
    long_text = generate_text(1, 200_000)
    assert_matches_brute_force(
        method, [(2, f"{long_text} {long_text[:900]}"), (1, long_text[-700:])], width
    )


@PARAMETRIZE_METHODS
def test_treats_duplicate_rows_as_one_document_and_sorts_null_ids_last(method, width):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    docs = documents(
        [(None, text), (7, text), (7, text), (7, text), (7, other_text)], partitions=2
    )
    result = method[0](docs, width)
    assert to_multiset(result.selectExpr("doc_id", "n_removed > 0")) == {
        (7, False): 4,
        (None, True): 1,
    }


@pytest.mark.parametrize(
    "method, width, removed", [(BY_WORDS, 20, 44), (BY_BYTES, 100, 132)]
)
def test_hash_collisions_do_not_merge_null_id_texts(method, width, removed):
    docs = documents([(None, text) for text in HASH_COLLISION_TEXTS], partitions=1)
    assert docs.selectExpr("hash(text)").distinct().count() == 1
    assert to_multiset(method[0](docs, width), "n_removed") == to_multiset(
        [(0,), (removed,)]
    )


@PARAMETRIZE_METHODS
def test_empty_input_returns_no_rows(method, width):
    assert method[0](documents([]), width).collect() == []


def test_repeated_bytes_report_matches_brute_force_on_sample_corpus(spark, sample):
    docs = fetch_duckdb_rows("SELECT doc_id, text FROM documents", sample)
    expected = [
        (
            doc_id,
            size,
            n_removed,
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, size, n_removed, spans, retained in brute_force_remove_repeats(
            docs, bytes, 100
        )
    ]
    assert to_multiset(queries.repeated_bytes(spark, sample)) == to_multiset(expected)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20]), max_size=30),
    st.integers(1, 60),
)
def test_deep_shallow_sort_is_stable_and_lexicographic(parts, length):
    text = b"".join(parts)
    windows = [text[start : start + length] for start in range(len(text) - length + 1)]
    suffix_array = SuffixArray(
        np.frombuffer(text, np.uint8),
        np.arange(len(windows)),
        np.full(len(windows), length),
    )
    assert suffix_array.order.tolist() == sorted(
        range(len(windows)), key=windows.__getitem__
    )
    assert suffix_array.is_repeat().tolist() == [
        window in windows[:n] for n, window in enumerate(windows)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=90),
    st.lists(st.integers(1, 3), min_size=1),
    st.integers(1, 7),
)
def test_matching_statistics_agree_with_brute_force(text, stream, depth):
    def find_occurrences(pattern):
        return [n for n in range(len(text)) if text[n : n + len(pattern)] == pattern]

    text = [*text, 3, SEPARATOR]
    index = FmIndex(np.array(text, np.int32), depth)
    lengths, rows = index.matching_statistics(
        np.array(stream), np.array([0]), np.array([len(stream)])
    )
    for start, length in enumerate(lengths):
        candidate_lengths = range(min(depth, len(stream) - start) + 1)
        assert length == max(
            n
            for n in candidate_lengths
            if len(find_occurrences(stream[start : start + n])) > 1
        )
        if length == depth:
            assert (
                index.first_occurrence(rows[start])
                == find_occurrences(stream[start : start + depth])[0]
            )
