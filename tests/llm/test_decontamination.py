"""Test decontamination against a brute-force alignment of every passage with every text."""

import random

import pyarrow as pa
import pytest

from tallyhouse.llm import decontamination, qgram_filter, queries
from tallyhouse.llm.decontamination import drop_contaminated, with_contamination
from tallyhouse.llm.qgram_filter import ItemIndex, MatchRule
from tests.llm.corpora import (
    HASH_COLLISION_TEXTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import to_multiset, fetch_duckdb_rows, executed_plan, make_df, values


def fewest_edits(passage, text):
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (passage_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def add_typos(text, rng, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "d", "cb"]) + text[pos + 1 :]
    return text


def benchmark(items):
    return make_df("item_id long, text string", items)


@pytest.mark.parametrize("options, step", [({}, 1), ({"stride": 5}, 5)])
@pytest.mark.parametrize("hits_at_once", [50, 1 << 19])
def test_qgram_filter_has_no_false_negatives(monkeypatch, hits_at_once, options, step):
    def generate_letters(count):
        return "".join(rng.choices("abcdé", k=count))

    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    rule = MatchRule(passage_chars=24, max_edits=4, min_chars=10, q=4, **options)
    items = [
        generate_letters(12),
        generate_letters(24),
        generate_letters(37),
        "ab" * 15,
    ]
    texts = [
        generate_letters(rng.randrange(30))
        + add_typos(rng.choice(items), rng, n % 9)
        + generate_letters(n % 3)
        for n in range(150)
    ]
    expected = []
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            passages = {
                item[-24:],
                *(item[n : n + 24] for n in range(0, len(item) - 24, step)),
            }
            edits = min(fewest_edits(passage, text) for passage in passages)
            if edits <= min(len(item), 24) // 6:
                expected.append([t, i, edits])
    assert 50 < len(expected) < 140
    assert (
        ItemIndex(pa.array(items), rule).search(pa.array(texts)).T.tolist() == expected
    )


@pytest.mark.parametrize("edits", [0, 5, 7, 8])
def test_excerpt_matches_up_to_max_edits_at_every_offset(edits):
    # The item and its corrupted excerpts are synthetic.
    item = "".join(random.Random(1).choices("abcdefghijklmnop", k=200))
    excerpts = [list(item[start : start + 80]) for start in range(121)]
    for excerpt in excerpts:
        excerpt[8 : 8 + 9 * edits : 9] = "z" * edits
    texts = pa.array(["".join(excerpt) for excerpt in excerpts])
    expected = [[n, 0, edits] for n in range(121)] if edits <= 7 else []
    index = ItemIndex(pa.array([item]), decontamination.DEFAULT_MATCH_RULE)
    assert index.search(texts).T.tolist() == expected


def test_detects_exact_partial_and_fuzzy_matches_and_keeps_clean_rows():
    item = generate_text(1, 50)
    short_item = generate_text(2, 8)
    filler = generate_text(3, 200_000)
    benchmark_df = benchmark(
        [
            (1, item),
            (1, item),
            (2, short_item),
            (3, None),
            (4, ""),
            (5, "k"),
            (None, generate_text(4, 30)),
        ]
    )
    leaks = {
        1: (f"{filler} {item}", (1,)),
        2: (item.upper().replace(" ", ",\n "), (1,)),
        3: (f"{replace_random_words(item, 0, 2)} and {short_item}", (1, 2)),
        4: (f"{generate_text(5, 40)} {item[100:190]}", (1,)),
        None: (generate_text(4, 30), ()),
    }
    clean_docs = [
        (6, None),
        (7, ""),
        (8, "?!"),
        (9, filler),
        (10, item[:45]),
        (11, item[45:90]),
        (7, ""),
    ]
    docs_df = documents(
        [(doc_id, text) for doc_id, (text, _) in leaks.items()] + clean_docs,
        partitions=1,
    )
    expected = [(doc_id, True, ids) for doc_id, (_, ids) in leaks.items()]
    expected += [(doc_id, False, ()) for doc_id, _ in clean_docs]
    assert to_multiset(
        with_contamination(docs_df, benchmark_df), "doc_id", "contaminated", "item_ids"
    ) == to_multiset(expected)
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert values(decontaminated_df, "doc_id") == sorted(
        doc_id for doc_id, _ in clean_docs
    )
    assert_extra_columns_preserved(decontaminated_df)


@pytest.mark.parametrize("scan_bytes, one_scan", [(500, False), (5000, True)])
def test_large_benchmark_is_searched_in_blocks(monkeypatch, scan_bytes, one_scan):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 900)
    monkeypatch.setattr(decontamination, "SCAN_BYTES", scan_bytes)
    items = [(n, generate_text(n, 20)) for n in range(9)]
    docs_df = documents([*items, (9, " ".join(text for _, text in items))])
    expected = [*((n, [n], 0) for n in range(9)), (9, list(range(9)), 0)]
    result_df = with_contamination(docs_df, benchmark(items))
    assert to_multiset(result_df, "doc_id", "item_ids", "fewest_edits") == to_multiset(
        expected
    )
    assert ("Join" not in executed_plan(result_df)) == one_scan


def test_exact_match_skips_remaining_alignments(monkeypatch):
    original_verify = ItemIndex._verify
    alignment_counts = []

    def verify_spy(index, texts, band, item, start):
        alignment_counts.append(len(item))
        return original_verify(index, texts, band, item, start)

    monkeypatch.setattr(ItemIndex, "_verify", verify_spy)
    index = ItemIndex(pa.array(["0 " * 60]), decontamination.DEFAULT_MATCH_RULE)
    matches = index.search(pa.array(["0 " * 50_000, "0 " * 20 + "1 " + "0 " * 20]))
    assert matches.T.tolist() == [[0, 0, 0], [1, 0, 1]] and sum(alignment_counts) < 5000


def test_short_items_require_exact_whole_word_match():
    items = ["Who wrote Moby Dick?", "谁写了白鲸这本书", "Why?", "why", "7"]
    expected_by_text = {
        "Tell me: who wrote  moby-dick": [0],
        "Who wrote Moby Duck? Who wrote Moby Dickens?": [],
        "请问谁写了白鲸这本书呢": [1],
        "7 times, WHY": [2, 3, 4],
        "anywhy 17": [],
        "": [],
    }
    matches = ItemIndex(pa.array(items), decontamination.DEFAULT_MATCH_RULE).search(
        pa.array(list(expected_by_text))
    )
    assert matches.T.tolist() == [
        [t, i, 0]
        for t, item_indices in enumerate(expected_by_text.values())
        for i in item_indices
    ]


def test_hash_collision_does_not_merge_docs_with_null_ids(monkeypatch):
    monkeypatch.setattr(decontamination, "SCAN_BYTES", 100)
    docs_df = documents([(None, text) for text in HASH_COLLISION_TEXTS])
    result_df = with_contamination(
        docs_df, benchmark([(n, HASH_COLLISION_TEXTS[0]) for n in range(4)])
    )
    assert to_multiset(result_df, "text", "item_ids") == to_multiset(
        zip(HASH_COLLISION_TEXTS, ([0, 1, 2, 3], []), strict=True)
    )


def test_handles_empty_corpus_or_benchmark():
    rows = [(1, generate_text(1, 30))]
    assert drop_contaminated(documents([]), benchmark(rows)).collect() == []
    assert values(drop_contaminated(documents(rows), benchmark([])), "doc_id") == [1]


def test_finds_all_verbatim_leaks_in_sample_corpus(spark, sample):
    exact_matches = fetch_duckdb_rows(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
        sample,
    )
    rows = queries.benchmark_leaks(spark, sample).collect()
    matches = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert (
        exact_matches
        and set(exact_matches) <= matches
        and len(matches) < 1.5 * len(exact_matches)
    )
