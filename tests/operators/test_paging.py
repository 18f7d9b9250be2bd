"""Test nth-key selection, pagination and top-N against a full sort in Python."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolation
from tallyhouse.operators import groups, ordering
from tallyhouse.operators.ordering import get_nth_key, pages
from tests.support import to_multiset, make_df

KEYS = random.Random(0).sample([*range(-50, 900), *(2**n for n in range(10, 63))], 1003)


@pytest.fixture(autouse=True)
def shallow_tops(monkeypatch):
    monkeypatch.setattr(ordering, "MAX_TOP_ROWS", 12)


@pytest.mark.parametrize("key_type, convert", [("bigint", int), ("string", str)])
def test_get_nth_key_returns_key_at_any_position(key_type, convert):
    keys = list(map(convert, KEYS))
    df = make_df(f"key {key_type}", zip(keys))
    actual = [get_nth_key(df, "key", position) for position in (1, 13, 500, 1003, 1004)]
    assert actual == [
        *(sorted(keys)[position - 1] for position in (1, 13, 500, 1003)),
        None,
    ]


@pytest.mark.parametrize(
    "first, last, size",
    [(1, 2, 5), (70, 70, 10), (101, 101, 10), (4, 30, 7), (9, 99, 100), (9, 9, 200)],
)
def test_pages_match_slices_of_sorted_rows(first, last, size):
    df = make_df("key bigint, note string", ((key, f"n{key}") for key in KEYS))
    numbered_rows = [
        (n // size + 1, n % size + 1, key, f"n{key}")
        for n, key in enumerate(sorted(KEYS))
    ]
    expected = numbered_rows[(first - 1) * size : last * size]
    assert to_multiset(pages(df, "key", first, last, size)) == to_multiset(expected)


def test_get_nth_key_rejects_duplicate_keys():
    with pytest.raises(ConstraintViolation):
        get_nth_key(make_df("key int", [(1,)] * 50), "key", 30)


def test_two_stage_top_n_matches_full_sort(monkeypatch):
    monkeypatch.setattr(groups, "HEATS", 3)
    df = make_df("kind int, key bigint", ((key % 2 or None, key) for key in KEYS))
    assert to_multiset(
        groups.top_n_per_group(df, "place", ["kind"], [F.desc("key")], 60)
    ) == to_multiset(
        (kind or None, key, rank)
        for kind in (0, 1)
        for rank, key in enumerate(
            sorted(k for k in KEYS if k % 2 == kind)[:-61:-1], start=1
        )
    )
