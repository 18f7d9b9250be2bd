import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordering
from tests.support import to_multiset, make_df

SORT_ORDERS = {"by id": ["id"], "by time": ["at", "id"], "by text": ["label", "id"]}


@pytest.fixture(scope="module")
def events():
    """Return events with sparse ids, tied timestamps, a hot key, a null key and many nulls."""
    rng = random.Random(7)
    rows = [
        (
            n**5,
            rng.choice(["hot", "hot", None, str(rng.randrange(150))]),
            rng.choice(
                [None, datetime(2016, 1, 1) + timedelta(microseconds=rng.randrange(90))]
            ),
            rng.choice([None, "", "a", "B", "é", "🙂", 'q"\\']),
            rng.choice([None, None, None, n]) if not 200 < n < 600 else None,
        )
        for n in range(-300, 1200)
    ]
    rng.shuffle(rows)
    return make_df(
        "id bigint, owner string, at timestamp_ntz, label string, value int", rows
    )


@pytest.fixture(
    params=[
        (partition_by, order_name)
        for partition_by in ([], ["owner"])
        for order_name in SORT_ORDERS
    ],
    ids=str,
)
def sequence(request):
    partition_by, order_name = request.param
    return (
        SORT_ORDERS[order_name],
        partition_by,
        Window.partitionBy(*partition_by).orderBy(*SORT_ORDERS[order_name]),
    )


def test_row_numbers_match_native_window(events, sequence):
    order_by, partition_by, window = sequence
    expected_df = events.withColumn("n", F.row_number().over(window) + 10)
    assert to_multiset(
        ordering.with_row_number(events, "n", order_by, partition_by, after=10)
    ) == to_multiset(expected_df)


def test_running_totals_match_native_window(events, sequence):
    order_by, partition_by, window = sequence
    totals = {"rows": F.lit(1), "sum": F.zeroifnull("value")}
    expected_df = events.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )
    assert to_multiset(
        ordering.with_running_totals(events, totals, order_by, partition_by)
    ) == to_multiset(expected_df)


def test_lag_and_lead_match_native_window(events, sequence):
    order_by, partition_by, window = sequence
    expected_df = events.select(
        "*", F.lag("value").over(window), F.lead("value").over(window)
    )
    assert to_multiset(
        ordering.with_lag_and_lead(events, "value", order_by, partition_by)
    ) == to_multiset(expected_df)


def test_previous_non_null_forward_fills_across_all_null_ranges(events, sequence):
    order_by, partition_by, window = sequence
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events.select(
        "*", F.last("value", ignorenulls=True).over(preceding_window)
    )
    assert to_multiset(
        ordering.with_previous_non_null(
            events, "x", F.col("value"), order_by, partition_by
        )
    ) == to_multiset(expected_df)


def test_split_keys_do_not_affect_result(events, monkeypatch):
    expected = to_multiset(ordering.with_row_number(events, "n", ["id"]))
    unsorted_keys = ['{"position": 99}', '{"position": -5}', "{}"]
    monkeypatch.setattr(ordering, "_split_keys", lambda _: unsorted_keys)
    assert to_multiset(ordering.with_row_number(events, "n", ["id"])) == expected


def test_single_column_ordering_sorts_nulls_first():
    df = make_df("id int, value string", [(2, "c"), (None, "a"), (1, "b")])
    lag_lead_df = ordering.with_lag_and_lead(df, "value", ["id"])
    assert to_multiset(
        lag_lead_df, "previous_value", "value", "next_value"
    ) == to_multiset([(None, "a", "b"), ("a", "b", "c"), ("b", "c", None)])
    previous_df = ordering.with_previous_non_null(df, "latest", F.col("value"), ["id"])
    assert to_multiset(previous_df) == to_multiset(lag_lead_df.drop("next_value"))


def test_nulls_last():
    df = make_df("name string", [(None,), ("b",), ("",)])
    numbered_df = ordering.with_row_number(df, "n", ordering.nulls_last("name"))
    assert to_multiset(numbered_df) == to_multiset([("", 1), ("b", 2), (None, 3)])


@pytest.mark.parametrize(
    "first, last, size", [(1, 2, 10), (3, 3, 4), (2, 9, 10), (5, 6, 10)]
)
def test_pages_match_slices_of_sorted_keys(first, last, size):
    keys = [n * n for n in range(25)]
    numbered_rows = [(n // size + 1, n % size + 1, key) for n, key in enumerate(keys)]
    actual_df = ordering.pages(
        make_df("id int", zip(reversed(keys))), "id", first, last, size
    )
    assert to_multiset(actual_df) == to_multiset(
        numbered_rows[(first - 1) * size : last * size]
    )


def test_sort_skewed_orders_rows_and_preserves_duplicates():
    rows = [(3, "x")] * 10 + [(2, None)] * 101 + [(1, "y"), (2, "z"), (None, "w")]
    sorted_rows = ordering.sort_skewed(
        make_df("id int, note string", rows), ["id"]
    ).collect()
    assert to_multiset(sorted_rows) == to_multiset(rows)
    assert [row.id for row in sorted_rows] == [None, 1, *[2] * 102, *[3] * 10]
