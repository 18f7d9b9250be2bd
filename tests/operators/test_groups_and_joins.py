import operator
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.groups import rows_of_largest_group, with_group_aggregates
from tallyhouse.operators.joins import look_up, cross_join_lookup
from tallyhouse.operators.quantifiers import compare_all, compare_any
from tallyhouse.operators.shaping import explode_labels
from tests.support import to_multiset, make_df, values

COMPARISONS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


@pytest.mark.parametrize("others", [[], [None], [1, None], [1, 9], [5, 5]], ids=str)
def test_quantifiers_follow_three_valued_logic(others):
    candidates = [None, 0, 1, 5, 9, 10]
    subquery_df = make_df("other int", zip(others))
    predicates, expected = {}, []
    quantifiers = [(any, compare_any), (all, compare_all)]
    for (symbol, python_op), (quantifier, compare) in product(
        COMPARISONS.items(), quantifiers
    ):
        label = f"{symbol} {quantifier.__name__}"
        predicates[label] = compare(F.col("value"), symbol, subquery_df)
        expected += [
            (label, value)
            for value in candidates
            if quantifier(
                None not in (value, other) and python_op(value, other)
                for other in others
            )
        ]
    evaluated_df = make_df("value int", zip(candidates)).withColumns(predicates)
    actual_df = explode_labels(
        evaluated_df, "test", {label: F.col(label) for label in predicates}
    )
    assert to_multiset(actual_df, "test", "value") == to_multiset(expected)


def test_group_aggregates_match_window_aggregates():
    df = make_df(
        "id int, team string",
        [(n % 70, [None, "a", str(n)][n % 3]) for n in range(300)],
    )
    actual_df = with_group_aggregates(df, ["team"], {"total": F.sum("id")})
    assert to_multiset(actual_df) == to_multiset(
        df.select("*", F.sum("id").over(Window.partitionBy("team")))
    )


@pytest.mark.parametrize(
    "keys, expected",
    [([2, 2, 1, 1, None, None], [1, 1]), ([1, None, None], []), ([], [])],
)
def test_largest_group_breaks_ties_by_key_and_never_matches_null(keys, expected):
    assert (
        values(rows_of_largest_group(make_df("key int", zip(keys)), "key"), "key")
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [100, 2])
def test_cross_join_returns_all_pairs_regardless_of_broadcast_threshold(
    monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "tallyhouse.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    ids = [1, 1, None]
    colours = ["red", "red", None, "blue", "green"]
    actual_df = cross_join_lookup(
        make_df("id int", zip(ids)), make_df("c string", zip(colours))
    )
    assert to_multiset(actual_df) == to_multiset(product(ids, colours))


def test_look_up_accepts_single_id_or_dataframe_of_ids():
    lookup_df = make_df("id bigint, name string", [(1, "a"), (2, "b")])
    assert to_multiset(look_up(lookup_df, "id", 2)) == to_multiset([(2, 2, "b")])
    assert to_multiset(look_up(lookup_df, "id", 9)) == to_multiset([(9, None, None)])
    ids_df = make_df("id bigint", [(1,), (1,), (9,), (None,)])
    assert to_multiset(look_up(lookup_df, "id", ids_df)) == to_multiset(
        [(1, 1, "a"), (9, None, None)]
    )
