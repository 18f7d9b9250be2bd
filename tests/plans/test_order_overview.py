"""Test both order overview join strategies: with and without a hot order key."""

import pytest

from tallyhouse.operators.skew import KeySample
from tallyhouse.plans.sales.orders import order_overview
from tallyhouse.registry import equivalent_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize("is_hot", [False, True])
def test_both_join_strategies_match_sql(spark, awkward, monkeypatch, is_hot):
    monkeypatch.setattr(KeySample, "has_hot_key", lambda *_: is_hot)
    assert_matches_sql(
        order_overview(spark, awkward), equivalent_sql(order_overview), awkward
    )
