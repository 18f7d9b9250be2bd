"""Test estimates and model results against exact values and held-out rows."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.plans.quality.checks import approx_key_profile
from tallyhouse.plans.sales.freight import PERCENTILES, approx_freight_percentiles
from tests.support import fetch_duckdb_rows, values


def roc_auc(predictions: list[tuple[float, int]]) -> float:
    negatives = sorted(score for score, label in predictions if label == 0)
    ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for s, label in predictions
        if label
    ]
    return sum(ranks) / (2 * len(ranks) * len(negatives))


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    profile = approx_key_profile(spark, source_dir).collect()
    assert len(profile) == 6
    for table, column, total_rows, null_rows, estimate in profile:
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        [(row_count, non_null_count, distinct_count)] = fetch_duckdb_rows(
            sql, source_dir
        )
        assert (total_rows, null_rows) == (row_count, row_count - non_null_count)
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_percentile_rank_error_is_within_half_a_percent(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    sql = "SELECT ship_country, list(freight) FROM trade_orders WHERE freight NOT NULL GROUP BY 1"
    freight_by_country = {
        country: sorted(amounts)
        for country, amounts in fetch_duckdb_rows(sql, source_dir)
    }
    estimates = {
        row.ship_country: row
        for row in approx_freight_percentiles(spark, source_dir).collect()
    }
    assert estimates.keys() == freight_by_country.keys()
    for country, amounts in freight_by_country.items():
        row, count = estimates[country], len(amounts)
        assert row[1:4] == (count, amounts[0], amounts[-1])
        for name, quantile in PERCENTILES.items():
            assert row[name] in amounts
            assert bisect_left(amounts, row[name]) <= (quantile + 0.005) * count
            assert bisect_right(amounts, row[name]) >= (quantile - 0.005) * count
