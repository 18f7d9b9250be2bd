"""Test report properties that row comparisons miss: sort order, views, warnings and lookups."""

from decimal import Decimal

import pytest

from tallyhouse.plans.adhoc_sql import register_sql_objects
from tallyhouse.plans.sales import freight, products, staff
from tallyhouse.plans.study import diagnosis
from tests.support import to_multiset, values


def test_status_report_is_sorted_by_participant_id(spark, sample):
    ids = [
        row.participant_id
        for row in diagnosis.gdm_status_report(spark, sample).collect()
    ]
    assert ids and ids == sorted(ids)


def test_ambiguous_category_name_logs_warning(spark, export, caplog):
    duplicate_categories = [
        {"lookup_id": key, "kind": "category", "name": "Beverages"} for key in (1, 2)
    ]
    source_dir = export(
        lookups=duplicate_categories, products=[{"product_id": 1, "category_id": 1}]
    )
    assert products.products_of_named_category(spark, source_dir).isEmpty()
    assert "Several categories are named 'Beverages'" in caplog.text


@pytest.mark.parametrize(
    "domestic, expected",
    [
        ([], [("all", 1), ("all", 2)]),
        ([1, 2], [("any", 1), ("all", 1)]),
        ([1, 5], [("any", 1)]),
    ],
)
def test_freight_above_usa_follows_sql_any_and_all_semantics(
    spark, export, domestic, expected
):
    shipments = [
        ("UK", 5),
        ("usa", None),
        (None, 9),
        *(("USA", amount) for amount in domestic),
    ]
    orders = [
        {
            "order_id": key,
            "ship_country": country,
            "freight": amount and Decimal(amount),
        }
        for key, (country, amount) in enumerate(shipments, start=1)
    ]
    result_df = freight.freight_above_usa(spark, export(trade_orders=orders))
    assert to_multiset(result_df, "quantifier", "order_id") == to_multiset(expected)


def test_sql_functions_and_views_match_dataframe_queries(spark, awkward):
    session = spark.newSession()
    register_sql_objects(session, awkward)

    stock_value_sql = (
        "SELECT DISTINCT product_id, stock_value(product_id) FROM product_updates"
    )
    result_df = session.sql(f"{stock_value_sql} WHERE product_id IS NOT NULL")
    assert to_multiset(result_df) == to_multiset(
        products.product_stock_value(spark, awkward)
    )

    existing_id = values(diagnosis.gdm_status_report(spark, awkward), "participant_id")[
        0
    ]
    for participant_id, expected_id in ((existing_id, existing_id), (404_404, None)):
        status_df = diagnosis.look_up_gdm_status(spark, awkward, participant_id).drop(
            "requested_id"
        )
        assert values(status_df, "participant_id") == [expected_id]
        assert to_multiset(
            session.sql(f"SELECT * FROM gdm_status({participant_id})")
        ) == to_multiset(status_df)

    territories_df = staff.employee_territory_view(spark, awkward)
    assert to_multiset(session.table(staff.TERRITORY_VIEW)) == to_multiset(
        territories_df
    )
    assert set(values(session.table("active_products"), "discontinued")) == {0}
