"""Renumbering orders, the price history, and reports delivered in order."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.plans.deliveries import deliver_reports, read_in_order
from tallyhouse.plans.maintenance.order_feed import ORDER_SEQUENCE, insert_orders
from tallyhouse.plans.maintenance.price_audit import PRICE_AUDIT, apply_staged_prices
from tallyhouse.plans.maintenance.price_periods import build_price_history, prices_as_of
from tallyhouse.plans.maintenance.renumbering import ORPHANED_LINES, renumber_orders
from tests.plans.test_loads import make_feed_row
from tests.support import to_multiset, make_input_df, staged, values


def test_orders_are_renumbered_once_and_inserts_continue_the_sequence(
    warehouse_of, stopped
):
    days = {100: None, 110: date(2016, 7, 2), 5: date(2016, 7, 2), 9: date(2016, 7, 1)}
    lines = [{"order_id": key, "product_id": key} for key in (100, 110, 110, 120)]
    warehouse = warehouse_of(
        trade_orders=[
            {"order_id": n, "order_date": day, "ship_via": n} for n, day in days.items()
        ],
        order_details=lines,
    )
    with stopped():
        renumber_orders(warehouse, "run", start=100, step=10)
    assert not warehouse.newest().tables
    for _ in range(2):
        renumber_orders(warehouse, "run", start=100, step=10)

    orders = to_multiset(warehouse.read("trade_orders"), "order_id", "ship_via")
    assert orders == to_multiset([(100, 9), (110, 5), (120, 110), (130, 100)])
    moved = to_multiset(warehouse.read("order_details"), "order_id", "product_id")
    assert moved == to_multiset([(130, 100), (120, 110), (120, 110)])
    assert to_multiset(warehouse.read(ORPHANED_LINES)) == to_multiset(
        make_input_df("order_details", lines[3:])
    )
    assert (
        warehouse.read("trade_orders").dtypes
        == warehouse.read_source("trade_orders").dtypes
    )
    assert warehouse.newest().marks[ORDER_SEQUENCE] == {"next": 140, "step": 10}

    feed = [make_feed_row(1), make_feed_row(2, order_id=143), make_feed_row(3)]
    insert_orders(warehouse, make_input_df("order_feed", feed))
    assert values(warehouse.read("trade_orders"), "order_id")[4:] == [143, 150, 160]


def test_the_audit_table_gives_each_price_its_period(warehouse_of):
    warehouse = warehouse_of(
        products=[{"product_id": 1, "unit_price": 5}, {"product_id": 2}]
    )
    prices = [(1, 5), (2, 9), (2, 6), (3, None), (4, None), (5, 5)]
    updates = [
        staged(n, 1, hour, unit_price=price) for n, (hour, price) in enumerate(prices)
    ]
    apply_staged_prices(
        warehouse, make_input_df("product_updates", [*updates, staged(9, 404)])
    )
    opening = warehouse.read_source("products")
    audit = warehouse.read(PRICE_AUDIT)
    two, three, five = (datetime(2016, 7, 1, hour) for hour in (2, 3, 5))
    assert to_multiset(build_price_history(warehouse, opening, audit)) == to_multiset(
        [
            (1, 1, 5, None, two, None),
            (1, 2, 6, two, three, 2),
            (1, 3, None, three, five, 3),
            (1, 4, 5, five, None, 5),
            (2, 1, None, None, None, None),
        ]
    )
    for moment, price in [
        (datetime(1990, 1, 1), 5),
        (two, 6),
        (three, None),
        (datetime.max, 5),
    ]:
        assert to_multiset(prices_as_of(warehouse, moment)) == to_multiset(
            [(1, price), (2, None)]
        )


def test_a_plain_reader_gets_the_reports_in_order(warehouse_of, stopped):
    ids, due = range(-500, 1500), date(2015, 1, 1)
    results = [
        {"participant_id": n, "edd_v1": day} for day in (None, due) for n in ids[::-1]
    ]
    warehouse = warehouse_of(
        study_enrolment=[{"participant_id": n, "us_edd": due} for n in ids],
        study_results=results + [{"participant_id": 7}] * 4000,
    )
    with stopped():
        deliver_reports(warehouse, "run", file_bytes=4000)
    due_dates, hierarchy = deliver_reports(warehouse, "run", file_bytes=4000)
    assert deliver_reports(warehouse.newest(), "run") == [due_dates, hierarchy]

    files = [pq.read_table(file) for file in sorted(Path(due_dates).glob("*.parquet"))]
    read = [
        (r["participant_id"], r["date_difference"])
        for f in files
        for r in f.to_pylist()
    ]
    assert read == [
        (n, gap) for n in ids for gap in [0, None] + [None] * 4000 * (n == 7)
    ]
    assert max(map(len, files)) < 2000
    numbered = read_in_order(warehouse, "due_dates")
    assert to_multiset(numbered, "row_no", "participant_id") == to_multiset(
        enumerate((n for n, _ in read), 1)
    )
    assert read_in_order(warehouse, "hierarchy").isEmpty()
