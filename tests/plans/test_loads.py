"""Test the jobs that load new rows into a warehouse."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaMismatch
from tallyhouse.operators.constraints import enforce_constraints, find_orphan_keys
from tallyhouse.plans.maintenance.database_load import (
    load_rejection_reasons,
    load_sales_database,
)
from tallyhouse.plans.maintenance.order_feed import (
    CODED_FEED,
    insert_orders,
    retype_customer_codes,
)
from tallyhouse.plans.maintenance.tasks import TASKS, assign_tasks, task_counts
from tallyhouse.plans.sales_rules import FOREIGN_KEYS, TABLE_CONSTRAINTS, loaded_parent
from tallyhouse.plans.steps import rejected
from tallyhouse.plans.study.infants import INFANTS, insert_infants
from tests.support import to_multiset, make_df, make_input_df, values


def make_feed_row(feed_id: int, **overrides) -> dict:
    dates = dict.fromkeys(("order_date", "required_date", "shipped_date"), "2016-07-01")
    return {
        "feed_id": feed_id,
        "received_at": datetime(2016, 7, 1),
        **dates,
        **overrides,
    }


def test_database_load_is_atomic_idempotent_and_enforces_constraints(
    warehouse, stopped
):
    with stopped():
        load_sales_database(warehouse)
    assert not warehouse.newest().tables

    load_sales_database(warehouse)
    loaded_rows = {
        table: to_multiset(warehouse.read(table)) for table in warehouse.tables
    }
    for table, constraints in TABLE_CONSTRAINTS.items():
        assert loaded_rows[table]
        enforce_constraints(warehouse.read(table), constraints)
    for foreign_key in FOREIGN_KEYS:
        parent_df = warehouse.read(loaded_parent(foreign_key))
        assert find_orphan_keys(
            warehouse.read(foreign_key.table), foreign_key, parent_df
        ).isEmpty()

    source_df = warehouse.read_source("order_details")
    rejections = warehouse.read(rejected("order_details")).collect()
    rejected_rows = to_multiset(
        row[:-2] for row in rejections for _ in range(row.copies)
    )
    assert loaded_rows["order_details"] + rejected_rows == to_multiset(source_df)
    assert warehouse.read("order_details").dtypes == source_df.dtypes
    expected_reasons = {
        "repeated_row",
        "conflicting_key",
        "unknown:order_id",
        "unknown:product_id",
    }
    assert {row.reason for row in rejections} == expected_reasons

    load_sales_database(warehouse)
    assert {
        table: to_multiset(warehouse.read(table)) for table in warehouse.tables
    } == loaded_rows


def test_load_fails_on_missing_column(warehouse_of):
    warehouse = warehouse_of()
    make_df("order_id bigint", [(1,)]).write.parquet(
        f"{warehouse.source}/trade_orders.parquet", mode="overwrite"
    )
    with pytest.raises(SchemaMismatch, match="customer_id"):
        load_sales_database(warehouse)


def test_feed_rows_are_inserted_exactly_once_with_stable_ids(warehouse_of, stopped):
    warehouse = warehouse_of(trade_orders=[{"order_id": 7, "ship_country": "Spain"}])
    first_batch = [
        make_feed_row(2),
        make_feed_row(1, freight=" 1.005"),
        make_feed_row(3, order_id=7, freight=" 2 "),
    ]
    with stopped():
        insert_orders(warehouse, make_input_df("order_feed", first_batch))
    assert values(warehouse.newest().read("trade_orders"), "order_id") == [7]

    insert_orders(warehouse, make_input_df("order_feed", first_batch))
    second_batch = [make_feed_row(0), make_feed_row(4, order_id=10249)]
    insert_orders(warehouse, make_input_df("order_feed", first_batch + second_batch))
    assert to_multiset(
        warehouse.read("trade_orders"), "order_id", "freight", "ship_country"
    ) == to_multiset(
        [
            (7, None, "Spain"),
            (10248, Decimal("1.01"), None),
            (10249, None, None),
            (10250, None, None),
        ]
    )
    rejected_df = warehouse.read(rejected("order_feed"))
    assert to_multiset(rejected_df.drop("outcome")) == to_multiset(
        make_input_df("order_feed", [first_batch[2], second_batch[1]])
    )
    assert values(rejected_df, "outcome") == ["duplicate_key"] * 2


def test_retyping_pads_short_customer_codes_and_rejects_long_ones(warehouse):
    rows = [
        make_feed_row(1, customer_id="AB"),
        make_feed_row(2),
        make_feed_row(3, customer_id="TOO LONG "),
    ]
    retype_customer_codes(warehouse, make_input_df("order_feed", rows * 2))
    valid_rows = [make_feed_row(1, customer_id="AB   "), rows[1]]
    assert to_multiset(warehouse.read(CODED_FEED)) == to_multiset(
        make_input_df("order_feed", valid_rows)
    )
    assert to_multiset(warehouse.read(rejected(CODED_FEED))) == to_multiset(
        make_input_df("order_feed", rows[2:])
    )


def test_task_ids_increment_across_runs_and_reruns_are_idempotent(warehouse, stopped):
    schema = "request_id int, employee_id int, task_name string"
    run_date = date(2016, 7, 1)
    monday_df = make_df(schema, [(9, None, "b"), (4, 5, "a")])
    tuesday_df = make_df(schema, [(1, 5, "c"), (2, None, "d"), (3, 6, "e")])
    assert assign_tasks(warehouse, monday_df, "monday", run_date) == 2
    with stopped():
        assign_tasks(warehouse, tuesday_df, "tuesday", run_date)
    assert assign_tasks(warehouse, monday_df, "monday", run_date) == 2
    assert assign_tasks(warehouse, tuesday_df, "tuesday", run_date) == 5

    assert warehouse.read(TASKS).columns == [
        "task_id",
        "employee_id",
        "task_name",
        "assigned_date",
    ]
    assert to_multiset(task_counts(warehouse)) == to_multiset(
        [
            (1, 5, "a", run_date, 2, 1),
            (2, None, "b", run_date, 2, 1),
            (3, 5, "c", run_date, 5, 2),
            (4, None, "d", run_date, 5, 2),
            (5, 6, "e", run_date, 5, 1),
        ]
    )


def test_task_assigned_date_defaults_to_today(warehouse):
    assign_tasks(
        warehouse, make_df("request_id int, task_name string", [(1, "a")]), "run"
    )
    assert (
        warehouse.read(TASKS)
        .filter(F.col("assigned_date") >= F.current_date() - 1)
        .count()
        == 1
    )


def test_infant_insert_evolves_schema_without_rewriting_table(warehouse):
    warehouse.commit(
        {INFANTS: make_df("participant_id bigint, apgar_1_min int", [(1, 9)])}
    )
    [original_folder] = warehouse.tables[INFANTS].folders
    notes = [
        (2, " null "),
        (2, " null "),
        (3, "{'a': 1}"),
        (4, ""),
        (5, None),
        (6, "1 2"),
    ]
    for _ in range(2):
        insert_infants(
            warehouse, make_df("participant_id int, sample_data string", notes), "run"
        )

    assert original_folder in warehouse.tables[INFANTS].folders
    assert to_multiset(warehouse.read(INFANTS)) == to_multiset(
        [(1, 9, None), (2, None, " null "), (2, None, " null "), (5, None, None)]
    )
    assert values(warehouse.read(rejected(INFANTS)), "participant_id") == [3, 4, 6]


def test_rejected_rows_are_counted_by_first_rejection_reason(spark, export):
    customer_fields = {"company_name": "Mill", "contact_name": "Ann"}
    product_fields = {
        "product_name": "Tea",
        "quantity_per_unit": "1 box",
        "unit_price": Decimal(1),
    }
    date_fields = dict.fromkeys(
        ("order_date", "required_date", "shipped_date"), date(2016, 7, 1)
    )
    order_lines = [(1, 1, 5)] * 3 + [(1, 2, 5), (1, 2, 6), (2, 1, 5), (2, 404, 5)]
    source_dir = export(
        trade_customers=[
            {"customer_id": key, **customer_fields} for key in ("A", "TOO LONG")
        ],
        products=[
            {"product_id": 1, **product_fields},
            {"product_id": 2, **product_fields},
            {"product_id": 3},
        ],
        trade_orders=[
            {"order_id": n, "customer_id": key, **date_fields}
            for n, key in enumerate(["A", "TOO LONG", "Z"], start=1)
        ],
        order_details=[
            {"order_id": o, "product_id": p, "quantity": n} for o, p, n in order_lines
        ],
    )
    assert to_multiset(load_rejection_reasons(spark, source_dir)) == to_multiset(
        [
            ("trade_customers", "too_long", 1),
            ("products", "missing_value", 1),
            ("trade_orders", "rejected_parent", 1),
            ("trade_orders", "unknown_parent", 1),
            ("order_details", "repeated_row", 2),
            ("order_details", "conflicting_key", 2),
            ("order_details", "rejected_parent", 1),
            ("order_details", "unknown_parent", 1),
        ]
    )
