"""Test reports and jobs against hand-computed expected rows. All input is synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tallyhouse.plans.maintenance import tasks
from tallyhouse.plans.maintenance.order_feed import order_feed_insert
from tallyhouse.plans.sales import orders, statements
from tallyhouse.plans.sales.products import price_bands
from tallyhouse.plans.sales.staff import employee_order_rank
from tallyhouse.plans.service import caseload
from tallyhouse.plans.service.register import patient_registry_replay
from tallyhouse.plans.study import dataset
from tests.support import to_multiset, executed_plan, make_df, values

DAY = date(2016, 7, 1)
ORDER_LINE_COLUMNS = "order_id product_id unit_price quantity discount"


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from positional tuples, converting floats to exact decimals."""
    converted_rows = (
        [Decimal(str(v)) if isinstance(v, float) else v for v in row] for row in rows
    )
    return [dict(zip(columns.split(), row, strict=True)) for row in converted_rows]


def make_hourly_calls(*rows: tuple) -> list[dict]:
    """Build API calls one hour apart, using each row's JSON text as both body and vitals."""
    timestamped_rows = (
        (n, datetime(2016, 7, 1, n), *row, row[-1]) for n, row in enumerate(rows)
    )
    return table(
        "call_id called_at record_id request_name status body vitals", *timestamped_rows
    )


def test_order_feed_insert(spark, export):
    feed_rows = table(
        "feed_id order_id customer_id order_date freight",
        (1, None, "A", " 2016-07-01 ", "1.005"),
        (1, None, "A", " 2016-07-01 ", "1.005"),
        (2, 20000, None, "2016-07-01", ""),
        (3, 20000, "A", "2016-07-01", "1"),
        (4, 10300, "A", "2016-07-01", "1"),
        (5, 90000, "a", "2016-07-01", "1"),
        (6, None, "a", " ", "1"),
        (7, None, "A", "2016-02-30", "1"),
        (8, None, "A", None, "$1"),
        (9, None, "A", "2016-07-01", "-2"),
    )
    source_dir = export(
        order_feed=[
            row | {"required_date": str(DAY), "shipped_date": str(DAY)}
            for row in feed_rows
        ],
        trade_customers=[{"customer_id": "A"}],
        trade_orders=[{"order_id": 10300}],
    )
    result_df = order_feed_insert(spark, source_dir).drop(
        "required_date", "shipped_date"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, "inserted", 20001, DAY, Decimal("1.01")),
            (2, "inserted", 20000, DAY, None),
            (3, "duplicate_key", 20000, None, None),
            (4, "duplicate_key", 10300, None, None),
            (5, "bad_reference", 90000, None, None),
            (6, "missing_date", None, None, None),
            (7, "bad_type", None, None, None),
            (8, "bad_type", None, None, None),
            (9, "inserted", 20002, DAY, -2),
        ]
    )


def test_category_revenue_by_quarter(spark, export):
    source_dir = export(
        lookups=table(
            "lookup_id kind name",
            (1, "category", "Tea"),
            (2, "category", "Jam"),
            (3, "shipper", "Post"),
        ),
        products=table("product_id category_id", (1, 1), (2, 2), (3, 3)),
        trade_orders=table(
            "order_id order_date",
            (1, date(2015, 3, 31)),
            (2, date(2015, 4, 1)),
            (3, None),
        ),
        order_details=table(
            ORDER_LINE_COLUMNS,
            *[(1, 1, 10.0, 2, 0.25)] * 2,
            (1, 2, 5.0, 2, None),
            (1, 2, None, 9, 0.0),
            (1, 3, 99.0, 1, 0.0),
            (2, 1, 4.0, 1, 0.0),
            (2, 2, 4.0, -1, 0.0),
            (3, 1, 99.0, 1, 0.0),
        ),
    )
    assert to_multiset(
        orders.category_revenue_by_quarter(spark, source_dir)
    ) == to_multiset(
        [
            (2015, 1, 1, "Tea", 2, 30, 1, 0.75),
            (2015, 1, 2, "Jam", 2, 10, 2, 0.25),
            (2015, 2, 1, "Tea", 1, 4, 1, None),
            (2015, 2, 2, "Jam", 1, -4, 2, None),
        ]
    )


def test_employee_order_rank(spark, export):
    source_dir = export(
        employees=table(
            "employee_id first_name last_name",
            (1, "Al", "Ek"),
            (2, None, "Oz"),
            (3, "Bo", None),
            (4, "Cy", "Li"),
        ),
        trade_orders=table(
            "order_id employee_id", *enumerate([1, 1, 1, 2, 3, None, 404])
        ),
    )
    expected = [
        (2, " Oz", 1, 1),
        (3, "Bo ", 1, 1),
        (None, " ", 2, 3),
        (1, "Al Ek", 3, 4),
    ]
    assert to_multiset(employee_order_rank(spark, source_dir)) == to_multiset(expected)


def test_price_bands(spark, export):
    rows = [
        (1, 19.99, 1),
        (2, 0.02, None),
        (3, 20.0, 404),
        (4, 49.99, 1),
        (5, 50.0, None),
        (6, None, None),
    ]
    source_dir = export(products=table("product_id unit_price category_id", *rows))
    expected = [
        ("Low Price", 1, Decimal("10.01")),
        ("Medium Price", 2, 35),
        ("HIGH price", 0, 50),
    ]
    assert to_multiset(price_bands(spark, source_dir)) == to_multiset(expected)


def test_patient_registry_replay(spark, export):
    calls = make_hourly_calls(
        (1, "create_patient", 201, None),
        (1, "update_patient", 200, '{"Weight": 1}'),
        (1, "create_patient", 201, None),
        (1, "update_patient", 200, '{"Weight": 60, "Height": 170}'),
        (1, "update_patient", 200, '{"Weight": 61.5, "SP": "120", "dp": 80}'),
        (1, "update_patient", 200, "{'Weight': 2}"),
        (1, "delete_patient", 404, None),
        (2, "create_patient", 201, None),
        (2, "delete_patient", 200, None),
        (3, "update_patient", 200, '{"Weight": 3}'),
        (3, "create_patient", 201, None),
    )
    source_dir = export(
        api_calls=calls * 2, intake_records=[{"record_id": 1, "first_name": "Ada"}]
    )
    assert to_multiset(patient_registry_replay(spark, source_dir)) == to_multiset(
        [
            (1, "Ada", None, datetime(2016, 7, 1, 2), 2, 61.5, None, None, None, None),
            (3, None, None, datetime(2016, 7, 1, 10), 0, None, None, None, None, None),
        ]
    )


def test_caseloads_and_patients_without_active_dietician(warehouse_of):
    warehouse = warehouse_of(
        api_calls=make_hourly_calls(
            (1, "create_dietician", 201, '{"id": 10}'),
            (1, "create_dietician", 201, '{"id": 11}'),
            (1, "delete_dietician", 200, None),
            (1, "delete_dietician", 200, None),
            (2, "create_dietician", 201, '{"id": 20}'),
            (2, "create_dietician", 400, '{"id": 21}'),
            (2, "delete_dietician", 200, None),
            *(
                (n, "create_patient", 201, f'{{"DieticianId": {n}}}')
                for n in (10, 11, 20, 99)
            ),
            (20, "delete_patient", 200, None),
            (5, "create_patient", 201, '{"DieticianId": "10"}'),
        )
    )
    assert to_multiset(
        caseload.count_caseloads(warehouse, warehouse.read("api_calls"))
    ) == to_multiset(
        [
            (10, "active", 1),
            (11, "deleted", 1),
            (20, "active", 0),
            (99, "unknown", 1),
            (None, "unknown", 1),
        ]
    )
    expected_unattended = [
        (11, 11, "deleted"),
        (99, 99, "unknown"),
        (5, None, "unknown"),
    ]
    assert to_multiset(warehouse.read(caseload.UNATTENDED_PATIENTS)) == to_multiset(
        expected_unattended
    )


def test_statements_and_unbilled_orders(warehouse_of):
    warehouse = warehouse_of(
        trade_customers=[{"customer_id": "A"}],
        trade_orders=table(
            "order_id customer_id order_date freight",
            (1, "A", None, 1.0),
            (2, "A", DAY, None),
            (3, "A", DAY, 0.5),
            (4, "a", DAY, 7.0),
            (5, None, DAY, None),
        ),
        order_details=table(
            ORDER_LINE_COLUMNS,
            (2, 1, 0.99, 3, 0.15),
            (2, 1, None, 3, None),
            (5, 1, 2.0, -1, None),
        ),
    )
    for _ in range(2):
        result_df = statements.issue_statements(warehouse)
    assert to_multiset(
        result_df, "order_id", "entry_no", "line_count", "running_total"
    ) == to_multiset(
        [
            (2, 1, 2, Decimal("2.5245")),
            (3, 2, 0, Decimal("3.0245")),
            (1, 3, 0, Decimal("4.0245")),
        ]
    )
    assert to_multiset(
        warehouse.read(statements.UNBILLED_ORDERS), "order_id", "order_total"
    ) == to_multiset([(4, 7), (5, -2)])


def test_study_dataset_reports_conflicts_and_quarantines_unenrolled_results(
    warehouse_of,
):
    rows = [
        (1, "No", None),
        (1, "No", None),
        (1, "no", 9),
        (404, "No", 1),
        (404, "No", 1),
    ]
    warehouse = warehouse_of(
        study_enrolment=table("participant_id", (1,), (0,)),
        study_results=table("participant_id insulin_metformin apgar_1_min", *rows),
    )
    for _ in range(2):
        result_df = dataset.build_study_dataset(warehouse)
    assert to_multiset(
        result_df, "insulin_metformin", "apgar_1_min", "result_rows", "conflicts"
    ) == to_multiset([(None, 9, 3, "insulin_metformin"), (None, None, 0, "")])
    expected_conflicts = [
        (1, "insulin_metformin", "No", 2),
        (1, "insulin_metformin", "no", 1),
    ]
    assert to_multiset(warehouse.read(dataset.STUDY_CONFLICTS)) == to_multiset(
        expected_conflicts
    )
    assert values(warehouse.read(dataset.UNENROLLED_RESULTS), "participant_id") == [
        404,
        404,
    ]


def test_task_notices_continue_ids_and_totals_from_existing_table(warehouse, stopped):
    schema = "request_id bigint, employee_id bigint, task_name string"
    tasks.assign_tasks(warehouse, make_df(schema, [(1, 1, "first")]), "june", DAY)
    requests_df = make_df(
        schema, [(9, None, None), (8, 2, "é" * 51), (7, 2, "é" * 50 + "  ")]
    )
    with stopped():
        tasks.take_task_requests(warehouse, requests_df, "july", DAY)
    for _ in range(2):
        result_df = tasks.take_task_requests(warehouse, requests_df, "july", DAY)
    assert to_multiset(result_df) == to_multiset(
        [
            (
                7,
                2,
                "é" * 50,
                True,
                2,
                f'ask "{"é" * 50}" assigned to employee 2. Total tasks: 2',
            ),
            (8, 2, "é" * 51, False, None, None),
            (
                9,
                None,
                None,
                True,
                3,
                'ask "<NULL>" assigned to employee <NULL>. Total tasks: 3',
            ),
        ]
    )
    assert to_multiset(
        warehouse.read(tasks.TASKS), "task_id", "assigned_date"
    ) == to_multiset((n, DAY) for n in (1, 2, 3))


def test_look_up_orders_by_order_id_or_customer_id(warehouse_of):
    warehouse = warehouse_of(
        trade_orders=table("order_id customer_id", (1, "A"), (2, "A"), (3, "B"))
    )
    result_df = orders.look_up_orders(warehouse, order_id=404, customer_id="A")
    assert to_multiset(
        result_df, "lookup_by", "requested_key", "found", "order_id"
    ) == to_multiset(
        [
            ("order_id", "404", False, None),
            ("customer_id", "A", True, 1),
            ("customer_id", "A", True, 2),
        ]
    )
    assert "EqualTo(order_id,3)" in executed_plan(
        orders.look_up_orders(warehouse, order_id=3)
    )
