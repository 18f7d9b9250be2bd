"""Test merges, cascades and the catalog maintenance run."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolation
from tallyhouse.operators.constraints import find_orphan_keys
from tallyhouse.plans.maintenance import catalog, shippers, staged_products, versions
from tallyhouse.plans.maintenance.database_load import load_sales_database
from tallyhouse.plans.maintenance.staged_products import REJECTED_UPDATES, STAGING_TABLE
from tallyhouse.plans.sales_rules import CODE_TABLES, LINE_PRODUCT, PRODUCT_CATEGORY
from tallyhouse.registry import equivalent_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    make_input_df,
    staged,
    values,
)

STAGED_JOBS = [
    staged_products.upsert_products,
    staged_products.merge_products,
    staged_products.replay_product_updates,
]


def test_interrupted_maintenance_run_resumes_from_last_commit(
    warehouse, awkward, stopped
):
    with stopped(after_commits=2):
        catalog.maintain_catalog(warehouse, "july")
    partial_snapshot = warehouse.newest()
    assert {3, 1001} <= set(values(partial_snapshot.read("lookups"), "lookup_id"))
    assert (
        partial_snapshot.read("products").count()
        == partial_snapshot.read_source("products").count()
    )

    catalog.maintain_catalog(partial_snapshot, "july")
    report_df = catalog.maintain_catalog(warehouse.newest(), "july")
    assert warehouse.newest().version == 5
    assert_matches_sql(
        report_df, equivalent_sql(catalog.catalog_maintenance_run), awkward
    )


@pytest.mark.parametrize(
    "query",
    [
        catalog.catalog_maintenance_run,
        catalog.category_rekey_cascade,
        catalog.category_delete_cascade,
    ],
)
def test_key_conflict_or_missing_category_does_not_cascade(spark, export, query):
    kinds = {1: "category", 3: "shipper", 1001: "region"}
    lookups = [{"lookup_id": key, "kind": kind} for key, kind in kinds.items()]
    folder = export(**generate_edge_case_tables(seed=2) | {"lookups": lookups})
    assert_matches_sql(query(spark, folder), equivalent_sql(query), folder)


def test_rekey_to_existing_key_is_rejected_with_reason(warehouse):
    assert "already taken" in catalog.rekey_category(warehouse, 1, 101, "run").refusal
    assert not warehouse.tables


def test_delete_category_preserves_other_rows_and_creates_no_orphans(warehouse):
    step = catalog.delete_category(warehouse, 3, "run")
    initial_snapshot = warehouse.as_of(0)
    for table in ("lookups", "products", "order_details"):
        deleted_rows = to_multiset(step.deleted(table).drop("action"))
        assert deleted_rows
        assert deleted_rows + to_multiset(warehouse.read(table)) == to_multiset(
            initial_snapshot.read(table)
        )
    for fk in (PRODUCT_CATEGORY, LINE_PRODUCT):
        orphans_before, orphans_after = (
            to_multiset(
                find_orphan_keys(snapshot.read(fk.table), fk, snapshot.read(fk.parent))
            )
            for snapshot in (initial_snapshot, warehouse)
        )
        assert orphans_after == orphans_before


def test_delete_customers_keeps_orders_and_nulls_foreign_key(warehouse_of):
    customers = [{"customer_id": "A", "country": "France"}, {"customer_id": "B"}]
    orders = [
        {"order_id": n, "customer_id": c, "ship_via": 9} for n, c in enumerate("ABC")
    ]
    warehouse = warehouse_of(trade_customers=customers, trade_orders=orders)
    catalog.delete_customers(warehouse, F.col("country") == "France", "run")
    orders[0]["customer_id"] = None
    assert values(warehouse.read("trade_customers"), "customer_id") == ["B"]
    assert to_multiset(warehouse.read("trade_orders")) == to_multiset(
        make_input_df("trade_orders", orders)
    )


def test_delete_unsold_products_skips_referenced_products(warehouse_of):
    products = [{"product_id": n} for n in (1, 2, 3)]
    warehouse = warehouse_of(
        products=products, order_details=[{"order_id": 1, "product_id": 2}]
    )
    catalog.delete_unsold_products(warehouse, F.col("product_id") < 3, "run")
    assert to_multiset(warehouse.read("products")) == to_multiset(
        make_input_df("products", products[1:])
    )


def test_merge_catalog_rejects_invalid_updates(warehouse_of):
    warehouse = warehouse_of(products=[{"product_id": 1}, {"product_id": 2}])
    rows = [
        staged(1, None),
        staged(2, 1, hour=0),
        staged(3, 1, hour=5),
        staged(4, 1, hour=5),
        staged(5, 2, category_id=99),
        staged(6, 3, category_id=99),
        staged(7, 4),
    ]
    catalog.merge_catalog(warehouse, make_input_df("product_updates", rows * 2), "run")
    assert to_multiset(
        warehouse.read(REJECTED_UPDATES), "update_id", "reason"
    ) == to_multiset(
        [
            (1, "missing:product_id"),
            (3, "ambiguous:product_id"),
            (4, "ambiguous:product_id"),
            (6, "unknown:category_id"),
        ]
    )
    products = to_multiset(warehouse.read("products"), "product_id", "unit_price")
    assert products == to_multiset([(1, None), (2, 5), (4, 7)])


@pytest.mark.parametrize("job", STAGED_JOBS)
def test_applying_staged_updates_is_idempotent(warehouse, stopped, job):
    updates_df = warehouse.read("product_updates")
    original_rows = to_multiset(warehouse.read("products"))
    with stopped():
        job(warehouse, updates_df, "first")
    assert to_multiset(warehouse.newest().read("products")) == original_rows

    job(warehouse, updates_df, "first")
    first_run_results = [
        to_multiset(warehouse.read(table)) for table in ("products", REJECTED_UPDATES)
    ]
    assert first_run_results[0] != original_rows and first_run_results[1]
    job(warehouse, updates_df, "second")
    assert [
        to_multiset(warehouse.read(table)) for table in ("products", REJECTED_UPDATES)
    ] == first_run_results


def test_staging_table_is_session_scoped(spark):
    staged_products.select_latest_updates(
        make_input_df("product_updates", [staged(1, 1)])
    )
    assert dict(spark.table(STAGING_TABLE).dtypes)["unit_price"] == "decimal(10,2)"
    assert not spark.newSession().catalog.tableExists(STAGING_TABLE)


def test_replay_matches_row_by_row_merge(warehouse_of):
    tables = generate_edge_case_tables(seed=3)
    products = {row["product_id"]: dict(row) for row in tables["products"]}
    for row in sorted(
        tables["product_updates"], key=lambda r: (r["staged_at"], r["update_id"])
    ):
        key = row["product_id"]
        if row["discontinued"] == 1:
            products.pop(key, None)
        elif row["discontinued"] == 0 and key is not None:
            new_product = {
                name: row[name]
                for name in ("product_id", *staged_products.STAGED_COLUMNS)
            }
            products.setdefault(key, new_product).update(
                unit_price=row["unit_price"], discontinued=0
            )

    warehouse = warehouse_of(**tables)
    staged_products.replay_product_updates(
        warehouse, warehouse.read("product_updates"), "run"
    )
    assert to_multiset(warehouse.read("products")) == to_multiset(
        make_input_df("products", list(products.values()))
    )


def test_add_and_delete_shipper_round_trip(warehouse):
    original_rows = to_multiset(warehouse.read("lookups"))
    shippers.add_shipper(warehouse, 9, "Night Post", "run")
    added_rows = to_multiset(warehouse.read("lookups")) - original_rows
    assert added_rows == to_multiset([(9, "shipper", "Night Post", None, None, None)])
    with pytest.raises(ConstraintViolation):
        shippers.add_shipper(warehouse, 9, "Day Post", "other run")
    shippers.delete_unused_shippers(warehouse, "run", shipper_id=9)
    assert to_multiset(warehouse.read("lookups")) == original_rows


def test_deleting_missing_category_does_not_rewrite_child_tables(warehouse):
    counts_df = catalog.delete_category(warehouse, 404, "run").counts()
    assert not {"products", "order_details"} & warehouse.tables.keys()
    assert values(counts_df, "rows_changed") == [0, 0, 0]


def test_code_tables_stay_in_sync_with_lookups(spark, sample, warehouse):
    warehouse.source = sample
    load_sales_database(warehouse)
    catalog.maintain_catalog(warehouse, "run")
    shippers.add_shipper(warehouse, 9999, "Night Post", "run")
    for table, condition in CODE_TABLES.items():
        assert to_multiset(warehouse.read(table)) == to_multiset(
            warehouse.read("lookups").filter(condition)
        )
    categories_df = warehouse.read("categories")
    assert {1, 3, 1001} & set(values(categories_df, "lookup_id")) == {1001}
    assert find_orphan_keys(
        warehouse.read("products"), PRODUCT_CATEGORY, categories_df
    ).isEmpty()


def test_rekey_customers_is_idempotent_and_rejects_invalid_mappings(
    warehouse_of, stopped
):
    warehouse = warehouse_of(
        trade_customers=[{"customer_id": key, "city": key} for key in "ABCDEFGH"],
        trade_orders=[
            {"order_id": n, "customer_id": key} for n, key in enumerate([*"AABZ", None])
        ],
    )
    expected_rejections = [
        ("B", "A", "taken"),
        ("C", "c", "ambiguous"),
        ("C", "cc", "ambiguous"),
        ("D", "x", "contested"),
        ("E", "x", "contested"),
        ("F", "longer", "too_long"),
        ("G", None, "missing_key"),
        (None, "n", "missing_key"),
        ("Z", "a", "unknown_key"),
    ]
    key_pairs = [
        ("A", "a"),
        ("A", "a"),
        ("H", "H"),
        *(row[:2] for row in expected_rejections),
    ]
    mapping_df = make_df("old_key string, new_key string", key_pairs)
    with stopped():
        catalog.rekey_customers(warehouse, mapping_df, "run")
    for _ in range(2):
        catalog.rekey_customers(warehouse, mapping_df, "run")
    assert to_multiset(
        warehouse.read(catalog.REJECTED_KEYS).drop("run_id")
    ) == to_multiset(expected_rejections)
    assert to_multiset(
        warehouse.read("trade_customers"), "customer_id", "city"
    ) == to_multiset(zip("aBCDEFGH", "ABCDEFGH", strict=True))
    assert to_multiset(
        warehouse.read("trade_orders"), "order_id", "customer_id"
    ) == to_multiset(enumerate([*"aaBZ", None]))
    assert (
        warehouse.read("trade_orders").dtypes
        == warehouse.read_source("trade_orders").dtypes
    )


def test_compare_versions_on_composite_key(warehouse):
    old_rows = [(1, 1, None, "x"), (1, 2, None, "x"), (2, 1, 5, "x"), (3, 1, 5, "x")]
    new_rows = [
        (1, 1, None, "x", None),
        (1, 2, 0, "X", None),
        (3, 1, 5, "x", 9),
        (4, 1, None, None, None),
    ]
    warehouse.commit({"t": make_df("a int, b int, n int, s string", old_rows)})
    warehouse.commit(
        {"t": make_df("a int, b int, n int, s string, more int", new_rows)}
    )
    diff_df = versions.compare_versions(warehouse, "t", ("a", "b"), 1, 2)
    assert to_multiset(diff_df) == to_multiset(
        [
            (1, 2, "changed", "n,s", old_rows[1], new_rows[1]),
            (2, 1, "deleted", "", old_rows[2], None),
            (3, 1, "changed", "more", old_rows[3], new_rows[2]),
            (4, 1, "inserted", "", None, new_rows[3]),
        ]
    )
    assert versions.compare_versions(warehouse, "t", ("a", "b"), 2, 3).isEmpty()
