"""Test row-level changes to stored tables: results, constraint violations and file pruning."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.errors import SchemaMismatch
from tallyhouse.plans.maintenance import catalog, pricing, staged_products
from tallyhouse.plans.maintenance.arrangement import arrange_tables
from tallyhouse.plans.maintenance.housekeeping import (
    compact_table,
    list_obsolete_folders,
)
from tallyhouse.plans.maintenance.keyed_changes import delete_by_key, update_by_key
from tallyhouse.plans.maintenance.price_audit import PRICE_AUDIT, apply_staged_prices
from tallyhouse.plans.sales.orders import look_up_orders
from tallyhouse.registry import equivalent_sql
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_data_files,
    make_df,
    make_input_df,
    staged,
    values,
)

PRODUCTS = [
    {"product_id": n, "product_name": "Tea", "unit_price": 10} for n in range(200)
]


def double_price(warehouse, product_id, run_id, **options):
    doubled_price = F.col("unit_price") * 2
    key = (product_id,)
    return update_by_key(
        warehouse, "products", key, "unit_price", doubled_price, run_id, **options
    )


def make_staged_price_update():
    return make_input_df("product_updates", [staged(20, 7, product_name="Tea")])


@pytest.fixture
def shop(warehouse_of):
    return warehouse_of(
        products=PRODUCTS,
        trade_customers=[{"customer_id": key} for key in "ABC"],
        trade_orders=[
            {"order_id": n, "customer_id": "A" + "x" * n} for n in range(100)
        ],
        order_details=[{"order_id": n // 2, "product_id": n} for n in range(200)],
    )


@pytest.fixture
def in_fifty_parts(shop):
    shop.commit(
        {"products": shop.read("products").repartitionByRange(50, "product_id")}
    )
    return shop


@pytest.mark.parametrize(
    "change",
    [
        lambda w: double_price(w, 7, "run"),
        lambda w: pricing.reprice_products(
            w, F.lit(2), F.col("product_id") == 7, "run"
        ),
        lambda w: staged_products.upsert_products(w, make_staged_price_update(), "run"),
        lambda w: apply_staged_prices(w, make_staged_price_update()),
    ],
    ids=["update", "reprice", "upsert", "staged price"],
)
def test_single_product_update_rewrites_one_of_fifty_files(in_fifty_parts, change):
    files_before = get_data_files(in_fifty_parts.read("products"))
    change(in_fifty_parts)
    products_df = in_fifty_parts.newest().read("products")
    assert (len(files_before), len(files_before - get_data_files(products_df))) == (
        50,
        1,
    )
    assert len(list(Path(in_fifty_parts.folder, "products").rglob("*.parquet"))) == 51
    prices = to_multiset(products_df, "product_id", "unit_price")
    assert prices == to_multiset((n, 20 if n == 7 else 10) for n in range(200))


def test_step_reports_on_full_table_and_retains_previous_versions(in_fifty_parts):
    warehouse = in_fifty_parts
    steps = [double_price(warehouse, 7, run_id) for run_id in "ab"]
    assert to_multiset(steps[0].counts()) == to_multiset([("products", 1, 200)])
    changes = to_multiset(steps[0].changed("products"), "action", "unit_price")
    assert changes == {("updated", 20): 1, ("kept", 10): 199}
    assert to_multiset(
        steps[1].touched("products"), "old_unit_price", "unit_price"
    ) == to_multiset([(20, 40)])
    assert len(list_obsolete_folders(warehouse)) == 1
    compact_table(warehouse, "products")
    assert len(list_obsolete_folders(warehouse)) == 2
    assert values(warehouse.read("products"), "unit_price") == [10] * 199 + [40]


@pytest.mark.parametrize(
    "parent, key, child, refers, rows_after",
    [
        ("products", 7, "order_details", "product_id = 7", 199),
        ("trade_customers", "A", "trade_orders", "customer_id = 'A'", 100),
    ],
)
def test_cascade_does_not_read_or_rewrite_unaffected_partitions(
    shop, parent, key, child, refers, rows_after
):
    arrange_tables(shop, (parent, child))
    files_before, [affected_file] = get_data_files(shop.read(child)), get_data_files(
        shop.read(child).filter(refers)
    )
    file_contents = {
        file: file.read_bytes() for file in Path(shop.folder, child).rglob("*.parquet")
    }
    unaffected_files = {
        file: data
        for file, data in file_contents.items()
        if file.parent.name not in affected_file
    }
    # Temporarily corrupt the unaffected files so that the job fails if it opens any of them.
    for file, data in unaffected_files.items():
        file.write_bytes(bytes(len(data)))
    step = delete_by_key(shop, parent, (key,), "run")
    for file, data in unaffected_files.items():
        file.write_bytes(data)

    assert unaffected_files and files_before - get_data_files(shop.read(child)) == {
        affected_file
    }
    assert shop.read(child).filter(refers).isEmpty()
    assert (child, 1, rows_after) in to_multiset(step.counts())


def test_rekeyed_order_moves_to_partition_for_new_key(shop):
    arrange_tables(shop, ("trade_customers", "trade_orders"))
    files_before = get_data_files(shop.read("trade_orders"))
    catalog.rekey_customers(
        shop, make_df("old_key string, new_key string", [("A", "NEW")]), "run"
    )
    assert len(files_before - get_data_files(shop.read("trade_orders"))) == 1
    requests_df = make_df("customer_id string", [("A",), ("NEW",)])
    actual = to_multiset(
        look_up_orders(shop, requests=requests_df), "requested_key", "order_id"
    )
    assert actual == to_multiset([("A", None), ("NEW", 0)])


def test_maintenance_counts_match_sql_on_partitioned_tables(warehouse, awkward):
    arrange_tables(warehouse)
    report_df = catalog.maintain_catalog(warehouse, "run")
    assert_matches_sql(
        report_df, equivalent_sql(catalog.catalog_maintenance_run), awkward
    )


def test_interrupted_update_is_applied_and_audited_exactly_once(shop, stopped):
    arrange_tables(shop, ("products",))
    with stopped():
        double_price(shop, 7, "run", audit=True)
    assert PRICE_AUDIT not in shop.newest().tables
    command = "update_by_key --table products --key 7 --column unit_price --value unit_price*2"
    for _ in range(2):
        assert (
            main(
                [
                    *command.split(),
                    "--audit",
                    "--run-id",
                    "run",
                    "--output",
                    shop.folder,
                ]
            )
            == 0
        )
    assert values(shop.newest().read("products"), "unit_price") == [10] * 199 + [20]
    audit_df = shop.newest().read(PRICE_AUDIT).drop("update_id").dropna()
    assert to_multiset(audit_df.drop("change_date", "user_name")) == to_multiset(
        [(1, 7, "Tea", 10, 20)]
    )


def test_unmatched_key_rewrites_no_files(shop):
    arrange_tables(shop, ("products",))
    folders_before = shop.tables["products"].folders
    steps = [
        double_price(shop, 404, "run"),
        delete_by_key(shop, "products", ("no number",), "run"),
    ]
    assert (
        shop.tables["products"].folders == folders_before
        and "order_details" not in shop.tables
    )
    assert [to_multiset(step.counts()) for step in steps] == [
        to_multiset([("products", 0, 200)])
    ] * 2


@pytest.mark.parametrize(
    "table, key, column, value, refusal",
    [
        ("products", 7, "unit_price", Decimal(10**9), "does not fit"),
        ("products", 7, "product_name", None, "is missing"),
        ("products", 7, "product_id", 999, "identifies its row"),
        ("trade_customers", "A", "city", "x" * 51, "is too long"),
        ("trade_orders", 1, "customer_id", "Z", "names no row"),
    ],
)
def test_update_violating_constraint_commits_nothing(
    shop, table, key, column, value, refusal
):
    assert (
        refusal
        in update_by_key(shop, table, (key,), column, F.lit(value), "run").refusal
    )
    assert not shop.tables


def test_order_delete_is_restricted_until_its_lines_are_deleted(shop):
    arrange_tables(shop, ("trade_orders", "order_details"))
    assert (
        "refers to a deleted row"
        in delete_by_key(shop, "trade_orders", (3,), "early").refusal
    )
    for product_id in (6, 7):
        delete_by_key(shop, "order_details", (3, product_id), f"line {product_id}")
    assert delete_by_key(shop, "trade_orders", (3,), "late").refusal is None
    assert [
        shop.read(table).count() for table in ("trade_orders", "order_details")
    ] == [99, 198]
    with pytest.raises(SchemaMismatch, match="product_id"):
        delete_by_key(shop, "order_details", (3,), "half a key")
