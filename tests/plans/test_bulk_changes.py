"""Test bulk updates and deletes by key: results, rejected rows and file skipping."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.errors import SchemaMismatch
from tallyhouse.plans.maintenance.arrangement import arrange_tables
from tallyhouse.plans.maintenance.bulk_changes import (
    REJECTED_CHANGES,
    delete_by_keys,
    update_by_keys,
)
from tallyhouse.plans.maintenance.keyed_changes import delete_where, preview_deletion
from tallyhouse.plans.maintenance.price_audit import PRICE_AUDIT
from tests.support import to_multiset, get_data_files, make_df, values


@pytest.fixture
def shop(warehouse_of):
    product_defaults = {"product_name": "Tea", "unit_price": 10, "category_id": 1}
    return warehouse_of(
        lookups=[
            {"lookup_id": 1, "kind": "category"},
            {"lookup_id": 2, "kind": "shipper"},
        ],
        products=[{"product_id": n, **product_defaults} for n in range(100)],
        trade_orders=[{"order_id": n} for n in range(60)],
        order_details=[{"order_id": n // 2, "product_id": n} for n in range(100)],
    )


def test_invalid_changes_are_rejected_with_first_failure_reason(shop):
    expected_reasons = {
        ("1", "12.50", None): None,
        ("01", "12.5", None): None,
        ("2", "cheap", 9): "unfit:unit_price",
        ("2", "dear", 9): "unfit:unit_price",
        ("3", "123456789", 1): "unfit:unit_price",
        ("four", "1", 1): "unfit:product_id",
        (None, "1", 1): "missing:product_id",
        ("5", None, 1): "missing:unit_price",
        ("6", "1", 1): "conflicting_key",
        ("6", "2", 1): "conflicting_key",
        ("7", "1", 2): "unknown:category_id",
        ("404", "1", 1): "unknown_key",
    }
    changes_df = make_df(
        "Product_ID string, unit_price string, category_id int", [*expected_reasons] * 2
    )
    step = update_by_keys(shop, "products", changes_df, "run")
    assert to_multiset(step.counts()) == to_multiset([("products", 1, 100)])
    updated_df = shop.read("products").filter("unit_price != 10")
    assert to_multiset(
        updated_df, "product_id", "unit_price", "category_id"
    ) == to_multiset([(1, 12.5, None)])
    rejected_rows = shop.read(REJECTED_CHANGES).collect()
    assert to_multiset(
        (*json.loads(row.given).values(), row.reason) for row in rejected_rows
    ) == to_multiset(
        (*change, reason) for change, reason in expected_reasons.items() if reason
    )


def test_bulk_update_rewrites_each_affected_file_once(shop):
    shop.commit(
        {"products": shop.read("products").repartitionByRange(10, "product_id")}
    )
    original_files = get_data_files(shop.read("products"))
    stock_df = make_df(
        "product_id int, units_in_stock int", [(n, n) for n in (1, 2, 3, 97, 98)]
    )
    update_by_keys(shop, "products", stock_df, "run")
    assert (
        len(original_files),
        len(original_files - get_data_files(shop.read("products"))),
    ) == (10, 2)
    assert len(list(Path(shop.folder, "products").rglob("*.parquet"))) <= 12
    assert (
        values(shop.read("products"), "units_in_stock")
        == [1, 2, 3, 97, 98] + [None] * 95
    )


def test_bulk_changes_on_composite_key_match_row_by_row_changes(warehouse_of):
    rng = random.Random(0)
    columns = ("order_id", "product_id", "quantity")
    keys = [(order, product) for order in range(30) for product in range(30)]
    lines = [(*key, 0) for key in rng.choices(keys, k=900)] + [(*keys[0], 0)] * 400
    changes = {
        key: n for n, key in enumerate([keys[0], *rng.sample(keys, 300)], start=1)
    }
    keys_to_delete = rng.sample(keys, 20)
    warehouse = warehouse_of(
        order_details=[dict(zip(columns, line, strict=True)) for line in lines]
    )
    arrange_tables(warehouse, ("order_details",))

    key_schema = "order_id int, product_id int"
    rows = [(*key, n) for key, n in changes.items()]
    update_by_keys(
        warehouse, "order_details", make_df(f"{key_schema}, quantity int", rows), "a"
    )
    delete_by_keys(warehouse, "order_details", make_df(key_schema, keys_to_delete), "b")
    assert to_multiset(warehouse.read("order_details"), *columns) == to_multiset(
        (*line[:2], changes.get(line[:2], 0))
        for line in lines
        if line[:2] not in keys_to_delete
    )
    existing_keys = {line[:2] for line in lines}
    unknown_key_counts = {
        ("a",): len(changes.keys() - existing_keys),
        ("b",): len(set(keys_to_delete) - existing_keys),
    }
    assert to_multiset(warehouse.read(REJECTED_CHANGES), "run_id") == unknown_key_counts


def test_bulk_delete_cascades_or_is_rejected_atomically(shop):
    order_keys_df = make_df("order_id int", [(3,), (55,)])
    assert (
        "refers to a deleted row"
        in delete_by_keys(shop, "trade_orders", order_keys_df, "run").refusal
    )
    assert not shop.tables
    product_keys_df = make_df(
        "product_id double, reason string", [(1.0, "old"), (1.0, "dull"), (7.5, "typo")]
    )
    step = delete_by_keys(shop, "products", product_keys_df, "run")
    assert to_multiset(step.counts()) == to_multiset(
        [("products", 1, 99), ("order_details", 1, 99)]
    )
    assert values(shop.read(REJECTED_CHANGES), "reason") == ["unfit:product_id"]


def test_retried_update_applies_audits_and_rejects_exactly_once(
    shop, stopped, tmp_path
):
    prices_df = make_df("product_id int, unit_price int", [(7, 20), (404, 20)])
    prices_df.write.parquet(str(tmp_path / "prices"))
    with stopped():
        update_by_keys(shop, "products", prices_df, "run", audit=True)
    assert not shop.newest().tables
    command = f"update_by_keys --table products --changes {tmp_path}/prices --audit --run-id run"
    for _ in range(2):
        assert (
            main([*command.split(), "--input", shop.source, "--output", shop.folder])
            == 0
        )
    audit_df = shop.newest().read(PRICE_AUDIT)
    assert to_multiset(audit_df, "product_id", "old_price", "new_price") == to_multiset(
        [(7, 10, 20)]
    )
    assert shop.newest().read(REJECTED_CHANGES).count() == 1


@pytest.mark.parametrize(
    "table, columns, complaint",
    [
        ("products", "product_id int", "no column to set"),
        ("products", "unit_price int", "no column product_id"),
        ("products", "product_id int, colour string", "no column colour"),
        ("lookups", "lookup_id int, kind string", "cannot be set"),
        ("categories", "lookup_id int, name string", "no sales table"),
    ],
)
def test_change_set_with_invalid_schema_raises(shop, table, columns, complaint):
    with pytest.raises(SchemaMismatch, match=complaint):
        update_by_keys(shop, table, make_df(columns, []), "run")


def test_deletion_preview_is_read_only_and_matches_actual_counts(warehouse):
    arrange_tables(warehouse, ("products", "order_details"))
    condition = F.expr("kind = 'category'")
    preview_df = preview_deletion(warehouse, "lookups", condition).filter(
        "row_count > 0"
    )
    preview_counts = to_multiset(preview_df, "table_name", "row_count")
    assert warehouse.newest().version == 1 and len(preview_counts) == 3
    step = delete_where(warehouse, "lookups", condition, "run")
    assert preview_counts == to_multiset(step.counts(), "table_name", "rows_changed")
