"""Table layouts avoid shuffles in joins and prune files and row groups in lookups."""

import re
import shutil
from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.operators import keyed_access
from tallyhouse.operators.keyed_access import rows_with_keys
from tallyhouse.plans.maintenance.database_load import load_sales_database
from tallyhouse.plans.maintenance.housekeeping import compact_table
from tallyhouse.plans.maintenance.keyed_changes import delete_by_key
from tallyhouse.plans.sales import orders
from tallyhouse.plans.sales.statements import order_totals
from tallyhouse.plans.sales_rules import LAYOUTS
from tallyhouse.session import using_setting
from tallyhouse.sources.layouts import FILE_BYTES, Layout
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    executed_plan,
    make_df,
    make_input_df,
    collect_scan_metrics,
    values,
    write_export,
)

ORDER_COUNT = 20_000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    """Load a sales database with small row groups and open it in a session with AQE disabled."""
    order_dates = dict.fromkeys(
        ("order_date", "required_date", "shipped_date"), date(2016, 7, 1)
    )
    customer_fields = {"company_name": "Mill", "contact_name": "Ann"}
    product_fields = {
        "product_name": "Tea",
        "quantity_per_unit": "1 box",
        "unit_price": 1,
    }
    tables = {
        "trade_customers": [
            {"customer_id": f"C{n}", **customer_fields} for n in range(5000)
        ],
        "products": [{"product_id": n, **product_fields} for n in range(999)],
        "trade_orders": [
            {"order_id": n, "customer_id": f"C{n % 5000}", **order_dates}
            for n in range(ORDER_COUNT)
        ],
        "order_details": [
            {"order_id": n // 2, "product_id": n % 999} for n in range(2 * ORDER_COUNT)
        ],
    }
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    source_dir = tmp_path_factory.mktemp("source")
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(
            LAYOUTS, "trade_orders", replace(LAYOUTS["trade_orders"], group_rows=100)
        )
        load_sales_database(
            Warehouse(spark, warehouse_dir, write_export(source_dir, tables))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Warehouse(session, warehouse_dir)


def get_shuffle_keys(df) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", executed_plan(df)))


def test_orders_and_lines_join_and_aggregate_without_shuffle(loaded):
    with using_setting(loaded.spark, BROADCAST_THRESHOLD_KEY, -1):
        bucketed_dfs, source_dfs = (
            (read("trade_orders"), read("order_details"))
            for read in (loaded.read, loaded.read_source)
        )
        for report in (
            order_totals,
            lambda orders_df, lines_df: lines_df.join(orders_df, "order_id"),
        ):
            assert "Exchange" not in executed_plan(report(*bucketed_dfs))
            assert to_multiset(report(*bucketed_dfs)) == to_multiset(
                report(*source_dfs)
            )


def test_reports_shuffle_bucketed_lines_only_for_product_join(loaded):
    with using_setting(loaded.spark, BROADCAST_THRESHOLD_KEY, -1):
        bucketed_df, source_df = (
            orders.order_lines_enriched(loaded.spark, input_dir)
            for input_dir in (loaded.folder, loaded.source)
        )
        # The one remaining order_id shuffle repartitions the orders after the customer join.
        assert [
            get_shuffle_keys(df).count("order_id") for df in (bucketed_df, source_df)
        ] == [1, 2]
        assert re.search(
            r"quantity#\d+\] Batched: true, Bucketed: true", executed_plan(bucketed_df)
        )
        assert to_multiset(bucketed_df) == to_multiset(source_df)
        revenue_df = orders.category_revenue_by_quarter(loaded.spark, loaded.folder)
        assert "order_id" not in get_shuffle_keys(revenue_df)


@pytest.mark.parametrize(
    "key, found", [({"customer_id": "C77"}, 4), ({"order_id": 9977}, 1)]
)
def test_lookup_skips_most_row_groups(loaded, key, found):
    bucketed_df, source_df = (
        orders.look_up_orders(w, **key) for w in (loaded, loaded.as_of(0))
    )
    assert (
        to_multiset(bucketed_df) == to_multiset(source_df)
        and bucketed_df.filter("found").count() == found
    )
    assert collect_scan_metrics(source_df.filter("found"))["rows"] == ORDER_COUNT
    assert collect_scan_metrics(bucketed_df.filter("found"))["rows"] <= ORDER_COUNT / 40


def test_bulk_lookup_uses_dynamic_partition_pruning(loaded, monkeypatch):
    monkeypatch.setattr(keyed_access, "MAX_LISTED_KEYS", 0)
    keys_df = materialize(loaded.spark.range(7, 8).selectExpr("int(id) AS product_id"))
    lines_df = rows_with_keys(loaded, "order_details", keys_df)
    assert "dynamicpruningexpression(_slice" in executed_plan(lines_df)
    assert (
        collect_scan_metrics(lines_df)["files"],
        len(loaded.read("order_details").inputFiles()),
    ) == (4, 16)
    assert to_multiset(lines_df) == to_multiset(
        loaded.read_source("order_details").filter("product_id = 7")
    )


def test_bulk_lookup_prunes_buckets_and_row_groups(loaded):
    ids_df = loaded.spark.range(ORDER_COUNT).toDF("order_id")
    keys_df = ids_df.filter("pmod(hash(order_id), 4) = 2")
    matched_df = rows_with_keys(loaded, "trade_orders", keys_df)
    assert (
        collect_scan_metrics(matched_df)["files"]
        == len(loaded.read("trade_orders").inputFiles()) / 4
    )
    assert values(matched_df, "order_id") == values(keys_df, "order_id")

    customer_ids_df = loaded.spark.range(4000, 4300).selectExpr(
        "'C' || id AS customer_id"
    )
    matched_df = rows_with_keys(loaded, "trade_orders", customer_ids_df)
    assert (
        matched_df.count() == 1200
        and collect_scan_metrics(matched_df)["rows"] < ORDER_COUNT / 4
    )


def test_composite_key_lookup_scans_one_file(loaded):
    keys_df = loaded.spark.range(1).selectExpr("5000 AS order_id", "'10' AS product_id")
    matched_df = rows_with_keys(loaded, "order_details", materialize(keys_df))
    assert to_multiset(matched_df, "order_id", "product_id") == to_multiset(
        [(5000, 10)]
    )
    assert collect_scan_metrics(matched_df)["files"] == 1


def test_bucketing_is_preserved_after_delete_append_compaction_and_relocation(
    loaded, tmp_path
):
    modified = Warehouse(
        loaded.spark, str(shutil.copytree(loaded.folder, tmp_path / "a b%é"))
    )
    delete_by_key(modified, "products", (7,), "run")
    new_lines_df = make_input_df("order_details", [{"order_id": 1, "product_id": 998}])
    modified.commit(append={"order_details": new_lines_df})
    relocated = Warehouse(
        loaded.spark, str(shutil.copytree(modified.folder, tmp_path / "it's"))
    )
    compact_table(modified, "order_details")
    expected = to_multiset(
        loaded.read("order_details").filter("product_id != 7").union(new_lines_df)
    )
    with using_setting(loaded.spark, BROADCAST_THRESHOLD_KEY, -1):
        for warehouse in (relocated, modified):
            lines_df, orders_df = warehouse.read("order_details"), warehouse.read(
                "trade_orders"
            )
            joined_df = lines_df.join(orders_df, "order_id", "left_semi")
            assert (
                not get_shuffle_keys(joined_df) and to_multiset(joined_df) == expected
            )
    assert not [
        table for table in loaded.spark.catalog.listTables() if not table.isTemporary
    ]


def test_table_with_mixed_layouts_is_read_without_layout(warehouse):
    df = make_df("id bigint", zip(range(9)))
    warehouse.commit({"a": warehouse.stage("a", df, layout=Layout("id"))})
    warehouse.commit(
        append={"a": warehouse.stage("a", df, layout=Layout("id", buckets=3))}
    )
    assert warehouse.newest().tables["a"].layout is None
    assert values(warehouse.read("a").filter("id = 5"), "id") == [5, 5]


@pytest.mark.parametrize("size", [10**10, 10**12, 10**14])
def test_file_size_stays_near_target_as_table_grows(size):
    layout = Layout("order_id", "product_id").sized_for(size)
    assert FILE_BYTES / 2 <= size / layout.buckets / layout.slices <= 2 * FILE_BYTES
