"""Test that buckets stay within the row limit.

Each task processes a whole bucket, so the limit applies however small the rows are on disk.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.maintenance import arrangement, bulk_changes
from tallyhouse.plans.maintenance.database_load import (
    load_sales_database,
    rejection_counts,
)
from tallyhouse.sources import layouts
from tallyhouse.sources.warehouse import Warehouse
from tests.support import to_multiset, write_export

LINES, BUCKET_ROWS = 2400, 500


@pytest.fixture(scope="module", autouse=True)
def short_buckets():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layouts, "BUCKET_ROWS", BUCKET_ROWS)
        yield


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write an export with four lines per order and return its path.

    The first order is missing, which orphans its lines. Every 100th line is void (zero quantity).
    """
    order_dates = dict.fromkeys(
        ("order_date", "required_date", "shipped_date"), date(2016, 7, 1)
    )
    product_defaults = {
        "product_name": "Tea",
        "quantity_per_unit": "1 box",
        "unit_price": 1,
    }
    tables = {
        "trade_customers": [
            {"customer_id": "C", "company_name": "Mill", "contact_name": "Ann"}
        ],
        "products": [{"product_id": n, **product_defaults} for n in range(400)],
        "trade_orders": [
            {"order_id": n, "customer_id": "C", **order_dates}
            for n in range(1, LINES // 4)
        ],
        "order_details": [
            {"order_id": n // 4, "product_id": n % 400, "quantity": n % 100}
            for n in range(LINES)
        ],
    }
    return write_export(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="module")
def loaded(cluster, source) -> Warehouse:
    warehouse = Warehouse.temporary(cluster, source)
    load_sales_database(warehouse)
    return warehouse


def get_max_partition_size(df) -> int:
    return max(to_multiset(df.select(F.spark_partition_id())).values())


def test_load_distributes_order_lines_within_bucket_row_limit(loaded):
    lines_df = loaded.read_source("order_details")
    assert (
        get_max_partition_size(lines_df.join(loaded.read("trade_orders"), "order_id"))
        <= BUCKET_ROWS
    )
    assert to_multiset(rejection_counts(loaded)) == to_multiset(
        [("order_details", "unknown_parent", 4)]
    )


def test_small_parent_table_is_bucketed_for_child_row_count(loaded):
    lines_df = loaded.read_source("order_details")
    assert (
        get_max_partition_size(lines_df.join(loaded.read("products"), "product_id"))
        <= BUCKET_ROWS
    )


def test_void_line_aggregation_stays_within_bucket_row_limit(
    cluster, source, monkeypatch
):
    original_delete = bulk_changes.delete_by_keys
    max_partition_sizes = []

    def delete_spy(warehouse, table, *args):
        line_counts_df = warehouse.read(table).groupBy("order_id", "product_id").count()
        max_partition_sizes.append(get_max_partition_size(line_counts_df))
        return original_delete(warehouse, table, *args)

    monkeypatch.setattr(bulk_changes, "delete_by_keys", delete_spy)
    assert to_multiset(bulk_changes.void_line_purge(cluster, source), "quantity") == {
        (0,): LINES // 100
    }
    assert max(max_partition_sizes) <= BUCKET_ROWS


def test_bucketed_order_join_stays_within_bucket_row_limit(
    cluster, source, monkeypatch
):
    original_enrich = arrangement.order_lines_enriched
    max_partition_sizes = []

    def enrich_spy(spark, folder):
        read = Warehouse(spark, folder).read
        max_partition_sizes.append(
            get_max_partition_size(
                read("order_details").join(read("trade_orders"), "order_id")
            )
        )
        return original_enrich(spark, folder)

    monkeypatch.setattr(arrangement, "order_lines_enriched", enrich_spy)
    assert arrangement.order_lines_from_buckets(cluster, source).count() == LINES - 4
    assert max(max_partition_sizes) <= BUCKET_ROWS
