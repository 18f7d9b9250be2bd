"""Optimize the storage layout of the large sales tables for joins, lookups and updates by key."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import UnknownTable
from tallyhouse.operators.skew import estimate_size_bytes
from tallyhouse.plans.sales.orders import look_up_orders, order_lines_enriched
from tallyhouse.plans.sales_rules import LAYOUTS
from tallyhouse.session import map_concurrently
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.warehouse import Warehouse


def compute_layouts(
    read_table: Callable[[str], DataFrame], tables: list[str]
) -> dict[str, Layout]:
    """Size each table's layout. Tables sharing a bucket key use the largest one's bucket count.

    A join shuffles its other side into the same buckets, so even a small parent table gets enough
    buckets for the highest row count among the tables that contain its key.
    """
    dfs = {table: read_table(table) for table in tables if table in LAYOUTS}
    sizes = {table: estimate_size_bytes(df) for table, df in dfs.items()}
    row_counts = {table: df.count() for table, df in dfs.items()}

    def size_layout(layout: Layout) -> Layout:
        key = layout.bucket_by
        max_bytes = max(
            size for table, size in sizes.items() if LAYOUTS[table].bucket_by == key
        )
        max_rows = max(
            count for table, count in row_counts.items() if key in LAYOUTS[table].keys
        )
        return layout.sized_for(max_bytes, max_rows)

    return {table: size_layout(LAYOUTS[table]) for table in dfs}


def arrange_tables(
    warehouse: Warehouse, tables: tuple[str, ...] = tuple(LAYOUTS)
) -> None:
    """Rewrite sales tables in layouts sized for their current volume, without changing the data.

    Later updates and appends preserve a table's layout. Rerun this after significant growth.
    """
    layouts = compute_layouts(
        lambda t: warehouse.read(t, verify=False), warehouse.table_names()
    )
    if unknown := set(tables) - layouts.keys():
        raise UnknownTable(f"{min(unknown)!r} is absent or has no layout")

    def stage_table(table: str, layout: Layout) -> TableFiles:
        return warehouse.stage(table, warehouse.read(table), layout=layout)

    selected_layouts = {table: layouts[table] for table in tables}
    warehouse.commit(
        replace=map_concurrently(warehouse.spark, stage_table, selected_layouts)
    )


def order_lines_from_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return enriched order lines by joining co-bucketed order and order line tables."""
    warehouse = Warehouse.temporary(spark, folder)
    arrange_tables(warehouse, ("trade_orders", "order_details"))
    return order_lines_enriched(spark, warehouse.folder)


def rarest_customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the orders for the least frequent customer id in the bucketed order table."""
    warehouse = Warehouse.temporary(spark, folder)
    by_customer = (
        warehouse.read("trade_orders")
        .select("customer_id")
        .dropna()
        .groupBy("customer_id")
    )
    rarest_customer = (
        by_customer.count()
        .orderBy("count", "customer_id")
        .limit(1)
        .select("customer_id")
    )
    arrange_tables(warehouse, ("trade_orders",))
    matched_orders = look_up_orders(warehouse, requests=rarest_customer).filter(
        F.col("found")
    )
    return matched_orders.drop("lookup_by", "requested_key", "found")
