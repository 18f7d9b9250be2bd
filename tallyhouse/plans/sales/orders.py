"""Queries on orders and order lines: filters, listings and revenue."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaMismatch
from tallyhouse.functions.dates import in_year
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.text import display_name, full_name
from tallyhouse.operators.joins import pad_missing_children
from tallyhouse.operators.keyed_access import rows_with_keys
from tallyhouse.operators.ordering import pages
from tallyhouse.operators.shaping import (
    explode_labels,
    filter_and_explode_labels,
    union_labelled,
)
from tallyhouse.operators.skew import KeySample, join_many_to_one
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import code_table, open_folder, read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse

LOOKUP_KEYS = ("order_id", "customer_id")


def order_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Return all 2013 orders, plus 2014 orders that have shipped or have high freight."""
    order_date = F.col("order_date")
    shipped_or_high_freight = F.col("shipped_date").isNotNull() | (
        F.col("freight") > 50
    )
    filters = {
        "dated_2013": in_year(order_date, 2013),
        "shipped_or_costly_2014": in_year(order_date, 2014) & shipped_or_high_freight,
    }
    return filter_and_explode_labels(
        read_table(spark, folder, "trade_orders"), "selection", filters
    ).select(
        "selection",
        "order_id",
        order_date,
        F.year(order_date).alias("order_year"),
        "shipped_date",
        "freight",
    )


def order_pages(
    spark: SparkSession,
    folder: str,
    first_page: int = 1,
    last_page: int = 2,
    page_size: int = 10,
) -> DataFrame:
    """Paginate orders by order id and return the given range of pages."""
    return pages(
        read_table(spark, folder, "trade_orders"),
        "order_id",
        first_page,
        last_page,
        page_size,
    )


def last_order_pages(
    spark: SparkSession, folder: str, num_pages: int = 2, page_size: int = 10
) -> DataFrame:
    """Paginate orders by order id and return the last pages with their absolute page numbers."""
    orders = read_table(spark, folder, "trade_orders")
    last_page = max(math.ceil(orders.count() / page_size), 1)
    return pages(
        orders, "order_id", max(last_page - num_pages + 1, 1), last_page, page_size
    )


def look_up_orders(
    warehouse: Warehouse,
    order_id: int | None = None,
    customer_id: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Look up orders by order id, customer id, or a DataFrame with either or both key columns.

    Each distinct key returns its matching orders, or a single row with ``found`` set to false.
    A scalar key is pushed down to the scan. If the table is stored in its configured layout,
    lookups on a few keys prune nearly all of the data.
    """
    is_stored = "trade_orders" in warehouse.tables
    results = {}
    for key_col, key_value in zip(LOOKUP_KEYS, (order_id, customer_id), strict=True):
        if key_value is not None:
            requested_keys = warehouse.spark.range(0, 1, numPartitions=1).select(
                F.lit(key_value).alias(key_col)
            )
        elif requests is not None and key_col in requests.columns:
            requested_keys = requests.select(key_col).dropna().distinct()
            requested_keys = (
                materialize(requested_keys) if is_stored else requested_keys
            )
        else:
            continue
        if is_stored or key_value is not None:
            results[key_col] = _build_lookup_result(
                rows_with_keys(warehouse, "trade_orders", requested_keys),
                requested_keys,
                key_col,
            )
        else:
            results[key_col] = _build_lookup_result(
                warehouse.read("trade_orders", verify=False), requested_keys, key_col
            )
    if not results:
        raise SchemaMismatch(
            f"a lookup needs a value or a column of {' or '.join(LOOKUP_KEYS)}"
        )
    return union_labelled("lookup_by", results)


def order_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored orders for every order id and customer id in the order feed."""
    warehouse = open_folder(spark, folder)
    return look_up_orders(
        warehouse, requests=warehouse.read("order_feed", verify=False)
    )


def orders_with_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with the full name of the employee who handled them."""
    orders, employees = read_tables(spark, folder, "trade_orders", "employees")
    employee_names = employees.select(
        "employee_id", full_name().alias("employee_fullname")
    )
    return join_many_to_one(orders, employee_names, "employee_id").select(
        "order_id", "employee_fullname"
    )


def order_lines_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich order lines with order date, product name and customer, dropping unmatched lines."""
    lines, orders, products, customers = read_tables(
        spark, folder, "order_details", "trade_orders", "products", "trade_customers"
    )
    customer_names = customers.select(
        "customer_id", F.col("company_name").alias("customer")
    )
    # Join customers to orders rather than to lines to avoid a shuffle of the largest table.
    order_headers = join_many_to_one(orders, customer_names, "customer_id")
    # Join lines to orders first to take advantage of any existing bucketing.
    order_lines = join_many_to_one(lines, order_headers, "order_id")
    product_names = products.select("product_id", "product_name")
    return join_many_to_one(
        order_lines, product_names, "product_id", keys_from=lines
    ).select("order_id", "quantity", "order_date", "product_name", "customer")


def order_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Left join every order to its customer, employee, shipper, lines and products."""
    tables = (
        "trade_orders",
        "order_details",
        "products",
        "trade_customers",
        "employees",
    )
    orders, lines, products, customers, employees, lookups = read_tables(
        spark, folder, *tables, "lookups"
    )
    contacts = customers.select("customer_id", "contact_name")
    employee_names = employees.select("employee_id", "first_name", "last_name")
    orders_with_contact = join_many_to_one(orders, contacts, "customer_id", "left")
    order_headers = join_many_to_one(
        orders_with_contact, employee_names, "employee_id", "left", keys_from=orders
    ).select(
        "order_id", "ship_via", "contact_name", display_name().alias("employee_name")
    )
    product_names = products.select("product_id", "product_name")
    order_lines = join_many_to_one(lines, product_names, "product_id", "left")
    key_sample = KeySample(lines, ["order_id"])
    if key_sample.has_hot_key("order_id"):
        # A left join cannot split a skewed order across tasks. Padding can, but costs a second scan.
        padded_lines = pad_missing_children(
            order_lines, orders, "order_id", child_keys=lines
        )
        overview = join_many_to_one(
            padded_lines, order_headers, "order_id", keys_from=key_sample
        )
    else:
        overview = order_headers.join(order_lines, "order_id", "left")
    shippers = code_table(lookups, "shipper")
    return overview.join(
        shippers, F.col("ship_via") == F.col("shipper_id"), "left"
    ).select(
        "order_id",
        "product_name",
        "shipper_name",
        "contact_name",
        "employee_name",
        "quantity",
    )


def orders_by_discount_absence(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with no full-price lines and orders with no discounted lines."""
    orders, lines = read_tables(spark, folder, "trade_orders", "order_details")
    discount_flags = lines.groupBy("order_id").agg(
        F.bool_or(F.col("discount") == 0).alias("has_full_price"),
        F.bool_or(F.col("discount") > 0).alias("has_discounted"),
    )
    rules = {
        "no_full_price_line": ~is_true(F.col("has_full_price")),
        "no_discounted_line": ~is_true(F.col("has_discounted")),
    }
    labelled_orders = explode_labels(
        orders.join(discount_flags, "order_id", "left"), "rule", rules
    )
    return labelled_orders.select("rule", "order_id")


def category_revenue_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly revenue after discounts by category, with rank and share per quarter."""
    lines, orders, products, lookups = read_tables(
        spark, folder, "order_details", "trade_orders", "products", "lookups"
    )
    order_quarters = orders.filter(F.col("order_date").isNotNull()).select(
        "order_id", F.trunc("order_date", "quarter").alias("quarter")
    )
    order_lines = join_many_to_one(lines, order_quarters, "order_id")
    product_categories = products.select("product_id", "category_id")
    # Discounts have low cardinality, so apply them after aggregating rather than per line.
    gross_revenue = (
        join_many_to_one(order_lines, product_categories, "product_id", keys_from=lines)
        .groupBy("quarter", "category_id", "discount")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("unit_price") * F.col("quantity")).alias("amount"),
        )
    )
    net_revenue = F.sum(F.col("amount") * (1 - F.coalesce("discount", F.lit(0))))
    totals = gross_revenue.groupBy("quarter", "category_id").agg(
        F.sum("lines").alias("line_count"),
        F.coalesce(net_revenue, F.lit(0)).cast("decimal(38,4)").alias("revenue"),
    )
    # After the join below, each window partition has at most one row per code table category.
    quarter_window = Window.partitionBy("quarter")
    revenue = F.col("revenue")
    revenue_share = F.try_divide(
        revenue.cast("double"), F.sum(revenue).over(quarter_window).cast("double")
    )
    return totals.join(code_table(lookups, "category"), "category_id").select(
        F.year("quarter").alias("order_year"),
        F.quarter("quarter").alias("order_quarter"),
        "category_id",
        "category_name",
        "line_count",
        revenue,
        F.rank().over(quarter_window.orderBy(revenue.desc())).alias("revenue_rank"),
        revenue_share.alias("revenue_share"),
    )


def _build_lookup_result(
    orders: DataFrame, requested_keys: DataFrame, key_col: str
) -> DataFrame:
    matched_orders = join_many_to_one(orders, requested_keys, key_col)
    unmatched_keys = requested_keys.join(
        matched_orders.select(key_col).distinct(), key_col, "left_anti"
    )
    key_as_string = F.col(key_col).cast("string").alias("requested_key")
    results = {
        True: matched_orders.select(key_as_string, *orders.columns),
        False: unmatched_keys.select(key_as_string),
    }
    return union_labelled("found", results).select(
        "requested_key", "found", *orders.columns
    )
