"""Customer statements: order totals (lines plus freight) for each customer, in date order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import nulls_last, with_running_totals
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.table_files import MATCHING, OTHERS
from tallyhouse.sources.warehouse import Warehouse

STATEMENTS = "customer_statements"
UNBILLED_ORDERS = "unbilled_orders"
# The scale is large enough to hold price times discount without rounding.
AMOUNT_TYPE = "decimal(38,4)"


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order's ``line_count``, ``goods_value`` after discounts, and ``order_total``.

    A null discount or freight is treated as 0. Lines with a null price or quantity are valued at 0.
    """
    net_amount = (
        F.col("unit_price") * F.col("quantity") * (1 - F.zeroifnull("discount"))
    )
    subtotals = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum(net_amount).alias("goods")
    )
    return orders.join(subtotals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        F.zeroifnull("lines").alias("line_count"),
        F.zeroifnull("goods").cast(AMOUNT_TYPE).alias("goods_value"),
        (F.zeroifnull("goods") + F.zeroifnull("freight"))
        .cast(AMOUNT_TYPE)
        .alias("order_total"),
    )


def issue_statements(warehouse: Warehouse) -> DataFrame:
    """Rebuild and overwrite the customer statements table, and return it.

    Orders with no matching customer are written to ``unbilled_orders`` with their totals.
    """
    totals = order_totals(
        warehouse.read("trade_orders"), warehouse.read("order_details")
    )
    customers = warehouse.read("trade_customers").select("customer_id", "company_name")
    totals_with_customer = join_many_to_one(
        totals,
        customers.withColumn("known", F.lit(True)),
        "customer_id",
        "left",
        keys_from=warehouse.read("trade_orders", verify=False),
    )
    staged_files = warehouse.stage(
        UNBILLED_ORDERS, totals_with_customer, F.col("known").isNotNull()
    )
    entries = with_running_totals(
        staged_files.only(MATCHING).read(warehouse.spark),
        {"entry_no": F.lit(1), "running_total": F.col("order_total")},
        order=[*nulls_last("order_date"), "order_id"],
        by=["customer_id"],
    )
    header_cols = ("order_id", "customer_id", "company_name", "order_date", "entry_no")
    amount_cols = ("line_count", "goods_value", "order_total", "running_total")
    unbilled_orders = staged_files.only(OTHERS).select(*totals.columns)
    warehouse.commit(
        {
            STATEMENTS: entries.select(*header_cols, *amount_cols),
            UNBILLED_ORDERS: unbilled_orders,
        }
    )
    return warehouse.read(STATEMENTS)


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's orders with their totals and a running total by order date."""
    return issue_statements(Warehouse.temporary(spark, folder))
