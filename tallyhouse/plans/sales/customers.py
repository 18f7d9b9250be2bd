"""Customer lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import word
from tallyhouse.operators.joins import pad_missing_children
from tallyhouse.operators.ordering import nulls_last, with_row_number
from tallyhouse.operators.shaping import filter_and_explode_labels
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.tables import read_table, read_tables


def customer_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers numbered by company name, with the first two words of the contact name."""
    customers = read_table(spark, folder, "trade_customers")
    sort_keys = [*nulls_last("company_name"), "customer_id"]
    return with_row_number(customers, "list_position", sort_keys).select(
        "customer_id",
        "list_position",
        "company_name",
        word("contact_name", 1).alias("contact_first"),
        word("contact_name", 2).alias("contact_second"),
        "contact_title",
    )


def customer_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Build customer lists filtered by country, contact title and company name in a single scan."""
    selections = {
        "germany": F.col("country") == "Germany",
        "france_or_spain": F.col("country").isin("France", "Spain"),
        "owner_or_representative": F.col("contact_title").isin(
            "Owner", "Sales Representative"
        ),
        "name_starts_with_a": F.col("company_name").startswith("A"),
    }
    return filter_and_explode_labels(
        read_table(spark, folder, "trade_customers"), "selection", selections
    )


def customers_without_shipper(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer orders with no shipper, plus customers with no orders."""
    customers, orders = read_tables(spark, folder, "trade_customers", "trade_orders")
    unassigned = pad_missing_children(orders, customers, "customer_id").filter(
        F.col("ship_via").isNull()
    )
    contacts = customers.select("customer_id", "contact_name")
    return join_many_to_one(
        unassigned, contacts, "customer_id", keys_from=orders
    ).select("customer_id", "order_id", "contact_name", "order_date")
