"""Data quality checks for not-null, unique key, foreign key and column domain constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.constraints import (
    find_duplicate_keys,
    find_orphan_keys,
    find_domain_violations,
)
from tallyhouse.operators.profiling import approx_distinct, null_rows, profile_columns
from tallyhouse.operators.shaping import union_all, union_labelled
from tallyhouse.plans.sales_rules import (
    FOREIGN_KEYS,
    STAGED_PRODUCT_LENGTHS,
    TABLE_CONSTRAINTS,
    get_foreign_keys,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources.tables import table_reader

# Expected unique keys for tables whose exports do not guarantee uniqueness.
EXPECTED_KEYS = {
    "order_details": ("order_id", "product_id"),
    "product_updates": ("product_id",),
    "order_feed": ("order_id",),
    "study_results": ("participant_id",),
}


def required_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column of customers, products and orders."""
    read = table_reader(spark, folder)
    profiles = {
        table: profile_columns(
            read(table), TABLE_CONSTRAINTS[table].required, null_rows=null_rows
        )
        for table in ("trade_customers", "products", "trade_orders")
    }
    return union_labelled("table_name", profiles).withColumn(
        "satisfied", F.col("null_rows") == 0
    )


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys per table. ``distinct_rows`` is 1 for exact duplicates."""
    read = table_reader(spark, folder)

    def find_duplicates(table: str, key: Sequence[str]) -> DataFrame:
        key_value = F.concat_ws(",", *key).alias("key_value")
        return find_duplicate_keys(read(table), key).select(
            key_value, "row_count", "distinct_rows"
        )

    return union_labelled(
        "table_name", map_concurrently(spark, find_duplicates, EXPECTED_KEYS)
    )


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphaned foreign key values and the number of child rows for each."""
    read = table_reader(spark, folder)
    return union_all(
        find_orphan_keys(read(fk.table), fk, read(fk.parent)).select(
            F.lit(fk.table).alias("table_name"),
            F.lit(fk.column).alias("column_name"),
            F.col(fk.column).cast("string").alias("missing_key"),
            "child_rows",
        )
        for fk in FOREIGN_KEYS
    )


def column_domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report non-key values that exceed the length or range of their declared type."""
    read = table_reader(spark, folder)
    violations = {}
    for table in ("trade_customers", "employees"):
        rules = TABLE_CONSTRAINTS[table]
        max_lengths = {
            name: n for name, n in rules.max_lengths.items() if name not in rules.key
        }
        violations[table] = find_domain_violations(
            read(table), rules.key[0], max_lengths
        )
    violations["product_updates"] = find_domain_violations(
        read("product_updates"), "update_id", STAGED_PRODUCT_LENGTHS
    )
    violations["order_feed"] = find_domain_violations(
        read("order_feed"), "feed_id", decimal_types={"freight": MONEY_TYPE}
    )
    return union_labelled("table_name", violations).distinct()


def approx_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null and approximate distinct counts for each key column of orders and order lines."""
    read = table_reader(spark, folder)
    profiles = {}
    for table in ("trade_orders", "order_details"):
        keys = dict.fromkeys(
            [
                *TABLE_CONSTRAINTS[table].key,
                *(fk.column for fk in get_foreign_keys(table)),
            ]
        )
        profiles[table] = profile_columns(
            read(table),
            list(keys),
            null_rows=null_rows,
            approx_distinct=approx_distinct,
        )
    return union_labelled("table_name", profiles)
