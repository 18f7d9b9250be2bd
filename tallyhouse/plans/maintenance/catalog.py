"""Cascading key updates and deletes for categories, customers and products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cascades import (
    REFERRING_ROWS,
    cascade_deletes,
    delete_unreferenced,
    cascade_key_update,
    cascade_key_mapping,
    validate_key_mapping,
)
from tallyhouse.operators.changes import (
    ACTION,
    UPDATED,
    delete,
    merge,
    update,
    has_action,
)
from tallyhouse.operators.constraints import REASON, with_foreign_key_violation
from tallyhouse.operators.joins import anti_join_large_table
from tallyhouse.operators.shaping import union_labelled
from tallyhouse.plans.maintenance.staged_products import (
    REJECTED_UPDATES,
    merge_clauses,
    read_matching_products,
    select_latest_updates,
)
from tallyhouse.plans.sales_rules import (
    CUSTOMER_CODE_WIDTH,
    LINE_PRODUCT,
    ORDER_CUSTOMER,
    PRODUCT_CATEGORY,
)
from tallyhouse.plans.steps import TRIAL, Step, rejected, stage_validated_rows
from tallyhouse.sources.tables import is_kind
from tallyhouse.sources.warehouse import Warehouse

REJECTED_KEYS = rejected("customer_keys")


def rename_category(
    warehouse: Warehouse, old_name: str, new_name: str, run_id: str
) -> Step:
    """Rename every category whose name exactly matches ``old_name``."""
    step = Step(warehouse, f"rename_category/{old_name}/{run_id}")
    if not step.done:
        condition = is_kind("category") & (F.col("name") == old_name)
        updated_lookups = update(
            step.open("lookups", condition), {"name": F.lit(new_name)}, condition
        )
        step.commit({"lookups": updated_lookups})
    return step


def rekey_category(warehouse: Warehouse, old_id: int, new_id: int, run_id: str) -> Step:
    """Update a category's key and cascade the change to its products.

    If the new key already exists, the step changes no rows and records the rejection reason.
    """
    step = Step(warehouse, f"rekey_category/{old_id}/{run_id}")
    if not step.done:
        affected_tables = ("lookups", "products")
        with step.refusing(*affected_tables):
            changes = cascade_key_update(
                warehouse.read, [PRODUCT_CATEGORY], old_id, new_id, step.open
            )
            step.commit(changes, reach=affected_tables)
    return step


def rekey_customers(warehouse: Warehouse, mapping: DataFrame, run_id: str) -> Step:
    """Update customer keys from an ``old_key`` to ``new_key`` mapping, cascading to orders.

    Invalid pairs are written to ``customer_keys_rejected`` with their reason and the run id,
    and do not block the other changes.
    """
    step = Step(warehouse, f"rekey_customers/{run_id}")
    if not step.done:
        existing_keys = ORDER_CUSTOMER.keys_of(warehouse.read("trade_customers"))
        checked_mapping = validate_key_mapping(
            mapping, existing_keys, CUSTOMER_CODE_WIDTH
        )
        checked_mapping = checked_mapping.withColumn("run_id", F.lit(run_id))
        valid_files, rejected_files = stage_validated_rows(
            warehouse, REJECTED_KEYS, checked_mapping
        )
        valid_mapping = valid_files.read(warehouse.spark)
        changes = cascade_key_mapping(
            warehouse.read, ORDER_CUSTOMER, valid_mapping, step.open
        )
        step.commit(changes, append={REJECTED_KEYS: rejected_files})
    return step


def delete_category(warehouse: Warehouse, category_id: int, run_id: str) -> Step:
    """Delete a category, cascading to its products and their order lines."""
    step = Step(warehouse, f"delete_category/{category_id}/{run_id}")
    if not step.done:
        condition = is_kind("category") & (F.col("lookup_id") == category_id)
        deletions = {"lookups": delete(step.open("lookups", condition), condition)}
        foreign_keys = [PRODUCT_CATEGORY, LINE_PRODUCT]
        changes = cascade_deletes(deletions, warehouse.read, foreign_keys, step.open)
        step.commit(changes, reach=("lookups", "products", "order_details"))
    return step


def delete_customers(warehouse: Warehouse, where: Column, run_id: str) -> Step:
    """Delete the matching customers and set ``customer_id`` to null on their orders."""
    step = Step(warehouse, f"delete_customers/{run_id}")
    if not step.done:
        deletions = {
            "trade_customers": delete(step.open("trade_customers", where), where)
        }
        changes = cascade_deletes(
            deletions, warehouse.read, [ORDER_CUSTOMER], step.open
        )
        step.commit(changes, reach=("trade_customers", "trade_orders"))
    return step


def delete_unsold_products(warehouse: Warehouse, where: Column, run_id: str) -> Step:
    """Delete the matching products, except those still referenced by order lines."""
    step = Step(warehouse, f"delete_unsold_products/{run_id}")
    if not step.done:
        products = step.open("products", where)
        order_lines = warehouse.read("order_details")
        step.commit(
            {
                "products": delete_unreferenced(
                    products, where, LINE_PRODUCT, order_lines
                )
            }
        )
    return step


def merge_catalog(warehouse: Warehouse, updates: DataFrame, run_id: str) -> Step:
    """Merge staged product updates, enforcing foreign keys.

    Product deletes cascade to order lines, and new products with an unknown category are
    rejected.
    """
    step = Step(warehouse, f"merge_catalog/{run_id}")
    if step.done:
        return step
    source, rejected_updates = select_latest_updates(updates)
    products = read_matching_products(step, source)
    source = with_foreign_key_violation(
        source, REASON, {PRODUCT_CATEGORY: warehouse.read("lookups")}
    )
    active_orphans = source.filter(
        F.col(REASON).isNotNull() & (F.col("discontinued") == 0)
    )
    orphan_inserts = anti_join_large_table(active_orphans, products, ["product_id"])
    rejected_updates = warehouse.unseen(
        rejected_updates.unionByName(orphan_inserts), "update_id", REJECTED_UPDATES
    )

    clauses = merge_clauses(may_insert=F.col("source")[REASON].isNull())
    merged_files = step.stage(
        "products", merge(products, source, ["product_id"], clauses)
    )
    deletions = {"products": merged_files.read(warehouse.spark)}
    changes = cascade_deletes(deletions, warehouse.read, [LINE_PRODUCT], step.open)
    affected_tables = ("products", "order_details")
    step.commit(
        changes | {"products": merged_files},
        {REJECTED_UPDATES: rejected_updates},
        affected_tables,
    )
    return step


def maintain_catalog(
    warehouse: Warehouse,
    run_id: str,
    old_name: str = "Beverages",
    new_name: str = "Drinks",
    old_id: int = 1,
    new_id: int = 1001,
    retired_category: int = 3,
    closed_country: str = "France",
) -> DataFrame:
    """Rename, re-key and delete a category, delete a country's customers, merge staged products.

    Each of the five steps commits separately, so an interrupted run resumes at the first
    incomplete step. Returns the changed and remaining row counts per step and table.
    """
    steps = [
        rename_category(warehouse, old_name, new_name, run_id),
        rekey_category(warehouse, old_id, new_id, run_id),
        delete_category(warehouse, retired_category, run_id),
        delete_customers(warehouse, F.col("country") == closed_country, run_id),
        merge_catalog(warehouse, warehouse.read("product_updates"), run_id),
    ]
    return union_labelled(
        "step", {n: step.counts() for n, step in enumerate(steps, start=1)}
    )


def catalog_maintenance_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run catalog maintenance and return the changed and remaining row counts for each step."""
    return maintain_catalog(Warehouse.temporary(spark, folder), TRIAL)


def category_rekey_cascade(
    spark: SparkSession, folder: str, old_id: int = 1, new_id: int = 1001
) -> DataFrame:
    """Return every category and product with its category key after a cascading key update."""
    step = rekey_category(Warehouse.temporary(spark, folder), old_id, new_id, TRIAL)
    is_updated = has_action(UPDATED)
    original_id = F.when(is_updated, old_id).otherwise(F.col("lookup_id"))
    categories = step.changed("lookups").filter(is_kind("category"))
    products = step.changed("products")
    tables = {
        "categories": categories.select(original_id, "name", "lookup_id", is_updated),
        "products": products.select(
            "product_id", "product_name", "category_id", is_updated
        ),
    }
    columns = ("row_id", "name", "category_id", "changed")
    return union_labelled(
        "table_name", {t: df.toDF(*columns) for t, df in tables.items()}
    )


def category_delete_cascade(
    spark: SparkSession, folder: str, category_id: int = 3
) -> DataFrame:
    """Return the category, product and order line rows removed by deleting a category."""
    step = delete_category(Warehouse.temporary(spark, folder), category_id, TRIAL)
    category_column = F.lit(category_id).cast("bigint").alias("category_id")
    deleted_by_table = {
        "categories": step.deleted("lookups").select(category_column),
        "products": step.deleted("products").select(category_column, "product_id"),
        "order_details": step.deleted("order_details").select(
            category_column, "product_id", "order_id", "quantity"
        ),
    }
    return union_labelled("table_name", deleted_by_table)


def customer_delete_set_null(
    spark: SparkSession, folder: str, country: str = "France"
) -> DataFrame:
    """Delete a country's customers and return all orders, flagging those with a nulled customer."""
    warehouse = Warehouse.temporary(spark, folder)
    orders = delete_customers(warehouse, F.col("country") == country, TRIAL).changed(
        "trade_orders"
    )
    is_detached = has_action(UPDATED).alias("detached")
    return orders.select(
        "order_id", "customer_id", "order_date", "freight", "ship_country", is_detached
    )


def product_delete_restricted(spark: SparkSession, folder: str) -> DataFrame:
    """Delete unsold discontinued products and report each product as deleted, blocked or kept."""
    warehouse = Warehouse.temporary(spark, folder)
    step = delete_unsold_products(warehouse, F.col("discontinued") == 1, TRIAL)
    return step.changed("products").select(
        "product_id",
        F.col(REFERRING_ROWS).alias("referring_lines"),
        F.col(ACTION).alias("outcome"),
    )
