"""The price audit table, with one row per price update, even if the price is unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.logic import is_true
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.changes import (
    UPDATED,
    MergeClause,
    merge,
    get_resulting_table,
    has_action,
)
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.groups import latest_per_key
from tallyhouse.operators.keyed_access import FileRewrite
from tallyhouse.operators.ordering import Order, with_previous_non_null, with_row_number
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.warehouse import Warehouse

PRICE_AUDIT = "price_audit"
AUDIT_COLUMNS = f"""
    audit_id bigint, update_id bigint, product_id bigint, product_name string,
    old_price {MONEY_TYPE}, new_price {MONEY_TYPE}, change_date timestamp_ntz, user_name string"""
ASSIGNMENT_ORDER = ("change_date", "update_id")


def build_audit_entries(
    warehouse: Warehouse, changes: DataFrame, order: Order
) -> DataFrame:
    """Convert price changes to audit rows, with ids continuing from the highest stored id.

    ``change_date`` and ``user_name`` default to the current timestamp and user.
    """
    last_id = 0
    if PRICE_AUDIT in warehouse.tables:
        last_id = warehouse.read(PRICE_AUDIT).agg(F.max("audit_id")).first()[0] or 0
    numbered = with_row_number(changes, "audit_id", order, after=last_id)
    defaults = {"change_date": F.localtimestamp(), "user_name": F.current_user()}
    return conform_to_schema(numbered, StructType.fromDDL(AUDIT_COLUMNS), defaults)


def audit_product_update(warehouse: Warehouse, change_files: TableFiles) -> DataFrame:
    """Return audit rows for a staged product update, which must include ``old_unit_price``."""
    updated = change_files.read(warehouse.spark).filter(has_action(UPDATED))
    prices = updated.selectExpr(
        "product_id",
        "product_name",
        "old_unit_price AS old_price",
        "unit_price AS new_price",
    )
    return build_audit_entries(warehouse, prices, order=["product_id"])


def price_assignments(updates: DataFrame) -> DataFrame:
    """Convert staged product rows to price assignments with ``new_price`` and ``change_date``."""
    return updates.filter(F.col("product_id").isNotNull()).select(
        "update_id",
        "product_id",
        F.col("unit_price").alias("new_price"),
        F.col("staged_at").alias("change_date"),
    )


def price_history(assignments: DataFrame, products: DataFrame) -> DataFrame:
    """Return each distinct assignment to a known product with the ``old_price`` it replaces."""
    deduplicated = materialize(assignments.distinct())
    with_previous = with_previous_non_null(
        deduplicated,
        "earlier",
        F.struct("new_price"),
        ASSIGNMENT_ORDER,
        by=["product_id"],
    )
    is_first = F.col("earlier").isNull()
    old_price = F.when(is_first, F.col("unit_price")).otherwise(
        F.col("earlier.new_price")
    )
    initial = products.select("product_id", "product_name", "unit_price")
    return join_many_to_one(
        with_previous, initial, "product_id", keys_from=deduplicated
    ).select(
        "update_id",
        "product_id",
        "product_name",
        old_price.alias("old_price"),
        "new_price",
        "change_date",
    )


def with_final_prices(products: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the products with the latest price assignment, if any, applied to each."""
    prices = assignments.select("product_id", *ASSIGNMENT_ORDER, "new_price")
    latest_prices = latest_per_key(prices, "product_id", ASSIGNMENT_ORDER)
    source = latest_prices.select("product_id", F.col("new_price").alias("unit_price"))
    update_clause = MergeClause(UPDATED, columns=["unit_price"])
    return get_resulting_table(merge(products, source, ["product_id"], [update_clause]))


def apply_staged_prices(warehouse: Warehouse, updates: DataFrame) -> None:
    """Apply staged prices in staging order and audit every assignment.

    Prices and audit rows are committed atomically. Already audited rows are skipped, so the job
    can be rerun as the backlog grows. A late-arriving row (older than an audited update of the
    same product) is audited against the preceding price and does not update the product.
    """
    products = warehouse.read("products")
    pending = warehouse.unseen(
        price_assignments(updates).distinct(), "update_id", PRICE_AUDIT
    )
    late_history = []
    if PRICE_AUDIT in warehouse.tables:
        audit = warehouse.read(PRICE_AUDIT)
        pending, *late_history = _split_late_assignments(
            materialize(pending), audit, products
        )
    history = materialize(price_history(pending, products))
    entries = build_audit_entries(
        warehouse, union_all([history, *late_history]), ASSIGNMENT_ORDER
    )
    rewrite = FileRewrite(warehouse, "products")
    repriced = with_final_prices(
        rewrite.open(history.select("product_id").distinct()), history
    )
    warehouse.commit(
        replace={"products": rewrite.untouched},
        append={"products": repriced, PRICE_AUDIT: entries},
    )


def price_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit table after applying all staged prices to the products."""
    warehouse = Warehouse.temporary(spark, folder)
    apply_staged_prices(warehouse, warehouse.read("product_updates"))
    return warehouse.read(PRICE_AUDIT)


def _split_late_assignments(
    pending: DataFrame, audit: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the in-order assignments and the price history of the late-arriving ones."""
    sort_key = F.struct(*ASSIGNMENT_ORDER)
    product_ids = pending.select("product_id").distinct()
    staged = audit.filter(F.col("update_id").isNotNull())
    audited = materialize(
        join_many_to_one(staged, product_ids, "product_id", "left_semi")
    )
    audit_summary = audited.groupBy("product_id").agg(
        F.max(sort_key).alias("latest"),
        F.min_by("old_price", "audit_id").alias("unit_price"),
    )
    flagged = join_many_to_one(pending, audit_summary, "product_id", "left")
    flagged = materialize(
        flagged.select(
            *pending.columns, is_true(sort_key < F.col("latest")).alias("late")
        )
    )
    late = flagged.filter("late").drop("late")
    initial = audit_summary.join(
        products.select("product_id", "product_name"), "product_id"
    )
    history = price_history(late.union(audited.select(late.columns)), initial)
    return flagged.filter("not late").drop("late"), history.join(
        late, "update_id", "left_semi"
    )
