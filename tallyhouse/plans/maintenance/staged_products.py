"""Apply staged product rows to the product table as an upsert, a merge or a replay."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import (
    ACTION,
    DELETED,
    INSERTED,
    REPLACED,
    UPDATED,
    MergeClause,
    merge,
    upsert,
    has_action,
)
from tallyhouse.operators.constraints import REASON
from tallyhouse.operators.groups import latest_per_key, with_group_aggregates
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.operators.views import create_temp_table
from tallyhouse.plans.steps import TRIAL, Step, rejected
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

STAGING_TABLE = "staged_products"
REJECTED_UPDATES = rejected("product_updates")
UPDATE_ORDER = ("staged_at", "update_id")
# Columns of an existing product that are overwritten by an upsert and by a merge, respectively.
STAGED_COLUMNS = (
    "product_name",
    "quantity_per_unit",
    "unit_price",
    "discontinued",
    "category_id",
)
MERGED_COLUMNS = ("unit_price", "discontinued")


def get_null_key_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct staged rows with a null ``product_id``, with a rejection ``reason``."""
    null_key_rows = updates.filter(F.col("product_id").isNull()).distinct()
    return null_key_rows.withColumn(REASON, F.lit("missing:product_id"))


def select_latest_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each product's latest staged row, and the rejected rows with their ``reason``.

    If a product has multiple rows in its latest batch, they are rejected as ambiguous.
    The selection is stored in the ``staged_products`` temporary table.
    """
    # Inverting the id selects the latest batch's lowest id, which must also be its highest.
    min_id_in_batch = F.max_by(
        "update_id", F.struct("staged_at", F.bitwise_not("update_id"))
    )
    is_ambiguous = min_id_in_batch != F.max_by("update_id", _update_sort_key())
    keyed = updates.filter(F.col("product_id").isNotNull())
    latest = latest_per_key(keyed, "product_id", UPDATE_ORDER, ambiguous=is_ambiguous)
    staging = create_temp_table(latest, STAGING_TABLE)

    ties = staging.filter("ambiguous").select("product_id", "staged_at")
    tied_rows = join_many_to_one(keyed, ties, ties.columns, "left_semi").select(
        updates.columns
    )
    rejected_rows = tied_rows.distinct().withColumn(
        REASON, F.lit("ambiguous:product_id")
    )
    valid_rows = staging.filter("not ambiguous").select(updates.columns)
    return valid_rows, get_null_key_updates(updates).unionByName(rejected_rows)


def merge_clauses(may_insert: Column | None = None) -> list[MergeClause]:
    """Build merge clauses that delete discontinued products and reprice or insert active ones."""
    flag = F.col("source.discontinued")
    return [
        MergeClause(DELETED, flag == 1),
        MergeClause(UPDATED, flag == 0, MERGED_COLUMNS),
        MergeClause(
            INSERTED, flag == 0 if may_insert is None else (flag == 0) & may_insert
        ),
    ]


def read_matching_products(step: Step, source: DataFrame) -> DataFrame:
    """Read the files containing the source's product ids. A product not found in them is new."""
    return step.open("products", source.select("product_id"))


def upsert_products(warehouse: Warehouse, updates: DataFrame, run_id: str) -> Step:
    """Upsert products, preserving the stock levels of existing ones."""
    step = Step(warehouse, f"upsert_products/{run_id}")
    if not step.done:
        source, rejected_rows = select_latest_updates(updates)
        changes = upsert(
            read_matching_products(step, source), source, ["product_id"], STAGED_COLUMNS
        )
        _commit(step, changes, rejected_rows)
    return step


def merge_products(warehouse: Warehouse, updates: DataFrame, run_id: str) -> Step:
    """Delete, reprice or insert each product, according to its latest staged row."""
    step = Step(warehouse, f"merge_products/{run_id}")
    if not step.done:
        source, rejected_rows = select_latest_updates(updates)
        changes = merge(
            read_matching_products(step, source),
            source,
            ["product_id"],
            merge_clauses(),
        )
        _commit(step, changes, rejected_rows)
    return step


def replay_product_updates(
    warehouse: Warehouse, updates: DataFrame, run_id: str
) -> Step:
    """Apply all staged rows in one merge, with the same result as merging them sequentially.

    A product that was deleted and staged again is replaced, and starts without stock.
    """
    step = Step(warehouse, f"replay_product_updates/{run_id}")
    if not step.done:
        is_present = F.col("source.present")
        was_deleted = F.col("source.was_deleted")
        clauses = [
            MergeClause(DELETED, ~is_present),
            MergeClause(REPLACED, was_deleted),
            MergeClause(UPDATED, columns=MERGED_COLUMNS),
            MergeClause(INSERTED, is_present),
        ]
        source = materialize(_compact_updates(updates))
        changes = merge(
            read_matching_products(step, source), source, ["product_id"], clauses
        )
        _commit(step, changes, get_null_key_updates(updates))
    return step


def product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product table after upserting the staged rows, with the action for each row."""
    return _run_and_get_products(upsert_products, spark, folder)


def product_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product table after merging the staged rows, with the action for each row."""
    return _run_and_get_products(merge_products, spark, folder)


def product_merge_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product table after replaying all staged rows, with each product's origin."""
    origin = F.when(has_action(INSERTED, REPLACED), "inserted").otherwise("original")
    products = _run_and_get_products(replay_product_updates, spark, folder)
    return products.withColumn("origin", origin).drop(ACTION)


def _update_sort_key() -> Column:
    return F.struct(*UPDATE_ORDER)


def _compact_updates(updates: DataFrame) -> DataFrame:
    """Compact each product's updates into one row without sorting.

    Only rows after the last delete matter. The first of these supplies the insert values,
    and the last sets the price.
    """
    is_delete = F.col("discontinued") == 1
    is_upsert = F.col("discontinued") == 0
    valid_updates = updates.filter(
        F.col("product_id").isNotNull() & (is_delete | is_upsert)
    )
    last_deletion = {"deleted_at": F.max(F.when(is_delete, _update_sort_key()))}
    was_deleted = F.col("deleted_at").isNotNull()
    attributes = F.struct("product_name", "quantity_per_unit", "category_id")
    return (
        with_group_aggregates(valid_updates, ["product_id"], last_deletion)
        .filter(~was_deleted | (_update_sort_key() >= F.col("deleted_at")))
        .groupBy("product_id")
        .agg(
            F.bool_or(is_upsert).alias("present"),
            F.bool_or(is_delete).alias("was_deleted"),
            F.min_by(attributes, F.when(is_upsert, _update_sort_key())).alias("first"),
            F.max_by(F.struct(*MERGED_COLUMNS), _update_sort_key()).alias("last"),
        )
        .select("product_id", "present", "was_deleted", "first.*", "last.*")
    )


def _commit(step: Step, changes: DataFrame, rejected_rows: DataFrame) -> None:
    newly_rejected = step.warehouse.unseen(rejected_rows, "update_id", REJECTED_UPDATES)
    step.commit({"products": changes}, append={REJECTED_UPDATES: newly_rejected})


def _run_and_get_products(
    job: Callable[[Warehouse, DataFrame, str], Step], spark: SparkSession, folder: str
) -> DataFrame:
    warehouse = Warehouse.temporary(spark, folder)
    step = job(warehouse, warehouse.read("product_updates"), TRIAL)
    return step.changed("products").filter(~has_action(DELETED))
