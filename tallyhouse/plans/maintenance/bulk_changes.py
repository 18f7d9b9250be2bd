"""Bulk updates and deletes by primary key, applied in a single step.

Each affected file is rewritten once, regardless of how many changes it receives, and other files
are untouched. An invalid change does not block the rest. Its original row is written to the
``given`` column of ``changes_rejected``, with its ``table_name``, ``run_id`` and ``reason``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaMismatch
from tallyhouse.operators.cascades import cascade_deletes
from tallyhouse.operators.change_sets import (
    ORIGINAL_ROW,
    delete_from,
    validate_changes,
    update_from,
)
from tallyhouse.operators.changes import ACTION
from tallyhouse.operators.constraints import (
    REASON,
    ForeignKey,
    with_foreign_key_violation,
)
from tallyhouse.operators.groups import latest_per_key
from tallyhouse.operators.keyed_access import filter_by_keys, rows_with_keys
from tallyhouse.operators.shaping import union_all
from tallyhouse.plans.maintenance.arrangement import arrange_tables
from tallyhouse.plans.maintenance.price_audit import PRICE_AUDIT, audit_product_update
from tallyhouse.plans.sales_rules import FOREIGN_KEYS, get_foreign_keys, get_constraints
from tallyhouse.plans.steps import TRIAL, Step, rejected
from tallyhouse.sources.exports import require_columns
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

REJECTED_CHANGES = rejected("changes")


def update_by_keys(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    run_id: str,
    audit: bool = False,
) -> Step:
    """Update a sales table from a DataFrame of primary keys and new column values.

    After the checks in ``validate_changes``, a change is rejected as ``unknown:<column>`` if it
    violates a foreign key, or else as ``unknown_key`` if no row matches its key. With ``audit``,
    product price changes are recorded in the audit table.
    """
    step = Step(warehouse, f"update_by_keys/{table}/{run_id}")
    primary_key = get_constraints(table).key
    update_columns = {name.lower() for name in changes.columns}.difference(primary_key)
    if not update_columns:
        raise SchemaMismatch("the change set has no column to set")
    if "kind" in update_columns:
        raise SchemaMismatch(f"{table}.kind identifies its row, and cannot be set")
    if audit and (table != "products" or "unit_price" not in update_columns):
        raise SchemaMismatch("only products.unit_price is audited")
    if not step.done:
        target_rows, valid_changes, rejected_changes = _prepare_change_set(
            step, table, changes, run_id
        )
        staged_files = step.stage(
            table, update_from(target_rows, valid_changes, primary_key)
        )
        audit_entries = (
            {PRICE_AUDIT: audit_product_update(warehouse, staged_files)}
            if audit
            else {}
        )
        step.commit(
            {table: staged_files},
            append={REJECTED_CHANGES: rejected_changes, **audit_entries},
        )
    return step


def delete_by_keys(
    warehouse: Warehouse, table: str, keys: DataFrame, run_id: str
) -> Step:
    """Delete the rows whose primary keys appear in ``keys``, cascading to child tables.

    Non-key columns are ignored, and unmatched keys are rejected. Cascades work as in
    ``delete_where``: a single row with a restricting foreign key blocks the entire delete.
    """
    step = Step(warehouse, f"delete_by_keys/{table}/{run_id}")
    primary_key = get_constraints(table).key
    require_columns("the table of keys", keys.columns, primary_key)
    if not step.done:
        with step.refusing(table):
            target_rows, valid_keys, rejected_changes = _prepare_change_set(
                step, table, keys.select(*primary_key), run_id
            )
            deletions = {table: delete_from(target_rows, valid_keys)}
            changes = cascade_deletes(
                deletions, warehouse.read, FOREIGN_KEYS, step.open
            )
            step.commit(changes, append={REJECTED_CHANGES: rejected_changes})
    return step


def product_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each product's latest staged name, price and category, and return the outcomes."""
    warehouse = Warehouse.temporary(spark, folder)
    arrange_tables(warehouse, ("products",))
    updates = warehouse.read("product_updates")
    latest_updates = latest_per_key(updates, "product_id", ["staged_at", "update_id"])
    changes = latest_updates.select(
        "product_id", "product_name", "unit_price", "category_id"
    )
    step = update_by_keys(warehouse, "products", changes, TRIAL)
    return _report_outcomes(step, "products", "old_unit_price", "unit_price")


def order_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    """Update orders' customer, employee and shipper from the feed, and return the outcomes."""
    warehouse = Warehouse.temporary(spark, folder)
    arrange_tables(warehouse, ("trade_orders",))
    rows_with_id = warehouse.read("order_feed").filter(F.col("order_id").isNotNull())
    changes = rows_with_id.select("order_id", "customer_id", "employee_id", "ship_via")
    step = update_by_keys(warehouse, "trade_orders", changes, TRIAL)
    return _report_outcomes(step, "trade_orders", "old_customer_id", "customer_id")


def void_line_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Delete and return the lines whose total quantity per order and product is zero or less."""
    warehouse = Warehouse.temporary(spark, folder)
    arrange_tables(warehouse, ("order_details",))
    grouped_lines = warehouse.read("order_details").groupBy("order_id", "product_id")
    void_keys = grouped_lines.agg(F.sum("quantity").alias("units")).filter("units <= 0")
    deleted_lines = delete_by_keys(
        warehouse, "order_details", void_keys, TRIAL
    ).deleted("order_details")
    return deleted_lines.select("order_id", "product_id", "unit_price", "quantity")


def _prepare_change_set(
    step: Step, table: str, changes: DataFrame, run_id: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows of the affected files, the valid changes and the rejected changes."""
    warehouse = step.warehouse
    constraints = get_constraints(table)
    schema = warehouse.read(table, verify=False).schema
    checked_changes = materialize(validate_changes(changes, schema, constraints))
    non_key_columns = set(checked_changes.columns).difference(constraints.key)
    if foreign_keys := [
        fk for fk in get_foreign_keys(table) if fk.column in non_key_columns
    ]:
        checked_changes = materialize(
            _reject_orphans(warehouse, checked_changes, foreign_keys)
        )

    valid_changes = checked_changes.filter(F.col(REASON).isNull())
    keys = valid_changes.select(*constraints.key)
    target_rows = step.open(table, keys)
    existing_keys = filter_by_keys(
        target_rows.select(*constraints.key), keys
    ).distinct()
    unmatched_changes = valid_changes.join(
        existing_keys, keys.columns, "left_anti"
    ).withColumn(REASON, F.lit("unknown_key"))
    rejected_changes = union_all(
        [checked_changes.filter(F.col(REASON).isNotNull()), unmatched_changes]
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(run_id).alias("run_id"),
        ORIGINAL_ROW,
        REASON,
    )
    return target_rows, valid_changes.drop(ORIGINAL_ROW, REASON), rejected_changes


def _reject_orphans(
    warehouse: Warehouse, checked_changes: DataFrame, foreign_keys: list[ForeignKey]
) -> DataFrame:
    """Set a rejection reason on changes that violate a foreign key, keeping any existing reason.

    Only referenced parent keys are looked up, to avoid shuffling a large parent table.
    """

    def read_parent_rows(fk: ForeignKey) -> DataFrame:
        referenced_keys = (
            checked_changes.select(F.col(fk.column).alias(fk.parent_key))
            .dropna()
            .distinct()
        )
        return rows_with_keys(warehouse, fk.parent, referenced_keys)

    flagged_changes = with_foreign_key_violation(
        checked_changes, "_orphaned", {fk: read_parent_rows(fk) for fk in foreign_keys}
    )
    return flagged_changes.withColumn(REASON, F.coalesce(REASON, "_orphaned")).drop(
        "_orphaned"
    )


def _report_outcomes(step: Step, table: str, *report_columns: str) -> DataFrame:
    """Return updated rows and rejected changes, with the action or reason as the ``outcome``."""
    [key_column] = get_constraints(table).key
    updated_rows = step.touched(table).select(
        key_column, F.col(ACTION).alias("outcome"), *report_columns
    )
    rejected_changes = step.warehouse.read(REJECTED_CHANGES).select(
        F.from_json(ORIGINAL_ROW, updated_rows.select(key_column).schema)[
            key_column
        ].alias(key_column),
        F.col(REASON).alias("outcome"),
    )
    return union_all([updated_rows, rejected_changes])
