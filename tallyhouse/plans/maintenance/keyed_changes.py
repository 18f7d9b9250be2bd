"""Copy-on-write updates and deletes on the sales tables, with cost proportional to the change.

Each statement finds the files containing matching rows, rewrites them, and commits them alongside
the unchanged files. ``arrange_tables`` and the database load lay out tables for cheap file pruning.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import ConstraintViolation, SchemaMismatch
from tallyhouse.functions.logic import all_of, first_matching_label
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.cascades import cascade_deletes, count_delete_impact
from tallyhouse.operators.changes import ACTION, delete, update
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.constraints import find_orphan_keys
from tallyhouse.operators.keyed_access import rows_with_keys
from tallyhouse.operators.shaping import union_labelled
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.maintenance.arrangement import arrange_tables
from tallyhouse.plans.maintenance.price_audit import PRICE_AUDIT, audit_product_update
from tallyhouse.plans.maintenance.pricing import RAISE
from tallyhouse.plans.sales_rules import FOREIGN_KEYS, get_foreign_keys, get_constraints
from tallyhouse.plans.steps import TRIAL, Step
from tallyhouse.session import map_concurrently
from tallyhouse.sources.exports import require_columns
from tallyhouse.sources.schemas import declared_schema
from tallyhouse.sources.tables import is_kind, open_folder
from tallyhouse.sources.warehouse import Warehouse

TOUCHED_COLUMNS = f"""
    {ACTION} string, product_id bigint, customer_id string, order_id bigint,
    old_price {MONEY_TYPE}, new_price {MONEY_TYPE}"""


def update_where(
    warehouse: Warehouse,
    table: str,
    where: Column,
    column: str,
    value: Column,
    run_id: str,
    audit: bool = False,
) -> Step:
    """Update one column on matching sales table rows, evaluating ``value`` on the original row.

    The entire update is rejected if it sets a key column, nulls a required value, or violates a
    type, length or foreign key constraint. With ``audit``, product price changes are recorded.
    """
    step = Step(warehouse, f"update/{table}/{run_id}")
    column = column.lower()
    require_columns(table, declared_schema(table).names, [column])
    if audit and (table, column) != ("products", "unit_price"):
        raise SchemaMismatch("only products.unit_price is audited")
    if not step.done:
        with step.refusing(table):
            target_rows = step.open(table, where)
            _validate_assignment(
                warehouse, table, target_rows.filter(where), column, value
            )
            staged_files = step.stage(
                table, update(target_rows, {column: value}, where, remember=[column])
            )
            audit_entries = (
                {PRICE_AUDIT: audit_product_update(warehouse, staged_files)}
                if audit
                else {}
            )
            step.commit({table: staged_files}, append=audit_entries)
    return step


def delete_where(warehouse: Warehouse, table: str, where: Column, run_id: str) -> Step:
    """Delete the matching rows of a sales table and apply the foreign keys' ON DELETE actions.

    Deletes cascade from categories to products to order lines. Deleting a customer sets its orders'
    ``customer_id`` to null. Any other reference to a deleted row blocks the entire delete.
    """
    step = Step(warehouse, f"delete/{table}/{run_id}")
    get_constraints(table)
    if not step.done:
        with step.refusing(table):
            deletions = {table: delete(step.open(table, where), where)}
            step.commit(
                cascade_deletes(deletions, warehouse.read, FOREIGN_KEYS, step.open)
            )
    return step


def preview_deletion(warehouse: Warehouse, table: str, where: Column) -> DataFrame:
    """Count the rows that ``delete_where`` would delete, update or be blocked by, per foreign key.

    This is a dry run that reads only the key columns of the affected slices and buckets.
    """
    get_constraints(table)
    matching_rows = warehouse.read(table, verify=False).filter(where)
    return count_delete_impact(
        table, matching_rows, partial(rows_with_keys, warehouse), FOREIGN_KEYS
    )


def update_by_key(
    warehouse: Warehouse,
    table: str,
    key: tuple[str, ...],
    column: str,
    value: Column,
    run_id: str,
    audit: bool = False,
) -> Step:
    """Update one column on the row with the given primary key."""
    return update_where(
        warehouse, table, _matches_key(table, key), column, value, run_id, audit
    )


def delete_by_key(
    warehouse: Warehouse, table: str, key: tuple[str, ...], run_id: str
) -> Step:
    """Delete the row with the given primary key, cascading as in ``delete_where``."""
    return delete_where(warehouse, table, _matches_key(table, key), run_id)


def keyed_change_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows affected by raising two prices and deleting a customer and a product."""
    warehouse = Warehouse.temporary(spark, folder)
    orders = warehouse.read("trade_orders")
    customers = warehouse.read("trade_customers")
    matched_orders = join_many_to_one(
        orders, customers.select("customer_id"), "customer_id", "left_semi"
    )
    customer_id = matched_orders.agg(F.min_by("customer_id", "order_id")).first()[0]

    arrange_tables(warehouse)
    price_increase = ("unit_price", F.col("unit_price") * RAISE)
    steps = [
        update_by_key(warehouse, "products", (2,), *price_increase, run_id="1"),
        delete_by_key(warehouse, "trade_customers", (customer_id,), run_id="2"),
        delete_by_key(warehouse, "products", (100,), run_id="3"),
        update_by_key(
            warehouse, "products", (3,), *price_increase, run_id="4", audit=True
        ),
    ]
    reports = {
        statement_no: _report_affected_rows(step)
        for statement_no, step in enumerate(steps, start=1)
    }
    # The delete set customer_id to null on the orders, so restore it for the report.
    reports[2] = reports[2].withColumn("customer_id", F.lit(customer_id).cast("string"))
    return union_labelled("statement_no", reports)


def sold_out_product_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows removed by deleting discontinued, out-of-stock products."""
    warehouse = Warehouse.temporary(spark, folder)
    arrange_tables(warehouse, ("products", "order_details"))
    is_sold_out = (F.col("discontinued") == 1) & (F.col("units_in_stock") == 0)
    affected_rows = _report_affected_rows(
        delete_where(warehouse, "products", is_sold_out, TRIAL)
    )
    return affected_rows.select("table_name", "product_id", "order_id", "old_price")


def deletion_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Preview deleting Beverages and all shippers, French customers, or unshipped orders."""
    warehouse = open_folder(spark, folder)
    is_beverages = F.col("name") == "Beverages"
    delete_conditions = {
        "lookups": is_kind("shipper") | (is_kind("category") & is_beverages),
        "trade_customers": F.col("country") == "France",
        "trade_orders": F.col("shipped_date").isNull(),
    }
    previews = map_concurrently(
        spark, partial(preview_deletion, warehouse), delete_conditions
    )
    return union_labelled("deleted_from", previews)


def _matches_key(table: str, key: tuple) -> Column:
    key_columns = get_constraints(table).key
    schema = declared_schema(table)
    if len(key) != len(key_columns):
        raise SchemaMismatch(
            f"a key of {table} has a value for each of {', '.join(key_columns)}"
        )
    key_values = zip(key_columns, map(F.lit, key), strict=True)
    return all_of(
        F.col(name) == value.try_cast(schema[name].dataType)
        for name, value in key_values
    )


def _validate_assignment(
    warehouse: Warehouse,
    table: str,
    matching_rows: DataFrame,
    column: str,
    value: Column,
) -> None:
    constraints = get_constraints(table)
    cast_value = value.try_cast(matching_rows.schema[column].dataType)
    if column in (*constraints.key, "kind"):
        raise ConstraintViolation(
            f"{table}.{column} identifies its row, and cannot be set"
        )
    becomes_null = F.col(column).isNotNull() & value.isNull()
    violation_conditions = {
        "does not fit": value.isNotNull() & cast_value.isNull(),
        "is too long": F.length(cast_value.cast("string"))
        > F.lit(constraints.max_lengths.get(column)),
        "is missing": becomes_null & F.lit(column in constraints.required),
    }
    if (
        violation := matching_rows.select(
            first_matching_label(violation_conditions).alias("problem")
        )
        .dropna()
        .first()
    ):
        raise ConstraintViolation(f"a new {table}.{column} {violation[0]}")
    for fk in (fk for fk in get_foreign_keys(table) if fk.column == column):
        new_values = matching_rows.select(cast_value.alias(column))
        if not find_orphan_keys(new_values, fk, warehouse.read(fk.parent)).isEmpty():
            raise ConstraintViolation(
                f"a new {table}.{column} names no row of {fk.parent}"
            )


def _report_affected_rows(step: Step) -> DataFrame:
    schema = StructType.fromDDL(TOUCHED_COLUMNS)

    def to_report_schema(df: DataFrame) -> DataFrame:
        is_repriced = "old_unit_price" in df.columns
        price_column = "new_price" if is_repriced else "old_price"
        df = df.withColumnsRenamed(
            {"unit_price": price_column, "old_unit_price": "old_price"}
        )
        return conform_to_schema(
            df.select([c for c in df.columns if c in schema.names]), schema
        )

    return union_labelled(
        "table_name", {t: to_report_schema(step.touched(t)) for t in step.tables}
    )
