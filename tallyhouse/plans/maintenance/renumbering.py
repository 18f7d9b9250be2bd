"""Reassign all order ids from a sequence and persist the sequence for later inserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolation
from tallyhouse.operators.ordering import nulls_last, with_row_number
from tallyhouse.operators.shaping import union_labelled
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.maintenance.order_feed import FIRST_ORDER_ID, ORDER_SEQUENCE
from tallyhouse.plans.steps import TRIAL
from tallyhouse.session import map_concurrently
from tallyhouse.sources.table_files import MATCHING, OTHERS
from tallyhouse.sources.warehouse import Warehouse

ID_CHANGES = "order_id_changes"
ORPHANED_LINES = "orphaned_order_lines"


def renumber_orders(
    warehouse: Warehouse, run_id: str, start: int = FIRST_ORDER_ID, step: int = 1
) -> None:
    """Renumber orders by date from ``start`` in increments of ``step``, cascading to order lines.

    Null dates sort last, and ties are broken by the old id. All ids change atomically, and
    ``order_id_changes`` records the old-to-new mapping. Orphaned lines could collide with the new
    ids, so they are moved unchanged to ``orphaned_order_lines``. ``insert_orders`` continues the
    sequence.
    """
    if step < 1:
        raise ConstraintViolation("the step of a sequence must be positive")
    run_marker = f"renumber_orders/{run_id}"
    if run_marker in warehouse.marks:
        return
    orders = warehouse.read("trade_orders")
    lines = warehouse.read("order_details")
    with_old_ids = orders.withColumn("old_order_id", F.col("order_id"))
    sort_keys = [*nulls_last("order_date"), "old_order_id"]
    numbered = with_row_number(
        with_old_ids, "order_id", sort_keys, after=start - step, step=step
    )
    new_orders = warehouse.stage("trade_orders", numbered)
    id_changes = new_orders.select("old_order_id", "order_id", "order_date")

    id_map = (
        id_changes.read(warehouse.spark)
        .drop("order_date")
        .toDF("order_id", "new_order_id")
    )
    remapped = join_many_to_one(lines, id_map, "order_id", "left")
    remapped = remapped.withColumn("order_id", F.coalesce("new_order_id", "order_id"))
    remapped = remapped.select(
        *lines.columns, F.col("new_order_id").isNotNull().alias("has_order")
    )
    new_lines = warehouse.stage("order_details", remapped, F.col("has_order")).drop(
        "has_order"
    )
    warehouse.commit(
        replace={
            "trade_orders": new_orders.drop("old_order_id"),
            "order_details": new_lines.only(MATCHING),
            ID_CHANGES: id_changes,
        },
        append={ORPHANED_LINES: new_lines.only(OTHERS)},
        marks={
            run_marker: True,
            ORDER_SEQUENCE: {"next": start + step * id_map.count(), "step": step},
        },
    )


def order_sequence_numbering(
    spark: SparkSession,
    folder: str,
    start: int = FIRST_ORDER_ID,
    steps: tuple[int, ...] = (1, 10),
) -> DataFrame:
    """Return each order's old id, new id and line totals after renumbering with each step size."""

    def run_with_step(step: int, warehouse: Warehouse) -> DataFrame:
        renumber_orders(warehouse, TRIAL, start, step)
        by_order = warehouse.read("order_details").groupBy("order_id")
        totals = by_order.agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("quantity")
        )
        orders = warehouse.read(ID_CHANGES)
        return orders.join(totals, "order_id", "left").select(
            "old_order_id",
            F.col("order_id").alias("new_order_id"),
            "order_date",
            F.zeroifnull("lines").alias("line_count"),
            F.zeroifnull("quantity").alias("total_quantity"),
        )

    warehouses = {step: Warehouse.temporary(spark, folder) for step in steps}
    return union_labelled(
        "sequence_step", map_concurrently(spark, run_with_step, warehouses)
    )
