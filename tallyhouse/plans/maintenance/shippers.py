"""Insert and delete shippers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cascades import REFERRING_ROWS, delete_unreferenced
from tallyhouse.operators.changes import ACTION, insert
from tallyhouse.operators.constraints import TableConstraints, enforce_constraints
from tallyhouse.operators.shaping import named
from tallyhouse.plans.sales_rules import ORDER_SHIPPER
from tallyhouse.plans.steps import TRIAL, Step
from tallyhouse.sources.tables import is_kind
from tallyhouse.sources.warehouse import Warehouse


def add_shipper(
    warehouse: Warehouse,
    shipper_id: int,
    name: str,
    run_id: str,
    phone: str | None = None,
) -> Step:
    """Insert a shipper, or raise ``ConstraintViolation`` if any lookup row already uses its id."""
    step = Step(warehouse, f"add_shipper/{shipper_id}/{run_id}")
    if not step.done:
        values = {
            "lookup_id": shipper_id,
            "kind": "shipper",
            "name": name,
            "detail": phone,
        }
        new_row = warehouse.spark.range(1).select(
            named({k: F.lit(v) for k, v in values.items()})
        )
        changes = insert(warehouse.read("lookups"), new_row)
        enforce_constraints(changes, TableConstraints(key=("lookup_id",)))
        step.commit({"lookups": changes})
    return step


def delete_unused_shippers(
    warehouse: Warehouse, run_id: str, shipper_id: int | None = None
) -> Step:
    """Delete shippers that no order references, optionally limited to ``shipper_id``."""
    step = Step(warehouse, f"delete_unused_shippers/{shipper_id}/{run_id}")
    if not step.done:
        condition = is_kind("shipper")
        if shipper_id is not None:
            condition &= F.col("lookup_id") == shipper_id
        lookups = warehouse.read("lookups")
        orders = warehouse.read("trade_orders")
        step.commit(
            {"lookups": delete_unreferenced(lookups, condition, ORDER_SHIPPER, orders)}
        )
    return step


def shipper_delete_restricted(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each shipper can be deleted or is blocked by orders that reference it."""
    step = delete_unused_shippers(Warehouse.temporary(spark, folder), TRIAL)
    shippers = step.changed("lookups").filter(is_kind("shipper"))
    outcomes = shippers.select("lookup_id", "name", REFERRING_ROWS, ACTION)
    return outcomes.toDF("shipper_id", "shipper_name", "referring_orders", "outcome")
