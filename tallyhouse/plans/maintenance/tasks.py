"""Assign tasks to employees in bulk."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.text import notice
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.constraints import REASON
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.shaping import union_all
from tallyhouse.plans.steps import Step, rejected, stage_validated_rows
from tallyhouse.sources.warehouse import Warehouse

TASKS = "employee_tasks"
TASK_RECEIPTS = "employee_task_receipts"
REJECTED_REQUESTS = rejected("task_requests")
REQUEST_COLUMNS = (
    "request_id bigint, employee_id bigint, task_name string, assigned_date date"
)
TASK_COLUMNS = ("task_id", "employee_id", "task_name", "assigned_date")
MAX_NAME_LENGTH = 50
# Message template for each accepted request: task name, employee id and task table row count.
ASSIGNMENT_NOTICE = 'ask "%s" assigned to employee %s. Total tasks: %s'


def assign_tasks(
    warehouse: Warehouse, requests: DataFrame, run_id: str, run_date: date | None = None
) -> int:
    """Append one task per request to the task table and return the table's row count.

    Each request has a unique ``request_id`` (the sort key), an ``employee_id`` and a ``task_name``.
    Task ids continue from the stored table, which is created if missing. If the requests have no
    ``assigned_date`` column, it defaults to ``run_date`` or today. Names are truncated to 50
    characters if that removes only trailing spaces; otherwise the request is rejected.
    Rerunning a completed ``run_id`` is a no-op.
    """
    step = Step(warehouse, f"assign_tasks/{run_id}")
    existing_count = last_id = 0
    if TASKS in warehouse.tables:
        existing_count, last_id = (
            warehouse.read(TASKS).agg(F.count("*"), F.max("task_id")).first()
        )
    if step.done:
        return existing_count
    reject_reason = F.when(
        F.length(F.rtrim("task_name")) > MAX_NAME_LENGTH, "too_long:task_name"
    )
    validated = conform_to_schema(requests, StructType.fromDDL(REQUEST_COLUMNS))
    validated = validated.withColumns({"run_id": F.lit(run_id), REASON: reject_reason})
    valid_files, rejected_files = stage_validated_rows(
        warehouse, REJECTED_REQUESTS, validated
    )
    accepted = valid_files.read(warehouse.spark)
    total_count = existing_count + accepted.count()
    values = {
        "task_id": F.col("table_rows") - existing_count + (last_id or 0),
        "task_name": F.substring("task_name", 1, MAX_NAME_LENGTH),
        "total_tasks": F.lit(total_count).cast("bigint"),
    }
    if "assigned_date" not in map(str.lower, requests.columns):
        values["assigned_date"] = F.lit(run_date) if run_date else F.current_date()
    numbered = with_row_number(
        accepted, "table_rows", ["request_id"], after=existing_count
    )
    receipts = warehouse.stage(TASKS, numbered.withColumns(values))
    tasks = receipts.select(*TASK_COLUMNS)
    step.commit(
        append={
            TASKS: tasks,
            TASK_RECEIPTS: receipts,
            REJECTED_REQUESTS: rejected_files,
        }
    )
    return total_count


def take_task_requests(
    warehouse: Warehouse, requests: DataFrame, run_id: str, run_date: date | None = None
) -> DataFrame:
    """Assign tasks and return whether each request was accepted, with its assignment notice.

    ``total_tasks`` is the task table's row count immediately after the request.
    """
    assign_tasks(warehouse, requests, run_id, run_date)
    accepted_rows, rejected_rows = (
        warehouse.read(table).filter(F.col("run_id") == run_id)
        for table in (TASK_RECEIPTS, REJECTED_REQUESTS)
    )
    message = notice(ASSIGNMENT_NOTICE, "task_name", "employee_id", "table_rows")
    return union_all(
        [accepted_rows.withColumn("notice", message), rejected_rows]
    ).select(
        "request_id",
        "employee_id",
        "task_name",
        F.col(REASON).isNull().alias("accepted"),
        F.col("table_rows").alias("total_tasks"),
        "notice",
    )


def task_counts(warehouse: Warehouse) -> DataFrame:
    """Return each task with the total task count after its run and a running count per employee."""
    receipts = warehouse.read(TASK_RECEIPTS).select(*TASK_COLUMNS, "total_tasks")
    return with_row_number(receipts, "employee_tasks", ["task_id"], by=["employee_id"])
