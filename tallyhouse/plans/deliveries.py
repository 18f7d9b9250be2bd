"""Export reports as globally sorted files that consumers can read in order without sorting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.shaping import union_labelled
from tallyhouse.operators.skew import estimate_size_bytes
from tallyhouse.plans.sales.staff import employee_hierarchy
from tallyhouse.plans.steps import TRIAL
from tallyhouse.plans.study.pregnancy import due_date_gap
from tallyhouse.session import map_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.warehouse import Warehouse

# Each report's query and sort columns (ascending, nulls last).
REPORTS = {
    "due_dates": (due_date_gap, ("participant_id", "date_difference")),
    "hierarchy": (employee_hierarchy, ("level", "employee_id")),
}
FILE_BYTES = 128 * 2**20
# Spark pads part file numbers to five digits, so more files would break file name ordering.
MAX_FILES = 100_000


def stage_sorted(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    order: Sequence[Column],
    file_bytes: int = FILE_BYTES,
) -> TableFiles:
    """Stage rows in one folder, sorted within each file and across files in name order.

    Each task sorts and writes one range partition. A materialized row id breaks ties, so that
    duplicates can be split across partitions and a retried task gets the same rows.
    """
    numbered = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    num_files = min(estimate_size_bytes(numbered) // file_bytes + 1, MAX_FILES)
    partitioned = numbered.repartitionByRange(num_files, *order, "_serial")
    return warehouse.stage(
        table, partitioned.sortWithinPartitions(*order, "_serial").drop("_serial")
    )


def read_in_order(warehouse: Warehouse, table: str) -> DataFrame:
    """Read an exported report, adding ``row_no`` by file name and position within the file."""
    df = warehouse.read(table)
    with_metadata = df.select("*", "_metadata.file_name", "_metadata.row_index")
    preceding_files = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_offset = F.zeroifnull(F.sum("count").over(preceding_files)).alias("_before")
    file_offsets = (
        with_metadata.groupBy("file_name").count().select("file_name", row_offset)
    )
    row_no = (F.col("_before") + F.col("row_index") + 1).alias("row_no")
    # Safe to broadcast: there are at most ``MAX_FILES`` files.
    return with_metadata.join(F.broadcast(file_offsets), "file_name").select(
        row_no, *df.columns
    )


def deliver_reports(
    warehouse: Warehouse, run_id: str, file_bytes: int = FILE_BYTES
) -> list[str]:
    """Export the sorted due-date and employee hierarchy reports, and return their folders.

    Both are committed atomically, as the tables ``due_dates`` and ``hierarchy``, once per run id.
    """
    spark = warehouse.spark
    idempotency_key = f"deliver_reports/{run_id}"
    folder = warehouse.folder if warehouse.version else warehouse.source

    def stage_report(name: str, report: tuple[Callable, Sequence[str]]) -> TableFiles:
        query, sort_columns = report
        order = [F.asc_nulls_last(column) for column in sort_columns]
        return stage_sorted(warehouse, name, query(spark, folder), order, file_bytes)

    if idempotency_key not in warehouse.marks:
        staged = map_concurrently(spark, stage_report, REPORTS)
        warehouse.commit(replace=staged, marks={idempotency_key: warehouse.version + 1})
    committed_tables = warehouse.as_of(warehouse.marks[idempotency_key]).tables
    return [path for name in REPORTS for path in committed_tables[name].folders]


def ordered_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export both reports to a temporary warehouse and return their rows numbered in file order."""
    warehouse = Warehouse.temporary(spark, folder)
    deliver_reports(warehouse, TRIAL)
    output_columns = {
        "due_dates": REPORTS["due_dates"][1],
        "hierarchy": ("employee_id", "level"),
    }
    reports = {
        name: read_in_order(warehouse, name).select("row_no", *columns)
        for name, columns in output_columns.items()
    }
    renamed = {
        name: df.toDF("row_no", "row_id", "measure") for name, df in reports.items()
    }
    return union_labelled("report", renamed)
