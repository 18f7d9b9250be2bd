"""Table copies, in a single commit or in resumable batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.warehouse import Warehouse

BATCHES_PER_COMMIT = 10_000_000


def batch_log_table_name(target: str) -> str:
    """Return the name of the table with each batch's row count and high-water mark."""
    return f"{target}_batches"


def batched_rows_table_name(target: str) -> str:
    """Return the name of the table that exposes the copied rows with their ``batch_no``."""
    return f"{target}_by_batch"


def copy_table(
    warehouse: Warehouse, source: DataFrame, target: str, empty: bool = False
) -> None:
    """Create or replace ``target`` from ``source``. With ``empty``, copy only the schema."""
    warehouse.commit(
        replace={target: TableFiles.empty(source.schema) if empty else source}
    )


def copy_in_batches(
    warehouse: Warehouse,
    source: DataFrame,
    target: str,
    key: str,
    batch_size: int = 100,
    after: int = 0,
    fresh: bool = False,
    batches_per_commit: int = BATCHES_PER_COMMIT,
) -> None:
    """Copy the rows whose unique integer key is greater than ``after``, in numbered batches.

    Rows are numbered and written once, partitioned by commit. The partitions are then committed in
    order, each with its batch log entries. Later runs resume after the last high-water mark.
    A first or ``fresh`` run starts from an empty target.
    """
    checkpoint_key = f"copy_in_batches/{target}"
    if fresh or checkpoint_key not in warehouse.marks:
        batched_rows = source.withColumn("batch_no", F.lit(0).cast("bigint"))
        tables = {
            target: source,
            batched_rows_table_name(target): batched_rows,
            batch_log_table_name(target): _build_batch_log(batched_rows, key),
        }
        empty_tables = {
            table: TableFiles.empty(df.schema) for table, df in tables.items()
        }
        warehouse.commit(replace=empty_tables, marks={checkpoint_key: after})

    last_batch_no = 0
    high_water_mark = warehouse.marks[checkpoint_key]
    if warehouse.tables[batch_log_table_name(target)].folders:
        batch_log = warehouse.read(batch_log_table_name(target))
        last_batch_no, high_water_mark = batch_log.agg(
            F.max("batch_no"), F.max("batch_last_id")
        ).first()
    batch_no = F.col("batch_no")
    numbered_rows = with_row_number(
        source.filter(F.col(key) > high_water_mark), "batch_no", [key]
    )
    batched_rows = numbered_rows.withColumn(
        "batch_no", last_batch_no + _integer_divide(batch_no - 1, batch_size) + 1
    )
    commit_no = _integer_divide(batch_no - last_batch_no - 1, batches_per_commit)
    data_files = warehouse.stage(target, batched_rows, commit_no)
    log_files = warehouse.stage(
        batch_log_table_name(target),
        _build_batch_log(data_files.read(warehouse.spark), key),
        commit_no,
    )
    tables = {
        target: data_files.drop("batch_no"),
        batched_rows_table_name(target): data_files,
        batch_log_table_name(target): log_files,
    }
    for partition in sorted(data_files.parts, key=int):
        warehouse.commit(
            append={table: files.only(partition) for table, files in tables.items()}
        )


def batched_copy(spark: SparkSession, folder: str, batch_size: int = 100) -> DataFrame:
    """Copy the enrolment table in batches and return rows with batch size and high-water mark."""
    warehouse = Warehouse.temporary(spark, folder)
    target = "study_enrolment_copy"
    enrolment = warehouse.read("study_enrolment")
    copy_in_batches(warehouse, enrolment, target, "participant_id", batch_size)
    batched_rows = warehouse.read(batched_rows_table_name(target))
    batch_log = warehouse.read(batch_log_table_name(target))
    return batched_rows.join(batch_log, "batch_no").select(
        *enrolment.columns, *batch_log.columns
    )


def _build_batch_log(batched_rows: DataFrame, key: str) -> DataFrame:
    return batched_rows.groupBy("batch_no").agg(
        F.count("*").cast("int").alias("batch_rows"), F.max(key).alias("batch_last_id")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
