"""File compaction and obsolete folder detection, to keep reads fast and limit storage use."""

from functools import reduce

from pyspark.sql import functions as F

from tallyhouse.errors import UnknownTable
from tallyhouse.plans.steps import RECORD_SUFFIX
from tallyhouse.session import map_concurrently
from tallyhouse.sources.filesystem import list_names
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.warehouse import Warehouse


def compact_table(warehouse: Warehouse, table: str) -> None:
    """Compact a stored table that has small or superseded files from appends or changes."""
    if table not in warehouse.tables:
        raise UnknownTable(f"{warehouse.folder} stores no table {table!r}")
    files = warehouse.tables[table]

    def compact_partition(partition: str, partition_files: TableFiles) -> TableFiles:
        if len(partition_files.folders) == 1 and not partition_files.replaced:
            return partition_files
        df = partition_files.read(warehouse.spark).hint("rebalance")
        return warehouse.stage(table, df, F.lit(partition) if partition else None)

    partitions = map_concurrently(
        warehouse.spark, compact_partition, {p: files.only(p) for p in files.parts}
    )
    compacted_files = reduce(
        TableFiles.followed_by, partitions.values(), TableFiles.empty(files.schema)
    )
    warehouse.commit(replace={table: compacted_files})


def list_obsolete_folders(warehouse: Warehouse) -> list[str]:
    """List the folders used only by earlier versions or incomplete runs, without deleting them.

    They can be deleted while no job or reader is running, but doing so loses those versions and
    their steps' row-level change records.
    """
    root, spark = warehouse.folder, warehouse.spark
    active_write_ids = {
        folder.removeprefix(f"{root}/").split("/")[1]
        for table, files in warehouse.tables.items()
        if not table.endswith(RECORD_SUFFIX)
        for folder in files.folders
    }
    return [
        f"{root}/{table}/{write_id}"
        for table in sorted(warehouse.tables.keys() & set(list_names(spark, root)))
        for write_id in list_names(spark, f"{root}/{table}")
        if write_id not in active_write_ids
    ]
