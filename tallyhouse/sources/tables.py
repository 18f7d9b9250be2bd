"""Read report inputs by table name from an export directory or a warehouse."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.warehouse import Warehouse

type TableReader = Callable[[str], DataFrame]


def open_folder(spark: SparkSession, folder: str) -> Warehouse:
    """Open a directory for reading. An export opens as a warehouse with itself as the source."""
    warehouse = Warehouse(spark, folder)
    if not warehouse.version:
        warehouse.source = folder
    return warehouse


def table_reader(spark: SparkSession, folder: str) -> TableReader:
    """Return a function that reads tables by name. Warehouse reads all use the same snapshot."""
    return cache(partial(open_folder(spark, folder).read, verify=False))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a single table."""
    return table_reader(spark, folder)(table)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several tables from a consistent snapshot."""
    return list(map(table_reader(spark, folder), tables))


def is_kind(kind: str) -> Column:
    """Return a predicate matching the ``lookups`` rows of one kind, such as shippers."""
    return F.col("kind") == kind


def code_table(lookups_df: DataFrame, kind: str) -> DataFrame:
    """Return the lookup table for ``kind``, with columns ``<kind>_id`` and ``<kind>_name``."""
    return lookups_df.filter(is_kind(kind)).select(
        F.col("lookup_id").alias(f"{kind}_id"), F.col("name").alias(f"{kind}_name")
    )
