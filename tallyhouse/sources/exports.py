"""Exported tables: a directory with one ``<table>.parquet`` file or directory per table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.errors import SchemaMismatch
from tallyhouse.sources.filesystem import list_names
from tallyhouse.sources.schemas import COLUMNS, declared_schema


def export_path(folder: str, table: str) -> str:
    """Return the path of a table in an export directory."""
    return f"{folder}/{table}.parquet"


def exported_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the declared tables present in an export directory."""
    names = list_names(spark, folder)
    return [table for table in COLUMNS if f"{table}.parquet" in names]


def read_export(
    spark: SparkSession, folder: str, table: str, verify: bool = True
) -> DataFrame:
    """Read a table with its declared schema.

    Spark reads missing Parquet columns as null. ``verify`` raises ``SchemaMismatch`` instead, at
    the cost of one footer read. Any job that persists what it reads should leave it enabled.
    """
    path = export_path(folder, table)
    schema = declared_schema(table)
    if verify:
        require_columns(path, spark.read.parquet(path).columns, schema.names)
    return spark.read.schema(schema).parquet(path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up every unprocessed file, regardless of age."""
    # By default, Spark ignores new files that are more than a week older than the latest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_export(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table with its declared schema, picking up new files as they arrive."""
    reader = file_stream_reader(spark, files_per_batch).schema(declared_schema(table))
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def require_columns(
    source: str, actual: Iterable[str], required: Iterable[str]
) -> None:
    """Raise ``SchemaMismatch`` if any required column is missing (case-insensitive)."""
    present = {name.lower() for name in actual}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"{source} has no column {', '.join(missing)}")
