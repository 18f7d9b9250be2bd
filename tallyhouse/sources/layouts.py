"""Bucketing and hash partitioning of large tables, to reduce join shuffles and prune scans."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

SLICE = "_slice"
# Target file size. A file is the smallest unit that an update rewrites.
FILE_BYTES = 64 * 2**20
# One task sorts or aggregates a whole bucket, so memory scales with row count, not size on disk.
BUCKET_ROWS = 2**21
MAX_SLICES = 16
MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class Layout:
    """A table layout that is bucketed by one key within hash partitions (*slices*) of another.

    Tables with the same bucketing join without a shuffle. A lookup on either key prunes all other
    buckets or slices. Files are sorted by the keys, with Bloom filters on both and row groups of
    ``group_rows`` rows, so a lookup also skips most of each file that it opens.
    """

    bucket_by: str
    slice_by: str | None = None
    buckets: int = 4
    slices: int = 4
    group_rows: int = 250_000

    @property
    def keys(self) -> list[str]:
        """The slice and bucket key columns, in file sort order."""
        return [key for key in (self.slice_by, self.bucket_by) if key]

    def sized_for(self, table_bytes: int, rows: int = 0) -> Self:
        """Return a copy with the bucket and slice counts scaled up for the given table size.

        If a row count ``rows`` is given, buckets are also sized to average under ``BUCKET_ROWS``.
        """
        num_files = 1 << (table_bytes // FILE_BYTES).bit_length()
        # A join runs one task per bucket, so increase the bucket count first.
        num_slices = (
            max(self.slices, min(num_files // 256, MAX_SLICES)) if self.slice_by else 1
        )
        required_buckets = max(
            num_files // num_slices, 1 << (rows // BUCKET_ROWS).bit_length()
        )
        num_buckets = max(self.buckets, min(required_buckets, MAX_BUCKETS))
        return replace(self, buckets=num_buckets, slices=num_slices)

    def slice_of(self, key: Column) -> Column:
        """Return the slice ID for a key, which must have the same type as the stored column."""
        return F.pmod(F.xxhash64(key), F.lit(self.slices)).cast("int")

    def bucket_of(self, key: Column) -> Column:
        """Return the bucket ID for a key, which must have the same type as the stored column."""
        return F.pmod(F.hash(key), F.lit(self.buckets))

    def write(
        self, rows: DataFrame, folder: str, partitions: Sequence[str] = ()
    ) -> None:
        """Write rows to a new directory, partitioned by ``partitions`` and then by slice.

        A rebalance co-locates each file's rows and splits skewed keys across several files.
        """
        slice_cols = (
            {SLICE: self.slice_of(F.col(self.slice_by))} if self.slice_by else {}
        )
        hash_cols = {**slice_cols, "_bucket": self.bucket_of(F.col(self.bucket_by))}
        rebalanced_df = (
            rows.withColumns(hash_cols).hint("rebalance", *hash_cols).drop("_bucket")
        )
        options = {
            "parquet.block.row.count.limit": self.group_rows,
            # Each row group gets the smallest filter, from 1 MB down to 1 KB, that fits its keys.
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.candidates.number": 11,
            **{f"parquet.bloom.filter.enabled#{key}": True for key in self.keys},
        }
        writer = rebalanced_df.write.format("parquet").options(path=folder, **options)
        writer = writer.partitionBy(*partitions, *slice_cols).bucketBy(
            self.buckets, self.bucket_by
        )
        with _temporary_external_table(rows.sparkSession) as table_name:
            writer.sortBy(*self.keys).saveAsTable(table_name)

    def read_buckets(
        self, spark: SparkSession, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        """Read the directories as a single bucketed table."""
        root = posixpath.commonprefix(list(folders)).rpartition("/")[0]
        pattern = f"{root}/{{{','.join(folder.removeprefix(f'{root}/') for folder in folders)}}}"
        location = pattern.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION '{location}' "
                f"CLUSTERED BY (`{self.bucket_by}`) INTO {self.buckets} BUCKETS"
            )
            df = spark.table(table_name)
        for field in schema:
            if field.metadata:
                df = df.withMetadata(field.name, field.metadata)
        return df

    def read_slices(
        self, spark: SparkSession, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        """Read the directories as a single table with ``SLICE`` as an extra partition column."""
        partitioned_schema = StructType([*schema, StructField(SLICE, IntegerType())])
        # Each directory is a separate table root, which partition discovery rejects by default.
        reader = spark.read.option("ignoreInvalidPartitionPaths", True)
        return reader.schema(partitioned_schema).parquet(*folders)


def in_buckets(buckets: Sequence[int]) -> Column:
    """Return a predicate on the bucket ID in the file name. Other files are never opened."""
    bucket_id_sql = (
        "substring_index(substring_index(_metadata.file_name, '.', 1), '_', -1)"
    )
    return F.expr(f"int({bucket_id_sql}) IN ({', '.join(map(str, buckets))})")


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Spark only supports bucketing for tables registered in its catalog.
    """
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
