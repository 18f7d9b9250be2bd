"""A directory of Parquet tables with atomic multi-table commits.

A job writes its tables to new directories and then publishes one small manifest that lists the
directories of every table. Readers use the latest manifest, so a job that fails before committing
has no visible effect. Files are never overwritten or deleted::

    <warehouse>/_commits/00000007.json
    <warehouse>/<table>/<unique name>/*.parquet
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from functools import cached_property
from itertools import count
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import CommitConflict, UnknownTable
from tallyhouse.session import map_concurrently
from tallyhouse.sources import filesystem
from tallyhouse.sources.exports import exported_tables, read_export
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.schemas import COLUMNS
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.table_files import TableFiles

type Rows = DataFrame | TableFiles


class Warehouse:
    """A snapshot of ``folder`` at the latest or a given version, plus this instance's commits.

    ``source`` is an export directory or another warehouse to start from. Input tables are read
    from it until a job first modifies them (copy-on-write), and the source is never changed.
    ``marks`` holds small metadata values, such as completed steps and high-water marks, that are
    committed with the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.source = source
        self.tables: dict[str, TableFiles] = {}
        self.marks: dict[str, Any] = {}
        self.version = self._newest_version() if version is None else version
        if self.version:
            self._load_manifest()

    @classmethod
    def temporary(cls, spark: SparkSession, source: str | None = None) -> Self:
        """Open an empty scratch warehouse for a dry run. It does not outlive the application."""
        return cls(spark, scratch_folder(spark, "warehouse"), source)

    def newest(self) -> "Warehouse":
        """Reopen the warehouse at its latest version, including commits from other writers."""
        return Warehouse(self.spark, self.folder, self.source)

    def as_of(self, version: int) -> "Warehouse":
        """Open the warehouse at an earlier version (time travel). Version 0 is just the source."""
        return Warehouse(self.spark, self.folder, self.source, version)

    def table_names(self) -> list[str]:
        """Return the names of the stored tables and of those inherited from the source."""
        if self._source_warehouse:
            source_tables = COLUMNS.keys() & self._source_warehouse.table_names()
        else:
            source_tables = (
                exported_tables(self.spark, self.source) if self.source else []
            )
        return sorted({*self.tables, *source_tables})

    def read(self, table: str, verify: bool = True) -> DataFrame:
        """Read the current contents of a table. See ``read_export`` for ``verify``."""
        if table in self.tables:
            return self.tables[table].read(self.spark)
        return self.read_source(table, verify)

    def read_source(self, table: str, verify: bool = True) -> DataFrame:
        """Read a table from the source, ignoring any changes committed to this warehouse."""
        if not self._is_in_source(table):
            raise UnknownTable(
                f"{self.folder} neither stores {table!r} nor has a source for it"
            )
        if self._source_warehouse:
            return self._source_warehouse.read(table, verify)
        return read_export(self.spark, self.source, table, verify)

    def unseen(self, df: DataFrame, key: str, *tables: str) -> DataFrame:
        """Anti-join ``df`` against the given tables on ``key``, ignoring any that do not exist.

        Only stored keys within the min/max range of the incoming keys are compared. With
        increasing IDs, the scan skips all older row groups, so the cost scales with the new data.
        """
        existing = [
            table
            for table in tables
            if table in self.tables and self.tables[table].folders
        ]
        if existing:
            in_range = F.col(key).between(*df.agg(F.min(key), F.max(key)).first())
            for table in existing:
                df = df.join(self.read(table).filter(in_range), key, "left_anti")
        return df

    def stage(
        self,
        table: str,
        data: Rows,
        part: Column | None = None,
        cluster: bool = False,
        layout: Layout | None = None,
    ) -> TableFiles:
        """Write data that stays invisible to readers until it is committed.

        A ``TableFiles`` is returned as is. ``part`` (the partition expression), ``cluster`` and
        ``layout`` are passed to ``TableFiles.write``. By default a table keeps its ``layout``.
        """
        if isinstance(data, TableFiles):
            return data
        if layout is None and table in self.tables:
            layout = self.tables[table].layout_for(data.columns)
        staging_dir = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        return TableFiles.write(data, staging_dir, part, cluster, layout)

    def create_missing(self, schemas: Mapping[str, StructType | str]) -> None:
        """Create an empty table for each entry in ``schemas`` that is not stored yet."""
        missing = [table for table in schemas if table not in self.tables]
        if missing:
            self.commit(
                replace={table: TableFiles.empty(schemas[table]) for table in missing}
            )

    def commit(
        self,
        replace: Mapping[str, Rows] | None = None,
        append: Mapping[str, Rows] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace tables, append to tables and update ``marks``.

        An append target that is not stored yet is first copied from the source, or else created.
        DataFrames are staged concurrently. Raises ``CommitConflict``, and publishes nothing, if
        another writer has committed since this instance's version.
        """
        append = append or {}
        to_copy = [t for t in append if t not in self.tables and self._is_in_source(t)]
        replace = {table: self.read_source(table) for table in to_copy} | dict(
            replace or {}
        )
        writes = {(table, False): data for table, data in replace.items()}
        writes |= {(table, True): data for table, data in append.items()}

        tables = dict(self.tables)
        staged = map_concurrently(
            self.spark, lambda key, data: self.stage(key[0], data), writes
        )
        for (table, is_append), files in staged.items():
            append_to_existing = is_append and table in tables
            tables[table] = (
                tables[table].followed_by(files) if append_to_existing else files
            )
        self._publish(tables, self.marks | dict(marks or {}))

    @cached_property
    def _source_warehouse(self) -> "Warehouse | None":
        """The source, if it is another warehouse rather than an export."""
        upstream = Warehouse(self.spark, self.source) if self.source else None
        if upstream is None or not upstream.version:
            return None
        paths = {
            filesystem.absolute_path(self.spark, folder)
            for folder in (self.folder, self.source)
        }
        return upstream if len(paths) > 1 else None

    def _is_in_source(self, table: str) -> bool:
        return self.source is not None and table in COLUMNS

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the many commits a stream produces.
        """

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_path(version))

        upper_bound = next(2**n for n in count() if is_missing(2**n))
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _load_manifest(self) -> None:
        manifest = json.loads(
            filesystem.read_text(self.spark, self._manifest_path(self.version))
        )
        self.source = self.source or manifest["source"]
        self.marks = manifest["marks"]
        for table, entry in manifest["tables"].items():
            self.tables[table] = TableFiles.from_entry(entry, self.folder)

    def _publish(self, tables: dict[str, TableFiles], marks: dict[str, Any]) -> None:
        entries = {
            table: files.to_entry(self.folder) for table, files in tables.items()
        }
        source = self.source and filesystem.absolute_path(self.spark, self.source)
        manifest = json.dumps({"source": source, "marks": marks, "tables": entries})
        if not filesystem.publish_text(
            self.spark, self._manifest_path(self.version + 1), manifest
        ):
            raise CommitConflict(
                f"{self.folder} has changed since version {self.version}"
            )
        self.version, self.tables, self.marks = self.version + 1, tables, marks
