"""A table represented as a list of Parquet directories."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import SchemaMismatch
from tallyhouse.sources.filesystem import count_matches, list_names
from tallyhouse.sources.layouts import SLICE, Layout

# Partition values produced when partitioning by a boolean condition.
MATCHING, OTHERS = "true", "false"
FILE_PATH = "_metadata.file_path"

_PART = "_part"
# Partition directories plus file name, which uniquely identify a file even if the table is moved.
_FILE_KEY = r"(?:/_\w+=[^/]+)*/[^/]+$"
_FOLDER_AND_FILE = re.compile(rf"(.*?)((?:/{SLICE}=\d+)?/[^/]+)")


@dataclass(frozen=True)
class TableFiles:
    """A table's Parquet directories, read schema and ``hidden`` (dropped but stored) columns.

    Subsetting and combining instances are metadata-only operations, so one write can back several
    tables. ``replaced`` files have been superseded by an update: they stay on disk but are skipped
    on read. If set, ``layout`` applies to all directories.
    """

    folders: tuple[str, ...]
    schema: StructType
    hidden: frozenset[str] = frozenset()
    layout: Layout | None = None
    replaced: frozenset[str] = frozenset()

    @classmethod
    def empty(cls, schema: StructType | str) -> Self:
        """Return an empty table with the given schema, as a ``StructType`` or DDL string."""
        return cls(
            (), StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

    @classmethod
    def write(
        cls,
        df: DataFrame,
        folder: str,
        partition_expr: Column | None = None,
        cluster: bool = False,
        layout: Layout | None = None,
    ) -> Self:
        """Write a DataFrame to a new directory.

        ``partition_expr`` must evaluate to a non-null boolean, number or path-safe string. Rows
        are partitioned by it in the same pass, so that ``only`` can select them. With many
        partitions, ``cluster`` rebalances the rows into a few large files instead of one per
        partition and task.
        """
        partition_cols = {} if partition_expr is None else {_PART: partition_expr}
        tagged_df = df.withColumns(partition_cols)
        if layout:
            layout.write(tagged_df, folder, list(partition_cols))
        else:
            output_df = (
                tagged_df.hint("rebalance", *partition_cols) if cluster else tagged_df
            )
            output_df.write.partitionBy(*partition_cols).parquet(folder)
        if partition_expr is None:
            return cls((folder,), df.schema, layout=layout)
        partition_dirs = [
            name for name in list_names(df.sparkSession, folder) if _part_of(name)
        ]
        return cls(
            tuple(f"{folder}/{name}" for name in partition_dirs),
            df.schema,
            layout=layout,
        )

    @classmethod
    def from_entry(cls, entry: dict[str, Any], root: str) -> Self:
        """Deserialize a manifest entry produced by ``to_entry``."""
        return cls(
            tuple(f"{root}/{folder}" for folder in entry["folders"]),
            StructType.fromJson(entry["schema"]),
            frozenset(entry["hidden"]),
            entry.get("layout") and Layout(**entry["layout"]),
            frozenset(f"{root}/{file}" for file in entry.get("replaced", ())),
        )

    def to_entry(self, root: str) -> dict[str, Any]:
        """Return a JSON-serializable manifest entry, with paths relative to ``root``."""
        return {
            "folders": [folder.removeprefix(f"{root}/") for folder in self.folders],
            "schema": self.schema.jsonValue(),
            "hidden": sorted(self.hidden),
            "layout": self.layout and asdict(self.layout),
            "replaced": sorted(file.removeprefix(f"{root}/") for file in self.replaced),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, preserving any bucketing. Columns missing from older files are null."""
        if self.layout and self.folders:
            return self._current(
                self.layout.read_buckets(spark, self.schema, self.folders)
            )
        return self._current(self._read_plainly(spark, self.folders))

    def read_slices(self, spark: SparkSession) -> DataFrame:
        """Read a hash-partitioned table, including its ``SLICE`` partition column."""
        return self._current(self.layout.read_slices(spark, self.schema, self.folders))

    def split(
        self, spark: SparkSession, paths: Iterable[str]
    ) -> tuple[DataFrame, Self]:
        """Return the rows in ``paths`` (``FILE_PATH`` values) and the table without those files."""
        folders_by_suffix = {_folder_suffix(folder): folder for folder in self.folders}
        files_by_folder = defaultdict(list)
        for path in paths:
            folder_uri, file = _FOLDER_AND_FILE.fullmatch(unquote(path)).groups()
            folder = folders_by_suffix[_folder_suffix(folder_uri)]
            files_by_folder[folder].append(folder + file)

        replaced_counts = Counter(map(_folder_of, self.replaced))
        read_paths = []
        for folder, files in files_by_folder.items():
            num_files = count_matches(spark, f"{folder}/{{part-*,{SLICE}=*/part-*}}")
            read_paths += (
                [folder] if replaced_counts[folder] + len(files) == num_files else files
            )
        remaining = replace(
            self, replaced=self.replaced.union(*files_by_folder.values())
        )
        df = self._read_plainly(spark, read_paths)
        return self._current(df) if read_paths else df, remaining.without_folders(
            read_paths
        )

    def without_folders(self, folders: Iterable[str]) -> Self:
        """Return a copy that excludes the given directories."""
        excluded = set(folders)
        return replace(
            self,
            folders=tuple(folder for folder in self.folders if folder not in excluded),
            replaced=frozenset(
                file for file in self.replaced if _folder_of(file) not in excluded
            ),
        )

    @property
    def parts(self) -> set[str]:
        """The values of the non-empty partitions. Unpartitioned data has the empty string."""
        return {_part_of(folder) for folder in self.folders}

    def only(self, *partitions: str) -> Self:
        """Return a copy with only the given partitions."""
        selected = set(partitions)
        return self.without_folders(
            f for f in self.folders if _part_of(f) not in selected
        )

    def without(self, *partitions: str) -> Self:
        """Return a copy that excludes the given partitions."""
        return self.only(*self.parts.difference(partitions))

    def with_schema(self, schema: StructType) -> Self:
        """Return a copy with a new read schema over the same files. Added columns read as null."""
        if reused_names := self.hidden.intersection(schema.names):
            raise SchemaMismatch(
                f"rewrite the table before reusing the name {min(reused_names)}"
            )
        dropped = set(self.schema.names).difference(schema.names)
        layout = self.layout_for(schema.names)
        return replace(self, schema=schema, hidden=self.hidden | dropped, layout=layout)

    def layout_for(self, columns: Iterable[str]) -> Layout | None:
        """Return the table's layout if ``columns`` includes all of its keys, otherwise None."""
        return (
            self.layout
            if self.layout and set(self.layout.keys) <= set(columns)
            else None
        )

    def select(self, *columns: str) -> Self:
        """Return a copy with only the given columns, in that order."""
        return self.with_schema(StructType([self.schema[name] for name in columns]))

    def drop(self, *columns: str) -> Self:
        """Return a copy that excludes the given columns."""
        return self.select(*(name for name in self.schema.names if name not in columns))

    def followed_by(self, other: Self) -> Self:
        """Return a copy with ``other`` appended. It may add columns but must keep existing ones."""
        incoming_fields = {field.simpleString() for field in other.schema}
        for field in self.schema:
            if field.simpleString() not in incoming_fields:
                raise SchemaMismatch(
                    f"appended rows have no column {field.simpleString()}"
                )
        hidden = self.with_schema(other.schema).hidden | other.hidden
        layouts = {files.layout for files in (self, other) if files.folders} or {
            self.layout
        }
        return replace(
            other,
            folders=self.folders + other.folders,
            hidden=hidden,
            layout=layouts.pop() if len(layouts) == 1 else None,
            replaced=self.replaced | other.replaced,
        )

    def _read_plainly(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        if not paths:
            null_cols = [
                F.lit(None)
                .cast(field.dataType)
                .alias(field.name, metadata=field.metadata)
                for field in self.schema
            ]
            return spark.range(1).select(null_cols).limit(0)
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def _current(self, df: DataFrame) -> DataFrame:
        """Filter out replaced files. Spark prunes them from its listing without opening them."""
        if not self.replaced:
            return df
        keys = sorted(re.search(_FILE_KEY, file)[0] for file in self.replaced)
        # Spark also evaluates the filter per row. Checking the name first usually skips the regex.
        name_matches = F.col("_metadata.file_name").isin(
            [key.rpartition("/")[2] for key in keys]
        )
        return df.filter(
            ~(name_matches & F.regexp_extract(FILE_PATH, _FILE_KEY, 0).isin(keys))
        )


def _folder_suffix(folder: str) -> tuple[str, ...]:
    """Return the last two path segments, which identify a directory regardless of its prefix."""
    return tuple(folder.split("/")[-2:])


def _folder_of(file: str) -> str:
    return _FOLDER_AND_FILE.fullmatch(file)[1]


def _part_of(folder: str) -> str:
    return folder.rpartition("/")[2].partition(f"{_PART}=")[2]
