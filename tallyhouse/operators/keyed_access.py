"""Key lookups and copy-on-write updates that touch only the files containing matching rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import all_of
from tallyhouse.operators.shaping import named
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.layouts import SLICE, Layout, in_buckets
from tallyhouse.sources.table_files import FILE_PATH, TableFiles
from tallyhouse.sources.warehouse import Warehouse

# Up to this many keys are pushed down as an IN list, which lets Parquet skip row groups. Larger
# key sets use a min/max range filter and bucket pruning instead.
MAX_LISTED_KEYS = 200

# A row predicate, or a DataFrame of distinct keys whose column names match the table's.
type Match = Column | DataFrame


class FileRewrite:
    """Tracks which files of a table a change rewrites. Files in ``untouched`` are kept as they are.

    A table that is not stored yet has no files to keep, so its first change writes it in full.
    """

    def __init__(self, warehouse: Warehouse, table: str):
        self.warehouse, self.table = warehouse, table
        self.untouched: TableFiles | None = warehouse.tables.get(table)

    def open(self, match: Match) -> DataFrame:
        """Mark the untouched files that contain a match for rewrite, and return all their rows.

        Only file paths are collected, and the search scans only the columns used by ``match``.
        """
        spark = self.warehouse.spark
        files = self.untouched
        if files is None:
            table_df = self.warehouse.read(self.table)
            self.untouched = TableFiles.empty(table_df.schema)
            return table_df
        paths = []
        if files.folders:
            if isinstance(match, Column):
                matched_files = files.read(spark).filter(match).select(FILE_PATH)
            else:
                matched_files = _read_rows_by_keys(files, match, FILE_PATH)
            paths = [path for (path,) in matched_files.distinct().collect()]
        rewrite_df, self.untouched = files.split(spark, paths)
        return rewrite_df


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to the distinct ``keys``, also pushing key filters down to the scan."""
    matched = join_many_to_one(
        _add_pushdown_filters(rows, keys), keys, keys.columns, "left_semi"
    )
    return matched.select(rows.columns)


def rows_with_keys(warehouse: Warehouse, table: str, keys: DataFrame) -> DataFrame:
    """Return a table's rows matching the distinct ``keys``, scanning as little data as possible."""
    files = warehouse.tables.get(table)
    if files is None or not files.folders:
        return filter_by_keys(warehouse.read(table, verify=False), keys)
    return _read_rows_by_keys(files, keys, *files.schema.names)


def _read_rows_by_keys(files: TableFiles, keys: DataFrame, *columns: str) -> DataFrame:
    """Read rows by key. If the key determines the slice, join on it too for partition pruning."""
    spark, layout = keys.sparkSession, files.layout
    key_casts = {
        key: F.col(key).try_cast(files.schema[key].dataType) for key in keys.columns
    }
    lookup_keys = keys.select(named(key_casts))
    if layout and layout.slice_by in key_casts:
        rows = _add_pushdown_filters(files.read_slices(spark), lookup_keys, layout)
        lookup_keys = lookup_keys.withColumn(
            SLICE, layout.slice_of(F.col(layout.slice_by))
        )
        # Dynamic partition pruning requires a filter on this side, even if it removes no rows.
        lookup_keys = lookup_keys.filter(F.col(SLICE) >= 0)
    else:
        rows = _add_pushdown_filters(files.read(spark), lookup_keys, layout)
    rows = rows.select(*lookup_keys.columns, F.struct(*columns).alias("_row"))
    return join_many_to_one(rows, lookup_keys, lookup_keys.columns, "left_semi").select(
        "_row.*"
    )


def _add_pushdown_filters(
    rows: DataFrame, keys: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Add data-skipping filters that never exclude a row matching one of the keys."""
    key_rows = keys.take(MAX_LISTED_KEYS + 1)
    use_in_list = len(key_rows) <= MAX_LISTED_KEYS
    if use_in_list:
        filters = [
            F.col(key).isin([row[key] for row in key_rows]) for key in keys.columns
        ]
    else:
        bounds = keys.agg(
            *(F.array(F.min(k), F.max(k)).alias(k) for k in keys.columns)
        ).first()
        filters = [F.col(key).between(*bounds[key]) for key in keys.columns]
    can_prune_buckets = key_rows and layout and layout.bucket_by in keys.columns
    # Spark prunes buckets for an IN list automatically, unless the table is read by slice.
    if can_prune_buckets and (not use_in_list or layout.slice_by in keys.columns):
        [buckets] = keys.agg(
            F.collect_set(layout.bucket_of(F.col(layout.bucket_by)))
        ).first()
        if len(buckets) < layout.buckets:
            filters.append(in_buckets(buckets))
    return rows.filter(all_of(filters))
