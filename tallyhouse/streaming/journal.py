"""A keyed merge-on-read table that a stream can upsert into without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import (
    INSERTED,
    UPDATED,
    MergeClause,
    merge,
    get_resulting_table,
)
from tallyhouse.operators.groups import latest_per_key
from tallyhouse.operators.keyed_access import rows_with_keys
from tallyhouse.operators.skew import estimate_size_bytes
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.warehouse import Rows, Warehouse

# Compact once the delta row count exceeds this fraction of the base row count. This limits write
# amplification to at most four rewritten base rows per incoming row.
FOLD_SHARE = 0.25
MAX_RECENT_FOLDERS = 64


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base table, ``<name>_settled``, and a delta table, ``<name>_recent``, merged on read.

    A row with a new key is inserted, and one that is later in ``order`` overwrites ``columns``.
    A ``layout`` for the base table makes key lookups cheap.
    """

    name: str
    key: str
    order: Sequence[str]
    columns: Sequence[str]
    layout: Layout | None = None

    @property
    def settled(self) -> str:
        """The name of the base table, which holds the rows as of the last compaction."""
        return f"{self.name}_settled"

    @property
    def recent(self) -> str:
        """The name of the delta table that batches append to."""
        return f"{self.name}_recent"

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current rows."""
        base_df = warehouse.read(self.settled)
        return self._current(base_df, warehouse.tables[self.recent])

    def look_up(self, warehouse: Warehouse, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given distinct keys. Small key sets scan little data."""
        delta_files = warehouse.tables[self.recent]
        base_df = rows_with_keys(warehouse, self.settled, keys)
        if not delta_files.folders:
            return base_df
        return self._merged(base_df, rows_with_keys(warehouse, self.recent, keys))

    def extended(self, warehouse: Warehouse, rows: DataFrame) -> dict[str, Rows]:
        """Stage an upsert of the batch's latest row per key and return the tables to replace."""
        spark = warehouse.spark
        base_df = warehouse.read(self.settled)

        def stage_delta(changes_df: DataFrame) -> TableFiles:
            latest_df = latest_per_key(changes_df, self.key, self.order)
            return warehouse.stage(self.recent, latest_df, F.lit("new"))

        delta_files = warehouse.tables[self.recent].followed_by(stage_delta(rows))
        if delta_files.read(spark).count() > FOLD_SHARE * base_df.count():
            size_bytes = estimate_size_bytes(base_df) + estimate_size_bytes(
                delta_files.read(spark)
            )
            layout = self.layout and self.layout.sized_for(size_bytes)
            compacted = warehouse.stage(
                self.settled, self._current(base_df, delta_files), layout=layout
            )
            return {self.settled: compacted, self.recent: delta_files.only()}
        if len(delta_files.folders) > MAX_RECENT_FOLDERS:
            delta_files = stage_delta(delta_files.read(spark))
        return {self.recent: delta_files}

    def _current(self, base_df: DataFrame, delta_files: TableFiles) -> DataFrame:
        if not delta_files.folders:
            return base_df
        return self._merged(base_df, delta_files.read(base_df.sparkSession))

    def _merged(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(delta_df, self.key, self.order)
        new, old = (
            F.struct(*(f"{side}.{n}" for n in self.order))
            for side in ("source", "target")
        )
        clauses = [
            MergeClause(UPDATED, new > old, (*self.columns, *self.order)),
            MergeClause(INSERTED),
        ]
        return get_resulting_table(merge(base_df, latest_df, [self.key], clauses))
