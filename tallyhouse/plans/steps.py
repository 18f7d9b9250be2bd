"""Commit a job's changes as named, atomic and idempotent steps."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolation
from tallyhouse.operators.changes import (
    DELETED,
    WRITE_ACTIONS,
    table_columns,
    mark_unchanged,
    has_action,
)
from tallyhouse.operators.constraints import REASON
from tallyhouse.operators.keyed_access import Match, FileRewrite
from tallyhouse.operators.shaping import union_all, union_labelled
from tallyhouse.plans.sales_rules import CODE_TABLES
from tallyhouse.session import map_concurrently
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.table_files import MATCHING, OTHERS, TableFiles
from tallyhouse.sources.warehouse import Rows, Warehouse

# Run id for a one-off job in a temporary warehouse.
TRIAL = "trial"
# Table name suffix for the change log of the latest step that modified a table.
RECORD_SUFFIX = "@step"

logger = logging.getLogger(__name__)


class Step:
    """An atomic warehouse change. Jobs skip steps that are ``done``, so reruns are idempotent.

    The step's commit marker stores its row counts and version. The row-level change log is read
    from that version and is available as long as the version's folders are retained. The log
    shares data files with the tables themselves, so it requires no extra write.

    Changes replace only the files read through ``open``, or the whole table if it was not opened.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self._counts: dict[str, list[int | None]] = {}
        self._rewrites: dict[str, FileRewrite] = {}
        if self.done:
            logger.warning("%s has already run, and is skipped", name)

    @property
    def done(self) -> bool:
        """Whether the step has been committed or rejected."""
        return self.name in self.warehouse.marks

    @property
    def refusal(self) -> str | None:
        """The reason the completed step was rejected, or None if it succeeded."""
        return self.warehouse.marks[self.name].get("refusal")

    @property
    def tables(self) -> list[str]:
        """The completed step's target tables, whether or not they were modified."""
        return self.warehouse.marks[self.name]["tables"]

    def open(self, table: str, match: Match) -> DataFrame:
        """Return all rows from files containing a match, skipping files this step already opened."""
        return self._rewrites.setdefault(
            table, FileRewrite(self.warehouse, table)
        ).open(match)

    def stage(self, table: str, changes: DataFrame) -> TableFiles:
        """Stage and count a table's changes before ``commit`` so other changes can build on them."""
        count_exprs = F.count_if(has_action(*WRITE_ACTIONS)).alias(
            "changed"
        ), F.count_if(~has_action(DELETED)).alias("left")
        if table in self.warehouse.tables and self.warehouse.tables[table].layout:
            # This write shuffles, so an upstream Observation would double-count on task retries.
            files = self.warehouse.stage(table, changes, has_action(DELETED))
            rows_changed, rows_after = (
                files.read(self.warehouse.spark).agg(*count_exprs).first()
            )
        else:
            observation = Observation()
            files = self.warehouse.stage(
                table, changes.observe(observation, *count_exprs), has_action(DELETED)
            )
            rows_changed = observation.get["changed"]
            rows_after = observation.get["left"]
        # Rows in untouched files are counted lazily, in counts().
        self._counts[table] = [
            rows_changed,
            None if self._leaves_files(table) else rows_after,
        ]
        return files

    def commit(
        self,
        changes: Mapping[str, Rows] | None = None,
        append: Mapping[str, Rows] | None = None,
        reach: Sequence[str] = (),
    ) -> None:
        """Atomically commit table changes, appends to other tables and the step's commit marker.

        ``reach`` lists tables the step could have modified, so they are included in its reports.
        Existing code tables are refreshed whenever ``lookups`` changes.
        """
        changes, append = changes or {}, append or {}

        def stage_table(table: str, rows: Rows) -> TableFiles:
            is_unstaged_change = table in changes and isinstance(rows, DataFrame)
            return (self if is_unstaged_change else self.warehouse).stage(table, rows)

        staged_files = map_concurrently(
            self.warehouse.spark, stage_table, {**changes, **append}
        )
        replacements = {}
        for table in changes:
            change_log = replacements[table + RECORD_SUFFIX] = staged_files.pop(table)
            replacements[table] = change_log.only(OTHERS).select(
                *table_columns(change_log.schema.names)
            )
            if self._leaves_files(table):
                replacements[table] = self._rewrites[table].untouched.followed_by(
                    replacements[table]
                )
        if "lookups" in changes:
            for table in CODE_TABLES.keys() & self.warehouse.tables.keys():
                lookups = replacements["lookups"].read(self.warehouse.spark)
                replacements[table] = lookups.filter(CODE_TABLES[table])
        self.warehouse.commit(
            replacements, staged_files, self._mark([*reach, *changes])
        )

    @contextmanager
    def refusing(self, *tables: str) -> Iterator[None]:
        """On a constraint violation, reject the step and record why, leaving tables unchanged."""
        try:
            yield
        except ConstraintViolation as violation:
            logger.warning("%s was refused: %s", self.name, violation)
            self._counts.clear()
            self._rewrites.clear()
            self.warehouse.commit(marks=self._mark(tables, refusal=str(violation)))

    def changed(self, table: str) -> DataFrame:
        """Return the table as of this step, including deleted rows, with each row's ``action``."""
        snapshot, change_log = self._record(table)
        if change_log is None:
            return mark_unchanged(snapshot.read(table))
        untouched_files = snapshot.tables[table].without_folders(change_log.folders)
        unchanged = (
            [mark_unchanged(untouched_files.read(snapshot.spark))]
            if untouched_files.folders
            else []
        )
        return union_all([change_log.read(snapshot.spark), *unchanged])

    def touched(self, table: str) -> DataFrame:
        """Return the rows that the step wrote or deleted, without scanning untouched files."""
        return self._recorded(table, MATCHING, OTHERS).filter(
            has_action(*WRITE_ACTIONS)
        )

    def deleted(self, table: str) -> DataFrame:
        """Return the rows that the step deleted, without scanning the remaining rows."""
        return self._recorded(table, MATCHING).filter(has_action(DELETED))

    def counts(self) -> DataFrame:
        """Return ``rows_changed`` and ``rows_after`` for each of the step's target tables."""
        stored_counts = self.warehouse.marks[self.name]["counts"]

        def get_table_counts(table: str) -> DataFrame:
            rows_changed, rows_after = stored_counts.get(table, (0, None))
            if rows_after is None:
                snapshot, _ = self._record(table)
                return snapshot.read(table).agg(
                    F.lit(rows_changed).cast("bigint"), F.count("*")
                )
            count_exprs = (
                F.lit(count).cast("bigint") for count in (rows_changed, rows_after)
            )
            return self.warehouse.spark.range(0, 1, numPartitions=1).select(
                *count_exprs
            )

        counts_by_table = {
            table: get_table_counts(table).toDF("rows_changed", "rows_after")
            for table in self.tables
        }
        return union_labelled("table_name", counts_by_table)

    def _leaves_files(self, table: str) -> bool:
        return table in self._rewrites and bool(self._rewrites[table].untouched.folders)

    def _mark(self, tables: Sequence[str], **outcome: str) -> dict[str, dict]:
        metadata = {
            "tables": list(dict.fromkeys(tables)),
            "version": self.warehouse.version + 1,
        }
        return {self.name: {**metadata, "counts": self._counts, **outcome}}

    def _record(self, table: str) -> tuple[Warehouse, TableFiles | None]:
        """Return the step's warehouse snapshot and the table's change log (None if unmodified)."""
        marker = self.warehouse.marks[self.name]
        snapshot = self.warehouse.as_of(marker["version"])
        return snapshot, (
            snapshot.tables[table + RECORD_SUFFIX]
            if table in marker["counts"]
            else None
        )

    def _recorded(self, table: str, *partitions: str) -> DataFrame:
        snapshot, change_log = self._record(table)
        return (
            change_log.only(*partitions).read(snapshot.spark)
            if change_log
            else mark_unchanged(snapshot.read(table))
        )


def rejected(table: str) -> str:
    """Return the name of the quarantine table for a table's rejected rows."""
    return f"{table}_rejected"


def stage_validated_rows(
    warehouse: Warehouse,
    table: str,
    validated_rows: DataFrame,
    layout: Layout | None = None,
) -> tuple[TableFiles, TableFiles]:
    """Stage rows in one pass and return the files of valid (null ``reason``) and rejected rows."""
    files = warehouse.stage(
        table, validated_rows, F.col(REASON).isNull(), layout=layout
    )
    return files.only(MATCHING).drop(REASON), files.only(OTHERS)
