"""Cascade deletes and key updates through foreign keys.

These functions load tables by name with ``read_table`` and return changed tables keyed by name.
To add or drop a constraint, pass a different list of ``foreign_keys``.

If ``open_files`` is provided (e.g. ``Step.open``), only files containing affected rows are changed.
Any changed table passed in must then have been opened the same way.
"""

from collections.abc import Callable, Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.logic import first_matching_label
from tallyhouse.operators.changes import (
    ACTION,
    DELETED,
    KEPT,
    UPDATED,
    delete,
    get_resulting_table,
    mark_unchanged,
    update,
    has_action,
)
from tallyhouse.operators.constraints import REASON, ForeignKey
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.operators.keyed_access import Match
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableReader

BLOCKED = "blocked"
REFERRING_ROWS = "referring_rows"

_ON_DELETE_OUTCOMES = {"cascade": DELETED, "set_null": UPDATED, "restrict": BLOCKED}

type FileOpener = Callable[[str, Match], DataFrame]


def cascade_deletes(
    changes: Mapping[str, DataFrame],
    read_table: TableReader,
    foreign_keys: Sequence[ForeignKey],
    open_files: FileOpener | None = None,
) -> dict[str, DataFrame]:
    """Return the changed tables together with every table affected by their deletes.

    Parents are processed first, with one join per foreign key. Deleted keys are materialized so
    Spark knows when it can broadcast them and avoid shuffling the child table. If no parent key
    was deleted, the child table is neither read nor returned.

    Raises ``ConstraintViolation`` if a ``restrict`` foreign key references a deleted row, and
    ``graphlib.CycleError`` if the foreign keys form a cycle.
    """
    changed = dict(changes)
    loaded = dict(changes)
    tables_with_deletes = set(changes)
    for fk in _sort_topologically(foreign_keys):
        if fk.parent not in tables_with_deletes:
            continue
        deleted_keys = materialize(
            fk.keys_of(changed[fk.parent].filter(has_action(DELETED)))
        )
        if deleted_keys.isEmpty():
            continue
        child_df = loaded[fk.table] = _load_affected_rows(
            loaded, fk.table, deleted_keys, read_table, open_files
        )
        if fk.on_delete == "cascade":
            tables_with_deletes.add(fk.table)
        if fk.on_delete != "restrict":
            changed[fk.table] = loaded[fk.table] = _apply_on_delete(
                child_df, fk, deleted_keys
            )
        elif not join_many_to_one(
            get_resulting_table(child_df), deleted_keys, fk.column, "left_semi"
        ).isEmpty():
            raise ConstraintViolation(f"{fk.table}.{fk.column} refers to a deleted row")
    return changed


def count_delete_impact(
    table: str,
    to_delete_df: DataFrame,
    lookup_rows: Callable[[str, DataFrame], DataFrame],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Dry-run a cascading delete and count the rows it would affect.

    Returns ``table_name``, ``via``, ``outcome`` and ``row_count`` for ``to_delete_df`` and for each
    reachable foreign key, even if its count is zero. A row reached through several foreign keys is
    counted for each. ``lookup_rows`` returns a table's rows that match a set of distinct keys.
    """

    def count_rows(df: DataFrame, *labels: str | None) -> DataFrame:
        label_cols = (F.lit(label).cast("string") for label in labels)
        return df.agg(*label_cols, F.count("*")).toDF(
            "table_name", "via", "outcome", "row_count"
        )

    deleted = {table: [to_delete_df]}
    counts = [count_rows(to_delete_df, table, None, DELETED)]
    for fk in _sort_topologically(foreign_keys):
        if fk.parent in deleted:
            deleted_keys = materialize(
                fk.keys_of(union_all(deleted[fk.parent])).distinct()
            )
            child_df = lookup_rows(fk.table, deleted_keys)
            counts.append(
                count_rows(
                    child_df, fk.table, fk.column, _ON_DELETE_OUTCOMES[fk.on_delete]
                )
            )
            if fk.on_delete == "cascade":
                deleted.setdefault(fk.table, []).append(child_df)
    return union_all(counts)


def delete_unreferenced(
    parent_df: DataFrame, condition: Column, fk: ForeignKey, child_df: DataFrame
) -> DataFrame:
    """Delete matching rows that no child references, and mark the other matches ``BLOCKED``.

    Also adds a ``referring_rows`` count to every row.
    """
    counts_df = child_df.groupBy(F.col(fk.column).alias("_key")).agg(
        F.count("*").alias(REFERRING_ROWS)
    )
    join_condition = (F.col(fk.parent_key) == F.col("_key")) & F.expr(fk.parent_filter)
    joined_df = (
        delete(parent_df, condition)
        .join(counts_df, join_condition, "left")
        .fillna(0, [REFERRING_ROWS])
    )
    is_blocked = has_action(DELETED) & (F.col(REFERRING_ROWS) > 0)
    action = F.when(is_blocked, BLOCKED).otherwise(F.col(ACTION))
    return joined_df.withColumn(ACTION, action).drop("_key")


def cascade_key_update(
    read_table: TableReader,
    foreign_keys: Sequence[ForeignKey],
    old_key: object,
    new_key: object,
    open_files: FileOpener | None = None,
) -> dict[str, DataFrame]:
    """Update one key in the parent shared by all ``foreign_keys`` and cascade to the child tables.

    Returns no tables if no parent row has ``old_key``. Raises ``ConstraintViolation`` if any row
    of the parent table already has ``new_key``. No table is joined or shuffled.
    """
    [(table, key, parent_filter)] = {
        (fk.parent, fk.parent_key, fk.parent_filter) for fk in foreign_keys
    }
    parent_df = read_table(table)
    has_old_key = (F.col(key) == old_key) & F.expr(parent_filter)
    candidates_df = parent_df.filter(F.col(key).isin(old_key, new_key))
    old_key_count, new_key_count = candidates_df.agg(
        F.count_if(has_old_key), F.count_if(F.col(key) == new_key)
    ).first()
    if not old_key_count:
        return {}
    if new_key_count:
        raise ConstraintViolation(f"{table}.{key} {new_key} is already taken")
    affected_df = open_files(table, has_old_key) if open_files else parent_df
    changed = {table: update(affected_df, {key: F.lit(new_key)}, has_old_key)}
    for fk in foreign_keys:
        references_old_key = F.col(fk.column) == old_key
        child_df = _load_affected_rows(
            changed, fk.table, references_old_key, read_table, open_files
        )
        changed[fk.table] = _set_where(child_df, references_old_key, fk.column, new_key)
    return changed


def validate_key_mapping(
    mapping_df: DataFrame, parent_keys: DataFrame, max_length: int | None = None
) -> DataFrame:
    """Return the distinct ``old_key``/``new_key`` pairs, with a rejection ``reason`` if invalid.

    ``parent_keys`` has a single column of unique keys. The first matching reason is reported:
    ``missing_key``, ``unknown_key``, ``ambiguous`` (one old key maps to several new keys),
    ``too_long``, ``taken`` (the new key exists, even if it is also being remapped) or ``contested``
    (several parents map to it). Valid pairs that map a key to itself are dropped as no-ops.
    """
    old_key = F.col("old_key")
    new_key = F.col("new_key")
    pairs_df = materialize(mapping_df.select(old_key, new_key).distinct())
    pairs_df = with_match_flag(pairs_df, "known", "old_key", parent_keys)
    pairs_df = materialize(with_match_flag(pairs_df, "held", "new_key", parent_keys))
    counts_df = with_group_aggregates(
        pairs_df, ["old_key"], {"wishes": F.count(new_key)}
    )
    counts_df = with_group_aggregates(
        counts_df, ["new_key"], {"rivals": F.count_if("known")}
    )
    reasons = {
        "missing_key": old_key.isNull() | new_key.isNull(),
        "unknown_key": ~F.col("known"),
        "ambiguous": F.col("wishes") > 1,
        KEPT: old_key == new_key,
        "too_long": F.length(new_key) > F.lit(max_length),
        "taken": F.col("held"),
        "contested": F.col("rivals") > 1,
    }
    validated_df = counts_df.select(
        old_key, new_key, first_matching_label(reasons).alias(REASON)
    )
    return validated_df.filter(~F.col(REASON).eqNullSafe(KEPT))


def cascade_key_mapping(
    read_table: TableReader,
    fk: ForeignKey,
    mapping_df: DataFrame,
    open_files: FileOpener | None = None,
) -> dict[str, DataFrame]:
    """Remap keys in the parent and child tables using pairs accepted by ``validate_key_mapping``.

    Both changed tables also include each row's previous key as ``old_key``.
    """

    def remap_keys(table: str, column: str) -> DataFrame:
        affected_df = _load_affected_rows(
            {}, table, mapping_df.select("old_key").toDF(column), read_table, open_files
        )
        df = affected_df.withColumn("old_key", F.col(column))
        new_key = F.col("new_key")
        joined_df = join_many_to_one(
            df, mapping_df.select("old_key", new_key), "old_key", "left"
        )
        return _set_where(joined_df, new_key.isNotNull(), column, new_key).select(
            df.columns
        )

    key_columns = {fk.parent: fk.parent_key, fk.table: fk.column}
    return {table: remap_keys(table, column) for table, column in key_columns.items()}


def _sort_topologically(foreign_keys: Sequence[ForeignKey]) -> list[ForeignKey]:
    """Sort foreign keys so that all deletes from a table are known before any is cascaded."""
    sorter = TopologicalSorter()
    for fk in foreign_keys:
        sorter.add(fk.table, fk.parent)
    position = {table: i for i, table in enumerate(sorter.static_order())}
    return sorted(foreign_keys, key=lambda fk: (position[fk.table], fk.on_delete))


def _load_affected_rows(
    loaded: Mapping[str, DataFrame],
    table: str,
    match: Match,
    read_table: TableReader,
    open_files: FileOpener | None,
) -> DataFrame:
    """Return the rows already loaded for a table, extended to include every matching row."""
    existing_dfs = [loaded[table]] if table in loaded else []
    if open_files:
        return union_all([*existing_dfs, mark_unchanged(open_files(table, match))])
    return existing_dfs[0] if existing_dfs else mark_unchanged(read_table(table))


def _apply_on_delete(
    child_df: DataFrame, fk: ForeignKey, deleted_keys: DataFrame
) -> DataFrame:
    flagged_df = with_match_flag(child_df, "_hit", fk.column, deleted_keys)
    is_orphan = F.col("_hit")
    if fk.on_delete == "set_null":
        return _set_where(
            flagged_df, is_orphan & ~has_action(DELETED), fk.column, None
        ).drop("_hit")
    return flagged_df.withColumn(
        ACTION, F.when(is_orphan, DELETED).otherwise(F.col(ACTION))
    ).drop("_hit")


def _set_where(
    changed_df: DataFrame, condition: Column, column: str, value: object
) -> DataFrame:
    new_values = {column: value, ACTION: UPDATED}
    return changed_df.withColumns(
        {
            name: F.when(condition, F.lit(new_value)).otherwise(F.col(name))
            for name, new_value in new_values.items()
        }
    )
