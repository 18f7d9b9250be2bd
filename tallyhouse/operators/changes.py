"""INSERT, UPDATE, DELETE, MERGE and upsert for immutable tables.

Each returns a *changed table*: all rows, including deleted ones, with their new values and an
``action`` column. Any columns after ``action`` are change metadata and not part of the table.
A single pass over a changed table yields the new table, the deleted rows and the row counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.logic import all_of
from tallyhouse.operators.columns import (
    alias_as_field,
    cast_to_field_type,
    conform_to_schema,
    require_new_column,
)
from tallyhouse.operators.joins import anti_join_large_table
from tallyhouse.operators.shaping import named, union_all
from tallyhouse.sources.exports import require_columns

ACTION = "action"
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
REPLACED = "replaced"
DELETED = "deleted"
WRITE_ACTIONS = (INSERTED, UPDATED, REPLACED, DELETED)


def has_action(*actions: str) -> Column:
    """Return a predicate matching rows of a changed table with any of the given actions."""
    return F.col(ACTION).isin(*actions)


def table_columns(changed_columns: Sequence[str]) -> Sequence[str]:
    """Return a changed table's data columns, excluding ``action`` and other change metadata."""
    return changed_columns[: changed_columns.index(ACTION)]


def get_resulting_table(changed_df: DataFrame) -> DataFrame:
    """Return a changed table's final state, without deleted rows or change metadata."""
    return changed_df.filter(~has_action(DELETED)).select(
        *table_columns(changed_df.columns)
    )


def mark_unchanged(df: DataFrame) -> DataFrame:
    """Return a changed table with every row marked ``KEPT``."""
    return _with_action(df, F.lit(KEPT))


def insert(
    df: DataFrame, new_df: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Insert rows, cast to the table's types. Omitted columns take their default, or null."""
    inserted_df = _with_action(
        conform_to_schema(new_df, df.schema, defaults), F.lit(INSERTED)
    )
    return mark_unchanged(df).unionByName(inserted_df)


def delete(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the matching rows. Rows where the condition is null are kept."""
    return _with_action(df, F.when(condition, DELETED).otherwise(KEPT))


def update(
    df: DataFrame,
    assignments: Mapping[str, Column],
    condition: Column | None = None,
    check: Column | None = None,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Update the matching rows (all by default). Assignments are evaluated on pre-update values.

    A matching row counts as updated even if no value changes. If ``check`` is false for any updated
    row, the whole update fails with ``ConstraintViolation``; as with SQL's CHECK, null passes.
    Previous values of the ``remember`` columns are added as ``old_<column>`` for an audit trail.
    """
    require_columns("the table", df.columns, assignments)
    is_match = F.lit(True) if condition is None else condition
    new_values = {name.lower(): value for name, value in assignments.items()}

    def build_column(field: StructField) -> Column:
        if field.name.lower() not in new_values:
            return F.col(field.name)
        new_value = cast_to_field_type(new_values[field.name.lower()], field)
        return alias_as_field(
            F.when(is_match, new_value).otherwise(F.col(field.name)), field
        )

    output_cols = [build_column(field) for field in df.schema]
    if (
        check is not None
        and not df.filter(is_match).select(output_cols).filter(~check).isEmpty()
    ):
        raise ConstraintViolation(
            f"the update of {', '.join(assignments)} fails its check"
        )
    audit_cols = {f"old_{name}": F.col(name) for name in remember}
    changed_df = _with_action(df, F.when(is_match, UPDATED).otherwise(KEPT))
    return changed_df.select(*output_cols, ACTION, *named(audit_cols))


@dataclass(frozen=True, eq=False)
class MergeClause:
    """A WHEN clause of a merge. Its condition references columns as ``source.x`` and ``target.x``.

    ``INSERTED`` applies to unmatched source rows and the other actions to matched ones. An update
    copies ``columns`` from the source. An insert or replacement copies every column present in the
    source and sets the rest to null.
    """

    action: str
    condition: Column | None = None
    columns: Sequence[str] = ()

    def sets(self, column: str) -> bool:
        """Return whether this clause assigns a value to the column."""
        return self.action in (INSERTED, REPLACED) or column in self.columns


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    clauses: Sequence[MergeClause],
) -> DataFrame:
    """Apply the first matching clause to each source row, ignoring rows that match no clause.

    Target keys must be unique and non-null, so there is no key skew. A null or duplicate source key
    fails the job, so filter those rows out first. Unlike a full outer join, the joins used here can
    broadcast the source. If it is materialized and small enough, the target is never shuffled.
    """
    require_new_column(target_df, ACTION)
    for clause in clauses:
        require_columns("the target", target_df.columns, clause.columns)
        require_columns("the source", source_df.columns, clause.columns)

    key = list(key)
    target_row = F.col("target")
    source_row = F.col("source")
    incoming_df = _require_unique_source_keys(source_df, key)
    joined_df = target_df.select(*key, F.struct("*").alias("target")).join(
        incoming_df, key, "left"
    )
    if any(clause.action == INSERTED for clause in clauses):
        joined_df = union_all(
            [joined_df, anti_join_large_table(incoming_df, target_df, key)]
        )

    def matches_clause(clause: MergeClause) -> Column:
        is_eligible = (
            target_row.isNull()
            if clause.action == INSERTED
            else target_row.isNotNull() & source_row.isNotNull()
        )
        return (
            is_eligible if clause.condition is None else is_eligible & clause.condition
        )

    def build_column(field: StructField) -> Column:
        name = field.name
        is_assigned = F.col("_clause").isin(
            [i for i, clause in enumerate(clauses) if clause.sets(name)]
        )
        source_value = (
            cast_to_field_type(source_row[name], field)
            if name in source_df.columns
            else None
        )
        return alias_as_field(
            F.when(is_assigned, source_value).otherwise(target_row[name]), field
        )

    clause_index = F.coalesce(
        *(F.when(matches_clause(clause), i) for i, clause in enumerate(clauses))
    )
    action = F.coalesce(
        F.get(F.lit([c.action for c in clauses]), "_clause"), F.lit(KEPT)
    )
    return (
        joined_df.withColumn("_clause", clause_index)
        .filter(target_row.isNotNull() | F.col("_clause").isNotNull())
        .select(*map(build_column, target_df.schema), action.alias(ACTION))
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Insert rows with new keys and overwrite ``columns`` for existing keys, even with nulls."""
    return merge(
        target_df,
        source_df,
        key,
        [MergeClause(UPDATED, columns=columns), MergeClause(INSERTED)],
    )


def _require_unique_source_keys(source_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key with its row as ``source``, which raises for a null or repeated key."""
    is_valid_key = F.count_if(all_of(F.col(name).isNotNull() for name in key)) == 1
    error = F.raise_error("the source of a merge has a null or repeated key")
    row = F.when(is_valid_key, F.any_value(F.struct(*source_df.columns))).otherwise(
        error
    )
    return source_df.groupBy(*key).agg(row.alias("source"))


def _with_action(df: DataFrame, action: Column) -> DataFrame:
    require_new_column(df, ACTION)
    return df.withColumn(ACTION, action)
