"""Validate and apply change sets, in which each row holds a primary key and any new values."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from tallyhouse.functions.logic import first_matching_label
from tallyhouse.operators.changes import delete, update
from tallyhouse.operators.constraints import REASON, TableConstraints
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.shaping import named
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.exports import require_columns
from tallyhouse.sources.scratch import materialize

# Column holding the original change record as JSON.
ORIGINAL_ROW = "given"

_NEW_VALUES = "_new"


def validate_changes(
    changes_df: DataFrame, schema: StructType, constraints: TableConstraints
) -> DataFrame:
    """Cast changes to ``schema``, adding the original as ``given`` and any rejection ``reason``.

    The first matching reason is reported: ``unfit:<column>`` for a value that cannot be cast to the
    column's type, ``missing:<column>``, ``too_long:<column>``, or ``conflicting_key`` if a
    different change has the same key. Identical changes are deduplicated, so rows with a null
    reason have unique keys.
    """
    require_columns("the change set", changes_df.columns, constraints.key)
    require_columns("the table", schema.names, changes_df.columns)
    field_pairs = [
        (source, schema[source.name.lower()]) for source in changes_df.schema
    ]
    cast_cols = {
        target.name: F.col(source.name).try_cast(target.dataType)
        for source, target in field_pairs
    }
    cast_failures = {
        f"unfit:{target.name}": _fails_conversion(source, target)
        for source, target in field_pairs
    }
    original_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    typed_df = changes_df.select(
        named(
            {
                **cast_cols,
                ORIGINAL_ROW: original_json,
                REASON: first_matching_label(cast_failures),
            }
        )
    )

    applicable_constraints = replace(
        constraints,
        required=tuple(name for name in constraints.required if name in cast_cols),
        max_lengths={
            name: n for name, n in constraints.max_lengths.items() if name in cast_cols
        },
    )
    typed_df = typed_df.withColumn(
        REASON, F.coalesce(REASON, applicable_constraints.broken_by_row())
    )
    # Failed casts all produce null, so only the original JSON distinguishes those changes.
    rejected_json = F.when(F.col(REASON).isNotNull(), F.col(ORIGINAL_ROW)).alias(
        "_spelling"
    )
    deduped_df = materialize(
        typed_df.groupBy(*cast_cols, REASON, rejected_json).agg(
            F.min(ORIGINAL_ROW).alias(ORIGINAL_ROW)
        )
    )
    counts_df = with_group_aggregates(
        deduped_df, constraints.key, {"_wishes": F.count("*")}
    )
    reason = F.coalesce(REASON, F.when(F.col("_wishes") > 1, "conflicting_key"))
    return counts_df.select(*cast_cols, ORIGINAL_ROW, reason.alias(REASON))


def update_from(
    df: DataFrame, changes_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Update rows that match a change on ``key`` with its non-key values, including nulls.

    Keys must be unique in ``changes_df`` but may be duplicated in ``df``. Previous values are
    added as ``old_<column>``.
    """
    value_cols = [name for name in changes_df.columns if name not in key]
    new_row = F.col(_NEW_VALUES)
    assignments = {name: new_row[name] for name in value_cols}
    joined_df = _join_changes(df, changes_df, key)
    return update(
        joined_df, assignments, new_row.isNotNull(), remember=value_cols
    ).drop(_NEW_VALUES)


def delete_from(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Delete rows whose key is in ``keys_df``. Those keys must be distinct and may be composite."""
    return delete(
        _join_changes(df, keys_df, tuple(keys_df.columns)),
        F.col(_NEW_VALUES).isNotNull(),
    ).drop(_NEW_VALUES)


def _join_changes(
    df: DataFrame, changes_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    keyed_df = changes_df.select(*key, F.struct("*").alias(_NEW_VALUES))
    return join_many_to_one(df, keyed_df, key, "left").select(*df.columns, _NEW_VALUES)


def _fails_conversion(source: StructField, target: StructField) -> Column:
    value = F.col(source.name)
    converted = value.try_cast(target.dataType)
    if isinstance(source.dataType, FractionalType) and isinstance(
        target.dataType, IntegralType
    ):
        # Casting truncates the fraction, so key 7.5 would incorrectly match key 7.
        return ~converted.eqNullSafe(value)
    return value.isNotNull() & converted.isNull()
