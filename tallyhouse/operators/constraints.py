"""Define key, NOT NULL and domain constraints, and find the rows that violate them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.logic import all_of, any_of, first_matching_label
from tallyhouse.functions.numbers import is_plain_number
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.operators.skew import KeySample, join_many_to_one
from tallyhouse.sources.scratch import materialize

REASON, COPIES = "reason", "copies"


@dataclass(frozen=True)
class ForeignKey:
    """``table.column`` must be null or reference a ``parent`` row matching ``parent_filter``."""

    table: str
    column: str
    parent: str
    parent_key: str
    parent_filter: str = "true"
    on_delete: Literal["restrict", "cascade", "set_null"] = "restrict"

    def keys_of(self, parent_df: DataFrame) -> DataFrame:
        """Return the keys of rows matching ``parent_filter``, aliased to the foreign key column."""
        eligible_df = parent_df.filter(self.parent_filter)
        return eligible_df.select(F.col(self.parent_key).alias(self.column))


@dataclass(frozen=True)
class TableConstraints:
    """A table's primary key, additional NOT NULL columns and maximum string lengths."""

    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def broken_by_row(self) -> Column:
        """The first rule that a row breaks on its own, such as ``missing:name``; else null."""
        missing = {
            f"missing:{c}": F.col(c).isNull() for c in (*self.key, *self.required)
        }
        too_long = {
            f"too_long:{c}": F.length(c) > n for c, n in self.max_lengths.items()
        }
        return first_matching_label(missing | too_long)


def enforce_constraints(df: DataFrame, constraints: TableConstraints) -> None:
    """Raise ``ConstraintViolation`` if the table violates any constraint."""
    duplicate_reason = F.when(F.count("*") > 1, f"repeated:{','.join(constraints.key)}")
    reason = F.coalesce(F.min(constraints.broken_by_row()), duplicate_reason).alias(
        REASON
    )
    violation = df.groupBy(*constraints.key).agg(reason).agg(F.min(REASON)).first()[0]
    if violation:
        raise ConstraintViolation(f"the table breaks a rule ({violation})")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count`` and number of ``distinct_rows``.

    Full rows are compared only for these keys, so a table without duplicates shuffles only keys.
    """
    duplicates_df = join_many_to_one(
        df, _materialize_duplicate_keys(df, key), key, "left_semi"
    )
    distinct_df = duplicates_df.groupBy(*df.columns).agg(_count_copies())
    return distinct_df.groupBy(*key).agg(
        F.sum(COPIES).alias("row_count"), F.count("*").alias("distinct_rows")
    )


def find_orphan_keys(
    child_df: DataFrame, fk: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return non-null foreign key values that have no parent, with their ``child_rows`` count."""
    grouped = child_df.dropna(subset=[fk.column]).groupBy(fk.column)
    counts_df = grouped.agg(F.count("*").alias("child_rows"))
    return counts_df.join(fk.keys_of(parent_df), fk.column, "left_anti")


def find_domain_violations(
    df: DataFrame,
    id_col: str,
    max_lengths: Mapping[str, int] | None = None,
    decimal_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``column_name``, ``row_id``, ``problem`` and ``bad_value`` for each violation.

    Strings over their length limit are ``too_long``. Numeric strings that overflow their decimal
    type are ``too_large``.
    """
    checks = [(c, "too_long", F.length(c) > n) for c, n in (max_lengths or {}).items()]
    for name, decimal_type in (decimal_types or {}).items():
        text = F.trim(name)
        overflows = is_plain_number(text) & text.try_cast(decimal_type).isNull()
        checks.append((name, "too_large", overflows))
    check_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(id_col).cast("string").alias("row_id"),
            F.when(is_violated, problem).alias("problem"),
            F.col(name).alias("bad_value"),
        )
        for name, problem, is_violated in checks
    ]
    invalid_df = df.filter(any_of(is_violated for _, _, is_violated in checks))
    return invalid_df.select(F.inline(F.array(*check_results))).filter(
        F.col("problem").isNotNull()
    )


def validate_rows(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for rows that satisfy the constraints.

    Among exact duplicates, one row is accepted and the rest are marked ``repeated_row``. Different
    rows sharing a key are all marked ``conflicting_key``. Identical rows with the same outcome are
    returned once, with their count in ``copies``. A table without duplicates shuffles only keys.
    """
    duplicate_keys = _materialize_duplicate_keys(df, constraints.key)
    if duplicate_keys.isEmpty():
        validated_df = _mark_unique(df)
    else:
        validated_df = _resolve_duplicate_keys(df, constraints.key, duplicate_keys)
    reason = F.coalesce(constraints.broken_by_row(), REASON)
    return validated_df.select(*df.columns, COPIES, reason.alias(REASON))


def with_foreign_key_violation(
    df: DataFrame,
    output_col: str,
    parents: Mapping[ForeignKey, DataFrame],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column with each row's first foreign key violation as ``unknown:<column>``, or null.

    See ``join_many_to_one`` for ``keys_from``. It is sampled once for all foreign keys.
    """
    violations, flagged_df = {}, df
    key_sample = KeySample(
        df if keys_from is None else keys_from, [fk.column for fk in parents]
    )
    for fk, parent_df in parents.items():
        flag_col = f"_has_{fk.column}"
        flagged_df = with_match_flag(
            flagged_df, flag_col, fk.column, fk.keys_of(parent_df), key_sample
        )
        violations[f"unknown:{fk.column}"] = F.col(fk.column).isNotNull() & ~F.col(
            flag_col
        )
    return flagged_df.select(
        *df.columns, first_matching_label(violations).alias(output_col)
    )


def _count_copies() -> Column:
    return F.count("*").alias(COPIES)


def _materialize_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    counts_df = df.groupBy(*key).agg(F.count("*").alias("_key_rows"))
    return materialize(counts_df.filter("_key_rows > 1"))


def _mark_unique(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {COPIES: F.lit(1).cast("bigint"), REASON: F.lit(None).cast("string")}
    )


def _resolve_duplicate_keys(
    df: DataFrame, key: Sequence[str], duplicate_keys: DataFrame
) -> DataFrame:
    # Split off null keys so both uses of the join read the same rows and reuse one shuffle.
    null_key_df = df.filter(any_of(F.col(name).isNull() for name in key))
    non_null_key_df = df.filter(all_of(F.col(name).isNotNull() for name in key))
    joined_df = join_many_to_one(non_null_key_df, duplicate_keys, key, "left")
    unique_df = (
        joined_df.filter("_key_rows is null").select(df.columns).union(null_key_df)
    )
    duplicates_df = (
        joined_df.filter("_key_rows is not null")
        .groupBy(*joined_df.columns)
        .agg(_count_copies())
    )

    def build_outcome(copies: Column, reason: str | None) -> Column:
        return F.struct(
            copies.alias(COPIES), F.lit(reason).cast("string").alias(REASON)
        )

    conflict_outcomes = F.array(build_outcome(F.col(COPIES), "conflicting_key"))
    dedup_outcomes = F.array(
        build_outcome(F.lit(1), None), build_outcome(F.col(COPIES) - 1, "repeated_row")
    )
    outcomes = F.when(F.col(COPIES) < F.col("_key_rows"), conflict_outcomes).otherwise(
        dedup_outcomes
    )
    return _mark_unique(unique_df).unionByName(
        duplicates_df.select(*df.columns, F.inline(outcomes))
    )
