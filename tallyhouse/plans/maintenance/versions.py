"""Checking a change by comparing two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import first_label, joined_labels
from tallyhouse.sources.warehouse import Warehouse


def differences(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key, ``change``, ``changed_columns``, ``old_row`` and ``new_row`` of what differs.

    A row is ``inserted``, ``deleted`` or ``changed``; only the last lists its differing columns.
    Two nulls are equal, and a column that one version lacks is null there. The key must be unique
    and non-null in both versions, so none is hot.
    """

    def value(version: DataFrame, row: str, name: str) -> Column:
        return F.col(row)[name] if name in version.columns else F.lit(None)

    differing = joined_labels(
        {
            name: ~value(old, "old_row", name).eqNullSafe(value(new, "new_row", name))
            for name in old.columns + new.columns
        }
    )
    is_new = F.col("old_row").isNull()
    is_gone = F.col("new_row").isNull()
    change = first_label(
        {"inserted": is_new, "deleted": is_gone, "changed": differing != ""}
    )
    before = old.select(*key, F.struct("*").alias("old_row"))
    after = new.select(*key, F.struct("*").alias("new_row"))
    pairs = before.join(after, list(key), "full").select(
        *key,
        change.alias("change"),
        F.when(is_new | is_gone, "").otherwise(differing).alias("changed_columns"),
        "old_row",
        "new_row",
    )
    return pairs.filter(F.col("change").isNotNull())


def compare_versions(
    warehouse: Warehouse,
    table: str,
    key: tuple[str, ...],
    old_version: int,
    new_version: int,
) -> DataFrame:
    """Store how a table differs between two versions as ``<table>_differences``, and return that.

    Version 0 is the warehouse's source.
    """
    old, new = (
        warehouse.as_of(version).read(table) for version in (old_version, new_version)
    )
    warehouse.commit(replace={f"{table}_differences": differences(old, new, key)})
    return warehouse.read(f"{table}_differences")
