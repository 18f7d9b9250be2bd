"""Outer joins, membership tests, lookups and cross joins that parallelize well in Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import KeySample, join_many_to_one

MAX_BROADCAST_BYTES = 16 * 2**20


def pad_missing_children(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    child_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a placeholder row, null except for the join key, for each parent without children.

    An inner join of the result with the parents then keeps every parent, and a left join equals
    the full join. Unlike those outer joins, both can be broadcast or salted. The parents' keys must
    be unique and non-null.

    ``child_keys`` optionally supplies the children's keys from a table that is cheaper to rescan.
    """
    referenced_keys = (
        (children if child_keys is None else child_keys).select(key).distinct()
    )
    unmatched_keys = parents.select(key).join(referenced_keys, key, "left_anti")
    return children.unionByName(unmatched_keys, allowMissingColumns=True)


def with_match_flag(
    df: DataFrame,
    flag_name: str,
    column: str,
    keys: DataFrame,
    keys_from: KeySample | None = None,
) -> DataFrame:
    """Flag whether ``column`` is in ``keys``, a single-column DataFrame of unique values."""
    flagged_keys = keys.toDF(column).withColumn(flag_name, F.lit(True))
    joined = join_many_to_one(df, flagged_keys, column, "left", keys_from)
    return joined.select(*df.columns, F.col(flag_name).isNotNull().alias(flag_name))


def anti_join_large_table(
    df: DataFrame, large_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Anti join ``df`` against a table that may be much larger. Keys must be unique.

    A plain anti join cannot broadcast its left side, so it would shuffle all keys of ``large_df``.
    """
    matched_keys = large_df.select(*join_keys).join(df, list(join_keys), "left_semi")
    return df.join(matched_keys, list(join_keys), "left_anti")


def look_up(lookup_df: DataFrame, key: str, requested: int | DataFrame) -> DataFrame:
    """Left join each ``requested_id`` to ``lookup_df``, returning nulls for unmatched ids.

    ``requested`` is either a single id, which is pushed down to the scan, or a DataFrame whose
    distinct non-null ``key`` values are looked up.
    """
    if isinstance(requested, DataFrame):
        ids = requested.select(key).dropna().distinct()
    else:
        ids = lookup_df.sparkSession.range(1).select(F.lit(requested).cast("bigint"))
        lookup_df = lookup_df.filter(F.col(key) == requested)
    return ids.toDF("requested_id").join(
        lookup_df, F.col("requested_id") == F.col(key), "left"
    )


def cross_join_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Cross join a DataFrame with a lookup table.

    The lookup table's size is computed first. If it is small, it is broadcast to avoid a shuffle.
    """
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return df.crossJoin(
        F.broadcast(lookup_df) if size_bytes <= MAX_BROADCAST_BYTES else lookup_df
    )
