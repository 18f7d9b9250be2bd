"""Per-group aggregations and rankings that stay distributed under heavy data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percentage
from tallyhouse.operators.shaping import named
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize

# Number of salt buckets per group in the first stage of top-N ranking.
HEATS = 256


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to every row, like a window over the whole group.

    The aggregates are materialized first so Spark knows whether it can broadcast them. If it
    cannot, skewed groups are salted. Null is treated as a regular group key.
    """
    keyed_df = rows.withColumn("_group", F.struct(*by))
    aggregates_df = materialize(keyed_df.groupBy("_group").agg(*named(aggregates)))
    return join_many_to_one(keyed_df, aggregates_df, "_group").drop("_group")


def latest_per_key(
    rows: DataFrame, key: str, order: Sequence[str], **extra: Column
) -> DataFrame:
    """Return each key's latest row by ``order``, with any ``extra`` aggregates over all its rows.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    non_key_values = F.struct(*(name for name in rows.columns if name != key))
    aggregates = {"_row": F.max_by(non_key_values, F.struct(*order)), **extra}
    return rows.groupBy(key).agg(*named(aggregates)).select(key, "_row.*", *extra)


def top_n_per_group(
    rows: DataFrame, name: str, by: Sequence[str], order: Sequence[Column], places: int
) -> DataFrame:
    """Keep each group's top ``places`` rows by ``order``, numbered from 1 in column ``name``.

    Each group is salted by row hash, so its final ranking task gets only each bucket's top rows.
    """

    def take_top_n(df: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*by, *salt).orderBy(*order))
        return df.withColumn(name, row_number).filter(F.col(name) <= places)

    return take_top_n(take_top_n(rows, F.pmod(F.xxhash64(*rows.columns), F.lit(HEATS))))


def with_rank_by_count(groups_df: DataFrame, name: str, count: str) -> DataFrame:
    """Rank groups by ascending row count. Ties share a rank and leave a gap.

    Only distinct counts are sorted, and n total rows yield fewer than ``sqrt(2n)`` distinct counts.
    The ranks are materialized so Spark knows whether it can broadcast them.
    """
    preceding_window = Window.orderBy(count).rowsBetween(Window.unboundedPreceding, -1)
    rank = F.coalesce(F.sum("_ties").over(preceding_window), F.lit(0)) + 1
    ranks_df = (
        groups_df.groupBy(count)
        .agg(F.count("*").alias("_ties"))
        .select(count, rank.alias(name))
    )
    return join_many_to_one(groups_df, materialize(ranks_df), count).select(
        *groups_df.columns, name
    )


def rows_of_largest_group(rows: DataFrame, key: str) -> DataFrame:
    """Return rows with the most frequent key (lowest on ties), or no rows if that key is null."""
    counts_df = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    largest_df = counts_df.orderBy(F.desc("_rows"), F.asc_nulls_last(key)).limit(1)
    return rows.filter(F.col(key) == largest_df.select(key).scalar())


def count_with_percentage(rows: DataFrame, by: str, count: str) -> DataFrame:
    """Return each group's row count in column ``count``, with its ``percentage`` of all rows."""
    counts_df = rows.groupBy(by).agg(F.count("*").alias(count))
    with_total_df = counts_df.withColumn(
        "percentage", counts_df.agg(F.sum(count)).scalar()
    )
    return with_total_df.withColumn(
        "percentage", percentage(F.col(count), F.col("percentage"))
    )


def crosstab(
    rows: DataFrame, by: Column, pivot_col: str, cells: Mapping[str, object]
) -> DataFrame:
    """Count rows per group, with one named column for each ``pivot_col`` value in ``cells``.

    ``None`` matches null. Cells with no rows are null, and unlisted values are ignored.
    """
    counts = {
        name: F.sum(F.when(F.col(pivot_col).eqNullSafe(v), 1))
        for name, v in cells.items()
    }
    return rows.groupBy(by).agg(*named(counts))
