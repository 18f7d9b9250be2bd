"""Single-pass column statistics with constant memory per task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def null_rows(column: Column) -> Column:
    """Return an aggregate expression for the exact null count."""
    return F.count("*") - F.count(column)


def approx_distinct(column: Column) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null values."""
    # Hash the values first: the sketch ignores empty strings and supports only a few types.
    hashed = F.when(column.isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))


def profile_columns(
    df: DataFrame, columns: Sequence[str], **metrics: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column, with ``column_name``, ``total_rows`` and each metric."""
    profiles = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("total_rows"),
            *(metric(F.col(column)).alias(name) for name, metric in metrics.items()),
        )
        for column in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
