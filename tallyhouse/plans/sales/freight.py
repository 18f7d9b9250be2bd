"""Freight cost reports by period, by destination and across consecutive orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import mean
from tallyhouse.operators.ordering import with_lag_and_lead
from tallyhouse.operators.quantifiers import compare_all, compare_any
from tallyhouse.operators.shaping import explode_labels
from tallyhouse.sources.tables import read_table

HIGH_FREIGHT = 100
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1000


def quarterly_freight(orders: DataFrame, above: int = HIGH_FREIGHT) -> DataFrame:
    """Count and average freight charges above a threshold per quarter, in batch or streaming."""
    return (
        orders.filter(F.col("freight") > above)
        .groupBy(
            F.year("order_date").alias("order_year"),
            F.quarter("order_date").alias("order_quarter"),
        )
        .agg(F.count("*").alias("order_count"), mean("freight").alias("avg_freight"))
    )


def freight_by_quarter(
    spark: SparkSession, folder: str, above: int = HIGH_FREIGHT
) -> DataFrame:
    """Return the count and average freight of high-freight orders by year and quarter."""
    return quarterly_freight(read_table(spark, folder, "trade_orders"), above)


def busy_ship_regions(
    spark: SparkSession, folder: str, min_orders: int = 5
) -> DataFrame:
    """Return order count and freight range per ship region with at least ``min_orders`` orders."""
    return (
        read_table(spark, folder, "trade_orders")
        .filter(F.col("ship_region").isNotNull())
        .groupBy("ship_region")
        .agg(*_freight_aggregates())
        .filter(F.col("order_count") >= min_orders)
    )


def approx_freight_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper percentiles of freight per destination country."""
    percentiles = F.percentile_approx(
        "freight", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        read_table(spark, folder, "trade_orders")
        .filter(F.col("freight").isNotNull())
        .groupBy("ship_country")
        .agg(*_freight_aggregates(), percentiles.alias("percentiles"))
        .withColumns(
            {name: F.col("percentiles")[i] for i, name in enumerate(PERCENTILES)}
        )
        .drop("percentiles")
    )


def freight_above_usa(
    spark: SparkSession, folder: str, country: str = "USA"
) -> DataFrame:
    """Return orders shipped elsewhere with higher freight than any or all orders to ``country``."""
    orders = read_table(spark, folder, "trade_orders").select(
        "order_id", "ship_country", "freight"
    )
    domestic = orders.filter(F.col("ship_country") == country).select("freight")
    flags = {
        "any": compare_any(F.col("freight"), ">", domestic),
        "all": compare_all(F.col("freight"), ">", domestic),
    }
    flagged = orders.filter(F.col("ship_country") != country).withColumns(flags)
    return explode_labels(
        flagged, "quantifier", {name: F.col(name) for name in flags}
    ).drop(*flags)


def freight_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's freight with that of the previous and next order."""
    return _with_adjacent_freight(read_table(spark, folder, "trade_orders"), by=[])


def freight_neighbours_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's freight with that of the same customer's previous and next order."""
    return _with_adjacent_freight(
        read_table(spark, folder, "trade_orders"), by=["customer_id"]
    )


def _freight_aggregates() -> list[Column]:
    return [
        F.count("*").alias("order_count"),
        F.min("freight").alias("min_freight"),
        F.max("freight").alias("max_freight"),
    ]


def _with_adjacent_freight(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_lag_and_lead(orders, "freight", ["order_id"], by).select(
        "order_id",
        "customer_id",
        "order_date",
        "freight",
        "previous_freight",
        (F.col("freight") - F.col("previous_freight")).alias("freight_difference"),
        "next_freight",
    )
