"""Streaming job that updates the quarterly freight summary as orders arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.sales.freight import quarterly_freight
from tallyhouse.session import using_setting
from tallyhouse.sources.exports import stream_export
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import BatchChanges, start_stream

QUARTERLY_FREIGHT = "quarterly_freight"
# Each task emits one row per quarter, so more partitions only add empty state stores to commit.
STATE_PARTITIONS = 4


def start_freight_summary(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that keeps ``quarterly_freight`` up to date, including backdated orders.

    The state is only one count and one exact sum per quarter, so it never needs to be evicted.
    """
    summary_df = quarterly_freight(orders)
    warehouse.create_missing({QUARTERLY_FREIGHT: summary_df.schema})
    # A streaming query copies the session configuration when it starts.
    with using_setting(
        orders.sparkSession, "spark.sql.shuffle.partitions", STATE_PARTITIONS
    ):
        return start_stream(
            warehouse,
            "freight_summary",
            summary_df,
            _overwrite_batch,
            every,
            "complete",
        )


def stream_freight_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all orders and return the quarterly count and mean freight of high-freight orders."""
    warehouse = Warehouse.temporary(spark)
    orders_df = stream_export(spark, folder, "trade_orders")
    start_freight_summary(warehouse, orders_df).awaitTermination()
    return warehouse.newest().read(QUARTERLY_FREIGHT)


def _overwrite_batch(_: Warehouse, quarters: DataFrame) -> BatchChanges:
    return BatchChanges(replace={QUARTERLY_FREIGHT: quarters})
