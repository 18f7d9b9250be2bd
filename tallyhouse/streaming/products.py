"""Streaming product upserts and price auditing from staged updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.logic import is_true
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.keyed_access import filter_by_keys, rows_with_keys
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.maintenance.price_audit import (
    ASSIGNMENT_ORDER,
    price_assignments,
    price_history,
)
from tallyhouse.plans.maintenance.staged_products import (
    REJECTED_UPDATES,
    STAGED_COLUMNS,
    UPDATE_ORDER,
    get_null_key_updates,
)
from tallyhouse.sources.exports import stream_export
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.journal import MergeOnReadTable
from tallyhouse.streaming.sink import BatchChanges, start_stream

PRICE_LOG = "price_audit_log"
PRICE_LOG_COLUMNS = f"""
    update_id bigint, product_id bigint, product_name string, old_price {MONEY_TYPE},
    new_price {MONEY_TYPE}, change_date timestamp_ntz, revision int"""

LIVE_PRODUCTS = MergeOnReadTable(
    "live_products", "product_id", UPDATE_ORDER, STAGED_COLUMNS
)
LATEST_PRICES = MergeOnReadTable(
    "latest_prices",
    "product_id",
    ASSIGNMENT_ORDER,
    ("new_price",),
    Layout("product_id"),
)


def start_product_upsert(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start upserting staged updates into a copy of the product table, read by ``live_products``.

    Each product stores the ``staged_at`` and ``update_id`` of its last update, so a late or
    duplicate row cannot overwrite a newer one. Each batch appends its latest row per product, and
    the table is compacted only once enough delta rows have accumulated.
    """
    if LIVE_PRODUCTS.settled not in warehouse.tables:
        order_columns = {
            name: F.lit(None).cast(updates.schema[name].dataType)
            for name in UPDATE_ORDER
        }
        base_df = warehouse.read("products").withColumns(order_columns)
        empty_delta = TableFiles.empty(updates.schema)
        warehouse.commit(
            replace={LIVE_PRODUCTS.settled: base_df, LIVE_PRODUCTS.recent: empty_delta}
        )
    return start_stream(warehouse, "product_upsert", updates, _upsert_batch, every)


def live_products(warehouse: Warehouse) -> DataFrame:
    """Return the product table as of the upsert stream's latest batch."""
    products_df = LIVE_PRODUCTS.read(warehouse)
    return products_df.drop("staged_at").withColumnRenamed(
        "update_id", "last_update_id"
    )


def start_price_audit(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Log each price assignment with the price it replaces, for ``live_price_audit`` to read.

    ``price_audit_log`` is append-only. Each assignment is first logged as revision 0. A late one
    is placed in staging order, and if that changes its successor's old price, the successor is
    logged again with the next revision. A row therefore writes at most two entries, however late.

    Each product's latest price is stored separately, so in-order rows never scan the log. Late
    rows read only their own products' entries, from log partitions dated on or after their day.
    """
    assignments_df = price_assignments(updates)
    schemas = dict.fromkeys(
        (LATEST_PRICES.settled, LATEST_PRICES.recent), assignments_df.schema
    )
    warehouse.create_missing({PRICE_LOG: PRICE_LOG_COLUMNS, **schemas})
    return start_stream(
        warehouse, "price_audit_log", assignments_df, _audit_batch, every
    )


def live_price_audit(warehouse: Warehouse) -> DataFrame:
    """Return the latest revision of each price assignment logged by the audit stream."""
    return _get_latest_revisions(warehouse.read(PRICE_LOG)).drop("revision")


def stream_product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all staged updates and return the resulting product table."""
    warehouse = Warehouse.temporary(spark, folder)
    updates = stream_export(spark, folder, "product_updates")
    start_product_upsert(warehouse, updates).awaitTermination()
    return live_products(warehouse.newest())


def stream_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all staged updates and return the resulting price audit table."""
    warehouse = Warehouse.temporary(spark, folder)
    start_price_audit(
        warehouse, stream_export(spark, folder, "product_updates")
    ).awaitTermination()
    return live_price_audit(warehouse.newest())


def _upsert_batch(warehouse: Warehouse, batch: DataFrame) -> BatchChanges:
    valid_df = batch.filter(F.col("product_id").isNotNull())
    rejected_df = warehouse.unseen(
        get_null_key_updates(batch), "update_id", REJECTED_UPDATES
    )
    return BatchChanges(
        LIVE_PRODUCTS.extended(warehouse, valid_df), {REJECTED_UPDATES: rejected_df}
    )


def _audit_batch(warehouse: Warehouse, batch: DataFrame) -> BatchChanges:
    """Append one folder to the log, whose partition value is an upper bound on its rows' dates."""
    log_files = warehouse.tables[PRICE_LOG]
    day = F.date_format("change_date", "yyyyMMdd")
    max_day = batch.agg(F.max(day)).first()[0]
    if max_day is None:
        return BatchChanges()
    if log_files.folders:
        batch, products_df = _classify_assignments(warehouse, batch)
        late_df = batch.filter("late")
        min_late_day = late_df.agg(F.min(day)).first()[0]
        affected_files = log_files.only(
            *(p for p in log_files.parts if min_late_day and p >= min_late_day)
        )
        recent_df = affected_files.read(warehouse.spark).filter(
            day >= F.lit(min_late_day)
        )
        logged_df = _get_latest_revisions(
            filter_by_keys(recent_df, late_df.select("product_id").distinct())
        )
        entries_df = _compute_log_changes(
            batch.drop("late"), materialize(logged_df), products_df
        )
        max_day = max([max_day, *affected_files.parts])
        batch = batch.filter("not late").drop("late")
    else:
        entries_df = price_history(batch, warehouse.read("products")).withColumn(
            "revision", F.lit(0)
        )
    entries_df = conform_to_schema(entries_df, log_files.schema).sortWithinPartitions(
        "revision", "product_id"
    )
    staged_files = warehouse.stage(PRICE_LOG, entries_df, F.lit(max_day))
    return BatchChanges(
        LATEST_PRICES.extended(warehouse, batch), {PRICE_LOG: staged_files}
    )


def _classify_assignments(
    warehouse: Warehouse, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Flag late or duplicate assignments as ``late`` and look up their products' current prices."""
    keys_df = materialize(batch.select("product_id").distinct())
    latest_df = materialize(LATEST_PRICES.look_up(warehouse, keys_df))
    sort_key = F.struct(*ASSIGNMENT_ORDER)
    state_df = latest_df.select(
        "product_id", sort_key.alias("end"), _wrap_price("new_price").alias("latest")
    )
    flagged_df = join_many_to_one(batch, state_df, "product_id", "left")
    flagged_df = flagged_df.select(
        *batch.columns, is_true(sort_key <= F.col("end")).alias("late")
    )
    products_df = rows_with_keys(warehouse, "products", keys_df).join(
        state_df, "product_id", "left"
    )
    current_price = F.coalesce("latest", _wrap_price("unit_price"))["price"]
    return materialize(flagged_df), products_df.withColumn("unit_price", current_price)


def _compute_log_changes(
    batch: DataFrame, logged_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Recompute price history from a batch and recent log entries, returning new or changed rows.

    A product with entries in ``logged_df`` starts from the old price of its earliest one.
    """
    first_old_price = F.min_by(
        _wrap_price("old_price"), F.struct(*ASSIGNMENT_ORDER)
    ).alias("entering")
    initial_df = products_df.join(
        logged_df.groupBy("product_id").agg(first_old_price), "product_id", "left"
    )
    initial_price = F.coalesce("entering", _wrap_price("unit_price"))["price"]
    assignments_df = logged_df.select(batch.columns).union(batch)
    history_df = price_history(
        assignments_df, initial_df.withColumn("unit_price", initial_price)
    )
    previous_df = logged_df.select(
        "update_id", "revision", F.col("old_price").alias("logged_price")
    )
    is_changed = F.col("revision").isNull() | ~F.col("old_price").eqNullSafe(
        F.col("logged_price")
    )
    entries_df = (
        history_df.join(previous_df, "update_id", "left")
        .filter(is_changed)
        .drop("logged_price")
    )
    return entries_df.withColumn(
        "revision", F.coalesce(F.col("revision") + 1, F.lit(0))
    )


def _get_latest_revisions(log_df: DataFrame) -> DataFrame:
    """Return the latest revision of each log entry.

    Only the corrections are aggregated, and Spark broadcasts them if they are small enough.
    """
    revision = F.struct("revision", "old_price")
    corrections_df = (
        log_df.filter("revision > 0")
        .groupBy("update_id")
        .agg(F.max(revision).alias("last"))
    )
    original_df = log_df.filter("revision = 0")
    latest_revision = F.coalesce("last", revision)
    corrected = {name: latest_revision[name] for name in ("revision", "old_price")}
    return (
        original_df.join(corrections_df, "update_id", "left")
        .withColumns(corrected)
        .drop("last")
    )


def _wrap_price(column: str) -> Column:
    """Wrap a price in a struct to distinguish a null price from a missing row."""
    return F.struct(F.col(column).alias("price"))
