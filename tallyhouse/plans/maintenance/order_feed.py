"""Ingest newly entered orders from the order feed into the order table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.logic import any_of, first_matching_label
from tallyhouse.functions.numbers import parse_decimal
from tallyhouse.functions.text import fixed_width
from tallyhouse.operators.changes import INSERTED
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.constraints import with_foreign_key_violation
from tallyhouse.operators.joins import anti_join_large_table
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.shaping import named, union_all
from tallyhouse.plans.sales_rules import CUSTOMER_CODE_WIDTH, get_foreign_keys
from tallyhouse.plans.steps import rejected
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table_files import MATCHING, OTHERS
from tallyhouse.sources.warehouse import Warehouse

FEED_OUTCOMES = "order_feed_outcomes"
CODED_FEED = "coded_order_feed"
# Start value of the order id sequence.
FIRST_ORDER_ID = 10248
# Key in ``warehouse.marks`` for the sequence's ``next`` value and ``step``, once configured.
ORDER_SEQUENCE = "sequence/trade_orders"
DATES = ("order_date", "required_date", "shipped_date")
COLUMN_PARSERS = {**dict.fromkeys(DATES, parse_date), "freight": parse_decimal}


def insert_orders(
    warehouse: Warehouse, feed: DataFrame, target: str = "trade_orders"
) -> None:
    """Append valid feed rows to the order table and quarantine the rest unchanged.

    Rows are rejected as ``bad_type``, ``missing_date``, ``bad_reference`` or ``duplicate_key``.
    Rows without an id are assigned one in feed order, using the sequence values after the highest
    id in use. Outcomes are committed with the orders, so the load is idempotent: a redelivered row
    is skipped and keeps its id.
    """
    sequence = warehouse.marks.get(ORDER_SEQUENCE, {"next": FIRST_ORDER_ID, "step": 1})
    orders = warehouse.read(target)
    new_rows = warehouse.unseen(feed.distinct(), "feed_id", FEED_OUTCOMES)
    parents = {fk: warehouse.read(fk.parent) for fk in get_foreign_keys("trade_orders")}
    flagged_rows = with_foreign_key_violation(
        new_rows, "_link", parents, keys_from=feed
    )
    checked_rows = materialize(
        _with_outcome(flagged_rows, F.col("_link").isNotNull()).drop("_link")
    )
    numbered_rows = _with_order_ids(
        checked_rows, orders, sequence["next"], sequence["step"]
    )
    outcome_files = warehouse.stage(FEED_OUTCOMES, numbered_rows, _is_inserted())

    inserted_rows = outcome_files.only(MATCHING).read(warehouse.spark)
    new_orders = inserted_rows.select(
        "order_id", "customer_id", "employee_id", "ship_via", "typed.*"
    )
    warehouse.commit(
        append={
            target: conform_to_schema(new_orders, orders.schema),
            rejected("order_feed"): outcome_files.only(OTHERS).drop("typed"),
            FEED_OUTCOMES: outcome_files,
        }
    )


def order_feed_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the order feed into the order table and return each feed row's outcome."""
    warehouse = Warehouse.temporary(spark, folder)
    insert_orders(warehouse, warehouse.read("order_feed"))
    inserted_values = {
        name: F.when(_is_inserted(), F.col("typed")[name]) for name in COLUMN_PARSERS
    }
    return warehouse.read(FEED_OUTCOMES).select(
        "feed_id", "outcome", "order_id", *named(inserted_values)
    )


def retype_customer_codes(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Store the feed with fixed-width customer codes, quarantining rows whose code is too long.

    Returns each row's old and new code.
    """
    code = F.col("customer_id")
    fits_width = F.col("fits")
    padded_code = fixed_width(code, CUSTOMER_CODE_WIDTH)
    converted_feed = feed.distinct().withColumns(
        {
            "customer_id": F.coalesce(padded_code, code),
            "old_code": code,
            "fits": code.isNull() | padded_code.isNotNull(),
        }
    )
    staged_files = warehouse.stage(CODED_FEED, converted_feed, fits_width)
    feed_files = staged_files.select(*feed.columns)
    warehouse.commit(
        {
            CODED_FEED: feed_files.only(MATCHING),
            rejected(CODED_FEED): feed_files.only(OTHERS),
        }
    )
    new_code = F.when(fits_width, code).alias("new_code")
    return staged_files.read(warehouse.spark).select(
        "feed_id", "old_code", new_code, fits_width
    )


def customer_code_retype(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order feed's customer codes before and after narrowing to five characters."""
    warehouse = Warehouse.temporary(spark, folder)
    return retype_customer_codes(warehouse, warehouse.read("order_feed"))


def _is_inserted() -> Column:
    return F.col("outcome") == INSERTED


def _with_outcome(feed: DataFrame, has_fk_violation: Column) -> DataFrame:
    """Add parsed values as ``typed``, and the ``outcome`` of all checks except key uniqueness."""
    parsed_columns = {
        name: parse(F.trim(name)) for name, parse in COLUMN_PARSERS.items()
    }
    typed = F.col("typed")
    rejection_conditions = {
        "bad_type": any_of(
            (F.trim(name) != "") & typed[name].isNull() for name in parsed_columns
        ),
        "missing_date": any_of(typed[name].isNull() for name in DATES),
        "bad_reference": has_fk_violation,
    }
    parsed_feed = feed.withColumn("typed", F.struct(*named(parsed_columns)))
    return parsed_feed.withColumn(
        "outcome", first_matching_label(rejection_conditions, INSERTED)
    )


def _with_order_ids(
    checked_rows: DataFrame, orders: DataFrame, start_id: int, increment: int
) -> DataFrame:
    """Accept the first valid row for each unused order id, and generate ids where missing."""
    valid_rows = checked_rows.filter(_is_inserted())
    rows_with_id = valid_rows.filter(F.col("order_id").isNotNull())
    first_per_id = rows_with_id.groupBy("order_id").agg(
        F.min("feed_id").alias("feed_id")
    )
    unused_ids = anti_join_large_table(first_per_id, orders, ["order_id"])
    accepted_feed_ids = unused_ids.select("feed_id", F.lit(INSERTED).alias("outcome"))
    joined_rows = rows_with_id.drop("outcome").join(
        accepted_feed_ids, "feed_id", "left"
    )
    resolved_rows = joined_rows.fillna("duplicate_key", "outcome")

    used_ids = orders.select("order_id").union(rows_with_id.select("order_id"))
    max_id = F.greatest(F.max("order_id"), F.lit(start_id - increment))
    last_sequence_value = used_ids.agg(
        max_id - F.pmod(max_id - start_id, F.lit(increment))
    ).scalar()
    rows_without_id = valid_rows.filter(F.col("order_id").isNull())
    numbered_rows = with_row_number(
        rows_without_id,
        "order_id",
        ["feed_id"],
        after=last_sequence_value,
        step=increment,
    )
    return union_all(
        [checked_rows.filter(~_is_inserted()), resolved_rows, numbered_rows]
    )
