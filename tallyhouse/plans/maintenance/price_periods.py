"""Price validity periods (SCD Type 2) for point-in-time lookups of catalog prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.ordering import with_previous_non_null, with_row_number
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.maintenance.price_audit import price_assignments
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

PRICE_PERIODS = "price_periods"


def price_periods(products: DataFrame, audit: DataFrame) -> DataFrame:
    """Return one row per product and period of constant ``unit_price``, numbered chronologically.

    ``products`` holds the prices before any audited change. ``audit`` requires ``product_id``,
    ``new_price``, ``change_date`` and ``update_id``; rows for unknown products are ignored.
    If a product has several assignments at one timestamp, the last is used. An unchanged price
    does not start a new period, and price comparison is null-safe. ``valid_from`` is inclusive,
    ``valid_to`` is exclusive, and a null bound means the period is open-ended.
    """
    tiebreaker = F.struct(
        *(name for name in ("update_id", "audit_id") if name in audit.columns)
    )
    matched = join_many_to_one(
        audit, products.select("product_id"), "product_id", "left_semi"
    )
    assignments = matched.groupBy(
        "product_id", F.col("change_date").alias("valid_from")
    ).agg(
        F.max_by("new_price", tiebreaker).alias("unit_price"),
        F.max("update_id").alias("update_id"),
    )
    prices = materialize(
        union_all([assignments, products.select("product_id", "unit_price")])
    )

    price = F.struct("unit_price")
    window_args = {"order": ["valid_from"], "by": ["product_id"]}
    with_previous = with_previous_non_null(prices, "earlier", price, **window_args)
    starts = materialize(
        with_previous.filter(~price.eqNullSafe(F.col("earlier"))).drop("earlier")
    )
    periods = materialize(with_row_number(starts, "period_no", **window_args))
    ends = periods.selectExpr(
        "product_id", "period_no - 1 AS period_no", "valid_from AS valid_to"
    )
    return periods.join(ends, ["product_id", "period_no"], "left").select(
        "product_id", "period_no", "unit_price", "valid_from", "valid_to", "update_id"
    )


def build_price_history(
    warehouse: Warehouse, products: DataFrame, audit: DataFrame
) -> DataFrame:
    """Rebuild and return the ``price_periods`` table from initial prices and their audit rows."""
    warehouse.commit(replace={PRICE_PERIODS: price_periods(products, audit)})
    return warehouse.read(PRICE_PERIODS)


def prices_as_of(warehouse: Warehouse, moment: datetime) -> DataFrame:
    """Return each product's price as of ``moment`` from the stored history."""
    as_of = F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    is_outside_period = (F.col("valid_from") > as_of) | (F.col("valid_to") <= as_of)
    periods = warehouse.read(PRICE_PERIODS)
    return periods.filter(~is_true(is_outside_period)).select(
        "product_id", "unit_price"
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price periods that would result from applying all staged prices in order."""
    warehouse = Warehouse.temporary(spark, folder)
    assignments = price_assignments(warehouse.read("product_updates"))
    return build_price_history(warehouse, warehouse.read("products"), assignments)
