"""Price updates: through a view, subject to a cap, by stock level and from staged rows.

Prices are stored as ``decimal(10,2)``. If any new price overflows, the entire update is rejected.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.numbers import MONEY_TYPE, scale_price
from tallyhouse.functions.text import notice
from tallyhouse.operators.changes import UPDATED, update, has_action
from tallyhouse.operators.shaping import union_labelled
from tallyhouse.operators.views import UpdatableView
from tallyhouse.plans.maintenance.price_audit import PRICE_AUDIT, audit_product_update
from tallyhouse.plans.steps import TRIAL, Step
from tallyhouse.session import map_concurrently
from tallyhouse.sources.warehouse import Warehouse

# Price multipliers for an increase and a markdown, and the exclusive upper bound for low stock.
RAISE, MARKDOWN = Decimal("1.1"), Decimal("0.95")
LOW_STOCK_THRESHOLD = 10
# Message template for each repriced product: product name, old price and new price.
REPRICE_NOTICE = "Updated %s price from %s to %s "

ACTIVE_PRODUCTS = UpdatableView(
    "active_products",
    ("product_id", "product_name", "unit_price", "units_in_stock", "discontinued"),
    "discontinued = 0",
)


def raise_scarce_prices(
    warehouse: Warehouse, run_id: str, factor: Decimal = RAISE
) -> Step:
    """Raise the prices of low-stock products through the ``active_products`` temporary view."""
    step = Step(warehouse, f"raise_scarce_prices/{run_id}")
    if not step.done:
        with step.refusing("products"):
            products = step.open("products", _is_low_stock() & _is_active())
            assignment = _build_price_update(
                products, factor, _is_low_stock() & _is_active()
            )
            step.commit(
                {
                    "products": ACTIVE_PRODUCTS.update(
                        products, assignment, _is_low_stock()
                    )
                }
            )
    ACTIVE_PRODUCTS.register(warehouse.read("products"))
    return step


def raise_category_prices(
    warehouse: Warehouse,
    category_id: int,
    run_id: str,
    factor: Decimal = RAISE,
    price_cap: Decimal | None = None,
) -> Step:
    """Raise all prices in a category, rejecting the update if any would exceed ``price_cap``."""
    step = Step(warehouse, f"raise_category_prices/{category_id}/{run_id}")
    if not step.done:
        with step.refusing("products"):
            where = F.col("category_id") == category_id
            products = step.open("products", where)
            changes = update(
                products,
                _build_price_update(products, factor, where),
                where,
                check=None if price_cap is None else F.col("unit_price") <= price_cap,
                remember=["unit_price"],
            )
            step.commit({"products": changes})
    return step


def reprice_products(
    warehouse: Warehouse, factor: Column, where: Column, run_id: str
) -> Step:
    """Multiply the prices of matching products by ``factor`` and write an audit row for each."""
    step = Step(warehouse, f"reprice_products/{run_id}")
    if not step.done:
        with step.refusing("products"):
            products = step.open("products", where)
            assignment = _build_price_update(products, factor, where)
            repriced = update(products, assignment, where, remember=["unit_price"])
            change_files = step.stage("products", repriced)
            entries = audit_product_update(warehouse, change_files)
            step.commit({"products": change_files}, append={PRICE_AUDIT: entries})
    return step


def reprice_active_products(warehouse: Warehouse, run_id: str) -> Step:
    """Raise the prices of low-stock active products and mark down all other active products."""
    factor = F.when(_is_low_stock(), RAISE).otherwise(MARKDOWN)
    return reprice_products(warehouse, factor, _is_active(), f"by_stock/{run_id}")


def reprice_through_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return all products after raising low-stock prices through the ``active_products`` view."""
    products = raise_scarce_prices(Warehouse.temporary(spark, folder), TRIAL).changed(
        "products"
    )
    return products.select(
        *ACTIVE_PRODUCTS.columns, has_action(UPDATED).alias("updated")
    )


def guarded_price_raise(
    spark: SparkSession,
    folder: str,
    category_id: int = 1,
    caps: tuple[int, ...] = (50, 10000),
) -> DataFrame:
    """Return a category's prices after attempting a 10% increase under each price cap."""

    def run_with_cap(cap: int, warehouse: Warehouse) -> DataFrame:
        step = raise_category_prices(
            warehouse, category_id, TRIAL, price_cap=Decimal(cap)
        )
        products = step.changed("products").filter(F.col("category_id") == category_id)
        return _old_and_new_prices(products).select(
            "product_id",
            "old_price",
            F.col("new_price").alias("final_price"),
            F.lit(step.refusal is None).alias("committed"),
        )

    warehouses = {cap: Warehouse.temporary(spark, folder) for cap in caps}
    return union_labelled(
        "price_cap", map_concurrently(spark, run_with_cap, warehouses)
    )


def reprice_by_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new price of each active product after repricing by stock level."""
    step = reprice_active_products(Warehouse.temporary(spark, folder), TRIAL)
    prices = _old_and_new_prices(step.changed("products").filter(_is_active()))
    message = notice(REPRICE_NOTICE, "product_name", "old_price", "new_price")
    return prices.withColumn("notice", F.when(F.lit(step.refusal is None), message))


def _is_low_stock() -> Column:
    return F.col("units_in_stock") < LOW_STOCK_THRESHOLD


def _is_active() -> Column:
    return F.expr(ACTIVE_PRODUCTS.condition)


def _build_price_update(
    products: DataFrame, factor: Column | Decimal, where: Column
) -> dict[str, Column]:
    """Return the ``unit_price`` assignment, or raise ``ConstraintViolation`` on overflow."""
    price = F.col("unit_price")
    new_price = scale_price(price, factor)
    if not products.filter(
        where & (price * factor).isNotNull() & new_price.isNull()
    ).isEmpty():
        raise ConstraintViolation(f"a new unit_price does not fit {MONEY_TYPE}")
    return {"unit_price": new_price}


def _old_and_new_prices(changes: DataFrame) -> DataFrame:
    """Select old and new prices, using the current price for both if the update was rejected."""
    old_price_col = (
        "old_unit_price" if "old_unit_price" in changes.columns else "unit_price"
    )
    prices = changes.select("product_id", "product_name", old_price_col, "unit_price")
    return prices.toDF("product_id", "product_name", "old_price", "new_price")
