"""Queries on the product catalog: prices, stock and categories."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import first_matching_label
from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.operators.joins import look_up, pad_missing_children, cross_join_lookup
from tallyhouse.operators.shaping import explode_labels, filter_and_explode_labels
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.tables import code_table, read_table, read_tables

logger = logging.getLogger(__name__)


def product_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Return product lists filtered by price, by price and active flag, and by excluded category."""
    price = F.col("unit_price")
    filters = {
        "over_15": price > 15,
        "active_over_30": (F.col("discontinued") == 0) & (price > 30),
        "other_categories": ~F.col("category_id").isin(1, 2, 3),
    }
    return filter_and_explode_labels(
        read_table(spark, folder, "products"), "selection", filters
    ).select(
        "selection",
        "product_id",
        "product_name",
        price.alias("price_in_usd"),
        "discontinued",
        "category_id",
    )


def distinct_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct unit prices in the catalog, including null."""
    return read_table(spark, folder, "products").select("unit_price").distinct()


def price_bands(
    spark: SparkSession, folder: str, low_threshold: int = 20, high_threshold: int = 50
) -> DataFrame:
    """Return the count of categorized products and the average price for three price bands.

    Products with a null price fall into the highest band.
    """
    products = read_table(spark, folder, "products")
    price = F.col("unit_price")
    band = first_matching_label(
        {"Low Price": price < low_threshold, "Medium Price": price < high_threshold},
        "HIGH price",
    )
    avg_price = rounded_ratio(F.sum(price), F.count(price))
    return products.groupBy(band.alias("price_category")).agg(
        F.count("category_id").alias("product_count"),
        avg_price.cast(products.schema["unit_price"].dataType).alias("avg_price"),
    )


def stock_status(
    spark: SparkSession, folder: str, low_stock_threshold: int = 20
) -> DataFrame:
    """Return all products, labelling those that are out of stock or low on stock."""
    stock = F.col("units_in_stock")
    status = first_matching_label(
        {"Out of Stock": stock == 0, "Low Stock": stock < low_stock_threshold}
    )
    return read_table(spark, folder, "products").select(
        "product_id", "product_name", stock, status.alias("stock_status")
    )


def with_stock_value(products: DataFrame) -> DataFrame:
    """Add ``stock_value`` as unit price times units in stock, or null if either is null."""
    stock_value = F.col("unit_price") * F.col("units_in_stock")
    return products.withColumn("stock_value", stock_value.cast("decimal(20,2)"))


def look_up_stock_value(
    spark: SparkSession, folder: str, requested: int | DataFrame
) -> DataFrame:
    """Look up the stock value for a product id or a DataFrame of ids; null for unknown products."""
    stock_values = with_stock_value(read_table(spark, folder, "products"))
    results = look_up(stock_values, "product_id", requested)
    return results.select(F.col("requested_id").alias("product_id"), "stock_value")


def product_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock value of every product with a staged update."""
    return look_up_stock_value(
        spark, folder, read_table(spark, folder, "product_updates")
    )


def category_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total stock value per category; null if none of its products has a value."""
    products, categories = _products_and_categories(spark, folder)
    total_value = F.sum("stock_value").cast("decimal(30,2)").alias("stock_value")
    category_totals = with_stock_value(products).groupBy("category_id").agg(total_value)
    return categories.join(category_totals, "category_id", "left")


def products_of_named_category(
    spark: SparkSession, folder: str, category_name: str = "Beverages"
) -> DataFrame:
    """Return the products in the category with the given name.

    If the name matches multiple categories, log a warning and return no rows.
    """
    products, categories = _products_and_categories(spark, folder)
    matches = categories.filter(F.col("category_name") == category_name).take(2)
    if len(matches) > 1:
        logger.warning(
            "Several categories are named %r, so no products are listed", category_name
        )
    category_id = matches[0].category_id if len(matches) == 1 else None
    return products.filter(F.col("category_id") == F.lit(category_id)).select(
        "product_id", "product_name", "unit_price"
    )


def products_and_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Join products to categories, keeping unmatched rows from both sides."""
    products, categories = _products_and_categories(spark, folder)
    product_category_id = F.when(F.col("product_id").isNotNull(), F.col("category_id"))
    return (
        pad_missing_children(products, categories, "category_id")
        .join(categories, "category_id", "left")
        .select(
            "product_id",
            product_category_id.alias("category_id"),
            "product_name",
            "category_name",
        )
    )


def product_category_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross join of products and categories."""
    products, categories = _products_and_categories(spark, folder)
    return cross_join_lookup(
        products.select("product_id", "product_name"), categories
    ).select("product_id", "category_id", "product_name", "category_name")


def categories_stocked_and_discontinued(spark: SparkSession, folder: str) -> DataFrame:
    """Return categories with in-stock and discontinued items, in one product or across products."""
    products, categories = _products_and_categories(spark, folder)
    is_in_stock = F.col("units_in_stock") > 0
    is_discontinued = F.col("discontinued") == 1
    category_flags = products.groupBy("category_id").agg(
        F.bool_or(is_in_stock & is_discontinued).alias("same_product"),
        (F.bool_or(is_in_stock) & F.bool_or(is_discontinued)).alias("any_products"),
    )
    matched_categories = category_flags.join(categories, "category_id", "left_semi")
    rules = {rule: F.col(rule) for rule in ("same_product", "any_products")}
    return explode_labels(matched_categories, "rule", rules).select(
        "rule", "category_id"
    )


def products_with_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product with its order lines; a product that was never ordered appears once."""
    products, lines = read_tables(spark, folder, "products", "order_details")
    padded_lines = pad_missing_children(lines, products, "product_id")
    product_names = products.select("product_id", "product_name")
    return join_many_to_one(
        padded_lines, product_names, "product_id", keys_from=lines
    ).select("order_id", "product_id", "quantity", "product_name")


def _products_and_categories(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    products, lookups = read_tables(spark, folder, "products", "lookups")
    return products, code_table(lookups, "category")
