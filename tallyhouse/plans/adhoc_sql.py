"""Tables, views and lookup functions for ad hoc Spark SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.maintenance.pricing import ACTIVE_PRODUCTS
from tallyhouse.plans.sales.products import with_stock_value
from tallyhouse.plans.sales.staff import TERRITORY_VIEW, employee_territories
from tallyhouse.plans.study.diagnosis import diagnosed_statuses
from tallyhouse.sources.tables import open_folder
from tallyhouse.streaming.products import (
    LIVE_PRODUCTS,
    PRICE_LOG,
    live_price_audit,
    live_products,
)

STOCK_VALUE_FUNCTION = """
    CREATE OR REPLACE TEMPORARY FUNCTION stock_value(requested BIGINT) RETURNS DECIMAL(20,2)
    RETURN SELECT max(stock_value) FROM stock_values WHERE product_id = requested
"""
GDM_STATUS_FUNCTION = """
    CREATE OR REPLACE TEMPORARY FUNCTION gdm_status(requested BIGINT)
    RETURNS TABLE (participant_id BIGINT, still_birth STRING, diagnosed_gdm INT, previous_gdm INT)
    RETURN SELECT max(participant_id), max(still_birth), max(diagnosed_gdm), max(previous_gdm)
           FROM gdm_statuses WHERE participant_id = requested
"""


def register_sql_objects(spark: SparkSession, folder: str) -> None:
    """Register every readable table as a temporary view, along with derived views and functions.

    Where their source tables exist, these are the views ``active_products``, ``live_products``,
    ``live_price_audit`` and ``employee_territories``, the function ``stock_value(product_id)`` and
    the table function ``gdm_status(participant_id)``.
    """
    warehouse = open_folder(spark, folder)
    tables = {
        name: warehouse.read(name)
        for name in warehouse.table_names()
        if name.isidentifier()
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if "products" in tables:
        ACTIVE_PRODUCTS.register(tables["products"])
        with_stock_value(tables["products"]).createOrReplaceTempView("stock_values")
        spark.sql(STOCK_VALUE_FUNCTION)
    if LIVE_PRODUCTS.settled in tables:
        live_products(warehouse).createOrReplaceTempView(LIVE_PRODUCTS.name)
    if PRICE_LOG in tables:
        live_price_audit(warehouse).createOrReplaceTempView("live_price_audit")
    if {"employees", "lookups"} <= tables.keys():
        territories = employee_territories(tables["employees"], tables["lookups"])
        territories.createOrReplaceTempView(TERRITORY_VIEW)
    if {"study_results", "study_enrolment"} <= tables.keys():
        statuses = diagnosed_statuses(
            tables["study_results"], tables["study_enrolment"]
        )
        statuses.createOrReplaceTempView("gdm_statuses")
        spark.sql(GDM_STATUS_FUNCTION)


def run_sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Register the tables, views and functions, then run one Spark SQL statement."""
    register_sql_objects(spark, folder)
    return spark.sql(statement)
