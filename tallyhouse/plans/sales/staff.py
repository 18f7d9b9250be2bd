"""Queries on employees: titles, territories, workload and reporting hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import display_name, full_name
from tallyhouse.operators import hierarchy
from tallyhouse.operators.groups import rows_of_largest_group, with_rank_by_count
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import code_table, is_kind, read_table, read_tables

TERRITORY_VIEW = "employee_territories"


def employees_by_role(
    spark: SparkSession,
    folder: str,
    title: str = "Sales Representative",
    country: str = "USA",
) -> DataFrame:
    """Return employees with the given title and country."""
    return (
        read_table(spark, folder, "employees")
        .filter((F.col("title") == title) & (F.col("country") == country))
        .drop("territory_ids")
    )


def job_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each job title across employees and customer contacts."""
    employees, customers = read_tables(spark, folder, "employees", "trade_customers")
    titles = employees.select("title").union(customers.select("contact_title"))
    return titles.groupBy("title").agg(F.count("*").alias("occurrences"))


def employee_territories(employees: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per employee territory assignment that maps to a known region."""
    territories = (
        lookups.filter(is_kind("territory"))
        .select(
            "territory_id", "region_id", F.col("name").alias("territory_description")
        )
        .join(code_table(lookups, "region"), "region_id")
    )
    assignments = employees.withColumn("territory_id", F.explode("territory_ids"))
    return assignments.join(territories, "territory_id").select(
        "employee_id",
        full_name().alias("employee_full_name"),
        "title",
        "territory_id",
        "territory_description",
        F.col("region_name").alias("region_description"),
    )


def employee_territory_view(
    spark: SparkSession, folder: str, view_name: str = TERRITORY_VIEW
) -> DataFrame:
    """Register and return a temp view of employees with their territories and regions."""
    assignments = employee_territories(
        *read_tables(spark, folder, "employees", "lookups")
    )
    assignments.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def top_employee_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders for the employee with the highest order count."""
    orders = read_table(spark, folder, "trade_orders")
    return rows_of_largest_group(orders, "employee_id").select(
        "order_id", "order_date", "freight", "employee_id"
    )


def employee_order_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank employees by order count, ascending.

    Orders with no matching employee are grouped and ranked under a null id.
    """
    orders, employees = read_tables(spark, folder, "trade_orders", "employees")
    order_counts = orders.groupBy(F.col("employee_id").alias("handler")).count()
    totals = (
        order_counts.join(employees, F.col("handler") == F.col("employee_id"), "left")
        .groupBy("employee_id", display_name().alias("employee_name"))
        .agg(F.sum("count").alias("total_orders"))
    )
    return with_rank_by_count(totals, "order_rank", "total_orders")


def employee_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join employees to their direct managers, excluding self-references."""
    employees = read_table(spark, folder, "employees")
    direct_reports = employees.filter(
        F.col("reports_to") != F.col("employee_id")
    ).select(
        "employee_id",
        full_name().alias("employee_name"),
        F.col("reports_to").alias("manager_id"),
    )
    managers = employees.select("employee_id", full_name()).toDF(
        "manager_id", "manager_name"
    )
    reports_with_manager = join_many_to_one(direct_reports, managers, "manager_id")
    return reports_with_manager.select(*direct_reports.columns, "manager_name")


def employee_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the depth of every employee reachable from a root of the reporting hierarchy."""
    employees = read_table(spark, folder, "employees")
    levels = hierarchy.levels(employees, "employee_id", "reports_to")
    return employees.join(levels, "employee_id").select(
        "employee_id", full_name().alias("employee_name"), "reports_to", "level"
    )


def hierarchy_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees unreachable from any root, with the cause: a missing manager or a cycle."""
    unrooted_employees = hierarchy.find_unrooted_nodes(
        read_table(spark, folder, "employees"), "employee_id", "reports_to"
    )
    return unrooted_employees.replace("missing_parent", "missing_manager", "cause")


def team_order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up headcount, orders and freight for each employee and all direct or indirect reports."""
    employees, orders = read_tables(spark, folder, "employees", "trade_orders")
    order_totals = orders.groupBy("employee_id").agg(
        F.count("*").alias("orders"), F.sum("freight").alias("freight")
    )
    employee_metrics = employees.join(order_totals, "employee_id", "left").select(
        "employee_id",
        "reports_to",
        F.lit(1).alias("size"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("freight", F.lit(0)).alias("freight"),
    )
    employee_metrics = materialize(employee_metrics)
    team_totals = hierarchy.compute_subtree_totals(
        employee_metrics, "employee_id", "reports_to", ["size", "orders", "freight"]
    )
    own_order_counts = employee_metrics.select(
        "employee_id", F.col("orders").alias("own_orders")
    )
    return team_totals.join(own_order_counts, "employee_id").select(
        "employee_id",
        F.col("size").alias("team_size"),
        "own_orders",
        F.col("orders").alias("team_orders"),
        F.col("freight").cast("decimal(30,2)").alias("team_freight"),
    )
