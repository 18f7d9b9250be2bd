"""Partitions stay balanced when one key holds half the rows, and scans read only required data."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import hierarchy, skew
from tallyhouse.operators.cascades import cascade_key_mapping
from tallyhouse.operators.changes import upsert
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.constraints import with_foreign_key_violation
from tallyhouse.plans.sales_rules import ORDER_CUSTOMER, ORDER_EMPLOYEE
from tallyhouse.registry import all_queries
from tallyhouse.sources.schemas import declared_schema
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.tables import table_reader
from tests.support import to_multiset, executed_plan, make_df

QUERIES = all_queries()
ROWS, KEYS = 60_000, 3_000
# Make Spark choose the same plans for small test data as it would at terabyte scale.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def small_hot_keys(monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 0.1)


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    for name, value in CLUSTER_LIKE_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> str:
    """Write tables in which half the values of each foreign key column are 0.

    In ``order_details`` and ``study_results``, the hot key's rows are exact duplicates.
    """
    row_id = F.col("id")
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % KEYS)
    noise = F.pmod(F.hash(row_id), F.lit(9000))
    facts = {
        "trade_orders": {
            "order_id": row_id,
            "customer_id": key,
            "employee_id": key,
            "freight": noise,
        },
        "order_details": {"order_id": key, "product_id": key},
        "products": {"product_id": row_id, "category_id": key},
        "employees": {"employee_id": row_id, "reports_to": key},
        "study_results": {"participant_id": key, "diagnosed_gdm": F.lit(1)},
        "api_calls": {
            "call_id": row_id,
            "record_id": key,
            "called_at": F.lit(datetime(2016, 7, 1)),
            "request_name": F.lit("get_dietician"),
        },
    }
    dimensions = {
        "trade_customers": {"customer_id": row_id, "company_name": key},
        "lookups": {"lookup_id": row_id, "kind": F.lit("category")},
        "order_feed": {"feed_id": row_id, "customer_id": key},
        "study_enrolment": {"participant_id": row_id, "ethnicity": key},
    }
    export_dir = tmp_path_factory.mktemp("skewed")
    for table, columns in (facts | dimensions).items():
        ids_df = spark.range(ROWS if table in facts else KEYS, numPartitions=16)
        df = conform_to_schema(
            ids_df.withColumns(columns).drop("id"), declared_schema(table)
        )
        df.write.parquet(f"{export_dir}/{table}.parquet")
    return str(export_dir)


def assert_no_partition_skew(df) -> None:
    arrow_table = df.withColumn("task", F.spark_partition_id()).toArrow()
    partition_sizes = arrow_table["task"].value_counts().field("counts").to_pylist()
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    "name",
    [
        "customer_directory",
        "customers_without_shipper",
        "dietician_readback_check",
        "employee_managers",
        "freight_neighbours",
        "freight_neighbours_by_customer",
        "gdm_status_report",
        "hemoglobin_by_ethnicity",
        "order_lines_enriched",
        "order_lookup",
        "order_overview",
        "orders_with_employee",
        "products_and_categories",
        "products_with_order_lines",
    ],
)
def test_hot_key_does_not_skew_partitions(cluster, skewed, name):
    assert_no_partition_skew(QUERIES[name](cluster, skewed))


@pytest.mark.parametrize(
    "name", ["employee_hierarchy", "hierarchy_defects", "team_order_rollup"]
)
def test_hierarchy_traversal_avoids_skew_on_root_manager(
    cluster, skewed, monkeypatch, name
):
    skew_checks = []

    def materialize_with_skew_check(paths_df):
        if not skew_checks:
            assert "_salt" in executed_plan(paths_df)
        if len(skew_checks) < hierarchy.PATHS_PER_PASS - 1:
            skew_checks.append(assert_no_partition_skew(paths_df))
        return materialize(paths_df)

    monkeypatch.setattr(hierarchy, "materialize", materialize_with_skew_check)
    QUERIES[name](cluster, skewed)
    assert skew_checks


def test_cascading_key_update_avoids_skew_on_hot_customer(cluster, skewed):
    mapping_df = cluster.range(KEYS).selectExpr(
        "string(id) AS old_key", "concat('n', id) AS new_key"
    )
    assert_no_partition_skew(
        cascade_key_mapping(table_reader(cluster, skewed), ORDER_CUSTOMER, mapping_df)[
            "trade_orders"
        ]
    )


def test_customer_statements_avoid_skew_on_hot_customer(cluster, skewed, monkeypatch):
    original_write = TableFiles.write
    monkeypatch.setattr(
        TableFiles,
        "write",
        lambda df, *args: assert_no_partition_skew(df) or original_write(df, *args),
    )
    assert QUERIES["customer_statements"](cluster, skewed).count() == ROWS


def test_single_sample_detects_hot_keys_for_all_foreign_keys(
    cluster, skewed, monkeypatch
):
    samples, read = [], table_reader(cluster, skewed)
    monkeypatch.setattr(
        skew, "materialize", lambda df: samples.append(df) or materialize(df)
    )
    parent_dfs = {fk: read(fk.parent) for fk in (ORDER_CUSTOMER, ORDER_EMPLOYEE)}
    validated_df = with_foreign_key_violation(
        read("trade_orders"), "problem", parent_dfs
    )
    assert len(samples) == 1 and "_salt" in executed_plan(validated_df)
    assert validated_df.filter("problem is null").count() == ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, how):
    row_id = F.col("id")
    matched_hot, unmatched_hot, null_hot = (row_id % 4 == n for n in range(3))
    key = F.when(matched_hot, 2).when(unmatched_hot, 1).when(~null_hot, row_id)
    fact_df = cluster.range(8000, numPartitions=7).select(
        key.alias("key"), F.lit("a").alias("kind")
    )
    dim_df = cluster.range(2, 4000, 3).withColumns(
        {"key": row_id.cast("int"), "kind": F.lit("a")}
    )
    salted_df = skew.join_many_to_one(fact_df, dim_df, ["key", "kind"], how)
    assert "_salt" in executed_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(
        fact_df.join(dim_df, ["key", "kind"], how)
    )


def test_many_hot_keys_are_salted_in_proportion_to_row_count(cluster):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).otherwise(F.floor(row_id / 3) % 150)
    fact_df = cluster.range(360_000, numPartitions=16).select(key.alias("key"))
    joined_df = skew.join_many_to_one(
        fact_df, cluster.range(-1, 150).toDF("key"), "key"
    )
    arrow_table = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    partitions_per_key = (
        arrow_table.group_by("key")
        .aggregate([("task", "count_distinct")])
        .sort_by("key")
    )
    hottest_count, *other_counts = partitions_per_key["task_count_distinct"].to_pylist()
    assert (
        len(arrow_table) == 360_000
        and hottest_count > 8
        and sum(n > 1 for n in other_counts) > 140
    )
    rows_per_key = {1: 500.0, 2: 1400.0, 3: 50_000.0}
    assert to_multiset(
        cluster.range(4).select(skew._salt_count(row_id, rows_per_key))
    ) == to_multiset(zip([1, 1, 4, 100]))


@pytest.mark.parametrize(
    "name", ["freight_neighbours_by_customer", "order_lines_enriched"]
)
def test_lost_shuffle_output_is_recomputed_deterministically(cluster, skewed, name):
    result = QUERIES[name](cluster, skewed)
    expected = to_multiset(result.collect())
    spark_env = cluster.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(result.collect()) == expected


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("due_year_cohort", "GreaterThanOrEqual(edd_v1,2015-01-01)"),
        ("order_selections", "LessThanOrEqual(order_date,2013-12-31)"),
        ("customer_selections", "StringStartsWith(company_name,A)"),
        ("freight_by_quarter", "GreaterThan(freight,100.00)"),
        ("infant_json_name_search", "EqualTo(birth_weight,3.52)"),
        ("products_of_named_category", "EqualTo(category_id,1)"),
    ],
)
def test_filters_are_pushed_down_to_scan(cluster, sample, name, pushed):
    assert pushed in executed_plan(QUERIES[name](cluster, sample))


def test_small_upsert_does_not_shuffle_target(spark):
    target_df = spark.range(10**12).withColumn("price", F.col("id") % 7)
    source_df = materialize(make_df("id bigint, price bigint", [(1, 2)]))
    plan = executed_plan(upsert(target_df, source_df, ["id"], ["price"]))
    target_joins = re.findall(r"(\w+Join) .*, Left(?:Outer|Semi)", plan)
    assert target_joins == ["BroadcastHashJoin"] * 2


def test_deep_and_large_pages_avoid_collecting_preceding_rows_in_one_task(
    cluster, skewed, monkeypatch
):
    limited_dfs = []
    original_limit = type(cluster.range(1)).limit
    monkeypatch.setattr(
        type(cluster.range(1)),
        "limit",
        lambda df, n: limited_dfs.append(original_limit(df, n)) or limited_dfs[-1],
    )
    last_page_df = QUERIES["last_order_pages"](cluster, skewed, count=1)
    assert to_multiset(last_page_df, "page_no", "order_id") == to_multiset(
        (ROWS // 10, ROWS - n) for n in range(1, 11)
    )
    assert f"GreaterThan(order_id,{ROWS - 11})" in executed_plan(last_page_df)
    assert_no_partition_skew(
        QUERIES["order_pages"](cluster, skewed, first=2, last=4, size=ROWS // 5)
    )
    top_n_limits = re.findall(
        r"TakeOrderedAndProject\(limit=(\d+)", "".join(map(executed_plan, limited_dfs))
    )
    assert max(map(int, top_n_limits)) < ROWS / 10


def test_scans_prune_unused_columns(cluster, sample):
    plan = executed_plan(QUERIES["orders_by_discount_absence"](cluster, sample))
    schemas = set(re.findall("ReadSchema: struct<(.*)>", plan))
    assert schemas == {"order_id:bigint", "order_id:bigint,discount:decimal(10,2)"}


@pytest.mark.parametrize(
    "name", ["created_dietician_extract", "infant_json_name_search"]
)
def test_json_is_parsed_once(cluster, sample, name):
    plan = executed_plan(QUERIES[name](cluster, sample))
    assert plan.count("parseJson(") == plan.count("from_json(StructField") == 1
