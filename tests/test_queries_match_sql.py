"""Every query with a SQL equivalent matches DuckDB's result for that SQL."""

import re

import pytest

from tallyhouse.registry import all_queries, equivalent_sql
from tests.support import assert_matches_sql, executed_plan

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
TESTED_ELSEWHERE = {
    "api_run_report",
    "approx_freight_percentiles",
    "approx_key_profile",
    "price_audit_trail",
}
FORBIDDEN_PLAN_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)
ALLOWED_CROSS_JOINS = {"product_category_grid": ["NestedLoopJoin"]}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, request, name, tables):
    export_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, export_dir)
    assert FORBIDDEN_PLAN_OPERATORS.findall(
        executed_plan(result)
    ) == ALLOWED_CROSS_JOINS.get(name, [])
    assert_matches_sql(result, equivalent_sql(QUERIES[name]), export_dir)


@pytest.mark.parametrize("name", sorted(TESTED_ELSEWHERE - {"approx_key_profile"}))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
