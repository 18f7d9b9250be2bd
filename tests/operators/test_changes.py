from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolation, SchemaMismatch
from tallyhouse.operators.changes import (
    DELETED,
    INSERTED,
    KEPT,
    REPLACED,
    UPDATED,
    MergeClause,
    delete,
    insert,
    merge,
    get_resulting_table,
    update,
    upsert,
)
from tallyhouse.operators.columns import add_column, drop_column, retype_column
from tallyhouse.operators.views import UpdatableView, create_temp_table
from tests.support import to_multiset, make_df, values


@pytest.fixture
def goods():
    return make_df(
        "id int, name string, price int", [(1, "a", 10), (2, "b", 20), (3, "c", None)]
    )


def test_update_reads_old_values_and_skips_null_conditions(goods):
    swap = {"id": F.col("price"), "PRICE": F.col("id")}
    changes_df = update(goods, swap, F.col("price") < 15, remember=["price"])
    assert changes_df.columns == ["id", "name", "price", "action", "old_price"]
    assert to_multiset(changes_df) == to_multiset(
        [(10, "a", 1, UPDATED, 10), (2, "b", 20, KEPT, 20), (3, "c", None, KEPT, None)]
    )
    assert get_resulting_table(changes_df).dtypes == goods.dtypes


def test_assigning_same_value_counts_as_update(goods):
    assert values(update(goods, {"price": F.col("price")}), "action") == [UPDATED] * 3


def test_check_applies_only_to_updated_rows_and_allows_null(goods):
    doubled = {"price": F.col("price") * 2}
    within_cap = F.col("price") <= 20
    assert values(update(goods, doubled, F.col("id") != 2, within_cap), "price") == [
        20,
        20,
        None,
    ]
    with pytest.raises(ConstraintViolation):
        update(goods, doubled, check=within_cap)


def test_delete_keeps_rows_whose_condition_is_null(goods):
    assert values(get_resulting_table(delete(goods, F.col("price") > 15)), "id") == [
        1,
        3,
    ]


def test_insert_casts_types_and_fills_omitted_columns(goods):
    new_rows_df = make_df("ID string, name string", [("4", None)])
    changes_df = insert(
        goods, new_rows_df, defaults={"name": F.lit("unused"), "price": F.lit(7)}
    )
    assert to_multiset(changes_df.filter("id = 4")) == to_multiset(
        [(4, None, 7, INSERTED)]
    )
    assert changes_df.count() == 4


def test_unknown_or_conflicting_columns_raise_schema_mismatch(goods):
    invalid_operations = [
        lambda: update(goods, {"cost": F.lit(1)}),
        lambda: insert(goods, goods.withColumn("cost", F.lit(1))),
        lambda: upsert(goods, goods.drop("name"), ["id"], ["name"]),
        lambda: delete(goods.withColumn("action", F.lit("x")), F.lit(True)),
        lambda: add_column(goods, "NAME", "string"),
        lambda: drop_column(goods, "cost"),
    ]
    for operation in invalid_operations:
        with pytest.raises(SchemaMismatch):
            operation()


def test_upsert_overwrites_with_null_and_is_idempotent(goods):
    source_df = make_df(
        "id int, name string, price int", [(1, "new", None), (4, "d", 40)]
    )
    first_run_df = upsert(goods, source_df, ["id"], ["price"])
    assert to_multiset(first_run_df.filter("id in (1, 4)")) == to_multiset(
        [(1, "a", None, UPDATED), (4, "d", 40, INSERTED)]
    )
    second_run_df = upsert(
        get_resulting_table(first_run_df), source_df, ["id"], ["price"]
    )
    assert to_multiset(get_resulting_table(second_run_df)) == to_multiset(
        get_resulting_table(first_run_df)
    )


def test_merge_applies_first_matching_clause(goods):
    target_df = goods.union(
        make_df("id int, name string, price int", [(4, "d", 40), (5, "e", 50)])
    )
    source_df = make_df(
        "id int, price int", [(1, 0), (2, 25), (3, 5), (4, 99), (6, 60), (7, None)]
    )
    source_price = F.col("source.price")
    clauses = [
        MergeClause(DELETED, source_price == 0),
        MergeClause(REPLACED, source_price == 99),
        MergeClause(UPDATED, source_price != F.col("target.price"), ["price"]),
        MergeClause(INSERTED, source_price > 0),
    ]
    assert to_multiset(merge(target_df, source_df, ["id"], clauses)) == to_multiset(
        [
            (1, "a", 10, DELETED),
            (2, "b", 25, UPDATED),
            (3, "c", None, KEPT),
            (4, None, 99, REPLACED),
            (5, "e", 50, KEPT),
            (6, None, 60, INSERTED),
        ]
    )


def test_merge_on_composite_key(goods):
    source_df = make_df("id int, name string, price int", [(1, "a", 11), (1, "z", 12)])
    assert values(upsert(goods, source_df, ["id", "name"], ["price"]), "price") == [
        11,
        12,
        20,
        None,
    ]


@pytest.mark.parametrize("keys", [(1, 1), (None, 2)])
def test_merge_fails_on_null_or_duplicate_source_key(goods, keys):
    source_df = make_df("id int, price int", [(key, 1) for key in keys])
    with pytest.raises(PySparkException, match="null or repeated key"):
        upsert(goods, source_df, ["id"], ["price"]).collect()


def test_length_limit_is_enforced_until_column_is_widened(goods):
    varchar_df = add_column(goods, "note", "varchar(3)")
    too_long = {"note": F.lit("four")}
    assert values(varchar_df, "note") == [None] * 3
    updated_df = get_resulting_table(update(varchar_df, {"note": F.lit("🙂🙂🙂")}))
    with pytest.raises(PySparkException, match="does not fit"):
        update(updated_df, too_long).collect()
    widened_df = retype_column(updated_df, "note", "string")
    assert values(update(widened_df, too_long), "note") == ["four"] * 3
    assert to_multiset(drop_column(widened_df, "note")) == to_multiset(goods)


def test_retype_column_rejects_lossy_casts(goods):
    assert values(retype_column(goods, "price", "decimal(4,2)"), "price")[0] == Decimal(
        "10.00"
    )
    with pytest.raises(PySparkException, match="does not fit"):
        retype_column(goods, "price", "decimal(3,2)").collect()


def test_view_updates_only_visible_data_and_enforces_check_option(goods):
    view = UpdatableView("cheap_goods", ("id", "price"), "price < 15")
    assert values(view.update(goods, {"price": F.lit(14)}), "price") == [14, 20, None]
    for invalid_price in (15, None):
        with pytest.raises(ConstraintViolation):
            view.update(goods, {"price": F.lit(invalid_price)})
    with pytest.raises(SchemaMismatch):
        view.update(goods, {"name": F.lit("hidden")})


def test_temp_table_is_session_scoped_and_survives_source_overwrite(
    spark, goods, tmp_path
):
    source_path = str(tmp_path / "goods")
    goods.write.parquet(source_path)
    create_temp_table(spark.read.parquet(source_path), "goods_backup")
    goods.limit(0).write.parquet(source_path, mode="overwrite")
    assert to_multiset(spark.table("goods_backup")) == to_multiset(goods)
    assert not spark.newSession().catalog.tableExists("goods_backup")
