import shutil
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import (
    CommitConflict,
    NoSharedFolder,
    SchemaMismatch,
    UnknownTable,
)
from tallyhouse.sources.exports import read_export
from tallyhouse.sources.scratch import materialize, scratch_scope, shared_folder
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tests.support import to_multiset, make_df, make_input_df, values


def make_ids_df(*ids):
    return make_df("id bigint", zip(ids))


def test_tables_and_progress_markers_are_committed_together(warehouse):
    warehouse.commit(
        replace={"a": make_ids_df(1)}, append={"b": make_ids_df(2)}, marks={"step": 1}
    )
    warehouse.commit(replace={"a": make_ids_df(3)}, append={"b": make_ids_df(4)})
    reopened = warehouse.newest()
    assert (values(reopened.read("a"), "id"), values(reopened.read("b"), "id")) == (
        [3],
        [2, 4],
    )
    assert reopened.marks == {"step": 1}
    assert values(warehouse.as_of(1).read("a"), "id") == [1]


def test_finds_latest_version_after_each_commit(warehouse):
    for version in range(20):
        assert warehouse.newest().version == version
        warehouse.commit()


def test_failed_write_aborts_entire_commit(spark, warehouse):
    warehouse.commit(replace={"a": make_ids_df(1)})
    failing_df = spark.range(1).select(
        F.raise_error("no space").cast("bigint").alias("id")
    )
    with pytest.raises(PySparkException, match="no space"):
        warehouse.commit(
            replace={"a": make_ids_df(2), "b": failing_df}, marks={"step": 1}
        )
    for reader in (warehouse, warehouse.newest()):
        assert (list(reader.tables), reader.marks) == (["a"], {})
        assert values(reader.read("a"), "id") == [1]


def test_stale_writer_raises_commit_conflict(warehouse):
    stale_writer = warehouse.newest()
    warehouse.commit(replace={"a": make_ids_df(1)})
    with pytest.raises(CommitConflict):
        stale_writer.commit(replace={"a": make_ids_df(2)})
    assert values(warehouse.newest().read("a"), "id") == [1]


def test_append_allows_new_columns_but_rejects_missing_or_retyped_columns(warehouse):
    warehouse.commit(append={"a": make_ids_df(1)})
    warehouse.commit(append={"a": make_df("id bigint, note string", [(2, "x")])})
    assert to_multiset(warehouse.read("a")) == to_multiset([(1, None), (2, "x")])
    for incompatible_df in (
        make_ids_df(3),
        make_df("id string, note string", [("3", "y")]),
    ):
        with pytest.raises(SchemaMismatch):
            warehouse.commit(append={"a": incompatible_df})


def test_partitioned_write_can_populate_multiple_tables(warehouse):
    files = warehouse.stage("a", make_ids_df(1, 2, 3), part=F.col("id") % 2)
    warehouse.commit(
        {"odd": files.only("1"), "even": files.without("1"), "none": files.only("7")}
    )
    actual = [
        values(warehouse.newest().read(table), "id")
        for table in ("odd", "even", "none")
    ]
    assert actual == [[1, 3], [2], []]


def test_append_cannot_reintroduce_dropped_column(warehouse):
    notes_df = make_df("id bigint, note string", [(1, "old")])
    warehouse.commit({"a": warehouse.stage("a", notes_df).drop("note")})
    with pytest.raises(SchemaMismatch, match="note"):
        warehouse.newest().commit(append={"a": notes_df})


def test_unseen_excludes_rows_with_existing_keys(warehouse):
    warehouse.commit({"a": make_ids_df(1, 2), "b": make_ids_df(5, 9)})
    assert values(
        warehouse.unseen(make_ids_df(2, 3, 3, 5), "id", "a", "b", "absent"), "id"
    ) == [3, 3]
    assert values(warehouse.unseen(make_ids_df(), "id", "a"), "id") == []


def test_read_table_prefers_committed_tables_and_falls_back_to_source(
    spark, warehouse, awkward
):
    warehouse.commit({"products": warehouse.read("products").filter("product_id = 2")})
    assert values(read_table(spark, warehouse.folder, "products"), "product_id") == [2]
    lookups_df = read_table(spark, warehouse.folder, "lookups")
    assert to_multiset(lookups_df) == to_multiset(read_table(spark, awkward, "lookups"))
    with pytest.raises(UnknownTable):
        read_table(spark, warehouse.folder, "absent")


def test_temporary_warehouse_does_not_modify_its_source(spark, warehouse):
    warehouse.commit({"products": warehouse.read("products").filter("product_id = 2")})
    temp_warehouse = Warehouse.temporary(spark, warehouse.folder)
    temp_warehouse.commit(
        append={"products": make_input_df("products", [{"product_id": 3}])}
    )
    assert values(temp_warehouse.newest().read("products"), "product_id") == [2, 3]
    assert to_multiset(temp_warehouse.read("lookups")) == to_multiset(
        warehouse.read("lookups")
    )
    assert temp_warehouse.table_names() == warehouse.table_names()
    assert values(warehouse.newest().read("products"), "product_id") == [2]


def test_warehouse_can_share_directory_with_its_export(spark, export):
    export_dir = export(products=[{"product_id": 1}])
    Warehouse(spark, export_dir, export_dir).commit({"a": make_ids_df(1)})
    assert values(read_table(spark, export_dir, "products"), "product_id") == [1]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    warehouse.commit({"a": make_ids_df(1)})
    copy_dir = shutil.copytree(warehouse.folder, tmp_path / "copy")
    df = Warehouse(spark, str(copy_dir)).read("a")
    assert values(df, "id") == [1]
    assert all(str(copy_dir) in file for file in df.inputFiles())


def test_export_with_missing_column_raises_schema_mismatch(spark, awkward, tmp_path):
    products_df = read_export(spark, awkward, "products")
    products_df.drop("unit_price").write.parquet(str(tmp_path / "products.parquet"))
    with pytest.raises(SchemaMismatch, match="unit_price"):
        read_export(spark, str(tmp_path), "products")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(make_ids_df(1))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        scoped_df = materialize(make_ids_df(2))
        assert all(str(checkpoint_dir) in file for file in scoped_df.inputFiles())
        assert values(scoped_df, "id") == [2]
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert values(outer_df, "id") == [1]


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert Path(shared_folder(session)).parent == tmp_path
    assert [None, shared_folder(session)] == checkpoint_dirs


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolder):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
