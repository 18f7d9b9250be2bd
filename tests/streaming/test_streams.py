"""Streaming results match batch results regardless of arrival order or restarts."""

import os
import random
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.errors import CommitConflict
from tallyhouse.plans.maintenance.staged_products import REJECTED_UPDATES
from tallyhouse.plans.service.intake import DIETICIANS, load_dieticians
from tallyhouse.plans.steps import rejected
from tallyhouse.registry import equivalent_sql
from tallyhouse.sources.exports import stream_export
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import freight, journal, products, service
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    SimulatedJobKill,
    add_parquet_file,
    to_multiset,
    fetch_duckdb_rows,
    make_input_df,
    staged,
    values,
)

TABLES = generate_edge_case_tables(seed=6)


@pytest.fixture
def target(warehouse_of):
    return warehouse_of(**TABLES)


@pytest.fixture
def consume(spark, target, tmp_path, stopped, monkeypatch):
    """Feed tables to a stream in three randomly ordered batches, injecting two failures."""
    original_commit = Warehouse.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise SimulatedJobKill("stopped on purpose")

    def run_with_failures(start_stream, *tables: str) -> Warehouse:
        shuffled = {
            t: random.Random(t).sample(TABLES[t], len(TABLES[t])) for t in tables
        }

        def run_stream(batch_index: int | None = None) -> None:
            for table in tables if batch_index is not None else ():
                add_parquet_file(tmp_path, table, shuffled[table][batch_index::3])
            streams = [
                stream_export(spark, str(tmp_path), table, 1) for table in tables
            ]
            start_stream(target.newest(), *streams).awaitTermination()

        run_stream(batch_index=0)
        with stopped(raises=StreamingQueryException):
            run_stream(batch_index=1)
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run_stream()
        run_stream(batch_index=2)
        return target.newest()

    return run_with_failures


def get_expected_rows(query, warehouse):
    return to_multiset(fetch_duckdb_rows(equivalent_sql(query), warehouse.source))


@pytest.mark.parametrize("fold_share", [0, 1, 99], ids=["always", "sometimes", "never"])
def test_product_upsert(consume, monkeypatch, fold_share):
    monkeypatch.setattr(journal, "FOLD_SHARE", fold_share)
    monkeypatch.setattr(journal, "MAX_RECENT_FOLDERS", 2)
    snapshot = consume(products.start_product_upsert, "product_updates")
    assert to_multiset(products.live_products(snapshot)) == get_expected_rows(
        products.stream_product_upsert, snapshot
    )
    null_key_update_ids = {
        row["update_id"]
        for row in TABLES["product_updates"]
        if row["product_id"] is None
    }
    assert null_key_update_ids and values(
        snapshot.read(REJECTED_UPDATES), "update_id"
    ) == sorted(null_key_update_ids)


def test_price_audit(consume):
    snapshot = consume(products.start_price_audit, "product_updates")
    assert to_multiset(products.live_price_audit(snapshot)) == get_expected_rows(
        products.stream_price_audit, snapshot
    )


def test_intake_validation(consume):
    snapshot = consume(service.start_intake_validation, "intake_records")
    assert to_multiset(snapshot.read(service.DAILY_INTAKE_TABLE)) == get_expected_rows(
        service.stream_intake_validation, snapshot
    )
    stored_df = snapshot.read(DIETICIANS).unionByName(
        snapshot.read(rejected(DIETICIANS)), True
    )
    record_ids = {
        r["record_id"]
        for r in TABLES["intake_records"]
        if r["record_type"] == "dietician"
    }
    assert values(stored_df, "record_id") == sorted(record_ids)


def test_daily_counts_include_batch_loaded_records(spark, target):
    load_dieticians(target, f"{target.source}/intake_records.parquet", "parquet")
    records_stream = stream_export(spark, target.source, "intake_records")
    service.start_intake_validation(target, records_stream).awaitTermination()
    counts_df = target.newest().read(service.DAILY_INTAKE_TABLE)
    assert to_multiset(counts_df) == get_expected_rows(
        service.stream_intake_validation, target
    )


def test_patient_status_check(consume):
    start_stream = partial(service.start_patient_status_check, records_per_range=3)
    snapshot = consume(start_stream, "api_calls", "intake_records")
    verdicts_df = snapshot.read(service.STATUS_VERDICTS_TABLE)
    pending_df = snapshot.read(service.WAITING_CALLS_TABLE)
    assert to_multiset(verdicts_df) == get_expected_rows(
        service.stream_patient_status_check, snapshot
    )
    call_ids = {
        r["call_id"]
        for r in TABLES["api_calls"]
        if r["request_name"] == "create_patient"
    }
    assert values(verdicts_df.unionByName(pending_df, True), "call_id") == sorted(
        call_ids
    )


@pytest.fixture
def deliver(spark, target, tmp_path):
    """Run a product stream on one new file and return the given table's data directories."""

    def run_stream(start_stream, table: str, rows: list[dict]) -> set[str]:
        add_parquet_file(tmp_path, "product_updates", rows)
        updates_stream = stream_export(spark, str(tmp_path), "product_updates")
        start_stream(target.newest(), updates_stream).awaitTermination()
        return set(target.newest().tables[table].folders)

    return run_stream


@pytest.fixture
def opened(monkeypatch) -> set[str]:
    """Record the data directories of every stored table that is read."""
    read_dirs, original_read = set(), TableFiles.read
    monkeypatch.setattr(
        TableFiles,
        "read",
        lambda files, s: read_dirs.update(files.folders) or original_read(files, s),
    )
    return read_dirs


def test_upserts_append_until_compaction_threshold(deliver, target):
    target.commit(
        {
            "products": make_input_df(
                "products", [{"product_id": n} for n in range(1000)]
            )
        }
    )
    run_upsert = partial(
        deliver, products.start_product_upsert, products.LIVE_PRODUCTS.settled
    )
    first_dirs, second_dirs, third_dirs = (
        run_upsert([staged(n, n) for n in range(k, 1000, 10)]) for k in range(3)
    )
    assert first_dirs == second_dirs != third_dirs
    snapshot = target.newest()
    assert snapshot.tables[products.LIVE_PRODUCTS.recent].folders == ()
    assert snapshot.tables[REJECTED_UPDATES].folders == ()
    assert (
        products.live_products(snapshot).filter("last_update_id = product_id").count()
        == 300
    )


def test_in_order_audit_batch_does_not_read_or_rewrite_earlier_days(
    deliver, target, opened
):
    product_ids = sorted(row["product_id"] for row in TABLES["products"])
    run_audit = partial(deliver, products.start_price_audit, products.PRICE_LOG)
    daily_updates = [
        [staged(100 * day + n, key, hour=24 * day) for n, key in enumerate(product_ids)]
        for day in range(4)
    ]
    existing_dirs = run_audit(daily_updates[0] + daily_updates[1]) | run_audit(
        daily_updates[2]
    )
    opened.clear()
    assert (
        len(existing_dirs) == 2
        and existing_dirs < run_audit(daily_updates[3])
        and not existing_dirs & opened
    )
    latest_df = products.live_price_audit(target.newest()).filter("update_id >= 300")
    assert latest_df.filter("old_price = new_price - 100").count() == len(product_ids)


def test_status_batch_accesses_only_affected_key_ranges(
    spark, target, tmp_path, opened
):
    def process_batch(ids: range) -> set[str]:
        calls = [
            {"call_id": n, "record_id": n, "request_name": "create_patient"}
            for n in ids
        ]
        add_parquet_file(tmp_path, "api_calls", calls)
        add_parquet_file(
            tmp_path,
            "intake_records",
            [{"record_id": n, "record_type": "patient"} for n in ids[::2]],
        )
        streams = (
            stream_export(spark, str(tmp_path), t)
            for t in ("api_calls", "intake_records")
        )
        service.start_patient_status_check(
            target.newest(), *streams, None, 100
        ).awaitTermination()
        tables = target.newest().tables
        return {
            *tables[service.WAITING_CALLS_TABLE].folders,
            *tables[service.EXPECTED_CODES_TABLE].folders,
        }

    existing_dirs = process_batch(range(300))
    opened.clear()
    assert (
        len(existing_dirs) == 6
        and existing_dirs < process_batch(range(300, 400))
        and not existing_dirs & opened
    )
    assert target.newest().read(service.STATUS_VERDICTS_TABLE).count() == 200


def test_late_price_update_writes_only_itself_and_its_successor(
    spark, deliver, target, opened
):
    def list_parquet_files() -> set[str]:
        return {str(file) for file in Path(target.folder).rglob("*.parquet")}

    run_audit = partial(deliver, products.start_price_audit, products.PRICE_LOG)
    oldest_dirs = run_audit([staged(1, 7, hour=0)])
    run_audit([staged(day, 7, hour=24 * day) for day in range(10, 20)])
    for late_update in (staged(2, 7, hour=24 * 9), staged(3, 7, hour=24 * 9)):
        files_before = list_parquet_files()
        opened.clear()
        run_audit([late_update, staged(19, 7, hour=24 * 19)])
        assert not oldest_dirs & opened
        written_df = spark.read.parquet(*list_parquet_files() - files_before)
        assert values(written_df, "update_id") == [late_update["update_id"], 10]
    snapshot = target.newest()
    audit_df = products.live_price_audit(snapshot).filter("update_id BETWEEN 2 AND 11")
    assert to_multiset(audit_df, "old_price", "new_price") == to_multiset(
        [(1, 2), (2, 3), (3, 10), (10, 11)]
    )
    revisions_df = snapshot.read(products.PRICE_LOG).filter("update_id = 10")
    assert to_multiset(revisions_df, "revision", "old_price") == to_multiset(
        [(0, 1), (1, 2), (2, 3)]
    )


def test_stream_reads_files_regardless_of_age(spark, target, tmp_path):
    for order_id in (1, 2):
        add_parquet_file(
            tmp_path, "trade_orders", [{"order_id": order_id, "freight": Decimal(101)}]
        )
        if order_id == 2:
            os.utime(tmp_path / "trade_orders.parquet" / "001.parquet", (1, 1))
        orders_stream = stream_export(spark, str(tmp_path), "trade_orders")
        freight.start_freight_summary(target.newest(), orders_stream).awaitTermination()
    assert values(target.newest().read(freight.QUARTERLY_FREIGHT), "order_count") == [2]


def test_stream_with_lost_checkpoint_raises_commit_conflict(spark, target):
    target.commit(marks={"stream/freight_summary": 4})
    assert not Path(target.folder, "_streams").exists()
    with pytest.raises(CommitConflict):
        freight.start_freight_summary(
            target, stream_export(spark, target.source, "trade_orders")
        )
