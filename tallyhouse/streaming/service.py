"""Streaming validation of the dietician service's records and responses."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.constraints import REASON
from tallyhouse.operators.shaping import union_all, union_labelled
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.service.conformance import patient_expectations
from tallyhouse.plans.service.intake import (
    BAD_EMAIL,
    DIETICIANS,
    INCOMPLETE,
    stage_new_dieticians,
)
from tallyhouse.plans.service.protocol import DIETICIAN_REQUIRED, is_record, is_request
from tallyhouse.plans.steps import rejected
from tallyhouse.sources.exports import stream_export
from tallyhouse.sources.record_files import HEADER_COLUMNS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import BatchChanges, start_stream

DAILY_INTAKE_TABLE = "daily_intake"
DAILY_INTAKE_COLUMNS = """
    received_day date, record_count bigint, accepted bigint, incomplete bigint, bad_email bigint"""

STATUS_VERDICTS_TABLE = "status_verdicts"
WAITING_CALLS_TABLE = "waiting_calls"
EXPECTED_CODES_TABLE = "expected_codes"
_CALL_COLUMNS = "call_id bigint, record_id bigint, called_at timestamp_ntz, status int"
STATUS_CHECK_TABLES = {
    STATUS_VERDICTS_TABLE: f"{_CALL_COLUMNS}, expected_code int, status_ok boolean",
    WAITING_CALLS_TABLE: _CALL_COLUMNS,
    EXPECTED_CODES_TABLE: "record_id bigint, expected_code int",
}
RECORDS_PER_RANGE = 1_000_000
# ID ranges map to partitions modulo this value, which bounds the folders written per batch.
MAX_RANGES = 4096


def start_intake_validation(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Route each new dietician record to the accepted or rejected table and update daily counts.

    Records are deduplicated against the stored tables, however late a duplicate arrives. Records
    loaded from files while the stream was not running are counted when it starts.
    """
    warehouse.create_missing({DAILY_INTAKE_TABLE: DAILY_INTAKE_COLUMNS})
    if DIETICIANS in warehouse.tables:
        _reconcile_daily_counts(warehouse)
    dieticians_df = records.filter(is_record("dietician")).select(
        *HEADER_COLUMNS, *DIETICIAN_REQUIRED
    )
    return start_stream(
        warehouse, "intake_validation", dieticians_df, _validate_batch, every
    )


def start_patient_status_check(
    warehouse: Warehouse,
    calls: DataFrame,
    records: DataFrame,
    every: str | None = None,
    records_per_range: int = RECORDS_PER_RANGE,
) -> StreamingQuery:
    """Append a status check result for each patient creation once its call and record both arrive.

    Unmatched calls are buffered in a table with no timeout. Unlike stream-stream join state, a
    table does not concentrate a record's calls on a single executor. Records and pending calls are
    partitioned by record ID range, with the range size fixed by the first run. A batch reads only
    the partitions it references, and rewrites pending calls only in those where it has a record.
    """
    mark_key = f"{EXPECTED_CODES_TABLE}/records_per_range"
    warehouse.create_missing(STATUS_CHECK_TABLES)
    if mark_key not in warehouse.marks:
        warehouse.commit(marks={mark_key: records_per_range})
    columns = {
        table: warehouse.tables[table].schema.names for table in STATUS_CHECK_TABLES
    }
    streams = {
        "call": calls.filter(is_request("create_patient")).select(
            columns[WAITING_CALLS_TABLE]
        ),
        "record": patient_expectations(records).select(columns[EXPECTED_CODES_TABLE]),
    }
    events_df = union_labelled("side", streams)
    apply_batch = partial(_match_batch, range_size=warehouse.marks[mark_key])
    return start_stream(
        warehouse, "patient_status_check", events_df, apply_batch, every
    )


def stream_intake_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the intake records and return daily counts of accepted and rejected dieticians."""
    warehouse = Warehouse.temporary(spark)
    records = stream_export(spark, folder, "intake_records")
    start_intake_validation(warehouse, records).awaitTermination()
    return warehouse.newest().read(DAILY_INTAKE_TABLE)


def stream_patient_status_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stream calls and records and return whether each patient creation got its expected status."""
    warehouse = Warehouse.temporary(spark)
    calls, records = (
        stream_export(spark, folder, t) for t in ("api_calls", "intake_records")
    )
    start_patient_status_check(warehouse, calls, records).awaitTermination()
    return warehouse.newest().read(STATUS_VERDICTS_TABLE)


def _aggregate_daily_counts(
    validated_dfs: Iterable[DataFrame], *previous_counts: DataFrame
) -> DataFrame:
    reason = F.col(REASON)
    count_conditions = {
        "record_count": F.lit(True),
        "accepted": reason.isNull(),
        INCOMPLETE: reason.eqNullSafe(INCOMPLETE),
        BAD_EMAIL: reason.eqNullSafe(BAD_EMAIL),
    }
    increments_df = union_all(validated_dfs).select(
        F.col("received_at").cast("date").alias("received_day"),
        *(
            condition.cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    grouped_by_day = union_all([increments_df, *previous_counts]).groupBy(
        "received_day"
    )
    return grouped_by_day.agg(*(F.sum(name).alias(name) for name in count_conditions))


def _reconcile_daily_counts(warehouse: Warehouse) -> None:
    stored_dfs = [warehouse.read(table) for table in (DIETICIANS, rejected(DIETICIANS))]
    recorded_total = (
        warehouse.read(DAILY_INTAKE_TABLE).agg(F.sum("record_count")).first()[0] or 0
    )
    if union_all(stored_dfs).count() != recorded_total:
        warehouse.commit(
            replace={DAILY_INTAKE_TABLE: _aggregate_daily_counts(stored_dfs)}
        )


def _validate_batch(warehouse: Warehouse, batch: DataFrame) -> BatchChanges:
    staged_tables = stage_new_dieticians(warehouse, batch)
    validated_dfs = (files.read(warehouse.spark) for files in staged_tables.values())
    totals_df = _aggregate_daily_counts(
        validated_dfs, warehouse.read(DAILY_INTAKE_TABLE)
    )
    return BatchChanges(replace={DAILY_INTAKE_TABLE: totals_df}, append=staged_tables)


def _match_batch(
    warehouse: Warehouse, batch: DataFrame, range_size: int
) -> BatchChanges:
    spark = warehouse.spark
    is_call = F.col("side") == "call"
    pending_files = warehouse.tables[WAITING_CALLS_TABLE]
    code_files = warehouse.tables[EXPECTED_CODES_TABLE]
    id_range = F.expr(f"cast(pmod(record_id div {range_size}, {MAX_RANGES}) as string)")
    batch_ranges, record_ranges = batch.agg(
        F.collect_set(id_range), F.collect_set(F.when(~is_call, id_range))
    ).first()

    stored_codes_df = code_files.only(*batch_ranges).read(spark)
    records_df = batch.filter(~is_call).select(stored_codes_df.columns).distinct()
    new_codes_df = records_df.join(stored_codes_df, "record_id", "left_anti")
    staged_codes = warehouse.stage(
        EXPECTED_CODES_TABLE, new_codes_df, id_range, cluster=len(record_ranges) > 1
    )
    expected_df = stored_codes_df.unionByName(staged_codes.read(spark)).withColumn(
        "matched", F.lit(True)
    )

    retry_df = pending_files.only(*record_ranges).read(spark)
    new_calls_df = warehouse.unseen(
        batch.filter(is_call).select(retry_df.columns), "call_id", STATUS_VERDICTS_TABLE
    )
    calls_df = retry_df.unionByName(new_calls_df).distinct()
    status_ok = is_true(F.col("status") == F.col("expected_code"))
    joined_df = materialize(
        join_many_to_one(calls_df, expected_df, "record_id", "left")
    )
    results_df = joined_df.filter("matched").select(
        *retry_df.columns, "expected_code", status_ok.alias("status_ok")
    )
    unchanged_files = pending_files.without(*record_ranges)
    unmatched_df = joined_df.filter("matched is null").select(retry_df.columns)
    unmatched_df = unmatched_df.join(
        unchanged_files.only(*batch_ranges).read(spark), "call_id", "left_anti"
    )
    staged_pending = warehouse.stage(
        WAITING_CALLS_TABLE, unmatched_df, id_range, cluster=len(batch_ranges) > 1
    )
    return BatchChanges(
        replace={WAITING_CALLS_TABLE: unchanged_files.followed_by(staged_pending)},
        append={STATUS_VERDICTS_TABLE: results_df, EXPECTED_CODES_TABLE: staged_codes},
    )
