"""Summary report for a captured API test run."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import first_matching_label
from tallyhouse.operators.shaping import union_labelled
from tallyhouse.plans.service import protocol
from tallyhouse.plans.service.conformance import (
    SKIPPED,
    judge_dietician_creations,
    judge_patient_creations,
    validate_readbacks,
)
from tallyhouse.plans.service.intake import read_record_files
from tallyhouse.sources.exports import export_path
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

TEST_COUNTS = "test_counts"
FAILING_CALLS = "failing_calls"
PASSED, FAILED = "passed", "failed"


def results_by_call(calls: DataFrame, records: DataFrame) -> DataFrame:
    """Return each tested call with its ``results``, a map from test to passed, failed or skipped.

    Create calls with no matching record skip every test. Otherwise, only the body test for the
    expected response (success or error) applies. Read tests are skipped if nothing was created.
    """
    dietician_checks = judge_dietician_creations(calls, records)
    patient_checks = judge_patient_creations(calls, records)
    was_created = F.col("outcome") != SKIPPED
    read_tests = {
        "status_code": _test_outcome(was_created, F.col("outcome") != "bad_status"),
        "returns_created_id": _test_outcome(
            was_created, F.col("returned_id") == F.col("created_id")
        ),
    }
    results_by_request = {
        "create_dietician": _select_test_results(
            dietician_checks, _creation_tests("returns_id", "explains_error")
        ),
        "get_dietician": _select_test_results(validate_readbacks(calls), read_tests),
        "create_patient": _select_test_results(
            patient_checks, _creation_tests("returns_patient", "expected_error")
        ),
    }
    return union_labelled("request_name", results_by_request)


def report_test_run(
    warehouse: Warehouse, calls: DataFrame, path: str, file_format: str
) -> DataFrame:
    """Validate captured calls against their input record files.

    Writes and returns the counts of passed, failed and skipped calls per test. Also writes each
    failing call with its record id, status and failed tests.
    """
    fields = (*protocol.DIETICIAN_REQUIRED, "expected_status", "expected_message")
    records, unreadable = read_record_files(warehouse, path, file_format, fields)
    call_results = materialize(results_by_call(calls, records))

    result = F.col("result")
    test_counts = (
        call_results.select(
            "request_name", "call_id", F.explode("results").alias("test_name", "result")
        )
        .groupBy("request_name", "test_name")
        .agg(
            *(
                F.count_if(result == outcome).alias(outcome)
                for outcome in (PASSED, FAILED, SKIPPED)
            ),
            F.min(F.when(result == FAILED, F.col("call_id"))).alias(
                "first_failing_call_id"
            ),
        )
    )
    failed_tests = F.map_keys(F.map_filter("results", lambda _, value: value == FAILED))
    annotated_calls = call_results.withColumn("failed_tests", failed_tests).drop(
        "results"
    )
    failing_calls = annotated_calls.filter(F.size("failed_tests") > 0)
    warehouse.commit(
        replace={TEST_COUNTS: test_counts, FAILING_CALLS: failing_calls},
        append=unreadable,
    )
    return warehouse.read(TEST_COUNTS)


def api_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the passed, failed and skipped calls for each API test."""
    warehouse = Warehouse.temporary(spark, folder)
    path = export_path(folder, "intake_records")
    return report_test_run(warehouse, warehouse.read("api_calls"), path, "parquet")


def _test_outcome(is_applicable: Column, pass_condition: Column) -> Column:
    return first_matching_label(
        {SKIPPED: ~is_applicable, PASSED: pass_condition}, FAILED
    )


def _creation_tests(success_test: str, error_test: str) -> dict[str, Column]:
    has_record = F.col("has_record")
    body_ok = F.col("body_ok")
    expects_success = F.col("expected_code").eqNullSafe(protocol.CREATED)
    return {
        "status_code": _test_outcome(has_record, F.col("status_ok")),
        "status_text": _test_outcome(has_record, F.col("text_ok")),
        "content_type": _test_outcome(has_record, F.col("type_ok")),
        success_test: _test_outcome(has_record & expects_success, body_ok),
        error_test: _test_outcome(has_record & ~expects_success, body_ok),
    }


def _select_test_results(
    checked_calls: DataFrame, tests: Mapping[str, Column]
) -> DataFrame:
    results = F.map_from_arrays(F.lit(list(tests)), F.array(*tests.values()))
    return checked_calls.select(
        "call_id", "record_id", "status", results.alias("results")
    )
