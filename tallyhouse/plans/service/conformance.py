"""Validate captured API responses against the expected result of each request."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import all_of, first_matching_label, is_true
from tallyhouse.functions.numbers import extract_leading_integer
from tallyhouse.functions.strict_json import (
    member_keys,
    missing_keys,
    nonzero_integer_member,
)
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.ordering import with_previous_non_null
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.service import protocol
from tallyhouse.plans.service.intake import validate_dieticians
from tallyhouse.plans.service.protocol import CALL_ORDER, CREATED, is_request
from tallyhouse.plans.service.responses import with_body_members
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

CHECKS = ("status_ok", "text_ok", "type_ok", "body_ok")
# Response detail columns stored alongside the check results.
DETAILS = ("status", "body_well_formed")
SKIPPED = "skipped"


def patient_expectations(records: DataFrame) -> DataFrame:
    """Return the expected status code and message declared in each patient record."""
    expected_code = extract_leading_integer(F.col("expected_status")).alias(
        "expected_code"
    )
    patients = records.filter(protocol.is_record("patient"))
    return patients.select("record_id", expected_code, "expected_message")


def judge_dietician_creations(calls: DataFrame, records: DataFrame) -> DataFrame:
    """Validate ``create_dietician`` responses.

    The response must contain an id for a valid record, and non-blank error text otherwise.
    """
    expectations = validate_dieticians(records).select("record_id", "expected_code")
    has_error_text = ~is_blank(F.col("error_text"))
    return _validate_create_calls(
        calls, "create_dietician", expectations, has_error_text
    )


def judge_patient_creations(calls: DataFrame, records: DataFrame) -> DataFrame:
    """Validate ``create_patient`` responses.

    The response must contain the full patient if the record expects 201, and the record's
    expected message otherwise.
    """
    has_expected_message = F.lower("error_text").contains(F.lower("expected_message"))
    return _validate_create_calls(
        calls, "create_patient", patient_expectations(records), has_expected_message
    )


def validate_readbacks(calls: DataFrame) -> DataFrame:
    """Compare each dietician read with the latest preceding create call for the same record."""
    is_read = F.col("is_read")
    body_id = nonzero_integer_member(F.col("members"), "id").try_cast("bigint")
    dietician_calls = calls.filter(
        is_request("create_dietician") | is_request("get_dietician")
    )
    events = with_body_members(dietician_calls).select(
        "record_id",
        *CALL_ORDER,
        "status",
        is_request("get_dietician").alias("is_read"),
        body_id.alias("returned_id"),
    )
    # Wrap the id in a struct so that a failed create (null id) overrides an earlier success.
    new_id = F.when(F.col("status") == CREATED, F.col("returned_id"))
    create_result = F.when(~is_read, F.struct(new_id.alias("created_id")))
    paired_events = with_previous_non_null(
        materialize(events.distinct()),
        "creation",
        create_result,
        CALL_ORDER,
        by=["record_id"],
    )
    created_id = F.col("creation.created_id")
    outcome_conditions = {
        SKIPPED: created_id.isNull(),
        "bad_status": ~F.col("status").eqNullSafe(protocol.OK),
        "wrong_id": ~F.col("returned_id").eqNullSafe(created_id),
    }
    outcome = first_matching_label(outcome_conditions, "passed").alias("outcome")
    reads = paired_events.filter(is_read)
    return reads.select(
        "call_id", "record_id", "status", created_id, "returned_id", outcome
    )


def check_counts(results: DataFrame) -> DataFrame:
    """Count the calls that passed and failed each check, including ``body_well_formed``."""
    unpivoted_results = results.unpivot(
        [], [*CHECKS, "body_well_formed"], "check", "ok"
    )
    return unpivoted_results.groupBy("check").agg(
        F.count_if("ok").alias("passed"), F.count_if(~F.col("ok")).alias("failed")
    )


def check_dietician_creations(warehouse: Warehouse) -> DataFrame:
    """Validate ``create_dietician`` responses and count passes and failures per check.

    Writes ``dietician_verdicts`` and ``dietician_check_counts``, and returns the former.
    """
    return _store_validation_results(warehouse, "dietician", judge_dietician_creations)


def check_patient_creations(warehouse: Warehouse) -> DataFrame:
    """Validate ``create_patient`` responses and count passes and failures per check.

    Writes ``patient_verdicts`` and ``patient_check_counts``, and returns the former.
    """
    return _store_validation_results(warehouse, "patient", judge_patient_creations)


def dietician_create_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Check each ``create_dietician`` response against the expected result for its record."""
    return check_dietician_creations(Warehouse.temporary(spark, folder)).drop(*DETAILS)


def patient_create_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Check each ``create_patient`` response against its record's expected status and message."""
    return check_patient_creations(Warehouse.temporary(spark, folder)).drop(*DETAILS)


def dietician_readback_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each dietician read succeeded and returned the id assigned on creation."""
    return validate_readbacks(read_table(spark, folder, "api_calls")).drop("status")


def _validate_create_calls(
    calls: DataFrame,
    request_name: str,
    expectations: DataFrame,
    error_text_check: Column,
) -> DataFrame:
    """Return check results for each distinct call. They are only valid if ``has_record`` is true.

    Response bodies are reduced to the few columns the checks need before any shuffle.
    """
    members = F.col("members")
    expected_code = F.col("expected_code")
    missing_body_keys = missing_keys(
        member_keys(members), F.lit(protocol.CREATED_KEYS[request_name])
    )
    responses = with_body_members(calls.filter(is_request(request_name))).select(
        "call_id",
        "record_id",
        "status",
        "status_text",
        F.col("content_type").contains("application/json").alias("declares_json"),
        members.isNotNull().alias("body_well_formed"),
        (F.size(missing_body_keys) == 0).alias("complete"),
        protocol.error_text(members).alias("error_text"),
    )
    checks = {
        "status_ok": F.col("status") == expected_code,
        "text_ok": F.col("status_text") == protocol.status_text_for(expected_code),
        "type_ok": F.col("declares_json"),
        "body_ok": F.when(expected_code == CREATED, F.col("complete")).otherwise(
            error_text_check
        ),
    }
    distinct_expectations = expectations.distinct().withColumn(
        "has_record", F.lit(True)
    )
    return (
        join_many_to_one(
            responses.distinct(),
            distinct_expectations,
            "record_id",
            "left",
            keys_from=calls,
        )
        .withColumns({name: is_true(check) for name, check in checks.items()})
        .select(
            "call_id",
            "record_id",
            "status",
            expected_code,
            *CHECKS,
            all_of(map(F.col, CHECKS)).alias("passed"),
            "body_well_formed",
            F.col("has_record").isNotNull().alias("has_record"),
        )
    )


def _store_validation_results(
    warehouse: Warehouse,
    record_type: str,
    validator: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    results = validator(warehouse.read("api_calls"), warehouse.read("intake_records"))
    table = f"{record_type}_verdicts"
    staged_results = warehouse.stage(
        table, results.filter("has_record").drop("has_record")
    )
    counts = check_counts(staged_results.read(warehouse.spark))
    warehouse.commit(
        replace={table: staged_results, f"{record_type}_check_counts": counts}
    )
    return warehouse.read(table)
