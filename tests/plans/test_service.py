"""Test the dietician service jobs. All records and responses are synthetic."""

import json
from datetime import datetime

import pytest

from tallyhouse.plans.service import (
    conformance,
    intake,
    protocol,
    responses,
    run_report,
)
from tallyhouse.plans.steps import rejected
from tallyhouse.registry import equivalent_sql
from tallyhouse.sources.record_files import write_records
from tests.support import (
    assert_matches_sql,
    to_multiset,
    fetch_duckdb_rows,
    make_input_df,
    values,
)

VALID_DIETICIAN_FIELDS = dict.fromkeys(protocol.DIETICIAN_REQUIRED, "a@b.example")
RECORDS = [
    {"record_id": 1, "record_type": "dietician", **VALID_DIETICIAN_FIELDS},
    {
        "record_id": 2,
        "record_type": "dietician",
        **VALID_DIETICIAN_FIELDS,
        "education": "\xa0",
    },
    {
        "record_id": 3,
        "record_type": "patient",
        "expected_status": "400",
        "expected_message": "BAD",
    },
]
STATUS_TEXTS = {200: "OK", 201: "Created", 400: "Bad Request"}


def call(
    call_id: int, record_id: int, request_name: str, status: int, body: str
) -> dict:
    return {
        "call_id": call_id,
        "record_id": record_id,
        "called_at": datetime(2016, 7, 1),
        "request_name": request_name,
        "status": status,
        "status_text": STATUS_TEXTS[status],
        "content_type": "application/json",
        "body": body,
    }


CALLS = [
    call(1, 1, "create_dietician", 201, '{"id": 6, "id": 7}'),
    call(2, 1, "get_dietician", 200, '{"id": 7}'),
    call(3, 1, "get_dietician", 200, '{"id": 7.0}'),
    call(4, 2, "create_dietician", 400, '{"message": "cut off'),
    call(5, 2, "get_dietician", 200, '{"id": 7}'),
    call(6, 9, "create_dietician", 201, '{"id": 9223372036854775808}'),
    call(7, 9, "get_dietician", 200, '{"id": 9223372036854775808}'),
    call(8, 3, "create_patient", 400, '{"message": "", "error": "a bad name"}'),
]


@pytest.mark.parametrize("file_format", ["csv", "json"])
@pytest.mark.parametrize(
    "load, query",
    [
        (intake.load_dieticians, intake.dietician_intake_load),
        (intake.load_patients, intake.patient_intake_load),
    ],
)
def test_file_load_matches_table_load_and_is_idempotent(
    warehouse, tmp_path, file_format, load, query
):
    path = str(tmp_path / "records")
    write_records(warehouse.read("intake_records"), path, file_format)
    load(warehouse, path, file_format)
    assert_matches_sql(
        load(warehouse, path, file_format), equivalent_sql(query), warehouse.source
    )


def test_records_are_routed_with_rejection_reasons_and_warnings(warehouse, tmp_path):
    lines = [
        *map(json.dumps, [*RECORDS, RECORDS[0] | {"record_id": 4, "email": "a@b"}]),
        "{cut",
    ]
    (tmp_path / "records.json").write_text("\n".join(lines))
    for load in (intake.load_dieticians, intake.load_patients):
        load(warehouse, str(tmp_path / "records.json"), "json")

    assert values(warehouse.read(intake.DIETICIANS), "record_id") == [1]
    rejected_df = warehouse.read(rejected(intake.DIETICIANS))
    assert to_multiset(
        rejected_df, "record_id", "reason", "missing_fields"
    ) == to_multiset([(2, "incomplete", "education"), (4, "bad_email", "")])
    warnings = to_multiset(warehouse.read(intake.PATIENT_WARNINGS))
    assert warnings == to_multiset((3, field) for field in protocol.PATIENT_REQUIRED)
    assert values(warehouse.read(intake.UNREADABLE_RECORDS), "unreadable") == ["{cut"]


def test_payload_values_round_trip_through_json(spark, export):
    special_chars = '007 "q" \\ \r\n\t\x01 é🙂'
    source_dir = export(
        intake_records=[{**RECORDS[0], "first_name": special_chars, "last_name": None}]
    )
    base_payload = dict.fromkeys(protocol.DIETICIAN_BODY, "a@b.example")
    for row in intake.dietician_payloads(spark, source_dir).collect():
        suffix = "Update" if row.form == "update" else ""
        name_fields = {"Firstname": special_chars + suffix, "Lastname": suffix}
        assert json.loads(row.payload) == base_payload | name_fields


def test_check_counts_include_malformed_bodies(warehouse_of):
    warehouse = warehouse_of(api_calls=CALLS, intake_records=RECORDS)
    result_df = conformance.check_dietician_creations(warehouse)
    assert to_multiset(result_df, "call_id", "body_well_formed") == to_multiset(
        [(1, True), (4, False)]
    )
    passing_checks = [(check, 2, 0) for check in ("status_ok", "text_ok", "type_ok")]
    failing_checks = [("body_ok", 1, 1), ("body_well_formed", 1, 1)]
    assert to_multiset(warehouse.read("dietician_check_counts")) == to_multiset(
        passing_checks + failing_checks
    )


def test_ids_overflowing_bigint_are_extracted_but_skip_readback(spark, export):
    source_dir = export(api_calls=CALLS)
    extracted_df = responses.created_dietician_extract(spark, source_dir)
    assert values(extracted_df, "created_id") == ["7", "9223372036854775808"]
    assert to_multiset(
        conformance.dietician_readback_check(spark, source_dir), "call_id", "outcome"
    ) == to_multiset([(2, "passed"), (3, "wrong_id"), (5, "skipped"), (7, "skipped")])


def test_run_report_matches_sql_for_individual_checks(spark, awkward):
    report = {
        row[:2]: row[2:4] for row in run_report.api_run_report(spark, awkward).collect()
    }

    def count_outcomes(
        query, pass_condition: str, row_filter: str = "true"
    ) -> tuple[int, int]:
        count_exprs = f"count(*) FILTER ({pass_condition}), count(*) FILTER (({pass_condition}) IS NOT TRUE)"
        sql = f"SELECT {count_exprs} FROM ({equivalent_sql(query)}) WHERE {row_filter}"
        return fetch_duckdb_rows(sql, awkward)[0]

    readback_query = conformance.dietician_readback_check
    not_skipped = "outcome <> 'skipped'"
    expected = {
        ("get_dietician", "status_code"): count_outcomes(
            readback_query, "outcome <> 'bad_status'", not_skipped
        ),
        ("get_dietician", "returns_created_id"): count_outcomes(
            readback_query, "returned_id = created_id", not_skipped
        ),
    }
    for record_type, success_test, error_test in [
        ("dietician", "returns_id", "explains_error"),
        ("patient", "returns_patient", "expected_error"),
    ]:
        query, request = (
            getattr(conformance, f"{record_type}_create_conformance"),
            f"create_{record_type}",
        )
        expected |= {
            (request, "status_code"): count_outcomes(query, "status_ok"),
            (request, "status_text"): count_outcomes(query, "text_ok"),
            (request, "content_type"): count_outcomes(query, "type_ok"),
            (request, success_test): count_outcomes(
                query, "body_ok", "expected_code = 201"
            ),
            (request, error_test): count_outcomes(
                query, "body_ok", "expected_code IS DISTINCT FROM 201"
            ),
        }
    assert report == expected


def test_run_report_counts_test_outcomes_and_lists_failing_calls(warehouse, tmp_path):
    path = str(tmp_path / "records")
    write_records(make_input_df("intake_records", RECORDS * 2), path, "csv")
    counts_df = run_report.report_test_run(
        warehouse, make_input_df("api_calls", CALLS * 2), path, "csv"
    )
    common_tests = ("status_code", "status_text", "content_type")
    assert to_multiset(counts_df) == to_multiset(
        [
            *(("create_dietician", test, 2, 0, 1, None) for test in common_tests),
            ("create_dietician", "returns_id", 1, 0, 2, None),
            ("create_dietician", "explains_error", 0, 1, 2, 4),
            ("get_dietician", "status_code", 2, 0, 2, None),
            ("get_dietician", "returns_created_id", 1, 1, 2, 3),
            *(("create_patient", test, 1, 0, 0, None) for test in common_tests),
            ("create_patient", "returns_patient", 0, 0, 1, None),
            ("create_patient", "expected_error", 1, 0, 0, None),
        ]
    )
    failing_calls_df = warehouse.read(run_report.FAILING_CALLS)
    assert to_multiset(failing_calls_df) == to_multiset(
        [
            ("get_dietician", 3, 1, 200, ["returns_created_id"]),
            ("create_dietician", 4, 2, 400, ["explains_error"]),
        ]
    )
