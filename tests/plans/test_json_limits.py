"""Test that JSON queries treat extreme and plain input alike. All data is synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.plans.service import conformance, register, responses, run_report
from tallyhouse.plans.service.caseload import dietician_caseload
from tallyhouse.plans.study import infants
from tallyhouse.sources.warehouse import Warehouse
from tests.support import to_multiset, values, write_export

MEMBERS = '"id":5,"DieticianId":5,"name":"Ada","message":"No","Weight":60'
PLAIN_JSON_TEXTS = ["{" + MEMBERS + "}"] * 2 + ["not json"] * 2
EXTREME_JSON_TEXTS = [
    '{"deep":' + "[" * 1100 + "]" * 1100 + "," + MEMBERS + "}",
    '{"' + "k" * 60_000 + '":1,' + MEMBERS + "}",
    '1],"items":[2',
    '{}],"items":[{' + MEMBERS + "}",
]
CALLS = [
    ("create_dietician", 400),
    ("create_dietician", 201),
    ("get_dietician", 200),
    ("create_patient", 400),
    ("create_patient", 201),
    ("update_patient", 200),
]


def build_tables(json_texts: list[str]) -> dict[str, list[dict]]:
    tables = {"study_results": [], "intake_records": [], "api_calls": []}
    for n, text in enumerate(json_texts):
        infant = {
            "participant_id": n,
            "birth_weight": Decimal("3.52"),
            "sample_data": text,
        }
        tables["study_results"].append(infant)
        for call_index, (request, status) in enumerate(CALLS):
            record_type = request.partition("_")[2]
            record = {"record_id": 2 * n + (record_type == "patient")}
            expectation = {
                "record_type": record_type,
                "expected_status": "400",
                "expected_message": "no",
            }
            call = {
                "call_id": 10 * n + call_index,
                "called_at": datetime(2016, 7, 1),
                "status": status,
            }
            tables["intake_records"].append(record | expectation)
            tables["api_calls"].append(
                record | call | {"request_name": request, "body": text, "vitals": text}
            )
    return tables


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    return [
        write_export(tmp_path_factory.mktemp("json"), build_tables(t))
        for t in (PLAIN_JSON_TEXTS, EXTREME_JSON_TEXTS)
    ]


@pytest.mark.parametrize(
    "query",
    [
        infants.infant_json_name_search,
        responses.created_dietician_extract,
        responses.response_missing_keys,
        responses.error_message_counts,
        conformance.dietician_create_conformance,
        conformance.patient_create_conformance,
        conformance.dietician_readback_check,
        register.patient_registry_replay,
        run_report.api_run_report,
        dietician_caseload,
    ],
)
def test_extreme_json_returns_same_rows_as_plain_json(spark, folders, query):
    plain_rows, extreme_rows = (
        to_multiset(query(spark, source_dir)) for source_dir in folders
    )
    assert plain_rows and extreme_rows == plain_rows


def test_export_embeds_only_valid_json_notes(spark, folders):
    rows = (
        infants.infant_json_export(spark, folders[1])
        .orderBy("participant_id")
        .collect()
    )
    notes = [json.loads(row.row_json)["sample_data"] for row in rows]
    assert notes == [
        json.loads(EXTREME_JSON_TEXTS[0]),
        json.loads(EXTREME_JSON_TEXTS[1]),
        None,
        None,
    ]


def test_insert_accepts_only_valid_json_notes(spark, folders):
    warehouse = Warehouse.temporary(spark, folders[1])
    infants_df = warehouse.read("study_results").select("participant_id", "sample_data")
    warehouse.create_missing({infants.INFANTS: infants_df.schema})
    infants.insert_infants(warehouse, infants_df, "run")
    assert values(warehouse.read(infants.INFANTS), "participant_id") == [0, 1]
