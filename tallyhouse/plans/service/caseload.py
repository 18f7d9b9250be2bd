"""Count current patients per dietician and find patients with no active dietician."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.strict_json import nonzero_integer_member
from tallyhouse.operators.groups import latest_per_key
from tallyhouse.operators.ordering import with_previous_non_null
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.service.protocol import CALL_ORDER, CREATED, OK, is_request
from tallyhouse.plans.service.responses import with_body_members
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

CASELOAD = "dietician_caseload"
UNATTENDED_PATIENTS = "unattended_patients"


def count_caseloads(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Compute caseloads from the captured API calls, then overwrite and return the caseload table.

    A dietician is ``active`` if their id has an undeleted registration, ``deleted`` if all its
    registrations were deleted, and ``unknown`` if it was never registered. Patients with no
    dietician id are counted under a null id. Patients whose dietician is not active are written to
    ``unattended_patients``.
    """
    events = materialize(_events(calls))
    is_patient_event = F.col("request_name").endswith("_patient")
    latest_patient_events = latest_per_key(
        events.filter(is_patient_event), "record_id", CALL_ORDER
    )
    patients = materialize(
        latest_patient_events.filter(is_request("create_patient")).select(
            "record_id", "dietician_id"
        )
    )

    is_active = F.bool_or("remains")
    state = F.when(is_active, "active").when(~is_active, "deleted").otherwise("unknown")
    dietician_refs = union_all(
        [patients, _registrations(events.filter(~is_patient_event))]
    )
    patient_counts = dietician_refs.groupBy("dietician_id").agg(
        state.alias("state"), F.count("record_id").alias("patient_count")
    )
    staged_caseload = warehouse.stage(CASELOAD, patient_counts)
    dietician_states = staged_caseload.read(warehouse.spark).select(
        "dietician_id", "state"
    )
    patients_with_state = join_many_to_one(
        patients, dietician_states, "dietician_id", "left"
    ).fillna("unknown", "state")
    unattended_patients = patients_with_state.filter("state != 'active'").select(
        "record_id", "dietician_id", "state"
    )
    warehouse.commit(
        replace={CASELOAD: staged_caseload, UNATTENDED_PATIENTS: unattended_patients}
    )
    return warehouse.read(CASELOAD)


def dietician_caseload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dietician's state and current patient count after all captured calls."""
    warehouse = Warehouse.temporary(spark, folder)
    return count_caseloads(warehouse, warehouse.read("api_calls"))


def _events(calls: DataFrame) -> DataFrame:
    """Return deduplicated create and delete events, with the dietician id from each create."""

    def extract_id(request_name: str, json_key: str) -> Column:
        return F.when(
            is_request(request_name, CREATED),
            nonzero_integer_member(F.col("members"), json_key),
        )

    is_create = is_request("create_dietician") | is_request("create_patient", CREATED)
    is_delete = is_request("delete_dietician", OK) | is_request("delete_patient", OK)
    raw_dietician_id = F.coalesce(
        extract_id("create_dietician", "id"),
        extract_id("create_patient", "DieticianId"),
    )
    dietician_id = raw_dietician_id.try_cast("bigint").alias("dietician_id")
    parsed_calls = with_body_members(calls.filter(is_create | is_delete))
    return parsed_calls.select(
        "record_id", *CALL_ORDER, "request_name", dietician_id
    ).distinct()


def _registrations(events: DataFrame) -> DataFrame:
    """Return each registration with a ``remains`` flag that is true unless it was deleted.

    A delete applies to the latest preceding create attempt for the same record.
    """
    create_call_id = F.when(is_request("create_dietician"), F.col("call_id"))
    paired_events = with_previous_non_null(
        events, "ended", create_call_id, CALL_ORDER, by=["record_id"]
    )
    create_attempts = paired_events.groupBy(F.coalesce(create_call_id, "ended")).agg(
        F.max("dietician_id").alias("dietician_id"),
        (F.count("*") == 1).alias("remains"),
    )
    return create_attempts.select("dietician_id", "remains").dropna()
