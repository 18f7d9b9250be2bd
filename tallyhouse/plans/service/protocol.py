"""Request schemas, required fields and expected responses for the dietician service."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.logic import concat_matching_labels
from tallyhouse.functions.strict_json import first_nonempty_member, json_object
from tallyhouse.functions.text import is_blank

OK, CREATED, BAD_REQUEST = 200, 201, 400
CALL_ORDER = ("called_at", "call_id")

# Request body keys mapped to their source columns in the intake records.
DIETICIAN_BODY = {
    "Firstname": "first_name",
    "Lastname": "last_name",
    "ContactNumber": "contact_number",
    "DateOfBirth": "date_of_birth",
    "Email": "email",
    "HospitalName": "hospital_name",
    "HospitalStreet": "hospital_street",
    "HospitalCity": "hospital_city",
    "HospitalPincode": "hospital_pincode",
    "Education": "education",
}
PATIENT_BODY = {
    "FirstName": "first_name",
    "LastName": "last_name",
    "ContactNumber": "contact_number",
    "Email": "email",
    "Allergy": "allergy",
    "FoodPreference": "food_preference",
    "CuisineCategory": "cuisine_category",
    "DateOfBirth": "date_of_birth",
}

# Fields that must not be blank, in reporting order.
DIETICIAN_REQUIRED = tuple(DIETICIAN_BODY.values())
PATIENT_REQUIRED = (
    "first_name",
    "last_name",
    "contact_number",
    "email",
    "allergy",
    "cuisine_category",
    "date_of_birth",
)

# Top-level keys required in the response to a successful create request.
CREATED_KEYS = {
    "create_dietician": ["id"],
    "create_patient": [
        "patientId",
        *PATIENT_BODY,
        "DieticianId",
        "FileMorbidity",
        "FileMorbidityCondition",
    ],
}
# Response keys that may hold an error message or email address, in order of precedence.
ERROR_KEYS = ("message", "error", "errorMessage")
EMAIL_KEYS = ("Email", "email")
# Measurement keys in a patient's vitals report.
VITALS_KEYS = ("Weight", "Height", "Temperature", "SP", "DP")


def is_record(record_type: str) -> Column:
    """Match intake records of the given type."""
    return F.col("record_type") == record_type


def is_request(name: str, status: int | None = None) -> Column:
    """Match API calls by request name and, optionally, status code."""
    name_matches = F.col("request_name") == name
    return (
        name_matches if status is None else name_matches & (F.col("status") == status)
    )


def blank_fields(required_fields: Sequence[str]) -> Column:
    """Return the comma-separated names of blank required fields, or an empty string if none."""
    return concat_matching_labels(
        {name: is_blank(F.col(name)) for name in required_fields}
    )


def status_text_for(status_code: Column) -> Column:
    """Return the HTTP status text for a create request's expected status code."""
    return F.when(status_code == CREATED, "Created").otherwise("Bad Request")


def request_body(field_mapping: Mapping[str, str]) -> Column:
    """Serialize a record as a JSON request body, replacing nulls with empty strings."""
    return json_object(
        {key: F.coalesce(field, F.lit("")) for key, field in field_mapping.items()}
    )


def error_text(members: Column) -> Column:
    """Return the error message from a parsed response body, or an empty string if absent."""
    return F.coalesce(first_nonempty_member(members, *ERROR_KEYS), F.lit(""))
