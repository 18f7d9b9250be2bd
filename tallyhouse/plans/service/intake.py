"""Validate dietician and patient records and build their request bodies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import first_matching_label
from tallyhouse.functions.text import looks_like_email
from tallyhouse.operators.constraints import REASON
from tallyhouse.operators.shaping import union_all
from tallyhouse.plans.service import protocol
from tallyhouse.plans.steps import rejected, stage_validated_rows
from tallyhouse.sources.exports import export_path
from tallyhouse.sources.record_files import HEADER_COLUMNS, UNREADABLE, read_records
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Rows, Warehouse

DIETICIANS = "dieticians"
PATIENT_REQUESTS = "patient_requests"
PATIENT_WARNINGS = "patient_warnings"
UNREADABLE_RECORDS = "unreadable_records"
INCOMPLETE, BAD_EMAIL = "incomplete", "bad_email"
# Suffix appended to the first and last name for each type of dietician request.
NAME_SUFFIXES = {"create": "", "update": "Update"}


def read_record_files(
    warehouse: Warehouse, path: str, file_format: str, fields: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the parsed records, and the new malformed rows to append, keyed by table name."""
    records = read_records(warehouse.spark, path, file_format, fields)
    return split_unreadable_records(warehouse, records, file_format)


def split_unreadable_records(
    warehouse: Warehouse, records: DataFrame, file_format: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split loaded records into parsed and new malformed rows, as in ``read_record_files``."""
    if file_format != "parquet":
        # Which text rows count as malformed depends on the columns read, so parse them once.
        records = materialize(records)
    malformed_records = records.select(UNREADABLE).dropna().distinct()
    new_malformed_records = warehouse.unseen(
        malformed_records, UNREADABLE, UNREADABLE_RECORDS
    )
    return records.filter(F.col(UNREADABLE).isNull()), {
        UNREADABLE_RECORDS: new_malformed_records
    }


def validate_dieticians(records: DataFrame) -> DataFrame:
    """Return dietician records with their rejection reason, if any, and expected response."""
    rejection_rules = {
        INCOMPLETE: F.col("missing_fields") != "",
        BAD_EMAIL: ~F.col("email_ok"),
    }
    expected_code = F.when(F.col(REASON).isNull(), protocol.CREATED).otherwise(
        protocol.BAD_REQUEST
    )
    return (
        records.filter(protocol.is_record("dietician"))
        .select(
            *HEADER_COLUMNS,
            *protocol.DIETICIAN_REQUIRED,
            protocol.blank_fields(protocol.DIETICIAN_REQUIRED).alias("missing_fields"),
            looks_like_email(F.col("email")).alias("email_ok"),
        )
        .withColumn(REASON, first_matching_label(rejection_rules))
        .withColumns(
            {
                "expected_code": expected_code,
                "expected_text": protocol.status_text_for(expected_code),
            }
        )
    )


def stage_new_dieticians(
    warehouse: Warehouse, records: DataFrame
) -> dict[str, TableFiles]:
    """Validate new records and return staged files to append to the accepted and rejected tables."""
    tables = (DIETICIANS, rejected(DIETICIANS))
    new_records = warehouse.unseen(
        validate_dieticians(records).distinct(), "record_id", *tables
    )
    return dict(
        zip(
            tables,
            stage_validated_rows(warehouse, DIETICIANS, new_records),
            strict=True,
        )
    )


def load_dieticians(warehouse: Warehouse, path: str, file_format: str) -> DataFrame:
    """Load new dietician records from ``path``, appending each to the accepted or rejected table.

    Returns the validation results for all stored records.
    """
    fields = protocol.DIETICIAN_REQUIRED
    records, malformed_appends = read_record_files(warehouse, path, file_format, fields)
    warehouse.commit(
        append=stage_new_dieticians(warehouse, records) | malformed_appends
    )
    return get_dietician_validation_results(warehouse)


def get_dietician_validation_results(warehouse: Warehouse) -> DataFrame:
    """Return the validation results for all stored dietician records, accepted and rejected."""
    tables = (DIETICIANS, rejected(DIETICIANS))
    result_cols = (
        "record_id",
        "missing_fields",
        "email_ok",
        "expected_code",
        "expected_text",
    )
    return union_all(warehouse.read(table).select(*result_cols) for table in tables)


def stage_new_patients(warehouse: Warehouse, records: DataFrame) -> dict[str, Rows]:
    """Return the requests and warnings to append for new patient records."""
    fields = protocol.PATIENT_BODY.values()
    patients = (
        records.filter(protocol.is_record("patient"))
        .select("record_id", *fields)
        .distinct()
    )
    missing_fields = F.array_remove(F.split("missing_fields", ","), "")
    requests = (
        warehouse.unseen(patients, "record_id", PATIENT_REQUESTS)
        .withColumn("missing_fields", protocol.blank_fields(protocol.PATIENT_REQUIRED))
        .select(
            "record_id",
            "missing_fields",
            F.size(missing_fields).alias("warning_count"),
            protocol.request_body(protocol.PATIENT_BODY).alias("payload"),
        )
    )
    staged_requests = warehouse.stage(PATIENT_REQUESTS, requests)
    warnings = staged_requests.read(warehouse.spark).select(
        "record_id", F.explode(missing_fields).alias("field")
    )
    return {PATIENT_REQUESTS: staged_requests, PATIENT_WARNINGS: warnings}


def load_patients(warehouse: Warehouse, path: str, file_format: str) -> DataFrame:
    """Store a request body for each new patient record, and a warning for each blank field.

    Warnings do not cause a record to be rejected. Returns all stored requests.
    """
    fields = list(protocol.PATIENT_BODY.values())
    records, malformed_appends = read_record_files(warehouse, path, file_format, fields)
    warehouse.commit(append=stage_new_patients(warehouse, records) | malformed_appends)
    return warehouse.read(PATIENT_REQUESTS)


def dietician_intake_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing fields, email check and expected response for each dietician record."""
    path = export_path(folder, "intake_records")
    return load_dieticians(Warehouse.temporary(spark), path, "parquet")


def patient_intake_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing fields and JSON request body for each patient record."""
    path = export_path(folder, "intake_records")
    return load_patients(Warehouse.temporary(spark), path, "parquet")


def dietician_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Build the create and update JSON payloads for each dietician record, valid or not."""
    records = read_table(spark, folder, "intake_records").filter(
        protocol.is_record("dietician")
    )
    suffix_map = F.create_map(
        *(F.lit(text) for pair in NAME_SUFFIXES.items() for text in pair)
    )
    suffixed_names = {
        col_name: F.concat_ws("", col_name, "suffix")
        for col_name in ("first_name", "last_name")
    }
    return (
        records.select("record_id", *protocol.DIETICIAN_BODY.values())
        .distinct()
        .select("*", F.explode(suffix_map).alias("form", "suffix"))
        .withColumns(suffixed_names)
        .select(
            "record_id",
            "form",
            F.col("first_name").alias("sent_first_name"),
            F.col("last_name").alias("sent_last_name"),
            protocol.request_body(protocol.DIETICIAN_BODY).alias("payload"),
        )
    )
