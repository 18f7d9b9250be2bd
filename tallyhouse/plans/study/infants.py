"""Export infant outcomes as JSON, search their JSON notes and insert new records."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.strict_json import (
    is_json,
    json_object,
    member_text,
    members_of,
)
from tallyhouse.operators.columns import add_column, conform_to_schema
from tallyhouse.operators.constraints import REASON
from tallyhouse.plans.steps import Step, rejected, stage_validated_rows
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

INFANTS = "infants"
NOTES = "sample_data"


def infant_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return two JSON documents per infant: a summary of selected fields and the full record."""
    summary_fields = {
        "weight": F.col("birth_weight"),
        "apgar_1_min": F.col("apgar_1_min"),
        # Reuse the 1-minute Apgar score because the study records no later one.
        "apgar_3_min": F.col("apgar_1_min"),
        "fracture": F.col("birth_injury_fracture"),
    }
    columns = ("participant_id", "birth_weight", "apgar_1_min", "birth_injury_fracture")
    row_json = json_object(
        {name: F.col(name) for name in columns}, documents={NOTES: F.col(NOTES)}
    )
    return read_table(spark, folder, "study_results").select(
        "participant_id",
        json_object(summary_fields).alias("summary_json"),
        row_json.alias("row_json"),
    )


def infant_json_name_search(
    spark: SparkSession, folder: str, birth_weight: Decimal = Decimal("3.52")
) -> DataFrame:
    """Extract non-null names from the JSON notes of infants with the given birth weight."""
    name = member_text(F.col("members"), "name")
    return (
        read_table(spark, folder, "study_results")
        .filter((F.col("birth_weight") == birth_weight) & F.col(NOTES).isNotNull())
        .withColumn("members", members_of(NOTES))
        .select("participant_id", name.alias("name"), "birth_weight")
        .filter(F.col("name").isNotNull())
    )


def insert_infants(warehouse: Warehouse, rows: DataFrame, run_id: str) -> None:
    """Append rows to the infants table, quarantining those with malformed JSON notes.

    If the notes column is missing, it is added without rewriting the table, and existing rows
    read as null. Missing input columns are filled with nulls. A completed run is skipped.
    """
    step = Step(warehouse, f"insert_infants/{run_id}")
    if step.done:
        return
    infants = warehouse.read(INFANTS)
    if NOTES not in infants.columns:
        infants = add_column(infants, NOTES, "string")
    is_malformed = F.col(NOTES).isNotNull() & ~is_json(F.col(NOTES))
    validated_rows = conform_to_schema(rows, infants.schema).withColumn(
        REASON, F.when(is_malformed, "malformed_json")
    )
    valid_files, rejected_files = stage_validated_rows(
        warehouse, INFANTS, validated_rows
    )
    step.commit(append={INFANTS: valid_files, rejected(INFANTS): rejected_files})
