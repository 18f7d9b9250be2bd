"""The current patient register, rebuilt from captured create, update and delete calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.strict_json import double_member, members_of
from tallyhouse.operators.shaping import named
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.service.protocol import (
    CALL_ORDER,
    CREATED,
    OK,
    VITALS_KEYS,
    is_request,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

PATIENT_REGISTER = "patient_register"


def patient_register(calls: DataFrame, records: DataFrame) -> DataFrame:
    """Return the patients still registered after replaying all calls, with their latest vitals.

    Uses aggregates to avoid sorting each record's calls. A patient is active if their latest
    create or delete call is a create. Only valid vitals reports after that call are counted.
    """
    is_create = is_request("create_patient", CREATED)
    is_delete = is_request("delete_patient", OK)
    order_key = F.struct(*CALL_ORDER)
    active_patients = materialize(
        calls.filter(is_create | is_delete)
        .groupBy("record_id")
        .agg(
            F.max(order_key).alias("created"),
            F.max_by(is_create, order_key).alias("exists"),
        )
        .filter("exists")
    )
    vitals_summary = (
        join_many_to_one(
            _extract_vitals_reports(calls),
            active_patients,
            "record_id",
            keys_from=calls,
        )
        .filter(order_key > F.col("created"))
        .groupBy("record_id")
        .agg(
            F.count("*").alias("report_count"),
            F.max_by("vitals", order_key).alias("latest"),
        )
    )
    patient_names = records.select("record_id", "first_name", "last_name").distinct()
    return (
        active_patients.join(vitals_summary, "record_id", "left")
        .join(patient_names, "record_id", "left")
        .select(
            *patient_names.columns,
            F.col("created.called_at").alias("created_at"),
            F.coalesce("report_count", F.lit(0)).alias("report_count"),
            "latest.*",
        )
    )


def rebuild_patient_register(warehouse: Warehouse) -> DataFrame:
    """Rebuild the register from the captured calls, overwrite the stored table and return it."""
    register = patient_register(
        warehouse.read("api_calls"), warehouse.read("intake_records")
    )
    warehouse.commit(replace={PATIENT_REGISTER: register})
    return warehouse.read(PATIENT_REGISTER)


def patient_registry_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patients still registered after all captured calls, with their latest vitals."""
    return rebuild_patient_register(Warehouse.temporary(spark, folder))


def _extract_vitals_reports(calls: DataFrame) -> DataFrame:
    members = F.col("members")
    vitals = {key.lower(): double_member(members, key) for key in VITALS_KEYS}
    return (
        calls.filter(is_request("update_patient", OK))
        .withColumn("members", members_of("vitals"))
        .filter(members.isNotNull())
        .select("record_id", *CALL_ORDER, F.struct(*named(vitals)).alias("vitals"))
        .distinct()
    )
