"""Reports on captured API response bodies. Malformed bodies never cause a report to fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import any_of
from tallyhouse.functions.strict_json import (
    first_nonempty_member,
    members_of,
    missing_keys,
    nonzero_integer_member,
    object_keys,
)
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.service import protocol
from tallyhouse.plans.service.protocol import CREATED, EMAIL_KEYS, is_request
from tallyhouse.sources.tables import read_table, read_tables


def with_body_members(calls: DataFrame) -> DataFrame:
    """Parse each body into a ``members`` column, which is null unless the body is a JSON object."""
    return calls.withColumn("members", members_of("body"))


def created_dietician_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id and email address of each created dietician.

    Uses the email address in the response, falling back to the one in the submitted record.
    """
    calls, records = read_tables(spark, folder, "api_calls", "intake_records")
    members = F.col("members")
    created_id = F.coalesce(
        first_nonempty_member(members, "id"), nonzero_integer_member(members, "id")
    )
    created_dieticians = (
        with_body_members(calls.filter(is_request("create_dietician", CREATED)))
        .select(
            "call_id",
            "record_id",
            created_id.alias("created_id"),
            first_nonempty_member(members, *EMAIL_KEYS).alias("returned_email"),
        )
        .filter(F.col("created_id").isNotNull())
        .distinct()
    )
    submitted_emails = records.select("record_id", "email").distinct()
    return join_many_to_one(
        created_dieticians, submitted_emails, "record_id", "left", keys_from=calls
    ).select(
        "call_id",
        "record_id",
        "created_id",
        F.coalesce("returned_email", "email").alias("email"),
        F.col("returned_email").isNotNull().alias("from_body"),
    )


def response_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the required keys missing from each successful create response."""
    calls = read_table(spark, folder, "api_calls")
    successful_creates = calls.filter(
        any_of(is_request(name, CREATED) for name in protocol.CREATED_KEYS)
    )
    required_key_exprs = [
        F.when(is_request(name), F.lit(keys))
        for name, keys in protocol.CREATED_KEYS.items()
    ]
    missing_key = F.explode(
        missing_keys(object_keys(F.col("body")), F.coalesce(*required_key_exprs))
    )
    return successful_creates.select(
        "call_id", missing_key.alias("missing_key"), "request_name"
    ).distinct()


def response_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct calls by request, status and top-level response key."""
    body_key = F.explode(object_keys(F.col("body"))).alias("body_key")
    response_keys = read_table(spark, folder, "api_calls").select(
        "call_id", "request_name", "status", body_key
    )
    call_count = F.count_distinct("call_id").alias("call_count")
    return response_keys.groupBy("request_name", "status", "body_key").agg(call_count)


def error_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct failed calls by request, status and lowercased error message."""
    failed_calls = read_table(spark, folder, "api_calls").filter(
        F.col("status") >= protocol.BAD_REQUEST
    )
    error_text = F.lower(protocol.error_text(F.col("members"))).alias("error_text")
    return (
        with_body_members(failed_calls)
        .groupBy("request_name", "status", error_text)
        .agg(F.count_distinct("call_id").alias("call_count"))
        .withColumn("meaningful", ~is_blank(F.col("error_text")))
    )
