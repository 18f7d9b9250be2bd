"""Hemoglobin, vitamin D and HbA1c measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import mean
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.study.criteria import vitamin_d_halved
from tallyhouse.sources.tables import read_table, read_tables


def hemoglobin_by_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each participant's hemoglobin change with the mean change for their ethnicity."""
    results, enrolment = read_tables(spark, folder, "study_results", "study_enrolment")
    hb_changes = join_many_to_one(results, enrolment, "participant_id").select(
        "participant_id", "ethnicity", "hb_change_percent"
    )
    group_mean = {"avg_hb_change": mean("hb_change_percent")}
    return with_group_aggregates(hb_changes, ["ethnicity"], group_mean)


def vitamin_d_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Return participants whose vitamin D level fell by more than half between visits 1 and 3."""
    return (
        read_table(spark, folder, "study_results")
        .filter(vitamin_d_halved())
        .select(
            "participant_id",
            F.col("ohd25_v1").alias("vitamin_d_v1"),
            F.col("ohd25_v3").alias("vitamin_d_v3"),
        )
    )


def hba1c_after_high_ogtt(spark: SparkSession, folder: str) -> DataFrame:
    """Return the max, min and mean third-visit HbA1c after a high glucose tolerance test result."""
    return (
        read_table(spark, folder, "study_results")
        .filter(F.col("ogtt_high_10") == 1)
        .agg(
            F.max("hba1c_v3").alias("highest_hba1c"),
            F.min("hba1c_v3").alias("lowest_hba1c"),
            mean("hba1c_v3").alias("average_hba1c"),
        )
    )
