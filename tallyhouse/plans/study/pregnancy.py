"""Reports on due dates and pregnancy complications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_name, in_year, is_weekend
from tallyhouse.operators.groups import crosstab
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.tables import read_table, read_tables


def weekend_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return participants who are due on a Saturday or Sunday, with the day name."""
    due_date = F.col("edd_v1")
    return (
        read_table(spark, folder, "study_results")
        .filter(is_weekend(due_date))
        .select("participant_id", due_date, day_name(due_date).alias("day_name"))
    )


def due_date_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first-visit due date minus the ultrasound due date, in days."""
    return _enrolled_results(spark, folder).select(
        "participant_id",
        "edd_v1",
        F.col("us_edd").alias("ultrasound_date"),
        "edd_consistent_with_lmp",
        F.datediff("edd_v1", "us_edd").alias("date_difference"),
    )


def due_year_cohort(
    spark: SparkSession, folder: str, year: int = 2015, ethnicity: str = "White"
) -> DataFrame:
    """Return participants of the given ethnicity who are due in the given year."""
    results, enrolment = read_tables(spark, folder, "study_results", "study_enrolment")
    due_in_year = results.filter(in_year(F.col("edd_v1"), year))
    ethnicity_cohort = enrolment.filter(F.col("ethnicity") == ethnicity)
    return join_many_to_one(due_in_year, ethnicity_cohort, "participant_id").select(
        "participant_id",
        "edd_v1",
        "edd_consistent_with_lmp",
        "still_birth",
        "ethnicity",
        "family_history",
    )


def preeclampsia_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate pre-eclampsia (yes, no, unknown) by gestational hypertension."""
    hypertension = F.col("ghp").cast("string").alias("gestational_hypertension")
    pivot_values = {"preeclampsia_1": 1, "preeclampsia_0": 0, "preeclampsia_null": None}
    return crosstab(
        _enrolled_results(spark, folder), hypertension, "pre_eclampsia", pivot_values
    )


def _enrolled_results(spark: SparkSession, folder: str) -> DataFrame:
    results, enrolment = read_tables(spark, folder, "study_results", "study_enrolment")
    return join_many_to_one(results, enrolment, "participant_id")
