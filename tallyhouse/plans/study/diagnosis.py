"""Reports on GDM diagnosis, treatment and medical history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import first_matching_label
from tallyhouse.functions.numbers import percentage
from tallyhouse.functions.text import fill_empty, letter_position, notice
from tallyhouse.operators.groups import count_with_percentage
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.ordering import sort_skewed
from tallyhouse.operators.shaping import named
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.study.criteria import (
    has_history,
    is_diagnosed,
    takes_only_insulin,
    vitamin_d_halved,
)
from tallyhouse.sources.tables import read_table, read_tables

# Display label for each recorded medication value; unmapped values are shown as "other".
MEDICATION_LABELS = {
    "Insulin": "insulin",
    "MetforminInsulin": "insulin & metformin",
    "No": "no-medication",
}
STATUS_COLUMNS = ("participant_id", "still_birth", "diagnosed_gdm", "previous_gdm")
# Message template for each status report row, filled from STATUS_COLUMNS.
STATUS_NOTICE = "Participant: %s, Still-birth: %s, GDM: %s, Previous GDM: %s"


def gdm_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients with and without gestational diabetes."""
    status = first_matching_label(
        {"with_GDM": is_diagnosed(), "Non_GDM": F.col("diagnosed_gdm") == 0}
    )
    return (
        read_table(spark, folder, "study_results")
        .filter(F.col("diagnosed_gdm").isNotNull())
        .groupBy(status.alias("gdm_status"))
        .agg(F.count("*").alias("patient_count"))
    )


def gdm_history_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of diagnosed participants with previous GDM or a family history."""
    results, enrolment = read_tables(spark, folder, "study_results", "study_enrolment")
    diagnosed = join_many_to_one(
        results.filter(is_diagnosed()), enrolment, "participant_id", "left"
    )
    total_count = F.count("*")
    history_count = F.count_if(has_history())
    return diagnosed.agg(
        total_count.alias("total_diagnosed"),
        history_count.alias("with_history"),
        percentage(history_count, total_count).alias("percentage_with_history"),
    )


def insulin_only_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of diagnosed patients who take only insulin."""
    diagnosed = read_table(spark, folder, "study_results").filter(is_diagnosed())
    total_count = F.count("*")
    insulin_only_count = F.count_if(takes_only_insulin())
    return diagnosed.agg(
        total_count.alias("diagnosed"),
        insulin_only_count.alias("insulin_only"),
        percentage(insulin_only_count, total_count).alias("insulin_percentage"),
    )


def gdm_medication_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of diagnosed participants for each recorded medication."""
    diagnosed = read_table(spark, folder, "study_results").filter(is_diagnosed())
    medication = F.col("insulin_metformin")
    label_conditions = {
        label: medication == value for value, label in MEDICATION_LABELS.items()
    }
    return count_with_percentage(
        diagnosed, "insulin_metformin", "patient_count"
    ).select(
        medication,
        first_matching_label(label_conditions, "other").alias("medication"),
        "patient_count",
        "percentage",
    )


def medication_letter_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct medications (blanks as "Unknown") with the position of the letter "n"."""
    medication = fill_empty(F.col("insulin_metformin"), "Unknown").alias("medication")
    distinct_medications = (
        read_table(spark, folder, "study_results").select(medication).distinct()
    )
    return distinct_medications.withColumn(
        "n_position", letter_position("medication", "n")
    )


def gdm_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return birth outcome and current and previous GDM for diagnosed participants, sorted by id."""
    results, enrolment = read_tables(spark, folder, "study_results", "study_enrolment")
    diagnosed = join_many_to_one(
        results.filter(is_diagnosed()), enrolment, "participant_id"
    )
    statuses = sort_skewed(diagnosed.select(*STATUS_COLUMNS), ["participant_id"])
    return statuses.withColumn("notice", notice(STATUS_NOTICE, *STATUS_COLUMNS))


def diagnosed_statuses(results: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Return one status per enrolled, diagnosed participant, with their minimum ``still_birth``."""
    return (
        results.filter(is_diagnosed())
        .groupBy("participant_id")
        .agg(F.min("still_birth").alias("still_birth"), F.lit(1).alias("diagnosed_gdm"))
        .join(enrolment, "participant_id")
        .select(*STATUS_COLUMNS)
    )


def look_up_gdm_status(
    spark: SparkSession, folder: str, requested: int | DataFrame
) -> DataFrame:
    """Look up the status for a participant id or a DataFrame of ids, with nulls unless diagnosed."""
    statuses = diagnosed_statuses(
        *read_tables(spark, folder, "study_results", "study_enrolment")
    )
    return look_up(statuses, "participant_id", requested)


def gdm_status_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of every participant in either study table, with nulls unless diagnosed."""
    results, enrolment = read_tables(spark, folder, "study_results", "study_enrolment")
    participant_ids = results.select("participant_id").union(
        enrolment.select("participant_id")
    )
    return look_up_gdm_status(spark, folder, participant_ids)


def study_profile_by_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the main study metrics by ethnicity, counting each enrolled participant once."""
    results, enrolment = read_tables(spark, folder, "study_results", "study_enrolment")
    conditions = {
        "tested": F.col("diagnosed_gdm").isin(0, 1),
        "diagnosed": is_diagnosed(),
        "insulin_only": is_diagnosed() & takes_only_insulin(),
        "with_preeclampsia": F.col("pre_eclampsia") == 1,
        "vitamin_d_halved": (F.col("ohd25_v1") > 0) & vitamin_d_halved(),
    }
    flag_exprs = {name: F.bool_or(condition) for name, condition in conditions.items()}
    participant_flags = results.groupBy("participant_id").agg(*named(flag_exprs))
    count_exprs = {name: F.count_if(name) for name in conditions}
    tested_count = count_exprs.pop("tested")
    diagnosed_count = count_exprs.pop("diagnosed")
    return (
        enrolment.join(participant_flags, "participant_id", "left")
        .groupBy("ethnicity")
        .agg(
            F.count("*").alias("participants"),
            tested_count.alias("tested"),
            diagnosed_count.alias("diagnosed"),
            F.count_if(F.col("diagnosed") & has_history()).alias(
                "diagnosed_with_history"
            ),
            *named(count_exprs),
            percentage(diagnosed_count, tested_count).alias("gdm_percentage"),
        )
    )
