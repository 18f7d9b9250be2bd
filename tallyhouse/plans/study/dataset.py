"""Reconcile study results into an analysis table with one row per enrolled participant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import concat_matching_labels
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.steps import rejected
from tallyhouse.sources.warehouse import Warehouse

STUDY_DATASET = "study_dataset"
STUDY_CONFLICTS = "study_conflicts"
UNENROLLED_RESULTS = rejected("study_results")
KEY = "participant_id"


def build_study_dataset(warehouse: Warehouse) -> DataFrame:
    """Rebuild the analysis table, the conflicts table and the quarantine of unenrolled results.

    Each column is reconciled independently, filling nulls from the participant's other result
    rows. If values conflict, the column is set to null and listed in ``conflicts``, and
    ``study_conflicts`` gets one row per distinct value. Returns the analysis table.
    """
    enrolment = warehouse.read("study_enrolment")
    results = warehouse.read("study_results")
    measure_cols = [name for name in results.columns if name != KEY]
    reconciled = results.groupBy(KEY).agg(
        *(
            F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
            for name in measure_cols
        ),
        F.count("*").alias("result_rows"),
        concat_matching_labels(
            {name: F.min(name) != F.max(name) for name in measure_cols}
        ).alias("conflicts"),
    )
    analysis_rows = enrolment.join(reconciled, KEY, "left").fillna(
        {"result_rows": 0, "conflicts": ""}
    )
    dataset_files = warehouse.stage(STUDY_DATASET, analysis_rows)

    participants_with_conflicts = (
        dataset_files.read(warehouse.spark)
        .filter("conflicts != ''")
        .select(KEY, "conflicts")
    )
    string_casts = {name: F.col(name).cast("string") for name in measure_cols}
    conflicts = (
        join_many_to_one(results, participants_with_conflicts, KEY)
        .withColumns(string_casts)
        .unpivot([KEY, "conflicts"], measure_cols, "column_name", "value")
        .filter(
            F.col("value").isNotNull() & (F.find_in_set("column_name", "conflicts") > 0)
        )
        .groupBy(KEY, "column_name", "value")
        .agg(F.count("*").alias("result_rows"))
    )
    unenrolled = join_many_to_one(results, enrolment.select(KEY), KEY, "left_anti")
    warehouse.commit(
        replace={
            STUDY_DATASET: dataset_files,
            STUDY_CONFLICTS: conflicts,
            UNENROLLED_RESULTS: unenrolled,
        }
    )
    return warehouse.read(STUDY_DATASET)


def study_dataset_build(spark: SparkSession, folder: str) -> DataFrame:
    """Return every enrolled participant with their reconciled results; conflicts become null."""
    return build_study_dataset(Warehouse.temporary(spark, folder))
