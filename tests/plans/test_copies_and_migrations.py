import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolation
from tallyhouse.operators.constraints import TableConstraints
from tallyhouse.plans.maintenance import copies, housekeeping
from tallyhouse.plans.maintenance.migrations import (
    PROFILE_COLUMN,
    Migration,
    migrate,
    migrate_employee_profiles,
)
from tests.support import to_multiset, make_df, values

KEYS = [-1, 0, *range(3, 78, 3)]


@pytest.fixture
def source():
    return make_df(
        "id bigint, note string", [(key, f"row {key}") for key in reversed(KEYS)]
    )


def test_interrupted_copy_resumes_from_high_water_mark(warehouse, source, stopped):
    def run_copy():
        copies.copy_in_batches(
            warehouse, source, "copy", "id", batch_size=4, batches_per_commit=3
        )

    with stopped(after_commits=2):
        run_copy()
    assert values(warehouse.newest().read("copy"), "id") == KEYS[2:14]
    run_copy()
    run_copy()
    assert to_multiset(warehouse.read("copy")) == to_multiset(source.filter("id > 0"))
    full_batches = [
        (batch_number, 4, 12 * batch_number) for batch_number in range(1, 7)
    ]
    assert to_multiset(
        warehouse.read(copies.batch_log_table_name("copy"))
    ) == to_multiset([*full_batches, (7, 1, 75)])


def test_spark_job_count_is_independent_of_commit_count(spark, warehouse, source):
    def count_copy_jobs(target: str, batches_per_commit: int) -> int:
        spark.sparkContext.setJobGroup(target, "counts the jobs of one copy")
        copies.copy_in_batches(
            warehouse, source, target, "id", 2, batches_per_commit=batches_per_commit
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert to_multiset(warehouse.read(target)) == to_multiset(
            source.filter("id > 0")
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(target))

    assert count_copy_jobs("thirteen_commits", 1) == count_copy_jobs("one_commit", 100)
    assert warehouse.version == (1 + 13) + (1 + 1)


def test_fresh_copy_starts_from_empty_table_with_source_schema(warehouse, source):
    copies.copy_in_batches(warehouse, source.drop("note"), "copy", "id", after=-1)
    assert values(warehouse.read("copy"), "id") == KEYS[1:]
    copies.copy_in_batches(warehouse, source, "copy", "id", after=max(KEYS), fresh=True)
    assert warehouse.read("copy").isEmpty()
    assert warehouse.read("copy").dtypes == source.dtypes


def test_compaction_preserves_rows_and_partitions(spark, warehouse, source):
    copies.copy_table(warehouse, source, "copy", empty=True)
    for partition in (None, None, F.lit("x"), F.lit("x"), F.lit("y")):
        warehouse.commit(append={"copy": warehouse.stage("copy", source, partition)})
    original_rows = to_multiset(warehouse.read("copy"))
    housekeeping.compact_table(warehouse, "copy")
    assert to_multiset(warehouse.read("copy")) == original_rows
    assert len(warehouse.tables["copy"].folders) == 3
    assert warehouse.tables["copy"].only("x").read(spark).count() == 2 * len(KEYS)


def test_only_unreferenced_folders_are_obsolete(warehouse, source):
    replaced, uncommitted = (warehouse.stage("copy", source) for _ in range(2))
    partitioned = warehouse.stage("copy", source, F.col("id") % 2)
    warehouse.commit({"copy": replaced, "odd_ids": partitioned.only("1")})
    warehouse.commit({"copy": source})
    obsolete_folders = housekeeping.list_obsolete_folders(warehouse)
    assert obsolete_folders == sorted(replaced.folders + uncommitted.folders)


def test_profile_migration_round_trip_restores_schema_and_data(warehouse, stopped):
    with stopped(after_commits=3):
        migrate_employee_profiles(warehouse)
    versions = migrate_employee_profiles(warehouse)
    assert list(versions.values()) == [1, 2, 3, 4, 5]

    added_df, widened_df = (
        warehouse.as_of(version).read("employees") for version in (1, 2)
    )
    assert set(values(added_df, PROFILE_COLUMN)) == {None}
    assert added_df.schema[PROFILE_COLUMN].metadata == {"max_length": 100}
    assert widened_df.schema[PROFILE_COLUMN].metadata == {}
    final_df = warehouse.read("employees")
    original_df = warehouse.read_source("employees")
    assert (final_df.schema, to_multiset(final_df)) == (
        original_df.schema,
        to_multiset(original_df),
    )


def test_migration_keeps_previous_version_on_constraint_violation(warehouse):
    migrations = [
        Migration("add", lambda df: df.withColumn("code", F.col("employee_id"))),
        Migration(
            "clash",
            lambda df: df.withColumn("code", F.lit(1)),
            TableConstraints(("code",)),
        ),
    ]
    with pytest.raises(ConstraintViolation, match="repeated:code"):
        migrate(warehouse, "employees", migrations)
    employees_df = warehouse.newest().read("employees")
    assert values(employees_df, "code") == values(employees_df, "employee_id")
