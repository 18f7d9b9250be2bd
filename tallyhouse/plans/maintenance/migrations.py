"""Schema migrations: ordered changes to a stored table, each committed as a new version."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import add_column, drop_column, retype_column
from tallyhouse.operators.constraints import TableConstraints, enforce_constraints
from tallyhouse.sources.warehouse import Warehouse

PROFILE_COLUMN = "linkedin_profile"


@dataclass(frozen=True)
class Migration:
    """A named table change, committed only if the result satisfies the constraints in ``rules``.

    With ``rewrite=False`` the change is metadata-only, so no data is rewritten regardless of table
    size. Use it to add a nullable column, remove a length limit or declare constraints.
    """

    name: str
    change: Callable[[DataFrame], DataFrame] = lambda df: df
    rules: TableConstraints | None = None
    rewrite: bool = True


def migrate(
    warehouse: Warehouse, table: str, migrations: Sequence[Migration]
) -> dict[str, int]:
    """Apply pending migrations and return the warehouse version after each migration.

    A failed migration commits nothing, so the previous version remains current.
    """
    versions = {}
    for migration in migrations:
        checkpoint_key = f"migrate/{table}/{migration.name}"
        if checkpoint_key not in warehouse.marks:
            migrated_rows = migration.change(warehouse.read(table))
            if migration.rewrite or table not in warehouse.tables:
                files = warehouse.stage(table, migrated_rows)
            else:
                files = warehouse.tables[table].with_schema(migrated_rows.schema)
            if migration.rules:
                enforce_constraints(files.read(warehouse.spark), migration.rules)
            warehouse.commit(
                replace={table: files}, marks={checkpoint_key: warehouse.version + 1}
            )
        versions[migration.name] = warehouse.marks[checkpoint_key]
    return versions


def migrate_employee_profiles(warehouse: Warehouse) -> dict[str, int]:
    """Add a profile column to ``employees``, then widen, backfill, constrain and drop it."""
    profile = F.concat(F.col("employee_id").cast("string"), F.lit(PROFILE_COLUMN))
    migrations = [
        Migration(
            "add_profile",
            lambda df: add_column(df, PROFILE_COLUMN, "varchar(100)"),
            rewrite=False,
        ),
        Migration(
            "widen_profile",
            lambda df: retype_column(df, PROFILE_COLUMN, "string"),
            rewrite=False,
        ),
        Migration("fill_profile", lambda df: df.withColumn(PROFILE_COLUMN, profile)),
        Migration(
            "constrain_profile",
            rules=TableConstraints(key=(PROFILE_COLUMN,)),
            rewrite=False,
        ),
        Migration("drop_profile", lambda df: drop_column(df, PROFILE_COLUMN)),
    ]
    return migrate(warehouse, "employees", migrations)


def employee_profile_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees with the backfilled profile column, as of the version before its drop."""
    warehouse = Warehouse.temporary(spark, folder)
    snapshot = warehouse.as_of(
        migrate_employee_profiles(warehouse)["constrain_profile"]
    )
    return snapshot.read("employees").select(
        "employee_id", "first_name", "last_name", "title", "reports_to", PROFILE_COLUMN
    )
