"""Load the exported sales tables into the warehouse, enforcing their declared constraints."""

from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import any_of, first_matching_label
from tallyhouse.operators.constraints import (
    COPIES,
    REASON,
    validate_rows,
    with_foreign_key_violation,
)
from tallyhouse.operators.shaping import union_all, union_labelled
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.plans.maintenance.arrangement import compute_layouts
from tallyhouse.plans.sales_rules import (
    CODE_TABLES,
    TABLE_CONSTRAINTS,
    get_foreign_keys,
    loaded_parent,
)
from tallyhouse.plans.steps import rejected, stage_validated_rows
from tallyhouse.session import map_concurrently
from tallyhouse.sources.table_files import TableFiles
from tallyhouse.sources.warehouse import Warehouse


def load_sales_database(warehouse: Warehouse) -> DataFrame:
    """Overwrite the seven sales tables with the valid rows from the warehouse's source.

    Other rows are written to ``<table>_rejected`` with their ``reason`` and number of ``copies``.
    Parents load first and children are validated against the loaded rows, so rejections cascade
    and leave no orphans. All tables are committed together, the large ones in their storage
    layouts. Returns ``load_counts``.
    """
    spark = warehouse.spark
    source_tables = map_concurrently(
        spark, lambda table, _: _read_source_table(warehouse, table), TABLE_CONSTRAINTS
    )
    layouts = compute_layouts(source_tables.get, list(source_tables))
    staged_tables: dict[str, TableFiles] = {}

    def validate_table(table: str, df: DataFrame) -> DataFrame:
        return validate_rows(df, TABLE_CONSTRAINTS[table])

    def stage_table(table: str, df: DataFrame) -> tuple[TableFiles, TableFiles]:
        parents = {
            fk: staged_tables[loaded_parent(fk)].read(spark)
            for fk in get_foreign_keys(table)
        }
        flagged_rows = with_foreign_key_violation(
            df, "_link", parents, keys_from=source_tables[table]
        )
        checked_rows = flagged_rows.withColumn(
            REASON, F.coalesce(REASON, "_link")
        ).drop("_link")
        return stage_validated_rows(warehouse, table, checked_rows, layouts.get(table))

    checked_tables = map_concurrently(spark, validate_table, source_tables)
    sorter = TopologicalSorter(
        {table: map(loaded_parent, get_foreign_keys(table)) for table in checked_tables}
    )
    sorter.prepare()
    while sorter.is_active():
        ready_tables = {table: checked_tables[table] for table in sorter.get_ready()}
        for table, (valid_files, rejected_files) in map_concurrently(
            spark, stage_table, ready_tables
        ).items():
            staged_tables[table], staged_tables[rejected(table)] = (
                valid_files.drop(COPIES),
                rejected_files,
            )
            sorter.done(table)

    # Downstream jobs and reports read all code tables from ``lookups``, so store that as well.
    lookups = reduce(
        TableFiles.followed_by, (staged_tables[table] for table in CODE_TABLES)
    )
    unchecked_lookups = warehouse.read_source("lookups").filter(
        ~any_of(map(F.expr, CODE_TABLES.values()))
    )
    warehouse.commit(
        replace=staged_tables | {"lookups": lookups},
        append={"lookups": unchecked_lookups},
    )
    return load_counts(warehouse)


def load_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows read, loaded and rejected per table, based on the stored tables."""

    def count_rows(table: str) -> DataFrame:
        loaded_rows = warehouse.read(table).select(
            F.lit(1).alias("loaded"), F.lit(0).alias(COPIES)
        )
        rejected_rows = warehouse.read(rejected(table)).select(
            F.lit(0).alias("loaded"), COPIES
        )
        loaded_count, rejected_count = (
            F.coalesce(F.sum(name), F.lit(0)) for name in ("loaded", COPIES)
        )
        return union_all([loaded_rows, rejected_rows]).agg(
            (loaded_count + rejected_count).alias("rows_read"),
            loaded_count.alias("rows_loaded"),
            rejected_count.alias("rows_rejected"),
        )

    return union_labelled(
        "table_name", {table: count_rows(table) for table in TABLE_CONSTRAINTS}
    )


def rejection_counts(warehouse: Warehouse) -> DataFrame:
    """Count the stored load's rejected rows by table and first matching reason.

    In priority order, the reasons are ``missing_value``, ``too_long``, ``unknown_parent`` (absent
    from the input), ``rejected_parent``, ``conflicting_key`` and ``repeated_row``.
    """

    def classify_rejections(table: str) -> DataFrame:
        flagged_rows = rejected_rows = warehouse.read(rejected(table))
        has_unknown_parent = has_rejected_parent = F.lit(False)
        for fk in get_foreign_keys(table):
            parent = loaded_parent(fk)
            loaded_flag = f"_loaded_{fk.column}"
            parents_by_status = {
                True: warehouse.read(parent),
                False: warehouse.read(rejected(parent)),
            }
            parent_keys = union_labelled(
                loaded_flag,
                {
                    is_loaded: fk.keys_of(df)
                    for is_loaded, df in parents_by_status.items()
                },
            )
            parent_keys = parent_keys.groupBy(fk.column).agg(
                F.max(loaded_flag).alias(loaded_flag)
            )
            flagged_rows = join_many_to_one(
                flagged_rows, parent_keys, fk.column, "left", keys_from=rejected_rows
            )
            has_unknown_parent |= (
                F.col(fk.column).isNotNull() & F.col(loaded_flag).isNull()
            )
            has_rejected_parent |= ~F.col(loaded_flag)
        reasons = {
            "missing_value": F.col(REASON).startswith("missing:"),
            "too_long": F.col(REASON).startswith("too_long:"),
            "unknown_parent": has_unknown_parent,
            "rejected_parent": has_rejected_parent,
        }
        return flagged_rows.select(
            F.coalesce(first_matching_label(reasons), REASON).alias(REASON), COPIES
        )

    rejections = union_labelled(
        "table_name", {table: classify_rejections(table) for table in TABLE_CONSTRAINTS}
    )
    return rejections.groupBy("table_name", REASON).agg(
        F.sum(COPIES).alias("rows_rejected")
    )


def load_rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported sales tables and return rejected row counts by table and reason."""
    warehouse = Warehouse.temporary(spark, folder)
    load_sales_database(warehouse)
    return rejection_counts(warehouse)


def sales_database_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported sales tables and return read, loaded and rejected row counts per table."""
    return load_sales_database(Warehouse.temporary(spark, folder))


def _read_source_table(warehouse: Warehouse, table: str) -> DataFrame:
    if table not in CODE_TABLES:
        return warehouse.read_source(table)
    return warehouse.read_source("lookups").filter(CODE_TABLES[table])
