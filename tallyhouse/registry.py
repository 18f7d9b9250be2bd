"""Registry of the library's queries and jobs, with the equivalent reference SQL for queries."""

import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans, streaming
from tallyhouse.plans import adhoc_sql, deliveries
from tallyhouse.plans.maintenance import (
    arrangement,
    bulk_changes,
    catalog,
    copies,
    database_load,
    housekeeping,
    keyed_changes,
    migrations,
    order_feed,
    price_audit,
    price_periods,
    pricing,
    renumbering,
    shippers,
    staged_products,
    tasks,
    versions,
)
from tallyhouse.plans.sales.orders import look_up_orders
from tallyhouse.plans.sales.products import look_up_stock_value
from tallyhouse.plans.sales.statements import issue_statements
from tallyhouse.plans.service import caseload, conformance, intake, register, run_report
from tallyhouse.plans.study import dataset, infants
from tallyhouse.plans.study.diagnosis import look_up_gdm_status
from tallyhouse.streaming.freight import start_freight_summary
from tallyhouse.streaming.products import (
    live_price_audit,
    live_products,
    start_price_audit,
    start_product_upsert,
)
from tallyhouse.streaming.record_files import start_record_loading
from tallyhouse.streaming.service import (
    start_intake_validation,
    start_patient_status_check,
)

type Query = Callable[[SparkSession, str], DataFrame]

LOOKUPS = (
    look_up_orders,
    look_up_stock_value,
    look_up_gdm_status,
    live_products,
    live_price_audit,
    keyed_changes.preview_deletion,
    price_periods.prices_as_of,
    deliveries.read_in_order,
    adhoc_sql.run_sql,
)
JOBS = (
    database_load.load_sales_database,
    arrangement.arrange_tables,
    keyed_changes.update_where,
    keyed_changes.update_by_key,
    keyed_changes.delete_where,
    keyed_changes.delete_by_key,
    bulk_changes.update_by_keys,
    bulk_changes.delete_by_keys,
    renumbering.renumber_orders,
    order_feed.insert_orders,
    order_feed.retype_customer_codes,
    staged_products.upsert_products,
    staged_products.merge_products,
    staged_products.replay_product_updates,
    catalog.maintain_catalog,
    catalog.rename_category,
    catalog.rekey_category,
    catalog.rekey_customers,
    catalog.delete_category,
    catalog.delete_customers,
    catalog.delete_unsold_products,
    catalog.merge_catalog,
    shippers.add_shipper,
    shippers.delete_unused_shippers,
    pricing.raise_scarce_prices,
    pricing.raise_category_prices,
    pricing.reprice_products,
    pricing.reprice_active_products,
    price_audit.apply_staged_prices,
    price_periods.build_price_history,
    tasks.assign_tasks,
    tasks.take_task_requests,
    versions.compare_versions,
    issue_statements,
    deliveries.deliver_reports,
    copies.copy_table,
    copies.copy_in_batches,
    housekeeping.compact_table,
    housekeeping.list_obsolete_folders,
    migrations.migrate_employee_profiles,
    dataset.build_study_dataset,
    infants.insert_infants,
    intake.load_dieticians,
    intake.load_patients,
    conformance.check_dietician_creations,
    conformance.check_patient_creations,
    run_report.report_test_run,
    register.rebuild_patient_register,
    caseload.count_caseloads,
)
STREAMS = (
    start_product_upsert,
    start_price_audit,
    start_intake_validation,
    start_record_loading,
    start_patient_status_check,
    start_freight_summary,
)


def all_queries() -> dict[str, Query]:
    """Return public DataFrame queries that require only ``(spark, folder)``, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_query_function(
                    function
                ):
                    queries[name] = function
    return queries


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None if it has none."""
    package = sys.modules[query.__module__].__package__ or query.__module__
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_query_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )
