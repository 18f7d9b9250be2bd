"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import COLUMNS, declared_schema


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


def make_df(schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, records), schema
    )


def make_input_df(table: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns default to null."""
    schema = declared_schema(table)
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows), schema)


def staged(update_id: int, product_id: int | None, hour: int = 0, **overrides) -> dict:
    """Build a staged update for an active product, with its price equal to ``update_id``."""
    return {
        "update_id": update_id,
        "staged_at": datetime(2016, 7, 1) + timedelta(hours=hour),
        "product_id": product_id,
        "unit_price": Decimal(update_id),
        "discontinued": 0,
        **overrides,
    }


def add_parquet_file(
    export_dir: Path | str, table: str, rows: Sequence[Mapping]
) -> None:
    """Add one Parquet file to a table in an export directory."""
    table_dir = Path(export_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(_to_arrow_table(declared_schema(table), rows), table_dir / filename)


def write_export(export_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write an export of all input tables and return its path. Omitted tables are empty."""
    for table in COLUMNS:
        add_parquet_file(export_dir, table, tables.get(table, []))
    return str(export_dir)


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, rounding doubles to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    column_values = [row[0] for row in df.select(column).collect()]
    return sorted(column_values, key=lambda value: (value is None, value))


def run_duckdb(sql: str, export_dir: str) -> pa.Table:
    """Run SQL in DuckDB against an export directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(export_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def fetch_duckdb_rows(sql: str, export_dir: str) -> list[tuple]:
    """Run SQL in DuckDB against an export directory and return the rows as tuples."""
    return _to_tuples(run_duckdb(sql, export_dir))


def assert_matches_sql(result: DataFrame, sql: str, export_dir: str) -> None:
    """Assert that the result's columns, types and rows match DuckDB's output for the SQL."""
    expected = run_duckdb(sql, export_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == expected_schema.simpleString()
    assert to_multiset(result) == to_multiset(_to_tuples(expected))


def executed_plan(result: DataFrame) -> str:
    """Return the current physical plan. After an action, this is the final AQE plan."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def collect_scan_metrics(result: DataFrame) -> Counter:
    """Execute a query and return the total rows and files scanned. AQE must be disabled."""
    result.collect()
    totals = Counter()
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    for metrics in (leaves.apply(n).metrics() for n in range(leaves.size())):
        if metrics.contains("numFiles"):
            totals["rows"] += metrics.apply("numOutputRows").value()
            totals["files"] += metrics.apply("numFiles").value()
    return totals


def get_data_files(df: DataFrame) -> set[str]:
    """Return the paths of the files that contain a stored table's rows."""
    return {path for (path,) in df.select("_metadata.file_path").distinct().collect()}


def _to_arrow_table(schema: StructType, rows: Sequence[Mapping]) -> pa.Table:
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
