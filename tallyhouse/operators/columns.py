"""Alter a table's schema and conform rows to it.

Types use SQL syntax. DataFrames have no ``varchar(n)``, so it is represented as a string column
with ``max_length`` metadata, which ``cast_to_field_type`` enforces on every insert and update.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyhouse.errors import SchemaMismatch
from tallyhouse.sources.exports import require_columns

MAX_LENGTH = "max_length"


def cast_to_field_type(value: Column, field: StructField) -> Column:
    """Cast a value to the field's type, failing the job if it cannot be cast or is too long."""
    converted = value.try_cast(field.dataType)
    is_invalid = value.isNotNull() & converted.isNull()
    if MAX_LENGTH in field.metadata:
        is_invalid = F.length(converted) > field.metadata[MAX_LENGTH]
    error = F.raise_error(f"a value does not fit the column {field.name}")
    return F.when(is_invalid, error).otherwise(converted)


def alias_as_field(value: Column, field: StructField) -> Column:
    """Alias an expression with the field's name and metadata, preserving its length limit."""
    return value.alias(field.name, metadata=field.metadata)


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Prepare rows for insertion by matching the schema's column names, order and types.

    Omitted columns take their default, or null. Explicit nulls are preserved.
    """
    require_columns("the target table", schema.names, df.columns)
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def build_column(field: StructField) -> Column:
        if field.name.lower() not in source_types:
            return (defaults or {}).get(field.name, F.lit(None)).cast(field.dataType)
        if (
            source_types[field.name.lower()] == field.dataType
            and MAX_LENGTH not in field.metadata
        ):
            return F.col(field.name)
        return cast_to_field_type(F.col(field.name), field)

    return df.select([alias_as_field(build_column(field), field) for field in schema])


def add_column(df: DataFrame, name: str, sql_type: str) -> DataFrame:
    """Add a column that is null in every row."""
    require_new_column(df, name)
    field = _build_struct_field(name, sql_type)
    return df.select("*", alias_as_field(F.lit(None).cast(field.dataType), field))


def retype_column(df: DataFrame, name: str, sql_type: str) -> DataFrame:
    """Change a column's type. Every value must be valid for the new type."""
    require_columns("the table", df.columns, [name])
    field = _build_struct_field(name, sql_type)
    return df.withColumn(name, cast_to_field_type(F.col(name), field)).withMetadata(
        name, field.metadata
    )


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Drop a column, which must exist."""
    require_columns("the table", df.columns, [name])
    return df.drop(name)


def require_new_column(df: DataFrame, name: str) -> None:
    """Raise ``SchemaMismatch`` if the table already has a column with this name."""
    if name.lower() in map(str.lower, df.columns):
        raise SchemaMismatch(f"the table already has a column {name}")


def _build_struct_field(name: str, sql_type: str) -> StructField:
    if varchar_match := re.fullmatch(r"varchar\((\d+)\)", sql_type, re.IGNORECASE):
        return StructField(
            name, StringType(), metadata={MAX_LENGTH: int(varchar_match[1])}
        )
    return StructField(name, DataType.fromDDL(sql_type))
