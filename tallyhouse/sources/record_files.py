"""Read and write intake records as CSV, JSON or Parquet. Record fields are read as strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.exports import file_stream_reader, require_columns
from tallyhouse.sources.schemas import declared_schema
from tallyhouse.sources.scratch import materialize

RECORD_FORMATS = ("csv", "json", "json-array", "parquet")
UNREADABLE = "unreadable"
HEADER_COLUMNS = ("record_id", "received_at", "record_type")

# RFC 4180: quotes are escaped by doubling, and quoted values may contain commas and line breaks.
_CSV_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Matches a comma followed by one value: either quoted, or everything up to the next comma.
_CSV_VALUE_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def read_records(
    spark: SparkSession, path: str, file_format: str, fields: Sequence[str]
) -> DataFrame:
    """Read ``record_id``, ``received_at``, ``record_type`` and the given string fields.

    ``json`` has one record per line and ``json-array`` one array per file. Columns are matched by
    name, and a CSV or Parquet file with a missing column raises ``SchemaMismatch``. Malformed rows
    and rows without an ID do not fail the job: their text goes in the ``unreadable`` column, which
    is null for all other rows. Invalid timestamps become null. Only ``json`` and ``parquet`` files
    are splittable, so deliver large inputs in the other formats as many files.
    """
    if file_format == "parquet":
        require_columns(
            path, spark.read.parquet(path).columns, [*HEADER_COLUMNS, *fields]
        )
    return parse_records(
        _open(spark.read, path, file_format, fields), file_format, fields
    )


def stream_record_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    fields: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in a directory. Pass each micro-batch to ``parse_records``."""
    return _open(file_stream_reader(spark, files_per_batch), path, file_format, fields)


def parse_records(
    df: DataFrame, file_format: str, fields: Sequence[str], strict: bool = True
) -> DataFrame:
    """Parse raw rows from complete files into the output described in ``read_records``.

    If ``strict`` is False, a CSV file with a missing column does not raise, and its rows are
    flagged as unreadable instead.
    """
    schema = declared_schema("intake_records")
    columns = [*HEADER_COLUMNS, *fields]
    if file_format == "csv":
        df = _parse_csv_by_header(df, columns, strict)
    typed_cols = {
        name: F.col(name).try_cast(schema[name].dataType).alias(name)
        for name in columns
    }
    missing_id_json = F.when(
        typed_cols["record_id"].isNull(), F.to_json(F.struct(*columns))
    )
    return df.select(
        *typed_cols.values(), F.coalesce(UNREADABLE, missing_id_json).alias(UNREADABLE)
    )


def write_records(df: DataFrame, path: str, file_format: str) -> None:
    """Write records losslessly to a new directory as ``csv``, ``json`` or ``parquet``."""
    options = {**_CSV_OPTIONS, "header": "true"} if file_format == "csv" else {}
    writer = df.write.format(file_format).options(**options)
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").save(path)


def _build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*columns, UNREADABLE)]
    )


def _open(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_format: str,
    fields: Sequence[str],
) -> DataFrame:
    columns = [*HEADER_COLUMNS, *fields]
    reader = reader.option("columnNameOfCorruptRecord", UNREADABLE)
    if file_format == "parquet":
        schema = StructType(
            [declared_schema("intake_records")[name] for name in columns]
        )
        return reader.schema(schema.add(UNREADABLE, StringType())).parquet(path)
    if file_format in ("json", "json-array"):
        return reader.schema(_build_string_schema(columns)).json(
            path, multiLine=file_format == "json-array"
        )
    if file_format != "csv":
        raise ValueError(f"the format must be one of {', '.join(RECORD_FORMATS)}")
    # Columns vary by file, so Spark is only used to find record boundaries. With a single-column
    # schema, it returns the raw text of any wider record in the corrupt record column. lineSep is
    # set explicitly because auto-detection would normalize line breaks inside values.
    raw_df = (
        reader.schema(_build_string_schema(["only"]))
        .options(**_CSV_OPTIONS, lineSep="\n")
        .csv(path)
    )
    record = F.regexp_replace(
        F.coalesce(UNREADABLE, "only"), r"\A[\uFEFF\r\n]+|\r\z", ""
    )
    return raw_df.select(
        F.col("_metadata.file_path").alias("file"), record.alias("record")
    )


def _parse_csv_by_header(
    df: DataFrame, columns: Sequence[str], strict: bool
) -> DataFrame:
    """Split raw CSV records and select the given columns using each file's header.

    The files are read once and materialized as Parquet. Headers get a separate column, so finding
    them does not scan the other records. They are joined back to the records, which avoids
    collecting a file list to the driver.
    """
    record = F.col("record")
    header = F.when(F.lower(record).contains(columns[0]), record).alias("header")
    row_id = F.monotonically_increasing_id().alias("place")
    df = materialize(df.select("*", row_id, header).filter(record != ""))

    header_line = F.coalesce(F.min_by("header", "place"), F.lit(""))
    header_names = F.transform(
        _values(header_line), lambda name: F.lower(_unquote(name))
    ).alias("names")
    headers_df = materialize(
        df.groupBy("file").agg(F.min("place").alias("top"), header_names)
    )
    positions = [F.array_position("names", name).cast("int") - 1 for name in columns]
    headers_df = headers_df.withColumn("positions", F.array(*positions))
    has_missing_cols = F.array_contains("positions", -1)
    if strict and (invalid_header := headers_df.filter(has_missing_cols).first()):
        require_columns(
            invalid_header["file"], filter(None, invalid_header["names"]), columns
        )

    joined_df = join_many_to_one(df, headers_df, "file").filter(
        F.expr("place > top") | has_missing_cols
    )
    values = [
        _unquote(F.get("values", F.col("positions")[i])) for i in range(len(columns))
    ]
    has_unclosed_quote = F.exists(
        "values", lambda value: value.startswith('"') & ~_is_quoted(value)
    )
    corrupt_record = F.when(
        has_missing_cols | (F.size("values") != F.size("names")) | has_unclosed_quote,
        record,
    )
    split_df = joined_df.withColumn("values", _values(record))
    return split_df.select(*values, corrupt_record).toDF(*columns, UNREADABLE)


def _values(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_VALUE_PATTERN))


def _is_quoted(value: Column) -> Column:
    return value.like('"%"')


def _unquote(value: Column) -> Column:
    """Unquote a CSV value. An empty value becomes an empty string if quoted, otherwise null."""
    unescaped = F.replace(
        F.substr(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(_is_quoted(value), unescaped).when(value != "", value)
