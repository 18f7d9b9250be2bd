"""Shared Spark utilities for tokenization, document keys and intermediate results."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.skew import estimate_size_bytes, join_many_to_one
from tallyhouse.session import using_setting
from tallyhouse.sources.scratch import materialize, scratch_folder, scratch_scope

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLIGHT_BYTES_PER_CORE = 1 << 22

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` under ``base_path``, on any filesystem that Spark supports."""
    return spark.read.parquet(f"{base_path}/{table}.parquet")


def with_document_keys(docs: DataFrame) -> DataFrame:
    """Return packed rows with a composite key (``id``, ``tag``) to identify and order documents.

    A null ``doc_id`` sorts last. Rows with the same id and text are the same document. Different
    texts that share an id are separate documents, numbered in SHA-256 digest order. For all other
    documents, the tag only serves to distribute rows across tasks.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    rows = pack_rows(docs, doc_id.alias("id"), F.hash("text").cast("long").alias("tag"))
    duplicate_ids = rows.groupBy("id").count().filter("count > 1").select("id")
    if duplicate_ids.isEmpty():
        return rows
    rows = rows.withColumn(
        "digest", F.unhex(F.sha2(F.coalesce("row.text", F.lit("")), 256))
    )
    collisions = join_many_to_one(
        rows.select("id", "digest"), materialize(duplicate_ids), "id", "left_semi"
    )
    digest_ranks = with_row_number(
        materialize(collisions.distinct()), "number", ["digest"], by=["id"]
    )
    numbered = join_many_to_one(
        rows, materialize(digest_ranks), ["id", "digest"], "left"
    )
    return numbered.select("row", "id", F.coalesce("number", "tag").alias("tag"))


def pack_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, **new_cols: Column | str) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_cols``, replacing any columns of the same name."""
    base_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in base_cols),
        *(
            (F.col(col) if isinstance(col, str) else col).alias(name)
            for name, col in new_cols.items()
        ),
    )


def is_small_corpus(docs: DataFrame) -> bool:
    """Return whether the corpus is small enough that its shuffle cost is negligible."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(docs) <= cores * SLIGHT_BYTES_PER_CORE


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small corpus, which may have fewer row groups than there are cores."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(cores) if is_small_corpus(docs) else docs


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, so executors do not need them installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each job in the context, and intermediate tables on exit.

    Arrow batches are kept small because each task holds several off-heap copies of a batch.
    """
    with (
        scratch_scope(spark),
        using_setting(spark, _SHUFFLE_CLEANUP_CONF, True),
        using_setting(spark, _ARROW_BATCH_BYTES_CONF, "16m"),
    ):
        yield


def settled[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to materialize its result in the shared scratch directory.

    The step's first argument must be a DataFrame. Each step runs in its own ``working_space``, so
    only one step's intermediate data is on disk at a time.
    """

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = args[0].sparkSession
        result_path = scratch_folder(spark, "result")
        with working_space(spark):
            result = step(*args, **kwargs)
            result.write.mode("append").parquet(result_path)
        return spark.read.schema(result.schema).parquet(result_path)

    return wrapper
