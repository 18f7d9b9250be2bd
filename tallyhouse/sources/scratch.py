"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import NoSharedFolder
from tallyhouse.sources.filesystem import make_temporary_folder, scoped_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, one is created in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise NoSharedFolder(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when its scope or the application exits."""
    if scope_dir := _scope.get():
        return f"{scope_dir}/{prefix}-{uuid.uuid4().hex}"
    return make_temporary_folder(spark, shared_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Use in long-running jobs."""
    with scoped_folder(spark, shared_folder(spark), "scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back, truncating its lineage.

    Unlike a checkpoint, the Parquet copy supports column pruning and row group skipping, and it
    gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "rows")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
