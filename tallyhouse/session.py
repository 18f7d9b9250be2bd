"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same stages, so their generated code can be reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE convert a sort-merge join to a hash join when every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let a task write valid and rejected rows concurrently, avoiding a sort by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}
MAX_CONCURRENT_ACTIONS = 8


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also works with any other session.

    ``settings`` and the cluster's own configuration take precedence over ``SQL_DEFAULTS``.
    """
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def using_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def map_concurrently[K, V, R](
    spark: SparkSession, action: Callable[[K, V], R], inputs: Mapping[K, V]
) -> dict[K, R]:
    """Run ``action(key, value)`` concurrently for each input and return the results by key.

    Waits for all calls to finish before returning or raising. The calls inherit the caller's job
    group, so cancelling that group also cancels their Spark jobs.
    """
    if len(inputs) < 2:
        return {key: action(key, value) for key, value in inputs.items()}
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key, value)
            for key, value in inputs.items()
        }
    return {key: future.result() for key, future in futures.items()}
