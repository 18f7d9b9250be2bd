"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = fs.listStatus(path)
    return sorted(entries[index].getPath().getName() for index in range(len(entries)))


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Return the number of files and directories that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(path) or ())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def read_text(spark: SparkSession, file: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, path = _get_filesystem_and_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, file: str, text: str) -> bool:
    """Write a small file atomically. Return False if it already exists."""
    fs, path = _get_filesystem_and_path(spark, file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(path) and fs.rename(temp_path, path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def scoped_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory in ``parent`` that is deleted when the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    fs, path = _get_filesystem_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
