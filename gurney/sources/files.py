"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _locate(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _locate(spark, location)
    return fs.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    fs, path = _locate(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def list_partitions(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted partition values of a folder partitioned by the ``part`` column."""
    names = list_names(spark, folder)
    return sorted(
        name.removeprefix("part=") for name in names if name.startswith("part=")
    )


def find_files_by_suffix(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Recursively list the files under a folder whose names end with ``suffix``."""
    fs, path = _locate(spark, folder)
    file_iterator = fs.listFiles(path, True)
    file_paths = []
    while file_iterator.hasNext():
        file_paths.append(file_iterator.next().getPath().toString())
    return sorted(location for location in file_paths if location.endswith(suffix))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    (fs, source_path), (_, target_path) = _locate(spark, source), _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(target)


def new_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    folder = f"{parent.rstrip('/')}/gurney-{uuid.uuid4().hex}"
    fs, path = _locate(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` and delete it when the context exits."""
    folder = new_temporary_folder(spark, parent)
    fs, path = _locate(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _locate(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically, failing if it already exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    fs, path = _locate(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_location, location)
