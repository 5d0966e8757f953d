"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gurney.sources import files

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Long-format rows compress to about one byte each, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # A refresh generates more classes than the default cache holds (100), forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, leaving the master and cluster size to ``spark-submit``."""
    config = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("gurney").config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gurney-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, valid until the scope or application ends."""
    if scope_folder := _scratch_scope.get():
        return f"{scope_folder}/{uuid.uuid4().hex}"
    return files.new_temporary_folder(spark, get_shared_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch tables created in the block. Required for long-running jobs."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(
    df: DataFrame, by: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives downstream steps column pruning and size statistics for choosing a join strategy.

    ``by`` is an optional partition column and must be the last column. If the table must outlive
    the current scope, pass a scratch ``folder`` allocated before entering that scope.
    """
    spark = df.sparkSession
    path = f"{folder or new_scratch_folder(spark)}/rows"
    df.write.parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
