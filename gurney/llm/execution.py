"""Helpers for mapping Python functions over rows and materializing results in the shared folder."""

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, floor, inline, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gurney.operators.ordering import SortOrder, top_k_per_group
from gurney.session import materialize, get_shared_folder, get_shuffle_partitions
from gurney.sources.files import temporary_folder

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Maximum number of rows converted between Arrow and Python objects at a time.
ROW_BATCH_SIZE = 256
# Per-row memory overhead in a task, excluding the row's content.
ROW_BYTES = 120
# Number of partitions whose top-k rows are merged together before the final merge.
MERGE_FAN_IN = 1_024

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Cap the batch size: the JVM and Python both hold each batch, and 10,000 documents can be large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

Rows = Iterator[tuple]


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, using Arrow batches for transfer."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Rows:
        for batch in batches:
            for start in range(0, batch.num_rows, ROW_BATCH_SIZE):
                columns = batch.slice(start, ROW_BATCH_SIZE).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_rows(batches)))
        while rows := list(islice(results, ROW_BATCH_SIZE)):
            columns = map(pa.array, zip(*rows), arrow_schema.types)
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_sorted(
    df: DataFrame,
    func: Callable[[Rows], Iterable[tuple]],
    ddl: str,
    order: Iterable[Column | str] = (),
) -> DataFrame:
    """Partition by the first column, sort by it and ``order``, and stream rows through ``func``."""
    key = df.columns[0]
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    return map_rows(partitioned.sortWithinPartitions(key, *order), func, ddl)


def map_groups(
    df: DataFrame,
    func: Callable[[Iterator[list[tuple]]], Iterable[tuple]],
    ddl: str,
    order: Iterable[Column | str] = (),
) -> DataFrame:
    """Group rows by the first column and stream the groups through ``func``.

    Each group is loaded into memory, so the caller must bound the group size.
    """

    def process_partition(rows: Rows) -> Iterable[tuple]:
        return func(list(group) for _, group in groupby(rows, itemgetter(0)))

    return map_sorted(df, process_partition, ddl, order)


def batch_by_size(rows: Iterable[tuple], target_size: int) -> Iterator[list[tuple]]:
    """Yield batches of consecutive rows, flushing each once it reaches ``target_size``.

    A row's size is the length of its last field plus ``ROW_BYTES``. Oversized rows are not split.
    """
    batch, current_size = [], 0
    for row in rows:
        batch.append(row)
        current_size += len(row[-1]) + ROW_BYTES
        if current_size >= target_size:
            yield batch
            batch, current_size = [], 0
    if batch:
        yield batch


def distributed_bincount(
    df: DataFrame, numbers: Callable[[Rows], Iterable[np.ndarray]], n_bins: int
) -> np.ndarray:
    """Count each integer below ``n_bins`` in the arrays that ``numbers`` produces from ``df``.

    Counts are pre-aggregated per partition, and at most ``n_bins`` totals reach the driver.
    """

    def count_partition(rows: Rows) -> Rows:
        counts = np.zeros(n_bins, np.int64)
        for values in numbers(rows):
            counts += np.bincount(values, minlength=n_bins)
        (nonzero_bins,) = counts.nonzero()
        yield nonzero_bins, counts[nonzero_bins]

    partial_counts = map_rows(df, count_partition, "number array<long>, n array<long>")
    totals = (
        partial_counts.select(inline(arrays_zip("number", "n")))
        .groupBy("number")
        .sum("n")
    )
    nonzero_bins, sums = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.zeros(n_bins, np.int64)
    counts[nonzero_bins] = sums
    return counts


def top_k_per_key(rows: DataFrame, key: str, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``, for keys that may span all partitions.

    Rows are merged in two stages so that no single task receives ``k`` rows from every partition.
    """
    merge_group = floor(spark_partition_id() / MERGE_FAN_IN)
    partial_top_k = top_k_per_group(
        rows.withColumn("_merger", merge_group), [key, "_merger"], order, k
    )
    top_k = top_k_per_group(partial_top_k[rows.columns], [key], order, k)
    return top_k.withColumnRenamed("position", "rank")


def settle(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize rows in the shared folder and let Spark clean up the upstream shuffle files.

    Later steps read from the stored table, so losing an executor only reruns its active tasks, and
    peak disk usage is that of the largest step rather than the sum of all steps.
    """
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(rows, folder=folder)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


@contextmanager
def bucketed(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Yield rows as a temporary table bucketed by ``keys``, so joins on them need not shuffle it.

    Spark only reads bucketing metadata from the catalog, so the table is registered there until the
    context exits.
    """
    spark = rows.sparkSession
    table_name = f"gurney_{uuid.uuid4().hex}"
    n_buckets = get_shuffle_partitions(spark)
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        writer = rows.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
        writer.saveAsTable(table_name, "parquet", path=f"{folder}/rows")
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
