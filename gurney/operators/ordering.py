"""Global row numbers and running totals, without sorting a large table in a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from gurney.functions.columns import array_literal
from gurney.session import materialize, get_shuffle_partitions

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows with their ``position``. Each task emits only its local top k."""
    return rank_small_table(df.orderBy(*order).limit(k), order)


def rank_small_table(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a 1-based ``position`` to a table of bounded size, such as one row per region."""
    return df.withColumn("position", row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return each group's first ``k`` rows with their ``position``.

    Spark applies the limit in every task before the shuffle, so a large group does not cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= k)


def number_rows(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    after: int = 0,
    is_range_partitioned: bool = False,
) -> DataFrame:
    """Number a table of any size consecutively from ``after + 1``. ``order`` must have no ties.

    Set ``is_range_partitioned`` to skip the shuffle if ``df`` is range-partitioned by ``order``.
    """
    partitioned = _range_partition(df, order, is_range_partitioned)
    offset = _partition_offsets(partitioned, {output_col: lit(1)})[output_col]
    return partitioned.withColumn(output_col, offset + col("_row") + (after + 1)).drop(
        "_range", "_row"
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's cumulative sum, including the current row. ``order`` must have no ties."""
    partitioned = _range_partition(df, order)
    offsets = _partition_offsets(partitioned, measures)
    window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: offsets[name] + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    return partitioned.withColumns(totals).drop("_range", "_row")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row by its value in ``count_col``, adding a 1-based ``copy`` index.

    Copies are distributed across tasks in chunks, because one row may expand to billions.
    """
    chunk_start = explode(sequence(lit(1), col(count_col), lit(chunk)))
    chunks = df.where(col(count_col) > 0).withColumn("_first", chunk_start)
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_indices = sequence(
        "_first", least(col("_first") + (chunk - 1), col(count_col))
    )
    return repartitioned.withColumn("copy", explode(copy_indices)).drop("_first")


def _range_partition(
    df: DataFrame, order: SortOrder, is_range_partitioned: bool = False
) -> DataFrame:
    """Range-partition and sort the rows, materializing them to keep the sampled bounds stable."""
    partitioned = (
        df if is_range_partitioned else df.repartitionByRange(*order)
    ).sortWithinPartitions(*order)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_row": row_index})
    )


def _partition_offsets(
    partitioned: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each measure's sum over all preceding partitions. Collects one row per partition."""
    sums = partitioned.groupBy("_range").agg(
        *(F.sum(measures[name]).alias(name) for name in measures)
    )
    sums_by_partition = {row["_range"]: row for row in sums.collect()}
    preceding_sums = [
        sums_by_partition.get(i) for i in range(max(sums_by_partition, default=0))
    ]

    def build_offset_column(name: str) -> Column:
        offsets = accumulate(
            (row[name] if row else 0 for row in preceding_sums), initial=0
        )
        return get(array_literal(offsets, dict(sums.dtypes)[name]), col("_range"))

    return {name: build_offset_column(name) for name in measures}
