"""Write a stream to a store with exactly-once semantics.

Spark's checkpoint tracks processed files, but replays the last micro-batch after a restart. Each
batch is therefore committed together with its batch id, and already committed ids are skipped.

None of these jobs use a watermark: reports are reissued months later, so late data is always kept.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gurney.functions.dates import week_start
from gurney.session import materialize, scratch_scope
from gurney.sources.store import Store, collect_partition_names

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch and commit its changes to ``store``.

    By default, processes all available files and returns, so a scheduler can call it again. If
    ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running instead.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_commit = store.marks.get(
            last_batch_key, {"checkpoint": query_id, "number": -1}
        )
        if last_commit["checkpoint"] != query_id:
            raise RuntimeError(
                f"The checkpoint of {name} is gone; going on would double rows."
            )
        if batch_id <= last_commit["number"]:
            # Spark's state store only advances if the batch is computed, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            process_batch(batch_df)
        store.mark(**{last_batch_key: {"checkpoint": query_id, "number": batch_id}})
        store.publish()

    store.reload()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _default_to_rocksdb_state_store(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{store.folder}/_streams/{name}")
    query.awaitTermination()


def upsert_by_week(
    store: Store, table: str, rows: DataFrame, winners: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Upsert rows into a table partitioned by the week of ``date`` and return the updated weeks.

    ``winners`` deduplicates any mix of existing and new rows to one per key. Only the weeks present
    in ``rows`` are read and rewritten.
    """
    week_col = week_start("date").cast("string")
    merged_df = winners(rows)
    if store.has(table):
        updates_df = materialize(merged_df)
        merged_df = winners(
            store.read(
                table, collect_partition_names(updates_df, week_col)
            ).unionByName(updates_df)
        )
    rebalanced_df = (
        merged_df.withColumn("week", week_col).hint("rebalance", "week").drop("week")
    )
    return store.replace_parts(table, rebalanced_df, week_col)


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a provider is set, to keep state off-heap as the facility count grows."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
