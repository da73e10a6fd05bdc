"""Shared helpers for starting streaming queries and writing micro-batches exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlens.scale.limits import SHUFFLE_PARTITIONS, task_count
from postlens.scale.scratch import scratch_scope

# Keyword arguments of `DataStreamWriter.trigger`, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]

# Process all available data, in as many micro-batches as the source requires, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}

_AQE_SETTING = "spark.sql.adaptive.enabled"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_append_query(
    stream_df: DataFrame, root: str, trigger: Trigger, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append the rows of `stream_df` exactly once to the Parquet table `<root>/table`."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{root}/table")
    return _start_query(
        stream_df.sparkSession, writer.partitionBy(*partition_by), root, trigger
    )


def start_foreach_batch_query(
    stream_df: DataFrame,
    root: str,
    trigger: Trigger,
    write_batch: Callable[[DataFrame, str], None],
    is_committed: Callable[[str], bool],
) -> StreamingQuery:
    """Call `write_batch(batch_df, label)` with each micro-batch's new or updated rows.

    After a crash Spark replays the last batch, which may already have been committed, so the
    write is skipped when `is_committed(label)` is true.
    """
    aqe_enabled = stream_df.sparkSession.conf.get(_AQE_SETTING)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if is_committed(label):
            # The batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(batch_df.sparkSession), _adaptive_execution(
                batch_df.sparkSession, aqe_enabled
            ):
                write_batch(batch_df, label)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(stream_df.sparkSession, writer, root, trigger)


@contextmanager
def _adaptive_execution(spark: SparkSession, enabled: str) -> Iterator[None]:
    """Apply the caller's adaptive query execution (AQE) setting while a micro-batch is written.

    Spark disables AQE in the session of a stateful stream, and then ignores rebalance hints.
    The batch itself is already planned, so state store partitioning is not affected.
    """
    previous_value = spark.conf.get(_AQE_SETTING)
    spark.conf.set(_AQE_SETTING, enabled)
    try:
        yield
    finally:
        spark.conf.set(_AQE_SETTING, previous_value)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, root: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query with its checkpoint under `root`.

    These jobs accept arbitrarily late data, so their state never expires. Unless the session
    configures a state store provider, RocksDB is used to keep state on disk rather than on the heap.
    """
    writer = writer.option("checkpointLocation", f"{root}/checkpoint").trigger(
        **trigger
    )
    defaults = {
        _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
        SHUFFLE_PARTITIONS: task_count(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.start()
    finally:
        # Safe to unset: the query copies the session config when it starts.
        for key in unset_keys:
            spark.conf.unset(key)
