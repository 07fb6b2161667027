"""Helpers for starting streaming queries with exactly-once writes to output tables."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgercast.sources.storage import Folder, is_local
from ledgercast.sources.stored_table import BatchId, VersionedTable

# Reports may arrive arbitrarily late, so state never expires. RocksDB keeps it on disk rather than on the heap, and
# changelog checkpointing uploads only each batch's changes. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``trigger_interval``, or by default processes available data and stops."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Streams don't coalesce partitions, and the default of 200 state stores is far too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(spark, settings):
        return writer.start(checkpointLocation=checkpoint)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query retains the config it started with."""
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def start_foreach_batch(
    df: DataFrame,
    func: Callable[[DataFrame, BatchId], None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``func`` on each micro-batch of new or updated rows, with a batch ID that is stable across restarts."""

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = json.loads(
            Folder(batch_df.sparkSession, checkpoint).read_text("metadata")
        )["id"]
        func(batch_df, BatchId(query_id, batch_number))

    return start(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(run_batch),
        checkpoint,
        trigger_interval,
    )


def upsert_changes(
    table: VersionedTable, updates_df: DataFrame, batch: BatchId
) -> None:
    """Idempotently upsert the output of a stateful micro-batch."""
    if table.has_applied(batch):
        # The query stopped between the table commit and its checkpoint commit. Rerun the batch to rebuild its state.
        updates_df.write.format("noop").mode("append").save()
    else:
        table.upsert(updates_df, batch)
