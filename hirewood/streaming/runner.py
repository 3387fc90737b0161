"""Helpers for running streaming queries with checkpointed progress and state."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Duplicates may arrive arbitrarily far apart, so the deduplication state must be kept off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its epoch, checkpointing under `folder`.

    With `trigger_seconds` the query runs until stopped; otherwise it ends after processing the
    available data. The last epoch is replayed after a failure, so the callback must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
        )

    # A query copies the session config at startup, so the config can be restored right after.
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_DEFAULTS[key])
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def await_all(
    *queries: StreamingQuery, until: Callable[[], bool] = lambda: False
) -> None:
    """Wait for all queries to end or `until` to return True, then stop them. Failures propagate."""
    try:
        while not (
            all([query.awaitTermination(timeout=1) for query in queries]) or until()
        ):
            continue
    finally:
        for query in queries:
            query.stop()
