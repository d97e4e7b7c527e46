"""Running streaming queries with checkpoints.

A query started on an existing checkpoint resumes where it stopped: state
and source offsets come back, and the last unfinished batch is replayed with
the same batch id, which the sinks here treat as harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    interval: str | None = None,
    name: str | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` sink.

    With ``interval`` (such as ``"2 seconds"``) the query keeps running on that
    trigger; without it, it processes what is available now and stops.

    State lives in ``state_store`` (RocksDB by default: on local disk of the
    executors, with changes checkpointed to ``checkpoint``), so large state such
    as the ids kept for deduplication does not sit in the JVM heap.  The
    setting applies to this query only: a query takes its configuration when
    it starts, and the session's previous values are restored right after.
    ``None`` keeps the session's store.
    """
    spark = stream.sparkSession
    saved = {key: spark.conf.get(key, None) for key in (STATE_PROVIDER, _CHANGELOG)}
    if state_store:
        spark.conf.set(STATE_PROVIDER, state_store)
        spark.conf.set(_CHANGELOG, "true")
    try:
        return _start(stream, sink, checkpoint, output_mode, interval, name)
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
    interval: str | None,
    name: str | None,
) -> StreamingQuery:
    writer: DataStreamWriter = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def run(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    interval: str | None = None,
) -> None:
    """Process everything available now, resuming from ``checkpoint``, and return.

    With ``interval`` this goes on with what arrives later, until the query is stopped.
    """
    query = start(stream, sink, checkpoint, output_mode, interval)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
