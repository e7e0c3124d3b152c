"""Stream ingestion of the message topic: decode, quarantine, append exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from toxiscope.operators import messages as MS
from toxiscope.streaming.sinks import keyed_writer


def start_ingest(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start ingestion of a record stream into ``table_path`` (typed rows) and ``quarantine_path``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop).  Restarting with the same checkpoint
    resumes after the last committed batch; rows already stored are never
    written again.
    """
    decoded = MS.decode(stream)
    writer = keyed_writer([(MS.ingest_rows, table_path), (MS.rejected, quarantine_path)])
    trig = trigger or {"availableNow": True}
    return (decoded.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**trig)
            .start())


def start_dedup(stream: DataFrame, table_path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Copy a record stream to ``table_path`` with one row per (partition, offset)."""
    cols = ["offset", "partition", "topic", "timestamp", "key", "value"]
    writer = keyed_writer([(lambda b: b.select(*cols), table_path)])
    trig = trigger or {"availableNow": True}
    return (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**trig).start())


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, surfacing its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Batch view of a folder written by the stream writers (empty when nothing was written)."""
    from toxiscope.streaming.sinks import read_store
    return read_store(spark, path, schema)
