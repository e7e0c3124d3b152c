"""Producer-retry removal on the stream, with state that expires.

A record is a retry when an earlier-offset record of its topic partition carries the same value
within ``W`` seconds.  The state holds offset, time and value digest of the records seen lately, in
buckets of values, and drops each entry once no further record of that time is expected.  So neither
the state nor the work of a micro-batch grows with the length of the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from toxiscope.schemas import MESSAGE_LOG

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Buckets of values per topic partition; each is read and written once per micro-batch.
BUCKETS = 32


class RetryFilter(StatefulProcessor):
    """Lets through the first record of each sent message; keys are (partition, bucket of values)."""

    def __init__(self, window_seconds: int, lateness_seconds: int):
        self.window = window_seconds * 1_000_000
        self.kept = self.window + lateness_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getValueState("recent", "digests array<string>, offsets array<bigint>, times array<bigint>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        seen: dict[str, dict[int, int]] = {}
        for digest, offset, at in zip(*(self.recent.get() or ((), (), ()))):
            seen.setdefault(digest, {})[offset] = at
        for row in sorted(rows, key=lambda r: r["offset"]):
            same, offset, at = seen.setdefault(row["digest"], {}), row["offset"], row["micros"]
            if offset in same:
                continue
            if not any(o < offset and abs(at - t) <= self.window for o, t in same.items()):
                yield Row(**{name: row[name] for name in MESSAGE_LOG.names})
            same[offset] = at
        entries = [(digest, offset, at) for digest, same in seen.items() for offset, at in same.items()]
        oldest = max((at for *_, at in entries), default=0) - self.kept
        self.recent.update(tuple(map(list, zip(*(e for e in entries if e[2] >= oldest)))))

    def close(self) -> None:
        pass


def start_retry_filter(stream: DataFrame, out_path: str, checkpoint: str, window_seconds: int = 10,
                       lateness_seconds: int = 6 * 3600, trigger: dict | None = None) -> StreamingQuery:
    """Start writing the stream's distinct non-retry records to ``out_path``, each exactly once.

    A retry or a redelivered copy is recognised unless its time lies more than ``lateness_seconds`` before the
    latest record of its bucket.  Records of a partition must arrive in offset order, as topics deliver them.
    """
    # Records without a value are never retries; their offset tells redelivered copies.
    digest = F.coalesce(F.md5("value"), F.col("offset").cast("string"))
    keyed = stream.select(*MESSAGE_LOG.names, F.coalesce(F.unix_micros("timestamp"), F.lit(0)).alias("micros"), digest.alias("digest"),
                          F.pmod(F.xxhash64(digest), F.lit(BUCKETS)).alias("bucket"))
    sent = keyed.groupBy("partition", "bucket").transformWithState(
        RetryFilter(window_seconds, lateness_seconds), MESSAGE_LOG, "Append", "None")
    conf = stream.sparkSession.conf
    earlier = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)  # the query copies its settings when it starts
    try:
        return (sent.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())
    finally:
        if earlier is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, earlier)
