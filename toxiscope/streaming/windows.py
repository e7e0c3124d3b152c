"""Streaming aggregates kept current as records arrive (windowed and running counts).

Aggregations run in update mode with their state in the checkpoint.  Each
micro-batch writes the groups it changed to its own ``batch_id=N`` folder,
overwriting that folder on a retry, so a re-run batch is idempotent; the
current result is, per group, the row of the latest batch.  No watermark
is set because every record counts however late it arrives; the state is
one row per group (window x label), not per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_aggregate(stream: DataFrame, keys: Sequence[Column], aggs: Sequence[Column], out_path: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start an update-mode aggregation writing changed groups per micro-batch."""
    agg = stream.groupBy(*keys).agg(*aggs)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    trig = trigger or {"availableNow": True}
    return (agg.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trig).start())


def current_result(spark: SparkSession, out_path: str, key_cols: Sequence[str]) -> DataFrame:
    """Per group, the values of the latest batch that updated it."""
    rows = spark.read.parquet(out_path)
    values = [c for c in rows.columns if c not in key_cols and c != "batch_id"]
    latest = rows.groupBy(*key_cols).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_v"))
    return latest.select(*key_cols, *[F.col(f"_v.{c}").alias(c) for c in values])


def window_keys(time_col: str, duration: str) -> list[Column]:
    """Tumbling-window key columns aligned to UTC (epoch-aligned)."""
    return [F.window(time_col, duration).alias("w")]


def flatten_window(df: DataFrame) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     *[c for c in df.columns if c != "w"])
