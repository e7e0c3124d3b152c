"""Stream scoring: decode messages, score texts with the latest published model, append.

The model is looked up once per micro-batch and loaded only when a newer
version has been published, so all rows of a batch share one version and
versions never go back.  Scored rows go to a keyed store holding partition,
offset, record time, id, text, sentiment, prediction and model version.
The predictions table is declared over that store, so a row is written once
and a batch that failed half-way adds only what the store lacks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from toxiscope.operators import messages as MS
from toxiscope.operators import model as ML
from toxiscope.session import together
from toxiscope.streaming.sinks import append_new, key_blocks, new_rows, store


def scored_rows(model, version: str, decoded: DataFrame) -> DataFrame:
    """Valid decoded records with the model's 0/1 prediction and the version used."""
    valid = MS.accepted(decoded).select("partition", "offset", "record_time",
                                        F.col("id_text").alias("id"), "text", "sentiment")
    out = ML.score(model, valid)
    return out.select("partition", "offset", "record_time", "id", "text", "sentiment",
                      F.col("prediction").cast("int").alias("toxicity_prediction"),
                      F.lit(version).alias("model_version"), "probability")


def start_scoring(stream: DataFrame, model_root: str, scored_path: str, quarantine_path: str,
                  checkpoint: str, trigger: dict | None = None, version: str | None = None) -> StreamingQuery:
    """Start scoring a record stream with the newest model published under ``model_root``, or with one ``version``."""
    # A micro-batch is computed with all columns that the stream has, so those that nothing stores are left out here.
    set_aside = F.col("corrupt") | F.col("text").isNull()
    decoded = MS.decode(stream).drop("id", "sent_at").withColumn("value", F.when(set_aside, F.col("value")))
    cache: dict = {"version": None, "model": None}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = version or ML.latest_version(spark, model_root)
        if current is None:
            raise RuntimeError(f"no published model under {model_root}")
        if current != cache["version"]:
            cache["model"] = ML.load_version(model_root, current)
            cache["version"] = current
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Records that are stored already aren't scored again.
            scored = scored_rows(cache["model"], current, new_rows(batch, scored_path, key_blocks(batch)))
            together(spark, lambda: store(scored, scored_path), lambda: append_new(MS.rejected(batch.filter(set_aside)), quarantine_path))
        finally:
            batch.unpersist()

    trig = trigger or {"availableNow": True}
    return (decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trig).start())
