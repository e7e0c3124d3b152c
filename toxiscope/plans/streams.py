"""Streaming jobs over the message topic, run to completion on what has landed.

Each job starts its streaming queries with a checkpoint in a fresh folder
under the session's shared folder, runs them until all available records
are processed (``availableNow``) and returns the resulting table as a batch
DataFrame.  The same functions with a ``processingTime`` trigger serve a
continuously running deployment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxiscope.functions.messages import parse, send_time
from toxiscope.functions.text import mentioned_handles
from toxiscope.operators.messages import join_waves
from toxiscope.operators.metrics import auc_of_sketches, score_sketch
from toxiscope.plans.messages import replay_test_messages
from toxiscope.schemas import INGESTED, MESSAGE_LOG, PREDICTIONS_TABLE
from toxiscope.session import ensure_settings, new_run_dir
from toxiscope.sources import catalog
from toxiscope.sources.messages import message_source
from toxiscope.sources.tables import stream_source
from toxiscope.streaming import ingest as I
from toxiscope.streaming import scoring as S
from toxiscope.streaming import windows as W

SCORED_SCHEMA = ("partition INT, offset BIGINT, record_time TIMESTAMP, id STRING, text STRING, "
                 "sentiment INT, toxicity_prediction INT, model_version STRING, probability DOUBLE")


def run_ingest(spark: SparkSession, stream: DataFrame, run: str, trigger: dict | None = None) -> dict[str, str]:
    """Ingest a record stream under ``run``; returns the table, quarantine and checkpoint paths."""
    paths = {"table": f"{run}/ingested", "quarantine": f"{run}/quarantine", "checkpoint": f"{run}/cp-ingest"}
    I.run_to_end(I.start_ingest(stream, paths["table"], paths["quarantine"], paths["checkpoint"], trigger))
    return paths


def ingest_message_log(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed topic into typed rows, exactly once, with a quarantine."""
    ensure_settings(spark)
    run = new_run_dir(spark, "ingest")
    paths = run_ingest(spark, stream_source(spark, root, "message_log"), run)
    return I.read_table(spark, paths["table"], INGESTED)


def dedup_message_log(spark: SparkSession, root: str, restarts: int = 0) -> DataFrame:
    """Copy the at-least-once landed log to one row per record; a restart adds nothing.

    ``restarts`` reruns the finished query that many times from its checkpoint.
    """
    ensure_settings(spark)
    run = new_run_dir(spark, "dedup")
    for _ in range(1 + restarts):
        I.run_to_end(I.start_dedup(stream_source(spark, root, "message_log"), f"{run}/records", f"{run}/cp"))
    return I.read_table(spark, f"{run}/records", MESSAGE_LOG)


def drop_producer_retries(spark: SparkSession, root: str, window_seconds: int = 10,
                          restarts: int = 0) -> DataFrame:
    """One row per sent message, computed on the landed-log stream; a restart adds nothing.

    ``restarts`` reruns the finished query that many times from its checkpoint.
    """
    from toxiscope.streaming.retries import start_retry_filter
    ensure_settings(spark)
    run = new_run_dir(spark, "retries")
    for _ in range(1 + restarts):
        I.run_to_end(start_retry_filter(stream_source(spark, root, "message_log"), f"{run}/messages", f"{run}/cp", window_seconds))
    return I.read_table(spark, f"{run}/messages", MESSAGE_LOG)


def _ingested_stream(spark: SparkSession, root: str, run: str) -> DataFrame:
    paths = run_ingest(spark, stream_source(spark, root, "message_log"), run)
    return spark.readStream.schema(INGESTED).parquet(paths["table"])


def message_counts_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Messages per one-minute window of record time and sentiment, late records included."""
    ensure_settings(spark)
    run = new_run_dir(spark, "minute-counts")
    rows = _ingested_stream(spark, root, run)
    q = W.start_aggregate(rows, W.window_keys("record_time", "1 minute") + [F.col("sentiment")],
                          [F.count(F.lit(1)).alias("n")], f"{run}/counts", f"{run}/cp-counts")
    I.run_to_end(q)
    return W.flatten_window(W.current_result(spark, f"{run}/counts", ["w", "sentiment"])).select(
        "window_start", "window_end", "sentiment", "n")


def running_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of messages per sentiment label."""
    ensure_settings(spark)
    run = new_run_dir(spark, "label-totals")
    rows = _ingested_stream(spark, root, run)
    q = W.start_aggregate(rows, [F.col("sentiment")], [F.count(F.lit(1)).alias("n_records")],
                          f"{run}/totals", f"{run}/cp-totals")
    I.run_to_end(q)
    return W.current_result(spark, f"{run}/totals", ["sentiment"])


def scoring_paths(run: str) -> dict[str, str]:
    return {"scored": f"{run}/scored", "quarantine": f"{run}/scoring-quarantine",
            "checkpoint": f"{run}/cp-scoring"}


def start_scoring_run(spark: SparkSession, run: str, model_root: str, stream: DataFrame,
                      trigger: dict | None = None, version: str | None = None):
    """Start (without waiting) the scoring query whose outputs live under ``run``."""
    paths = scoring_paths(run)
    return S.start_scoring(stream, model_root, paths["scored"], paths["quarantine"], paths["checkpoint"], trigger, version)


def create_predictions_table(spark: SparkSession, run: str, database: str) -> str:
    """The predictions table over the scored rows under ``run``; returns its name."""
    catalog.create_database(spark, database, f"{run}/db")
    table = f"{database}.predictions"
    catalog.create_table(spark, table, PREDICTIONS_TABLE, scoring_paths(run)["scored"], {"recursiveFileLookup": "true"})
    return table


def run_scoring(spark: SparkSession, root: str, run: str, model_root: str, database: str,
                stream: DataFrame | None = None, trigger: dict | None = None, version: str | None = None) -> dict[str, str]:
    """Score the topic stream into ``run``; the predictions table over the scored rows exists from the start.

    All records get the same model ``version`` if one is given, otherwise each batch the newest.
    """
    paths, table = scoring_paths(run), create_predictions_table(spark, run, database)
    stream = stream if stream is not None else stream_source(spark, root, "message_log")
    I.run_to_end(start_scoring_run(spark, run, model_root, stream, trigger, version))
    spark.catalog.refreshTable(table)
    paths["table"] = table
    return paths


def scored_stream_run(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Score the whole topic stream anew with the data set's saved model (trained first if none)."""
    from toxiscope.plans.models import saved
    ensure_settings(spark)
    run = new_run_dir(spark, name)
    model_root, record = saved(spark, root)
    return run_scoring(spark, root, run, model_root, "toxiscope_" + run.rsplit("-", 1)[-1], version=record.version)


def stored_predictions(spark: SparkSession, root: str) -> dict[str, str]:
    """The data set's predictions by its saved model, which all reports share.

    The scoring query resumes from its checkpoint: stored records aren't scored again, only those that
    arrived since.
    """
    from toxiscope.plans.models import saved
    ensure_settings(spark)
    model_root, record = saved(spark, root)
    database = f"toxiscope_{record.version.rsplit('-', 1)[-1]}"
    return run_scoring(spark, root, f"{model_root}/predictions/{record.version}", model_root, database, version=record.version)


def score_message_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score each valid message of the topic stream; rows as appended to the predictions table."""
    paths = scored_stream_run(spark, root, "score-stream")
    return spark.read.schema(SCORED_SCHEMA).parquet(paths["scored"]).select(
        "partition", "offset", "id", "text", "toxicity_prediction")


def predictions_table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Predictions-table rows per predicted class and rows without an id."""
    table = spark.table(stored_predictions(spark, root)["table"])
    return table.groupBy("toxicity_prediction").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("id") == "", 1).otherwise(0)).cast("long").alias("n_empty_id"))


def stream_prediction_rate_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Share of messages flagged toxic per ten-minute window of record time, on the stream.

    The result is stored as a table ``prediction_rate`` in a database of its own.
    """
    paths, run = stored_predictions(spark, root), new_run_dir(spark, "flag-rate")
    rows = spark.readStream.schema(SCORED_SCHEMA).parquet(paths["scored"])
    q = W.start_aggregate(rows, W.window_keys("record_time", "10 minutes"),
                          [F.count(F.lit(1)).alias("n_scored"),
                           F.sum(F.col("toxicity_prediction")).cast("long").alias("n_flagged")],
                          f"{run}/rates", f"{run}/cp-rates")
    I.run_to_end(q)
    out = W.flatten_window(W.current_result(spark, f"{run}/rates", ["w"]))
    rates = out.select("window_start", "window_end", "n_scored", "n_flagged",
                       (F.col("n_flagged") / F.col("n_scored")).alias("flagged_share"))
    database = "toxiscope_" + run.rsplit("-", 1)[-1]
    catalog.create_database(spark, database, f"{run}/db")
    table = f"{database}.prediction_rate"
    catalog.create_table(spark, table, rates.schema)
    catalog.table_append(spark, rates, table)
    return catalog.table_scan(spark, table)


def predictions_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions per hour of record time and class; a class without any in an hour counts 0."""
    stored = spark.read.schema(SCORED_SCHEMA).parquet(stored_predictions(spark, root)["scored"])
    hours = stored.groupBy(F.date_trunc("hour", "record_time").alias("hour_start")).agg(
        *[F.count_if(F.col("toxicity_prediction") == c).alias(f"n{c}") for c in (0, 1)])
    return hours.select("hour_start", F.inline(F.array(*[
        F.struct(F.lit(c).alias("toxicity_prediction"), F.col(f"n{c}").alias("n")) for c in (0, 1)])))


def live_scoring_run(spark: SparkSession, root: str, ticks: int | None = None, seed: str = "1",
                     start: dt.datetime = dt.datetime(2026, 3, 9)) -> DataFrame:
    """Replay the test split as messages onto a topic of files and score them from there as a stream.

    A message's record carries its tick as offset and its send time as timestamp.
    """
    from toxiscope.plans.models import saved
    run = new_run_dir(spark, "live")
    sent = replay_test_messages(spark, root, ticks, seed, start, f"{run}/replay")
    topic = sent.select(F.col("tick").alias("offset"), F.lit(0).alias("partition"), F.lit("messages").alias("topic"),
                        send_time(parse(F.col("value"))).alias("timestamp"),
                        F.lit(None).cast("string").alias("key"), "value")
    topic.write.parquet(f"{run}/topic")
    model_root, record = saved(spark, root)
    stream = message_source(spark, "parquet", {"path": f"{run}/topic"})
    paths = run_scoring(spark, root, run, model_root, "toxiscope_" + run.rsplit("-", 1)[-1], stream, version=record.version)
    return spark.read.schema(SCORED_SCHEMA).parquet(paths["scored"]).select(
        F.col("record_time").alias("sent_at"), "id", "text", "sentiment", "toxicity_prediction")


def online_accuracy_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Hourly accuracy of streamed predictions against each message's sentiment label."""
    paths, run = stored_predictions(spark, root), new_run_dir(spark, "online-accuracy")
    rows = spark.readStream.schema(SCORED_SCHEMA).parquet(paths["scored"]).filter(F.col("sentiment").isin(0, 1))
    q = W.start_aggregate(rows, W.window_keys("record_time", "1 hour"),
                          [F.count(F.lit(1)).alias("n"),
                           F.sum(F.when(F.col("toxicity_prediction") == F.col("sentiment"), 1).otherwise(0))
                           .cast("long").alias("n_correct")],
                          f"{run}/accuracy", f"{run}/cp-accuracy")
    I.run_to_end(q)
    out = W.flatten_window(W.current_result(spark, f"{run}/accuracy", ["w"]))
    return out.select("window_start", "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"))


def live_auc_by_version(spark: SparkSession, scored: str) -> DataFrame:
    """Hourly AUC of each model version on the scored records under ``scored``, kept current on the stream.

    Per hour, version and label the stream keeps a sketch of the probabilities, whose size has a bound, so the
    AUC may be off by up to 0.005.  Records without a 0/1 sentiment are left out; late ones count in their hour.
    """
    ensure_settings(spark)
    run = new_run_dir(spark, "live-auc")
    rows = spark.readStream.schema(SCORED_SCHEMA).parquet(scored).filter(F.col("sentiment").isin(0, 1))
    keys = W.window_keys("record_time", "1 hour") + [F.col("model_version"), F.col("sentiment")]
    I.run_to_end(W.start_aggregate(rows, keys, [F.count(F.lit(1)).alias("n"), score_sketch("probability").alias("scores")],
                                   f"{run}/sketches", f"{run}/cp"))
    sketches = W.flatten_window(W.current_result(spark, f"{run}/sketches", ["w", "model_version", "sentiment"]))
    groups = ["window_start", "model_version"]
    counts = sketches.groupBy(*groups).agg(*[
        F.sum(F.when(F.col("sentiment") == label, F.col("n")).otherwise(0)).alias(name) for label, name in ((1, "n_toxic"), (0, "n_other"))])
    return counts.join(auc_of_sketches(sketches, groups, "scores", "sentiment"), groups).select(*groups, "n_toxic", "n_other", "auc")


def harassment_waves(spark: SparkSession, root: str, gap_seconds: int = 3600, least: int = 5) -> DataFrame:
    """Runs of at least ``least`` toxic messages that mention one account, each less than the gap after the one before.

    The stream keeps first and last time and count per handle, text and slot of ``gap_seconds``.  Records of one
    slot always belong together, so waves are joined from few rows per handle, and late records count in their place.
    """
    scored, run = stored_predictions(spark, root)["scored"], new_run_dir(spark, "waves")
    flagged = spark.readStream.schema(SCORED_SCHEMA).parquet(scored).filter("toxicity_prediction = 1")
    mentions = flagged.select("record_time", "text", F.explode(mentioned_handles(F.col("text"))).alias("handle"))
    keys = W.window_keys("record_time", f"{gap_seconds} seconds") + [F.col("handle"), F.col("text")]
    I.run_to_end(W.start_aggregate(mentions, keys, [
        F.min("record_time").alias("first_time"), F.max("record_time").alias("last_time"), F.count(F.lit(1)).alias("n")],
        f"{run}/slots", f"{run}/cp"))
    slots = W.flatten_window(W.current_result(spark, f"{run}/slots", ["w", "handle", "text"]))
    return join_waves(slots, gap_seconds).filter(F.col("n_records") >= least)
