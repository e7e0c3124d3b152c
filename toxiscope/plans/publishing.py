"""Publishing jobs: CSV export round trip, the whole training run and dashboard charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toxiscope.operators import corpus_table as CT
from toxiscope.operators import model as ML
from toxiscope.operators import prepare as P
from toxiscope.plans.models import evaluate, train_model
from toxiscope.plans.preparation import class_balance_report, write_training_data
from toxiscope.schemas import CORPUS
from toxiscope.session import ensure_settings, new_run_dir
from toxiscope.sources.csv import csv_scan, csv_sink
from toxiscope.sources.tables import annotated, polarity, published_corpus


def corpus_csv_roundtrip(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP, sep: str = ",",
                         out_dir: str | None = None) -> DataFrame:
    """Export the corpus as header CSV part files and read it back with the declared schema."""
    ensure_settings(spark)
    corpus = P.build_corpus(annotated(spark, root), polarity(spark, root), cap)
    out_dir = out_dir or new_run_dir(spark, "corpus-csv")
    csv_sink(corpus, out_dir, sep)
    return csv_scan(spark, out_dir, CORPUS, sep)


def end_to_end(spark: SparkSession, root: str, out_dir: str, database: str,
               cap: int = P.DEFAULT_CAP, k: int = P.DEFAULT_HOLDOUT) -> DataFrame:
    """Prepare, train, evaluate the saved model and append the corpus to the published table, in that order.

    Each stage writes under ``out_dir`` before the next starts, so a failure
    raises and leaves earlier outputs readable.  The corpus table in ``database`` is
    created if absent.  Returns the evaluation row.
    """
    ensure_settings(spark, max(cap, k))
    paths = write_training_data(spark, root, f"{out_dir}/data", cap, k)
    class_balance_report(spark, root, cap, k).write.mode("overwrite").parquet(f"{out_dir}/balance")
    model_root = f"{out_dir}/model"
    version, _, _ = train_model(spark, paths["train"], paths["test"], model_root, f"{out_dir}/rejects", k)
    result = evaluate(ML.load_version(model_root, version), spark.read.parquet(paths["test"]))
    result.write.mode("overwrite").parquet(f"{out_dir}/evaluation/{version}")
    table = CT.ensure_corpus_table(spark, database, db_location=f"{out_dir}/warehouse")
    CT.publish_corpus(spark, spark.read.parquet(paths["corpus"]), table)
    return spark.read.parquet(f"{out_dir}/evaluation/{version}")


# Text-length buckets of the dashboard histogram, in code points.
LENGTH_BUCKETS = (0, 20, 50, 100, 200, 500, 1000)


def dashboard_queries(spark: SparkSession, root: str) -> DataFrame:
    """Chart data of the corpus dashboard as ``(chart, series, category, value)`` rows.

    Charts: rows per sentiment, share per sentiment, distinct and missing
    texts per sentiment, extra whole-row copies per sentiment and a text
    length histogram per sentiment.  One aggregation pass per chart family.
    """
    ensure_settings(spark)
    t = published_corpus(spark, root)
    sentiment = F.coalesce(F.col("sentiment").cast("string"), F.lit("NULL"))
    per_row = t.groupBy("_c0", "sentiment", "tweet").agg(F.count(F.lit(1)).alias("c"))
    summary = per_row.groupBy(sentiment.alias("series")).agg(
        F.sum("c").alias("rows"), F.count_distinct("tweet").alias("distinct_texts"),
        F.sum(F.when(F.col("tweet").isNull(), F.col("c")).otherwise(0)).alias("missing_texts"),
        (F.sum("c") - F.count(F.lit(1))).alias("extra_copies"))
    total = F.sum("rows").over(Window.partitionBy())
    summary = summary.withColumn("share", F.col("rows") / total)
    metrics = ["rows", "share", "distinct_texts", "missing_texts", "extra_copies"]
    stacked = summary.select("series", F.inline(F.array(*[
        F.struct(F.lit(f"{m}_by_sentiment").alias("chart"), F.lit("all").alias("category"),
                 F.col(m).cast("double").alias("value")) for m in metrics])))
    length = F.char_length("tweet")
    bucket = F.lit(f"{LENGTH_BUCKETS[-1]}+")
    for lo, hi in reversed(list(zip(LENGTH_BUCKETS, LENGTH_BUCKETS[1:]))):
        bucket = F.when(length < hi, F.lit(f"{lo}-{hi - 1}")).otherwise(bucket)
    hist = t.filter(F.col("tweet").isNotNull()).groupBy(sentiment.alias("series"), bucket.alias("category")) \
        .agg(F.count(F.lit(1)).cast("double").alias("value")).withColumn("chart", F.lit("text_length_histogram"))
    return stacked.select("chart", "series", "category", "value").unionByName(
        hist.select("chart", "series", "category", "value"))
