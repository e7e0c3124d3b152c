"""Prepare a text corpus for training: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir) and returns the documents it lets through; ``run`` writes
every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from toxiscope.llm.decontamination import benchmark_overlaps
from toxiscope.llm.line_dedup import drop_repeated_lines
from toxiscope.llm.quality_rules import judge_quality
from toxiscope.llm.simhash import near_duplicates
from toxiscope.llm.source_mixing import mix_sources
from toxiscope.session import new_run_dir
from toxiscope.sources.tables import table_path


#: Documents that keep a smaller share of their text when repeated lines go are copies of earlier ones.
LEAST_KEPT = 0.5


def _chosen(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose hash of doc_id and text is in ``keys`` (row_key)."""
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64("doc_id", "text").alias("key"))
    return keyed.join(keys.select("row_key").distinct(), F.col("key") == F.col("row_key"), "left_semi").select("doc", "key")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _chosen(docs, judge_quality(docs).where("kept")).select("doc.*")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated lines out of the texts.

    Documents that lose most of their text go: they are exact or near copies of earlier ones, and
    near-duplicate search could not match the few lines that are left to the original.
    """
    whole = docs.withColumn("_length", F.length("text"))
    done = drop_repeated_lines(whole).where((F.col("n_dropped_lines") == 0) | (F.length("text") >= LEAST_KEPT * F.col("_length")))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(*[F.col(f"`{c}`") for c in docs.columns])


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id."""
    first = near_duplicates(docs, shingle=4, limit=4).groupBy("group_key").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    kept = _chosen(docs, first.select("first.row_key"))
    # Repeated rows of the document that stays have equal keys.
    once = Window.partitionBy("key").orderBy("key")
    return kept.withColumn("n", F.row_number().over(once)).where("n = 1").select("doc.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_overlaps(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _chosen(docs, found.where(F.size("spans") == 0)).select("doc.*")


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out the sources by repeating documents, and shuffle them; ``copy`` numbers the repetitions."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("simhash near-dedup", simhash_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
