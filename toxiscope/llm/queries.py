"""Jobs over the text tables, one per operator: each reads its whole table and returns one row per item."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from toxiscope.llm.decontamination import benchmark_overlaps
from toxiscope.llm.license_scan import scan_licenses
from toxiscope.llm.line_dedup import drop_repeated_lines
from toxiscope.llm.personal_data import KINDS, find_personal_data
from toxiscope.llm.perspectives import rotate_perspectives
from toxiscope.llm.quality_rules import judge_quality
from toxiscope.llm.repeated_passages import remove_repeated_passages
from toxiscope.llm.repeated_spans import remove_repeated_spans
from toxiscope.llm.simhash import near_duplicates
from toxiscope.llm.source_mixing import mix_sources
from toxiscope.llm.vector_clusters import cluster_vectors
from toxiscope.llm.whitening import whiten
from toxiscope.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _joined(values: Column) -> Column:
    """Distinct values in order, comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus."""
    return drop_repeated_lines(_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices per document: how many, where, which and how surely."""
    found = scan_licenses(_table(spark, root, "documents"))
    phrases = F.filter("places", lambda p: p["phrase"])
    starts = F.transform(phrases, lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _joined(F.transform(phrases, lambda p: p["label"])).alias("base_labels"),
        _joined(F.transform("places", lambda p: p["label"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind, all spans and a digest of the pattern-based ones."""
    found = find_personal_data(_table(spark, root, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    certain = F.filter("spans", lambda s: s["kind"] < KINDS.index("secret"))
    return found.select(
        "doc_id", *[number(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])],
        F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics per document and whether it is kept for training."""
    return judge_quality(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as seen from each participant, with the parts to train on."""
    return rotate_perspectives(_table(spark, root, "conversations"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in passages of the benchmark, and the items these are from."""
    found = benchmark_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id among its near-duplicates."""
    return near_duplicates(_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with its sources evened out, in random order."""
    return mix_sources(_table(spark, root, "documents"))


def unrepeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what is left."""
    done = remove_repeated_spans(_table(spark, root, "documents"))
    return done.select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in long passages that stand elsewhere too, and a digest of the others."""
    done = remove_repeated_passages(_table(spark, root, "documents"))
    return done.select(
        "doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding, its squared distance to the centroid, and how tight the clusters are."""
    vectors, centroids, inertia = cluster_vectors(_table(spark, root, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def of_cluster(values, kind):
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return vectors.select("vec_id", "cluster", "distance", of_cluster(inertia, "long").alias("cluster_inertia"),
                          F.lit(sum(inertia)).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of each embedding on the four main directions, scaled to unit variance."""
    done = whiten(_table(spark, root, "embeddings"))
    shares = F.array(*map(F.lit, done.explained)).cast("array<double>")
    return done.vectors.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(done.n).cast("long").alias("n"), F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(done.identity_error).alias("identity_error"))
