"""Cross-validation of the text classifier: fits on all folds but one and scores that one.

Terms are hashed once per feature width.  A fold's document frequencies are subtracted from the
total, so one pass over the rows gives the feature weights of every training set.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxiscope.operators.metrics import roc_auc_exact
from toxiscope.operators.model import LR_DEFAULTS, ROWS_PER_PARTITION, build_pipeline
from toxiscope.session import shared_dir

#: Fits that run at the same time; each is a series of short jobs that leave most cores idle.
PARALLEL_FITS = 4


def fold_of(text: Column, n_folds: int) -> Column:
    """A fold from 0 on that depends on the text only, so equal texts are never on both sides."""
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % n_folds).cast("int")


def hashed_rows(rows: DataFrame, num_features: int) -> DataFrame:
    """Rows with ``rawFeatures``, the hashed term counts of their text."""
    stages = build_pipeline(num_features=num_features).getStages()[:3]
    for stage in stages:
        rows = stage.transform(rows)
    return rows.drop("words", "filtered")


def weights_without_fold(hashed: DataFrame) -> dict[int, np.ndarray]:
    """Per fold, the inverse document frequencies of all rows outside it."""
    summary = Summarizer.metrics("count", "numNonZeros").summary(F.col("rawFeatures"))
    folds = {r.fold: (r.s["count"], r.s["numNonZeros"].toArray()) for r in hashed.groupBy("fold").agg(summary.alias("s")).collect()}
    n, used = sum(c for c, _ in folds.values()), sum(u for _, u in folds.values())
    return {fold: np.log((n - c + 1) / (used - u + 1)) for fold, (c, u) in folds.items()}


def _scores(hashed: DataFrame, fold: int, weights: np.ndarray, penalty: float) -> DataFrame:
    """The rows of one fold with the probability that a classifier fitted on the others gives label 1."""
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="rawFeatures", outputCol="features").transform(hashed)
    train = scaled.filter(F.col("fold") != fold)
    labels = {r.label for r in train.select("label").distinct().collect()}
    if labels != {0, 1}:
        raise ValueError(f"rows outside fold {fold} have only the labels {sorted(labels)}")
    model = LogisticRegression(featuresCol="features", labelCol="label", **{**LR_DEFAULTS, "regParam": penalty}).fit(train)
    tested = model.transform(scaled.filter(F.col("fold") == fold))
    return tested.withColumn("probability", vector_to_array("probability")[1]).select(*hashed.drop("rawFeatures").columns, "probability")


def held_out_scores(rows: DataFrame, num_features: int, penalties: Sequence[float]) -> dict[tuple[float, int], DataFrame]:
    """Scores of every fold of ``rows`` (label, text, fold) per penalty, each by a model that never saw the fold."""
    shared_dir(rows.sparkSession)
    most = 4 * rows.sparkSession.sparkContext.defaultParallelism
    rows = rows.repartition(min(most, rows.count() // ROWS_PER_PARTITION + 1))
    hashed = hashed_rows(rows, num_features).persist(StorageLevel.MEMORY_AND_DISK)
    weights = weights_without_fold(hashed)
    settings = [(p, fold) for p in penalties for fold in sorted(weights)]

    def scored(setting):
        penalty, fold = setting
        return _scores(hashed, fold, weights[fold], penalty).checkpoint()

    with ThreadPool(PARALLEL_FITS) as pool:
        found = dict(zip(settings, pool.map(inheritable_thread_target(rows.sparkSession)(scored), settings)))
    hashed.unpersist()
    return found


def cross_validation(rows: DataFrame, widths: Sequence[int], penalties: Sequence[float]) -> list[tuple]:
    """(n_buckets, penalty, fold, n_train, n_test, auc, best) per setting and fold of ``rows`` (label, text, fold).

    The best setting has the highest mean AUC; ties go to fewer buckets, then to the smaller penalty.
    """
    sizes = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    found = []
    for width in widths:
        scores = held_out_scores(rows, width, penalties)
        with ThreadPool(PARALLEL_FITS) as pool:
            aucs = pool.map(inheritable_thread_target(rows.sparkSession)(
                lambda scored: roc_auc_exact(scored, "probability", "label").first().auc), scores.values())
        found += [(width, penalty, fold, auc) for (penalty, fold), auc in zip(scores, aucs)]

    def rank(setting):
        mean = np.mean([f[3] for f in found if f[:2] == setting])
        return -mean, *setting

    best = min({f[:2] for f in found}, key=rank)
    return [(w, float(p), fold, sum(sizes.values()) - sizes[fold], sizes[fold], float(auc), (w, p) == best) for w, p, fold, auc in found]
