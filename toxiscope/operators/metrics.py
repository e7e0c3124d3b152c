"""Binary classification metrics: ROC AUC, confusion counts, accuracy, precision, recall, F1.

Label 1 (toxic) is the positive class.  All metrics are aggregations with
map-side partial counts; ROC curves aggregate equal scores first and then
run distributed prefix sums over the distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxiscope.operators.ranking import prefix_sums


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def score_counts(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Positive and negative rows per distinct score."""
    return df.groupBy(F.col(score_col).cast("double").alias("score")).agg(
        _count_if(F.col(label_col) == 1).alias("pos"), _count_if(F.col(label_col) == 0).alias("neg"))


def roc_auc_exact(df: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Exact AUC: P(score of a positive > score of a negative), ties counting half.

    Returns one row ``(auc, n_pos, n_neg)``; auc is 0.0 when a class is empty.
    """
    counts = score_counts(df, score_col, label_col)
    ranked = prefix_sums(counts, [F.col("score").asc()], ["neg"])
    agg = ranked.agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") * F.lit(0.5))).alias("u"),
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"))
    return _auc_row(agg, F.col("u") / F.col("n_pos") / F.col("n_neg"))


def _auc_row(agg: DataFrame, auc: Column) -> DataFrame:
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("long")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("long")
    return agg.select(F.when((n_pos == 0) | (n_neg == 0), F.lit(0.0)).otherwise(auc).alias("auc"),
                      n_pos.alias("n_pos"), n_neg.alias("n_neg"))


def roc_auc_binned(df: DataFrame, score_col: str = "score", label_col: str = "label",
                   num_bins: int = 1000) -> DataFrame:
    """AUC from a ROC curve down-sampled to at most ``num_bins`` points.

    Distinct scores in descending order are cut into consecutive groups of
    ``distinct / num_bins``, rounded up; each group contributes its last point, and the
    points are joined by straight lines from (0, 0) to (1, 1).  With
    ``num_bins = 0`` (or fewer distinct scores than bins) the curve is exact.
    """
    counts = score_counts(df, score_col, label_col)
    distinct = counts.count()
    grouping = -(-distinct // num_bins) if num_bins > 0 else 0
    if grouping < 2:
        return roc_auc_exact(df, score_col, label_col)
    from toxiscope.operators.ranking import rank_within_groups
    ranked = rank_within_groups(counts, [], [F.col("score").desc()], "_idx")
    binned = ranked.groupBy(((F.col("_idx") - 1) / grouping).cast("long").alias("_bin")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # At most num_bins + 1 bins remain, so one ordered window is bounded.
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    cum = binned.select("_bin", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"),
                        F.sum("pos").over(Window.partitionBy()).alias("n_pos"),
                        F.sum("neg").over(Window.partitionBy()).alias("n_neg"))
    prev = Window.orderBy("_bin")
    pts = cum.select("_bin", "n_pos", "n_neg", (F.col("fp") / F.col("n_neg")).alias("x"),
                     (F.col("tp") / F.col("n_pos")).alias("y"))
    pts = pts.withColumn("_px", F.coalesce(F.lag("x").over(prev), F.lit(0.0))) \
             .withColumn("_py", F.coalesce(F.lag("y").over(prev), F.lit(0.0)))
    agg = pts.agg(F.sum((F.col("x") - F.col("_px")) * (F.col("y") + F.col("_py")) / 2).alias("area"),
                  F.max("n_pos").cast("long").alias("n_pos"), F.max("n_neg").cast("long").alias("n_neg"))
    return _auc_row(agg, F.col("area"))


def confusion_counts(df: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) in {0, 1} x {0, 1}; absent pairs count 0."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(label_col).cast("int").alias("label"),
                        F.col(prediction_col).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_metrics(df: DataFrame, label_col: str = "label",
                           prediction_col: str = "prediction") -> DataFrame:
    """One row: n_rows, accuracy, precision, recall and F1 of class 1 (0.0 on empty denominators)."""
    lab, pred = F.col(label_col).cast("int"), F.col(prediction_col).cast("int")
    c = df.agg(F.count(F.lit(1)).alias("n_rows"),
               _count_if((lab == 1) & (pred == 1)).alias("tp"),
               _count_if((lab == 0) & (pred == 1)).alias("fp"),
               _count_if((lab == 1) & (pred == 0)).alias("fn"),
               _count_if((lab == 0) & (pred == 0)).alias("tn"))
    tp, fp, fn, tn = (F.coalesce(F.col(x), F.lit(0)) for x in ("tp", "fp", "fn", "tn"))
    return c.select(F.col("n_rows").cast("long"),
                    _safe_div(tp + tn, F.col("n_rows")).alias("accuracy"),
                    _safe_div(tp, tp + fp).alias("precision"),
                    _safe_div(tp, tp + fn).alias("recall"),
                    _safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"))


def prediction_pairs(df: DataFrame, prediction_col: str = "prediction",
                     label_col: str = "label") -> DataFrame:
    """``(prediction, label)`` as doubles, the pair shape metric libraries consume."""
    return df.select(F.col(prediction_col).cast("double").alias("prediction"),
                     F.col(label_col).cast("double").alias("label"))


# Size of a score sketch; ranks read from it are off by at most about 0.0013 (99% of the time).
SKETCH_SIZE = 4096
# Evenly spaced scores read from each sketch.
SKETCH_POINTS = 1000


def score_sketch(score_col: str) -> Column:
    """Aggregate: a mergeable sketch of how the scores are distributed, of bounded size."""
    return F.kll_sketch_agg_double(score_col, SKETCH_SIZE)


def auc_of_sketches(sketches: DataFrame, groups: Sequence[str], sketch_col: str, label_col: str) -> DataFrame:
    """AUC per group from one sketch of scores per group and label, ties counting half; 0.0 if a label has none.

    Each sketch stands for evenly spaced scores, which are compared exactly.  The AUC is off by no more than the
    error of both sketches' ranks and half a point's share for each.
    """
    places = F.array(*[F.lit((i + 0.5) / SKETCH_POINTS) for i in range(SKETCH_POINTS)])
    points = sketches.select(*groups, label_col, F.explode(F.kll_sketch_get_quantile_double(sketch_col, places)).alias("score"))
    counts = points.groupBy(*groups, "score").agg(
        _count_if(F.col(label_col) == 1).alias("pos"), _count_if(F.col(label_col) == 0).alias("neg"))
    # A group has at most two sketches' points, so its window is bounded.
    below = F.sum("neg").over(Window.partitionBy(*groups).orderBy("score")) - F.col("neg") / 2
    return counts.withColumn("_below", below).groupBy(*groups).agg(
        (F.sum(F.col("pos") * F.col("_below")) / SKETCH_POINTS ** 2).alias("auc"))
