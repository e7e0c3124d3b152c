"""Metric jobs on deterministic stand-in scores derived from the annotated posts.

The stand-in score of a post with c code points is ``c / (c + 100)`` and
its label is 0 for class 0, else 1; the stand-in prediction is 1 when the
score exceeds 0.5.  They exercise the metric arithmetic independently of a
trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxiscope.operators import metrics as M
from toxiscope.session import ensure_settings
from toxiscope.sources.tables import annotated

STAND_IN_SQL = """
SELECT CASE WHEN "class" = 0 THEN 0 ELSE 1 END AS label,
       length(tweet) / (length(tweet) + 100.0) AS score,
       CASE WHEN length(tweet) > 100 THEN 1 ELSE 0 END AS prediction
FROM annotated WHERE tweet IS NOT NULL AND "class" IN (0, 1, 2)
"""

EXACT_AUC_SQL = f"""
WITH s AS ({STAND_IN_SQL}),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY score),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                AS below FROM c)
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN 0.0
            ELSE sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
       sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg
FROM r
"""

CONFUSION_COUNTS_SQL = f"""
WITH s AS ({STAND_IN_SQL})
SELECT g.l::INTEGER AS label, g.p::INTEGER AS prediction,
       (SELECT count(*) FROM s WHERE s.label = g.l AND s.prediction = g.p)::BIGINT AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(l, p)
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH s AS ({STAND_IN_SQL}),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM s)
SELECT n::BIGINT AS n_rows,
       CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""


def stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    """``(label, score, prediction)`` for every annotated post with text and a valid class."""
    ensure_settings(spark)
    a = annotated(spark, root).filter(F.col("tweet").isNotNull() & F.col("class").isin(0, 1, 2))
    c = F.char_length("tweet").cast("double")
    return a.select(F.when(F.col("class") == 0, 0).otherwise(1).alias("label"),
                    (c / (c + 100.0)).alias("score"),
                    F.when(c > 100, 1).otherwise(0).alias("prediction"))


def roc_auc_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the stand-in scores."""
    return M.roc_auc_exact(stand_in_scores(spark, root))


def roc_auc_binned(spark: SparkSession, root: str, bins: int = 1000) -> DataFrame:
    """ROC AUC of the stand-in scores from at most ``bins`` curve points."""
    return M.roc_auc_binned(stand_in_scores(spark, root), num_bins=bins)


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """(label, prediction) counts of the stand-in predictions."""
    return M.confusion_counts(stand_in_scores(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stand-in predictions."""
    return M.classification_metrics(stand_in_scores(spark, root))
