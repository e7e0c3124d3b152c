import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from toxiscope.operators import metrics as M
from toxiscope.operators import model as ML
from toxiscope.plans import models as mo
from toxiscope.schemas import MESSAGE_LOG


# Rows per label held out from the small test tables.
K = 200


def test_train_scores_and_reports_auc(spark, sf001):
    rows = mo.train_toxicity_model(spark, sf001, K).collect()
    _, record = mo.saved(spark, sf001)
    test = spark.read.parquet(record.test)
    assert len(rows) == test.filter("text IS NOT NULL").count()
    assert all((r.probability > 0.5) == (r.prediction == 1.0) for r in rows)
    by_label = [[r.probability for r in rows if r.label == label] for label in (0, 1)]
    wins = sum((p > n) + (p == n) / 2 for p in by_label[1] for n in by_label[0])
    assert math.isclose(record.auc, wins / len(by_label[0]) / len(by_label[1]), abs_tol=1e-9)


def test_holdout_without_train_rows_fails(spark, sf001):
    before = ML.published_versions(spark, mo.model_store(spark, sf001))
    with pytest.raises(ValueError, match="hold out fewer rows"):
        mo.train_toxicity_model(spark, sf001, 3000)
    assert ML.published_versions(spark, mo.model_store(spark, sf001)) == before


def test_fit_reaches_the_loss_of_a_reference_fit(spark, sf001):
    weights = {r.bucket: r.coefficient for r in mo.fit_logistic_regression(spark, sf001, K).collect()}
    w, b = np.array([weights[i] for i in range(10000)]), weights[-1]
    _, record = mo.trained(spark, sf001, K)
    model = ML.load_version(mo.model_store(spark, sf001), record.version)
    rows = model.transform(spark.read.parquet(record.train).filter("text IS NOT NULL")) \
        .select("label", "features", "probability").collect()
    ours = np.mean([np.logaddexp(0, -(2 * r.label - 1) * (r.features.dot(w) + b)) for r in rows])
    reference = np.mean([-np.log(max(r.probability[int(r.label)], 1e-300)) for r in rows])
    assert ours <= 1.001 * reference + 1e-6


def test_scored_tables(spark, sf001):
    mo.saved(spark, sf001, K)
    model = mo.saved_model(spark, sf001)
    table = spark.read.parquet(f"{sf001}/published_corpus.parquet").filter("tweet IS NOT NULL")
    scored = mo.score_table(spark, sf001)
    assert rows_of(scored.select("_c0", "sentiment", "tweet")) == rows_of(table)
    texts = table.select(F.col("tweet").alias("text"))
    again = {r.text: r.prediction for r in model.transform(texts).select("text", "prediction").collect()}
    assert all(again[r.tweet] == r.prediction for r in scored.collect())
    groups = mo.false_alarms_by_author_group(spark, sf001).collect()
    posts = spark.read.parquet(f"{sf001}/polarity.parquet").filter("sentiment = 'positive' AND text IS NOT NULL")
    for attribute in ("country", "age_of_user"):
        mine = [r for r in groups if r.attribute == attribute]
        assert sum(r.n_posts for r in mine) == posts.select("textID").distinct().count()
    assert all(0 <= r.n_flagged <= r.n_posts for r in groups)


def test_retraining_adds_each_new_labelled_text_once(spark, sf001, tmp_path):
    # Made-up messages: one text is new and sent twice, one has no label.
    for name in ("annotated", "polarity"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    message = '{"ID": null, "text": "%s", "sentiment": %s, "timestamp": "2026-01-01 00:00:00"}'
    values = [message % ("brand new text", 1)] * 2 + [message % ("unlabelled text", "null")]
    spark.createDataFrame([(i, 0, "t", dt.datetime(2026, 1, 1), None, v) for i, v in enumerate(values)], MESSAGE_LOG) \
        .write.parquet(f"{tmp_path}/message_log.parquet")
    mo.trained(spark, str(tmp_path), K)
    rows = {r.model: r for r in mo.retrain_with_messages(spark, str(tmp_path)).collect()}
    assert rows["retrained"].n_train == rows["current"].n_train + 1
    assert rows["retrained"].n_test == rows["current"].n_test and rows["current"].holdout == K
    assert len(ML.published_versions(spark, mo.model_store(spark, str(tmp_path)))) == 2


def test_probabilities_match_sigmoid_of_coefficients(spark, sf001):
    model_root, record = mo.saved(spark, sf001, K)
    model = ML.load_version(model_root, record.version)
    test = spark.read.parquet(record.test).filter("text IS NOT NULL")
    out = model.transform(test).select("features", "probability").collect()
    lr = model.stages[-1]
    w, b = lr.coefficients.toArray(), lr.intercept
    for r in out[:50]:
        z = float(np.dot(r.features.toArray(), w) + b)
        p = 1 / (1 + math.exp(-z)) if z >= 0 else math.exp(z) / (1 + math.exp(z))
        assert math.isclose(p, r.probability[1], rel_tol=1e-9, abs_tol=1e-9)


def test_save_reload_identical(spark, sf001):
    rows = mo.save_reload_model(spark, sf001, K).collect()
    assert rows and all(r.probability_fitted == r.probability_loaded for r in rows)


def test_evaluation_row_consistent(spark, sf001):
    mo.saved(spark, sf001, K)
    row = mo.evaluate_saved_model(spark, sf001).first()
    assert row.n_rows > 0 and 0.0 <= row.auc <= 1.0


def test_separable_toy_corpus_is_learned(spark):
    # Made-up texts: the toxic ones all carry the word "clown".
    rows = [(i, 1, f"you clown number {i}") for i in range(40)] + [(100 + i, 0, f"calm morning {i}") for i in range(40)]
    df = spark.createDataFrame(rows, "id long, label int, text string")
    model = ML.fit_pipeline(df)
    scored = ML.score(model, df)
    assert M.roc_auc_exact(scored, "probability", "label").first().auc == 1.0
    ours = M.classification_metrics(scored.withColumn("label", F.col("label"))).first()
    assert ours.accuracy == 1.0


def test_metrics_equal_mllib_evaluators(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    model_root, record = mo.saved(spark, sf001, K)
    model = ML.load_version(model_root, record.version)
    test = spark.read.parquet(record.test).filter("text IS NOT NULL").withColumn("label", F.col("label").cast("double"))
    pred = model.transform(test)
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    ours = M.classification_metrics(pred).first()
    assert math.isclose(ours.accuracy, ev.setMetricName("accuracy").evaluate(pred), abs_tol=1e-12)
    assert math.isclose(ours.f1, ev.setMetricName("fMeasureByLabel").setMetricLabel(1.0).evaluate(pred), abs_tol=1e-12)
    constant = M.roc_auc_exact(pred.withColumn("p", F.lit(0.0)), "p", "label")
    assert constant.first().auc == 0.5
    auc_ml = BinaryClassificationEvaluator(labelCol="label", numBins=0).evaluate(pred)
    from pyspark.ml.functions import vector_to_array
    ours_auc = M.roc_auc_exact(pred.withColumn("p", vector_to_array("rawPrediction")[1]), "p", "label").first().auc
    assert math.isclose(auc_ml, ours_auc, abs_tol=1e-9)


def test_evaluation_counts_default_test_split(spark, sf001):
    from toxiscope.plans.preparation import split_corpus
    _, _, test = split_corpus(spark, sf001)
    mo.saved(spark, sf001, K)
    row = mo.evaluate_saved_model(spark, sf001).first()
    assert row.n_rows == test.filter("text IS NOT NULL").count()


def test_scores_do_not_depend_on_a_retraining(spark, sf001):
    from toxiscope.plans import streams as st
    _, before = mo.saved(spark, sf001, K)
    hours = rows_of(st.predictions_by_hour(spark, sf001))
    folder = st.stored_predictions(spark, sf001)["scored"]
    files = sorted(spark.read.parquet(folder).inputFiles())
    mo.retrain_with_messages(spark, sf001)
    assert mo.saved(spark, sf001, K)[1] == before
    assert rows_of(st.predictions_by_hour(spark, sf001)) == hours
    assert sorted(spark.read.parquet(folder).inputFiles()) == files


def test_version_report_scores_versions_at_the_same_time(spark, sf001, monkeypatch):
    from threading import Barrier
    from toxiscope.session import new_run_dir
    model_root, record = mo.saved(spark, sf001, K)
    model = ML.load_version(model_root, record.version)
    assert ML.load_version(model_root, record.version) is model
    root, both_started, auc = new_run_dir(spark, "two-versions"), Barrier(2, timeout=60), M.roc_auc_exact
    versions = [ML.save_version(model, root) for _ in range(2)]

    def waits_for_the_other(*args):
        both_started.wait()
        return auc(*args)

    monkeypatch.setattr(M, "roc_auc_exact", waits_for_the_other)
    scored = spark.createDataFrame([(versions[1],)] * 3, "model_version string")
    got = {r.model_version: (r.auc, r.n_scored) for r in mo.version_report(spark, root, spark.read.parquet(record.test), scored).collect()}
    assert set(got) == set(versions) and [got[v][1] for v in versions] == [0, 3]
    assert all(math.isclose(got[v][0], record.auc, abs_tol=1e-9) for v in versions)
