"""Model jobs: fit, save, reload, evaluate and score with the text classifier."""

from __future__ import annotations

import functools
import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from toxiscope.functions.hashing import DEFAULT_BUCKETS
from toxiscope.functions.text import is_blank
from toxiscope.operators import metrics as M
from toxiscope.operators import model as ML
from toxiscope.operators import prepare as P
from toxiscope.operators import tuning as TU
from toxiscope.operators.ranking import first_n_per_group
from toxiscope.plans.messages import ingested
from toxiscope.plans.preparation import build_corpus, split_corpus, write_training_data
from toxiscope.session import ensure_settings, new_run_dir, shared_dir, together
from toxiscope.sources.tables import annotated, polarity, published_corpus


def train_model(spark: SparkSession, train_path: str, test_path: str, model_root: str,
                rejects_path: str | None = None, holdout: int | None = None,
                origin: str = "train") -> tuple[str, DataFrame, float]:
    """Fit on train, score test once, compute its AUC and publish the model as a new version.

    Rows with NULL text go to ``rejects_path``.  Fails, saving no model, if a label has no
    train rows with text.  The scored test rows are written next to the model
    (``scores/<version>``), and so is a record of the AUC, the datasets, the ``holdout``
    they were split with and the ``origin`` of the model (``records/<version>``); readers see the version
    only after both.
    Returns (version, scored test rows, auc).
    """
    train = spark.read.parquet(train_path)
    test = spark.read.parquet(test_path)
    if rejects_path:
        bad = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
        bad.filter(F.col("text").isNull()).write.mode("overwrite").parquet(rejects_path)
    _require_both_labels(train)
    model = ML.fit_pipeline(train)
    root = model_root.rstrip("/")
    version = ML.write_version(model, root)
    ML.score(ML.load_version(root, version), test).write.mode("overwrite").parquet(f"{root}/scores/{version}")
    scored = spark.read.parquet(f"{root}/scores/{version}")
    auc = M.roc_auc_exact(scored, "probability", "label").first().auc
    _publish_with_record(spark, root, version, origin, auc, train_path, test_path, holdout)
    return version, scored, auc


RECORD_SCHEMA = "version string, auc double, train string, test string, holdout int, origin string"


def _publish_with_record(spark: SparkSession, root: str, version: str, origin: str, auc: float,
                         train: str | None = None, test: str | None = None, holdout: int | None = None) -> None:
    record = F.struct(*map(F.lit, (version, float(auc), train, test, holdout, origin))).cast(f"struct<{RECORD_SCHEMA}>")
    spark.range(0, 1, 1, 1).select(record.alias("record")).select("record.*") \
        .write.mode("overwrite").parquet(f"{root}/records/{version}")
    ML.publish_version(root, version)


def _require_both_labels(train: DataFrame) -> None:
    labels = {r.label for r in train.filter(F.col("text").isNotNull()).select("label").distinct().collect()}
    if not {0, 1} <= labels:
        raise ValueError(f"train rows with text have only the labels {sorted(labels)}; hold out fewer rows")


def model_store(spark: SparkSession, root: str) -> str:
    """The model store of a data set: a stable folder under the shared folder, keyed by ``root``."""
    key = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/models/{key}"


def version_record(spark: SparkSession, model_root: str, version: str) -> Row:
    """AUC, dataset paths, hold-out and origin of a version that these jobs published."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{model_root.rstrip('/')}/records/{version}").first()


def trained(spark: SparkSession, root: str, k: int = P.DEFAULT_HOLDOUT) -> tuple[str, Row]:
    """Prepare data with hold-out ``k``, train and publish a new version; returns (model root, its record)."""
    run, model_root = new_run_dir(spark, "training"), model_store(spark, root)
    paths = write_training_data(spark, root, f"{run}/data", k=k)
    version, _, _ = train_model(spark, paths["train"], paths["test"], model_root, f"{run}/rejects", k)
    return model_root, version_record(spark, model_root, version)


def saved(spark: SparkSession, root: str, k: int = P.DEFAULT_HOLDOUT) -> tuple[str, Row]:
    """The version last trained on the data set's train split; trains one with hold-out ``k`` only if none exists.

    Versions that were retrained with messages or tuned lie in the same store, but scores and evaluations must
    not depend on which of those jobs ran before.
    """
    model_root = model_store(spark, root)
    for version in reversed(ML.published_versions(spark, model_root)):
        record = version_record(spark, model_root, version)
        if record.origin == "train":
            return model_root, record
    return trained(spark, root, k)


def saved_model(spark: SparkSession, root: str) -> PipelineModel:
    """The data set's saved model, loaded from storage."""
    model_root, record = saved(spark, root)
    return ML.load_version(model_root, record.version)


def train_toxicity_model(spark: SparkSession, root: str, k: int = P.DEFAULT_HOLDOUT) -> DataFrame:
    """Fit the classifier on train, score test (id, label, text, probability, prediction).

    ``k`` rows per label are held out as given; a small corpus needs a smaller one.
    """
    model_root, record = trained(spark, root, k)
    return spark.read.parquet(f"{model_root}/scores/{record.version}").select(
        "id", "label", "text", "probability", "prediction")


def fit_logistic_regression(spark: SparkSession, root: str, k: int = P.DEFAULT_HOLDOUT) -> DataFrame:
    """Fit on the train split; coefficient per feature bucket and the intercept (bucket -1)."""
    paths = write_training_data(spark, root, new_run_dir(spark, "training-data"), k=k)
    train = spark.read.parquet(paths["train"])
    _require_both_labels(train)
    return ML.coefficients(ML.fit_pipeline(train))


def retrain_with_messages(spark: SparkSession, root: str) -> DataFrame:
    """Retrain on the train rows plus the labelled messages received since, and compare on the test rows.

    A message adds a row per distinct (text, sentiment) that train doesn't have yet; texts of
    the test split are left out.  The retrained model becomes the newest version and the
    current one stays.
    """
    model_root, current = saved(spark, root)
    train, test = spark.read.parquet(current.train), spark.read.parquet(current.test)
    labelled = ingested(spark, root).filter(F.col("sentiment").isin(0, 1)) \
        .select(F.col("sentiment").alias("label"), "text").distinct()
    added = labelled.join(train.select("label", "text").distinct(), ["label", "text"], "left_anti") \
        .join(test.select("text").distinct(), "text", "left_anti")
    run = new_run_dir(spark, "retraining")
    train.unionByName(added, allowMissingColumns=True).write.parquet(f"{run}/train")
    version, _, _ = train_model(spark, f"{run}/train", current.test, model_root, holdout=current.holdout,
                                origin="retrain")
    n_test = test.filter(F.col("text").isNotNull()).count()
    rows = []
    for name, record in (("current", current), ("retrained", version_record(spark, model_root, version))):
        n_train = spark.read.parquet(record.train).filter(F.col("text").isNotNull()).count()
        rows.append((name, record.holdout, n_train, n_test, record.auc))
    return spark.createDataFrame(rows, "model string, holdout int, n_train bigint, n_test bigint, auc double")


def version_report(spark: SparkSession, model_root: str, test: DataFrame, scored: DataFrame) -> DataFrame:
    """Per published version: its AUC on ``test`` and the number of ``scored`` rows it produced.

    There are few versions, and each scores the test rows once; several do so at a time.
    """
    def scored_test(version: str) -> tuple[str, float]:
        probabilities = ML.score(ML.load_version(model_root, version), test)
        return version, M.roc_auc_exact(probabilities, "probability", "label").first().auc

    aucs = together(spark, *[functools.partial(scored_test, v) for v in ML.published_versions(spark, model_root)])
    counts = scored.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"))
    return spark.createDataFrame(aucs, "model_version string, auc double").join(counts, "model_version", "left") \
        .select("model_version", "auc", F.coalesce("n", F.lit(0)).cast("long").alias("n_scored"))


def evaluate(model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row: n_rows, AUC (ties half), accuracy, precision, recall and F1 of label 1.

    The scored rows are checkpointed to the shared folder, so the model runs
    once although the metrics read its output several times.
    """
    shared_dir(test.sparkSession)
    scored = ML.score(model, test).select("label", "probability", "prediction").checkpoint(eager=True)
    auc = M.roc_auc_exact(scored, "probability", "label").first().auc
    return M.classification_metrics(scored).select(
        "n_rows", F.lit(float(auc)).alias("auc"), "accuracy", "precision", "recall", "f1")


def evaluate_saved_model(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP,
                         k: int = P.DEFAULT_HOLDOUT) -> DataFrame:
    """Reload the saved classifier from storage and evaluate it on the test split (cap, k)."""
    model = saved_model(spark, root)
    _, _, test = split_corpus(spark, root, cap, k)
    return evaluate(model, test)


def save_reload_model(spark: SparkSession, root: str, k: int = P.DEFAULT_HOLDOUT) -> DataFrame:
    """Probabilities of the fitted model and of the same model saved and loaded back in a fresh session."""
    run = new_run_dir(spark, "save-reload")
    paths = write_training_data(spark, root, f"{run}/data", k=k)
    train = spark.read.parquet(paths["train"])
    _require_both_labels(train)
    fitted = ML.fit_pipeline(train)
    ML.save_model(fitted, f"{run}/model")
    ML.save_model(fitted, f"{run}/model")
    loaded = ML.load_model(f"{run}/model", spark.newSession())
    test = spark.read.parquet(paths["test"])
    first = ML.score(fitted, test).withColumnRenamed("probability", "probability_fitted").drop("prediction")
    both = ML.score(loaded, first).withColumnRenamed("probability", "probability_loaded")
    return both.select("id", "label", "text", "probability_fitted", "probability_loaded")


def score_table(spark: SparkSession, root: str) -> DataFrame:
    """Score every published-table row with text using the saved classifier."""
    model = saved_model(spark, root)
    table = published_corpus(spark, root)
    return ML.score(model, table, "tweet").select("_c0", "sentiment", "tweet", "probability", "prediction")


def score_message_log_batch(spark: SparkSession, root: str) -> DataFrame:
    """Score every valid landed message in one batch (the streaming scorer's back-fill)."""
    model = saved_model(spark, root)
    rows = ingested(spark, root).select("partition", "offset", "id", "text", "sentiment")
    scored = ML.score(model, rows)
    return scored.select("partition", "offset", "id", "text", "sentiment", "probability",
                         F.col("prediction").cast("int").alias("prediction"))


def false_alarms_by_author_group(spark: SparkSession, root: str) -> DataFrame:
    """How often the classifier flags positive posts as toxic, per country and age band of the authors."""
    posts = polarity(spark, root).filter((F.col("sentiment") == "positive") & F.col("text").isNotNull()) \
        .select("textID", "text", "country", "age_of_user").dropDuplicates(["textID"])
    groups = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in ("country", "age_of_user")])
    return ML.score(saved_model(spark, root), posts).select("prediction", F.inline(groups)) \
        .groupBy("attribute", "value") \
        .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("prediction").cast("long").alias("n_flagged")) \
        .withColumn("flagged_share", F.col("n_flagged") / F.col("n_posts"))


def _folded_corpus(spark: SparkSession, root: str, cap: int, folds: int) -> DataFrame:
    """The corpus rows with text and their fold, stored for the passes to come."""
    path = new_run_dir(spark, "folds") + "/corpus"
    rows = build_corpus(spark, root, cap).filter(F.col("text").isNotNull())
    rows.withColumn("fold", TU.fold_of(F.col("text"), folds)).write.parquet(path)
    return spark.read.parquet(path)


def tune_classifier(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP, folds: int = 3,
                    widths: tuple[int, ...] = (10_000, 100_000), penalties: tuple[float, ...] = (0.0, 0.001, 0.01)) -> DataFrame:
    """Compare feature widths and penalties by cross-validation on the corpus, fit the best one on all of it and save that.

    One row per setting and fold with the AUC of the fold, which neither the model nor its feature weights saw.
    """
    corpus = _folded_corpus(spark, root, cap, folds)
    found = TU.cross_validation(corpus, widths, penalties)
    width, penalty = next((f[0], f[1]) for f in found if f[-1])
    mean = sum(f[5] for f in found if f[-1]) / sum(f[-1] for f in found)
    model_root = model_store(spark, root)
    version = ML.write_version(ML.fit_pipeline(corpus, num_features=width, regParam=penalty), model_root)
    _publish_with_record(spark, model_root, version, "tuned", mean)
    return spark.createDataFrame(found, "n_buckets int, penalty double, fold int, n_train bigint, n_test bigint, auc double, best boolean")


def suspect_labels(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP, folds: int = 5, penalty: float = 0.01,
                   limit: float = 0.1) -> DataFrame:
    """Corpus rows with the probability that a classifier which never saw their text gives their label.

    Rows whose label gets less than ``limit`` are probably mislabelled.
    """
    scores = TU.held_out_scores(_folded_corpus(spark, root, cap, folds), DEFAULT_BUCKETS, [penalty])
    rows = functools.reduce(DataFrame.unionAll, scores.values())
    own = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return rows.select("id", "label", "text", "fold", own.alias("label_probability"), (own < limit).alias("suspect"))


def explain_predictions(spark: SparkSession, root: str) -> DataFrame:
    """How much each word of a message added to or took from its score, and the model's intercept per message.

    A record's contributions add up to the log-odds of label 1.
    """
    model = saved_model(spark, root)
    return ML.explain(model, ingested(spark, root).select("partition", "offset", "text"))


def queue_for_annotation(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """The k unlabelled posts about whose toxicity the classifier is least sure, for annotators to vote on next."""
    ensure_settings(spark, k)
    texts = polarity(spark, root).filter(F.col("text").isNotNull()).groupBy("text").agg(
        F.max(F.coalesce(F.col("sentiment") == "positive", F.lit(False))).alias("labelled"))
    voted = annotated(spark, root).select(F.col("tweet").alias("text"))
    open_texts = texts.filter(~F.col("labelled") & ~is_blank(F.col("text"))).select("text").join(voted, "text", "left_anti")
    scored = ML.score(saved_model(spark, root), open_texts).withColumn("distance", F.abs(F.col("probability") - 0.5))
    return first_n_per_group(scored, [], [F.col("distance"), F.col("text")], k, "rank").select(
        F.col("rank").cast("int").alias("rank"), "text", "probability")
