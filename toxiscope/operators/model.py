"""The text classifier: an MLlib pipeline of tokenizer, stop words, hashing, IDF and logistic regression.

Models are saved as versions: each fit goes to a new folder and becomes
visible only when a publication marker is written after the save finished,
so readers never load a half-written model and old versions stay intact.
"""

from __future__ import annotations

import functools
import time
import uuid

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxiscope.functions.hashing import DEFAULT_BUCKETS, with_bucket_counts
from toxiscope.operators.features import filtered_tokens
from toxiscope.session import new_run_dir

# Logistic-regression settings: no penalty, 100 iterations, tolerance 1e-6,
# intercept, standardised features (MLlib's defaults, stated explicitly).
LR_DEFAULTS = {"regParam": 0.0, "elasticNetParam": 0.0, "maxIter": 100, "tol": 1e-6,
               "fitIntercept": True, "standardization": True, "threshold": 0.5}
FEATURE_COLUMNS = ("words", "filtered", "rawFeatures", "features", "rawPrediction", "probability", "prediction")


def build_pipeline(text_col: str = "text", label_col: str = "label",
                   num_features: int = DEFAULT_BUCKETS, **lr_params) -> Pipeline:
    """The five-stage classifier pipeline."""
    params = {**LR_DEFAULTS, **lr_params}
    return Pipeline(stages=[
        Tokenizer(inputCol=text_col, outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="filtered"),
        HashingTF(inputCol="filtered", outputCol="rawFeatures", numFeatures=num_features),
        IDF(inputCol="rawFeatures", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label_col, **params),
    ])


def split_rejects(df: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(usable rows, rows with NULL text); the tokenizer cannot take NULL."""
    return df.filter(F.col(text_col).isNotNull()), df.filter(F.col(text_col).isNull())


# Training rows per partition: each optimiser iteration is one pass with a
# task per partition, so small data gets few partitions and large data a few per core.
# A pass over so many rows takes about as long as starting its task, and one partition needs no second stage.
ROWS_PER_PARTITION = 20_000


def fit_pipeline(train: DataFrame, text_col: str = "text", label_col: str = "label",
                 num_features: int = DEFAULT_BUCKETS, **lr_params) -> PipelineModel:
    """Fit on rows with text.  Texts are split and hashed once; their term counts are persisted for the later passes."""
    rows = train.filter(F.col(text_col).isNotNull()).withColumn(label_col, F.col(label_col).cast("double"))
    n = rows.count()
    most = 4 * train.sparkSession.sparkContext.defaultParallelism
    rows = rows.repartition(min(most, max(1, -(-n // ROWS_PER_PARTITION))))
    *hashing, idf, regression = build_pipeline(text_col, label_col, num_features, **lr_params).getStages()
    counts = PipelineModel(hashing).transform(rows).select(label_col, idf.getInputCol())
    counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights = idf.fit(counts)
        return PipelineModel([*hashing, weights, regression.fit(weights.transform(counts))])
    finally:
        counts.unpersist()


def score(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Input columns plus ``probability`` of label 1 and ``prediction`` (1.0 when above 0.5).

    Rows with NULL text are left out.  The model reads its text from a
    ``text`` column; another ``text_col`` is presented to it under that name.
    """
    rows = df.filter(F.col(text_col).isNotNull())
    model_text = model.stages[0].getInputCol()
    if text_col != model_text:
        rows = rows.withColumn(model_text, F.col(text_col))
    out = model.transform(rows)
    p1 = vector_to_array(F.col("probability")).getItem(1)
    keep = [F.col(c) for c in df.columns]
    return out.select(*keep, p1.alias("probability"),
                      F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def coefficients(model: PipelineModel) -> DataFrame:
    """One row per feature bucket with its coefficient, plus bucket -1 for the intercept.

    The coefficient vector has the hashing width, a size fixed by the model.
    """
    lr = model.stages[-1]
    spark = SparkSession.getActiveSession()
    coef = lr.coefficients.toArray().tolist()
    rows = [(i, float(c)) for i, c in enumerate(coef)] + [(-1, float(lr.intercept))]
    return spark.createDataFrame(rows, "bucket int, coefficient double")


#: Words whose weights every task gets.  Each other word makes up less than one in this many of all.
FREQUENT_WORDS = 10_000


def word_weights(model: PipelineModel, words: DataFrame) -> DataFrame:
    """Distinct ``words`` (token), in how many rows each is, and what one occurrence adds to the log-odds of label 1: idf times coefficient.

    A word shares its weight with all others in its hash bucket; one whose bucket no training text used weighs 0.
    """
    hashing, idf, regression = model.stages[2:]
    both = idf.idf.toArray() * regression.coefficients.toArray()
    both[np.array(idf.docFreq) == 0] = 0.0
    distinct = words.groupBy("token").agg(F.count(F.lit(1)).alias("n_uses")).withColumn("_tokens", F.array("token"))
    buckets = with_bucket_counts(distinct, "_tokens", hashing.getNumFeatures())
    weights = words.sparkSession.createDataFrame(list(enumerate(both.tolist())), "bucket int, weight double")
    return buckets.select("token", "n_uses", F.col("bucket_counts")[0]["bucket"].alias("bucket")) \
        .join(F.broadcast(weights), "bucket").select("token", "n_uses", "weight")


def _word_counts(tokens: Column) -> Column:
    """Distinct words of an array as ``array<struct<token, n>>``."""
    def of_sorted(words):
        # One past the last place of each word.
        ends = F.filter(F.transform(words, lambda w, i: F.when((i + 1 == F.size(words)) | (w != F.get(words, i + 1)), i + 1)),
                        lambda end: end.isNotNull())
        return F.transform(F.array(ends), lambda at: F.transform(at, lambda end, i: F.struct(
            F.get(words, end - 1).alias("token"), (end - F.coalesce(F.get(at, i - 1), F.lit(0))).alias("n"))))[0]

    return F.transform(F.array(F.array_sort(tokens)), of_sorted)[0]


def explain(model: PipelineModel, rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Per row and distinct word: its count and what it adds to the row's log-odds; one more row has the intercept.

    Returns the other input columns with token, n and contribution; token and n are NULL with the intercept.
    Rows with NULL text are left out.  Words are counted within their row and stored in the shared folder.  Only rare
    words are then brought together by word, so that no task gets all rows with a frequent one.
    """
    spark, keys = rows.sparkSession, [c for c in rows.columns if c != text_col]
    path = new_run_dir(spark, "explained") + "/words"
    texts = rows.filter(F.col(text_col).isNotNull()).groupBy(*keys).agg(F.collect_list(text_col).alias("_texts"))
    texts.select(*keys, F.size("_texts").alias("_rows"), _word_counts(F.flatten(F.transform("_texts", filtered_tokens))).alias("_words")) \
        .write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.select(*keys, F.inline("_words"))
    weights = word_weights(model, counts).checkpoint()
    frequent = weights.orderBy(F.desc("n_uses"), "token").limit(FREQUENT_WORDS).select("token", "weight")
    weighed = counts.join(F.broadcast(frequent), "token", "left")
    rare = weighed.filter(F.col("weight").isNull()).drop("weight").join(weights.select("token", "weight"), "token")
    shares = weighed.filter(F.col("weight").isNotNull()).unionByName(rare).select(
        *keys, "token", "n", (F.col("n") * F.col("weight")).alias("contribution"))
    intercept = F.explode(F.array_repeat(F.lit(float(model.stages[-1].intercept)), F.col("_rows"))).alias("contribution")
    return shares.unionByName(stored.select(*keys, F.lit(None).cast("string").alias("token"), F.lit(None).cast("int").alias("n"), intercept))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_version(model: PipelineModel, model_root: str) -> str:
    """Save to a new version folder that readers don't see yet; returns the version name."""
    version = f"v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"
    model.write().overwrite().save(f"{model_root.rstrip('/')}/versions/{version}")
    return version


def publish_version(model_root: str, version: str) -> None:
    """Show a written version to readers by its marker."""
    fs, marker = _fs(SparkSession.active(), f"{model_root.rstrip('/')}/published/{version}")
    fs.create(marker, False).close()


def save_version(model: PipelineModel, model_root: str) -> str:
    """Write a new version and publish it; returns the version name."""
    version = write_version(model, model_root)
    publish_version(model_root, version)
    return version


def save_model(model: PipelineModel, path: str) -> None:
    """Save the whole pipeline to ``path``, replacing what is there."""
    model.write().overwrite().save(path)


def load_model(path: str, session: SparkSession | None = None) -> PipelineModel:
    """Load a saved pipeline from storage, in the active session or the given one."""
    reader = PipelineModel.read()
    return (reader.session(session) if session else reader).load(path)


def published_versions(spark: SparkSession, model_root: str) -> list[str]:
    """The published versions under ``model_root``, oldest first."""
    fs, folder = _fs(spark, f"{model_root.rstrip('/')}/published")
    return sorted(st.getPath().getName() for st in fs.listStatus(folder)) if fs.exists(folder) else []


def latest_version(spark: SparkSession, model_root: str) -> str | None:
    """The newest published version under ``model_root``, or None."""
    return max(published_versions(spark, model_root), default=None)


def load_version(model_root: str, version: str) -> PipelineModel:
    """A written version, loaded once per application: a version never changes."""
    return _loaded(f"{model_root.rstrip('/')}/versions/{version}", SparkSession.active().sparkContext.applicationId)


@functools.lru_cache(maxsize=8)
def _loaded(path: str, application: str) -> PipelineModel:
    return PipelineModel.load(path)
