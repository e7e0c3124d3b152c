"""Feature-stage jobs over the labelled sources: tokens, stop words, hashing, IDF, TF-IDF.

The ``*_SQL`` constants state the token-level results in plain SQL (DuckDB);
hashed results are checked against MLlib's own stages instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxiscope.functions.hashing import DEFAULT_BUCKETS
from toxiscope.functions.text import stop_words_sql_list
from toxiscope.operators import features as X
from toxiscope.operators import prepare as P
from toxiscope.operators.features import filtered_tokens
from toxiscope.plans.messages import INGESTED_SQL, ingested
from toxiscope.plans.preparation import CORPUS_SQL, build_corpus, split_corpus
from toxiscope.plans.profiles import tokens_sql
from toxiscope.session import ensure_settings, shared_dir
from toxiscope.sources.tables import annotated, polarity

TOKENS_SQL = f"SELECT _c0, {tokens_sql('tweet')} AS tokens FROM annotated WHERE tweet IS NOT NULL"

FILTERED_TOKENS_SQL = f"""
SELECT _c0, list_filter({tokens_sql('tweet')}, lambda x: NOT list_contains({stop_words_sql_list()}, lower(x)))
       AS filtered
FROM annotated WHERE tweet IS NOT NULL
"""

TOP_TERMS_SQL = f"""
WITH toks AS (
  SELECT label, unnest(list_distinct(list_filter({tokens_sql('text')},
         lambda x: NOT list_contains({stop_words_sql_list()}, lower(x))))) AS token
  FROM ({CORPUS_SQL}) WHERE text IS NOT NULL),
freq AS (SELECT label, token, count(*)::BIGINT AS doc_freq FROM toks WHERE token <> '' GROUP BY ALL)
SELECT label, rank, token, doc_freq FROM (
  SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY doc_freq DESC, token) AS INTEGER) AS rank,
         token, doc_freq FROM freq) WHERE rank <= 20
"""

MESSAGE_DRIFT_SQL = f"""
WITH texts AS (
  SELECT NULL::DATE AS day, row_number() OVER () AS i, text FROM ({CORPUS_SQL}) WHERE text IS NOT NULL
  UNION ALL SELECT record_time::DATE, row_number() OVER (), text FROM ({INGESTED_SQL})),
tokens AS (
  SELECT day, unnest(list_distinct(list_filter({tokens_sql('text')},
         lambda x: x <> '' AND NOT list_contains({stop_words_sql_list()}, lower(x))))) AS token FROM texts),
counts AS (SELECT day, token, count(*)::DOUBLE AS k FROM tokens GROUP BY ALL),
days AS (SELECT day, count(*) AS n, (SELECT count(*) FROM texts WHERE day IS NULL)::DOUBLE AS m FROM texts WHERE day IS NOT NULL GROUP BY day),
pairs AS (
  SELECT days.day, n, m, t.token, coalesce(c.k, 0) AS a, coalesce(d.k, 0) AS b, (a + b) / (m + n) AS p
  FROM days CROSS JOIN (SELECT DISTINCT token FROM counts) t
  LEFT JOIN counts c ON c.day IS NULL AND c.token = t.token LEFT JOIN counts d ON d.day = days.day AND d.token = t.token),
tested AS (
  SELECT *, (b / n - a / m) / sqrt(p * (1 - p) * (1 / m + 1 / n)) AS z FROM pairs
  WHERE p > 0 AND a + b < m + n AND (a + b) * least(m, n) >= 10 * (m + n))
SELECT *, len(shifted_tokens) > 0 AS alarm FROM (SELECT day, n AS n_messages, (SELECT count(*) FROM tested t WHERE t.day = days.day) AS n_tested,
       coalesce((SELECT list(token ORDER BY token) FROM tested t WHERE t.day = days.day AND abs(z) > 5), []) AS shifted_tokens
FROM days)
"""


def tokenize_texts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every annotated post with text."""
    ensure_settings(spark)
    return X.tokenize(annotated(spark, root), "tweet").select("_c0", "tokens")


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every annotated post with the default English stop words removed."""
    ensure_settings(spark)
    a = annotated(spark, root).filter(F.col("tweet").isNotNull())
    return a.select("_c0", filtered_tokens(F.col("tweet")).alias("filtered"))


def hashed_term_counts(spark: SparkSession, root: str, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per annotated post and hashed bucket: the number of its filtered tokens there."""
    ensure_settings(spark)
    return X.hashed_term_counts(annotated(spark, root), "_c0", "tweet", num_buckets)


def idf_weights(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP,
                k: int = P.DEFAULT_HOLDOUT) -> DataFrame:
    """IDF of every bucket fitted on the train split only."""
    _, train, _ = split_corpus(spark, root, cap, k)
    return X.idf_weights(train, "text")


def tfidf_vectors(spark: SparkSession, root: str, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """TF-IDF weights of every annotated post, IDF fitted on the same posts.

    The term counts are checkpointed to the shared folder, so each text is hashed once.
    """
    ensure_settings(spark)
    shared_dir(spark)
    a = annotated(spark, root)
    counts = X.hashed_term_counts(a, "_c0", "tweet", num_buckets).checkpoint()
    idf = X.idf_of_counts(counts, a.filter(F.col("tweet").isNotNull()).count(), num_buckets)
    return X.tfidf(counts, idf).select("_c0", "bucket", "n", "weight")


def hash_bucket_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Buckets shared by different filtered tokens of both labelled sources."""
    ensure_settings(spark)
    texts = annotated(spark, root).select(F.col("tweet").alias("text")).unionByName(
        polarity(spark, root).select("text"))
    return X.hash_bucket_collisions(texts, "text")


def top_terms_per_class(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP, k: int = 20) -> DataFrame:
    """The k tokens found in the most corpus rows of each label."""
    corpus = P.build_corpus(annotated(spark, root), polarity(spark, root), cap)
    return X.top_terms_per_label(corpus, k)


def approx_token_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile token counts per annotated class."""
    ensure_settings(spark)
    a = annotated(spark, root).filter(F.col("class").isin(0, 1, 2))
    return X.token_count_quantiles(a, "class", "tweet").select(
        F.col("class").cast("int"), F.col("q").cast("double"), F.col("tokens").cast("long"))


def message_drift_alarm(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP, limit: float = 5.0) -> DataFrame:
    """Day by day, whether messages use words so differently from the training texts that the model should be retrained."""
    ensure_settings(spark)
    messages = ingested(spark, root).select(F.to_date("record_time").alias("day"), "text")
    return X.word_drift(build_corpus(spark, root, cap), messages, limit)
