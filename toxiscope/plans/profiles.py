"""Source profiles and audits: class counts, label values, vote checks, text checks.

Each ``*_SQL`` constant states the same result in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxiscope.functions.text import SEPARATOR_CLASS
from toxiscope.operators import prepare as P
from toxiscope.operators import profiles as R
from toxiscope.plans.preparation import MERGED_SQL, SPLIT_SQL, split_corpus
from toxiscope.session import ensure_settings, new_run_dir
from toxiscope.sources.tables import annotated, polarity, published_corpus

_SEP = SEPARATOR_CLASS

# Plain-SQL tokenizer: lower-case, drop trailing separators, split at each separator.
TOKENS_SQL_TEMPLATE = (
    "(CASE WHEN {t} IS NULL THEN NULL WHEN {t} = '' THEN [''] "
    "WHEN regexp_replace(lower({t}), '" + _SEP + "+$', '') = '' THEN []::VARCHAR[] "
    "ELSE regexp_split_to_array(regexp_replace(lower({t}), '" + _SEP + "+$', ''), '" + _SEP + "') END)"
)


def tokens_sql(col: str) -> str:
    return TOKENS_SQL_TEMPLATE.format(t=col)


CLASS_COUNTS_SQL = """
SELECT l::INTEGER AS label, (SELECT count(*) FROM annotated WHERE "class" = l)::BIGINT AS n
FROM (VALUES (0), (1), (2)) v(l)
"""

CLASS_GROUP_COUNTS_SQL = """
SELECT 'negative' AS grp, count(*) FILTER (WHERE "class" IN (1, 2))::BIGINT AS n FROM annotated
UNION ALL
SELECT 'positive', count(*) FILTER (WHERE "class" = 0)::BIGINT FROM annotated
"""

ANNOTATED_PROBLEMS_SQL = """
SELECT *, CASE WHEN "class" IS NULL THEN 'no_class' WHEN "class" NOT IN (0, 1, 2) THEN 'bad_class'
               WHEN tweet IS NULL THEN 'no_text' END AS problem
FROM annotated
"""

POLARITY_PROBLEMS_SQL = """
SELECT textID, text, sentiment,
       CASE WHEN sentiment IS NULL THEN 'no_sentiment'
            WHEN sentiment NOT IN ('positive', 'neutral', 'negative') THEN 'bad_sentiment'
            WHEN text IS NULL THEN 'no_text' END AS problem
FROM polarity
"""

VOTE_AUDIT_SQL = """
SELECT * FROM (
  SELECT _c0, "count", hate_speech, offensive_language, neither, "class",
    CASE WHEN "class" IS NULL OR "class" NOT IN (0, 1, 2) THEN 'class_invalid'
         WHEN "count" IS NULL OR hate_speech IS NULL OR offensive_language IS NULL OR neither IS NULL
           THEN 'vote_null'
         WHEN hate_speech + offensive_language + neither <> "count" THEN 'count_mismatch'
         WHEN (CASE "class" WHEN 0 THEN hate_speech WHEN 1 THEN offensive_language ELSE neither END)
              < greatest(hate_speech, offensive_language, neither) THEN 'class_mismatch' END AS issue
  FROM annotated) WHERE issue IS NOT NULL
"""

VOTE_AGREEMENT_SQL = """
SELECT "class", count(*)::BIGINT AS n_rows, avg(v / "count") AS mean_agreement,
       count(*) FILTER (WHERE v = "count")::BIGINT AS n_unanimous
FROM (SELECT "class", "count",
             CASE "class" WHEN 0 THEN hate_speech WHEN 1 THEN offensive_language ELSE neither END AS v
      FROM annotated
      WHERE "class" IN (0, 1, 2) AND "count" > 0 AND hate_speech IS NOT NULL
        AND offensive_language IS NOT NULL AND neither IS NOT NULL)
GROUP BY "class"
"""

TEXT_LENGTH_PROFILE_SQL = f"""
SELECT "class", count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE tweet IS NULL)::BIGINT AS n_null_text,
       min(length(tweet))::INTEGER AS min_chars, max(length(tweet))::INTEGER AS max_chars,
       avg(length(tweet)) AS avg_chars, avg(len({tokens_sql('tweet')})) AS avg_tokens
FROM annotated GROUP BY "class"
"""

UNUSABLE_TEXTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source, CAST({ref} AS VARCHAR) AS ref,
       CASE WHEN {t} IS NULL THEN 'null_text' ELSE 'blank_text' END AS reason
FROM {name} WHERE {t} IS NULL OR regexp_full_match({t}, '{_SEP}*')"""
    for name, ref, t in (("annotated", "_c0", "tweet"), ("polarity", "textID", "text"),
                         ("published_corpus", "_c0", "tweet")))

LABEL_VALUE_PROFILE_SQL = """
SELECT 'annotated' AS source, CAST("class" AS VARCHAR) AS raw_value, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE "class" IN (0, 1, 2))::BIGINT AS kept
FROM annotated GROUP BY "class"
UNION ALL
SELECT 'polarity', sentiment, count(*)::BIGINT,
       count(*) FILTER (WHERE sentiment IS NOT NULL AND sentiment NOT IN ('neutral', 'negative')
         AND (CASE WHEN sentiment = 'positive' THEN 0 ELSE TRY_CAST(trim(sentiment) AS INTEGER) END)
             IN (0, 1, 2))::BIGINT
FROM polarity GROUP BY sentiment
"""

CONFLICTING_TEXTS_SQL = f"""
SELECT text, count(*) FILTER (WHERE label = 0)::BIGINT AS n_label0,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_label1
FROM ({MERGED_SQL}) WHERE text IS NOT NULL AND label IN (0, 1)
GROUP BY text HAVING n_label0 > 0 AND n_label1 > 0
"""

SPLIT_LEAKAGE_SQL = f"""
WITH s AS ({SPLIT_SQL})
SELECT text, count(*) FILTER (WHERE split = 'train')::BIGINT AS n_train,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS n_test
FROM s WHERE text IS NOT NULL GROUP BY text HAVING n_train > 0 AND n_test > 0
"""

_KEY_SQL = ("trim(regexp_replace(regexp_replace(regexp_replace(lower({t}), '" + R.RETWEET_PREFIX + "', ''), '"
            + R.TRAILING_MARKS + "', ''), '" + R.SEPARATOR_RUN + "', ' ', 'g'), ' ')")

NEAR_DUPLICATES_SQL = f"""
WITH t AS (SELECT tweet AS text FROM annotated UNION ALL SELECT text FROM polarity),
k AS (SELECT {_KEY_SQL.format(t='text')} AS key, text FROM t WHERE text IS NOT NULL)
SELECT key, count(DISTINCT text)::BIGINT AS n_variants, count(*)::BIGINT AS n_rows
FROM k GROUP BY key HAVING count(DISTINCT text) >= 2
"""

CORPUS_TABLE_SUMMARY_SQL = """
WITH r AS (SELECT _c0, sentiment, tweet, count(*) AS c FROM published_corpus GROUP BY ALL)
SELECT sentiment, sum(c)::BIGINT AS n_rows, count(DISTINCT tweet)::BIGINT AS n_distinct_texts,
       coalesce(sum(c) FILTER (WHERE tweet IS NULL), 0)::BIGINT AS n_null_texts,
       (sum(c) - count(*))::BIGINT AS n_extra_copies
FROM r GROUP BY sentiment
"""



def class_counts(spark: SparkSession, root: str, classes=(0, 1, 2)) -> DataFrame:
    """Annotated rows per listed class (0 for an empty class)."""
    ensure_settings(spark)
    return R.class_counts(annotated(spark, root), "class", classes)


def class_group_counts(spark: SparkSession, root: str, groups=None) -> DataFrame:
    """Annotated rows per class group (negative = 1 and 2, positive = 0)."""
    ensure_settings(spark)
    return R.class_group_counts(annotated(spark, root), "class", groups)


def load_annotated_source(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Annotated rows with a ``problem`` flag; flagged rows also go to a quarantine dataset."""
    ensure_settings(spark)
    flagged = R.annotated_problem(annotated(spark, root))
    quarantine = quarantine or new_run_dir(spark, "quarantine-annotated")
    flagged.filter(F.col("problem").isNotNull()).write.mode("overwrite").parquet(quarantine)
    return flagged


def load_polarity_source(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Polarity rows with a ``problem`` flag; flagged rows also go to a quarantine dataset."""
    ensure_settings(spark)
    flagged = R.polarity_problem(polarity(spark, root).select("textID", "text", "sentiment"))
    quarantine = quarantine or new_run_dir(spark, "quarantine-polarity")
    flagged.filter(F.col("problem").isNotNull()).write.mode("overwrite").parquet(quarantine)
    return flagged


def annotation_vote_audit(spark: SparkSession, root: str) -> DataFrame:
    """Annotated rows whose class and votes disagree, first issue only."""
    ensure_settings(spark)
    return R.vote_audit(annotated(spark, root))


def vote_agreement_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per class: mean annotator agreement with the assigned class and unanimous rows."""
    ensure_settings(spark)
    return R.vote_agreement(annotated(spark, root))


def class_text_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per class: rows, NULL texts and text lengths in code points and tokens."""
    ensure_settings(spark)
    return R.text_length_profile(annotated(spark, root))


def reject_unusable_texts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the three text tables whose text is NULL, empty or separators only."""
    ensure_settings(spark)
    a, p, t = annotated(spark, root), polarity(spark, root), published_corpus(spark, root)
    return R.unusable_texts([
        ("annotated", a, F.col("_c0"), F.col("tweet")),
        ("polarity", p, F.col("textID"), F.col("text")),
        ("published_corpus", t, F.col("_c0"), F.col("tweet")),
    ])


def label_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw label values of both sources with counts and the rows the corpus keeps."""
    ensure_settings(spark)
    return R.label_value_profile(annotated(spark, root), polarity(spark, root))


def conflicting_label_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts that occur under label 0 and label 1 in the merged corpus input."""
    ensure_settings(spark)
    return R.labels_of_text(P.merge_sources(annotated(spark, root), polarity(spark, root)))


def split_leakage_check(spark: SparkSession, root: str) -> DataFrame:
    """Texts found in both the train and the test split."""
    _, train, test = split_corpus(spark, root)
    return R.shared_texts(train, test)


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Different texts of both labelled sources that are the same post up to case, retweet prefix and marks."""
    ensure_settings(spark)
    texts = annotated(spark, root).select(F.col("tweet").alias("text")).unionByName(
        polarity(spark, root).select("text"))
    return R.near_duplicate_texts(texts)


def published_corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sentiment: rows, distinct texts, NULL texts and extra whole-row copies."""
    ensure_settings(spark)
    return R.corpus_table_summary(published_corpus(spark, root))

