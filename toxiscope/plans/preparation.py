"""Corpus preparation jobs: normalise, merge, cap, rank, split, preview and write.

Each ``*_SQL`` constant states the same result in plain SQL over the source
tables (DuckDB dialect) and is used as an independent check of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxiscope.operators import prepare as P
from toxiscope.operators.profiles import class_counts
from toxiscope.schemas import SOURCES
from toxiscope.session import ensure_settings, new_run_dir, shared_dir
from toxiscope.sources.csv import csv_scan
from toxiscope.sources.tables import annotated, polarity, published_corpus, table_path

# Shared SQL building blocks: the merged corpus input and the capped corpus.
MERGED_SQL = """
SELECT _c0 AS id, CASE WHEN "class" = 2 THEN 1 ELSE "class" END AS label, tweet AS text FROM annotated
UNION ALL
SELECT NULL::BIGINT AS id,
       CASE WHEN sentiment = 'positive' THEN 0 ELSE TRY_CAST(trim(sentiment) AS INTEGER) END AS label,
       text
FROM polarity WHERE sentiment IS NOT NULL AND sentiment NOT IN ('neutral', 'negative')
"""

CORPUS_SQL = f"""
SELECT id, label, text FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY text NULLS FIRST, id NULLS FIRST) AS rn
  FROM ({MERGED_SQL}) WHERE label IN (0, 1)
) WHERE rn <= 10000
"""

SPLIT_SQL = f"""
WITH corpus AS ({CORPUS_SQL}),
test AS (
  SELECT id, label, text FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY text NULLS FIRST, id NULLS FIRST) AS rn
    FROM corpus) WHERE rn <= 3000),
train AS (SELECT * FROM corpus EXCEPT SELECT * FROM test)
SELECT 'test' AS split, * FROM test UNION ALL SELECT 'train' AS split, * FROM train
"""

NORMALIZED_ANNOTATED_SQL = 'SELECT _c0 AS id, "class" AS label, tweet AS text FROM annotated'

NORMALIZED_POLARITY_SQL = """
SELECT NULL::BIGINT AS id,
       CASE WHEN sentiment = 'positive' THEN 0 ELSE TRY_CAST(trim(sentiment) AS INTEGER) END AS label,
       text
FROM polarity WHERE sentiment IS NOT NULL AND sentiment NOT IN ('neutral', 'negative')
"""

MERGED_SOURCES_SQL = MERGED_SQL

RANKED_MERGED_SQL = f"""
SELECT id, label, text,
       row_number() OVER (PARTITION BY label ORDER BY text NULLS FIRST, id NULLS FIRST) AS rank
FROM ({MERGED_SQL})
"""

CAPPED_TABLE_SQL = """
SELECT id, label, text FROM (
  SELECT _c0 AS id, sentiment AS label, tweet AS text,
         row_number() OVER (PARTITION BY sentiment ORDER BY tweet NULLS FIRST, _c0 NULLS FIRST) AS rn
  FROM published_corpus WHERE sentiment IN (0, 1)
) WHERE rn <= 10000
"""

TABLE_SPLIT_SQL = """
WITH rows AS (SELECT _c0 AS id, sentiment AS label, tweet AS text FROM published_corpus
              WHERE sentiment IN (0, 1)),
test AS (
  SELECT id, label, text FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY text NULLS FIRST, id NULLS FIRST) AS rn
    FROM rows) WHERE rn <= 3000),
train AS (SELECT * FROM rows EXCEPT SELECT * FROM test)
SELECT 'test' AS split, * FROM test UNION ALL SELECT 'train' AS split, * FROM train
"""

TABLE_ROWS_NOT_IN_CORPUS_SQL = f"""
SELECT _c0, sentiment, tweet FROM published_corpus
EXCEPT
SELECT CAST(id AS VARCHAR), label, text FROM ({CORPUS_SQL})
"""

TABLE_DRIFT_SQL = f"""
WITH t AS (SELECT _c0, sentiment, tweet, count(*) AS n FROM published_corpus GROUP BY ALL),
f AS (SELECT CAST(id AS VARCHAR) AS _c0, label AS sentiment, text AS tweet, count(*) AS n
      FROM ({CORPUS_SQL}) GROUP BY ALL)
SELECT COALESCE(t._c0, f._c0) AS _c0, COALESCE(t.sentiment, f.sentiment) AS sentiment,
       COALESCE(t.tweet, f.tweet) AS tweet,
       COALESCE(t.n, 0)::BIGINT AS n_table, COALESCE(f.n, 0)::BIGINT AS n_fresh
FROM t FULL OUTER JOIN f
  ON t._c0 IS NOT DISTINCT FROM f._c0 AND t.sentiment IS NOT DISTINCT FROM f.sentiment
 AND t.tweet IS NOT DISTINCT FROM f.tweet
WHERE COALESCE(t.n, 0) <> COALESCE(f.n, 0)
"""

TOP_ROWS_PER_CLASS_SQL = """
SELECT _c0, "class", tweet, pos FROM (
  SELECT _c0, "class", tweet,
         row_number() OVER (PARTITION BY "class" ORDER BY tweet NULLS FIRST, _c0) AS pos
  FROM annotated) WHERE pos <= 3000
"""

CORPUS_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY text NULLS FIRST, label NULLS FIRST, id NULLS FIRST) AS INTEGER) AS pos,
       id, label, text
FROM ({CORPUS_SQL})
ORDER BY text NULLS FIRST, label NULLS FIRST, id NULLS FIRST LIMIT 10
"""

SEEDED_SPLIT_SQL = f"""
WITH corpus AS (SELECT *, md5('42' || ':' || COALESCE(text, '') || ':' || COALESCE(CAST(id AS VARCHAR), ''))
                          AS k FROM ({CORPUS_SQL})),
test AS (SELECT id, label, text FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY k) AS rn FROM corpus) WHERE rn <= 3000),
train AS (SELECT id, label, text FROM corpus EXCEPT SELECT * FROM test)
SELECT 'test' AS split, * FROM test UNION ALL SELECT 'train' AS split, * FROM train
"""

BALANCE_REPORT_SQL = f"""
WITH merged AS ({MERGED_SQL}), corpus AS ({CORPUS_SQL}), split AS ({SPLIT_SQL}),
stages AS (
  SELECT 'raw' AS stage, l AS label FROM (VALUES (0), (1), (2)) v(l)
  UNION ALL SELECT 'added', 0
  UNION ALL SELECT s, l FROM (VALUES ('merged'), ('capped'), ('test'), ('train')) a(s),
                             (VALUES (0), (1)) b(l))
SELECT st.stage, st.label::INTEGER AS label, (CASE st.stage
  WHEN 'raw' THEN (SELECT count(*) FROM annotated WHERE "class" = st.label)
  WHEN 'added' THEN (SELECT count(*) FROM ({NORMALIZED_POLARITY_SQL}) WHERE label = 0)
  WHEN 'merged' THEN (SELECT count(*) FROM merged WHERE label = st.label)
  WHEN 'capped' THEN (SELECT count(*) FROM corpus WHERE label = st.label)
  ELSE (SELECT count(*) FROM split WHERE split.split = st.stage AND label = st.label) END)::BIGINT AS n
FROM stages st
"""


IMPORTED_TEXTS_SQL = """
SELECT 'annotated' AS source, CAST(_c0 AS VARCHAR) AS ref, CAST("class" AS VARCHAR) AS raw_label, tweet AS text FROM annotated
UNION ALL
SELECT 'polarity', textID, sentiment, text FROM polarity
"""


def import_csv_sources(spark: SparkSession, files: dict[str, str], out_dir: str) -> DataFrame:
    """Import the labelled sources from CSV files with a header line into ``<out_dir>/<name>.parquet``.

    ``files`` gives the path for ``annotated`` and ``polarity``.  Columns are taken by position,
    with the declared types.  Records that don't fit them go to ``<out_dir>/malformed/<name>``.
    Returns source, ref (the row's id), raw_label and text of every imported row.
    """
    for name, path in files.items():
        rows = csv_scan(spark, path, SOURCES[name], malformed_col="_record")
        rows.filter("_record IS NULL").drop("_record").write.mode("overwrite").parquet(table_path(out_dir, name))
        rows.filter("_record IS NOT NULL").write.mode("overwrite").parquet(f"{out_dir}/malformed/{name}")
    a = annotated(spark, out_dir).select(F.lit("annotated").alias("source"), F.col("_c0").cast("string").alias("ref"),
                                         F.col("class").cast("string").alias("raw_label"), F.col("tweet").alias("text"))
    p = polarity(spark, out_dir).select(F.lit("polarity").alias("source"), F.col("textID").alias("ref"),
                                        F.col("sentiment").alias("raw_label"), "text")
    return a.unionByName(p)


def _sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ensure_settings(spark)
    return annotated(spark, root), polarity(spark, root)


def normalize_annotated(spark: SparkSession, root: str) -> DataFrame:
    """Annotated rows in corpus shape (id, label as stored, text)."""
    a, _ = _sources(spark, root)
    return P.normalize_annotated(a)


def normalize_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Polarity rows without neutral/negative/NULL sentiment, sentiment encoded as a label."""
    _, p = _sources(spark, root)
    return P.normalize_polarity(p)


def merge_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both sources in corpus shape, class 2 collapsed into 1."""
    a, p = _sources(spark, root)
    return P.merge_sources(a, p)


def rank_in_class(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows numbered within each label in text order."""
    a, p = _sources(spark, root)
    return P.rank_in_class(P.merge_sources(a, p))


def build_corpus(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP) -> DataFrame:
    """The capped, merged corpus: at most ``cap`` rows of each label in text order."""
    a, p = _sources(spark, root)
    return P.build_corpus(a, p, cap)


def cap_per_class(spark: SparkSession, root: str, n: int = P.DEFAULT_CAP) -> DataFrame:
    """Rebalance the published corpus table to at most ``n`` rows of labels 0 and 1."""
    ensure_settings(spark, n)
    rows = P.from_table_rows(published_corpus(spark, root))
    return P.cap_per_class(rows, n)


def holdout_split(spark: SparkSession, root: str, k: int = P.DEFAULT_HOLDOUT) -> DataFrame:
    """Split the published corpus table into test (first k per label) and distinct train."""
    ensure_settings(spark, k)
    rows = P.from_table_rows(published_corpus(spark, root))
    train, test = P.holdout_split(rows, k)
    return P.tag_split(train, test)


def split_corpus(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP,
                 k: int = P.DEFAULT_HOLDOUT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(corpus, train, test) computed from the sources.

    The capped corpus holds at most ``cap`` rows per label, so it is
    checkpointed to the shared folder once and both splits read that copy
    instead of scanning the sources again.
    """
    shared_dir(spark)
    corpus = build_corpus(spark, root, cap).checkpoint(eager=True)
    train, test = P.holdout_split(corpus, k)
    return corpus, train, test


def write_training_data(spark: SparkSession, root: str, out_dir: str, cap: int = P.DEFAULT_CAP,
                        k: int = P.DEFAULT_HOLDOUT) -> dict[str, str]:
    """Write corpus, train and test Parquet datasets under ``out_dir`` (replacing them).

    The capped corpus is written first and both splits are computed from the
    written copy, so the sources are scanned once.
    """
    corpus_path = f"{out_dir.rstrip('/')}/corpus"
    build_corpus(spark, root, cap).write.mode("overwrite").parquet(corpus_path)
    return write_splits(spark, corpus_path, out_dir, k)


def write_splits(spark: SparkSession, corpus_path: str, out_dir: str,
                 k: int = P.DEFAULT_HOLDOUT) -> dict[str, str]:
    """Write the test (first k per label) and train splits of a written corpus."""
    ensure_settings(spark, k)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("train", "test")}
    paths["corpus"] = corpus_path
    written = spark.read.parquet(corpus_path)
    train, test = P.holdout_split(written, k)
    test.write.mode("overwrite").parquet(paths["test"])
    train.write.mode("overwrite").parquet(paths["train"])
    return paths


def prepare_training_data(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP,
                          k: int = P.DEFAULT_HOLDOUT, out_dir: str | None = None) -> DataFrame:
    """Whole preparation run; returns the written train and test rows with ``split``.

    The class balance of every stage is written next to them, to ``balance``.
    """
    out_dir = out_dir or new_run_dir(spark, "prepare")
    paths = write_training_data(spark, root, out_dir, cap, k)
    class_balance_report(spark, root, cap, k).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/balance")
    train = spark.read.parquet(paths["train"])
    test = spark.read.parquet(paths["test"])
    return P.tag_split(train, test)


def seeded_holdout_split(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP,
                         k: int = P.DEFAULT_HOLDOUT, seed: str = "42") -> DataFrame:
    """Stratified split in seeded MD5 order."""
    corpus = build_corpus(spark, root, cap)
    train, test = P.seeded_holdout_split(corpus, k, seed)
    return P.tag_split(train, test)


def except_rows(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP) -> DataFrame:
    """Distinct published-table rows that the freshly built corpus does not contain."""
    fresh = P.to_table_rows(build_corpus(spark, root, cap))
    return P.except_rows(published_corpus(spark, root), fresh)


def corpus_table_drift(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP) -> DataFrame:
    """Whole rows whose copy counts differ between the published table and a fresh corpus."""
    fresh = P.to_table_rows(build_corpus(spark, root, cap)).withColumn("_side", F.lit(1))
    table = published_corpus(spark, root).withColumn("_side", F.lit(0))
    both = table.unionByName(fresh)
    counts = both.groupBy("_c0", "sentiment", "tweet").agg(
        F.sum(F.when(F.col("_side") == 0, 1).otherwise(0)).cast("long").alias("n_table"),
        F.sum(F.when(F.col("_side") == 1, 1).otherwise(0)).cast("long").alias("n_fresh"))
    return counts.filter(F.col("n_table") != F.col("n_fresh"))


def top_k_per_class(spark: SparkSession, root: str, k: int = P.DEFAULT_HOLDOUT) -> DataFrame:
    """The first k annotated rows of each class in text order, with positions."""
    ensure_settings(spark, k)
    return P.top_k_per_class(annotated(spark, root), k)


def preview_rows(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP, n: int = 10) -> DataFrame:
    """The first n corpus rows in text order, numbered."""
    return P.preview(build_corpus(spark, root, cap), n).select("pos", "id", "label", "text")


def class_balance_report(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP,
                         k: int = P.DEFAULT_HOLDOUT) -> DataFrame:
    """Rows per label at each stage: raw, added, merged, capped, test, train."""
    a, p = _sources(spark, root)
    corpus, train, test = split_corpus(spark, root, cap, k)
    return balance_report([
        source_stage_counts(a, p),
        ("capped", class_counts(corpus, "label", (0, 1))),
        ("test", class_counts(test, "label", (0, 1))),
        ("train", class_counts(train, "label", (0, 1))),
    ])


def source_stage_counts(annotated_rows: DataFrame, polarity_rows: DataFrame) -> DataFrame:
    """'raw', 'added' and 'merged' label counts from one pass over both sources."""
    from toxiscope.functions.labels import collapse_classes
    a = annotated_rows.select(F.lit(True).alias("_annotated"), F.col("class").cast("int").alias("_raw"))
    p = P.normalize_polarity(polarity_rows).select(F.lit(False).alias("_annotated"), F.col("label").alias("_raw"))
    rows = a.unionByName(p).withColumn("_merged", collapse_classes(F.col("_raw")))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    agg = rows.agg(*[n(F.col("_annotated") & (F.col("_raw") == c)).alias(f"raw{c}") for c in (0, 1, 2)],
                   n(~F.col("_annotated") & (F.col("_raw") == 0)).alias("added0"),
                   *[n(F.col("_merged") == c).alias(f"merged{c}") for c in (0, 1)])
    pairs = [("raw", c, f"raw{c}") for c in (0, 1, 2)] + [("added", 0, "added0")] + \
        [("merged", c, f"merged{c}") for c in (0, 1)]
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(c).cast("int").alias("label"),
                 F.coalesce(F.col(col), F.lit(0)).alias("n")) for s, c, col in pairs])))


def balance_report(stages: list) -> DataFrame:
    """Stack per-stage counts into one ``(stage, label, n)`` table.

    Each item is ``(stage name, (label, n) counts)`` or an already stacked
    ``(stage, label, n)`` frame.
    """
    out = None
    for item in stages:
        if isinstance(item, DataFrame):
            part = item.select("stage", "label", "n")
        else:
            name, counts = item
            part = counts.select(F.lit(name).alias("stage"), "label", "n")
        out = part if out is None else out.unionByName(part)
    return out
