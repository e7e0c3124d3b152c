"""Data-quality profiles and audits of the labelled sources and the corpus table.

Every report is one aggregation pass with map-side partial aggregation;
counts per listed class are computed with conditional sums so an empty class
still reports 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxiscope.functions.text import char_count, is_blank, token_count

# Annotated classes and the vote column that counts each one.
CLASS_VOTE_COLUMNS = {0: "hate_speech", 1: "offensive_language", 2: "neither"}
VOTE_COLUMNS = ("count", "hate_speech", "offensive_language", "neither")
# Polarity sentiment words accepted as they are stored.
SENTIMENT_WORDS = ("positive", "neutral", "negative")
# Default grouping of annotated classes into negative (toxic) and positive.
DEFAULT_GROUPS = {"negative": [1, 2], "positive": [0]}


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def class_counts(df: DataFrame, label_col: str = "class",
                 classes: Sequence[int] = (0, 1, 2)) -> DataFrame:
    """``(label, n)`` for each listed class, 0 when the class has no rows."""
    lab = F.col(label_col)
    agg = df.agg(*[_count_if(lab == c).alias(f"n{i}") for i, c in enumerate(classes)])
    pairs = [F.struct(F.lit(c).cast("int").alias("label"), F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("n"))
             for i, c in enumerate(classes)]
    return agg.select(F.inline(F.array(*pairs)))


def class_group_counts(df: DataFrame, label_col: str = "class",
                       groups: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    """``(grp, n)``: rows whose class is in each group's list, 0 for an empty group."""
    groups = DEFAULT_GROUPS if groups is None else groups
    lab = F.col(label_col)
    names = list(groups)
    agg = df.agg(*[_count_if(lab.isin(*groups[g])).alias(f"g{i}") for i, g in enumerate(names)])
    pairs = [F.struct(F.lit(g).alias("grp"), F.coalesce(F.col(f"g{i}"), F.lit(0)).alias("n"))
             for i, g in enumerate(names)]
    return agg.select(F.inline(F.array(*pairs)))


def annotated_problem(df: DataFrame) -> DataFrame:
    """Add ``problem``: no_class, bad_class or no_text, else NULL."""
    c = F.col("class")
    problem = (F.when(c.isNull(), F.lit("no_class"))
               .when(~c.isin(0, 1, 2), F.lit("bad_class"))
               .when(F.col("tweet").isNull(), F.lit("no_text")))
    return df.withColumn("problem", problem)


def polarity_problem(df: DataFrame) -> DataFrame:
    """Add ``problem``: no_sentiment, bad_sentiment or no_text, else NULL."""
    s = F.col("sentiment")
    problem = (F.when(s.isNull(), F.lit("no_sentiment"))
               .when(~s.isin(*SENTIMENT_WORDS), F.lit("bad_sentiment"))
               .when(F.col("text").isNull(), F.lit("no_text")))
    return df.withColumn("problem", problem)


def vote_audit(annotated: DataFrame) -> DataFrame:
    """Annotated rows whose class or votes disagree, with the first issue found."""
    c = F.col("class")
    votes = [F.col(v) for v in VOTE_COLUMNS]
    any_null = votes[0].isNull()
    for v in votes[1:]:
        any_null = any_null | v.isNull()
    total = F.col("hate_speech") + F.col("offensive_language") + F.col("neither")
    class_vote = F.when(c == 0, F.col("hate_speech")).when(c == 1, F.col("offensive_language")) \
        .otherwise(F.col("neither"))
    top = F.greatest(F.col("hate_speech"), F.col("offensive_language"), F.col("neither"))
    issue = (F.when(c.isNull() | ~c.isin(0, 1, 2), F.lit("class_invalid"))
             .when(any_null, F.lit("vote_null"))
             .when(total != F.col("count"), F.lit("count_mismatch"))
             .when(class_vote < top, F.lit("class_mismatch")))
    return annotated.select("_c0", *VOTE_COLUMNS, "class", issue.alias("issue")) \
        .filter(F.col("issue").isNotNull())


def vote_agreement(annotated: DataFrame) -> DataFrame:
    """Per class: rows, mean share of annotators voting for the class, unanimous rows."""
    c = F.col("class")
    ok = c.isin(0, 1, 2) & (F.col("count") > 0)
    for v in VOTE_COLUMNS:
        ok = ok & F.col(v).isNotNull()
    class_vote = F.when(c == 0, F.col("hate_speech")).when(c == 1, F.col("offensive_language")) \
        .otherwise(F.col("neither"))
    rows = annotated.filter(ok).select("class", class_vote.alias("_v"), F.col("count"))
    return rows.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("_v") / F.col("count")).alias("mean_agreement"),
        _count_if(F.col("_v") == F.col("count")).alias("n_unanimous"))


def text_length_profile(annotated: DataFrame) -> DataFrame:
    """Per class value (NULL included): rows, NULL texts, code-point lengths, mean tokens."""
    t = F.col("tweet")
    return annotated.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(t.isNull()).alias("n_null_text"),
        F.min(char_count(t)).cast("int").alias("min_chars"),
        F.max(char_count(t)).cast("int").alias("max_chars"),
        F.avg(char_count(t)).alias("avg_chars"),
        F.avg(token_count(t)).alias("avg_tokens"))


def unusable_texts(frames: Sequence[tuple[str, DataFrame, Column, Column]]) -> DataFrame:
    """Rows whose text is NULL or blank (empty or separators only), per named source.

    ``frames`` holds ``(source name, frame, ref column, text column)``.
    """
    out = None
    for name, df, ref, text in frames:
        reason = F.when(text.isNull(), F.lit("null_text")).when(is_blank(text), F.lit("blank_text"))
        part = df.select(F.lit(name).alias("source"), ref.cast("string").alias("ref"),
                         reason.alias("reason")).filter(F.col("reason").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def label_value_profile(annotated: DataFrame, polarity: DataFrame,
                        class_map: dict | None = None) -> DataFrame:
    """Raw label values of both sources with row counts and the rows the corpus keeps."""
    from toxiscope.functions.labels import EXCLUDED_WORDS, collapse_classes, encode_sentiment
    a_keep = collapse_classes(F.col("class"), class_map).isin(0, 1)
    s = F.col("sentiment")
    p_keep = s.isNotNull() & ~s.isin(*EXCLUDED_WORDS) & \
        collapse_classes(encode_sentiment(s), class_map).isin(0, 1)
    a = annotated.select(F.lit("annotated").alias("source"), F.col("class").cast("string").alias("raw_value"),
                         F.coalesce(a_keep, F.lit(False)).alias("_k"))
    p = polarity.select(F.lit("polarity").alias("source"), s.alias("raw_value"),
                        F.coalesce(p_keep, F.lit(False)).alias("_k"))
    return a.unionByName(p).groupBy("source", "raw_value").agg(
        F.count(F.lit(1)).alias("n"), _count_if(F.col("_k")).alias("kept"))


def labels_of_text(rows: DataFrame, labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Per distinct non-NULL text, rows under each label; texts with every label."""
    lab = F.col("label")
    agg = rows.filter(F.col("text").isNotNull() & lab.isin(*labels)).groupBy("text").agg(
        *[_count_if(lab == x).alias(f"n_label{x}") for x in labels])
    cond = None
    for x in labels:
        c = F.col(f"n_label{x}") > 0
        cond = c if cond is None else cond & c
    return agg.filter(cond)


def shared_texts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct non-NULL texts present in both splits with their row counts."""
    a = train.filter(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("n_train"))
    b = test.filter(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("n_test"))
    return a.join(b, "text")


def corpus_table_summary(table: DataFrame) -> DataFrame:
    """Per sentiment (NULL included): rows, distinct texts, NULL texts, extra whole-row copies."""
    per_row = table.groupBy("_c0", "sentiment", "tweet").agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy("sentiment").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count_distinct("tweet").alias("n_distinct_texts"),
        F.sum(F.when(F.col("tweet").isNull(), F.col("_copies")).otherwise(0)).cast("long").alias("n_null_texts"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("n_extra_copies"))


def approx_distinct(name: str, df: DataFrame, text: Column, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct non-NULL texts."""
    return df.agg(F.lit(name).alias("source"), F.count(F.lit(1)).alias("n_rows"),
                  F.approx_count_distinct(text, rsd).alias("approx_distinct"))


# Near-copy normalisation: a retweet prefix, trailing !/?/. runs and separator runs.
RETWEET_PREFIX = r"^rt @[a-z0-9_]+:[ \t\n\x0B\f\r]*"
TRAILING_MARKS = r"[!?.]+\z"
SEPARATOR_RUN = r"[ \t\n\x0B\f\r]+"


def near_copy_key(text: Column) -> Column:
    """Lower-case, drop a leading ``RT @handle:``, trailing ``!?.`` runs and repeated separators."""
    key = F.regexp_replace(F.lower(text), RETWEET_PREFIX, "")
    key = F.trim(F.regexp_replace(key, SEPARATOR_RUN, " "))
    return F.trim(F.regexp_replace(key, TRAILING_MARKS, ""))


def near_duplicate_texts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Groups of different texts that share a near-copy key: key, variants and rows."""
    rows = texts.filter(F.col(text_col).isNotNull()).select(
        near_copy_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    agg = rows.groupBy("key").agg(F.count_distinct("text").alias("n_variants"),
                                  F.count(F.lit(1)).alias("n_rows"))
    return agg.filter(F.col("n_variants") >= 2)
