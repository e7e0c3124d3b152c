"""Corpus preparation: normalise both labelled sources, merge, cap and split.

Internally a corpus row is ``(id, label, text)``.  The canonical order inside
a label is text in UTF-8 byte order (Spark's string order) with NULL first,
then id ascending with NULL first; caps and hold-outs take rows in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxiscope.functions.labels import EXCLUDED_WORDS, collapse_classes, encode_sentiment
from toxiscope.operators.ranking import first_n_per_group, rank_within_groups

# Defaults: rows kept per class and rows held out per class as test.
DEFAULT_CAP = 10_000
DEFAULT_HOLDOUT = 3_000


def corpus_order() -> list[Column]:
    """Text (byte order, NULL first), then id (ascending, NULL first)."""
    return [F.col("text").asc_nulls_first(), F.col("id").asc_nulls_first()]


def normalize_annotated(annotated: DataFrame) -> DataFrame:
    """Drop the vote columns; ``_c0`` -> id, ``class`` -> label, ``tweet`` -> text."""
    return annotated.select(F.col("_c0").cast("long").alias("id"),
                            F.col("class").cast("int").alias("label"),
                            F.col("tweet").alias("text"))


def normalize_polarity(polarity: DataFrame, excluded: Sequence[str] = EXCLUDED_WORDS) -> DataFrame:
    """Keep rows whose sentiment is set and not excluded; encode the word as a label.

    ``positive`` becomes 0, a word spelling an integer becomes that integer and
    anything else (``Positive``, ``mixed``, ...) a NULL label.  Ids are NULL.
    """
    s = F.col("sentiment")
    return (polarity.filter(s.isNotNull() & ~s.isin(*excluded))
            .select(F.lit(None).cast("long").alias("id"),
                    encode_sentiment(s).alias("label"),
                    F.col("text")))


def merge_sources(annotated: DataFrame, polarity: DataFrame,
                  class_map: dict | None = None) -> DataFrame:
    """Union both normalised sources by name and collapse classes (2 -> 1 by default)."""
    merged = normalize_annotated(annotated).unionByName(normalize_polarity(polarity))
    return merged.withColumn("label", collapse_classes(F.col("label"), class_map))


def keep_labels(df: DataFrame, labels: Sequence[int] = (0, 1), label_col: str = "label") -> DataFrame:
    """Rows whose label is one of ``labels``; NULL and other labels drop out."""
    return df.filter(F.col(label_col).isin(*labels))


def cap_per_class(df: DataFrame, n: int = DEFAULT_CAP, classes: Sequence[int] = (0, 1),
                  order: Sequence[Column] | None = None, label_col: str = "label") -> DataFrame:
    """Keep the first ``n`` rows of each listed class in corpus order; drop other classes."""
    return first_n_per_group(keep_labels(df, classes, label_col), [label_col], order or corpus_order(), n)


def build_corpus(annotated: DataFrame, polarity: DataFrame, cap: int = DEFAULT_CAP,
                 class_map: dict | None = None) -> DataFrame:
    """Merge both sources and keep at most ``cap`` rows of label 0 and of label 1."""
    return cap_per_class(merge_sources(annotated, polarity, class_map), cap)


def rank_in_class(df: DataFrame, label_col: str = "label",
                  order: Sequence[Column] | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each label (NULL is a group) in corpus order."""
    return rank_within_groups(df, [label_col], order or corpus_order(), "rank")


def holdout_split(corpus: DataFrame, k: int = DEFAULT_HOLDOUT,
                  order: Sequence[Column] | None = None, label_col: str = "label",
                  labels: Sequence[int] = (0, 1)) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test): the first ``k`` rows per label are test.

    Train is the distinct remainder: whole rows (NULLs equal) that equal no
    test row, so a repeated row appears once in train but may repeat in test.
    """
    rows = keep_labels(corpus, labels, label_col)
    test = first_n_per_group(rows, [label_col], order or corpus_order(), k)
    return except_rows(rows, test), test


def seeded_order_key(seed: str) -> Column:
    """Hex MD5 of ``seed:text:id`` (empty strings for NULLs): a reproducible shuffle order."""
    return F.md5(F.concat_ws(":", F.lit(seed), F.coalesce(F.col("text"), F.lit("")),
                             F.coalesce(F.col("id").cast("string"), F.lit(""))))


def seeded_holdout_split(corpus: DataFrame, k: int = DEFAULT_HOLDOUT, seed: str = "42",
                         labels: Sequence[int] = (0, 1)) -> tuple[DataFrame, DataFrame]:
    """Stratified split in a seeded pseudo-random order instead of text order."""
    keyed = corpus.withColumn("_order_key", seeded_order_key(seed))
    rows = keep_labels(keyed, labels)
    test = first_n_per_group(rows, ["label"], [F.col("_order_key")], k).drop("_order_key")
    return except_rows(keep_labels(corpus, labels), test), test


def tag_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """One frame with a ``split`` column: 'test' rows then 'train' rows."""
    return (test.select(F.lit("test").alias("split"), "*")
            .unionByName(train.select(F.lit("train").alias("split"), "*")))


def to_table_rows(corpus: DataFrame) -> DataFrame:
    """Corpus rows in the published table's shape: ``_c0`` text id, sentiment, tweet."""
    return corpus.select(F.col("id").cast("string").alias("_c0"),
                         F.col("label").cast("int").alias("sentiment"),
                         F.col("text").alias("tweet"))


def from_table_rows(table: DataFrame) -> DataFrame:
    """Published table rows as corpus rows with a text id."""
    return table.select(F.col("_c0").alias("id"), F.col("sentiment").alias("label"),
                        F.col("tweet").alias("text"))


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` equal to no row of ``b`` (whole rows, NULLs equal).

    Copies are counted away before the rows of both sides meet, so a row loaded many
    times is not a hot key.
    """
    sides = a.withColumn("_in_b", F.lit(False)).unionByName(b.withColumn("_in_b", F.lit(True)))
    return sides.groupBy(*a.columns).agg(F.max("_in_b").alias("_in_b")).filter(~F.col("_in_b")).drop("_in_b")


def preview(df: DataFrame, n: int = 10, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position ``pos``."""
    order = list(order) if order is not None else [
        F.col("text").asc_nulls_first(), F.col("label").asc_nulls_first(),
        F.col("id").asc_nulls_first()]
    top = df.orderBy(*order).limit(n)
    # At most n rows remain after the top-n, so one ordered window is bounded.
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_class(annotated: DataFrame, k: int = DEFAULT_HOLDOUT) -> DataFrame:
    """The first ``k`` annotated rows of each class value (NULL included) in text order."""
    order = [F.col("tweet").asc_nulls_first(), F.col("_c0").asc_nulls_first()]
    rows = annotated.select("_c0", "class", "tweet")
    return first_n_per_group(rows, ["class"], order, k, "pos").withColumn("pos", F.col("pos").cast("long"))
