"""Text features: tokens, stop-word removal, hashed term counts, IDF and TF-IDF.

Outputs are sparse long tables ``(doc, bucket, n)`` rather than dense
vectors, so they stay proportional to the number of tokens.  Document
frequencies are plain ``groupBy(bucket)`` aggregations with map-side
partial counts; the bucket space (10,000) is the only thing that is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxiscope.functions.hashing import DEFAULT_BUCKETS, with_bucket_counts
from toxiscope.functions.text import remove_stop_words, tokens


def tokenize(df: DataFrame, text_col: str, out_col: str = "tokens") -> DataFrame:
    """Add the tokenizer's tokens of ``text_col``; NULL texts are left out."""
    return df.filter(F.col(text_col).isNotNull()).withColumn(out_col, tokens(F.col(text_col)))


def filtered_tokens(text: Column) -> Column:
    """Tokens without stop words, the input of the term-frequency stage."""
    return remove_stop_words(tokens(text))


def hashed_term_counts(df: DataFrame, doc_col: str, text_col: str,
                       num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per (document, bucket) holding at least one filtered token: n tokens."""
    tokenized = df.filter(F.col(text_col).isNotNull()).select(
        F.col(doc_col), filtered_tokens(F.col(text_col)).alias("_tokens"))
    counted = with_bucket_counts(tokenized, "_tokens", num_buckets)
    # A plain inline would first filter on the counts, and so hash every text twice.
    return counted.select(F.col(doc_col), F.inline_outer("bucket_counts")).filter(F.col("bucket").isNotNull())


def document_frequencies(term_counts: DataFrame, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Documents per bucket for every bucket 0..B-1 (0 where unused)."""
    spark = term_counts.sparkSession
    used = term_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    every = spark.range(num_buckets).select(F.col("id").cast("int").alias("bucket"))
    return every.join(used, "bucket", "left").select(
        "bucket", F.coalesce(F.col("doc_freq"), F.lit(0)).cast("long").alias("doc_freq"))


def idf_weights(docs: DataFrame, text_col: str = "text",
                num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``idf = ln((m + 1) / (doc_freq + 1))`` per bucket, m = documents with text.

    Each row is one document, repeats included.
    """
    texts = docs.filter(F.col(text_col).isNotNull()).withColumn("_doc", F.monotonically_increasing_id())
    return idf_of_counts(hashed_term_counts(texts, "_doc", text_col, num_buckets), texts.count(), num_buckets)


def idf_of_counts(term_counts: DataFrame, n_docs: int, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``idf_weights`` from the (doc, bucket, n) rows of ``n_docs`` documents."""
    return document_frequencies(term_counts, num_buckets).select(
        "bucket", "doc_freq", F.log(F.lit(float(n_docs + 1)) / (F.col("doc_freq") + 1)).alias("idf"))


def tfidf(term_counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Weight each (doc, bucket, n) row by the bucket's idf: ``weight = n * idf``.

    The idf table has one row per bucket, a size fixed by the hashing width
    (10,000 rows by default), so it is broadcast.
    """
    return term_counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        *[c for c in term_counts.columns], (F.col("n") * F.col("idf")).alias("weight"))


def hash_bucket_collisions(texts: DataFrame, text_col: str = "text",
                           num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Buckets that two or more distinct filtered tokens share, with those tokens."""
    toks = (texts.filter(F.col(text_col).isNotNull())
            .select(F.explode(filtered_tokens(F.col(text_col))).alias("token"))
            .distinct())
    hashed = with_bucket_counts(toks.withColumn("_tokens", F.array("token")), "_tokens", num_buckets) \
        .select("token", F.col("bucket_counts")[0]["bucket"].alias("bucket"))
    grouped = hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_tokens"),
                                           F.array_sort(F.collect_list("token")).alias("tokens"))
    return grouped.filter(F.col("n_tokens") >= 2).select(
        F.col("bucket").cast("int"), "n_tokens", "tokens")


def top_terms_per_label(corpus: DataFrame, k: int = 20, label_col: str = "label",
                        text_col: str = "text") -> DataFrame:
    """The ``k`` non-stop-word tokens found in the most rows of each label.

    Tokens are de-duplicated per row before counting; the ranking window then
    runs on (label, token) counts, bounded by the vocabulary, with a
    map-side limit of k per label.
    """
    from toxiscope.operators.ranking import first_n_per_group
    per_row = (corpus.filter(F.col(text_col).isNotNull())
               .select(F.col(label_col).alias("label"),
                       F.explode(F.array_distinct(filtered_tokens(F.col(text_col)))).alias("token"))
               .filter(F.col("token") != F.lit("")))
    freq = per_row.groupBy("label", "token").agg(F.count(F.lit(1)).alias("doc_freq"))
    ranked = first_n_per_group(freq, ["label"], [F.col("doc_freq").desc(), F.col("token").asc()],
                               k, "rank")
    return ranked.select(F.col("label").cast("int"), F.col("rank").cast("int"), "token", "doc_freq")


def text_frequencies(texts: DataFrame, text_col: str, *groups: str) -> DataFrame:
    """Per group and filtered token (the empty one aside), the number of texts that hold it."""
    held = F.explode(F.array_distinct(filtered_tokens(F.col(text_col)))).alias("token")
    return texts.select(*groups, held).filter("token <> ''").groupBy(*groups, "token").agg(F.count(F.lit(1)).alias("n"))


def word_drift(train: DataFrame, messages: DataFrame, limit: float = 5.0, text_col: str = "text") -> DataFrame:
    """Per day of ``messages`` (day, text), the words used in a clearly different share of texts than in ``train``.

    Shares are compared by a two-sample z test.  A word is tested where at least ten texts on either side would
    hold it if both used it alike, and has shifted if z is beyond ``limit`` either way.  Returns day, n_messages,
    n_tested, shifted_tokens (sorted) and alarm.  The days are collected; there is one value for each.
    """
    train = train.filter(F.col(text_col).isNotNull())
    m = float(train.count())
    days = messages.groupBy("day").agg(F.count(F.lit(1)).alias("n_messages"))
    known = [r.day for r in days.select("day").collect()]
    # Every training word is compared with every day, also where the day lacks it.
    before = text_frequencies(train, text_col).select(F.explode(F.array(*map(F.lit, known)).cast("array<date>")).alias("day"), "token",
                                                      F.col("n").alias("a"), F.lit(0).cast("long").alias("b"))
    now = text_frequencies(messages, text_col, "day").select("day", "token", F.lit(0).cast("long").alias("a"), F.col("n").alias("b"))
    both = before.unionAll(now).groupBy("day", "token").agg(F.sum("a").cast("double").alias("a"), F.sum("b").cast("double").alias("b"))
    n = F.col("n_messages").cast("double")
    tested = both.join(F.broadcast(days), "day").withColumn("p", (F.col("a") + F.col("b")) / (m + n)).filter(
        (F.col("a") + F.col("b") < m + n) & ((F.col("a") + F.col("b")) * F.least(F.lit(m), n) >= 10 * (m + n)))
    z = (F.col("b") / n - F.col("a") / m) / F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / F.lit(m) + 1 / n))
    shifted = F.array_sort(F.collect_list(F.when(F.abs(z) > limit, F.col("token"))))
    found = tested.groupBy(F.col("day").alias("of")).agg(F.count(F.lit(1)).alias("n_tested"), shifted.alias("shifted_tokens"))
    tokens = F.coalesce("shifted_tokens", F.array().cast("array<string>"))
    return days.join(found, F.col("day") == F.col("of"), "left").select(
        "day", "n_messages", F.coalesce("n_tested", F.lit(0)).cast("long").alias("n_tested"), tokens.alias("shifted_tokens"),
        (F.size(tokens) > 0).alias("alarm"))


def token_count_quantiles(df: DataFrame, group_col: str, text_col: str,
                          quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate token-count percentiles per group (rank error about 1/accuracy)."""
    counts = df.filter(F.col(text_col).isNotNull()).select(
        F.col(group_col), F.size(tokens(F.col(text_col))).cast("long").alias("_n"))
    agg = counts.groupBy(group_col).agg(
        F.percentile_approx("_n", list(quantiles), accuracy).alias("_qs"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(F.col(group_col), F.inline(F.arrays_zip(qs.alias("q"), F.col("_qs").alias("tokens"))))
