"""Reject documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from toxiscope.session import shared_dir

BLANKS = "[\\x20\\x09-\\x0D]+"
#: Logarithms and shares by which texts are compared, each with the least standard
#: deviation assumed for it, so that a statistic that hardly varies can't reject alone.
FEATURES = {
    "length": (lambda: F.log(F.col("n_words")), 0.5),
    "word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.08),
    "symbols": (lambda: F.log1p(100 * F.col("n_symbols") / F.col("n_words")), 0.5),
    "repeated_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.col("n_words")), 0.05),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.05),
}
CORE_SHARE = 0.75
CORE_STEPS = 3
LEAST_GROUP = 50
OTHERS = "(small sources)"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice."""
    windows = F.transform(F.slice(words, 1, F.size(words) - 2), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    again = _let(F.sort_array(windows), lambda s: F.filter(
        s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
    places = F.sort_array(F.transform(again, lambda x: x["i"]))
    gaps = _let(places, lambda p: F.transform(p, lambda at, i: F.least(F.lit(3), F.get(p, i + 1) - at)))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per row of ``docs``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Words are runs of anything but ASCII white space.  A line counts as repeated if it has a
    word and equals an earlier line of its text.  Also returns doc_id, lang, source (null as
    empty) and row_key, a hash of doc_id and text.
    """
    text = F.coalesce("text", F.lit(""))
    blanks = F.lit(" \t\n\x0b\f\r")
    trimmed = F.btrim(text, blanks)
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, blanks) != "")
    counted = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        F.xxhash64("doc_id", "text").alias("row_key"), counted.alias("counted"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "row_key", "counted.*", "n_symbols", "n_dup_lines")


def _distances(rows: DataFrame, estimates: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """Add the squared Mahalanobis distance to the estimate of the row's group, as d2."""
    rows = rows.join(estimates, ["lang", "source"], how)
    for i, name in enumerate(names):
        left = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            left = left - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        rows = rows.withColumn(f"z_{i}", left / F.col(f"l_{i}_{i}"))
    squares = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))), F.lit(0.0))
    return rows.withColumn("d2", squares)


def _estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group."""
    floors = [floor * floor for _, floor in FEATURES.values()]
    found = rows.groupBy("lang", "source").agg(
        *[F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)],
        *[F.covar_pop(a, names[j]).alias(f"cov_{i}_{j}") for i, a in enumerate(names) for j in range(i + 1)])
    for j in range(len(names)):
        rest = F.col(f"cov_{j}_{j}") + floors[j]
        for k in range(j):
            rest = rest - F.col(f"l_{j}_{k}") * F.col(f"l_{j}_{k}")
        found = found.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))))
        for i in range(j + 1, len(names)):
            rest = F.col(f"cov_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            found = found.withColumn(f"l_{i}_{j}", rest / F.col(f"l_{j}_{j}"))
    return found.drop(*[f"cov_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def _core_estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimates of each group.

    Starts from the rows nearest the medians and repeats: estimate mean and covariance from
    the core, take the nearest rows as the new core.  No step raises the determinant.
    """
    group = ["lang", "source"]
    medians = rows.groupBy(group).agg(*[F.percentile_approx(n, F.lit(0.5)).alias(f"mid_{i}") for i, n in enumerate(names)],
                                      F.count("*").alias("n_group")).where(F.col("n_group") >= LEAST_GROUP)
    apart = sum((F.abs(F.col(n) - F.col(f"mid_{i}")) / floor for i, (n, (_, floor)) in
                 enumerate(zip(names, FEATURES.values()))), F.lit(0.0))
    near = rows.join(medians, group).select(*group, *names, apart.alias("d2"))
    for _ in range(CORE_STEPS):
        bounds = near.groupBy(group).agg(F.percentile_approx("d2", F.lit(CORE_SHARE)).alias("bound"))
        core = near.join(bounds, group).where("d2 <= bound")
        estimates = _estimates(core, names).checkpoint()
        near = _distances(rows, estimates, names).select(*group, *names, "d2")
    # The core varies less than the group; distances are scaled to the median of normal data.
    p = len(names)
    usual = p * (1 - 2 / (9 * p)) ** 3
    scales = near.groupBy(group).agg(F.greatest(F.lit(1.0), F.percentile_approx("d2", F.lit(0.5)) / usual).alias("scale"))
    return estimates.join(scales, group).checkpoint()


def tail_chance(distance: float, p: int = len(FEATURES)) -> float:
    """Chance that normal data of ``p`` dimensions lie over ``distance`` from their mean (chi-square tail)."""
    half = distance * distance / 2
    return (math.erfc(math.sqrt(half)) if p % 2 else 0.0) + sum(
        half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1) for k in range(p % 2, p, 2))


def cutoff_distance(chance: float) -> float:
    """The distance that normal data exceed with the given chance."""
    low, high = 0.0, 40.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if tail_chance(middle) > chance else (low, middle)
    return high


def judge_quality(docs: DataFrame, false_alarms: float = 1e-7) -> DataFrame:
    """Judge documents (doc_id, text, lang, source) by fixed rules and by robust outlier distance.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated three-word
    windows.  Of the rest, a document is rejected if its statistics lie farther from
    the core of its language and source than normal data would with a chance of ``false_alarms``.  Sources with fewer than 50
    such documents in a language are taken together; if these are still fewer, none is rejected.

    Returns one row per input row with the counts of ``text_statistics``, base_failed,
    distance (null without an estimate) and kept.  Null texts have no words and fail.
    """
    shared_dir(docs.sparkSession)
    cutoff = cutoff_distance(false_alarms)
    counts = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).checkpoint()
    names = list(FEATURES)
    columns = counts.columns
    large = counts.where(~F.col("base_failed")).groupBy("lang", "source").count().where(F.col("count") >= LEAST_GROUP)
    counts = counts.withColumnRenamed("source", "own_source").join(
        large.select("lang", F.col("source").alias("own_source"), F.col("source").alias("large")), ["lang", "own_source"], "left"
    ).withColumn("source", F.coalesce("large", F.lit(OTHERS))).checkpoint()
    rows = counts.where(~F.col("base_failed")).select(
        "lang", "source", *[feature().alias(name) for name, (feature, _) in FEATURES.items()])
    estimates = _core_estimates(rows, names)
    measured = counts.select("*", *[F.when(F.col("n_words") > 0, feature()).alias(name)
                                    for name, (feature, _) in FEATURES.items()])
    far = _distances(measured, estimates, names, "left")
    distance = F.sqrt(F.col("d2") / F.col("scale"))
    return far.select(*[F.col("own_source" if c == "source" else c).alias(c) for c in columns], distance.alias("distance"),
                      (~F.col("base_failed") & ~F.coalesce(distance > cutoff, F.lit(False))).alias("kept"))
