"""Small made-up corpora with copies, near copies, nulls and odd texts."""

import random

from pyspark.sql import Row

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, copy string"


def prose(rng, n_words):
    words = "the of and ridge lantern über harbour copper señal quiet meadow orbit velvet crate summit".split()
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", ",", "."]) for _ in range(n_words))


def odd_documents(spark, seed=1):
    """Documents with clashing extra columns (n_words, copy), null and empty texts, ties and repeated rows."""
    rng = random.Random(seed)
    base = [prose(rng, rng.choice([3, 40, 80, 300])) for _ in range(25)]
    passage = prose(rng, 60)
    texts = [*base, base[3], base[3].upper(), base[5] + " end", *(f"{prose(rng, 20)}\n{passage}\n{prose(rng, 9)}" for _ in range(6)),
             None, "", " \n\t ", "a" * 700, "ab " * 400, "é" * 150, f"{passage}\n{passage}", "x" * 99 + "\n" + "x" * 99]
    rows = [Row(i, t, "en" if i % 3 else None, "s" if i % 2 else None, -1, "?") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], rows[-1], Row(None, base[7], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
