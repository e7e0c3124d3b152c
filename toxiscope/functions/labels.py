"""Label expressions: encode sentiment words, collapse classes, cast labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The polarity sentiment word that marks a non-toxic (label 0) post.
POSITIVE_WORD = "positive"
# Polarity sentiment words that the corpus leaves out.
EXCLUDED_WORDS = ("neutral", "negative")
# Default class collapse: class 2 ("neither") joins the toxic class 1.
DEFAULT_CLASS_MAP = {2: 1}


def encode_sentiment(sentiment: Column) -> Column:
    """0 for exactly ``positive``; otherwise the integer the word spells, else NULL.

    ``try_cast`` keeps unknown words as NULL instead of failing under ANSI mode.
    """
    return F.when(sentiment == F.lit(POSITIVE_WORD), F.lit(0)).otherwise(
        F.trim(sentiment).try_cast("int"))


def collapse_classes(label: Column, mapping: dict | None = None) -> Column:
    """Replace classes by ``mapping`` (default 2 -> 1); other values pass unchanged."""
    mapping = DEFAULT_CLASS_MAP if mapping is None else mapping
    out = label
    for src, dst in mapping.items():
        out = F.when(label == F.lit(src), F.lit(dst)).otherwise(out)
    return out.cast("int")


def cast_label(value: Column) -> Column:
    """Integer label from a sentiment column of any type; NULL when not numeric."""
    return value.try_cast("int")


def id_as_text(id_col: Column) -> Column:
    """Decimal text of a numeric id, NULL for NULL, as the corpus table stores it."""
    return id_col.cast("string")
