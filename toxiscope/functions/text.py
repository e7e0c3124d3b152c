"""Text expressions that mirror the classifier's feature stages, JVM-side.

The model itself uses MLlib's ``Tokenizer`` and ``StopWordsRemover``; these
expressions give the same tokens inside ordinary SQL plans (whole-stage
codegen, no Python) for profiling and reporting jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tokenizer's separators: Java's \s class (space, tab, line feed,
# vertical tab, form feed, carriage return).
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# MLlib's default English stop-word list (StopWordsRemover, 181 words), in its order.
ENGLISH_STOP_WORDS = (
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours',
    'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it',
    'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who',
    'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been',
    'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and',
    'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about',
    'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to',
    'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then',
    'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few',
    'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so',
    'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't",
    "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't",
    "couldn't", 'cannot', 'could', "here's", "how's", "let's", 'ought', "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", 'would',
)


def tokens(text: Column) -> Column:
    """Lower-case and split at every single separator; drop trailing empty tokens.

    ``''`` gives ``['']``; a text of separators only gives ``[]``; a leading
    or doubled separator gives an empty token.  NULL stays NULL.
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, SEPARATOR_CLASS + "+\\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when(text == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, SEPARATOR_CLASS, -1)))


def token_count(text: Column) -> Column:
    """Number of tokens of ``tokens(text)``; NULL for NULL text."""
    return F.size(tokens(text)).cast("long")


def default_stop_words() -> list[str]:
    """MLlib's default English stop-word list (181 words)."""
    return list(ENGLISH_STOP_WORDS)


def stop_words_sql_list() -> str:
    """The stop words as a SQL list literal, for plain-SQL statements of the same rules."""
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def remove_stop_words(token_array: Column, stop_words: list[str] | None = None) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; keep order and empty tokens."""
    words = [w.lower() for w in (stop_words if stop_words is not None else default_stop_words())]
    return F.filter(token_array, lambda t: ~F.lower(t).isin(words))


def is_blank(text: Column) -> Column:
    """True for the empty text or a text made only of tokenizer separators."""
    return F.regexp_like(text, F.lit("^" + SEPARATOR_CLASS + "*\\z"))


def char_count(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)


def mentioned_handles(text: Column) -> Column:
    """The distinct accounts that a text mentions as @handle, in lower case.

    A handle is a run of ASCII letters, digits and underscores; an @ right after such a character is no mention.
    """
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit("(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"), F.lit(1)), F.lower))
