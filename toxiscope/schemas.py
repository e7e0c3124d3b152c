"""Declared schemas of the source tables and of the datasets the jobs write.

Sources are always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Labelled posts with annotator votes; class 0 hate, 1 offensive, 2 neither.
ANNOTATED = _struct(
    ("_c0", LongType()), ("count", IntegerType()), ("hate_speech", IntegerType()),
    ("offensive_language", IntegerType()), ("neither", IntegerType()),
    ("class", IntegerType()), ("tweet", StringType()),
)

# Posts with a sentiment word and profile columns that the corpus drops.
POLARITY = _struct(
    ("textID", StringType()), ("text", StringType()), ("selected_text", StringType()),
    ("sentiment", StringType()), ("time_of_tweet", StringType()), ("age_of_user", StringType()),
    ("country", StringType()), ("population_2020", LongType()), ("land_area_km", DoubleType()),
    ("density_per_km", DoubleType()),
)

# Records of the message topic as a consumer lands them (Kafka record layout).
MESSAGE_LOG = _struct(
    ("offset", LongType()), ("partition", IntegerType()), ("topic", StringType()),
    ("timestamp", TimestampType()), ("key", StringType()), ("value", StringType()),
)

# The published corpus table: ids as text, integer sentiment, text.
CORPUS_TABLE = _struct(("_c0", StringType()), ("sentiment", IntegerType()), ("tweet", StringType()))

# The predictions table written by the stream scorer.
PREDICTIONS_TABLE = _struct(("id", StringType()), ("text", StringType()),
                            ("toxicity_prediction", IntegerType()))

# Internal corpus shape: id, integer label, text.
CORPUS = _struct(("id", LongType()), ("label", IntegerType()), ("text", StringType()))

# Typed message rows produced by ingestion.
INGESTED = _struct(
    ("partition", IntegerType()), ("offset", LongType()), ("record_time", TimestampType()),
    ("id", LongType()), ("text", StringType()), ("sentiment", IntegerType()),
    ("sent_at", TimestampType()),
)

# Rejected message records.
QUARANTINE = _struct(("partition", IntegerType()), ("offset", LongType()),
                     ("value", StringType()), ("reason", StringType()))

SOURCES = {
    "annotated": ANNOTATED,
    "polarity": POLARITY,
    "message_log": MESSAGE_LOG,
    "published_corpus": CORPUS_TABLE,
}

__all__ = [
    "ANNOTATED", "POLARITY", "MESSAGE_LOG", "CORPUS_TABLE", "PREDICTIONS_TABLE", "CORPUS",
    "INGESTED", "QUARANTINE", "SOURCES",
]
