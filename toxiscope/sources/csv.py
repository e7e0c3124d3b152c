"""CSV import and export that round-trip text exactly.

Plain CSV defaults lose data: quoted line breaks split records, the writer
trims blanks and an empty string reads back as NULL.  These options keep
line breaks, quotes, blanks and the NULL / empty distinction.  Multi-line
files cannot be split on read, so exports write many part files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Marker written for NULL; an empty string is written as a quoted "".  A text
# equal to the marker gets one more backslash, as do texts made so.
NULL_MARKER = "\\N"
_MARKER_LIKE = r"^\\+N\z"
_ESCAPED_MARKER = r"^\\{2,}N\z"


def _options(sep: str) -> dict:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def _plain(name: str) -> str:
    """A column name without case and punctuation: ``Land Area (Km)`` is ``land_area_km``."""
    return re.sub("[^a-z0-9]+", "_", name.lower()).strip("_")


def _map_texts(df: DataFrame, pattern: str, change) -> DataFrame:
    """Apply ``change`` to the values of string columns that match ``pattern``."""
    texts = {f.name: F.col(f"`{f.name}`") for f in df.schema.fields if f.dataType == StringType()}
    return df.withColumns({n: F.when(c.rlike(pattern), change(c)).otherwise(c) for n, c in texts.items()})


def csv_sink(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write a header CSV folder, replacing earlier content by default."""
    opts = _options(sep)
    opts["quoteAll"] = "true"
    escaped = _map_texts(df, _MARKER_LIKE, lambda c: F.concat(F.lit("\\"), c))
    escaped.write.mode(mode).options(**opts).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             sep: str = ",", malformed_col: str | None = None) -> DataFrame:
    """Read a CSV file or folder of part files written by :func:`csv_sink`.

    With a schema nothing is inferred and columns are taken by position.  A header with one of its columns
    in another place is an error (case and punctuation don't matter; of a folder, one file's header is
    checked), while unknown names are accepted.  Without a schema, types are inferred (an extra pass over
    the data).  A record that doesn't fit the columns fails the job, or with ``malformed_col`` is put there
    as it stands.
    """
    opts = _options(sep)
    opts["multiLine"] = "true"
    if schema is not None:
        # Spark takes columns by position; it names one without a header _c0, _c1 and so on.
        header = spark.read.options(**opts).csv(path).columns
        place = {_plain(name): i for i, name in enumerate(schema.names)}
        if any(place.get(_plain(name), i) != i for i, name in enumerate(header)):
            raise ValueError(f"{path} has the columns {header} instead of {schema.names}")
    opts["mode"] = "FAILFAST"
    if malformed_col:
        opts |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": malformed_col}
        schema = StructType([*schema.fields, StructField(malformed_col, StringType())])
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return _map_texts(reader.csv(path), _ESCAPED_MARKER, lambda c: F.substring(c, 2, 2**31 - 1))
