"""Maintenance of the published corpus table: publish, compact, merge, compare.

The table is an unpartitioned Parquet table ``(_c0 STRING, sentiment INT,
tweet STRING)``.  Appends are single writes; rewrites go to a new folder and
switch the table's location in one catalog update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxiscope.operators.prepare import to_table_rows
from toxiscope.schemas import CORPUS_TABLE
from toxiscope.sources import catalog

# Name of the corpus table inside its database.
CORPUS_TABLE_NAME = "processed_data"


def ensure_corpus_table(spark: SparkSession, database: str, location: str | None = None,
                        db_location: str | None = None) -> str:
    """Open the corpus table, creating database and table when absent; returns the table name.

    The table's folder is ``location``, by default inside the database's folder.  It may hold rows that an
    earlier application published: they are part of the table, also without a metastore that both share.
    """
    catalog.create_database(spark, database, db_location)
    name = f"{database}.{CORPUS_TABLE_NAME}"
    folder = location or f"{db_location or catalog.database_location(spark, database)}/{CORPUS_TABLE_NAME}"
    catalog.open_table(spark, name, CORPUS_TABLE, folder)
    return name


def publish_corpus(spark: SparkSession, corpus: DataFrame, table: str) -> None:
    """Append every corpus row (id as decimal text) in one write; nothing is de-duplicated."""
    catalog.table_append(spark, to_table_rows(corpus), table)


def compact(spark: SparkSession, table: str) -> str:
    """Rewrite the table with whole-row duplicates removed, committed in one switch."""
    content = catalog.table_scan(spark, table).distinct()
    return catalog.replace_table_content(spark, table, content)


def merge_corpus(spark: SparkSession, corpus: DataFrame, table: str) -> str:
    """Idempotent publish: the distinct union of the table and the fresh rows, in one commit."""
    current = catalog.table_scan(spark, table)
    content = current.unionByName(catalog.conform(to_table_rows(corpus), current.schema)).distinct()
    return catalog.replace_table_content(spark, table, content)


def repair(spark: SparkSession, table: str, annotated: DataFrame, polarity: DataFrame) -> str:
    """Restore texts that loads through plain CSV files damaged, and drop the fragments, in one commit."""
    content = repaired_rows(catalog.table_scan(spark, table), annotated, polarity)
    return catalog.replace_table_content(spark, table, content)


def damaged(text: Column) -> Column:
    """What a plain CSV file leaves of a text.

    Outer blanks and tabs go and an empty text becomes NULL.  A record ends at the first line feed, which
    leaves an opening quote and the first line; the rest became a record of its own.
    """
    bare = F.regexp_replace(text, "^[ \\t]+|[ \\t]+\\z", "")
    return F.when(bare == "", None).when(F.contains(bare, F.lit("\n")), F.concat(F.lit('"'), F.substring_index(bare, "\n", 1))).otherwise(bare)


def repaired_rows(table: DataFrame, annotated: DataFrame, polarity: DataFrame) -> DataFrame:
    """Rows of a damaged corpus table with their original texts where these can be told.

    A row with an id can only hold the annotated post of that id; one without came from the positive posts
    of ``polarity``.  A text is restored if exactly one original leaves the damaged form that the row holds.
    Fragments of cut texts, which hold nothing but the end of a text as id, are dropped.
    """
    fragment = F.col("sentiment").isNull() & F.col("tweet").isNull() & F.coalesce(F.endswith("_c0", F.lit('"')), F.lit(False))
    posts = annotated.select(F.col("_c0").cast("string").alias("source_id"), F.col("tweet").alias("original"))
    others = polarity.filter("sentiment = 'positive'").select(F.lit(None).cast("string").alias("source_id"), F.col("text").alias("original"))
    # Per id and damaged form: the only original, if it is the only one.  Without an id every distinct text is one.
    forms = posts.unionByName(others).distinct().withColumn("form", damaged(F.col("original"))).groupBy("source_id", "form").agg(
        F.count(F.lit(1)).alias("n"), F.first("original").alias("original")).filter("n = 1")
    same = F.col("_c0").eqNullSafe(F.col("source_id")) & F.col("tweet").eqNullSafe(F.col("form"))
    return table.filter(~fragment).join(forms, same, "left").select(
        "_c0", "sentiment", F.when(F.col("n").isNotNull(), F.col("original")).otherwise(F.col("tweet")).alias("tweet"))
