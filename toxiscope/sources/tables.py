"""Read the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toxiscope.schemas import SOURCES


def table_path(root: str, name: str) -> str:
    """Location of source table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read a source table with its declared schema (no inference).

    Reading with an explicit schema keeps column pruning and filter pushdown
    intact and fails fast when a column changes type.  ``partitions`` deals the rows
    over that many partitions, for costly work on a table stored in few splits.
    """
    rows = spark.read.schema(SOURCES[name]).parquet(table_path(root, name))
    return rows.repartition(partitions) if partitions else rows


def annotated(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "annotated")


def polarity(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "polarity")


def message_log(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "message_log")


def published_corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "published_corpus")


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system (HDFS, S3, local, ...)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it doesn't exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(jpath)] if fs.exists(jpath) else []


# Files a stream takes per micro-batch unless told otherwise, so that a backlog is not one batch.
FILES_PER_TRIGGER = 1_000


def stream_source(spark: SparkSession, root: str, name: str,
                  max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Read a source table as a stream of its files, with the declared schema.

    A table stored as a folder is streamed as such; a table stored as one
    file is streamed from its parent folder, filtered to that file's name.
    New files landing later are picked up by the running stream.
    """
    reader = spark.readStream.schema(SOURCES[name]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
