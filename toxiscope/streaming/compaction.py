"""Compaction of a folder that a stream keeps appending files to.

A compaction rewrites the small files as few large ones outside the folder and then publishes a list of
what it replaced and what replaces it.  Readers take the newest list, the files on it and all others in the
folder, so they see a row once, whether they start before or after a compaction, and rows appended since.
Replaced files stay where they are: running readers, the stream's own look-up of stored records and streams that
read the folder still use them.  Compact one folder from one place at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from toxiscope.sources.tables import folder_names, is_directory

TARGET_BYTES = 128 * 1024 * 1024
FILE_LIST = "path string, length bigint"


def _side_folder(path: str) -> str:
    return path.rstrip("/") + "-compacted"


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """Path and length of each data file under ``folder``; their content is not read."""
    if not is_directory(spark, folder):
        return spark.createDataFrame([], FILE_LIST)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(folder).select("path", "length")


def _last_list(spark: SparkSession, path: str) -> DataFrame:
    """Files that the last finished compaction replaced or wrote: path, length, replaced."""
    lists = f"{_side_folder(path)}/lists"
    for name in sorted(folder_names(spark, lists), reverse=True):
        if "_SUCCESS" in folder_names(spark, f"{lists}/{name}"):
            return spark.read.schema(FILE_LIST + ", replaced boolean").parquet(f"{lists}/{name}")
    return spark.createDataFrame([], FILE_LIST + ", replaced boolean")


def current_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that hold the rows of the folder now, each row once: path, length."""
    # The list comes first: files that land after it was read are in the folder and not on it.
    last = _last_list(spark, path)
    return _listed(spark, path).join(last.filter("replaced"), "path", "left_anti").unionByName(
        last.filter("not replaced").select("path", "length"))


def _read(spark: SparkSession, path: str, files: list[str], schema: StructType | str) -> DataFrame:
    side = _side_folder(path) + "/"
    appended, rewritten = [f for f in files if side not in f], [f for f in files if side in f]
    rows = spark.createDataFrame([], schema)
    if appended:
        rows = spark.read.schema(schema).option("basePath", path).parquet(*appended).select(*rows.columns)
    if rewritten:
        whole = spark.read.schema(schema).parquet(*rewritten)
        rows = rows.unionByName(whole) if appended else whole
    return rows


def read_compacted(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows stored under ``path``, read from the large files where small ones were merged."""
    return _read(spark, path, [r["path"] for r in current_files(spark, path).collect()], schema)


def compact_folder(spark: SparkSession, path: str, schema: StructType | str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files under ``path`` that are smaller than half of ``target_bytes``; returns how many it merged.

    Larger files are left alone, so data is rewritten a few times at most however often this runs.
    """
    last = _last_list(spark, path)
    small = current_files(spark, path).filter(F.col("length") < target_bytes // 2).collect()
    if len(small) < 2:
        return 0
    name, side = f"c{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}", _side_folder(path)
    merged = [r["path"] for r in small]
    n_files = -(-sum(r["length"] for r in small) // target_bytes)
    _read(spark, path, merged, schema).repartition(n_files).write.parquet(f"{side}/files/{name}")
    gone = spark.createDataFrame([(p,) for p in merged], "path string")
    kept = last.filter("not replaced").join(gone, "path", "left_anti")
    replaced = last.filter("replaced").select("path", "length").unionByName(spark.createDataFrame([tuple(r) for r in small], FILE_LIST))
    live = kept.select("path", "length").unionByName(_listed(spark, f"{side}/files/{name}"))
    replaced.withColumn("replaced", F.lit(True)).unionByName(live.withColumn("replaced", F.lit(False))) \
        .coalesce(1).write.parquet(f"{side}/lists/{name}")
    return len(small)
