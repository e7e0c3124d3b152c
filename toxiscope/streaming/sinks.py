"""Exactly-once micro-batch writers keyed by topic record.

Stored rows are laid out as ``partition=P/_block=B`` folders, B being the
offset divided by ``OFFSET_BLOCK``.  Each micro-batch is de-duplicated on
``(partition, offset)`` and anti-joined against the keys stored in just the
folders its own keys fall in, so a redelivered record or a re-run of a
failed batch never adds a second row, and the work per batch does not grow
with the size of the store.  No streaming state grows with the data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from toxiscope.session import together
from toxiscope.sources.tables import folder_names, is_directory

KEYS = ("partition", "offset")
# Offsets per key folder of a topic partition.  A stream of small batches leaves a file per batch, and each
# batch reads the keys of its folders, so a folder must not take too many batches.
OFFSET_BLOCK = 100_000


def _block(offset) -> F.Column:
    return F.floor(offset / F.lit(OFFSET_BLOCK)).cast("long")


def key_blocks(rows: DataFrame) -> set[tuple[int, int]]:
    """Topic partition and offset block of the rows' keys.

    Their number is set by the topic and the intake bound.
    """
    return {(r["partition"], r["b"]) for r in
            rows.select("partition", _block(F.col("offset")).alias("b")).distinct().collect()}


def key_folders(spark: SparkSession, path: str, blocks: set[tuple[int, int]]) -> list[str]:
    """Existing key folders under ``path`` of these blocks; each topic partition's folder is listed once."""
    found = []
    for partition in {p for p, _ in blocks}:
        folder = f"{path}/partition={partition}"
        names = set(folder_names(spark, folder))
        found += [f"{folder}/_block={b}" for p, b in blocks if p == partition and f"_block={b}" in names]
    return found


def stored_keys(spark: SparkSession, path: str, blocks: set[tuple[int, int]]) -> DataFrame | None:
    """Keys already stored in these blocks."""
    folders = key_folders(spark, path, blocks)
    if not folders:
        return None
    stored = spark.read.schema("offset bigint").option("basePath", path).parquet(*folders)
    return stored.select(F.col("partition").cast("int").alias("partition"), F.col("offset"))


def new_rows(batch: DataFrame, path: str, blocks: set[tuple[int, int]] | None = None) -> DataFrame:
    """The batch's distinct records that ``path`` does not hold yet; ``blocks`` are the batch's if known."""
    rows = batch.dropDuplicates(list(KEYS))
    seen = stored_keys(batch.sparkSession, path, key_blocks(batch) if blocks is None else blocks)
    return rows if seen is None else rows.join(seen, list(KEYS), "left_anti")


def store(rows: DataFrame, path: str) -> None:
    """Append rows in one write under their key folders.

    The rows are rebalanced by key folder before writing: adaptive execution
    gathers each folder's rows into few files and splits a folder that holds
    most of the batch (one busy topic partition) over several tasks, so
    neither small files nor a single hot task result.
    """
    keyed = rows.withColumn("_block", _block(F.col("offset")))
    keyed.hint("rebalance", "partition", "_block").write.partitionBy("partition", "_block") \
        .mode("append").parquet(path)


def append_new(batch: DataFrame, path: str) -> None:
    """Append the batch's rows whose key ``path`` does not hold yet, in one write; none for an empty batch."""
    blocks = key_blocks(batch)
    if blocks or not is_directory(batch.sparkSession, path):
        store(new_rows(batch, path, blocks), path)


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch view of a keyed store (empty when nothing was written yet)."""
    if not is_directory(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def keyed_writer(targets):
    """A ``foreachBatch`` function appending each (frame function, path) target exactly once.

    ``targets`` is a list of ``(fn, path)``; ``fn(batch)`` gives the rows for
    ``path``.  The batch is persisted once, shared by all targets and written to them at the same time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if len(targets) > 1:
                batch.count()  # else each write would compute the batch
            together(batch.sparkSession, *[lambda fn=fn, path=path: append_new(fn(batch), path) for fn, path in targets])
        finally:
            batch.unpersist()
    return write
