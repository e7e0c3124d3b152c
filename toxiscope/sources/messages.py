"""Message topics: Kafka when a broker is configured, folders of files otherwise.

Kafka and the file transports share the record layout (``value`` plus
``partition``, ``offset``, ``timestamp`` ...), so every downstream job runs
unchanged on either.  The Kafka connector jar must be on the classpath for
the ``kafka`` format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from toxiscope.schemas import MESSAGE_LOG


def kafka_options(servers: str, topic: str, reading: bool) -> dict[str, str]:
    """Connector options to read (``subscribe``) or write one topic."""
    return {"kafka.bootstrap.servers": servers, "subscribe" if reading else "topic": topic}


def message_sink(df: DataFrame, fmt: str = "text", options: dict | None = None) -> None:
    """Publish unkeyed messages (a ``value`` column) in one batch write.

    ``fmt`` is ``kafka`` (options: ``kafka.bootstrap.servers``, ``topic``) or a
    file format such as ``text`` (options: ``path``).
    """
    options = dict(options or {})
    if fmt == "kafka":
        df.select("value").write.format("kafka").options(**options).save()
        return
    path = options.pop("path")
    df.select("value").write.mode("overwrite").format(fmt).options(**options).save(path)


def message_source(spark: SparkSession, fmt: str = "parquet", options: dict | None = None,
                   schema: StructType = MESSAGE_LOG, max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream, from the earliest record.

    With ``kafka`` the options name the broker and topic; ``value`` is cast to
    text.  Otherwise the stream reads a folder of landed record files with the
    declared schema.  ``max_per_trigger`` bounds the intake per micro-batch:
    records for Kafka (``maxOffsetsPerTrigger``), files for folders
    (``maxFilesPerTrigger``).
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        raw = reader.options(**options).load()
        return raw.selectExpr("offset", "partition", "topic", "timestamp",
                              "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
    path = options.pop("path")
    reader = spark.readStream.format(fmt).schema(schema)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.options(**options).load(path)
