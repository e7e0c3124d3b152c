"""Catalog tables stored as Parquet: create, open, append, scan and replace atomically.

A table opened with ``open_table`` outlives the application: everything that is needed to find
its rows lies in its home folder, so a later session without a shared metastore sees them too.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from toxiscope.sources.tables import folder_names

# Rewritten contents of a table lie in this subfolder of its home, which readers of the home skip.
VERSIONS = "_versions"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{loc}")


def create_table(spark: SparkSession, name: str, schema: StructType,
                 location: str | None = None, options: dict | None = None) -> None:
    """Create an unpartitioned Parquet table if it does not exist.

    ``options`` are Parquet source options such as ``recursiveFileLookup``
    for a table whose files sit in per-batch subfolders.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet{opts}{loc}")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in order: missing ones as typed NULLs, extras dropped, types cast."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def table_append(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append all rows in one write (one job, one commit), cast to the table's schema."""
    schema = spark.table(name).schema
    conform(df, schema).write.insertInto(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(name)


def database_location(spark: SparkSession, name: str) -> str:
    """The folder in which a database keeps its tables."""
    rows = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE DATABASE {_quote(name)}").collect()}
    return rows["Location"].rstrip("/")


def _location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").filter("col_name = 'Location'").collect()
    return rows[-1].data_type.rstrip("/")


def _home(spark: SparkSession, name: str) -> str:
    """The folder a table was created in, wherever its rows lie now."""
    return _location(spark, name).split(f"/{VERSIONS}/")[0]


def current_content(spark: SparkSession, home: str) -> str:
    """The folder with the rows of the table at ``home``: its last complete rewrite, or the home itself."""
    versions = f"{home.rstrip('/')}/{VERSIONS}"
    done = [v for v in sorted(folder_names(spark, versions), reverse=True) if "_SUCCESS" in folder_names(spark, f"{versions}/{v}")]
    return f"{versions}/{done[0]}" if done else home.rstrip("/")


def open_table(spark: SparkSession, name: str, schema: StructType, home: str) -> None:
    """Register the Parquet table whose home folder is ``home``, with the rows it holds; creates it if absent.

    If the catalog knows the table already but another session has rewritten it since, the catalog is
    pointed at the newer rows.
    """
    content = current_content(spark, home)
    create_table(spark, name, schema, content)
    if _location(spark, name).split(f"/{VERSIONS}/")[1:] != content.split(f"/{VERSIONS}/")[1:]:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{content}'")
    spark.catalog.refreshTable(name)


def replace_table_content(spark: SparkSession, name: str, df: DataFrame) -> str:
    """Replace the table's rows in one commit.

    The new rows are written to a fresh folder in the table's home and the table is then pointed at it,
    a single catalog update: readers see the old content or the new one, never a mix, and a failed write
    leaves the table as it was.  Returns the new location.  Old folders are left for readers still using
    them.  Rows that another session appends meanwhile are not in the new content, so rewrite a table
    from one place at a time.
    """
    schema = spark.table(name).schema
    target = f"{_home(spark, name)}/{VERSIONS}/v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"
    conform(df, schema).write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{target}'")
    spark.catalog.refreshTable(name)
    return target
