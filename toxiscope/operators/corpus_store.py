"""A stored corpus that follows changes of its sources without being built anew.

The store holds, per label, all merged rows up to a *limit* in corpus order: those of the corpus and a
reserve behind them.  Posts added or withdrawn up to the limit change the stored counts; others can't
reach the corpus.  Only when withdrawals have used up a label's reserve are the sources read again, and
then only the rows behind the limit.

Rows are ``(label, text, id, n)`` with ``n`` equal copies.  A limit is ``(label, last)``, ``last`` being
the position (text, id) up to which the label's rows are stored; it is NULL if all of them are.
Each update writes a new version, so a failed one leaves the store as it was.  Update a store from one
place at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toxiscope.operators import prepare as P
from toxiscope.operators.ranking import first_n_per_group
from toxiscope.sources.tables import folder_names

LABELS = (0, 1)
LIMITS_SCHEMA = "label int, last struct<text: string, id: bigint>"


def _position() -> Column:
    # Structs compare field by field with NULL first, which is the corpus order.
    return F.struct("text", "id")


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy("label", "text", "id").agg(F.sum("n").alias("n")).filter("n > 0")


def _behind(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Rows of the labels in ``limits`` that come after the label's limit; all of them where it is NULL."""
    return rows.join(F.broadcast(limits), "label").filter(F.col("last").isNull() | (_position() > F.col("last"))).drop("last")


def _up_to(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Rows of the labels in ``limits`` up to the label's limit; all of them where it is NULL."""
    return rows.join(F.broadcast(limits), "label").filter(F.col("last").isNull() | (_position() <= F.col("last"))).drop("last")


def _limits(spark: SparkSession, last: dict) -> DataFrame:
    return spark.createDataFrame(list(last.items()), LIMITS_SCHEMA)


def _next_rows(rows: DataFrame, after: dict, n: int) -> tuple[DataFrame, dict]:
    """The merged ``rows`` that follow the limits ``after``, at least ``n`` per label if there are as many.

    Returns them counted, and the new limits.  A row with copies on both sides of the n-th place is taken
    with all its copies.
    """
    spark = rows.sparkSession
    open_rows = _behind(rows, _limits(spark, after))
    firsts = first_n_per_group(open_rows, ["label"], P.corpus_order(), n)
    ends = {r["label"]: r for r in firsts.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.max(_position()).alias("last")).collect()}
    limits = {label: ends[label]["last"] if label in ends and ends[label]["n"] == n else None for label in after}
    return _counted(_up_to(open_rows, _limits(spark, limits)).withColumn("n", F.lit(1))), limits


def _write(store: str, rows: DataFrame, limits: dict) -> str:
    version = f"{store.rstrip('/')}/v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"
    rows.select("label", "text", "id", "n").write.parquet(f"{version}/rows")
    _limits(rows.sparkSession, limits).coalesce(1).write.parquet(f"{version}/limits")
    return version


def current_version(spark: SparkSession, store: str) -> str:
    """The folder of the store's newest complete version."""
    for name in sorted(folder_names(spark, store), reverse=True):
        # The limits are written last.
        if "_SUCCESS" in folder_names(spark, f"{store.rstrip('/')}/{name}/limits"):
            return f"{store.rstrip('/')}/{name}"
    raise FileNotFoundError(f"no corpus stored under {store}")


def create(annotated: DataFrame, polarity: DataFrame, store: str, cap: int = P.DEFAULT_CAP, reserve: int | None = None) -> str:
    """Store the corpus of both sources with ``reserve`` further rows per label (default: a tenth of ``cap``)."""
    merged = P.keep_labels(P.merge_sources(annotated, polarity), LABELS)
    size = cap + (max(1, cap // 10) if reserve is None else reserve)
    return _write(store, *_next_rows(merged, dict.fromkeys(LABELS), size))


def update(spark: SparkSession, store: str, added: tuple[DataFrame, DataFrame], withdrawn: tuple[DataFrame, DataFrame],
           sources: tuple[DataFrame, DataFrame], cap: int = P.DEFAULT_CAP, reserve: int | None = None) -> str:
    """Bring the store up to date with posts added to and withdrawn from the (annotated, polarity) sources.

    ``sources`` are the sources after the change; they are read only for labels whose reserve is used up.
    Withdrawn rows must have been in the sources.  Returns the new version's folder.
    """
    version = current_version(spark, store)
    limits = {r["label"]: r["last"] for r in spark.read.schema(LIMITS_SCHEMA).parquet(f"{version}/limits").collect()}
    changes = P.merge_sources(*added).withColumn("n", F.lit(1)).unionByName(P.merge_sources(*withdrawn).withColumn("n", F.lit(-1)))
    stored = spark.read.parquet(f"{version}/rows")
    rows = _counted(stored.unionByName(_up_to(changes, _limits(spark, limits))))
    held = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    short = {label: last for label, last in limits.items() if last is not None and held.get(label, 0) < cap}
    if short:
        merged = P.keep_labels(P.merge_sources(*sources), LABELS)
        more, ends = _next_rows(merged, short, cap + (max(1, cap // 10) if reserve is None else reserve))
        rows, limits = rows.unionByName(more), limits | ends
    return _write(store, rows, limits)


def _first_copies(version: DataFrame, cap: int) -> DataFrame:
    """Counted rows of the corpus: the first ``cap`` copies of each label."""
    # A row has at least one copy, so no more than cap distinct rows of a label meet in the window.
    rows = first_n_per_group(version, ["label"], P.corpus_order(), cap)
    before = Window.partitionBy("label").orderBy(*P.corpus_order()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(cap) - F.coalesce(F.sum("n").over(before), F.lit(0))
    return rows.withColumn("n", F.least("n", left)).filter("n > 0")


def _copies(rows: DataFrame, n: str, *first: Column) -> DataFrame:
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(n).cast("int")))).select(*first, "id", "label", "text")


def stored_corpus(spark: SparkSession, version: str, cap: int = P.DEFAULT_CAP) -> DataFrame:
    """The corpus (id, label, text) that a version of the store holds; ``cap`` at most that of the store."""
    return _copies(_first_copies(spark.read.parquet(f"{version}/rows"), cap), "n")


def corpus_changes(spark: SparkSession, old: str, new: str, cap: int = P.DEFAULT_CAP) -> DataFrame:
    """Corpus rows lost and gained between two versions: change ('removed' or 'added'), id, label, text.

    Copies count: a row held once before and three times after is added twice.
    """
    sides = [_first_copies(spark.read.parquet(f"{v}/rows"), cap).withColumn("n", F.col("n") * sign) for v, sign in ((old, -1), (new, 1))]
    moved = sides[0].unionByName(sides[1]).groupBy("id", "label", "text").agg(F.sum("n").alias("n")).filter("n <> 0")
    return _copies(moved.withColumn("_times", F.abs("n")), "_times", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"))
