"""Skew-safe ordering primitives: first-n per group and full ranks per group.

The corpus groups rows by label, and one label can hold most of the data, so
a plain ``row_number().over(partitionBy(label))`` would send that label to a
single task.  Both helpers here bound the rows any one task sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxiscope.session import ensure_settings

# Buckets of input partitions whose first rows are merged before the last step of first-n.
FAN_IN = 64
# Largest rank table joined back by broadcast; larger ones use a shuffle join.
BROADCAST_ROWS = 200_000


def _cols(items: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def first_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                      n: int, rank_col: str | None = None, fan_in: int = FAN_IN) -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order_cols`` order.

    Every input partition keeps at most n rows per group (a map-side
    ``WindowGroupLimit``).  These are merged in two steps: first in ``fan_in``
    buckets of input partitions, then across the buckets, so one task of the last
    step sorts at most ``fan_in * n`` rows of a group, however skewed the groups
    are.  Rows tied on every order column are identical, so which copy survives
    does not matter.
    """
    ensure_settings(df.sparkSession, n)

    def first(rows: DataFrame, keys: list[str]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*_cols(order_cols))
        return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)

    bucketed = df.withColumn("_bucket", F.spark_partition_id() % fan_in)
    merged = first(bucketed, [*group_cols, "_bucket"]).drop("_rank", "_bucket")
    out = first(merged, list(group_cols))
    return out.withColumnRenamed("_rank", rank_col) if rank_col else out.drop("_rank")


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                       rank_col: str = "rank") -> DataFrame:
    """Number every row 1, 2, ... within its group in ``order_cols`` order.

    A range-partitioned sort spreads even a single huge group over many
    tasks; rows equal in every key are told apart by their position, so they spread too.  Each task numbers its rows locally; a small table of per-task,
    per-group counts gives every task its starting offset, and is joined back
    (broadcast when its size is checked to be small).  The sorted rows are
    checkpointed to the shared folder so both passes see the same numbering.
    """
    spark = df.sparkSession
    from toxiscope.session import shared_dir
    shared_dir(spark)
    groups = list(group_cols)
    order = _cols(order_cols)
    keys = _cols(groups) + order
    nparts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    positioned = (df.withColumn("_row", F.monotonically_increasing_id())
                  .repartitionByRange(nparts, *keys, F.col("_row")).drop("_row")
                  .sortWithinPartitions(*keys)
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    stats = positioned.groupBy("_pid", *groups).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .select(F.col("_pid").alias("_k_pid"), *[F.col(g).alias(f"_k_{g}") for g in groups],
                "_first", "_before")
    n_offsets = offsets.count()
    if n_offsets <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    cond = [F.col("_pid") == F.col("_k_pid")]
    cond += [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in groups]
    joined = positioned.join(offsets, cond, "inner")
    rank = (F.col("_before") + (F.col("_pos") - F.col("_first")) + F.lit(1)).cast("long")
    return joined.select(*[F.col(c) for c in df.columns], rank.alias(rank_col))


def prefix_sums(df: DataFrame, order_cols: Sequence, value_cols: Sequence[str]) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over all rows earlier in the global order.

    The frame is range-partitioned and sorted (no single-task window), and
    checkpointed to the shared folder.  Each partition computes local running
    sums in Arrow batches; per-partition totals (one row per partition, a size
    set by the partition count) give the offsets, joined back by broadcast.
    Rows tied on the order columns get consistent sums only when the caller
    aggregates ties first.
    """
    from pyspark import TaskContext

    from toxiscope.session import shared_dir
    spark = df.sparkSession
    shared_dir(spark)
    order = _cols(order_cols)
    nparts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(nparts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    values = list(value_cols)
    fields = ", ".join(f"{v}_before_local long" for v in values)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema.fields]
                       + ["_pid int", fields])

    def local_running(batches):
        pid = TaskContext.get().partitionId()
        carry = {v: 0 for v in values}
        for pdf in batches:
            for v in values:
                col = pdf[v].fillna(0).astype("int64")
                pdf[f"{v}_before_local"] = col.cumsum() - col + carry[v]
                carry[v] += int(col.sum())
            pdf["_pid"] = pid
            yield pdf

    local = ordered.mapInPandas(local_running, schema)
    totals = local.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{v}").over(w), F.lit(0)).alias(f"_o_{v}")
                                      for v in values])
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(*[F.col(c) for c in df.columns],
                         *[(F.col(f"{v}_before_local") + F.col(f"_o_{v}")).cast("long").alias(f"{v}_before")
                           for v in values])
