"""k-means over whole-number vectors that scans only those whose nearest centroid may have changed.

Each vector keeps a lower bound of its distance to all centroids but its own.  When centroids
move, the bound is loosened by what the vectors of its cluster can have lost at most, which the
cluster's sphere shows to be less than the full drift.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxiscope.llm.vectors import matrix, totals, whole
from toxiscope.session import new_run_dir

#: Bounds are in floating point, distances are not; ties must reach the exact scan.
SLACK = 1e-6


class Clusters(NamedTuple):
    """Vectors (vec_id, cluster, distance squared), centroids and summed distances per cluster."""

    vectors: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def tightened_drifts(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By cluster and centroid: how much nearer the centroid can have come to any vector of the cluster.

    The cluster lies in a sphere of ``radius`` around its old centroid.  In the plane through that
    centre and both positions of a moved centroid, seen from the middle of the move, a vector at an
    angle t to the direction of the move gains at most cos(t) of its length, and the sphere spans a
    cone of such angles.
    """
    move = (new - old).astype(float)
    drift = np.sqrt((move ** 2).sum(1))
    away = old[:, None, :] - (old + new)[None, :, :] / 2
    far = np.sqrt((away ** 2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((away * move).sum(2) / (far * drift), -1, 1)) - np.arcsin(np.minimum(radius[:, None] / far, 1))
    share = np.where(far > radius[:, None], np.cos(np.clip(angle, 0, np.pi / 2)), 1.0)
    return np.where(drift > 0, drift * np.nan_to_num(share, nan=1.0), 0.0)


def _assign(rows: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None) -> DataFrame:
    """Move each vector to its nearest centroid (ties: the smaller number) and renew its bound."""
    k, width = centroids.shape

    def assigned(batches):
        for batch in batches:
            x = matrix(batch.column("x"), width)
            if loosened is None:
                cluster, lower = np.zeros(len(x), np.int64), np.zeros(len(x))
                distance, unsure = np.zeros(len(x), np.int64), np.ones(len(x), bool)
            else:
                cluster = batch.column("cluster").to_numpy().astype(np.int64)
                lower = batch.column("lower").to_numpy() - loosened[cluster]
                distance = ((x - centroids[cluster]) ** 2).sum(1)
                unsure = np.sqrt(distance.astype(float)) + SLACK >= lower
            rest = x[unsure]
            every = np.stack([((rest - c) ** 2).sum(1) for c in centroids], axis=1)
            nearest = every.argmin(1)
            cluster[unsure] = nearest
            distance[unsure] = every[np.arange(len(rest)), nearest]
            lower[unsure] = np.sqrt(np.partition(every, 1, axis=1)[:, 1]) if k > 1 else np.inf
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(lower)],
                names=["vec_id", "x", "cluster", "distance", "lower"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(assigned, f"vec_id {kind}, x array<long>, cluster int, distance long, lower double")


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, width: int = 64, scale: int = 64) -> Clusters:
    """Cluster ``vectors`` (vec_id, embedding) by k-means on floor(scale * entry), exactly.

    Vectors without exactly ``width`` finite entries are left out.  The first centroids are the k vectors
    whose hash of seed and vec_id is smallest (a null vec_id comes last; fewer vectors make fewer clusters).
    Each round assigns all vectors and moves each centroid to the floor of its vectors' mean; a cluster
    without vectors keeps its centroid.  After the last round all are assigned once more.  Repeated rows
    count as often as they stand there, equal distances go to the smaller cluster number, other columns
    are ignored, and an empty table gives no rows.

    Every round's assignments are written to the shared folder, where the next one starts from.  Only sums
    per cluster reach the driver.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.size("embedding") == width).select("vec_id", whole(F.col("embedding"), scale).alias("x")).where("x is not null")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.x for r in rows.orderBy(draw.asc_nulls_last(), "x").limit(k).collect()], np.int64).reshape(-1, width)
    if not len(centroids):
        return Clusters(rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [], [])
    folder, loosened = new_run_dir(spark, "clusters"), None

    def sums(batch):
        x, cluster = matrix(batch.column("x"), width), batch.column("cluster").to_numpy()
        return np.concatenate([x[cluster == i].sum(0) for i in range(len(centroids))])

    for i in range(rounds + 1):
        _assign(rows, centroids, loosened).write.parquet(f"{folder}/{i}")
        rows = spark.read.parquet(f"{folder}/{i}")
        sizes = {r.cluster: r for r in rows.groupBy("cluster").agg(
            F.count("*").alias("n"), F.max("distance").alias("most"), F.sum("distance").alias("inertia")).collect()}
        if i == rounds:
            break
        total = totals(rows.select("x", "cluster"), sums, centroids.size)
        moved = np.array([[s // sizes[c].n for s in total[c * width:(c + 1) * width]] if c in sizes else centroids[c].tolist()
                          for c in range(len(centroids))], np.int64)
        radius = np.sqrt([float(sizes[c].most) if c in sizes else 0.0 for c in range(len(centroids))])
        drifts = tightened_drifts(centroids, moved, radius)
        np.fill_diagonal(drifts, 0)
        centroids, loosened = moved, drifts.max(1)
    return Clusters(rows.select("vec_id", "cluster", "distance"), centroids.tolist(),
                    [int(sizes[c].inertia) if c in sizes else 0 for c in range(len(centroids))])
