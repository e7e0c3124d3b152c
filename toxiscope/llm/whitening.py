"""Whiten embedding vectors: project them on their main directions and give each unit variance."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxiscope.llm.eigenvectors import refined_eigenvectors
from toxiscope.llm.vectors import exact_product, matrix, totals, whole
from toxiscope.session import new_run_dir

#: Directions with less than this share of the variance have none; they can't be whitened.
LEAST_SHARE = 1e-12


class Whitened(NamedTuple):
    """Vectors (vec_id, deviation, whitened), the number fitted on, variance shares and the error of the fit."""

    vectors: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def _covariance(fit: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and covariance matrix of whole-number vectors, free of rounding but for the last division.

    Products are taken of the vectors less their rounded mean, so they stay small.
    """
    n = fit.count()
    sums = totals(fit, lambda batch: matrix(batch.column("x"), width).sum(0), width)
    middle = np.array([round(s / n) if n else 0 for s in sums], np.int64)

    def products(batch):
        y = matrix(batch.column("x"), width) - middle
        return exact_product(y, y).ravel()

    squares = totals(fit, products, width * width)
    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    cells = [[np.longdouble(n * squares[i * width + j] - rest[i] * rest[j]) for j in range(width)] for i in range(width)]
    return n, sums, np.array(cells, np.longdouble).reshape(width, width) / np.longdouble(max(n, 1)) ** 2


def whiten(vectors: DataFrame, components: int = 4, width: int | None = None, scale: int = 256) -> Whitened:
    """Whiten ``vectors`` (vec_id, embedding) of floor(scale * entry) on their first ``components`` directions.

    Vectors that are null or hold null or non-finite entries are left out, as are those without ``width``
    entries; by default that is the most frequent length.  Covariance is fitted on each distinct vector once,
    so copies don't bend it.  Directions are numbered by falling variance; there are fewer where the vectors
    span less, and none for one vector or an empty table.  Other columns are ignored.

    Per row: deviation, the squared distance of n times the vector from the sum of all fitted ones (exact), and
    whitened, its coordinates.  identity_error is the largest deviation of the whitened vectors' covariance from the
    identity, measured over the fitted vectors.  Only sums of width x width numbers reach the driver.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", whole(F.col("embedding"), scale).alias("x")).where("x is not null")
    if width is None:
        common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
        width = common.width if common else 0
    rows = rows.where(F.size("x") == width)
    folder = new_run_dir(spark, "whitening")
    rows.select("x").distinct().write.parquet(folder + "/fit")
    fit = spark.read.schema("x array<long>").parquet(folder + "/fit")
    n, sums, covariance = _covariance(fit, width)
    values, directions = refined_eigenvectors(covariance) if width else (np.zeros(0), np.zeros((0, 0)))
    trace = float(np.trace(covariance))
    kept = int((values[:components] > LEAST_SHARE * trace).sum()) if trace > 0 else 0
    turn = directions[:, :kept] / np.sqrt(values[:kept])
    exact_sums = np.array(sums, object)

    def spread(x):
        """n * x - sums, exactly."""
        if n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0) < 1 << 62:
            return x * n - exact_sums.astype(np.int64)
        return x.astype(object) * n - exact_sums

    def moments(batches):
        gram, mean = np.zeros((kept, kept)), np.zeros(kept)
        for batch in batches:
            y = spread(matrix(batch.column("x"), width)).astype(float) / n @ turn
            gram, mean = gram + y.T @ y, mean + y.sum(0)
        cells = np.concatenate([gram.ravel(), mean])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "value"])

    error = 0.0
    if kept:
        found = np.zeros(kept * kept + kept)
        for cell, value in fit.mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
            found[cell] = value / n
        mean = found[kept * kept:]
        error = float(np.abs(found[:kept * kept].reshape(kept, kept) - np.outer(mean, mean) - np.eye(kept)).max())

    def whitened(batches):
        for batch in batches:
            y = spread(matrix(batch.column("x"), width))
            most = int(np.abs(y).max(initial=0))
            exact = y if most * most * width < 1 << 63 else y.astype(object)
            projected = y.astype(float) / n @ turn
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([int(d) for d in (exact ** 2).sum(1)], pa.decimal128(38, 0)),
                 pa.array(list(projected), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return Whitened(rows.mapInArrow(whitened, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"),
                    n, (values[:kept] / trace).tolist() if kept else [], error)
