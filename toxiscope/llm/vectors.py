"""Embedding vectors as whole numbers, and sums over all of them that are exact in any order."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def whole(vector: Column, scale: int) -> Column:
    """floor(scale * entry) of each entry; null if the vector or an entry is null or not finite.

    Scaled entries must stay below 2**27 in magnitude, so that squared distances fit a long.
    """
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * scale)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists of ``width`` longs as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left.T @ right of whole numbers, in floating point wherever that is exact."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * len(left)
    if most < 1 << 53:
        return (left.T.astype(float) @ right.astype(float)).astype(np.int64)
    return left.T @ right


def totals(rows: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], size: int) -> list[int]:
    """Sums of the ``size`` whole numbers that ``partial`` makes of each batch; each task adds up its own first."""

    def added(batches):
        sums = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                sums += partial(batch)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], names=["cell", "value"])

    done = rows.mapInArrow(added, "cell long, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    found = [0] * size
    for cell, value in done.collect():
        found[cell] = int(value)
    return found
