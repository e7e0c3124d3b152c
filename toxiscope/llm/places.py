"""Places in the texts of a corpus, and groups of equal keys in sorted Arrow batches.

A place is a document (its id as a long, null first) and one number: a position in its text
and, in the low bits, a part of the text's hash that tells texts under one id apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CHECK_BITS = 24
FIRST_ID = -(1 << 63)


def with_places(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, ...) as doc, check, text and row, a struct of all columns but the text."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("doc"),
                       F.pmod(F.xxhash64("text"), F.lit(1 << CHECK_BITS)).alias("check"), "text", F.struct(*others).alias("row"))


def place(position: np.ndarray, check: np.ndarray) -> np.ndarray:
    return (position << CHECK_BITS) + check


def positions(places: np.ndarray, check: int) -> np.ndarray:
    """Positions of the places that belong to the text with this check."""
    return places[places % (1 << CHECK_BITS) == check] >> CHECK_BITS


def later_copies(keys: list[np.ndarray], doc: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which rows have an equal row at an earlier place; equal places are no copies of each other."""
    order = np.lexsort([places, doc, *keys])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[first]) | (places[order] != places[first])
    return later


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of batches sorted by the first one, cut so that no group of equal keys is split."""
    kept = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if kept is not None:
            columns = [np.concatenate(pair) for pair in zip(kept, columns)]
        if not len(columns[0]):
            continue
        done = int(np.searchsorted(columns[0], columns[0][-1]))
        kept = [c[done:] for c in columns]
        if done:
            yield [c[:done] for c in columns]
    if kept is not None and len(kept[0]):
        yield kept
