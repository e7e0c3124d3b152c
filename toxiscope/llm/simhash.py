"""Near-duplicate documents by SimHash fingerprints and pigeonring-filtered links."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from toxiscope.llm.components import connected_components
from toxiscope.session import shared_dir

SEED = 42
CHUNK = 1 << 16


def simhash(text: bytes, shingle: int = 4) -> int:
    """Fingerprint of a text's word shingles: bit i is set if over half of their hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """One row (doc_id, row_key, fingerprint as long) per row of ``docs``; no words give 0."""
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")

    def hashed(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = pa.array([simhash(t.as_py() or b"", shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), prints],
                                             names=["doc_id", "row_key", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(hashed, f"doc_id {kind}, row_key long, fingerprint long")


def segment_masks(parts: int) -> list[int]:
    """Masks that cut 64 bits into ``parts`` consecutive segments of nearly equal width."""
    edges = [64 * i // parts for i in range(parts + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def on_pigeonring(differing: np.ndarray, masks: list[int], limit: int) -> np.ndarray:
    """Which bit differences have a chain of segments within its proportional budgets.

    If at most ``limit`` bits differ in all, some segment starts a chain around the ring
    whose first l segments differ in at most l * limit / len(masks) bits, for every l.
    """
    counts = [np.bitwise_count(differing & np.uint64(m)).astype(np.int8) for m in masks]
    found = np.zeros(len(differing), bool)
    for start in range(len(masks)):
        total, fits = 0, ~found
        for length in range(1, len(masks)):
            total = total + counts[(start + length - 1) % len(masks)]
            fits &= total <= length * limit // len(masks)
        found |= fits
    return found


def spanning_links(groups: np.ndarray, prints: np.ndarray, masks: list[int], limit: int) -> np.ndarray:
    """Index pairs that connect all fingerprints of equal (adjacent) groups within ``limit`` bits.

    All pairs of a group are compared, but only those that join two parts are returned:
    fewer than the group has members.
    """
    root, links, at, shift = np.arange(len(prints)), [], np.arange(len(prints)), 0

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    while True:
        shift += 1
        at = at[at + shift < len(prints)]
        at = at[groups[at] == groups[at + shift]]
        if not len(at):
            return np.array(links, np.int64).reshape(-1, 2)
        new = at[root[at] != root[at + shift]]
        differing = prints[new] ^ prints[new + shift]
        near = on_pigeonring(differing, masks, limit)
        new = new[near][np.bitwise_count(differing[near]) <= limit]
        for i in new.tolist():
            a, b = find(i), find(i + shift)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + shift))
        while len(new) and (root != root[root]).any():
            root = root[root]


def close_fingerprints(prints: DataFrame, limit: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints with ``limit`` or fewer differing bits.

    With limit + 2 segments two fingerprints within the limit agree on at least two whole
    segments, so those that agree on a pair of segments meet in one group.
    """
    masks = segment_masks(limit + 2)
    signed = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(masks, 2)]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(signed)]))
    keyed = (prints.select("fingerprint", keys.alias("key")).select("key.pair", "key.bits", "fingerprint")
             .repartition("pair", "bits").sortWithinPartitions("pair", "bits", "fingerprint"))

    def linked(batches):
        kept = [np.zeros(0, np.int64)] * 3

        def links(columns):
            pair, bits, own = columns
            new = np.concatenate([[0], np.cumsum((pair[1:] != pair[:-1]) | (bits[1:] != bits[:-1]))])
            found = spanning_links(new, own.view(np.uint64), masks, limit)
            return pa.RecordBatch.from_arrays([pa.array(own[found[:, 0]]), pa.array(own[found[:, 1]])], names=["a", "b"])

        for batch in batches:
            columns = [np.concatenate([old, batch.column(i).to_numpy()]) for i, old in enumerate(kept)]
            if not len(columns[0]):
                continue
            # The last group may go on in the next batch.
            last = (columns[0] != columns[0][-1]) | (columns[1] != columns[1][-1])
            done = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            kept = [c[done:] for c in columns]
            if done:
                yield links([c[:done] for c in columns])
        if len(kept[0]):
            yield links(kept)

    return keyed.mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, limit: int = 4) -> DataFrame:
    """Group documents (doc_id, text) whose SimHash fingerprints differ in ``limit`` or fewer bits.

    Words are runs of anything but ASCII white space, lower-cased from A-Z; a text of fewer
    than ``shingle`` words is one shingle, and one without words (or null) has fingerprint 0,
    linked like any other.  Copies share a fingerprint and are linked once.

    Returns one row per input row: doc_id, row_key (a hash of doc_id and text), fingerprint
    (long), group_key (one value per group) and component_id, the smallest doc_id reachable
    over links (null ids don't count).
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(close_fingerprints(distinct, limit))
    rooted = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("member"), "first_id", F.coalesce("component", "fingerprint").alias("root"))
    least = rooted.groupBy(F.col("root").alias("top")).agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(least, F.col("root") == F.col("top")).select("member", F.col("root").alias("group_key"), "component_id")
    return rows.join(labels, F.col("fingerprint") == F.col("member")).select(
        "doc_id", "row_key", "fingerprint", "group_key", "component_id")
