"""Find passages of a benchmark in documents by winnowed fingerprints.

From every run of consecutive k-word hashes the smallest is kept as fingerprint.
Two texts that share a passage of the guaranteed length share the run and so the
fingerprint; hits are then extended to all whole windows that hold them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxiscope.llm.text_blocks import SliceHashes, Words, text_blocks

POSITION = np.uint64((1 << 28) - 1)
OVERLAP_SCHEMA = ("doc_id {id}, row_key long, n_words long, spans array<struct<start:long,end:long>>, "
                  "items array<string>")


def _gram_size(length: int) -> int:
    return (length + 1) // 2


def sliding_least(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each start, the position of the (first) smallest of ``width`` hashes in a row."""
    least = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
    done = 1
    while done < width and done < len(least):
        step = min(done, width - done)
        least[:-step] = np.minimum(least[:-step], least[step:])
        done += step
    return (least & POSITION).astype(np.int64)


def winnow(hashes: np.ndarray, width: int, runs: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash in each run of ``width`` hashes that starts at ``runs``."""
    chosen = np.zeros(len(hashes), bool)
    chosen[sliding_least(hashes, width)[runs]] = True
    return np.flatnonzero(chosen)


def _found(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values


class PassageIndex:
    """Fingerprints and windows of one block of benchmark items, by window length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.names = np.array([name for name, _ in items], object)
        self.by_length = []
        texts = pa.array([text for _, text in items], pa.string())
        found: dict[int, list] = {}
        for first, offsets, data in text_blocks(texts):
            words = Words(offsets, data)
            rolled, last = SliceHashes(words.hashes), words.last_of_text()
            owner = np.repeat(np.arange(len(words.count)), words.count)
            length = np.minimum(words.count, window)[owner]
            for n in np.unique(length):
                runs = np.flatnonzero((length == n) & (np.arange(len(last)) + n <= last))
                k = _gram_size(int(n))
                grams = rolled.every(k)
                found.setdefault(int(n), []).append(
                    (grams[winnow(grams, int(n) - k + 1, runs)], rolled.of(runs, runs + n), owner[runs] + first))
        for n, parts in sorted(found.items()):
            prints, windows, owners = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(windows, kind="stable")
            self.by_length.append((n, np.unique(prints), windows[order], owners[order]))

    def search(self, words: Words) -> tuple[np.ndarray, list[set]]:
        """Which words lie in an occurrence of a window, and the items found in each text."""
        hit, items = np.zeros(len(words.hashes), bool), [set() for _ in words.count]
        rolled, last = SliceHashes(words.hashes), words.last_of_text()
        for n, prints, windows, owners in self.by_length:
            runs = np.flatnonzero(np.arange(len(last)) + n <= last)
            if not len(runs):
                continue
            k = _gram_size(n)
            grams = rolled.every(k)
            shared = winnow(grams, n - k + 1, runs)
            shared = shared[_found(grams[shared], prints)]
            starts = np.unique((shared[:, None] - np.arange(n - k + 1)).ravel())
            starts = starts[(starts >= 0)]
            starts = starts[starts + n <= last[starts]]
            hashes = rolled.of(starts, starts + n)
            known = _found(hashes, windows)
            starts, hashes = starts[known], hashes[known]
            for i in range(n):
                hit[starts + i] = True
            texts = np.searchsorted(words.first, starts, "right") - 1
            pairs = np.unique(np.stack([texts.astype(np.uint64), hashes]), axis=1)
            for text, low, high in zip(pairs[0].astype(np.int64), np.searchsorted(windows, pairs[1]),
                                       np.searchsorted(windows, pairs[1], "right")):
                items[text].update(self.names[owners[low:high]])
        return hit, items


def _spans(hit: np.ndarray, first: int, last: int) -> list[dict]:
    own = np.concatenate([[False], hit[first:last], [False]])
    edges = np.flatnonzero(own[1:] != own[:-1])
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _scan(docs: DataFrame, items: list, window: int, all_rows: bool) -> DataFrame:
    """One pass over the documents for one block of items."""
    schema = OVERLAP_SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches):
        index = PassageIndex(shared.value, window)
        for batch in batches:
            n_words, spans, names = [], [], []
            for _, offsets, data in text_blocks(batch.column("text")):
                words = Words(offsets, data)
                hit, items_of = index.search(words)
                touched = np.add.reduceat(np.append(hit, False), words.first[:-1]) * (words.count > 0)
                n_words.append(words.count)
                for i, any_hit in enumerate(touched):
                    spans.append(_spans(hit, words.first[i], words.first[i + 1]) if any_hit else [])
                    names.append(sorted(x for x in items_of[i] if x is not None))
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *n_words]), pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(names, pa.list_(pa.string()))],
                names=["doc_id", "row_key", "n_words", "spans", "items"])
            yield out if all_rows else out.filter(pa.array([bool(x) for x in spans], pa.bool_()))

    return docs.mapInArrow(search, schema)


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> list[list]:
    """The items in blocks of about ``block_bytes`` of text, each small enough to broadcast."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [[tuple(r) for r in items.where(block == i).collect()] for i in range(n)]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_bytes: int = 32 << 20) -> DataFrame:
    """Words of each document (doc_id, text) that lie in a passage of a benchmark item (item_id, text).

    Words are lower-cased runs of letters, digits and non-ASCII characters.  A passage
    is ``window`` consecutive item words, or a whole item of fewer.  The items are the
    query set: they are searched in blocks of ``block_bytes``, one pass over the documents
    for each, so neither memory nor broadcasts grow with the benchmark.

    Returns one row per input row: doc_id, row_key (a hash of
    doc_id and text), n_words, spans (merged runs of hit
    words, end exclusive) and items (ids as text, sorted).  A null text has no words; an
    item without id marks words but can't be listed; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    first, *others = _item_blocks(benchmark, block_bytes)
    found = _scan(docs, first, window, all_rows=True)
    if not others:
        return found
    more = reduce(DataFrame.unionAll, [_scan(docs, block, window, all_rows=False) for block in others])
    # Copies of a row have equal results, so a set per key holds them all.
    more = more.groupBy(F.col("row_key").alias("key")).agg(
        F.flatten(F.collect_set("spans")).alias("more_spans"), F.flatten(F.collect_set("items")).alias("more_items"))
    spans = F.array_sort(F.concat("spans", F.coalesce("more_spans", F.array())))
    return found.join(more, F.col("row_key") == F.col("key"), "left").select(
        "doc_id", "row_key", "n_words", merged_spans(spans).alias("spans"),
        F.array_sort(F.array_distinct(F.concat("items", F.coalesce("more_items", F.array())))).alias("items"))


def merged_spans(spans):
    """Join overlapping and touching spans of an ordered array."""
    def add(done, span):
        end = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            end["start"].alias("start"), F.greatest(end["end"], span["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), joined).otherwise(
            F.concat(done, F.array(span)))
    return F.aggregate(spans, F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"), add)
