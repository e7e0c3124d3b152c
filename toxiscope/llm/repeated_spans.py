"""Cut out passages that already stand earlier in the corpus, byte by byte.

Every window of 100 bytes is filed under the smallest hash of the short grams in it, so equal
windows meet wherever they are.  Windows in a row with one such anchor form a segment.  Equal
segments are copies as a whole.  Different segments with one anchor may still share windows:
only their texts are gathered, in shards with a suffix array each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxiscope.llm.decontamination import sliding_least
from toxiscope.llm.places import CHECK_BITS, place as place_of, whole_groups, with_places
from toxiscope.llm.suffix_arrays import shared_with_previous, suffix_array
from toxiscope.llm.text_blocks import BYTE_VALUES, SliceHashes, mix, text_blocks
from toxiscope.session import shared_dir

WINDOW = 100
GRAM = 20
BLOCK = 1 << 17
SHARD_BYTES = 1 << 21


def segments(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, anchor and content hash of all segments of a block of texts."""
    last = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(data)) + WINDOW <= last)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    rolled = SliceHashes(BYTE_VALUES[data])
    grams = rolled.every(GRAM)
    anchors = sliding_least(grams, WINDOW - GRAM + 1)[starts]
    new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    ends = starts[np.append(new[1:], len(starts)) - 1] + WINDOW
    starts, anchors = starts[new], anchors[new]
    return starts, ends, grams[anchors], rolled.of(starts, ends)


def _pieces(texts: pa.Array):
    """Blocks of texts, with very long texts in pieces that overlap by a window."""
    for first, offsets, data in text_blocks(texts, BLOCK):
        if len(data) <= 4 * BLOCK:
            yield first, 0, offsets, data
            continue
        for at in range(0, len(data), BLOCK):
            piece = data[at:at + BLOCK + WINDOW - 1]
            yield first, at, np.array([0, len(piece)]), piece


def _segments(docs: DataFrame) -> DataFrame:
    """All segments: anchor, content, doc, place and size (negative: a copy within its own text)."""

    def emitted(batches):
        for batch in batches:
            docs_, checks = batch.column("doc").to_numpy(), batch.column("check").to_numpy()
            for first, shift, offsets, data in _pieces(batch.column("text")):
                starts, ends, anchors, contents = segments(offsets, data)
                text = np.searchsorted(offsets, starts, "right") - 1
                # Periodic texts repeat their own segments; only the first needs comparing.
                _, once = np.unique(mix(anchors + contents * np.uint64(3)) + text.astype(np.uint64), return_index=True)
                again = np.ones(len(starts), bool)
                again[once] = False
                place = place_of(starts - offsets[text] + shift, checks[text + first])
                sizes = np.where(again, starts - ends, ends - starts)
                anchors = np.where(again, mix(anchors + starts.astype(np.uint64)), anchors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64)), pa.array(docs_[text + first]),
                     pa.array(place), pa.array(sizes.astype(np.int32))], names=["anchor", "content", "doc", "place", "size"])

    return docs.mapInArrow(emitted, "anchor long, content long, doc long, place long, size int")


def _compare(found: DataFrame) -> DataFrame:
    """Segments that copy an earlier one (anchor null), and the first of each content where an anchor has several."""

    def judged(batches):
        for anchor, content, doc, place, size in whole_groups(batches):
            new_anchor = np.diff(anchor, prepend=~anchor[:1]) != 0
            new = new_anchor | (np.diff(content, prepend=~content[:1]) != 0)
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            copy = (size < 0) | (doc != doc[first]) | (place != place[first])
            group = np.cumsum(new_anchor) - 1
            several = new & (np.bincount(group, new)[group] > 1) & (size > 0)
            rows = copy | several
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[rows], mask=copy[rows]), pa.array(doc[rows]), pa.array(place[rows]), pa.array(np.abs(size[rows]))],
                names=["anchor", "doc", "place", "size"])

    return (found.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "place")
            .mapInArrow(judged, "anchor long, doc long, place long, size int"))


def covered_windows(texts: list[bytes]) -> list[tuple[int, int, int]]:
    """Parts (text, start, end) of ``texts`` that are covered by windows found earlier in the list."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    # Bytes count from 2; 1 ends each text and 0 all of them.
    letters = joined.astype(np.int16) + 2
    letters[starts + sizes] = 1
    letters = np.append(letters, np.int16(0))
    hashes = SliceHashes(BYTE_VALUES[joined]).every(WINDOW)
    text = np.repeat(np.arange(len(texts)), sizes + 1)[:len(hashes)]
    whole = np.arange(len(hashes)) + WINDOW <= (starts + sizes)[text]
    order = suffix_array(letters)
    shared = shared_with_previous(order, hashes)[order]
    order, shared = order[order < len(hashes)], shared[order < len(hashes)]
    order, shared = order[whole[order]], shared[whole[order]]
    groups = np.flatnonzero(~shared)
    if not len(order):
        return []
    groups = groups if len(groups) and groups[0] == 0 else np.append(0, groups)
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    later = np.sort(order[order != first])
    if not len(later):
        return []
    new = np.flatnonzero((np.diff(later, prepend=-2) != 1) | (np.diff(text[later], prepend=-1) != 0))
    ends = later[np.append(new[1:], len(later)) - 1] + WINDOW
    begin = later[new]
    return list(zip(text[begin].tolist(), (begin - starts[text[begin]]).tolist(), (ends - starts[text[begin]]).tolist()))


def _partly_copied(keyed: DataFrame, several: DataFrame) -> DataFrame:
    """Parts of different segments with one anchor that an earlier segment has too."""
    wanted = several.groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("anchor", "place", "size")).alias("asked"))

    def cut(batches):
        for batch in batches:
            rows = []
            texts = batch.column("text").cast(pa.large_binary())
            for doc, check, text, asked in zip(*(c.to_pylist() for c in map(batch.column, ("doc", "check"))), texts, batch.column("asked")):
                data = text.as_py() or b""
                for s in asked.as_py():
                    if s["place"] % (1 << CHECK_BITS) == check:
                        start = s["place"] >> CHECK_BITS
                        rows.append((s["anchor"], doc, s["place"], data[start:start + s["size"]]))
            anchors, docs_, places, parts = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()), pa.array(docs_, pa.int64()), pa.array(places, pa.int64()), pa.array(parts, pa.binary())],
                names=["anchor", "doc", "place", "part"])

    def searched(batches):
        for anchor, doc, place, part in whole_groups(batches):
            # Repeated rows have equal places and aren't copies of each other.
            once = (np.diff(doc, prepend=~doc[:1]) != 0) | (np.diff(place, prepend=~place[:1]) != 0)
            anchor, doc, place, part = (c[once] for c in (anchor, doc, place, part))
            ends = np.cumsum([len(p) for p in part])
            edges = np.append(np.flatnonzero(np.diff(anchor)) + 1, len(anchor))
            low = 0
            while low < len(anchor):  # shards of whole anchor groups
                reach = np.searchsorted(ends, (ends[low - 1] if low else 0) + SHARD_BYTES)
                high = int(edges[max(np.searchsorted(edges, reach, "right") - 1, np.searchsorted(edges, low, "right"))])
                found = covered_windows(list(part[low:high]))
                at = np.array([f[0] for f in found], np.int64) + low
                start = np.array([f[1] for f in found], np.int64)
                size = np.array([f[2] - f[1] for f in found], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[at]), pa.array(place[at] + (start << CHECK_BITS)), pa.array(size)], names=["doc", "place", "size"])
                low = high

    # All columns are passed on, so that this join and that of the result share one shuffle of the texts.
    parts = keyed.join(wanted, F.col("doc") == F.col("of")).mapInArrow(cut, "anchor long, doc long, place long, part binary")
    return (parts.repartition("anchor").sortWithinPartitions("anchor", "doc", "place")
            .mapInArrow(searched, "doc long, place long, size int"))


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Remove from documents (doc_id, text) each byte covered by a 100-byte string that starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one; strings may
    overlap, never cross documents and are judged on the input.  doc_id must be an integer.

    Returns one row per input row: doc_id, n_bytes, removed (maximal removed runs as start and
    end, exclusive, in bytes) and kept, the remaining bytes; a cut may split a character, so
    these are binary.  A null text is empty, a null doc_id comes first, and repeated rows count
    as one document and keep the same bytes.
    """
    shared_dir(docs.sparkSession)
    keyed = with_places(docs.select("doc_id", "text"))
    judged = _compare(_segments(keyed)).checkpoint()
    copies = judged.where("anchor is null").select("doc", "place", "size")
    partly = _partly_copied(keyed, judged.where("anchor is not null"))
    covered = copies.unionAll(partly).groupBy(F.col("doc").alias("of")).agg(
        F.collect_list("place").alias("places"), F.collect_list("size").alias("sizes"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches):
        for batch in batches:
            n_bytes, removed, kept = [], [], []
            texts = batch.column("text").cast(pa.large_binary())
            for text, check, places, sizes in zip(texts, *(batch.column(c) for c in ("check", "places", "sizes"))):
                data = text.as_py() or b""
                n_bytes.append(len(data))
                if not places.is_valid:
                    removed.append([])
                    kept.append(data)
                    continue
                places, sizes = places.values.to_numpy(), sizes.values.to_numpy()
                own = places % (1 << CHECK_BITS) == check.as_py()
                starts, sizes = places[own] >> CHECK_BITS, sizes[own]
                depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + sizes, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                removed.append([{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").field("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(covered, F.col("doc") == F.col("of"), "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
