"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Lines one edit apart share a deletion variant: the line with one word left out, or the line
itself.  All variants are emitted as hashes and meet by equality; the place of the deletion
then tells whether two lines are truly one edit apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from toxiscope.llm.places import CHECK_BITS, later_copies, place, positions, whole_groups, with_places
from toxiscope.llm.text_blocks import BASES, SPACED, SliceHashes, Words, mix, text_blocks
from toxiscope.session import shared_dir

NEWLINE = 10
#: Shorter lines (brackets, rules, single names) give a text its form and are never removed.
LEAST_WORDS = 3
#: One edit changes at most a fifth of a line of so many words; shorter ones must match exactly.
LEAST_EDITED = 5


class Lines:
    """The lines with words of a block of texts, as ranges of words."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        self.words = Words(offsets, data, SPACED)
        breaks = np.flatnonzero(data == NEWLINE)
        text = np.repeat(np.arange(len(self.words.count)), self.words.count)
        passed = np.searchsorted(breaks, self.words.starts)
        begins = (np.diff(text, prepend=-1) > 0) | (np.diff(passed, prepend=-1) > 0)
        self.starts = np.flatnonzero(begins)
        self.ends = np.append(self.starts[1:], len(text)) if len(text) else self.starts
        self.text = text[self.starts]
        self.number = passed[self.starts] - np.searchsorted(breaks, offsets[:-1])[self.text]

    def choose(self, kept: np.ndarray) -> None:
        self.starts, self.ends, self.text, self.number = (x[kept] for x in (self.starts, self.ends, self.text, self.number))


def _half_keys(rolled: SliceHashes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of which lines at most one edit apart share at least one.

    If the longer of two such lines has m words, they agree on their first or last m // 2.
    """
    keys = []
    for longer in (0, 1):
        m = ends - starts + longer
        for side, (a, b) in enumerate(((starts, starts + m // 2), (ends - m // 2, ends))):
            keys.append(mix(rolled.of(a, b) ^ (2 * m + side).astype(np.uint64)).view(np.int64))
    return np.stack(keys, axis=1)


def _spread(doc: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Keys that deal rows which need no partner evenly over the partitions."""
    return mix(doc.view(np.uint64) + mix(places.view(np.uint64))).view(np.int64)


def _each_line(docs: DataFrame) -> DataFrame:
    """Hashes, half keys (0 for short lines) and place of every line with enough words.

    Of equal lines in one batch only the earliest has to meet others, so that a line found
    everywhere sends one row per batch; the rest are marked as copies at once.
    """

    def emitted(batches):
        for batch in batches:
            ids, checks, parts = batch.column("doc").to_numpy(), batch.column("check").to_numpy(), []
            for first, offsets, data in text_blocks(batch.column("text")):
                own = Lines(offsets, data)
                own.choose(own.ends - own.starts >= LEAST_WORDS)
                rolled = SliceHashes(own.words.hashes)
                second = SliceHashes(own.words.hashes, BASES[1]).of(own.starts, own.ends).view(np.int64)
                halves = _half_keys(rolled, own.starts, own.ends)
                halves[own.ends - own.starts < LEAST_EDITED] = 0
                parts.append((rolled.of(own.starts, own.ends).view(np.int64), second, ids[own.text + first],
                              place(own.number, checks[own.text + first]), *halves.T))
            if not parts:
                continue
            one, second, doc, at, *halves = (np.concatenate(c) for c in zip(*parts))
            copy = later_copies([one, second], doc, at)
            one = np.where(copy, _spread(doc, at), one)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (one, second, doc, at, copy, *halves)],
                                             names=["hash", "second", "doc", "place", "copy", "k0", "k1", "k2", "k3"])

    return docs.select("doc", "check", "text").mapInArrow(
        emitted, "hash long, second long, doc long, place long, copy boolean, k0 long, k1 long, k2 long, k3 long")


def _compared(lines: DataFrame) -> DataFrame:
    """Copies of earlier lines (copy true), and lines that may be one edit from another (false)."""

    def copies(batches):
        for one, second, doc, at, copy, *halves in whole_groups(batches):
            copy = copy | later_copies([one, second], doc, at)
            keys = [_spread(doc, at)[copy], *[h[~copy & (h != 0)] for h in halves]]
            kept = [copy, *[~copy & (h != 0) for h in halves]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), *[pa.array(np.concatenate([c[k] for k in kept])) for c in (doc, at, copy)]],
                names=["half", "doc", "place", "copy"])

    def partners(batches):
        for half, doc, at, copy in whole_groups(batches):
            new = np.append(True, half[1:] != half[:-1])
            # A line may send one key twice; it takes another line to make a partner.
            other = np.append(False, ~new[1:] & ((doc[1:] != doc[:-1]) | (at[1:] != at[:-1])))
            group = np.cumsum(new) - 1
            rows = copy | (np.bincount(group, other)[group] > 0)
            yield pa.RecordBatch.from_arrays([pa.array(c[rows]) for c in (doc, at, copy)], names=["doc", "place", "copy"])

    halves = lines.repartition("hash").sortWithinPartitions("hash").mapInArrow(
        copies, "half long, doc long, place long, copy boolean")
    return halves.repartition("half").sortWithinPartitions("half", "doc", "place").mapInArrow(
        partners, "doc long, place long, copy boolean")


def _variants(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Deletion variants of the given lines: hash, the word left out (-1: none) and the line's place.

    ``later``: another line of the batch, earlier in the corpus, leaves the same variant at the same word.
    """
    wanted = lines.groupBy(F.col("doc").alias("of")).agg(F.collect_set("place").alias("places"))

    def emitted(batches):
        for batch in batches:
            ids, checks, parts = batch.column("doc").to_numpy(), batch.column("check").to_numpy(), []
            asked = batch.column("places")
            for first, offsets, data in text_blocks(batch.column("text")):
                own = Lines(offsets, data)
                pairs = [(i << 40) + positions(asked[first + i].values.to_numpy(), checks[first + i]) for i in range(len(offsets) - 1)]
                own.choose(np.isin((own.text << 40) + own.number, np.concatenate(pairs)))
                rolled, n = SliceHashes(own.words.hashes), own.ends - own.starts
                line = np.concatenate([np.arange(len(n)), np.repeat(np.arange(len(n)), n)])
                word = np.concatenate([np.full(len(n), -1), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)])
                starts, ends = own.starts[line], own.ends[line]
                hashes = np.where(word < 0, rolled.of(starts, ends), rolled.without(starts, ends, starts + np.maximum(word, 0)))
                text = own.text[line] + first
                parts.append((hashes.view(np.int64), word, ids[text], place(own.number[line], checks[text])))
            if not parts:
                continue
            hashes, word, doc, at = (np.concatenate(c) for c in zip(*parts))
            later = later_copies([hashes, word], doc, at)
            hashes = np.where(later, _spread(doc, at), hashes)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (hashes, word, doc, at, later)],
                                             names=["variant", "left_out", "doc", "place", "later"])

    # All columns are passed on, so that this join and that of the result share one shuffle of the texts.
    return docs.join(wanted, F.col("doc") == F.col("of")).mapInArrow(
        emitted, "variant long, left_out long, doc long, place long, later boolean")


def _one_edit_later(variants: DataFrame) -> DataFrame:
    """Lines with an earlier line one inserted, removed or replaced word away.

    Two lines that give the same variant by leaving out the same place differ in that word
    only; a line that is itself a variant differs by one inserted word.
    """

    def verified(batches):
        for variant, left_out, doc, at, later in whole_groups(batches):
            whole = left_out < 0
            rank = np.empty(len(doc), np.int64)
            order = np.lexsort([at, doc])
            rank[order] = np.cumsum(np.append(0, (np.diff(doc[order]) != 0) | (np.diff(at[order]) != 0)))
            groups = np.flatnonzero(np.append(True, variant[1:] != variant[:-1]))
            size = np.diff(np.append(groups, len(variant)))
            earliest = np.repeat(np.minimum.reduceat(rank, groups), size)
            itself = np.repeat(np.minimum.reduceat(np.where(whole, rank, len(rank)), groups), size)
            later = later | later_copies([variant, left_out], doc, at) | (np.where(whole, earliest, itself) < rank)
            yield pa.RecordBatch.from_arrays([pa.array(doc[later]), pa.array(at[later])], names=["doc", "place"])

    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(verified, "doc long, place long")


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, checks: pd.Series, places: pd.Series) -> pd.Series:
    def rest(text, check, dropped):
        if text is None or dropped is None:
            return None
        gone = {*positions(dropped, check).tolist()}
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return pd.Series([rest(*x) for x in zip(texts, checks, places)], dtype=object)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from documents (doc_id, text, ...) every line that repeats an earlier one.

    Lines are compared as lower-cased words, so case and spacing don't matter.  A line goes if
    an earlier line (smaller doc_id, then earlier in the text) has the same words or, from five
    words on, differs in one inserted, removed or replaced word.  Lines of fewer than three
    words always stay.

    doc_id must be an integer.  Returns all input columns with the remaining text, and n_dropped_lines (a column of that
    name is replaced).  Rows equal in doc_id and text count as one document and keep the same
    lines; a null doc_id comes first; a null text stays null.
    """
    shared_dir(docs.sparkSession)
    keyed = with_places(docs)
    compared = _compared(_each_line(keyed)).checkpoint()
    edited = _one_edit_later(_variants(keyed, compared.where("not copy").select("doc", "place")))
    dropped = compared.where("copy").select("doc", "place").unionAll(edited).groupBy(F.col("doc").alias("of")).agg(
        F.collect_set("place").alias("dropped"))
    cut = keyed.join(dropped, F.col("doc") == F.col("of"), "left")
    own = F.filter("dropped", lambda p: F.pmod(p, F.lit(1 << CHECK_BITS)) == F.col("check"))
    rest = _without_lines(F.when(F.col("dropped").isNotNull(), F.col("text")), "check", "dropped")
    done = cut.select("row", F.coalesce(rest, "text").alias("text"),
                      F.coalesce(F.size(own), F.lit(0)).cast("long").alias("n_dropped_lines"))
    return done.select(*[F.col(f"row.`{c}`") if c != "text" else F.col("text") for c in docs.columns if c != "n_dropped_lines"],
                       "n_dropped_lines")
