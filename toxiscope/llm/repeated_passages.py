"""Remove passages of many words that stand anywhere else in the corpus too.

Every window of words is filed under the smallest hash of the short runs of words in it, its
anchor, so equal windows share an anchor wherever they are.  An anchor found at several places
belongs to the first document that has it, and the reference is dealt into shards by these
documents, so a copied passage stays whole.  A suffix automaton is built of each shard, once per
wording, and sent to every task that reads passages of the shard: the words of the documents
stream through it.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxiscope.llm.decontamination import sliding_least
from toxiscope.llm.places import CHECK_BITS, place as place_of
from toxiscope.llm.suffix_automata import covered, repeated_strings
from toxiscope.llm.text_blocks import AS_WRITTEN, SliceHashes, Words, text_blocks
from toxiscope.session import shared_dir

#: Words of passages in one shard of the reference; its automaton takes a few megabytes.
SHARD_WORDS = 100_000
#: Places of an anchor whose passages one task reads; more are dealt over several tasks.
HOT_PLACES = 1_000
BLOCK = 1 << 18


def _passages(texts: pa.Array, window: int, gram: int):
    """Text, first word, number of words, anchor and content hash of all passages, and the anchor's places in each."""
    for first, offsets, data in text_blocks(texts, BLOCK):
        words = Words(offsets, data, AS_WRITTEN)
        starts = np.flatnonzero(np.arange(len(words.hashes)) + window <= words.last_of_text())
        if not len(starts):
            continue
        rolled = SliceHashes(words.hashes)
        grams = rolled.every(gram)
        at = sliding_least(grams, window - gram + 1)[starts]
        anchors = grams[at]
        new = np.flatnonzero((np.diff(anchors, prepend=~anchors[:1]) != 0) | (np.diff(starts, prepend=-2) != 1))
        ends = starts[np.append(new[1:], len(starts)) - 1] + window
        n = np.add.reduceat(np.diff(at, prepend=-1) != 0, new, dtype=np.int64)
        starts = starts[new]
        text = np.searchsorted(words.first, starts, "right") - 1
        yield text + first, starts - words.first[text], ends - starts, anchors[new], rolled.of(starts, ends), np.maximum(n, 1)


def _shared_passages(keyed: DataFrame, window: int, gram: int) -> DataFrame:
    """Per document, its stretches with an anchor of ``gram`` words that other places have too, in ``many`` wordings or not."""

    def emitted(batches):
        for batch in batches:
            docs, checks = batch.column("doc").to_numpy(), batch.column("check").to_numpy()
            for text, start, size, anchor, content, n in _passages(batch.column("text"), window, gram):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array((content % np.uint64(64)).astype(np.int32)), pa.array(docs[text]),
                     pa.array(place_of(start, checks[text])), pa.array(size), pa.array(n)],
                    names=["anchor", "content", "doc", "place", "size", "n"])

    found = keyed.select("doc", "check", "text").mapInArrow(
        emitted, "anchor long, content int, doc long, place long, size long, n long")
    # 64 bits of a hash tell few wordings from hundreds.
    wordings = F.bit_count(F.bit_or(F.expr("shiftleft(1L, content)")))
    shared = found.groupBy(F.col("anchor").alias("known")).agg(
        F.sum("n").alias("places"), F.min("doc").alias("home"), (wordings == 64).alias("many")).where("places > 1")
    return (found.join(shared, F.col("anchor") == F.col("known")).groupBy(F.col("doc").alias("of"))
            .agg(F.collect_list(F.struct("place", "size", "home", "places", "many")).alias("asked")))


def _merged(asked: list[dict], check: int, shards: int, window: int):
    """Stretches of one text as (start, end, shard, tasks to share it); neighbours in one shard are joined.

    Stretches around a phrase in very many wordings come without a shard.
    """
    last = None
    for a in sorted((a for a in asked if a["place"] % (1 << CHECK_BITS) == check), key=lambda a: a["place"]):
        start, hot = a["place"] >> CHECK_BITS, a["places"] > HOT_PLACES
        end, tasks = start + a["size"], a["places"] // HOT_PLACES + 1
        shard = None if a["many"] else a["home"] if hot else a["home"] % shards
        if last and last[2] == shard and last[1] == start + window - 1:
            last = last[0], end, shard, max(tasks, last[3])
            continue
        if last:
            yield last
        last = start, end, shard, tasks
    if last:
        yield last


def _passages_of(keyed: DataFrame, shared: DataFrame, shards: int, window: int) -> DataFrame:
    """The words of shared stretches with their shard."""

    def cut(batches):
        for batch in batches:
            rows = []
            texts = batch.column("text").cast(pa.large_binary())
            for doc, check, text, asked in zip(*(batch.column(c).to_pylist() for c in ("doc", "check")), texts, batch.column("asked")):
                words = (text.as_py() or b"").split()
                for start, end, shard, tasks in _merged(asked.as_py(), check, shards, window):
                    rows.append((shard, tasks, doc, (start << CHECK_BITS) + check, b" ".join(words[start:end])))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()])],
                                             names=["shard", "salts", "doc", "place", "words"])

    # All columns are passed on, so that this join and that of the result share one shuffle of the texts.
    return keyed.join(shared, F.col("doc") == F.col("of")).mapInArrow(
        cut, "shard long, salts long, doc long, place long, words string")


def _word_hashes(texts: pa.Array):
    """The word hashes of each text."""
    for _, offsets, data in text_blocks(texts, BLOCK):
        words = Words(offsets, data, AS_WRITTEN)
        hashes = words.hashes.tolist()
        for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            yield hashes[low:high]


def _automata(passages: DataFrame) -> DataFrame:
    """One automaton per shard and salt: what stands at two places or more in the shard's passages."""
    wordings = passages.groupBy("shard", "words").agg(
        F.max("salts").alias("salts"), F.min("at").alias("first"), F.max("at").alias("last"))

    def built(batches):
        shard, salts, held = None, 1, []

        def done():
            automaton = repeated_strings(held)
            small = pa.array([pickle.dumps(automaton)] if len(automaton[0]) > 1 else [], pa.large_binary())
            return pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(small), pa.int64()), pa.array([salts] * len(small), pa.int64()), small.cast(pa.binary())],
                names=["shard", "salts", "automaton"])

        for batch in batches:
            copies = (np.array(batch.column("first")) != np.array(batch.column("last"))) + 1
            for s, n, k, words in zip(*(batch.column(c).to_pylist() for c in ("shard", "salts")), copies.tolist(),
                                      _word_hashes(batch.column("words"))):
                if s != shard:
                    if held:
                        yield done()
                    shard, salts, held = s, 1, []
                salts = max(salts, n)
                held.append((words, k))
        if held:
            yield done()

    made = wordings.repartition("shard").sortWithinPartitions("shard").mapInArrow(built, "shard long, salts long, automaton binary")
    return made.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"), "automaton")


def _matched(passages: DataFrame, window: int) -> DataFrame:
    """Parts of the passages that stand elsewhere too, by streaming them through the automata."""

    def read(batches):
        shard = automaton = None
        for batch in batches:
            docs, places, sizes = [], [], []
            made = batch.column("automaton")
            for i, (of, doc, place, words) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("shard", "doc", "place")),
                                                            _word_hashes(batch.column("words")))):
                if made[i].is_valid:
                    shard, automaton = of, pickle.loads(made[i].as_py())
                elif of == shard:
                    for start, end in covered(automaton, words, window):
                        docs.append(doc)
                        places.append(place + (start << CHECK_BITS))
                        sizes.append(end - start)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (docs, places, sizes)], names=["doc", "place", "size"])

    stream = passages.select("shard", F.pmod("at", "salts").alias("salt"), "doc", "place", "words", F.lit(None).cast("binary").alias("automaton"))
    return (stream.unionByName(_automata(passages), allowMissingColumns=True).repartition("shard", "salt")
            .sortWithinPartitions("shard", "salt", F.col("automaton").isNull())
            .mapInArrow(read, "doc long, place long, size long"))


def _repeated_windows(passages: DataFrame, window: int) -> DataFrame:
    """Parts covered by windows at two places or more, by the windows' own hashes.

    For stretches around long phrases in hundreds of surroundings: the automaton of these would have no size bound.
    Overlapping places of one window, as in a line said over and over, are one row.
    """

    def windows(batches):
        for batch in batches:
            docs, places = (batch.column(c).to_numpy() for c in ("doc", "place"))
            for first, offsets, data in text_blocks(batch.column("words"), BLOCK):
                words = Words(offsets, data, AS_WRITTEN)
                starts = np.flatnonzero(np.arange(len(words.hashes)) + window <= words.last_of_text())
                if not len(starts):
                    continue
                hashes = SliceHashes(words.hashes).of(starts, starts + window)
                text = np.searchsorted(words.first, starts, "right") - 1
                order = np.lexsort([starts, hashes, text])
                starts, hashes, text = starts[order], hashes[order], text[order]
                new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(hashes, prepend=~hashes[:1]) != 0)
                                     | (np.diff(starts, prepend=0) > window))
                sizes = starts[np.append(new[1:], len(starts)) - 1] + window - starts[new]
                of = text[new] + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[of]), pa.array(places[of] + ((starts[new] - words.first[text[new]]) << CHECK_BITS)),
                     pa.array(sizes.astype(np.int64)), pa.array(hashes[new].view(np.int64))], names=["doc", "place", "size", "window"])

    every = passages.select("doc", "place", "words").mapInArrow(windows, "doc long, place long, size long, window long")
    at = F.xxhash64("doc", "place")
    again = every.groupBy(F.col("window").alias("known")).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.max("size").alias("most")) \
        .where((F.col("first") != F.col("last")) | (F.col("most") > window))
    return every.join(again, F.col("window") == F.col("known")).select("doc", "place", "size")


def _repeated(keyed: DataFrame, window: int, gram: int) -> DataFrame:
    """Parts of the documents (doc, check, text) that stand elsewhere too, as doc, place and size.

    Stretches around phrases in hundreds of surroundings are filed again under phrases of twice the length, which
    have fewer surroundings.
    """
    shared = _shared_passages(keyed, window, gram).checkpoint()
    words = shared.agg(F.sum(F.aggregate("asked", F.lit(0).cast("long"), lambda n, a: n + a["size"]))).first()[0] or 0
    passages = _passages_of(keyed, shared, words // SHARD_WORDS + 1, window).withColumn("at", F.xxhash64("doc", "place"))
    matched = _matched(passages.where("shard is not null"), window)
    many = passages.where("shard is null").checkpoint()
    if many.isEmpty():
        return matched
    if 2 * gram > window:
        return matched.unionAll(_repeated_windows(many, window))
    inner = _repeated(many.select(F.col("at").alias("doc"), F.lit(0).cast("long").alias("check"), F.col("words").alias("text")), window, 2 * gram)
    stretches = many.select("at", F.col("doc").alias("of"), F.col("place").alias("from")).distinct()
    return matched.unionAll(inner.join(stretches, F.col("doc") == F.col("at")).select(
        F.col("of").alias("doc"), (F.col("from") + F.col("place")).alias("place"), "size"))


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from documents (doc_id, text) each word covered by ``window`` words in a row found anywhere else.

    Words are whatever stands between ASCII white space, as written.  Elsewhere is another document
    or another start in the same one; all occurrences go, the first included, and windows are judged
    on the input.  doc_id must be an integer.

    Returns one row per input row: doc_id, n_words, removed (maximal removed runs as start and end,
    exclusive, in words) and kept (the remaining words, joined by one space).  A null or empty text has
    no words.  Rows that repeat a document, id and text, count as one document, so they don't remove
    each other; equal texts under different ids, or without one, do unless both lack an id.  Texts of any
    length are read whole; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    text_hash = F.xxhash64("text")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), text_hash).alias("doc"),
                        F.pmod(text_hash, F.lit(1 << CHECK_BITS)).alias("check"), "text", "doc_id")
    gone = _repeated(keyed, window, max(1, window // 4)).groupBy(F.col("doc").alias("of")).agg(
        F.collect_list("place").alias("places"), F.collect_list("size").alias("sizes"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches):
        for batch in batches:
            n_words, removed, kept = [], [], []
            texts = batch.column("text").cast(pa.large_binary())
            for text, check, places, sizes in zip(texts, *(batch.column(c) for c in ("check", "places", "sizes"))):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                runs = []
                if places.is_valid:
                    places, sizes = places.values.to_numpy(), sizes.values.to_numpy()
                    own = places % (1 << CHECK_BITS) == check.as_py()
                    for start, size in sorted(zip((places[own] >> CHECK_BITS).tolist(), sizes[own].tolist())):
                        if runs and runs[-1]["end"] >= start:
                            runs[-1]["end"] = max(runs[-1]["end"], start + size)
                        else:
                            runs.append({"start": start, "end": start + size})
                for run in reversed(runs):
                    del words[run["start"]:run["end"]]
                removed.append(runs)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(removed, span), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(gone, F.col("doc") == F.col("of"), "left").mapInArrow(
        cut, f"doc_id {kind}, n_words long, removed array<struct<start:long,end:long>>, kept string")
