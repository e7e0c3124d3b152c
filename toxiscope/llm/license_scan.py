"""Find licence notices by their rarest words and the relative positions of these."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxiscope.llm.text_blocks import Words, hash_of_word, text_blocks

#: Short phrases that name a licence; all their words must stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices as licensors word them, each with the phrases that must occur in it word for word.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction",
     ["permission is hereby granted free of charge", "without restriction"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted", ["with or without fee is hereby granted"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("gpl-3", "licensed under the gnu general public license version 3", ["gnu general public license version 3"]),
    ("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license as published "
              "by the free software foundation either version 3 of the license or at your option any later version",
     ["gnu general public license", "version 3 of the license"]),
    ("gpl-2", "licensed under the gnu general public license version 2", ["gnu general public license version 2"]),
    ("gpl-2", "you can redistribute it and or modify it under the terms of the gnu general public license as published "
              "by the free software foundation either version 2 of the license or at your option any later version",
     ["gnu general public license", "version 2 of the license"]),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license"]),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
     ["creative commons attribution sharealike"]),
]
ANCHORS = 5
#: Words that may be added or left out between two anchors of a notice.
DRIFT = 3


class Template:
    """A notice or phrase with its word hashes and the positions of its rarest words."""

    def __init__(self, label: str, text: str, required: list[str], phrase: bool, rarity: dict[str, float]):
        words = text.split()
        self.label, self.phrase = label, phrase
        self.words = np.array([hash_of_word(w) for w in words], np.uint64)
        self.required = [np.array([hash_of_word(w) for w in r.split()], np.uint64) for r in required]
        rarest = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))
        self.anchors = sorted(rarest[:2 if phrase else ANCHORS])


def templates(rarity: dict[str, float]) -> list[Template]:
    return ([Template(label, text, [text], True, rarity) for text, label in PHRASES.items()]
            + [Template(label, text, required, False, rarity) for label, text, required in NOTICES])


def vocabulary() -> list[str]:
    return sorted({w for text in [*PHRASES, *(t for _, t, _ in NOTICES)] for w in text.split()})


def document_frequencies(docs: DataFrame) -> dict[str, int]:
    """In how many documents each licence word occurs, and under "" the number of documents."""
    words = vocabulary()
    hashes = np.array([hash_of_word(w) for w in words], np.uint64)
    order = np.argsort(hashes)
    hashes, ordered = hashes[order], [words[i] for i in order]

    def counted(batches):
        total, seen = 0, np.zeros(len(hashes), np.int64)
        for batch in batches:
            total += batch.num_rows
            for _, offsets, data in text_blocks(batch.column(0)):
                own = Words(offsets, data)
                at = np.minimum(np.searchsorted(hashes, own.hashes), len(hashes) - 1)
                here = np.flatnonzero(hashes[at] == own.hashes)
                texts = np.searchsorted(own.first, here, "right") - 1
                seen += np.bincount(np.unique(texts * len(hashes) + at[here]) % len(hashes), minlength=len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(["", *ordered]), pa.array([total, *seen.tolist()], pa.int64())],
                                         names=["word", "n"])

    found = docs.select("text").mapInArrow(counted, "word string, n long")
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _runs(hashes: np.ndarray, starts: np.ndarray, words: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The starts at which ``words`` stand consecutively within one text."""
    starts = starts[(starts >= 0) & (starts < len(hashes))]
    starts = starts[starts + len(words) <= last[starts]]
    for i, word in enumerate(words):
        starts = starts[hashes[starts + i] == word]
    return starts


def find_templates(own: Words, wanted: list[Template]) -> dict[int, list[dict]]:
    """Licence places by text: every phrase, and each notice's best alignment."""
    last, found = own.last_of_text(), defaultdict(list)
    rare = np.unique(np.concatenate([t.words[t.anchors] for t in wanted]))
    at = np.minimum(np.searchsorted(rare, own.hashes), len(rare) - 1)
    here = np.flatnonzero(rare[at] == own.hashes)
    order = np.argsort(at[here], kind="stable")
    edges = np.searchsorted(at[here][order], np.arange(len(rare) + 1))
    postings = {int(w): here[order[edges[i]:edges[i + 1]]] for i, w in enumerate(rare)}
    for t in wanted:
        anchors = [postings[int(t.words[a])] for a in t.anchors]
        offsets = [at - a for at, a in zip(anchors, t.anchors)]
        if t.phrase:
            starts = np.intersect1d(*offsets) if len(offsets) > 1 else offsets[0]
            for s in _runs(own.hashes, starts, t.words, last).tolist():
                text = int(np.searchsorted(own.first, s, "right")) - 1
                found[text].append({"label": t.label, "phrase": True, "start": s - int(own.first[text]),
                                    "end": s - int(own.first[text]) + len(t.words), "score": 1.0})
            continue
        # The rarest anchors that agree on where the notice starts, up to a few words' drift.
        # A start may lie before its text, so votes of different texts are kept apart by a gap.
        texts, gap = np.searchsorted(own.first, np.concatenate(anchors), "right") - 1, len(t.words) + DRIFT
        votes = np.concatenate(offsets) + texts * gap
        order = np.argsort(votes, kind="stable")
        votes, texts = votes[order], texts[order]
        agreed = np.searchsorted(votes, votes + DRIFT, "right") - np.arange(len(votes)) > len(t.anchors) // 2
        votes, texts = votes[agreed], texts[agreed]
        new = np.diff(votes, prepend=-2 * gap) > DRIFT
        for s, text in zip((votes - texts * gap)[new].tolist(), texts[new].tolist()):
            lo, hi = max(s - DRIFT, int(own.first[text])), min(s + len(t.words) + 2 * DRIFT, int(own.first[text + 1]))
            if not all(len(_runs(own.hashes[lo:hi], np.arange(hi - lo), r, np.full(hi - lo, hi - lo))) for r in t.required):
                continue
            share = float(np.isin(t.words, own.hashes[lo:hi]).mean())
            start = s - int(own.first[text])
            found[text].append({"label": t.label, "phrase": False, "start": max(start, 0),
                                "end": min(start + len(t.words), int(own.count[text])), "score": share})
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in documents (doc_id, text).

    Each phrase or notice is indexed under its words with the highest inverse document
    frequency over all of ``docs``.  A text's rare words are looked up, their positions
    must agree on one start, and the mandatory phrases must then occur word for word.

    Returns one row per input row: doc_id, n_words and places, an array of (label, phrase,
    start, end, score) in words from 0.  ``phrase`` tells phrases from whole notices; the
    score is the share of the notice's words found.  A null text has no words.
    """
    counts = document_frequencies(docs)
    rarity = {w: float(np.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0)))) for w in vocabulary()}
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()),
                       ("score", pa.float64())])

    def scanned(batches):
        wanted = templates(rarity)
        for batch in batches:
            n_words, places = [np.zeros(0, np.int64)], []
            for _, offsets, data in text_blocks(batch.column("text")):
                own = Words(offsets, data)
                found = find_templates(own, wanted)
                n_words.append(own.count)
                places += [found.get(i, []) for i in range(len(own.count))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(n_words), pa.int64()), pa.array(places, pa.list_(place))],
                names=["doc_id", "n_words", "places"])

    return docs.select("doc_id", "text").mapInArrow(scanned, f"doc_id {kind}, n_words long, places array<struct<label:string,"
                                                    "phrase:boolean,start:long,end:long,score:double>>")
