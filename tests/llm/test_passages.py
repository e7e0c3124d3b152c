"""Operators that compare passages, against brute-force versions."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

import corpus_pipeline
from tests.llm.samples import no_documents, odd_documents, prose
from toxiscope.llm.decontamination import benchmark_overlaps
from toxiscope.llm.line_dedup import drop_repeated_lines
from toxiscope.llm.repeated_spans import remove_repeated_spans
from toxiscope.llm.suffix_arrays import suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def hit_words(text, items, window=10):
    """Positions of words in occurrences of item windows, and the items these are from."""
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for name, item in items:
        own = WORD.findall(lower(item))
        for s in range(max(1, len(own) - window + 1)) if own else []:
            part = own[s:s + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(name))
    return len(words), hit, sorted(found - {"None"})


@pytest.mark.parametrize("block_bytes", [32 << 20, 200])
def test_benchmark_passages_are_found_exactly(spark, block_bytes):
    docs = odd_documents(spark)
    texts = [r.text for r in docs.collect() if r.text]
    items = [(1, " ".join(texts[2].split()[4:30])), (2, " ".join(texts[4].split()[:12])), (3, "copper, SUMMIT"), (4, None),
             (5, "..."), (None, " ".join(texts[9].split()[:11])), (2, " ".join(texts[4].split()[:12]))]
    found = benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    got = sorted((str(r.doc_id), r.n_words, sorted(i for s in r.spans for i in range(s.start, s.end)), r["items"])
                 for r in found.collect())
    want = sorted((str(r.doc_id), n, sorted(hit), names) for r in docs.collect() for n, hit, names in [hit_words(r.text, items)])
    assert got == want and any(x[2] for x in want)


def test_empty_benchmark_and_empty_corpus(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert all(not r.spans for r in benchmark_overlaps(odd_documents(spark), nothing).collect())
    assert benchmark_overlaps(no_documents(spark), nothing).count() == 0
    assert remove_repeated_spans(no_documents(spark)).count() == 0
    assert drop_repeated_lines(no_documents(spark)).count() == 0


def test_only_first_occurrences_of_long_strings_stay(spark):
    docs = odd_documents(spark)
    got = {(r.doc_id, r.n_bytes, bytes(r.kept), tuple(map(tuple, r.removed))) for r in remove_repeated_spans(docs).collect()}
    seen, want = set(), set()
    for doc_id, text in sorted({(r.doc_id, r.text) for r in docs.collect()}, key=lambda x: (x[0] is not None, x[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        runs = tuple(m.span() for m in re.finditer(b"\1+", bytes(gone)))
        want.add((doc_id, len(data), bytes(b for b, g in zip(data, gone) if not g), runs))
    assert got == want and sum(len(x[3]) for x in want) > 5


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=60))
def test_suffix_array_orders_all_suffixes(letters):
    text = np.array([*letters, 0])
    assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def one_edit(a, b):
    """Whether two word lists are at most one inserted, removed or replaced word apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_lines_that_repeat_earlier_ones_go(spark):
    rng = random.Random(5)
    lines = [prose(rng, rng.choice([1, 2, 4, 5, 8, 20])) for _ in range(40)]
    texts = []
    for _ in range(60):
        own = []
        for line in rng.choices(lines, k=5):
            words = line.split(" ")
            at, edit = rng.randrange(len(words)), rng.randrange(6)
            words[at:at + (edit < 2)] = ["new"] if edit in (0, 2) else [words[at]] if edit != 1 else []
            own.append(rng.choice([" ".join(words), "  ".join(words).upper(), ""]))
        texts.append("\n".join(own))
    texts += [None, "", "\n\n"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_dropped_lines string")
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in drop_repeated_lines(docs).collect()}
    earlier, want = [], {}
    for i, text in enumerate(texts):
        rest = []
        for line in (text or "").split("\n"):
            words = lower(line).split()
            again = len(words) >= 3 and any(w == words or min(len(w), len(words)) >= 5 and one_edit(w, words) for w in earlier)
            earlier += [words] if len(words) >= 3 else []
            rest += [] if again else [line]
        want[i] = (None if text is None else "\n".join(rest), len((text or "").split("\n")) - len(rest))
    assert got == want and sum(n for _, n in want.values()) > 50


def test_repeated_rows_keep_the_same_lines(spark):
    docs = odd_documents(spark)
    rows = [r for r in drop_repeated_lines(docs).collect() if r.doc_id == 3]
    assert len(rows) == 3 and len({r.text for r in rows}) == 1 and rows[0].text


def test_copies_leave_no_fragments(spark):
    rng = random.Random(6)
    text = f"Contents\n{prose(rng, 30)}\nPage 2\n{prose(rng, 30)}\n"
    texts = [text, text, "Salt\nPepper", f"{prose(rng, 80)}\n{text}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    assert set(left) == {0, 2, 3, 4} and left[0] == text and left[2] == texts[2]


def test_near_copies_go_and_others_stay(spark):
    rng = random.Random(7)
    originals = [[prose(rng, 28) for _ in range(10)] for _ in range(100)]
    texts = ["\n".join(lines) for lines in originals]
    for lines in originals:
        words = [line.split(" ") for line in lines]
        for _ in range(4):
            rng.choice(words)[rng.randrange(28)] = "changed"
        texts.append("\n".join(map(" ".join, words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.simhash_dedup(spark, corpus_pipeline.line_dedup(spark, docs, ""), "").collect()}
    assert {i: left.get(i) for i in range(100)} == dict(enumerate(texts[:100]))
    assert len(left) <= 110 and all(len(t) > 0.5 * len(texts[i]) for i, t in left.items())
