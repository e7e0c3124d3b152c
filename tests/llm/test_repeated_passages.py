"""Removal of repeated passages, against a brute-force version."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import Row

from tests.llm.samples import no_documents, odd_documents, prose
from toxiscope.llm import repeated_passages
from toxiscope.llm.places import CHECK_BITS
from toxiscope.llm.repeated_passages import remove_repeated_passages
from toxiscope.llm.suffix_automata import covered, repeated_strings


def words_of(text):
    return (text or "").encode().split()


def expected(docs, window):
    """Number of words, removed runs and kept words per row; repeated rows count once."""
    places = Counter(tuple(w[i:i + window]) for _, t in {(r.doc_id, r.text) for r in docs} for w in [words_of(t)]
                     for i in range(len(w) - window + 1))
    rows = []
    for r in docs:
        words, gone = words_of(r.text), set()
        for i in range(len(words) - window + 1):
            if places[tuple(words[i:i + window])] > 1:
                gone |= set(range(i, i + window))
        rows.append((str(r.doc_id), len(words), tuple(sorted(gone)), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(rows)


def got(result):
    return sorted((str(r.doc_id), r.n_words, tuple(i for s in r.removed for i in range(s.start, s.end)), r.kept) for r in result.collect())


@pytest.mark.parametrize("window", [35, 6])
def test_all_occurrences_of_long_passages_go(spark, window):
    docs = odd_documents(spark)
    rng = random.Random(2)
    phrase = prose(rng, 40)
    more = [f"{prose(rng, 5)} {phrase}\t{prose(rng, 30)}\v{phrase.upper()}", f"{phrase}\n{prose(rng, 3)}", "on and " * 300, "once \0 zero " * 30]
    docs = docs.unionByName(spark.createDataFrame([Row(doc_id=100 + i, text=t) for i, t in enumerate(more)], "doc_id long, text string"),
                            allowMissingColumns=True)
    want = expected(docs.collect(), window)
    assert got(remove_repeated_passages(docs, window)) == want
    assert sum(len(w[2]) for w in want) > 200


def test_hot_phrases_in_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_PLACES", 20)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 500)
    rng = random.Random(3)
    phrase, copy, part = prose(rng, 12), prose(rng, 50), prose(rng, 8)
    texts = [f"{prose(rng, 14)} {phrase} {prose(rng, 14)}" for _ in range(900)] + [copy] * 70 + [f"{part} {i % 3} {part}" for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert got(remove_repeated_passages(docs, 10)) == expected(docs.collect(), 10)


def test_line_said_over_and_over_makes_few_rows(spark):
    rng = random.Random(4)
    line = prose(rng, 6)
    texts = [f"{prose(rng, 9)} {' '.join([line] * 40)} {prose(rng, 9)}" for _ in range(90)]
    passages = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "doc long, place long, words string")
    found = repeated_passages._repeated_windows(passages, 10).collect()
    gone = {(r.doc, (r.place >> CHECK_BITS) + k) for r in found for k in range(r["size"])}
    want = expected([Row(doc_id=i, text=t) for i, t in enumerate(texts)], 10)
    assert gone == {(int(doc), at) for doc, _, places, _ in want for at in places}
    # A text has 6 different repeated windows, at more than 200 places.
    assert len(found) < 90 * 20


def test_empty_corpus(spark):
    assert remove_repeated_passages(no_documents(spark)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=25), st.integers(1, 2)), max_size=5), st.integers(1, 4))
def test_automaton_knows_what_occurs_twice(passages, window):
    places = Counter()
    for words, n in passages:
        for i in range(len(words) - window + 1):
            places[tuple(words[i:i + window])] += n
    automaton = repeated_strings(passages)
    for words, _ in passages:
        marked = {i for a, b in covered(automaton, words, window) for i in range(a, b)}
        assert marked == {i + k for i in range(len(words) - window + 1) if places[tuple(words[i:i + window])] > 1 for k in range(window)}
