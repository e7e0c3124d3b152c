import random

import pytest

from tests.conftest import rows_of
from toxiscope.operators import corpus_store as CS
from toxiscope.operators.prepare import build_corpus
from toxiscope.schemas import ANNOTATED, POLARITY
from toxiscope.session import new_run_dir


def _tables(spark, posts, words):
    annotated = spark.createDataFrame([(i, 3, 0, 0, 3, label, text) for i, label, text in posts], ANNOTATED) if posts \
        else spark.createDataFrame([], ANNOTATED)
    names = POLARITY.names
    rows = [tuple({"textID": i, "text": text, "sentiment": word}.get(c) for c in names) for i, word, text in words]
    return annotated, spark.createDataFrame(rows, POLARITY)


@pytest.mark.parametrize("seed", [1, 2])
def test_updates_equal_full_builds(spark, seed):
    """Random additions and withdrawals, with few different texts, NULLs, copies and a reserve that runs out."""
    rng = random.Random(seed)
    texts = [None, "", "b", "a", "ä", "a b", "c", "d", "e"]

    def some_posts(start, n):
        return [(start + i, rng.choice([0, 1, 2, None]), rng.choice(texts)) for i in range(n)]

    def some_words(start, n):
        return [(str(start + i), rng.choice(["positive", "neutral", "1", "odd", None]), rng.choice(texts)) for i in range(n)]

    posts, words, cap, reserve = some_posts(0, 40), some_words(0, 30), 12, 2
    store = new_run_dir(spark, "corpus-store")
    version = CS.create(*_tables(spark, posts, words), store, cap, reserve)
    before = build_corpus(*_tables(spark, posts, words), cap)
    assert rows_of(CS.stored_corpus(spark, version, cap)) == rows_of(before)
    for step, (n_new, n_gone) in enumerate([(3, 25), (30, 5), (0, 40)], 1):
        gone_posts, gone_words = rng.sample(posts, min(len(posts), n_gone)), rng.sample(words, min(len(words), n_gone // 2))
        new_posts, new_words = some_posts(100 * step, n_new), some_words(100 * step, n_new)
        posts = [p for p in posts if p not in gone_posts] + new_posts
        words = [w for w in words if w not in gone_words] + new_words
        now = _tables(spark, posts, words)
        new = CS.update(spark, store, _tables(spark, new_posts, new_words), _tables(spark, gone_posts, gone_words), now, cap, reserve)
        assert new == CS.current_version(spark, store)
        after = build_corpus(*now, cap)
        assert rows_of(CS.stored_corpus(spark, new, cap)) == rows_of(after)
        changes = CS.corpus_changes(spark, version, new, cap)
        removed, added = (changes.filter(f"change = '{kind}'").drop("change") for kind in ("removed", "added"))
        assert rows_of(before.exceptAll(removed).unionByName(added)) == rows_of(after)
        assert removed.intersect(added).count() == 0
        version, before = new, after


def test_sources_are_read_only_when_the_reserve_is_used_up(spark):
    posts = [(i, 0, f"text {i:02d}") for i in range(20)]
    store = new_run_dir(spark, "corpus-store")
    CS.create(*_tables(spark, posts, []), store, cap=5, reserve=3)
    none = _tables(spark, [], [])
    # Wrong on purpose: they would show if they were read.
    unread = _tables(spark, [(99, 0, "text 05b")], [])
    version = CS.update(spark, store, none, _tables(spark, posts[:3], []), unread, cap=5, reserve=3)
    assert [r.id for r in CS.stored_corpus(spark, version, 5).orderBy("text").collect()] == [3, 4, 5, 6, 7]
    version = CS.update(spark, store, none, _tables(spark, posts[3:5], []), _tables(spark, posts[5:], []), cap=5, reserve=3)
    assert [r.id for r in CS.stored_corpus(spark, version, 5).orderBy("text").collect()] == [5, 6, 7, 8, 9]
