"""Cross-validation, suspect labels, explanations and word drift on small made-up corpora."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from tests.conftest import rows_of
from toxiscope.operators import features as FE
from toxiscope.operators import model as ML
from toxiscope.operators import tuning as TU

WORDS = "calm morning harbour tea walk garden music window train letter".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up posts: toxic ones mostly say "clown"; two labels are wrong."""
    rng = random.Random(1)
    rows = [(i, i % 2, " ".join(rng.choices(WORDS, k=6) + ["clown"] * (i % 2 and rng.random() < 0.95))) for i in range(300)]
    rows += [(900, 0, "clown clown clown"), (901, 1, "calm tea garden walk")]
    path = str(tmp_path_factory.mktemp("posts") / "corpus")
    spark.createDataFrame(rows, "id long, label int, text string").withColumn("fold", TU.fold_of(F.col("text"), 3)).write.parquet(path)
    return spark.read.parquet(path)


def test_weights_without_a_fold_equal_a_direct_fit(corpus):
    hashed = TU.hashed_rows(corpus, 500)
    weights = TU.weights_without_fold(hashed)
    assert sorted(weights) == [0, 1, 2]
    for fold, own in weights.items():
        direct = IDF(inputCol="rawFeatures", outputCol="x").fit(hashed.filter(F.col("fold") != fold)).idf.toArray()
        assert np.allclose(own, direct, rtol=1e-12, atol=0)


def test_cross_validation_counts_every_row_once_and_finds_the_signal(corpus):
    found = TU.cross_validation(corpus, [200, 1000], [0.0, 0.01])
    assert len(found) == 2 * 2 * 3 and sum(f[-1] for f in found) == 3
    for width, penalty in {f[:2] for f in found}:
        assert sum(f[4] for f in found if f[:2] == (width, penalty)) == 302
    assert all(f[3] + f[4] == 302 for f in found) and max(f[5] for f in found) > 0.9
    mean = {s: np.mean([f[5] for f in found if f[:2] == s]) for s in {f[:2] for f in found}}
    assert {f[:2] for f in found if f[-1]} == {min(mean, key=lambda s: (-mean[s], s))}


def test_wrong_labels_stand_out(corpus):
    scores = TU.held_out_scores(corpus, 1000, [0.01])
    rows = {r.id: r for df in scores.values() for r in df.collect()}
    assert len(rows) == 302 and rows[900].probability > 0.9 and rows[901].probability < 0.5


def test_fold_that_leaves_one_label_fails(spark):
    rows = spark.createDataFrame([(1, "a b", 0), (0, "c d", 1), (0, "e f", 1)], "label int, text string, fold int")
    with pytest.raises(ValueError):
        TU.held_out_scores(rows, 10, [0.0])


def test_contributions_add_up_to_the_score(spark, corpus):
    model = ML.fit_pipeline(corpus, num_features=64)
    texts = ["clown clown tea", "", "  calm  the  garden", "the", "unheardof words here", None, "clown clown tea"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    parts = ML.explain(model, rows).collect()
    chance = {r.id: r.probability for r in ML.score(model, rows).collect()}
    assert {p.id for p in parts} == set(chance) == {0, 1, 2, 3, 4, 6}
    for i, p in chance.items():
        assert math.isclose(1 / (1 + math.exp(-sum(x.contribution for x in parts if x.id == i))), p, abs_tol=1e-12)
        assert sum(x.token is None and x.n is None for x in parts if x.id == i) == 1
    assert {(p.token, p.n) for p in parts if p.id == 0} == {("clown", 2), ("tea", 1), (None, None)}


def test_rare_and_frequent_words_are_explained_alike(spark, corpus, monkeypatch):
    model = ML.fit_pipeline(corpus, num_features=500, regParam=0.01)
    texts = ["tea clown tea", "tea garden", "tea", "", "calm tea tea tea"]
    rows = spark.createDataFrame([*enumerate(texts), (1, "garden calm"), (None, "tea")], "id long, text string")
    want = rows_of(ML.explain(model, rows))
    monkeypatch.setattr(ML, "FREQUENT_WORDS", 1)
    explained = ML.explain(model, rows)
    assert rows_of(explained) == want
    assert {(r.token, r.n) for r in explained.where("id = 1 AND token IS NOT NULL").collect()} == {("tea", 1), ("garden", 2), ("calm", 1)}


def test_drift_is_silent_on_the_same_texts_and_names_new_words(spark, corpus):
    rng = random.Random(2)
    texts = [r.text for r in corpus.collect()]
    days = [("2026-03-01", t) for t in rng.choices(texts, k=250)]
    days += [("2026-03-02", t + (" newword" if i % 3 else "")) for i, t in enumerate(rng.choices(texts, k=250))] + [("2026-03-03", "tea")]
    messages = spark.createDataFrame(days, "day string, text string").withColumn("day", F.col("day").cast("date"))
    found = {str(r.day): r for r in FE.word_drift(corpus, messages).collect()}
    assert (found["2026-03-01"].alarm, found["2026-03-01"].shifted_tokens) == (False, []) and found["2026-03-01"].n_tested == 11
    assert found["2026-03-02"].alarm and found["2026-03-02"].shifted_tokens == ["newword"]
    assert (found["2026-03-03"].n_messages, found["2026-03-03"].n_tested, found["2026-03-03"].alarm) == (1, 0, False)
