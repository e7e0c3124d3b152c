import math
from collections import Counter

from pyspark.ml.feature import HashingTF, IDF, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from tests.conftest import assert_same, rows_of
from toxiscope.functions.text import ENGLISH_STOP_WORDS
from toxiscope.operators import metrics as M
from toxiscope.operators.features import filtered_tokens
from toxiscope.plans import features as fe
from toxiscope.plans import metrics as me
from toxiscope.sources.tables import annotated


def test_stop_words_are_mllib_defaults(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokens_match_sql_and_mllib(spark, sf001):
    assert_same(fe.tokenize_texts(spark, sf001), sf001, fe.TOKENS_SQL)
    assert_same(fe.remove_stop_words(spark, sf001), sf001, fe.FILTERED_TOKENS_SQL)
    a = annotated(spark, sf001).filter("tweet IS NOT NULL")
    ml = StopWordsRemover(inputCol="words", outputCol="filtered").transform(
        Tokenizer(inputCol="tweet", outputCol="words").transform(a)).select("_c0", "words", "filtered")
    ours = fe.tokenize_texts(spark, sf001).join(fe.remove_stop_words(spark, sf001), "_c0")
    assert rows_of(ml) == rows_of(ours.select("_c0", "tokens", "filtered"))


def test_token_edge_cases(spark):
    from toxiscope.functions.text import tokens
    df = spark.createDataFrame([("Hi, YOU!",), ("A  b",), (" a",), ("a  ",), ("",), ("  ",), ("x　y",)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["hi,", "you!"], ["a", "", "b"], ["", "a"], ["a"], [""], [], ["x　y"]]


def test_hashed_counts_and_idf_match_mllib(spark, sf001):
    a = annotated(spark, sf001).filter("tweet IS NOT NULL")
    words = StopWordsRemover(inputCol="words", outputCol="filtered").transform(
        Tokenizer(inputCol="tweet", outputCol="words").transform(a))
    tf = HashingTF(inputCol="filtered", outputCol="raw", numFeatures=10000).transform(words)
    expected = []
    for r in tf.select("_c0", "raw").collect():
        for i, v in zip(r.raw.indices, r.raw.values):
            expected.append((r._c0, int(i), int(v)))
    got = rows_of(fe.hashed_term_counts(spark, sf001))
    assert got == sorted(expected, key=repr)
    model = IDF(inputCol="raw", outputCol="f").fit(tf)
    ours = {r.bucket: (r.doc_freq, r.idf) for r in fe.tfidf_vectors(spark, sf001).select("bucket").distinct()
            .join(_idf(spark, a), "bucket").collect()}
    doc_freq, weights = list(model.docFreq), model.idf.toArray()
    for b, (df_, idf) in ours.items():
        assert doc_freq[b] == df_
        assert math.isclose(weights[b], idf, rel_tol=1e-12, abs_tol=1e-12)


def _idf(spark, a):
    from toxiscope.operators.features import idf_weights
    return idf_weights(a.select(F.col("tweet").alias("text")))


def test_tfidf_weights(spark, sf001):
    rows = fe.tfidf_vectors(spark, sf001).collect()
    n_docs = annotated(spark, sf001).filter("tweet IS NOT NULL").count()
    doc_freq = Counter(r.bucket for r in rows)
    for r in rows:
        assert math.isclose(r.weight, r.n * math.log((n_docs + 1) / (doc_freq[r.bucket] + 1)), abs_tol=1e-12)


def test_idf_on_train(spark, sf001):
    from toxiscope.plans.preparation import split_corpus
    weights = {r.bucket: r.idf for r in fe.idf_weights(spark, sf001, k=200).collect()}
    assert sorted(weights) == list(range(10000))
    train = split_corpus(spark, sf001, k=200)[1].filter("text IS NOT NULL")
    tokens = train.select(filtered_tokens(F.col("text")).alias("filtered"))
    idf = IDF(inputCol="raw", outputCol="f").fit(HashingTF(inputCol="filtered", outputCol="raw", numFeatures=10000)
                                                 .transform(tokens)).idf.toArray()
    assert all(math.isclose(idf[b], w, abs_tol=1e-12) for b, w in weights.items())


def test_collisions_brute_force(spark, sf001):
    index_of = HashingTF(numFeatures=10000).indexOf
    got = {r.bucket: list(r.tokens) for r in fe.hash_bucket_collisions(spark, sf001).collect()}
    toks = set()
    for r in fe.remove_stop_words(spark, sf001).collect():
        toks.update(r.filtered)
    from toxiscope.sources.tables import polarity
    for r in polarity(spark, sf001).filter("text IS NOT NULL").select(filtered_tokens(F.col("text"))).collect():
        toks.update(r[0])
    by = {}
    for t in toks:
        by.setdefault(index_of(t), []).append(t)
    want = {b: sorted(v, key=lambda s: s.encode("utf-8")) for b, v in by.items() if len(v) > 1}
    assert got == want


def test_top_terms(spark, sf001):
    assert_same(fe.top_terms_per_class(spark, sf001), sf001, fe.TOP_TERMS_SQL)


def test_token_quantiles_within_rank_error(spark, sf001):
    from toxiscope.functions.text import token_count
    a = annotated(spark, sf001).filter("tweet IS NOT NULL AND class IN (0, 1, 2)")
    vals = {}
    for r in a.select("class", token_count(F.col("tweet")).alias("n")).collect():
        vals.setdefault(r["class"], []).append(r.n)
    for r in fe.approx_token_count_quantiles(spark, sf001).collect():
        v = sorted(vals[r["class"]])
        n = len(v)
        below = sum(1 for x in v if x < r.tokens)
        at = sum(1 for x in v if x <= r.tokens)
        assert below <= (r.q + 0.01) * n and at >= (r.q - 0.01) * n


def test_metrics_match_sql(spark, sf001):
    assert_same(me.roc_auc_exact(spark, sf001), sf001, me.EXACT_AUC_SQL)
    assert_same(me.confusion_counts(spark, sf001), sf001, me.CONFUSION_COUNTS_SQL)
    assert_same(me.classification_metrics(spark, sf001), sf001, me.CLASSIFICATION_METRICS_SQL)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = me.roc_auc_exact(spark, sf001).first().auc
    binned = me.roc_auc_binned(spark, sf001).first().auc
    assert abs(exact - binned) <= 0.005
    scores = me.stand_in_scores(spark, sf001)
    small = M.roc_auc_binned(scores, num_bins=7).first().auc
    assert abs(small - exact) < 0.05


def test_metric_golden_case(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.8), (0, 0.7), (1, 0.4), (0, 0.4), (0, 0.2), (1, 0.1)],
                               "label int, score double").withColumn(
        "prediction", (F.col("score") > 0.5).cast("int"))
    assert M.roc_auc_exact(df).first().auc == 0.625
    m = M.classification_metrics(df).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (4 / 7, 2 / 3, 1 / 2, 4 / 7)
    c = {(r.label, r.prediction): r.n for r in M.confusion_counts(df).collect()}
    assert c == {(1, 1): 2, (0, 1): 1, (1, 0): 2, (0, 0): 2}


def test_binned_auc_close_to_mllib_evaluator(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scores = me.stand_in_scores(spark, sf001).withColumn("label", F.col("label").cast("double"))
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scores)
    ours = me.roc_auc_binned(spark, sf001).first().auc
    assert abs(mllib - ours) <= 0.005
    exact = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(scores)
    assert abs(exact - me.roc_auc_exact(spark, sf001).first().auc) <= 1e-9
