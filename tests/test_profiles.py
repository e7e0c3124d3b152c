from tests.conftest import assert_same
from toxiscope.plans import profiles as pr


def test_counts(spark, sf001):
    assert_same(pr.class_counts(spark, sf001), sf001, pr.CLASS_COUNTS_SQL)
    assert_same(pr.class_group_counts(spark, sf001), sf001, pr.CLASS_GROUP_COUNTS_SQL)


def test_source_flags(spark, sf001):
    assert_same(pr.load_annotated_source(spark, sf001), sf001, pr.ANNOTATED_PROBLEMS_SQL)
    assert_same(pr.load_polarity_source(spark, sf001), sf001, pr.POLARITY_PROBLEMS_SQL)


def test_votes(spark, sf001):
    assert_same(pr.annotation_vote_audit(spark, sf001), sf001, pr.VOTE_AUDIT_SQL)
    assert_same(pr.vote_agreement_by_class(spark, sf001), sf001, pr.VOTE_AGREEMENT_SQL)


def test_text_profiles(spark, sf001):
    assert_same(pr.class_text_length_profile(spark, sf001), sf001, pr.TEXT_LENGTH_PROFILE_SQL)
    assert_same(pr.reject_unusable_texts(spark, sf001), sf001, pr.UNUSABLE_TEXTS_SQL)


def test_label_and_text_overlaps(spark, sf001):
    assert_same(pr.label_value_profile(spark, sf001), sf001, pr.LABEL_VALUE_PROFILE_SQL)
    assert_same(pr.conflicting_label_texts(spark, sf001), sf001, pr.CONFLICTING_TEXTS_SQL)
    assert_same(pr.split_leakage_check(spark, sf001), sf001, pr.SPLIT_LEAKAGE_SQL)
    assert_same(pr.published_corpus_summary(spark, sf001), sf001, pr.CORPUS_TABLE_SUMMARY_SQL)
    assert_same(pr.near_duplicate_texts(spark, sf001), sf001, pr.NEAR_DUPLICATES_SQL)


def test_near_copy_key(spark):
    from pyspark.sql import functions as F

    from toxiscope.operators.profiles import near_copy_key
    # Made-up posts: one text and its retweeted, shouted and re-spaced copies.
    texts = ["you clown", "RT @fan_1: You  clown!!", "you clown?!", "YOU\tCLOWN.", "you clowns"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    keys = [r[0] for r in df.select(near_copy_key(F.col("t"))).collect()]
    assert keys == ["you clown"] * 4 + ["you clowns"]
