from pyspark.sql import functions as F

from tests.conftest import assert_same, rows_of
from toxiscope.plans import preparation as prep


def test_build_corpus_matches_sql(spark, sf001):
    assert_same(prep.build_corpus(spark, sf001), sf001, prep.CORPUS_SQL)


def test_normalize_and_merge(spark, sf001):
    assert_same(prep.normalize_annotated(spark, sf001), sf001, prep.NORMALIZED_ANNOTATED_SQL)
    assert_same(prep.normalize_polarity(spark, sf001), sf001, prep.NORMALIZED_POLARITY_SQL)
    assert_same(prep.merge_sources(spark, sf001), sf001, prep.MERGED_SOURCES_SQL)


def test_rank_in_class(spark, sf001):
    assert_same(prep.rank_in_class(spark, sf001), sf001, prep.RANKED_MERGED_SQL)


def test_table_cap_and_split(spark, sf001):
    assert_same(prep.cap_per_class(spark, sf001), sf001, prep.CAPPED_TABLE_SQL)
    assert_same(prep.holdout_split(spark, sf001), sf001, prep.TABLE_SPLIT_SQL)


def test_small_cap_tree_matches_window(spark, sf001):
    from toxiscope.operators.prepare import corpus_order
    from toxiscope.operators.ranking import first_n_per_group
    merged = prep.merge_sources(spark, sf001).repartition(300)
    tree = first_n_per_group(merged, ["label"], corpus_order(), 7, fan_in=4)
    from pyspark.sql import Window
    w = Window.partitionBy("label").orderBy(*corpus_order())
    plain = merged.withColumn("r", F.row_number().over(w)).filter("r <= 7").drop("r")
    assert rows_of(tree) == rows_of(plain)


def test_prepare_training_data_written(spark, sf001):
    assert_same(prep.prepare_training_data(spark, sf001), sf001, prep.SPLIT_SQL)


def test_other_splits_and_diffs(spark, sf001):
    assert_same(prep.seeded_holdout_split(spark, sf001), sf001, prep.SEEDED_SPLIT_SQL)
    assert_same(prep.except_rows(spark, sf001), sf001, prep.TABLE_ROWS_NOT_IN_CORPUS_SQL)
    assert_same(prep.corpus_table_drift(spark, sf001), sf001, prep.TABLE_DRIFT_SQL)
    assert_same(prep.top_k_per_class(spark, sf001), sf001, prep.TOP_ROWS_PER_CLASS_SQL)
    assert_same(prep.preview_rows(spark, sf001), sf001, prep.CORPUS_PREVIEW_SQL)
    assert_same(prep.class_balance_report(spark, sf001), sf001, prep.BALANCE_REPORT_SQL)
