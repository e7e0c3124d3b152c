import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, rows_of
from toxiscope.operators import corpus_table as CT
from toxiscope.plans import preparation as prep
from toxiscope.plans import publishing as pub
from toxiscope.schemas import CORPUS
from toxiscope.session import new_run_dir
from toxiscope.sources.csv import csv_scan, csv_sink


def test_csv_roundtrip_matches_corpus(spark, sf001):
    assert_same(pub.corpus_csv_roundtrip(spark, sf001), sf001, prep.CORPUS_SQL)


def test_csv_roundtrip_odd_texts(spark):
    # Made-up texts with the characters plain CSV loses.
    texts = [None, "", " lead", "trail ", "line\nbreak", "cr\r\nlf", 'say "hi"', "a,b;c", "\\N x", "\\N", "\\\\N", "\t", "é🙂"]
    df = spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(texts)], CORPUS)
    for sep in (",", ";"):
        out = new_run_dir(spark, "csv")
        csv_sink(df, out, sep)
        assert rows_of(csv_scan(spark, out, CORPUS, sep)) == rows_of(df)


def test_corpus_table_jobs_on_fresh_table(spark, sf001):
    run = new_run_dir(spark, "table")
    db = "toxiscope_" + run.rsplit("-", 1)[-1]
    table = CT.ensure_corpus_table(spark, db, db_location=f"{run}/db")
    corpus = prep.build_corpus(spark, sf001)
    CT.publish_corpus(spark, corpus, table)
    CT.publish_corpus(spark, corpus, table)
    assert spark.table(table).count() == 2 * corpus.count()
    CT.compact(spark, table)
    assert spark.table(table).count() == corpus.distinct().count()
    CT.merge_corpus(spark, corpus, table)
    CT.merge_corpus(spark, corpus, table)
    assert spark.table(table).count() == corpus.distinct().count()
    assert spark.newSession().sql(f"SELECT count(*) FROM {table}").first()[0] == corpus.distinct().count()


def test_end_to_end_run(spark, sf001):
    run = new_run_dir(spark, "whole-run")
    database = "toxiscope_" + run.rsplit("-", 1)[-1]
    for times in (1, 2):
        row = pub.end_to_end(spark, sf001, run, database, k=200).first()
        assert row.n_rows == spark.read.parquet(f"{run}/data/test").filter("text IS NOT NULL").count()
        corpus = spark.read.parquet(f"{run}/data/corpus").count()
        assert spark.table(f"{database}.{CT.CORPUS_TABLE_NAME}").count() == times * corpus
    assert spark.read.parquet(f"{run}/balance").count() == 12


def test_dashboard_rows(spark, sf001):
    out = pub.dashboard_queries(spark, sf001)
    charts = {r.chart for r in out.select("chart").distinct().collect()}
    assert "rows_by_sentiment" in charts and "text_length_histogram" in charts
    rows = out.filter(F.col("chart") == "rows_by_sentiment").agg(F.sum("value")).first()[0]
    assert rows == spark.read.parquet(f"{sf001}/published_corpus.parquet").count()


def test_csv_import_sets_malformed_records_aside(spark, tmp_path):
    # Made-up files: the second annotated record has a word where a number belongs.
    (tmp_path / "a.csv").write_text(',count,hate_speech,offensive_language,neither,class,tweet\n'
                                    '1,3,0,3,0,1,"two\nlines"\nx,3,0,3,0,1,bad\n')
    (tmp_path / "p.csv").write_text("textID,text,selected_text,sentiment,Time of Tweet,Age of User,Country,"
                                    "Population -2020,Land Area (Km),Density (P/Km)\n"
                                    "a1, hi ,hi,positive,noon,0-20,Chad,1,2.5,3.5\n")
    out = f"{tmp_path}/tables"
    rows = prep.import_csv_sources(spark, {"annotated": f"{tmp_path}/a.csv", "polarity": f"{tmp_path}/p.csv"}, out)
    assert rows_of(rows) == [("annotated", "1", "1", "two\nlines"), ("polarity", "a1", "positive", " hi ")]
    assert [r.tweet for r in spark.read.parquet(f"{out}/malformed/annotated").collect()] == ["bad"]


PUBLISHER = """
import sys
from toxiscope.operators import corpus_table as CT
from toxiscope.schemas import CORPUS
from toxiscope.session import build_session
folder, text, rewrite = sys.argv[1:]
spark = build_session("publisher", "local[2]", {"spark.sql.warehouse.dir": folder + "/warehouse", "spark.checkpoint.dir": folder + "/work"})
table = CT.ensure_corpus_table(spark, "corpora")
if rewrite == "yes":
    CT.compact(spark, table)
CT.publish_corpus(spark, spark.createDataFrame([(1, 0, text)], CORPUS), table)
print("rows", sorted(r.tweet for r in spark.table(table).collect()))
"""


def test_later_applications_see_and_extend_the_table(tmp_path):
    """Each application has a catalog of its own; only the warehouse folder is shared."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

    def publish(text, rewrite="no"):
        out = subprocess.run([sys.executable, "-c", PUBLISHER, str(tmp_path), text, rewrite], capture_output=True, text=True,
                             env={**os.environ, "PYTHONPATH": root}, timeout=300, cwd=tmp_path)
        assert out.returncode == 0, out.stderr[-3000:]
        return out.stdout.splitlines()[-1]

    assert publish("first") == "rows ['first']"
    assert publish("first") == "rows ['first', 'first']"
    assert publish("second", rewrite="yes") == "rows ['first', 'second']"
    assert publish("third") == "rows ['first', 'second', 'third']"


def test_repair_restores_only_what_is_certain(spark):
    # Made-up posts and what loads through plain CSV files left of them.
    posts = spark.createDataFrame([(1, "  padded\t"), (2, "two\nlines"), (3, "as is"), (4, " "), (5, None)], "_c0 long, tweet string")
    others = spark.createDataFrame([("one ", "positive"), ("one ", "positive"), ("twice", "positive"), (" twice", "positive"),
                                    ("\nx", "positive"), ("lost\n", "neutral"), ("", "positive"), (None, "positive")], "text string, sentiment string")
    table = spark.createDataFrame([
        ("1", 1, "padded"), ("1", 1, "padded"), ("2", 0, '"two'), ('lines"', None, None), ("3", 1, "other"), ("4", 1, None), ("5", 0, None),
        (None, 0, "one"), (None, 0, "twice"), (None, 0, '"'), (None, 0, '"lost'), (None, 0, None), (None, None, None), ("9", None, None),
    ], "_c0 string, sentiment int, tweet string")
    got = [tuple(r) for r in CT.repaired_rows(table, posts, others).collect()]
    want = [("1", 1, "  padded\t")] * 2 + [
        ("2", 0, "two\nlines"), ("3", 1, "other"), ("4", 1, " "), ("5", 0, None), (None, 0, "one "), (None, 0, "twice"), (None, 0, "\nx"),
        (None, 0, '"lost'), (None, 0, None), (None, None, None), ("9", None, None)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_csv_with_moved_columns_is_refused(spark, tmp_path):
    corpus = spark.createDataFrame([(1, 0, "a")], CORPUS)
    csv_sink(corpus.select("label", "id", "text"), f"{tmp_path}/moved")
    with pytest.raises(ValueError, match="columns"):
        csv_scan(spark, f"{tmp_path}/moved", CORPUS)
