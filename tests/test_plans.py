"""Physical-plan checks: map-side limits, pushdown and no Python on JVM-only paths."""

import contextlib
import io

from pyspark.sql import functions as F

from toxiscope.operators import prepare as P
from toxiscope.plans import messages as ms
from toxiscope.plans import preparation as prep
from toxiscope.plans import profiles as pr


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_cap_uses_map_side_limit_and_pushdown(spark, sf001):
    plan = plan_of(prep.build_corpus(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2
    assert "PushedFilters: [IsNotNull(sentiment), Not(In(sentiment, [negative,neutral]))]" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_jvm_only_jobs_have_no_python(spark, sf001):
    for df in (ms.decode_messages_json(spark, sf001), ms.validate_message_payloads(spark, sf001),
               pr.class_text_length_profile(spark, sf001), ms.late_message_report(spark, sf001)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(pr.vote_agreement_by_class(spark, sf001))
    assert "ReadSchema: struct<count:int,hate_speech:int,offensive_language:int,neither:int,class:int>" in plan
    assert "tweet" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_planning_starts_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("planning", "build_corpus without an action")
    prep.build_corpus(spark, sf001)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []
    spark.sparkContext.setJobGroup("tests", "tests")


def test_repeated_rows_are_ranked_by_several_tasks(spark):
    rows = spark.range(0, 8000, 1, 8).select(F.lit(None).cast("long").alias("id"), F.lit(0).alias("label"),
                                             F.when(F.col("id") % 10 == 0, F.col("id").cast("string"))
                                             .otherwise("again").alias("text"))
    ranked = P.rank_in_class(rows).withColumn("task", F.spark_partition_id())
    assert ranked.filter("text = 'again'").select("task").distinct().count() > 3
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (8000, 1, 8000)
