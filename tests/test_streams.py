import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same, rows_of
from toxiscope.operators import messages as MS
from toxiscope.plans import messages as ms
from toxiscope.plans import streams as st
from toxiscope.plans.models import saved, score_message_log_batch
from toxiscope.schemas import INGESTED
from toxiscope.session import new_run_dir
from toxiscope.sources.tables import message_log, stream_source
from toxiscope.streaming import ingest as I
from toxiscope.streaming.sinks import append_new, key_blocks, keyed_writer, stored_keys


def test_stream_ingest_equals_batch(spark, sf001):
    assert_same(st.ingest_message_log(spark, sf001), sf001, ms.INGESTED_SQL)


def test_dedup_stream(spark, sf001):
    assert_same(st.dedup_message_log(spark, sf001), sf001, ms.DISTINCT_RECORDS_SQL)
    assert_same(st.dedup_message_log(spark, sf001, restarts=2), sf001, ms.DISTINCT_RECORDS_SQL)


def test_failed_batch_then_restart(spark, sf001):
    run = new_run_dir(spark, "crash")
    table, quarantine, cp = f"{run}/t", f"{run}/q", f"{run}/cp"

    def crash(batch):
        raise RuntimeError("stopped in the middle of a batch")

    writer = keyed_writer([(MS.ingest_rows, table), (crash, quarantine)])
    q = MS.decode(stream_source(spark, sf001, "message_log")).writeStream.foreachBatch(writer) \
        .option("checkpointLocation", cp).trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None
    I.run_to_end(I.start_ingest(stream_source(spark, sf001, "message_log"), table, quarantine, cp))
    I.run_to_end(I.start_ingest(stream_source(spark, sf001, "message_log"), table, quarantine, cp))
    got = I.read_table(spark, table, INGESTED)
    assert_same(got, sf001, ms.INGESTED_SQL)
    from toxiscope.schemas import QUARANTINE
    rejected = I.read_table(spark, quarantine, QUARANTINE)
    assert rejected.count() == rejected.select("partition", "offset").distinct().count()
    want = MS.rejected(MS.decode(MS.distinct_records(message_log(spark, sf001))))
    assert rows_of(rejected.select("partition", "offset", "value", "reason")) == rows_of(want)


def test_targets_of_a_batch_are_written_at_the_same_time(spark):
    from threading import Barrier
    run, both_started = new_run_dir(spark, "together"), Barrier(2, timeout=60)

    def rows(batch):
        both_started.wait()
        return batch

    batch = spark.range(50).selectExpr("0 AS partition", "id AS offset")
    keyed_writer([(rows, f"{run}/a"), (rows, f"{run}/b")])(batch, 0)
    assert [spark.read.parquet(f"{run}/{name}").count() for name in "ab"] == [50, 50]


def test_half_written_scores_are_completed(spark, sf001):
    model_root, _ = saved(spark, sf001, 200)
    run = new_run_dir(spark, "half-scored")
    whole, half = st.scoring_paths(f"{run}/whole"), st.scoring_paths(f"{run}/half")
    I.run_to_end(st.start_scoring_run(spark, f"{run}/whole", model_root, stream_source(spark, sf001, "message_log")))
    scored = spark.read.parquet(whole["scored"])
    # As after a crash while a batch was being stored: some rows are there, and no batch is committed.
    scored.where("offset % 2 = 0").write.partitionBy("partition", "_block").parquet(half["scored"])
    paths = st.run_scoring(spark, sf001, f"{run}/half", model_root, "half_" + run.rsplit("-", 1)[-1])
    assert rows_of(spark.table(paths["table"])) == rows_of(scored.select("id", "text", "toxicity_prediction"))


def test_scoring_computes_only_what_it_stores(spark, sf001, monkeypatch):
    from toxiscope.streaming import scoring
    run, columns, values = new_run_dir(spark, "scored-columns"), set(), []

    def seen(batch):
        columns.update(batch.columns)
        values.append(batch.where("value IS NOT NULL AND NOT corrupt AND text IS NOT NULL").count())
        return key_blocks(batch)

    monkeypatch.setattr(scoring, "key_blocks", seen)
    model_root, _ = saved(spark, sf001, 200)
    I.run_to_end(st.start_scoring_run(spark, run, model_root, stream_source(spark, sf001, "message_log")))
    assert values and not any(values) and not columns & {"id", "sent_at"}
    quarantine = spark.read.parquet(st.scoring_paths(run)["quarantine"]).select("partition", "offset", "value", "reason")
    assert rows_of(quarantine) == rows_of(MS.rejected(MS.decode(MS.distinct_records(message_log(spark, sf001)))))


def test_window_counts_match_batch(spark, sf001):
    got = st.message_counts_per_window(spark, sf001)
    batch = ms.ingested(spark, sf001).groupBy(F.window("record_time", "1 minute").alias("w"), "sentiment") \
        .count().select(F.col("w.start"), F.col("w.end"), "sentiment", F.col("count"))
    assert rows_of(got) == rows_of(batch)
    totals = st.running_label_counts(spark, sf001)
    want = ms.ingested(spark, sf001).groupBy("sentiment").count()
    assert rows_of(totals) == rows_of(want)


def test_stream_scoring_equals_batch(spark, sf001):
    saved(spark, sf001, 200)
    paths = st.scored_stream_run(spark, sf001, "score-test")
    scored = spark.read.schema(st.SCORED_SCHEMA).parquet(paths["scored"])
    versions = [r[0] for r in scored.select("model_version").distinct().collect()]
    assert len(versions) == 1
    ingested = ms.ingested(spark, sf001)
    assert scored.count() == ingested.count()
    assert scored.select("partition", "offset").distinct().count() == scored.count()
    decoded = MS.decode(MS.distinct_records(message_log(spark, sf001)))
    assert rows_of(scored.select("partition", "offset", "id")) == rows_of(
        MS.accepted(decoded).select("partition", "offset", F.col("id_text")))
    batch = score_message_log_batch(spark, sf001).select("partition", "offset", "prediction")
    assert rows_of(scored.select("partition", "offset", "toxicity_prediction")) == rows_of(batch)
    table = spark.table(paths["table"])
    assert table.columns == ["id", "text", "toxicity_prediction"]
    assert table.count() == scored.count()


def test_retry_filter_stream_over_many_batches(spark, sf001):
    from toxiscope.schemas import MESSAGE_LOG
    from toxiscope.streaming.retries import start_retry_filter
    run = new_run_dir(spark, "retry-stream")
    log = message_log(spark, sf001)
    # Land the log as many small files in offset order, as a consumer would.
    log.coalesce(1).sortWithinPartitions("partition", "offset") \
        .write.option("maxRecordsPerFile", 400).parquet(f"{run}/landed")
    stream = spark.readStream.schema(MESSAGE_LOG).option("maxFilesPerTrigger", 3).parquet(f"{run}/landed")
    q = I.run_to_end(start_retry_filter(stream, f"{run}/out", f"{run}/cp", 10))
    assert len([p for p in q.recentProgress if p["numInputRows"]]) > 1
    got = spark.read.schema(MESSAGE_LOG).parquet(f"{run}/out")
    assert_same(got.select("offset", "partition", "topic", "timestamp", "key", "value"), sf001, ms.WITHOUT_RETRIES_SQL)
    assert_same(st.drop_producer_retries(spark, sf001, restarts=1), sf001, ms.WITHOUT_RETRIES_SQL)


def test_prediction_reports_add_up(spark, sf001):
    saved(spark, sf001, 200)
    batch = score_message_log_batch(spark, sf001).select("partition", "offset", "prediction", "sentiment")
    times = message_log(spark, sf001).select("partition", "offset", "timestamp").distinct()
    rows = batch.join(times, ["partition", "offset"])
    hour = F.date_trunc("hour", "timestamp")
    hourly = st.predictions_by_hour(spark, sf001)
    assert rows_of(hourly.filter("n > 0")) == rows_of(rows.groupBy(hour, "prediction").count())
    rates = st.stream_prediction_rate_per_window(spark, sf001).select("window_start", "n_scored", "n_flagged")
    assert rows_of(rates) == rows_of(rows.groupBy(F.window("timestamp", "10 minutes")["start"]).agg(
        F.count("*"), F.sum("prediction")))
    accuracy = st.online_accuracy_per_window(spark, sf001).select("window_start", "n", "n_correct")
    assert rows_of(accuracy) == rows_of(rows.filter("sentiment IN (0, 1)").groupBy(hour).agg(
        F.count("*"), F.count_if(F.col("prediction") == F.col("sentiment"))))
    summary = st.predictions_table_summary(spark, sf001).select("toxicity_prediction", "n_rows")
    assert rows_of(summary) == rows_of(batch.groupBy("prediction").count())


def test_live_run_scores_every_message_with_text(spark, sf001):
    saved(spark, sf001, 200)
    out = st.live_scoring_run(spark, sf001, ticks=300).collect()
    sent = MS.decode(ms.replay_test_messages(spark, sf001, 300, "1", dt.datetime(2026, 3, 9)).select(
        "value", F.lit(0).alias("partition"), F.col("tick").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp")))
    assert sorted((r.sent_at, r.id, r.text) for r in out) == sorted(
        (r.sent_at, r.id_text, r.text) for r in sent.filter("text IS NOT NULL").collect())


def test_retries_on_the_stream_equal_the_batch_job(spark, sf001):
    """Many micro-batches and a restart; the log is landed in offset order in small files."""
    from toxiscope.schemas import MESSAGE_LOG
    from toxiscope.streaming.retries import start_retry_filter
    run = new_run_dir(spark, "retry-test")
    log = message_log(spark, sf001).where("partition = 0")
    log.coalesce(1).sort("offset").write.option("maxRecordsPerFile", log.count() // 6 + 1).parquet(f"{run}/log")
    for _ in range(2):
        stream = spark.readStream.schema(MESSAGE_LOG).option("maxFilesPerTrigger", 1).parquet(f"{run}/log")
        I.run_to_end(start_retry_filter(stream, f"{run}/sent", f"{run}/cp"))
    got = spark.read.schema(MESSAGE_LOG).parquet(f"{run}/sent")
    assert rows_of(got) == rows_of(MS.drop_retries(log, 10).select(*MESSAGE_LOG.names))


def test_retry_state_holds_recent_records_only():
    from toxiscope.schemas import MESSAGE_LOG
    from toxiscope.streaming.retries import RetryFilter

    class State:
        value = None

        def getValueState(self, name, schema):
            return self

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    state, retries = State(), RetryFilter(window_seconds=10, lateness_seconds=100)
    retries.init(state)
    sent, second = [], 1_000_000
    for batch in range(200):
        # Made-up records: one message every 5 s, each sent again 3 s later.
        rows = [{**dict.fromkeys(MESSAGE_LOG.names), "offset": 2 * i + again, "digest": f"m{i}", "micros": (5 * i + 3 * again) * second}
                for i in range(batch * 10, batch * 10 + 10) for again in (1, 0)]
        sent += [r.offset for r in retries.handleInputRows((0, 0), iter(rows), None)]
        assert len(state.value[0]) <= 2 * (110 // 5 + 1)
    assert sent == list(range(0, 4000, 2))


def test_small_batches_look_up_few_files(spark):
    path = new_run_dir(spark, "small-batches") + "/t"
    batches = [spark.createDataFrame([(0, i * 100_000 + k) for k in range(2)], "partition int, offset long") for i in range(6)]
    for batch in batches:
        append_new(batch, path)
    last = batches[-1].unionByName(spark.createDataFrame([(0, 500_002)], "partition int, offset long"))
    assert len(stored_keys(spark, path, key_blocks(last)).inputFiles()) == 1
    append_new(last, path)
    append_new(last.limit(0), path)
    stored = spark.read.parquet(path)
    assert (stored.count(), stored.distinct().count(), len(stored.inputFiles())) == (13, 13, 7)
