import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tests.conftest import assert_same
from toxiscope.operators import messages as MS
from toxiscope.plans import messages as ms
from toxiscope.sources.tables import message_log


def test_decode_and_ingest_match_sql(spark, sf001):
    assert_same(ms.decode_messages_json(spark, sf001), sf001, ms.DECODED_SQL)
    assert_same(ms.ingested(spark, sf001), sf001, ms.INGESTED_SQL)


def test_payload_problems(spark, sf001):
    assert_same(ms.validate_message_payloads(spark, sf001), sf001, ms.PAYLOAD_PROBLEMS_SQL)


def test_retries_and_lateness(spark, sf001):
    assert_same(ms.drop_producer_retries(spark, sf001), sf001, ms.WITHOUT_RETRIES_SQL)
    assert_same(ms.late_message_report(spark, sf001), sf001, ms.LATE_RECORDS_SQL)


def test_topic_reports(spark, sf001):
    assert_same(ms.top_replayed_messages(spark, sf001), sf001, ms.TOP_TEXTS_SQL)
    assert_same(ms.replay_coverage(spark, sf001), sf001, ms.REPLAY_COVERAGE_SQL)
    assert_same(ms.hourly_label_share(spark, sf001), sf001, ms.HOURLY_LABEL_SHARE_SQL)
    assert_same(ms.replay_fidelity(spark, sf001), sf001, ms.REPLAY_FIDELITY_SQL)


def test_decode_odd_values(spark):
    # Made-up message values covering each decoding rule.
    values = ['{"ID": 7, "text": "you clown", "sentiment": 1, "timestamp": "2024-01-01 00:00:05"}',
              '{"ID": "12", "text": "x", "sentiment": "1", "timestamp": "2024-01-01T00:00:05Z"}',
              '{"ID": null, "text": "good news", "sentiment": 0, "timestamp": "2024-02-30 00:00:10"}',
              '{"id": 3, "text": 5}', '{oops', '', None, '[1]', '{"ID": 1.5, "text": "q", "client": "z"}',
              '{"ID": 9, "sentiment": 0}']
    log = spark.createDataFrame([(i, 0, "t", None, None, v) for i, v in enumerate(values)],
                                "offset long, partition int, topic string, timestamp timestamp, key string, value string")
    got = {r.offset: r for r in MS.decode(log).collect()}
    assert (got[0].id, got[0].text, got[0].sentiment, str(got[0].sent_at)) == (7, "you clown", 1, "2024-01-01 00:00:05")
    assert (got[1].id, got[1].sentiment, got[1].sent_at) == (12, 1, None)
    assert (got[2].id, got[2].sent_at, got[2].id_text) == (None, None, "")
    assert (got[3].id, got[3].text, got[3].corrupt) == (None, None, False)
    assert all(got[i].corrupt for i in (4, 5, 6, 7))
    assert (got[8].id, got[8].text) == (None, "q")
    probs = {r.offset: r.problem for r in MS.payload_problems(log).collect()}
    assert probs == {1: "bad_id", 2: "bad_timestamp", 3: "no_text", 4: "malformed", 5: "no_value",
                     6: "no_value", 7: "malformed", 8: "bad_id", 9: "no_text"}


def test_retries_with_hot_value_brute_force(spark):
    # Made-up records: one value repeated at many offsets and times.
    rows = []
    for off in range(300):
        rows.append((off, off % 2, "t", off * 3 % 47, "v" if off % 3 else "w"))
    log = spark.createDataFrame(rows, "offset long, partition int, topic string, s int, value string") \
        .select("offset", "partition", "topic", F.timestamp_seconds(F.col("s") + 1_700_000_000).alias("timestamp"),
                F.lit(None).cast("string").alias("key"), "value")
    got = sorted(r.offset for r in MS.drop_retries(log, 10).collect())
    keep = []
    for off, part, _, s, v in rows:
        retry = any(p == part and vv == v and o < off and abs(ss - s) <= 10 for o, p, _, ss, vv in rows)
        if not retry:
            keep.append(off)
    assert got == sorted(keep)


def test_encode_round_trip(spark, sf001):
    enc = ms.encode_messages_json(spark, sf001)
    for r in enc.collect():
        m = json.loads(r.value)
        assert set(m) == {"ID", "text", "sentiment", "timestamp"}
        assert (m["ID"], m["text"], m["sentiment"], m["timestamp"]) == (r.id, r.text, r.label, "2026-03-02 00:00:00")


def test_replay_draws_follow_md5(spark, sf001):
    import hashlib

    from toxiscope.session import new_run_dir
    folder = new_run_dir(spark, "replay-test")
    out = ms.replay_test_messages(spark, sf001, ticks=50, out_dir=folder)
    sent = sorted(r.value for r in spark.read.text(f"{folder}/messages").collect())
    assert sent == sorted(r.value for r in out.collect())
    _, _, test = ms.split_corpus(spark, sf001)
    rows = sorted(test.collect(), key=lambda r: (r.label, r.text is not None, (r.text or "").encode(), r.id is not None, r.id or 0))
    m = len(rows)
    for r in out.collect():
        h = int(hashlib.md5(f"42:{r.tick}".encode()).hexdigest()[:8], 16)
        want = rows[h % m]
        msg = json.loads(r.value)
        assert (msg["ID"], msg["text"], msg["sentiment"]) == (want.id, want.text, want.label)
    assert out.count() == 50


def test_send_lag_quantiles_within_rank_error(spark, sf001):
    rows = ms.ingested(spark, sf001).filter("sent_at IS NOT NULL").select(
        F.date_trunc("hour", "record_time").alias("h"),
        ((F.unix_micros("record_time") - F.unix_micros("sent_at")) / 1e6).alias("lag")).collect()
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r.h, []).append(r.lag)
    out = ms.approx_send_lag_quantiles(spark, sf001).collect()
    assert {r.hour_start for r in out} == set(by_hour)
    for r in out:
        v = by_hour[r.hour_start]
        n = len(v)
        assert r.n == n and r.lag_seconds in v
        assert sum(1 for x in v if x < r.lag_seconds) < (r.q + 0.005) * n
        assert sum(1 for x in v if x <= r.lag_seconds) >= (r.q - 0.005) * n


def test_approx_distinct_within_five_percent(spark, sf001):
    from toxiscope.sources.tables import annotated, polarity, published_corpus
    exact = {
        "annotated": annotated(spark, sf001).select("tweet").distinct().dropna().count(),
        "polarity": polarity(spark, sf001).select("text").distinct().dropna().count(),
        "published_corpus": published_corpus(spark, sf001).select("tweet").distinct().dropna().count(),
        "message_log": MS.accepted(MS.decode(message_log(spark, sf001))).select("text").distinct().count(),
    }
    rows = {r.source: r for r in ms.approx_distinct_texts(spark, sf001).collect()}
    assert rows["message_log"].n_rows == MS.accepted(MS.decode(message_log(spark, sf001))).count()
    for name, n in exact.items():
        assert abs(rows[name].approx_distinct - n) <= 0.05 * n


def test_only_one_whole_json_value_is_a_message(spark):
    # Made-up values: junk behind an object, two objects, a digit string with a line break.
    from toxiscope.functions import messages as JM
    values = ['{"ID": 1}', '{"ID": 1} junk', '{"ID": 1}{"ID": 2}', '{"ID": 1},{"ID": 2}', ' {"ID": "12\\n"} ', "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    v = JM.parse(F.col("value"))
    rows = df.select("i", JM.is_object(v).alias("ok"), JM.integer_or_digits(v, "ID").alias("id")).orderBy("i").collect()
    assert [r.ok for r in rows] == [True, False, False, False, True, False, False]
    assert [r.id for r in rows] == [1, None, None, None, None, None, None]


def test_line_separators_are_text(spark):
    from toxiscope.functions.text import is_blank, tokens
    row = spark.createDataFrame([("a   ", "\u0085")], "a string, b string").select(
        tokens(F.col("a")).alias("t"), is_blank(F.col("b")).alias("blank")).first()
    assert row.t == ["a", "", " "] and not row.blank


def test_unusual_json_values(spark):
    # Made-up messages: an ID beyond 64 bits, a repeated key, a fraction as ID, text behind the object.
    rest = '"text": "hi", "sentiment": 0, "timestamp": "2026-03-02 00:00:00"}'
    values = ['{"ID": 12345678901234567890, ' + rest, '{"ID": 1, "ID": 1, ' + rest, '{"ID": 1.0, ' + rest,
              '{"ID": 1, ' + rest + " junk"]
    log = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                "partition int, offset bigint, timestamp timestamp, value string")
    assert [(r.corrupt, r.id, r.id_text) for r in MS.decode(log).orderBy("offset").collect()] == [
        (False, None, "12345678901234567890"), (False, 1, "1"), (False, None, ""), (True, None, None)]
    assert {r.offset: r.problem for r in MS.payload_problems(log).collect()} == {2: "bad_id", 3: "malformed"}


def test_retries_match_pairwise_comparison(spark):
    # Made-up records: two values, many equal and nearly equal times, late records and NULL values.
    rng = random.Random(5)
    records = [(i, i % 2, "t", dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rng.randrange(60)), None,
                rng.choice(["a", "a", "b", None])) for i in range(200)]
    log = spark.createDataFrame(records, "offset bigint, partition int, topic string, timestamp timestamp, key string, value string")
    for window in (0, 3, 10):
        want = [r[0] for r in records if r[5] is None or not any(
            e[0] < r[0] and e[1] == r[1] and e[5] == r[5] and abs((e[3] - r[3]).total_seconds()) <= window for e in records)]
        assert sorted(r.offset for r in MS.drop_retries(log, window).collect()) == want
