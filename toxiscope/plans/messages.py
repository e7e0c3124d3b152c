"""Batch jobs over the landed message topic and message replay.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB, JSON
functions) over the ``message_log`` and ``annotated`` tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxiscope.operators import messages as MS
from toxiscope.operators import prepare as P
from toxiscope.operators import profiles as R
from toxiscope.operators.ranking import rank_within_groups
from toxiscope.plans.preparation import build_corpus, split_corpus
from toxiscope.session import ensure_settings, new_run_dir
from toxiscope.sources.messages import message_sink
from toxiscope.sources.tables import annotated, message_log, polarity, published_corpus

# Default send time stamped on encoded corpus messages and the replay start.
DEFAULT_SEND_TIME = dt.datetime(2026, 3, 2, 0, 0, 0)

_TS_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

_FIELDS_SQL = f"""
SELECT "partition", "offset", timezone('UTC', "timestamp") AS record_time, value,
       json_type(value, '$.ID') AS id_t, json_extract_string(value, '$.ID') AS id_s,
       json_type(value, '$.text') AS text_t, json_extract_string(value, '$.text') AS text_s,
       json_type(value, '$.sentiment') AS s_t, json_extract_string(value, '$.sentiment') AS s_s,
       json_type(value, '$.timestamp') AS ts_t, json_extract_string(value, '$.timestamp') AS ts_s
FROM __SRC__ WHERE value IS NOT NULL AND value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'
"""

_TYPED_SQL = f"""
SELECT "partition", "offset", record_time,
  CASE WHEN id_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(id_s AS BIGINT)
       WHEN id_t = 'VARCHAR' AND regexp_full_match(id_s, '[0-9]+') THEN TRY_CAST(id_s AS BIGINT) END AS id,
  CASE WHEN text_t = 'VARCHAR' THEN text_s END AS text,
  CASE WHEN s_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_s AS INTEGER)
       WHEN s_t = 'VARCHAR' AND regexp_full_match(s_s, '[0-9]+') THEN TRY_CAST(s_s AS INTEGER) END AS sentiment,
  CASE WHEN ts_t = 'VARCHAR' AND regexp_full_match(ts_s, '{_TS_RE}')
       THEN TRY_STRPTIME(ts_s, '%Y-%m-%d %H:%M:%S') END AS sent_at
FROM (__FIELDS__)
"""



def _typed(src: str) -> str:
    return _TYPED_SQL.replace("__FIELDS__", _FIELDS_SQL.replace("__SRC__", src))


INGESTED_SQL = _typed("(SELECT DISTINCT * FROM message_log)") + " WHERE text_t = 'VARCHAR'"

DECODED_SQL = f"""
WITH typed AS ({_typed("message_log")})
SELECT m."partition", m."offset", typed."partition" IS NULL AS corrupt,
       typed.id, typed.text, typed.sentiment, typed.sent_at
FROM message_log m LEFT JOIN (SELECT DISTINCT * FROM typed) typed
  ON m."partition" = typed."partition" AND m."offset" = typed."offset"
"""

PAYLOAD_PROBLEMS_SQL = f"""
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM message_log),
c AS (SELECT *, value IS NOT NULL AND value <> '' AS has_v,
             CASE WHEN value IS NOT NULL AND value <> '' AND json_valid(value)
                  THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM r),
p AS (SELECT "partition", "offset", CASE
  WHEN NOT has_v THEN 'no_value'
  WHEN NOT obj THEN 'malformed'
  WHEN coalesce(json_type(value, '$.text'), '') <> 'VARCHAR' THEN 'no_text'
  WHEN json_type(value, '$.ID') IS NULL THEN 'no_id'
  WHEN json_type(value, '$.ID') NOT IN ('UBIGINT', 'BIGINT', 'NULL') THEN 'bad_id'
  WHEN NOT (coalesce(json_type(value, '$.sentiment'), '') IN ('UBIGINT', 'BIGINT')
            AND json_extract_string(value, '$.sentiment') IN ('0', '1')) THEN 'bad_sentiment'
  WHEN NOT (coalesce(json_type(value, '$.timestamp'), '') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(value, '$.timestamp'), '{_TS_RE}')
            AND TRY_STRPTIME(json_extract_string(value, '$.timestamp'), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
       THEN 'bad_timestamp'
  WHEN len(list_filter(json_keys(value), lambda k: k NOT IN ('ID', 'text', 'sentiment', 'timestamp'))) > 0
       THEN 'unknown_field' END AS problem FROM c)
SELECT * FROM p WHERE problem IS NOT NULL
"""

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT "offset", "partition", topic, timezone('UTC', "timestamp") AS "timestamp", key, value
FROM message_log
"""

WITHOUT_RETRIES_SQL = f"""
WITH r AS ({DISTINCT_RECORDS_SQL})
SELECT * FROM r a WHERE a.value IS NULL OR NOT EXISTS (
  SELECT 1 FROM r b WHERE b."partition" = a."partition" AND b.value = a.value AND b."offset" < a."offset"
    AND abs(epoch_us(b."timestamp") - epoch_us(a."timestamp")) <= 10000000)
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS ts FROM message_log),
w AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
SELECT "partition", "offset", ts AS "timestamp", (epoch_us(prev) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM w WHERE (epoch_us(prev) - epoch_us(ts)) / 1e6 > 60
"""

TOP_TEXTS_SQL = f"""
WITH i AS ({INGESTED_SQL}),
g AS (SELECT text, count(*)::BIGINT AS n_records, count(DISTINCT id)::BIGINT AS n_ids FROM i GROUP BY text)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, text) AS INTEGER) AS rank, text, n_records, n_ids
FROM g ORDER BY n_records DESC, text LIMIT 10
"""

REPLAY_COVERAGE_SQL = f"""
WITH i AS ({INGESTED_SQL}),
c AS (SELECT id, count(*) AS n FROM i WHERE id IS NOT NULL GROUP BY id)
SELECT a._c0, a."class", coalesce(c.n, 0)::BIGINT AS n_records
FROM annotated a LEFT JOIN c ON a._c0 = c.id WHERE a."class" IN (0, 1, 2)
"""

HOURLY_LABEL_SHARE_SQL = f"""
WITH i AS ({INGESTED_SQL})
SELECT date_trunc('hour', sent_at) AS hour_start, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE sentiment = 1)::BIGINT AS n_toxic,
       count(*) FILTER (WHERE sentiment = 1) / count(*) AS toxic_share
FROM i WHERE sentiment IN (0, 1) AND sent_at IS NOT NULL GROUP BY 1
"""


REPLAY_FIDELITY_SQL = f"""
WITH i AS ({INGESTED_SQL}),
m AS (SELECT id, text, sentiment, count(*) AS n FROM i WHERE id IS NOT NULL GROUP BY ALL),
j AS (SELECT m.*, a._c0, a.tweet, CASE WHEN a."class" = 2 THEN 1 ELSE a."class" END AS lab
      FROM m LEFT JOIN annotated a ON m.id = a._c0),
f AS (SELECT id, n, CASE WHEN _c0 IS NULL THEN 'unknown_id'
                         WHEN text IS DISTINCT FROM tweet THEN 'text_mismatch'
                         WHEN sentiment IS DISTINCT FROM lab THEN 'label_mismatch' END AS issue FROM j)
SELECT id, issue, sum(n)::BIGINT AS n_records FROM f WHERE issue IS NOT NULL GROUP BY id, issue
"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    ensure_settings(spark)
    return message_log(spark, root)


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingestion of the landed topic: one typed row per valid distinct record."""
    return MS.ingest(_log(spark, root))


def decode_messages_json(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record decoded, copies included, with a corrupt flag."""
    return MS.decode(_log(spark, root)).select(
        "partition", "offset", "corrupt", "id", "text", "sentiment", "sent_at")


def validate_message_payloads(spark: SparkSession, root: str) -> DataFrame:
    """First schema problem of every distinct record that breaks the message schema."""
    return MS.payload_problems(_log(spark, root))


def drop_producer_retries(spark: SparkSession, root: str, window_seconds: int = 10) -> DataFrame:
    """One row per sent message: redeliveries and producer retries removed."""
    return MS.drop_retries(_log(spark, root), window_seconds).select(
        "offset", "partition", "topic", "timestamp", "key", "value")


def late_message_report(spark: SparkSession, root: str, threshold_seconds: float = 60) -> DataFrame:
    """Records created more than the threshold before earlier-offset records of their partition."""
    return MS.late_records(_log(spark, root), threshold_seconds)


def top_replayed_messages(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k message texts carried by the most records."""
    return MS.top_texts(ingested(spark, root), k)


def replay_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Records replaying each annotated post, 0 for posts never replayed."""
    return MS.replay_counts(annotated(spark, root), ingested(spark, root))


def replay_fidelity(spark: SparkSession, root: str) -> DataFrame:
    """Landed messages whose ID names an annotated post but whose text or label disagrees."""
    return MS.replay_fidelity(annotated(spark, root), ingested(spark, root))


def hourly_label_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of toxic-labelled messages per hour of send time."""
    return MS.hourly_label_share(ingested(spark, root))


def approx_send_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate send-to-record delay percentiles per hour of record time."""
    return MS.send_lag_quantiles(ingested(spark, root))


def approx_distinct_texts(spark: SparkSession, root: str) -> DataFrame:
    """Exact row counts and approximate distinct texts of every text source; of messages, the valid ones."""
    ensure_settings(spark)
    valid = MS.accepted(MS.decode(message_log(spark, root)))
    return (R.approx_distinct("annotated", annotated(spark, root), F.col("tweet"))
            .unionByName(R.approx_distinct("polarity", polarity(spark, root), F.col("text")))
            .unionByName(R.approx_distinct("published_corpus", published_corpus(spark, root), F.col("tweet")))
            .unionByName(R.approx_distinct("message_log", valid, F.col("text"))))


def encode_messages_json(spark: SparkSession, root: str, cap: int = P.DEFAULT_CAP,
                         send_time: dt.datetime = DEFAULT_SEND_TIME) -> DataFrame:
    """Corpus rows shaped as JSON topic messages stamped with ``send_time``."""
    return MS.encode_corpus(build_corpus(spark, root, cap), send_time)


def replay_test_messages(spark: SparkSession, root: str, ticks: int | None = None, seed: str = "42",
                         start: dt.datetime = DEFAULT_SEND_TIME, out_dir: str | None = None) -> DataFrame:
    """Replay the test split as seeded JSON messages, one per tick, into a folder of text files.

    By default it replays as many ticks as the landed topic holds records,
    so the replayed stream matches the observed traffic volume.
    """
    _, _, test = split_corpus(spark, root)
    indexed = rank_within_groups(test, [], [F.col("label").asc_nulls_first(), F.col("text").asc_nulls_first(),
                                             F.col("id").asc_nulls_first()], "_r") \
        .withColumn("idx", F.col("_r") - 1).drop("_r")
    if ticks is None:
        ticks = message_log(spark, root).count()
    tick_rows = spark.range(ticks).select(F.col("id").alias("tick"))
    out = MS.replay_draws(indexed, tick_rows, seed, start)
    out_dir = out_dir or new_run_dir(spark, "replay")
    out.write.mode("overwrite").parquet(f"{out_dir}/ticks")
    drawn = spark.read.parquet(f"{out_dir}/ticks")
    message_sink(drawn.select("value"), "text", {"path": f"{out_dir}/messages"})
    return drawn
