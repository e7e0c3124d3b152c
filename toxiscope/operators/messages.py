"""Operators over the landed message topic: decode, validate, de-duplicate, time checks.

The landed log is at-least-once: a redelivered record repeats its
``(partition, offset)``; a producer retry repeats a value at a new offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxiscope.functions import messages as J

# Records per offset block when scanning a topic partition in offset order.
OFFSET_BLOCK = 1_000_000


def decode(log: DataFrame) -> DataFrame:
    """Every record decoded: partition, offset, corrupt flag and typed fields."""
    v = J.parse(F.col("value"))
    parsed = log.select("partition", "offset", F.col("timestamp").alias("record_time"),
                        "value", v.alias("_v"))
    obj = J.is_object(F.col("_v"))
    vv = F.col("_v")
    return parsed.select(
        "partition", "offset", "record_time", "value",
        (~obj).alias("corrupt"),
        F.when(obj, J.integer_or_digits(vv, "ID", "bigint")).alias("id"),
        F.when(obj, J.text_field(vv)).alias("text"),
        F.when(obj, J.integer_or_digits(vv, "sentiment", "int")).alias("sentiment"),
        F.when(obj, J.send_time(vv)).alias("sent_at"),
        F.when(obj, J.id_text(F.col("value"), vv)).alias("id_text"),
    )


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (partition, offset); redelivered copies are identical, so any copy serves."""
    return log.dropDuplicates(["partition", "offset"])


def accepted(decoded: DataFrame) -> DataFrame:
    """Decoded records with a JSON object value and a string text."""
    return decoded.filter(~F.col("corrupt") & F.col("text").isNotNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: partition, offset, value and the reason the record is unusable."""
    reason = (F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit("no_value"))
              .when(F.col("corrupt"), F.lit("malformed"))
              .when(F.col("text").isNull(), F.lit("no_text")))
    return decoded.select("partition", "offset", "value", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def ingest_rows(decoded: DataFrame) -> DataFrame:
    """Typed message rows in the ingestion table's column order."""
    return accepted(decoded).select("partition", "offset", "record_time", "id", "text",
                                    "sentiment", "sent_at")


def ingest(log: DataFrame) -> DataFrame:
    """Batch ingestion: distinct records, decoded, valid ones only."""
    return ingest_rows(decode(distinct_records(log)))


def payload_problems(log: DataFrame) -> DataFrame:
    """First schema problem of every distinct record that has one."""
    recs = distinct_records(log)
    v = J.parse(F.col("value"))
    return recs.select("partition", "offset", J.first_problem(F.col("value"), v).alias("problem")) \
        .filter(F.col("problem").isNotNull())


def drop_retries(log: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Distinct records without producer retries.

    A record is a retry when an earlier-offset record of its partition has
    the same non-NULL value and a timestamp at most ``window_seconds`` away.
    Only the first offset of a (partition, value, timestamp) can be kept, so copies are
    first reduced to it.  Time is then cut into blocks as long as the whole window: a
    record's window ends in one block and begins in the same or the one before, so the
    smallest offset in it comes from one running minimum forwards and one backwards.
    The work is linear in a value's copies, and no task holds more than one block of them.
    """
    w_us = int(window_seconds * 1_000_000)
    recs = distinct_records(log)
    firsts = recs.filter(F.col("value").isNotNull()) \
        .groupBy("partition", "value", F.unix_micros("timestamp").alias("t")).agg(F.min("offset").alias("offset"))
    # Per record: itself (0), the start of its window (1) and the end of its window (2).
    marks = firsts.select("partition", "value", "offset", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), (F.col("t") + shift).alias("at"))
        for kind, shift in ((0, 0), (1, -w_us), (2, w_us))]))) \
        .withColumn("block", F.floor(F.col("at") / max(2 * w_us, 1)))
    own = F.when(F.col("kind") == 0, F.col("offset"))
    blocks = Window.partitionBy("partition", "value", "block").rowsBetween(Window.unboundedPreceding, 0)
    reached = marks.select(
        "partition", "offset", "kind",
        F.when(F.col("kind") == 1, F.min(own).over(blocks.orderBy(F.col("at").desc(), "kind")))
        .when(F.col("kind") == 2, F.min(own).over(blocks.orderBy("at", "kind"))).alias("earliest"))
    kept = reached.filter("kind > 0").groupBy("partition", "offset").agg(F.min("earliest").alias("earliest")) \
        .filter("earliest >= offset")
    sent = recs.filter(F.col("value").isNotNull()).join(kept, ["partition", "offset"], "left_semi")
    return sent.select(*log.columns).unionByName(recs.filter(F.col("value").isNull()).select(*log.columns))


def late_records(log: DataFrame, threshold_seconds: float = 60) -> DataFrame:
    """Records created more than the threshold before an earlier-offset record of their partition.

    Lateness is the running maximum of earlier timestamps minus the record's
    own.  Offsets are cut into blocks: block maxima give each block's carry-in
    (a small table), and the running maximum inside a block is a bounded
    window, so no single task scans a whole topic partition.
    """
    recs = distinct_records(log).select("partition", "offset", "timestamp") \
        .withColumn("_blk", F.floor(F.col("offset") / OFFSET_BLOCK))
    blocks = recs.groupBy("partition", "_blk").agg(F.max("timestamp").alias("_bmax"))
    prior = Window.partitionBy("partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("partition", "_blk", F.max("_bmax").over(prior).alias("_carry"))
    inner = Window.partitionBy("partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = recs.withColumn("_inner", F.max("timestamp").over(inner)).join(carry, ["partition", "_blk"])
    prev_max = F.greatest(F.col("_inner"), F.col("_carry"))
    lateness = (F.unix_micros(prev_max) - F.unix_micros("timestamp")) / 1_000_000
    return running.select("partition", "offset", "timestamp", lateness.cast("double").alias("lateness_seconds")) \
        .filter(F.col("lateness_seconds") > threshold_seconds)


def top_texts(ingested: DataFrame, k: int = 10) -> DataFrame:
    """The k texts carried by the most records (ties by text), with distinct ids."""
    groups = ingested.groupBy("text").agg(F.count(F.lit(1)).alias("n_records"),
                                          F.count_distinct("id").alias("n_ids"))
    top = groups.orderBy(F.col("n_records").desc(), F.col("text").asc()).limit(k)
    w = Window.orderBy(F.col("n_records").desc(), F.col("text").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "text", "n_records", "n_ids")


def replay_counts(annotated: DataFrame, ingested: DataFrame) -> DataFrame:
    """Records per annotated post (class 0, 1 or 2), 0 for posts never replayed."""
    per_id = ingested.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_records"))
    posts = annotated.filter(F.col("class").isin(0, 1, 2)).select("_c0", "class")
    return posts.join(per_id, posts["_c0"] == per_id["id"], "left").select(
        "_c0", "class", F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"))


def hourly_label_share(ingested: DataFrame) -> DataFrame:
    """Per hour of send time: records with sentiment 0 or 1, toxic ones and their share."""
    rows = ingested.filter(F.col("sentiment").isin(0, 1) & F.col("sent_at").isNotNull())
    agg = rows.groupBy(F.date_trunc("hour", "sent_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("sentiment") == 1, 1).otherwise(0)).cast("long").alias("n_toxic"))
    return agg.withColumn("toxic_share", F.col("n_toxic") / F.col("n"))


def send_lag_quantiles(ingested: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of record time minus send time, per hour of record time."""
    rows = ingested.filter(F.col("sent_at").isNotNull()).select(
        F.date_trunc("hour", "record_time").alias("hour_start"),
        ((F.unix_micros("record_time") - F.unix_micros("sent_at")) / 1_000_000).alias("lag"))
    agg = rows.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n"),
                                         F.percentile_approx("lag", list(quantiles), accuracy).alias("_qs"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select("hour_start", "n", F.inline(F.arrays_zip(qs.alias("q"), F.col("_qs").alias("lag_seconds")))) \
        .select("hour_start", "q", "n", F.col("lag_seconds").cast("double"))


def encode_corpus(corpus: DataFrame, send_time) -> DataFrame:
    """Corpus rows with their JSON message ``value`` stamped with ``send_time``."""
    ts = J.format_send_time(F.lit(send_time).cast("timestamp"))
    return corpus.select("id", "label", "text",
                         J.encode(F.col("id"), F.col("text"), F.col("label"), ts).alias("value"))


# Largest row set joined to the ticks by broadcast; larger ones use a shuffle join.
BROADCAST_ROWS = 1_000_000


def replay_draws(test: DataFrame, ticks: DataFrame, seed: str, start, spacing_seconds: int = 5) -> DataFrame:
    """Draw one test row per tick, uniformly with replacement, by a seeded MD5 of the tick.

    ``test`` must carry ``idx`` numbered 0..m-1.  Tick i takes row
    ``int(md5(seed + ':' + i)[:8], 16) mod m``.  The test set is broadcast
    when its counted size is small (it is bounded by the hold-out per
    label); draws are uniform, so the shuffle join otherwise has no hot key.
    """
    m = test.count()
    if m == 0:
        return ticks.sparkSession.createDataFrame([], "tick bigint, value string")
    h = F.conv(F.substring(F.md5(F.concat(F.lit(seed), F.lit(":"), F.col("tick").cast("string"))), 1, 8), 16, 10)
    drawn = ticks.withColumn("idx", (h.cast("long") % F.lit(m)).cast("long"))
    ts = F.timestamp_seconds(F.unix_seconds(F.lit(start).cast("timestamp")) + F.col("tick") * spacing_seconds)
    rows = F.broadcast(test) if m <= BROADCAST_ROWS else test
    joined = drawn.join(rows, "idx")
    return joined.select(F.col("tick").cast("long"),
                         J.encode(F.col("id"), F.col("text"), F.col("label"), J.format_send_time(ts)).alias("value"))


def replay_fidelity(annotated: DataFrame, ingested: DataFrame, class_map: dict | None = None) -> DataFrame:
    """Records whose ID names an annotated post but whose text or label disagrees with it.

    Per (id, issue): 'unknown_id' (no annotated post has that id),
    'text_mismatch' (text differs from the post's text, exactly compared) or
    'label_mismatch' (sentiment differs from the post's class after
    collapsing, NULLs equal); the first that applies, with its record count.
    Records are first counted per (id, text, sentiment), so a hot message
    becomes one row before the join.
    """
    from toxiscope.functions.labels import collapse_classes
    msgs = ingested.filter(F.col("id").isNotNull()).groupBy("id", "text", "sentiment").agg(
        F.count(F.lit(1)).alias("n"))
    posts = annotated.select(F.col("_c0"), F.col("tweet"), collapse_classes(F.col("class"), class_map).alias("_label"))
    joined = msgs.join(posts, msgs["id"] == posts["_c0"], "left")
    issue = (F.when(F.col("_c0").isNull(), F.lit("unknown_id"))
             .when(~F.col("text").eqNullSafe(F.col("tweet")), F.lit("text_mismatch"))
             .when(~F.col("sentiment").eqNullSafe(F.col("_label")), F.lit("label_mismatch")))
    return joined.select("id", issue.alias("issue"), "n").filter(F.col("issue").isNotNull()) \
        .groupBy("id", "issue").agg(F.sum("n").cast("long").alias("n_records"))


def join_waves(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Join each handle's slots into waves: a wave goes on while less than the gap lies between two records.

    ``slots`` has a row per handle, slot (window_start) and text: first_time, last_time and n records.
    A slot is no longer than the gap.
    """
    spans = slots.groupBy("handle", "window_start").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    in_time = Window.partitionBy("handle").orderBy("window_start")
    pause = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_time))
    waves = spans.withColumn("_new", F.when(pause < gap_seconds * 1_000_000, 0).otherwise(1)).select(
        "handle", "window_start", F.sum("_new").over(in_time).alias("wave"))
    return slots.join(waves, ["handle", "window_start"]).groupBy("handle", "wave").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("n").alias("n_records"), F.count_distinct("text").alias("n_texts")).drop("wave")
