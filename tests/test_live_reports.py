import datetime as dt
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import rows_of
from toxiscope.functions.text import mentioned_handles
from toxiscope.operators import metrics as M
from toxiscope.plans import streams as st
from toxiscope.session import new_run_dir
from toxiscope.streaming.compaction import compact_folder, current_files, read_compacted
from toxiscope.streaming.sinks import append_new

START = dt.datetime(2026, 3, 9)


def _scored(rows):
    """Rows of the scored store from (offset, seconds, text, sentiment, prediction, version, probability)."""
    return [(0, o, START + dt.timedelta(seconds=s), str(o), text, sentiment, p, version, score)
            for o, s, text, sentiment, p, version, score in rows]


def test_mentioned_handles(spark):
    cases = {"@Bob hi @bob_1, @BOB": ["bob", "bob_1"], "mail a@b.c @": [], "@@x ä@y": ["x", "y"], "": [], "@a@b": ["a"]}
    df = spark.createDataFrame(list(cases.items()), "text string, want array<string>")
    assert df.filter(mentioned_handles(F.col("text")) != F.col("want")).count() == 0


def _waves(rows, gap, least):
    times = defaultdict(list)
    for _, s, text, _, p, _, _ in rows:
        if p == 1:
            for handle in {h.lower() for h in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text)}:
                times[handle].append((s, text))
    out = []
    for handle, found in times.items():
        waves = []
        for s, text in sorted(found):
            if waves and s - waves[-1][-1][0] < gap:
                waves[-1].append((s, text))
            else:
                waves.append([(s, text)])
        out += [(handle, START + dt.timedelta(seconds=w[0][0]), START + dt.timedelta(seconds=w[-1][0]), len(w), len({t for _, t in w}))
                for w in waves if len(w) >= least]
    return sorted(out)


def test_waves_equal_a_direct_count(spark, monkeypatch):
    """Messages made up for the test, in two deliveries; the second is late and joins waves of the first."""
    rng = random.Random(5)
    texts = ["@ann you", "@Ann and @ben", "@ben", "nobody", "@ann you", "@cy @ann"]
    # Multiples of 20 seconds, so that pauses of exactly the gap occur.
    rows = [(i, 20 * rng.randrange(3000), rng.choice(texts), 1, rng.choice([0, 1, 1]), "v1", 0.5) for i in range(1200)]
    scored = new_run_dir(spark, "waves-test") + "/scored"
    monkeypatch.setattr(st, "stored_predictions", lambda spark, root: {"scored": scored})
    for part in (rows[::2], rows[1::2]):
        append_new(spark.createDataFrame(_scored(part), st.SCORED_SCHEMA), scored)
    for gap, least in ((60, 2), (100, 5)):
        got = st.harassment_waves(spark, "", gap, least).select("handle", "first_time", "last_time", "n_records", "n_texts")
        want = _waves(rows, gap, least)
        assert len(want) > 10
        assert sorted(tuple(r) for r in got.collect()) == want


def test_live_auc_is_close_to_the_exact_one(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60_000):
        label, version = rng.choice([0, 1, 1, None]), rng.choice(["v1", "v2"])
        # v1 gives many equal scores near the ends, as a sure model does; v2 spreads them.
        score = rng.choice([0.0, 1.0, 1.0 if label else 0.0]) if version == "v1" else min(1.0, rng.random() * (1.2 if label else 1.0))
        rows.append((i, rng.randrange(7200), "x", label, 1, version, score))
    rows.append((60_000, 9000, "alone", 1, 1, "v1", 0.3))
    scored = new_run_dir(spark, "auc-test") + "/scored"
    frame = spark.createDataFrame(_scored(rows), st.SCORED_SCHEMA)
    append_new(frame, scored)
    got = {(r.window_start, r.model_version): r for r in st.live_auc_by_version(spark, scored).collect()}
    assert len(got) == 5
    for (start, version), r in got.items():
        mine = frame.filter((F.date_trunc("hour", "record_time") == F.lit(start)) & (F.col("model_version") == version))
        exact = M.roc_auc_exact(mine, "probability", "sentiment").first()
        assert (r.n_toxic, r.n_other) == (exact.n_pos, exact.n_neg)
        assert abs(r.auc - exact.auc) <= 0.005


def test_compaction_keeps_rows_and_bounds_files(spark):
    path = new_run_dir(spark, "compaction-test") + "/scored"
    assert read_compacted(spark, path, st.SCORED_SCHEMA).count() == 0
    assert compact_folder(spark, path, st.SCORED_SCHEMA) == 0
    n = 0
    for round_ in range(3):
        for _ in range(3):
            # Equal texts and ids of different records all stay.
            batch = _scored([(n + i, i, "same", 1, 1, "v1", 0.5) for i in range(10)])
            append_new(spark.createDataFrame(batch, st.SCORED_SCHEMA), path)
            n += 10
        reader = read_compacted(spark, path, st.SCORED_SCHEMA)
        assert compact_folder(spark, path, st.SCORED_SCHEMA) > 1
        assert current_files(spark, path).count() == 1
        # A reader that started before the compaction, and one that starts after it.
        assert reader.count() == n
        want = rows_of(spark.read.schema(st.SCORED_SCHEMA).parquet(path).select(*reader.columns))
        assert rows_of(read_compacted(spark, path, st.SCORED_SCHEMA)) == want
    assert compact_folder(spark, path, st.SCORED_SCHEMA) == 0
