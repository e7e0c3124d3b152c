"""Property tests of the skew-safe ordering primitives against plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from toxiscope.operators.prepare import holdout_split
from toxiscope.operators.ranking import first_n_per_group, prefix_sums, rank_within_groups

SCHEMA = "id long, label int, text string"
texts = st.one_of(st.none(), st.sampled_from(["", " a", "a", "b", "A", "é", "a\nb", "zz", "　"]))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)),
                          st.one_of(st.none(), st.sampled_from([0, 1, 1, 1, 2])), texts),
                min_size=0, max_size=60)


def _key(r):
    idx, label, text = r
    return (text is not None, (text or "").encode("utf-8"), idx is not None, idx or 0)


def _brute_first_n(data, n):
    out = []
    for label in {r[1] for r in data}:
        group = sorted((r for r in data if r[1] == label), key=_key)
        out.extend(group[:n])
    return sorted(out, key=repr)


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(data=rows, n=st.integers(1, 5), parts=st.integers(1, 9))
def test_first_n_matches_brute_force(spark, data, n, parts):
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    order = [F.col("text").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = first_n_per_group(df, ["label"], order, n, fan_in=2)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_first_n(data, n)


@SETTINGS
@given(data=rows, parts=st.integers(1, 9))
def test_ranks_match_brute_force(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    order = [F.col("text").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = sorted((tuple(r) for r in rank_within_groups(df, ["label"], order).collect()), key=repr)
    want = []
    for label in {r[1] for r in data}:
        group = sorted((r for r in data if r[1] == label), key=_key)
        want.extend(r + (i + 1,) for i, r in enumerate(group))
    assert got == sorted(want, key=repr)


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(-50, 50), st.integers(0, 9)), unique_by=lambda t: t[0], max_size=40))
def test_prefix_sums(spark, values):
    df = spark.createDataFrame(values, "k int, v long")
    got = {r.k: r.v_before for r in prefix_sums(df, [F.col("k")], ["v"]).collect()}
    want, acc = {}, 0
    for k, v in sorted(values):
        want[k] = acc
        acc += v
    assert got == want


@SETTINGS
@given(data=rows, k=st.integers(1, 4))
def test_split_laws(spark, data, k):
    df = spark.createDataFrame(data, SCHEMA)
    train, test = holdout_split(df, k)
    tr = [tuple(r) for r in train.collect()]
    te = [tuple(r) for r in test.collect()]
    assert len(tr) == len(set(tr))
    assert not set(tr) & set(te)
    for label in (0, 1):
        assert sum(1 for r in te if r[2 - 1] == label) <= k
    kept = {r for r in data if r[1] in (0, 1)}
    assert set(tr) | set(te) == kept
