"""Ordered operators against sequential models, on generated rows.

The bucket sizes are tiny so that rows of one key spread over many buckets
and the carried prefixes and halo copies are exercised.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from models import alerts, matches
from pyspark.sql import functions as F

from logwatch.operators import patterns as pat
from logwatch.operators.scan import Prefix, prefix_scan, time_bucket

ROW = st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60), st.booleans())
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, extra=""):
    data = [(k, t, i, f) for i, (k, t, f) in enumerate(rows)]
    df = spark.createDataFrame(data or [("a", 0, 0, True)][:0], "key string, sec long, seq long, fail boolean")
    return df.withColumn("ts", F.timestamp_seconds("sec")).withColumn("outcome", F.when(F.col("fail"), "fail").otherwise("ok"))


@SETTINGS
@given(st.lists(ROW, max_size=40), st.integers(1, 4), st.integers(1, 20))
def test_consecutive_matches_model(spark, rows, n, within):
    df = _frame(spark, rows)
    got = pat.consecutive_matches(df, "key", pat.is_failure(), n, within, tiebreak=["seq"], bucket_seconds=1)
    want = matches([(k, t, i, f) for i, (k, t, f) in enumerate(rows)], n, within)
    assert {r.seq for r in got.collect()} == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-30, 30), st.integers(-5, 5)), max_size=40))
def test_prefix_scan_model(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, sec long, seq long, v long").withColumn("ts", F.timestamp_seconds("sec"))
    out = prefix_scan(
        df,
        ["key"],
        [F.col("ts"), F.col("seq")],
        time_bucket(F.col("ts"), 4),
        [Prefix("mx", F.col("v"), "max"), Prefix("sm", F.col("v"), "sum", inclusive=True), Prefix("mn", F.col("v"), "min")],
    )
    got = {r.seq: (r.mx, r.sm, r.mn) for r in out.collect()}
    for k, t, i, v in data:
        before = [d for d in data if d[0] == k and (d[1], d[2]) < (t, i)]
        upto = before + [(k, t, i, v)]
        want = (max((d[3] for d in before), default=None), sum(d[3] for d in upto), min((d[3] for d in before), default=None))
        assert got[i] == want


def test_backwards_scan_without_keys(spark):
    df = spark.createDataFrame([(s,) for s in [5, 1, 9, 3]], "sec long").withColumn("ts", F.timestamp_seconds("sec"))
    out = prefix_scan(df, [], [F.col("ts")], time_bucket(F.col("ts"), 2), [Prefix("nxt", F.col("sec"), "min")], descending=True)
    assert {r.sec: r.nxt for r in out.collect()} == {1: 3, 3: 5, 5: 9, 9: None}


def test_scan_summarises_before_the_shuffle(spark, capsys):
    """All rows move once; for the carry only a summary of each bucket does."""
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.timestamp_seconds("id").alias("ts"), "id")
    prefix_scan(df, ["k"], [F.col("ts")], time_bucket(F.col("ts"), 10), [Prefix("latest", F.col("id"))]).explain()
    assert "partial_max(" in capsys.readouterr().out
