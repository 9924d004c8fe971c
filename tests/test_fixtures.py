"""Hand-worked cases for hot pages, the login pattern, streaks, rules and flags.

All rows are made up for the tests; times are seconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from logwatch.operators import patterns as pat


def _ts(sec):
    return F.timestamp_seconds(F.lit(sec))


def _logins(spark, events):
    rows = [(u, t, i, o) for i, (u, t, o) in enumerate(events)]
    df = spark.createDataFrame(rows, "user_id long, sec long, offset long, outcome string")
    return df.select("user_id", F.timestamp_seconds("sec").alias("ts"), "offset", F.lit(0).alias("kpart"), "outcome",
                     F.concat(F.lit("10.0.0."), F.col("user_id").cast("string")).alias("ip"))


def test_consecutive_failures(spark):
    f, ok = "fail", "success"
    events = [(1, 0, f), (1, 10, f), (1, 20, f),
              (2, 0, f), (2, 5, f), (2, 10, f), (2, 15, f),
              (3, 0, f), (3, 5, f), (3, 6, ok), (3, 10, f),
              (4, 0, f), (4, 10, f), (4, 30, f),
              (5, 0, f), (5, 20, f), (5, 40, f), (5, 45, f),
              (6, 0, f), (6, 1, f)]
    m = pat.login_failure_matches(_logins(spark, events), 3, 30)
    got = sorted((r.user_id, int(r.ts.timestamp())) for r in m.collect())
    assert got == [(1, 20), (2, 10), (2, 15), (5, 45)]


STREAK_EVENTS = [
    (1, 0, "fail"), (1, 2, "fail"), (1, 4, "fail"),
    (2, 0, "fail"), (2, 2, "fail"),
    (3, 0, "fail"), (3, 1, "fail"), (3, 2, "fail"), (3, 5, "ok"),
    (4, 0, "fail"), (4, 5, "fail"), (4, 10, "fail"),
    (5, 0, "fail"), (5, 1, "fail"), (5, 2, "fail"), (5, 20, "fail"), (5, 21, "fail"), (5, 22, "fail"),
    (6, 0, "fail"), (6, 20, "fail"), (6, 21, "fail"), (6, 22, "fail"),
    (7, 0, "fail"), (7, 1, "ok"), (7, 5, "fail"), (7, 6, "fail"), (7, 7, "fail"),
    (8, 0, "fail"), (8, 1, "fail"), (8, 2, "fail"), (8, 11, "ok"), (8, 20, "fail"), (8, 21, "fail"), (8, 22, "fail"),
    (9, 0, "fail"), (9, 1, "fail"), (9, 2, "fail"), (9, 12, "fail"),
]
