"""Windows very much longer than their slide.  The requests are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logwatch.operators import windows as win


def _rows(spark, rows):
    df = spark.createDataFrame(rows, "ms bigint, req_uri string")
    return df.select(F.timestamp_millis("ms").alias("ts"), "req_uri")


@pytest.mark.parametrize("size,slide", [("24 hours", "10 minutes"), ("1 minute", "1 minute"), ("3 minutes", "1 minute")])
def test_equal_to_short_window_counts(spark, size, slide):
    rng = random.Random(3)
    rows = [(rng.choice([0, 60_000, -60_000, -1, rng.randrange(-(10**8), 3 * 10**8)]), rng.choice(["a", "a", "b", None])) for _ in range(150)]
    df = _rows(spark, rows)
    got, want = win.long_window_counts(df, "req_uri", size, slide), win.window_counts(df, "req_uri", size, slide)
    assert got.columns == want.columns
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_rows_are_not_copied_into_windows(spark):
    runs = win.window_count_runs(_rows(spark, [(0, "a")] * 500 + [(3_600_000, "a")]), "req_uri", {"cnt": "24 hours"}, "1 minute")
    assert sorted((r.first, r.until, r.cnt) for r in runs.collect()) == [(1, 61, 500), (61, 1441, 501), (1441, 1501, 1)]


def test_no_rows(spark):
    assert win.long_window_counts(_rows(spark, []), "req_uri", "24 hours", "1 minute").collect() == []
    with pytest.raises(ValueError):
        win.long_window_counts(_rows(spark, []), "req_uri", "90 seconds", "1 minute")


def test_surge_is_measured_against_the_page_itself(spark):
    busy = [(m * 60_000, "/busy") for m in range(1440) for _ in range(3)]
    new = [(1_439 * 60_000, "/new")] * 5
    found = {r.req_uri: r for r in win.surging(_rows(spark, busy + new), "req_uri").filter(F.unix_seconds("window_end") == 86_400).collect()}
    assert list(found) == ["/new"]  # the busy page is at its average
    assert (found["/new"].recent, found["/new"].day, found["/new"].rank) == (5, 5, 1)
    assert found["/new"].excess == pytest.approx(5 - 5 / 144)
