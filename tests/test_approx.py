"""Approximate jobs against exact counts: the stated error bounds hold."""

from __future__ import annotations

from collections import defaultdict

from logwatch.operators import heavy_hitters as hh
from logwatch.plans import trending


def test_hot_pages_approx_bounds(spark, small_dir):
    exact = trending.url_window_counts(spark, small_dir).collect()
    counts = defaultdict(dict)
    for r in exact:
        counts[r.window_end][r.req_uri] = r.cnt
    # A tiny capacity forces the reduction, so the bound is really exercised.
    got = trending.hot_pages_approx(spark, small_dir, capacity=8).collect()
    by_window = defaultdict(list)
    for r in got:
        by_window[r.window_end].append(r)
    assert set(by_window) == set(counts)
    for w, rows in by_window.items():
        n = sum(counts[w].values())
        eps = n / 4
        ordered = sorted(counts[w].values(), reverse=True)
        second = ordered[1] if len(ordered) > 1 else ordered[0]
        assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, min(2, len(counts[w])) + 1))
        for r in rows:
            true = counts[w][r.req_uri]
            assert abs(true - r.cnt) <= eps
            assert true >= second - 2 * eps


def test_approx_top_k_is_exact_when_capacity_suffices(spark):
    rows = [("g", u) for u in "aaabbc"] + [("h", u) for u in "xyzzz"]
    df = spark.createDataFrame(rows, "g string, u string")
    got = {(r.g, r.rank, r.u, r.cnt) for r in hh.approx_top_k(df, "g", "u", 2, capacity=10).collect()}
    assert got == {("g", 1, "a", 3), ("g", 2, "b", 2), ("h", 1, "z", 3), ("h", 2, "x", 1)}


def test_approx_top_k_ranks_groups_without_frequent_items(spark):
    """More different items than the sketch tracks: none frequent, and a single frequent one."""
    seen_once = spark.range(500).selectExpr("'once' g", "format_string('u%03d', id) u")
    one_hot = spark.range(900).selectExpr("'hot' g", "if(id < 400, 'top', format_string('u%03d', id - 400)) u")
    alone = spark.range(3).selectExpr("'alone' g", "'a' u")
    got = {(r.g, r.rank, r.u, r.cnt) for r in hh.approx_top_k(seen_once.union(one_hot).union(alone), "g", "u", 2, capacity=16).collect()}
    assert {r for r in got if r[0] != "hot"} == {("once", 1, "u000", 1), ("once", 2, "u001", 1), ("alone", 1, "a", 3)}
    assert sorted(r[1:3] for r in got if r[0] == "hot") == [(1, "top"), (2, "u000")]
