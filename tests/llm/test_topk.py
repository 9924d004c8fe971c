"""Top-k matches against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from logwatch.llm import topk


@pytest.mark.parametrize("blocks", [(8192, 1024), (40, 7)])
def test_matches_all_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", blocks[0])
    monkeypatch.setattr(topk, "QUERY_BLOCK", blocks[1])
    rng = np.random.default_rng(3)
    rows = {i: rng.normal(0, 0.1, 12).round(1).tolist() for i in range(1000)}
    rows |= {51: None, 52: [None] * 12, 53: [math.nan] * 12, 54: [math.inf] * 12, 100: [0.0] * 12, 101: rows[0]}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>")
    vectors = topk.integer_vectors(df)
    got = {}
    for r in topk.top_matches(vectors, vectors.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows.items() if i not in (51, 52, 53, 54)}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert got.pop(q) == [(i, -s) for s, i in scores[:5]]
    assert not got


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (50, [0.5, 0.5]), (3, [1.0])], "vec_id long, embedding array<double>")
    vectors = topk.integer_vectors(df)
    got = topk.top_matches(vectors, vectors.filter("vec_id % 50 = 0")).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 50), (50, 1, 0)]
    assert topk.top_matches(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 30, 1000, 1e6])
def test_nearly_equal_large_vectors(spark, size):
    rng = np.random.default_rng(8)
    values = np.floor(size * 256 + rng.integers(-2, 3, (3000, 16))).astype(np.int64)
    values *= rng.choice([-1, 1], 16)
    lists = topk.SortedLists(np.arange(3000), values)
    for query, (ids, scores) in zip((5, 900), lists.top(np.array([5, 900]), values[[5, 900]], 5)):
        every = values @ values[query]
        want = [i for i in np.lexsort((np.arange(3000), -every)) if i != query][:5]
        assert ids.tolist() == want and scores.tolist() == every[want].tolist()


def test_repeated_rows_count_once(spark):
    df = spark.createDataFrame([(0, [1, 2]), (0, [1, 2]), (1, [3, 3]), (1, [3, 3])], "vec_id long, v array<long>")
    assert [tuple(r) for r in topk.top_matches(df, df.filter("vec_id = 0")).collect()] == [(0, 1, 1, 9)]
