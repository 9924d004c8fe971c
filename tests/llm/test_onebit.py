"""Neighbours found by one-bit codes against all distances."""

from __future__ import annotations

import math

import numpy as np
import pytest

from logwatch.llm import onebit


def nearest(rows, query, k):
    found = sorted((float(np.sqrt(((v - rows[query]) ** 2).sum())), i) for i, v in rows.items() if i != query and len(v) == len(rows[query]))
    return found[:k]


def test_bounds_hold_for_nearly_all_pairs():
    rng = np.random.default_rng(2)
    vectors = rng.normal(3, 1, (4000, 48)) * rng.uniform(0.1, 9, (4000, 1))
    queries = vectors[:50] + rng.normal(0, 0.1, (50, 48))
    squares, error = onebit.Codes.of(vectors).estimates(queries)
    true = ((queries[:, None] - vectors) ** 2).sum(axis=2)
    assert (squares - error <= true).mean() > 0.998
    assert np.abs(squares - true).mean() < 0.1 * true.mean()


@pytest.mark.parametrize("blocks", [(8192, 1024), (150, 7)])
def test_recall_and_distances(spark, monkeypatch, blocks):
    monkeypatch.setattr(onebit, "INDEX_BLOCK", blocks[0])
    monkeypatch.setattr(onebit, "QUERY_BLOCK", blocks[1])
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (12, 40))
    rows = {i: (centres[i % 12] + rng.normal(0, 0.4, 40)).astype(np.float32).astype(float) for i in range(1500)}
    rows |= {i: rows[7] for i in range(300, 700)}  # a large group of equal vectors, queries among them
    rows |= {-3: np.ones(2), 2000: np.zeros(2) + 5, 9000: np.full(40, 1e6)}
    bad = {5000: None, 5001: [0.0] * 40, 5002: [math.nan] * 40, 5003: [math.inf] * 40, 5004: [None] * 40, 5100: []}
    table = [(i, v.tolist()) for i, v in rows.items()] + list(bad.items()) + [(100, rows[100].tolist())]
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in table], "vec_id long, embedding array<float>, v string, rank int")
    vectors = onebit.usable_vectors(df)
    got = {}
    for r in onebit.nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    hits = total = 0
    for q in (i for i in rows if i % 100 == 0):
        want, own = nearest(rows, q, 10), got.pop(q)
        assert len(own) == len(want) and own == sorted(own)
        assert all(math.isclose(s, math.dist(rows[q], rows[i]), rel_tol=1e-12) for s, i in own)
        hits += len({i for _, i in own} & {i for _, i in want})
        total += len(want)
        if q in range(300, 700):
            assert [i for _, i in own] == [i for _, i in want]
    assert not got and hits / total > 0.97


def test_no_vectors(spark):
    empty = onebit.usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert onebit.nearest_vectors(empty, empty).count() == 0
