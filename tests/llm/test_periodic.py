"""Periodic runs against a direct search over all periods."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from logwatch.llm import periodic


def plain_runs(words, least=12):
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(least, 2 * q):
                found.setdefault((i, end + q), q)
            i = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def plain_collapse(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    """Word lists with planted, nested, touching and nearly periodic stretches."""
    words = []
    while len(words) < rng.choice([5, 40, 200]):
        unit = [str(rng.randrange(rng.choice([2, 3, 900]))) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33]))]
        stretch = unit * rng.randrange(1, 6) + unit[: rng.randrange(len(unit))]
        if rng.random() < 0.3:
            stretch[rng.randrange(len(stretch))] = "odd"
        words += stretch * rng.choice([1, 1, 2])
    return words


def test_matches_direct_search():
    rng = random.Random(5)
    for _ in range(600):
        words = made_up(rng)
        ids = periodic.word_numbers([w.encode() for w in words])
        assert [tuple(r) for r in periodic.runs_of(ids).tolist()] == plain_runs(words), words
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for text in (fibonacci[-1], "a" * 300, "ab" * 150 + "a", "aabb" * 40 + "abab" * 40):
        assert [tuple(r) for r in periodic.runs_of(periodic.word_numbers([c.encode() for c in text])).tolist()] == plain_runs(text)


@pytest.mark.parametrize("unit", [1, 5, 4000])
def test_very_long_texts_take_little_time(unit):
    rng = np.random.default_rng(1)
    ids = np.tile(rng.integers(0, 50, unit), 200_000 // unit)
    began = time.process_time()
    assert tuple(periodic.runs_of(ids)[0]) == (0, 200_000, unit) or unit == 4000
    assert (0, 200_000, unit) in {tuple(r) for r in periodic.runs_of(ids).tolist()}
    assert time.process_time() - began < 20


def test_documents(spark, corpus):
    rng = random.Random(6)
    texts = [" ".join(made_up(rng)) for _ in range(30)] + ["", " \n", None, "one", "x " * 11, "x\x0b" * 12, "\xa0 " * 14, "ü ö\t" * 9, "x " * 11]
    docs = corpus([*enumerate(texts), (3, texts[3])])
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.periodic_runs(docs.withColumn("runs", docs.text)).collect())
    want = []
    for i, text in [*enumerate(texts), (3, texts[3])]:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        want.append((i, runs, plain_collapse(words, runs)))
    assert got == sorted(want)
    assert periodic.periodic_runs(corpus([])).count() == 0


def test_report(corpus):
    rows = {r.doc_id: r for r in periodic.run_report(periodic.periodic_runs(corpus(["a b " * 8 + "c " * 16, "none here"]))).collect()}
    assert tuple(rows[0])[:6] == (0, 2, 0, 16, 2, 8000)  # the earlier of two runs of 16 words
    assert tuple(rows[1])[:6] == (1, 0, None, None, None, None)
    assert rows[1].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of nothing
