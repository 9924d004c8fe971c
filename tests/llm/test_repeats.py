"""Repeat removal against a direct count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from logwatch.llm import repeats


def plain_cut(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, _), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


def made_rows():
    rng = random.Random(8)
    letters = "abcdefgh é"
    make = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [make(n) for n in (199, 200, 201, 260, 900)]
    texts = [make(rng.randrange(0, 300)) + rng.choice(shared) + make(rng.randrange(0, 300)) for _ in range(60)]
    texts += [texts[0], None, "", "ab" * 400, "a" * 1000, "abcab" * 90 + "x", make(5000)]
    near = list(texts[-1])
    texts += [make(90) + (make(period) * 9)[: 200 + period] + make(50) for period in (7, 31, 90)]
    near[1000] = near[1150] = near[3000] = "Z"
    return list(enumerate(texts)) + [(900, "".join(near)), (7, "same id, other text"), (901, "\x00" * 450)]


@pytest.mark.parametrize("crowd", [repeats.ANCHOR_STRETCHES, 3])
def test_matches_direct_count(corpus, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "ANCHOR_STRETCHES", crowd)
    monkeypatch.setattr(repeats, "PART_BYTES", 700)
    rows = made_rows()
    got = sorted((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(corpus(rows)).collect())
    assert got == plain_cut(rows, 200)


def test_repeated_rows_and_empty_table(corpus):
    text = "".join(chr(97 + i * i % 23) for i in range(300)) + "!"
    got = repeats.without_repeats(corpus([(1, text), (1, text)])).collect()
    assert [(r.doc_id, r.n_removed) for r in got] == [(1, 301), (1, 301)]
    assert repeats.without_repeats(corpus([])).count() == 0


def test_groups_list_every_place():
    texts = [b"xabcdex", b"yabcdez", b"wabcdq"]
    group, text, at, length = repeats.maximal_repeats(texts, 3)
    found = {}
    for g, t, a, n in zip(group.tolist(), text.tolist(), at.tolist(), length.tolist()):
        found.setdefault((g, n), set()).add(texts[t][a : a + n] + b"@%d" % t)
    assert sorted(map(sorted, found.values())) == [[b"abcd@0", b"abcd@1", b"abcd@2"], [b"abcde@0", b"abcde@1"]]


def test_data_folder_columns(spark, small_dir):
    out = repeats.deduplicated_bytes(spark, small_dir)
    assert out.columns[:5] == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    row = out.filter("n_removed = 0").first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").filter(f"doc_id = {row.doc_id}").first().text
    assert row.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
