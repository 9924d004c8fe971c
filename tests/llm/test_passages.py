"""Passage removal against a direct comparison of all windows."""

from __future__ import annotations

import random
import re

from logwatch.llm import passages
from logwatch.llm.tables import short_lived


def plain_cut(rows, length=50):
    words = {d: re.findall("[^\x20\x09-\x0d]+", t or "") for d, t in rows}
    seen, out = set(), []
    for doc in sorted(words):
        own = words[doc]
        windows = [tuple(own[i : i + length]) for i in range(len(own) - length + 1)]
        gone = [False] * len(own)
        for i, w in enumerate(windows):
            if w in seen:
                gone[i : i + length] = [True] * length
        seen.update(windows)
        out.append((doc, len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g).encode()))
    return out


def test_matches_direct_comparison(corpus):
    rng = random.Random(9)
    make = lambda n, v=400: [f"w{rng.randrange(v)}" for _ in range(n)]
    shared = [make(n) for n in (49, 50, 51, 70, 300)]
    texts = [" ".join(make(rng.randrange(120)) + rng.choice(shared) + make(rng.randrange(120))) for _ in range(70)]
    texts += [texts[3], None, "", " \n", "same " * 130, "same " * 60, "a b " * 200, " ".join(make(40)), "über\x0b" * 55, "über " * 56, " nbsp\xa0x" * 60]
    texts += [" ".join(shared[4][:n]) for n in (45, 47, 49, 50)]
    base = make(900)
    for _ in range(6):
        copy = list(base)
        for _ in range(9):
            copy[rng.randrange(900)] = "edit"
        texts.append("\t".join(copy[rng.randrange(60) :]))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    rows = list(enumerate(t for _, t in rows))
    got = sorted((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in passages.without_passages(corpus(rows).repartition(3)).collect())
    assert got == plain_cut(rows)


def test_a_copied_text_is_one_range(corpus):
    """What is kept of a repeat does not grow with its length, unless its first document repeats others in part."""
    words = [f"w{i}" for i in range(3000)]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(["new", *words]))]
    with short_lived(corpus(rows).sparkSession, "passages") as kept:
        found = passages._repeats(corpus(rows), 50, kept).collect()
    places = {r.doc_id: {(x.start, x.start + x.windows) for x in r.repeats} for r in found}
    assert set(places) == {2, 3} and all(len(p) < 3000 / 10 for p in places.values())
    assert {at for a, b in places[3] for at in range(a, b)} == set(range(1, 2952))


def test_empty_table(corpus):
    assert passages.without_passages(corpus([])).count() == 0
