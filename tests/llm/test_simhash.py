"""SimHash groups against an all-pairs reference, and the covering property of the masks."""

from __future__ import annotations

import random

import pytest
import xxhash

from logwatch.llm import simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, radius=4):
    fps = {i: plain_fingerprint(t) for i, t in rows}
    root = {i: i for i in fps}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in fps:
        for b in fps:
            if a < b and (fps[a] ^ fps[b]).bit_count() <= radius:
                ra, rb = find(a), find(b)
                root[max(ra, rb)] = min(ra, rb)
    return {i: (format(fps[i], "016x"), find(i)) for i in fps}


def made_texts():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(300)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 200]))]
        for _ in range(4):
            copy = list(base)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    return texts + [None, "", " \t", "One", "one", "a b c d", "A  B\vc D", "x " * 70_000]


def test_groups_match_all_pairs(corpus):
    rows = list(enumerate(made_texts()))
    random.Random(1).shuffle(rows)
    got = simhash.near_duplicate_groups(corpus(rows)).collect()
    assert {r.doc_id: (format(r.fp % 2**64, "016x"), r.component_id) for r in got} == plain_groups(rows)


def test_large_buckets_are_split(spark):
    """Fingerprints that share 50 bits, with buckets of at most 8 compared at once."""
    rng = random.Random(5)
    fps = [(7 << 40) | low << 20 for low in rng.sample(range(1 << 14), 60)] + [-1, 0]
    links = {(r.a, r.b) for r in simhash.fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long"), 2, 8).collect()}

    def groups(pairs):
        root = {f: f for f in fps}
        for _ in fps:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = [(a, b) for a in fps for b in fps if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert groups(links) == groups(near)


@pytest.mark.parametrize("radius", [1, 4])
def test_masks_cover_every_difference(radius):
    masks = simhash.covering_masks(radius)
    rng = random.Random(0)
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not difference & m for m in masks)


def test_data_folder_columns(spark, small_dir):
    out = simhash.simhash_groups(spark, small_dir)
    assert out.columns[:3] == ["doc_id", "fingerprint", "component_id"]
    assert out.count() == 200


def test_empty_table_and_repeated_rows(corpus):
    assert simhash.near_duplicate_groups(corpus([])).count() == 0
    got = simhash.near_duplicate_groups(corpus([(5, "same text here"), (5, "same text here"), (2, "other words entirely now")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (5, 5), (5, 5)]
