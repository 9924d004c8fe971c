"""Licence scan: phrase places against a plain search, and altered statements."""

from __future__ import annotations

import random
import re

from logwatch.llm import licenses


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), sorted(found)


def test_phrase_places_match_plain_search(corpus):
    rng = random.Random(6)
    vocabulary = ["MIT", "license", "License,", "apache", "general", "public", "gnu", "the", "under", "licensed", "Ünder", "mit", "x"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60))) for _ in range(400)] + [None, ""]
    got = {r.doc_id: r for r in licenses.license_scan(corpus(texts)).collect()}
    for i, text in enumerate(texts):
        n, places = plain_places(text)
        r = got[i]
        assert (r.n_words, r.n_base) == (n, len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_statements_with_small_changes(corpus):
    texts = [
        "words before. Licensed under CC BY-NC 4.0. words after",
        "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met",
        "a plain text about the license of a driver",
    ]
    rows = {r.doc_id: r for r in licenses.license_scan(corpus(texts)).collect()}
    assert [rows[i].labels for i in range(3)] == ["cc-by-nc", "bsd", ""]
    assert licenses.license_scan(corpus([])).count() == 0
