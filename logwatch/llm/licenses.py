"""Finds licence statements by matching texts against a suffix automaton of templates.

The automaton holds every run of words of every template.  A text streams
through it once; at each word it tells the longest run that ends there and
also stands in a template (the matching statistics).  Long runs are chained
into covered spans of a template, so that a statement with small changes or
line breaks still counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logwatch.llm.tables import documents, id_and_text

#: Short phrases that name a licence: each place counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Statements found by coverage: usual notices, in lower case and without punctuation.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
]

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
#: Words a run must have to count towards a span, words between two runs of one span, and the part of a template to cover.
MIN_RUN, MAX_GAP, MIN_COVER = 3, 6, 0.8


class TemplateAutomaton:
    """Generalised suffix automaton over the words of phrases and templates."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        texts = [(label, p.split()) for p, label in phrases.items()] + [(label, t.split()) for label, t in templates]
        self.phrases = len(phrases)
        self.labels = [label for label, _ in texts]
        self.sizes = [len(words) for _, words in texts]
        self.words = {w: i for i, w in enumerate(sorted({w for _, ws in texts for w in ws}))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]  # (template, words up to and with the state's last one)
        for t, (_, words) in enumerate(texts):
            last = 0
            for i, w in enumerate(words):
                last = self._extend(last, self.words[w])
                ends += [set() for _ in range(len(self.next) - len(ends))]
                ends[last].add((t, i + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        self.ends = [sorted(e) for e in ends]
        # Phrases that end where a state's words end: the state's own words, or a suffix of them.
        self.phrase_ends = [[(t, n) for t, n in e if t < self.phrases and n == self.sizes[t] == size] for e, size in zip(self.ends, self.length)]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.phrase_ends[state] += self.phrase_ends[self.link[state]]

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _redirect(self, at: int, word: int, old: int, new: int) -> None:
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:
            if self.length[target] == self.length[last] + 1:
                return target
            clone = self._copy(target, self.length[last] + 1)
            self.link[target] = clone
            self._redirect(last, word, target, clone)
            return clone
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        new, at = len(self.next) - 1, last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            if self.length[target] == self.length[at] + 1:
                self.link[new] = target
            else:
                clone = self._copy(target, self.length[at] + 1)
                self.link[target] = self.link[new] = clone
                self._redirect(at, word, target, clone)
        return new

    def scan(self, words: list[str]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Places of phrases ``(first word, phrase)`` and maximal runs ``(end, length, state)`` of ``MIN_RUN`` words or more."""
        ids = np.fromiter((self.words.get(w, -1) for w in words), np.int32, len(words))
        places, runs = [], []
        state = length = 0
        before = -2
        for i in np.flatnonzero(ids >= 0).tolist():
            if i != before + 1:
                if length >= MIN_RUN:
                    runs.append((before + 1, length, state))
                state = length = 0
            before, word = i, int(ids[i])
            if word not in self.next[state]:
                if length >= MIN_RUN:
                    runs.append((i, length, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            state, length = self.next[state][word], length + 1
            places.extend((i + 1 - n, t) for t, n in self.phrase_ends[state] if n <= length)
        if length >= MIN_RUN:
            runs.append((before + 1, length, state))
        return places, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Chains of runs as ``(template, first word, end word, covered part)``.

        A run joins the latest chain of a template if it follows closely in
        the text and further on in the template.
        """
        chains: dict[int, list[list[int]]] = {}  # template -> [first, end, place in the template, covered]
        for end, length, state in runs:
            for t, upto in self.ends[state]:
                if t < self.phrases:
                    continue
                own = chains.setdefault(t, [])
                last = own[-1] if own else None
                if last and end - length - last[1] <= MAX_GAP and upto > last[2]:
                    last[3] += min(length, upto - last[2])
                    last[1], last[2] = end, upto
                else:
                    own.append([end - length, end, upto, length])
        return [(t, first, end, covered / self.sizes[t]) for t, own in chains.items() for first, end, _, covered in own]


@lru_cache(maxsize=1)
def automaton() -> TemplateAutomaton:
    return TemplateAutomaton(PHRASES, TEMPLATES)


def license_scan(docs: DataFrame) -> DataFrame:
    """Licences named or stated in each document, one row per document.

    ``n_base`` counts the places of ``PHRASES``, with ``first_word`` and
    ``last_word`` their smallest and largest start (words from 0; null if
    none) and ``base_labels`` their licences.  ``labels`` adds those of the
    templates covered to ``MIN_COVER``; ``score`` is the best coverage, 1 for
    a phrase.  ``spans`` lists the covered template spans.  A null or empty
    text has no words and no labels; repeated rows give repeated rows; rows
    without an id are left out; an empty table gives no rows.
    """
    span = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", span)])

    def row(text: str) -> tuple:
        auto = automaton()
        words = WORD.findall(text.translate(LOWER) if not text.isascii() else text.lower())
        places, runs = auto.scan(words)
        starts = [p for p, _ in places]
        base = {auto.labels[t] for _, t in places}
        spans = [s for s in auto.spans(runs) if s[3] >= MIN_COVER] if runs else []
        score = 1.0 if base else max((min(1.0, s[3]) for s in spans), default=0.0)
        listed = [{"label": auto.labels[t], "first_word": a, "end_word": b, "covered": min(1.0, c)} for t, a, b, c in spans]
        labels = base | {auto.labels[s[0]] for s in spans}
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score, listed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(row(t.as_py()) for t in batch.column(1)))) or [[]] * 8
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label string, first_word long, end_word long, covered double>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence scan of the documents of a data folder."""
    return license_scan(documents(spark, data_dir))
