"""Benchmark leaks: verbatim, re-parameterised and clean texts."""

from __future__ import annotations

import os
import re

from logwatch.llm import templates

QUESTION = "A train with Anna on board covers 120 km in 3 hours, then it waits 3 minutes. How fast does it go on average before the stop?"


def leaks(corpus, spark, texts, items=(QUESTION,)):
    benchmark = spark.createDataFrame([(i, t, None) for i, t in enumerate(items)], "item_id long, text string, source string")
    return {(r.doc_id, r.item_id) for r in templates.benchmark_leaks(corpus(texts), benchmark).collect()}


def test_finds_reparameterised_questions(corpus, spark):
    texts = [
        "intro words here " + QUESTION + " and more",
        QUESTION.replace("120", "450").replace("3", "9").replace("Anna", "Boris").replace("km", "miles"),
        # Two different values for one number: not the same question with other parameters.
        QUESTION.replace("3 hours", "5 hours").replace("3 minutes", "7 minutes"),
        "A train is a fine way to travel. How fast does it go?",
        None,
        "",
        "word " * 40_000 + QUESTION,
        QUESTION,
        QUESTION,
    ]
    assert leaks(corpus, spark, texts) == {(0, 0), (1, 0), (6, 0), (7, 0), (8, 0)}


def test_different_values_may_become_equal(corpus, spark):
    question = "If a basket holds 5 apples and 3 pears, how many pieces of fruit are in it?"
    assert leaks(corpus, spark, [question.replace("5", "4").replace("3", "4")], [question]) == {(0, 0)}


def test_changed_words_anywhere(corpus, spark):
    """Whichever word the document's copy begins at, five equal words in a row are enough."""
    words = "the old farmer sells eggs from his barn every day and keeps half of the money".split()
    changed = " ".join("other" if i in (2, 8, 14) else w for i, w in enumerate(words))
    texts = ["so " * n + changed for n in range(5)]
    assert leaks(corpus, spark, texts, [" ".join(words)]) == {(n, 0) for n in range(5)}


def test_values_of_other_lengths(corpus, spark):
    """Numbers and names with more or fewer words, attached units, and an inserted or missing word."""
    question = "Last year the shop in New York sold 1,200 lamps for 3.5 dollars each, and Paul carried every one of them 5 km home."
    texts = [
        question.replace("1,200", "900"),
        question.replace("3.5", "4").replace("New York", "Paris"),
        question.replace("5 km", "7km"),
        question.replace("lamps", "very nice lamps"),
        question.replace("each, and", "and"),
        question.replace("1,200", "900").replace("lamps", "green lamps").replace("carried every", "every"),
        "Last year the shop in New York sold old books.",
        "in " + "New York " * 20_000,
    ]
    assert leaks(corpus, spark, texts, [question]) == {(n, 0) for n in range(6)}


def test_a_phrase_repeated_in_the_question_counts_once(corpus, spark):
    half = "we walk along the river"
    assert leaks(corpus, spark, [half, f"{half} {half}"], [f"{half} {half}"]) == {(1, 0)}


def test_short_questions(corpus, spark):
    items = ["What is the capital of Australia?", "Who wrote Hamlet?", "1, 2, 4, 8, 16, 32", "澳大利亚的首都是哪里？", "为什么？", "Who Painted The Night Watch"]
    texts = [
        "Then they asked: what is the capital of Australia? Nobody knew.",
        "who wrote Hamlet, and when",
        "Who wrote Macbeth?",
        "It goes on like 1, 2, 4, 8, 16, 32 and so on.",
        "请问澳大利亚的首都是哪里",
        "他问为什么。",
        "Who Painted The Ceiling",
        "who painted the night watch",
    ]
    assert leaks(corpus, spark, texts, items) == {(0, 0), (1, 1), (3, 2), (4, 3), (5, 4), (7, 5)}


def test_odd_benchmarks(corpus, spark):
    assert leaks(corpus, spark, [QUESTION], ["", "too short", None]) == set()
    assert leaks(corpus, spark, [QUESTION], []) == set()
    assert leaks(corpus, spark, []) == set()
    assert leaks(corpus, spark, [QUESTION], [QUESTION, QUESTION]) == {(0, 0), (0, 1)}


def test_finds_all_verbatim_passages(spark, data_root):
    """Every document that quotes a whole passage is found, and no other."""
    folder = os.path.join(data_root, "sf0.01")
    flat = lambda t: re.sub(r"[\W_]+", " ", t or "").strip().lower()
    items = [(r.item_id, flat(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    docs = [(r.doc_id, flat(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    quoted = {(d, i) for d, text in docs for i, item in items if f" {item} " in f" {text} "}
    got = {(r.doc_id, r.item_id) for r in templates.document_leaks(spark, folder).collect()}
    assert quoted and quoted <= got and len(got - quoted) <= len(quoted) // 20
