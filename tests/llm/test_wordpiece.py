"""Linear token counts against plain greedy matching."""

from __future__ import annotations

import random

from logwatch.llm import wordpiece
from logwatch.llm.tokens import tokenizer_file


def greedy(word, first, inner):
    count, at, pieces = 0, 0, first
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 0
        count, at, pieces = count + 1, end, inner
    return count


def test_counts_equal_plain_greedy_matching():
    rng = random.Random(4)
    made = lambda most: bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, most)))
    for trial in range(300):
        first, inner = {made(7) for _ in range(8)}, {made(7) for _ in range(8)}
        if trial % 2:
            inner |= {b"a", b"b", b"c"}
        two, one = wordpiece.LongestMatch(first, inner), wordpiece.LongestMatch(first)
        for _ in range(40):
            word = made(14)
            assert two.count(word) == greedy(word, first, inner)
            assert one.count(word) == greedy(word, first, first)


def test_documents(corpus):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = set(wordpiece.byte_pieces(path))
    texts = [None, "", "the quick  brown\nfox", "Straße " * 5000, "x" * 3000]
    got = {r.doc_id: r for r in wordpiece.token_counts(corpus(texts), path).collect()}
    for i, t in enumerate(texts):
        words = [b" " + w.encode() for w in (t or "").split()]
        assert (got[i].n_words, got[i].n_tokens, got[i].n_unknown) == (len(words), sum(greedy(w, pieces, pieces) for w in words), 0)
    assert wordpiece.token_counts(corpus([]), path).count() == 0
