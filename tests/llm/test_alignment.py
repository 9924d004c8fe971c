"""Token alignment against a direct comparison of all byte ranges."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from logwatch.llm import alignment
from logwatch.llm.tokens import tokenizer_file

FILES = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(a, b):
    """Groups of two sequences of ``(id, end)``, cut wherever both have an end."""
    cuts = sorted({e for _, e in a} & {e for _, e in b})
    part = lambda tokens, low, high: [i for i, e in tokens if low < e <= high]
    return [(part(a, low, high), part(b, low, high)) for low, high in zip([0, *cuts], cuts)]


def ends(ids, pieces):
    return list(zip(ids, np.cumsum([len(pieces[i]) for i in ids]).tolist()))


def test_groups_of_made_up_sequences():
    rng = random.Random(7)
    for _ in range(500):
        total = rng.choice([1, 9, 60, 400])
        common = rng.random()
        one = [n for n in range(1, total) if rng.random() < 0.5]
        two = [n for n in range(1, total) if (n in one) == (rng.random() < common)]
        a, b = [*one, total], [*two, total]
        sizes = np.arange(total + 1)  # the id of a token is its size
        ids = [np.diff(x, prepend=0).tolist() for x in (a, b)]
        found = alignment.Alignment(*ids, sizes, sizes)
        groups = plain_groups(list(zip(ids[0], a)), list(zip(ids[1], b)))
        words = alignment._marked(total + 1, total + 1)
        assert found.text(words, total + 1, total + 1) == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert found.groups == len(groups)
        assert Counter(map(tuple, found.links().T.tolist())) == Counter((x, y) for g in groups for x in g[0] for y in g[1])


@pytest.mark.parametrize("frequent", [0, 40, 1 << 18])
def test_documents(spark, corpus, frequent):
    texts = ["The quick brown fox.", "the <|endoftext|> and <s> are plain </s>", "  two  spaces\n\ttab", "naïve Straße 東京 \U0001f600 é", " " * 300 + "x", "", None, "▁ changes", "a\x00b", "word " * 3000]
    texts += [" ".join(random.Random(i).choices(["alignment", "tokenizers", "unbelievable", "12345", "Äpfel", "it's"], k=30)) for i in range(20)]
    # Made up for the test: a text that the second tokenizer may not keep as it is.
    texts.append("ﬁne 　   x")
    docs = corpus(texts)
    aligned = alignment.aligned_tokens(docs.withColumn("links", docs.text), *FILES)
    got = {r.doc_id: r for r in alignment.with_pair_counts(aligned, frequent).collect()}

    tokenizer, pieces = Tokenizer.from_file(FILES[0]), alignment.PieceTokens(FILES[1])
    tokenizer.encode_special_tokens = True
    one = alignment.ByteTokens(FILES[0])
    groups = {}
    for i, text in enumerate(texts):
        a, b = tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.model.encode(text or "")
        same = text and all(b"".join(t.bytes[x] for x in ids) == f" {text}".encode() for t, ids in ((one, a), (pieces, b)))
        groups[i] = plain_groups(ends(a, one.bytes), ends(b, pieces.bytes)) if same else []
    linked = {i: [(x, y) for a, b in g for x in a for y in b] for i, g in groups.items()}
    docs_with = Counter(pair for links in linked.values() for pair in set(links))
    most = {}
    for (x, _), n in docs_with.items():
        most[x] = max(n, most.get(x, 0))
    assert sorted(got) == list(range(len(texts)))
    assert sum(not g for g in groups.values()) >= 3
    for i, links in linked.items():
        counts = [docs_with[p] for p in links]
        best = sum(n == most[p[0]] for n, p in zip(counts, links))
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups[i])
        r = got[i]
        assert (r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == (len(groups[i]), len(links), best, sum(counts), text)
        assert (r.n_a, r.n_b) == tuple(sum(len(g[s]) for g in groups[i]) for s in (0, 1))


def test_pieces_of_words_are_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(alignment, "CACHE_WORDS", 50)
    tokens, rng = alignment.PieceTokens(FILES[1]), random.Random(8)
    parts = ["the", " ", "  ", "\n", "Straße", "thheingble", "...", "東京", "<s>", "\u0308", "x1", "\x00", "\U0001f600"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    assert tokens.encode(texts) == [tokens.model.encode(t) or [tokens.model.piece_to_id("▁")] for t in texts]


def test_no_documents(corpus):
    assert alignment.with_pair_counts(alignment.aligned_tokens(corpus([]), *FILES)).count() == 0
