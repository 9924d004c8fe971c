"""Packed pieces against the tokenizer itself; tokenizer files come from TOKENIZER_DIR."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from logwatch.llm import packing
from logwatch.llm.tokens import ByteEncoder, encoder, tokenizer_file

FILE = "byte_bpe_50k.json"


def made_texts(n=300):
    rng = random.Random(2)
    words = ["the", "of", "Straße", "it's", "12", "naïve", "xyzzy" * 3, "!?", "漢字"]
    return [" ".join(rng.choice(words) for _ in range(rng.choice([0, 5, 200, 1500]))) for _ in range(n)] + [None, "", "\n"]


def check_layout(rows, texts, size=2048):
    reference = Tokenizer.from_file(tokenizer_file(FILE))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(by_doc[doc], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    return by_sequence


def test_pieces_hold_every_token_once(corpus):
    texts = made_texts()
    rows = packing.pack(corpus(texts).repartition(3), tokenizer_file(FILE), keep_ids=True).collect()
    by_sequence = check_layout(rows, texts)
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= total // 2048 + 1 + 3 * packing.OPEN_WINDOWS // 4
    assert all(len(r.token_ids) == r.length for r in rows)


def test_empty_table(corpus):
    assert packing.pack(corpus([]), tokenizer_file(FILE)).count() == 0


def odd_texts():
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "B", "'s", "'", "1", "é", "e\u0301", ".", "\x1c", "\xa0", "\u3000", "<|endoftext|>", "漢", "İ", "Σ", "\x00"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(5000)] + ["", " " * 1_500_000 + "a", "ab" * 50_000]


def test_encoders_equal_the_tokenizer():
    texts = odd_texts()
    for name in (FILE, "word_bpe_49k.json"):
        own = encoder(tokenizer_file(name))
        assert isinstance(own, ByteEncoder) == (name == FILE)
        want = [e.ids for e in own.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [ids.tolist() for ids in own.encode(texts)] == want


def test_every_character_is_cut_alike():
    own = encoder(tokenizer_file(FILE))
    characters = [chr(c) for c in range(0x32000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c} {c}! " for c in characters[a : a + 1000]) for a in range(0, len(characters), 1000)]
    want = [e.ids for e in own.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in own.encode(texts)] == want
