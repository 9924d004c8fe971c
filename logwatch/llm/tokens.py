"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words, and their characters in total, that a task keeps with their ids; beyond either the cache starts anew.
CACHE_WORDS = 600_000
CACHE_CHARACTERS = 8_000_000

#: Where byte-level files without a pattern of their own cut a text.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose characters every version of Unicode classes and lower-cases alike, one by one, and that normal forms keep.
_LATIN = "[!-~\u00a1-\u012f\u0131-\u024f]+"
_IS_LATIN = re.compile(_LATIN).fullmatch
#: Stands after each word when many are encoded as one text, how many those are, and the texts encoded at once.
_GAP, _GAP_WORDS, _GAP_TEXTS = " \0 ", 200, 50


def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def read_spec(path: str) -> dict:
    """What a tokenizer file says."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _whole(tokenizer, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _joined(tokenizer, pieces: list[str], gap: str) -> np.ndarray:
    """The ids of all pieces in a row, with a gap after each."""
    texts = [gap.join([*pieces[a : a + _GAP_WORDS], ""]) for a in range(0, len(pieces), _GAP_WORDS)]
    return np.concatenate([np.array(t, np.uint32) for a in range(0, len(texts), _GAP_TEXTS) for t in _whole(tokenizer, texts[a : a + _GAP_TEXTS])])


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _byte_level_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The byte strings of a byte-level vocabulary, which writes each byte as one printable character."""
    byte = _byte_characters()
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


class ByteEncoder:
    """Encodes with a byte-level vocabulary as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``tiktoken`` merges the same pairs in the same order several times faster.
    A run of white space too long for its pattern is left to ``tokenizers``.
    Unless ``special``, names of special tokens in a text are plain text.
    """

    def __init__(self, path: str, spec: dict, special: bool = True):
        import tiktoken

        self.tokenizer = _tokenizer(path)
        self.tokenizer.encode_special_tokens = not special
        self.allowed = "all" if special else set()
        names = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = _byte_level_ranks({t: i for t, i in spec["model"]["vocab"].items() if t not in names})
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=self.ranks, special_tokens=names)

    @staticmethod
    def reads(spec: dict) -> bool:
        """Whether a tokenizer file is plain enough: byte-level pairs and no other step."""
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        by_bytes = cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
        return plain and by_bytes and not spec["normalizer"] and model["type"] == "BPE" and not any(model[e] for e in extras)

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())
        except ValueError:
            return np.array(_whole(self.tokenizer, [text])[0], np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit arrays."""
        return [self._ids(t) for t in texts]


def _gather(ids: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``ids`` in a row, and the bounds of each there."""
    bounds = np.concatenate([[0], np.cumsum(length)])
    at = np.repeat(first - bounds[:-1], length)
    at += np.arange(len(at))
    return ids.take(at), bounds


class WordEncoder:
    """Encodes with a tokenizer that drops white space, as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    A text's ids are then those of its words in a row.  If the file's steps
    before the merges are known ones, words of Latin characters are
    lower-cased and cut by the file's pattern here.  There are far fewer
    different pieces than words with their capitals and punctuation.  The
    tokenizer encodes each different piece once, together with others.  Texts
    that hold a special token are encoded whole, since there the pattern sees
    the text in parts.
    """

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Otherwise a word's ids depend on the white space around it, and all texts are encoded whole.
        self.drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        gap = self.tokenizer.encode(_GAP, add_special_tokens=False).ids
        self.gap = gap[0] if len(gap) == 1 else None
        spec = read_spec(path)
        self.pattern = self._pattern(spec)
        if self.pattern:
            from tokenizers.pre_tokenizers import WhitespaceSplit

            self.merges = _tokenizer(path)
            self.merges.normalizer, self.merges.pre_tokenizer = None, WhitespaceSplit()
            self.last = np.zeros(self.merges.get_vocab_size(), bool)
            self.last[[i for t, i in spec["model"]["vocab"].items() if t.endswith(spec["model"]["end_of_word_suffix"])]] = True
            self.characters = {b: c for c, b in _byte_characters().items() if b != ord(" ")}
        self._clear()

    @staticmethod
    def _pattern(spec: dict) -> str | None:
        """What cuts lower-cased text into pieces, if that and byte-level characters are all a file asks for."""
        steps = [(s["type"], s.get("pattern"), s.get("content")) for s in (spec["normalizer"] or {}).get("normalizers", [])]
        cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps != [("NFC", None, None), ("Replace", {"Regex": r"\s+"}, " "), ("Lowercase", None, None)] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
            return None
        split, by_bytes = cuts
        plain = split["behavior"] == "Removed" and split["invert"] and not by_bytes["add_prefix_space"] and not by_bytes["use_regex"]
        return split["pattern"].get("Regex") if plain and spec["model"].get("end_of_word_suffix") else None

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.first = np.zeros(1 << 12, np.int64)
        self.length = np.zeros(1 << 12, np.int64)
        self.ids = np.zeros(1 << 14, np.uint32)
        self.used = 0
        self.held = 0

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has.

        Many pieces are encoded as one text, which costs far less than one each.
        The id of the gap tells where a piece ends, unless a piece holds it too.
        """
        if self.gap is not None:
            ids = _joined(self.tokenizer, pieces, _GAP)
            gaps = np.flatnonzero(ids == self.gap)
            if len(gaps) == len(pieces):
                return np.delete(ids, gaps), np.diff(gaps, prepend=-1) - 1
        each = _whole(self.tokenizer, pieces)
        return np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each))

    def _encode_latin(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that need only the merges, whose last id tells that a piece ends."""
        ids = _joined(self.merges, " ".join(pieces).encode().decode("latin-1").translate(self.characters).split(" "), " ")
        ends = np.flatnonzero(self.last.take(ids))
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(pieces) else self._encode_pieces(pieces)

    def _add(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append pieces, their ids in a row and how many each has."""
        at, total = len(self.index), len(ids)
        while at + len(pieces) > len(self.first):
            self.first, self.length = np.resize(self.first, 2 * len(self.first)), np.resize(self.length, 2 * len(self.length))
        while self.used + total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.first[at : at + len(pieces)] = self.used + np.cumsum(lengths) - lengths
        self.length[at : at + len(pieces)] = lengths
        self.ids[self.used : self.used + total] = ids
        self.used += total
        self.held += sum(map(len, pieces))
        self.index.update(zip(pieces, range(at, at + len(pieces))))

    def _cut(self, words: pa.Array) -> pa.Array:
        """The pieces of each word: a list column."""
        if self.pattern:
            latin = pc.match_substring_regex(words, f"^{_LATIN}$")
            words = pc.if_else(latin, pc.utf8_lower(words), words)
            several = pc.and_(latin, pc.match_substring_regex(words, r"[^\pL]"))
            cut = pc.replace_substring_regex(words.filter(several), self.pattern, r"\0 ")
            words = pc.replace_with_mask(words, several, pc.ascii_rtrim_whitespace(cut))
        return pc.ascii_split_whitespace(words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit arrays."""
        out: list[np.ndarray | None] = [None] * len(texts)
        plain = []
        for i, t in enumerate(texts):
            if not self.drops_space or any(s in t for s in self.special):
                out[i] = np.array(_whole(self.tokenizer, [t])[0], np.uint32)
            else:
                plain.append(i)
        split = pc.ascii_split_whitespace(pa.array([texts[i] for i in plain], pa.large_string()))
        words = split.flatten().dictionary_encode()
        cut = self._cut(words.dictionary)
        pieces = cut.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        missing = [p for p in distinct if p not in self.index]
        latin = [p for p in missing if _IS_LATIN(p)] if self.pattern else []
        if latin:
            self._add(latin, *self._encode_latin(latin))
            missing = [p for p in missing if p not in self.index]
        if missing:
            self._add(missing, *self._encode_pieces(missing))
        at = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct)).take(pieces.indices)
        ids, bounds = _gather(self.ids, self.first.take(at), self.length.take(at))
        bounds = bounds.take(np.concatenate([[0], np.cumsum(pc.list_value_length(cut))]))
        ids, bounds = _gather(ids, bounds.take(words.indices), np.diff(bounds).take(words.indices))
        bounds = bounds.take(np.concatenate([[0], np.cumsum(pc.list_value_length(split))])).tolist()
        for i, s, e in zip(plain, bounds, bounds[1:]):
            out[i] = ids[s:e]
        if len(self.index) > CACHE_WORDS or self.held > CACHE_CHARACTERS:
            self._clear()
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder | WordEncoder:
    """The encoder of a tokenizer file, shared by all tasks of a worker process."""
    spec = read_spec(path)
    return ByteEncoder(path, spec) if ByteEncoder.reads(spec) else WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
