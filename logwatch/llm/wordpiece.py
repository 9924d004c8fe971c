"""Greedy longest-match token counts in time linear in the text.

The vocabulary becomes a trie.  Each node also knows where matching goes on
when the next character has no edge (its failure link) and how many tokens
are complete by then (its popped count).  So every character is read once,
nothing is matched twice, and no piece is ever built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logwatch.llm.tables import documents, id_and_text
from logwatch.llm.tokens import tokenizer_file

#: Words a task remembers with their counts; beyond it, it starts anew.
REMEMBERED_WORDS = 500_000


class LongestMatch:
    """Counts the greedy longest-match pieces of a word.

    ``first`` holds the pieces a word may begin with, ``inner`` those that may
    follow (the same ones by default).  Words are byte strings.
    """

    def __init__(self, first: Iterable[bytes], inner: Iterable[bytes] | None = None):
        first = list(first)
        self.start, self.inside = 0, 0 if inner is None else 1
        self.edges: list[dict[int, int]] = [{} for _ in range(self.inside + 1)]
        ends = self._insert(first, self.start) | self._insert(inner or (), self.inside)
        self.failure: list[int | None] = [None] * len(self.edges)
        self.popped = [0] * len(self.edges)
        self._link(ends)

    def _insert(self, pieces: Iterable[bytes], root: int) -> set[int]:
        ends = set()
        for piece in pieces:
            node = root
            for c in piece:
                if c not in self.edges[node]:
                    self.edges[node][c] = len(self.edges)
                    self.edges.append({})
                node = self.edges[node][c]
            if piece:
                ends.add(node)
        return ends

    def _link(self, ends: set[int]) -> None:
        """Failure links and popped counts, from short prefixes to long ones."""
        queue = deque({self.start, self.inside})
        while queue:
            node = queue.popleft()
            for c, child in self.edges[node].items():
                queue.append(child)
                if child in ends:
                    self.failure[child], self.popped[child] = self.inside, 1
                    continue
                at, count = self.failure[node], self.popped[node]
                while at is not None and c not in self.edges[at]:
                    at, count = self.failure[at], count + self.popped[at]
                if at is not None:
                    self.failure[child], self.popped[child] = self.edges[at][c], count

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 0 if greedy matching gets stuck (an unknown word)."""
        edges, failure, popped = self.edges, self.failure, self.popped
        node, count = self.start, 0
        for c in word:
            while (step := edges[node].get(c)) is None:
                if failure[node] is None:
                    return 0
                count += popped[node]
                node = failure[node]
            node = step
        while node != self.inside:
            if failure[node] is None:
                return 0
            count += popped[node]
            node = failure[node]
        return count


def byte_pieces(path: str) -> list[bytes]:
    """The vocabulary of a byte-level tokenizer file as byte strings, without its special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # Byte-level files write each byte as one printable character: itself where printable, else from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"] for t in spec["added_tokens"]}
    return [bytes(shown[c] for c in piece) for piece in spec["model"]["vocab"] if piece not in special]


class _Counts(dict):
    """Word -> pieces, filled on first use."""

    def __init__(self, matcher: LongestMatch):
        self.matcher = matcher

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        count = self.matcher.count(b" " + word.encode())
        if len(word) <= 64:
            self[word] = count
        return count


@lru_cache(maxsize=2)
def _counts(path: str) -> _Counts:
    return _Counts(LongestMatch(byte_pieces(path)))


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_words, n_tokens, n_unknown`` for every document.

    Words stand between white space and are matched with one leading space,
    as in running text.  A word that the vocabulary cannot spell counts as
    one token and as unknown.  A null or empty text has no tokens; repeated
    rows give repeated rows; rows without an id are left out; an empty table
    gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(tokenizer)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = text.as_py().split()
                found = list(map(counts.__getitem__, words))
                unknown = found.count(0)
                rows.append((len(words), sum(found) + unknown, unknown))
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_tokens", "n_unknown"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, n_tokens long, n_unknown long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Greedy token counts for the documents of a data folder."""
    return token_counts(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
