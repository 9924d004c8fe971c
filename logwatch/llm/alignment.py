"""Aligns the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Where a token of each ends at the
same byte, both sequences are cut; what lies between two cuts is a group, and
all its tokens of one side are linked to all of the other.

Mostly one token stands against one token, so the two arrays of token ends are
equal at a fixed shift of their indices.  Such a stretch is skipped by probing:
ever longer slices are compared until one differs, then ever shorter ones.
Only the group at its end is resolved token by token, which gives the new shift.

How often two ids are linked says which token of one vocabulary stands for
which of the other.  The frequent pairs, whose number is bounded, are looked
up in a table that every task has; the others are joined by a shuffle, where
none of them can be hot.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.tables import documents, id_and_text, stored
from logwatch.llm.tokens import CACHE_CHARACTERS, CACHE_WORDS, ByteEncoder, read_spec, tokenizer_file

#: At most so many id pairs are sent to every task.
FREQUENT_PAIRS = 1 << 18

LINKS = "array<struct<a: int, b: int, times: int>>"


class ByteTokens:
    """Byte-level tokens of a text with a space before it; names of special tokens in a text are plain text."""

    def __init__(self, path: str):
        self.encoder = ByteEncoder(path, read_spec(path), special=False)
        self.bytes = {i: token for token, i in self.encoder.ranks.items()}

    def encode(self, texts: list[str]) -> list[list[int] | None]:
        return [ids.tolist() for ids in self.encoder.encode([" " + t for t in texts])]


class PieceTokens:
    """Pieces of a text, whose model itself puts the space before it.

    If no piece of the model goes on after a word's end, each word with the
    spaces before it gives the same pieces anywhere, and is encoded once.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = {i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}
        self.part = re.compile("(?s).+" if any("▁" in p.lstrip("▁") for p in pieces) else " +[^ ]*")
        self.known: dict[str, list[int] | None] = {}
        self.held = 0

    def _learn(self, parts: list[str]) -> None:
        self.held += sum(map(len, parts))
        for part, ids in zip(parts, self.model.encode([p[1:] for p in parts], num_threads=1)):
            ids = ids or [self.model.piece_to_id("▁")]
            self.known[part] = ids if b"".join(map(self.bytes.__getitem__, ids)) == part.encode() else None

    def encode(self, texts: list[str]) -> list[list[int] | None]:
        """The ids of each text; none if its pieces are not the bytes of the text after a space."""
        out = []
        for text in texts:
            parts = self.part.findall(" " + text)
            if len(self.known) > CACHE_WORDS or self.held > CACHE_CHARACTERS:
                self.known, self.held = {}, 0
            if missing := [p for p in dict.fromkeys(parts) if p not in self.known]:
                self._learn(missing)
            found = [self.known[p] for p in parts]
            out.append(None if None in found else list(chain.from_iterable(found)))
        return out


@lru_cache(maxsize=4)
def token_source(path: str) -> ByteTokens | PieceTokens:
    """The tokenizer of a file, shared by all tasks of a worker process."""
    return ByteTokens(path) if path.endswith(".json") else PieceTokens(path)


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Tokens of each side that do not end a group, given where the tokens of both sides end.

    Both lists rise and end with the same number.
    """
    inner_a: list[int] = []
    inner_b: list[int] = []
    i = j = 0
    while i < len(a):
        step = 1
        while (same := a[i : i + step]) and same == b[j : j + step]:
            i, j, step = i + len(same), j + len(same), 2 * step
        while step > 1:
            step //= 2
            if (same := a[i : i + step]) == b[j : j + step]:
                i, j = i + len(same), j + len(same)
        if i == len(a):
            break
        while a[i] != b[j]:
            if a[i] < b[j]:
                inner_a.append(i)
                i += 1
            else:
                inner_b.append(j)
                j += 1
        i, j = i + 1, j + 1
    return inner_a, inner_b


class Alignment:
    """The groups of two token sequences of one text."""

    def __init__(self, a: list[int], b: list[int], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.b = np.array(a, np.int64), np.array(b, np.int64)
        inner = inner_tokens(np.cumsum(a_sizes[self.a]).tolist(), np.cumsum(b_sizes[self.b]).tolist())
        self.last_a, self.last_b = np.ones(len(a), bool), np.ones(len(b), bool)
        self.last_a[inner[0]] = False
        self.last_b[inner[1]] = False
        self.groups = int(self.last_a.sum())
        self.group_a = np.cumsum(self.last_a) - self.last_a
        self.size_b = np.diff(np.flatnonzero(self.last_b), prepend=-1)

    def links(self) -> np.ndarray:
        """``a, b`` of every pair of tokens that share a group."""
        times = self.size_b[self.group_a]
        first = (np.cumsum(self.size_b) - self.size_b)[self.group_a]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.stack([np.repeat(self.a, times), self.b[np.repeat(first, times) + within]])

    def text(self, words: list[str], a_count: int, b_count: int) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``; ``words`` are those of :func:`_marked`."""
        before_a = np.concatenate([[0], np.cumsum(self.size_b)])[self.group_a]
        size_a = np.diff(np.flatnonzero(self.last_a), prepend=-1)
        before_b = np.repeat(np.cumsum(size_a), self.size_b)
        order = np.zeros(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + before_a] = self.a + a_count * self.last_a
        order[np.arange(len(self.b)) + before_b] = self.b + 2 * a_count + b_count * self.last_b
        return "".join(map(words.__getitem__, order.tolist()))[:-1]


def _marked(a_count: int, b_count: int) -> list[str]:
    """Each id with the mark that follows it: both sides, first within and then at the end of its group's part."""
    return [f"{i}{mark}" for count, marks in ((a_count, ",|"), (b_count, ",;")) for mark in marks for i in range(count)]


def aligned_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links`` for every document.

    ``groups`` lists the ids of all groups as ``a1,a2|b1;a3|b2,b3``.  ``links``
    has each pair of ids that share a group once, with how often they do.
    A text has no tokens if it is null or empty, or if a tokenizer changes
    it, so that its tokens are not the bytes of the text after a space; all
    numbers are then 0.  Rows that repeat a ``doc_id`` are aligned each; rows
    without an id are left out; an empty table gives no rows.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = token_source(tokenizer_a), token_source(tokenizer_b)
        counts = max(one.bytes) + 1, max(two.bytes) + 1
        sizes = [np.array([len(t.bytes.get(i, b"")) for i in range(n)]) for t, n in zip((one, two), counts)]
        words = _marked(*counts)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                numbers, groups, pairs = [], [], [np.zeros((3, 0), np.int64)]
                for text, a, b in zip(texts, one.encode(texts), two.encode(texts)):
                    if not text or a is None or b is None:
                        numbers.append((0, 0, 0, 0))
                        groups.append("")
                        pairs.append(pairs[0])
                        continue
                    found = Alignment(a, b, *sizes)
                    links = found.links()
                    pair, times = np.unique(links[0] * counts[1] + links[1], return_counts=True)
                    numbers.append((len(a), len(b), found.groups, links.shape[1]))
                    groups.append(found.text(words, *counts))
                    pairs.append(np.stack([pair // counts[1], pair % counts[1], times]))
                fields = [pa.array(c.astype(np.int32)) for c in np.concatenate(pairs, axis=1)]
                ends = pa.array(np.cumsum([p.shape[1] for p in pairs]).astype(np.int32))
                listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["a", "b", "times"]))
                columns = [pa.array(c, pa.int64()) for c in zip(*numbers)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, pa.array(groups, pa.string()), listed], names)

    return id_and_text(docs).mapInArrow(run, f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, docs, best``: how many documents link two ids, and whether no other ``b`` has more with that ``a``."""
    pairs = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count(F.lit(1)).alias("docs"))
    pairs = stored(pairs, "alignment_pairs")
    most = pairs.groupBy(F.col("a").alias("of")).agg(F.max("docs").alias("most"))  # no more rows than the vocabulary has
    joined = pairs.join(F.broadcast(most), F.col("a") == F.col("of"))
    return joined.select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _least_frequent(pairs: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` pairs reach in their number of documents."""
    sizes = pairs.groupBy(F.floor(F.log2("docs")).cast("int").alias("size")).count().collect()  # one row for each power of two
    least, left = 64, most
    for size, count in sorted(map(tuple, sizes), reverse=True):
        left -= count
        if left < 0:
            break
        least = size
    return 1 << least if least < 63 else (1 << 63) - 1


def with_pair_counts(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best, count_sum`` in place of ``links``.

    ``count_sum`` adds up, over all links of a document, how many documents
    link the same two ids; ``n_best`` counts the links of which no other is
    more frequent with the same id on the first side.
    Rows that repeat a ``doc_id`` get the sums of all of them.
    ``aligned`` is read several times, so it should be stored.
    """
    pairs = stored(pair_counts(aligned), "alignment_counts")
    least = _least_frequent(pairs, frequent)
    often = F.broadcast(pairs.filter(F.col("docs") >= least))
    links = aligned.select("doc_id", F.explode("links").alias("l")).select("doc_id", "l.*")
    sums = [F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    looked_up = links.join(often, ["a", "b"]).groupBy("doc_id").agg(*sums)
    rare = links.join(often, ["a", "b"], "left_anti").join(pairs.filter(F.col("docs") < least), ["a", "b"]).groupBy("doc_id").agg(*sums)
    total = looked_up.unionByName(rare).groupBy("doc_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    kept = [c for c in aligned.columns if c != "links"]
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return aligned.select(*kept).join(total, "doc_id", "left").select(*kept, zero("n_best"), zero("count_sum"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How byte-level tokens and pieces of a data folder's documents stand against each other."""
    files = [tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = aligned_tokens(documents(spark, data_dir), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "links", digest), "alignment")
    return with_pair_counts(aligned)
