"""Removes passages that an earlier document already holds.

Documents are indexed by fixed blocks of words that do not overlap, and
every rolling window of a block's size is looked up in that index.  A passage
of ``length`` words holds ``BLOCKS`` whole blocks of whichever document had it
first, so a shared passage always gives a hit.  Most look-ups can be spared:
only the block with the least hash among ``BLOCKS`` neighbours is indexed, and
a window that is not the least among its own neighbours at block distance
cannot be one.

Hits are then extended to the exact repeats around them.  All windows of
``length`` words over a hit are compared by 128-bit hashes with those of the
documents that were hit.  Runs of windows that are equal as a whole in
several documents are compared once: each repeats the first document that holds
it, so only that document's own windows must be looked for in earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.hashing import RollingHash, mixed, window_minima
from logwatch.llm.tables import dealt, documents, id_and_text, raw_text, short_lived, slices, stored

PASSAGE_WORDS = 50
BLOCK_WORDS = 5


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends`` of all words of texts that lie one after another, and the texts' offsets in words."""
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[-1] = False
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    space = np.flatnonzero(~inside)
    ends = space[np.searchsorted(space, starts)]
    upto = np.searchsorted(starts, offsets)
    ends = np.minimum(ends, np.repeat(offsets[1:], np.diff(upto)))
    return starts, ends, upto


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RollingHash(data.astype(np.uint64) + np.uint64(1)).ranges(starts, ends)


def _least_blocks(words: np.ndarray, end: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows that can be an indexed block.

    ``end`` is where each word's text ends.  A window qualifies if it is the
    least of some ``blocks`` windows at block distance within its text.
    """
    hashes = RollingHash(words).windows(BLOCK_WORDS)
    reach = (blocks - 1) * BLOCK_WORDS
    count = len(hashes) - reach
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = hashes[:count].copy()
    for i in range(1, blocks):
        np.minimum(least, hashes[i * BLOCK_WORDS : i * BLOCK_WORDS + count], out=least)
    whole = np.arange(count) + reach + BLOCK_WORDS <= end[:count]
    chosen = np.zeros(len(hashes), bool)
    for i in range(blocks):
        at = slice(i * BLOCK_WORDS, i * BLOCK_WORDS + count)
        chosen[at] |= whole & (hashes[at] == least)
    at = np.flatnonzero(chosen)
    return at, hashes[at]


def _blocks(length: int):
    """Task function: every window that the index may hold, with its place."""
    blocks = (length - BLOCK_WORDS + 1) // BLOCK_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = raw_text(batch.column(1))
            for a, b in slices(offsets):
                part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                starts, ends, upto = _word_bounds(part, own)
                at, block = _least_blocks(_word_hashes(part, starts, ends), np.repeat(upto[1:], np.diff(upto)), blocks)
                text = np.searchsorted(upto, at, side="right") - 1
                columns = [block.view(np.int64), docs[a + text], (at - upto[text]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "doc_id", "at"])

    return run


def _around_hits(length: int):
    """Task function over ``doc_id, text, hits``: runs of windows over hits that share their least block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.zeros((0, 5), np.int64)]
            for doc, text, hits in zip(*batch.columns):
                data, offsets = raw_text(pa.array([text.as_py()]))
                starts, ends, _ = _word_bounds(data, offsets)
                words = _word_hashes(data, starts, ends)
                windows = len(words) - length + 1
                if windows < 1:
                    continue
                at = hits.values.to_numpy(zero_copy_only=False).astype(np.int64)
                edges = np.zeros(windows + 1, np.int32)
                np.add.at(edges, np.clip(at + BLOCK_WORDS - length, 0, windows), 1)
                np.add.at(edges, np.clip(at + 1, 0, windows), -1)
                near = np.cumsum(edges[:-1]) > 0
                rolling = RollingHash(words)
                least = window_minima(rolling.windows(BLOCK_WORDS), length - BLOCK_WORDS + 1)
                new = near.copy()
                new[1:] &= ~near[:-1] | (least[1:] != least[:-1])
                first = np.flatnonzero(new)
                last = np.flatnonzero(near & np.append(new[1:] | ~near[1:], True))
                whole = rolling.ranges(first, last + length)
                rows.append(np.stack([least[first].view(np.int64), whole.view(np.int64), np.full(len(first), doc.as_py()), first, last - first + 1], axis=1))
            found = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], ["anchor", "digest", "doc_id", "start", "windows"])

    return run


def _single_windows(length: int):
    """Task function over ``text, runs``: each window of the runs by two 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["one", "two", "anchor", "digest", "at", "first_doc"]
        for batch in batches:
            rows = [np.zeros((0, 6), np.int64)]
            for text, runs in zip(*batch.columns):
                data, offsets = raw_text(pa.array([text.as_py()]))
                starts, ends, _ = _word_bounds(data, offsets)
                words = _word_hashes(data, starts, ends)
                one = RollingHash(words).windows(length).view(np.int64)
                two = RollingHash(mixed(words + np.uint64(1))).windows(length).view(np.int64)
                own = {f.name: runs.values.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(runs.type.value_type)}
                count = own["windows"]
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                place = np.repeat(own["start"], count) + at
                rows.append(np.stack([one[place], two[place], np.repeat(own["anchor"], count), np.repeat(own["digest"], count), at, np.repeat(own["first_doc"], count)], axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows).T], names)

    return run


def _cut_words(length: int):
    """Task function over ``doc_id, text, repeats``: the text without the windows that start in these ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if found.is_valid:
                    start, windows = (found.values.field(i).to_numpy(zero_copy_only=False) for i in range(2))
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + windows - 1 + length, -1)
                gone = np.cumsum(gone[:-1]) > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return run


def block_hits(texts: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, hits``: where blocks of an earlier document stand, and where the blocks that were hit come from."""
    looked_up = texts.mapInArrow(_blocks(length), "block long, doc_id long, at int")
    indexed = looked_up.filter(F.col("at") % BLOCK_WORDS == 0)
    with short_lived(texts.sparkSession, "passages") as kept:
        # Stored, so that the join's exchanges serve the join alone and a very common block can be split.
        index = kept(indexed.groupBy("block").agg(F.min("doc_id").alias("first_doc")))
        later = kept(looked_up.join(index, "block").filter("first_doc < doc_id").select("block", "doc_id", "at"))
        earlier = indexed.join(later.select("block").distinct(), "block", "left_semi")
        hits = later.unionByName(earlier).groupBy("doc_id").agg(F.collect_set("at").alias("hits"))
        return stored(hits, "passages")


def _repeats(texts: DataFrame, length: int, kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc_id, repeats``: ranges ``start, windows`` of windows that a document with a smaller id holds too."""
    hits = block_hits(texts, length)
    runs = texts.join(hits.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "hits")
    runs = kept(runs.mapInArrow(_around_hits(length), "anchor long, digest long, doc_id long, start long, windows long"))
    equal = kept(runs.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "start", "windows")).alias("one")))
    several = equal.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    wanted = equal.join(several, "anchor").select("anchor", "digest", F.col("one.doc_id").alias("first_doc"), "one.start", "one.windows")
    wanted = wanted.groupBy(F.col("first_doc").alias("doc_id")).agg(F.collect_list(F.struct("anchor", "digest", "start", "windows", "first_doc")).alias("runs"))
    windows = texts.join(wanted.hint("shuffle_hash"), "doc_id").select("text", "runs")
    windows = kept(windows.mapInArrow(_single_windows(length), "one long, two long, anchor long, digest long, at long, first_doc long"))
    # Stored, so that the join's exchanges serve the join alone and a very common window can be split.
    shared = windows.groupBy("one", "two").agg(F.min("first_doc").alias("first"), F.max("first_doc").alias("last"))
    shared = kept(shared.filter("first < last").select("one", "two", "first"))
    older = windows.join(shared, ["one", "two"]).filter("first < first_doc")
    older = kept(older.groupBy("anchor", "digest").agg(F.collect_set("at").alias("older")))
    firsts = equal.join(older, ["anchor", "digest"], "left").select("anchor", "digest", F.col("one.doc_id").alias("first_doc"), "older")
    # A later document repeats the whole run; the first one only what is older still.
    whole = F.array(F.struct("start", "windows"))
    single = F.transform("older", lambda at: F.struct((F.col("start") + at).alias("start"), F.lit(1).cast("long").alias("windows")))
    known = runs.join(firsts, ["anchor", "digest"]).filter("first_doc < doc_id or older is not null")
    known = known.select("doc_id", F.when(F.col("first_doc") < F.col("doc_id"), whole).otherwise(single).alias("repeats"))
    return known.groupBy("doc_id").agg(F.flatten(F.collect_list("repeats")).alias("repeats"))


def without_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every document.

    ``kept`` holds the text's words, joined by single spaces, without those
    covered by a window of ``length`` words that also starts in a document
    with a smaller id.  Words stand between ASCII white space.  A repeated row
    is the same document; a null or empty text has no words; rows without an
    id are left out; an empty table gives no rows.
    """
    with short_lived(docs.sparkSession, "passages") as kept:
        texts = dealt(id_and_text(docs), "doc_id", "passages")
        repeats = stored(_repeats(texts, length, kept), "passages")
    joined = texts.join(repeats.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(_cut_words(length), "doc_id long, n_words long, n_removed long, kept binary")


def deduplicated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing earlier passages of 50 words leaves of each document of a data folder."""
    cut = without_passages(documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
