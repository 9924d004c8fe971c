"""Removes long byte strings that occur more than once, found with suffix arrays.

A suffix array over a whole corpus does not fit one task, so the text is
first cut into stretches that keep equal strings together.  A window of
``length`` bytes belongs to the least hash of its short substrings, its
anchor; neighbouring windows with one anchor form a stretch.  Equal windows
have equal anchors, so a repeat can only lie within the stretches of one
anchor.  Anchors seen once are dropped, and equal stretches are combined
with a count before any text moves.

The stretches of an anchor then get an enhanced suffix array: sorted suffixes
with the lengths of their common prefixes.  A scan with a stack walks its tree
of common-prefix intervals.  An interval whose suffixes are preceded by
different bytes is a maximal repeat, reported with all its places, not only
with neighbours in the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logwatch.llm.hashing import RollingHash, window_minima
from logwatch.llm.tables import documents, raw_text, slices, stored

REPEAT_BYTES = 200
#: Bytes of the substrings whose least hash is a window's anchor.
ANCHOR_BYTES = 64
#: Stretch text sorted at once in a task.
SORTED_BYTES = 1 << 18
#: Different stretches of one anchor that a task sorts; anchors with more are resolved window by window in a shuffle.
ANCHOR_STRETCHES = 2000
#: A document beyond this is cut into overlapping parts for hashing.
PART_BYTES = 1 << 22

_SPANS = "array<struct<at int, length int>>"
_DIVERSE = -1


def _keyed(docs: DataFrame) -> DataFrame:
    """``key, doc_id, text, row``: the key tells apart rows that share an id but not a text; ``row`` is the row as it was."""
    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"))
    return rows.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text", "row")


def _stretches_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``anchor, digest, start, size`` of the stretches of texts that lie one after another."""
    short = min(ANCHOR_BYTES, length)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    rolling = RollingHash(data.astype(np.uint64) + np.uint64(1))
    hashes = rolling.windows(short)
    anchors = window_minima(hashes, length - short + 1)
    whole = np.ones(len(anchors) + 1, bool)  # windows that cross the end of a text do not count
    step = np.zeros(len(anchors) + 2, np.int32)
    ends = offsets[1:]
    np.add.at(step, np.clip(np.maximum(ends - length + 1, offsets[:-1]), 0, len(anchors)), 1)
    np.add.at(step, np.clip(ends, 0, len(anchors)), -1)
    whole = np.cumsum(step[: len(anchors)]) == 0
    new = whole.copy()
    # A window that starts with its anchor ends the stretch, so equal windows never share one.
    new[1:] &= ~whole[:-1] | (anchors[1:] != anchors[:-1]) | (hashes[: len(anchors) - 1] == anchors[:-1])
    starts = np.flatnonzero(new)
    last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    # In periodic text an anchor may hold for very long: cut such runs.
    most = length - short + 1
    runs = last - starts + 1
    parts = -(-runs // most)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(starts, parts) + nth * most
    size = np.minimum(np.repeat(last, parts) - first + 1, most) + length - 1
    return anchors[first], rolling.ranges(first, first + size), first, size


def _stretch_rows(length: int, part_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = raw_text(batch.column(1))
            for a, b in slices(offsets):
                for at in range(int(offsets[a]), max(int(offsets[b]), int(offsets[a]) + 1), part_bytes):
                    to = min(int(offsets[b]), at + part_bytes + length - 1)
                    own = np.clip(offsets[a : b + 1], at, to) - at
                    anchor, digest, start, size = _stretches_of(data[at:to], own, length)
                    row = np.searchsorted(offsets, start + at, side="right") - 1
                    columns = [anchor.view(np.int64), digest.view(np.int64), keys[row], start + at - offsets[row], size.astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "digest", "key", "start", "size"])

    return run


def interval_groups(common: np.ndarray, left: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Maximal repeats ``(first, end, length)`` as ranges of a suffix array.

    ``common[i]`` is the common prefix of suffixes i - 1 and i, ``left[i]`` the
    byte before suffix i (``_DIVERSE`` if none is known).  Only repeats of
    ``least`` bytes or more are built.
    """
    groups: list[tuple[int, int, int]] = []
    stack: list[list[int]] = []  # [common prefix, first suffix, byte before all of them]
    deep = np.flatnonzero(common >= least)
    for i in np.union1d(deep, deep + 1).tolist():
        depth = int(common[i]) if i < len(common) and common[i] >= least else 0
        first, before = i - 1, int(left[i - 1])
        while stack and stack[-1][0] > depth:
            length, first, known = stack.pop()
            before = known if known == before else _DIVERSE
            if before == _DIVERSE:
                groups.append((first, i, length))
        if depth:
            if stack and stack[-1][0] == depth:
                stack[-1][2] = before if stack[-1][2] == before else _DIVERSE
            else:
                stack.append([depth, first, before])
    return groups


def maximal_repeats(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``group, text, at, length`` of every place of every maximal repeat among ``texts``."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = np.maximum(sizes - least + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = [t[i:] for t, n in zip(texts, counts.tolist()) for i in range(n)]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
    if not len(order):
        return (order,) * 4
    text, at = text[order], at[order]
    left_over = sizes[text] - at
    widest = int(sizes.max())
    data = np.frombuffer(b"".join(texts) + bytes(widest), np.uint8)
    place = (np.cumsum(sizes) - sizes)[text] + at
    common = np.zeros(len(order), np.int64)
    for a in range(1, len(order), 1 << 14):
        b = min(a + (1 << 14), len(order))
        rows = np.lib.stride_tricks.sliding_window_view(data, widest)[place[a - 1 : b]]
        differ = rows[1:] != rows[:-1]
        found = np.where(differ.any(axis=1), differ.argmax(axis=1), widest)
        common[a:b] = np.minimum(found, np.minimum(left_over[a - 1 : b - 1], left_over[a:b]))
    left = np.where(at > 0, data[place - 1].astype(np.int64), _DIVERSE)
    groups = np.array(interval_groups(common, left, least), np.int64).reshape(-1, 3)
    members = groups[:, 1] - groups[:, 0]
    group = np.repeat(np.arange(len(groups)), members)
    suffix = np.repeat(groups[:, 0], members) + np.arange(members.sum()) - np.repeat(np.cumsum(members) - members, members)
    return group, text[suffix], at[suffix], groups[group, 2]


def _sorted_repeats(length: int):
    """Task function over stretches sorted by anchor: the repeats within each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0

        def close() -> pa.RecordBatch:
            _, text, at, repeat = maximal_repeats([t for _, _, t in held], length)
            # Of repeats that begin at one place, the longest covers the others.
            order = np.lexsort((-repeat, at, text))
            text, at, repeat = text[order], at[order], repeat[order]
            keep = np.ones(len(text), bool)
            keep[1:] = (text[1:] != text[:-1]) | (at[1:] != at[:-1])
            spans: dict[int, list] = {}
            for t, a, n in zip(text[keep].tolist(), at[keep].tolist(), repeat[keep].tolist()):
                own = spans.setdefault(t, [])
                if not own or a + n > own[-1]["at"] + own[-1]["length"]:
                    own.append({"at": a, "length": n})
            span = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32())]))
            columns = [pa.array([held[t][0] for t in spans], pa.int64()), pa.array([held[t][1] for t in spans], pa.int64()), pa.array(list(spans.values()), span)]
            return pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "spans"])

        for batch in batches:
            for anchor, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SORTED_BYTES and anchor != held[-1][0]:
                    yield close()
                    held, size = [], 0
                held.append((anchor, digest, text))
                size += len(text)
        if held:
            yield close()

    return run


def _window_rows(length: int):
    """Every window of a stretch by its 128-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = [
                    (xxhash.xxh3_128_digest(text[i : i + length]), anchor, digest, i)
                    for anchor, digest, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))
                    for i in range(len(text) - length + 1)
                ]
                kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["window", "anchor", "digest", "at"])

    return run


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``key, start, spans``: repeats of ``length`` bytes or more, relative to ``start`` in the text of ``key``."""
    rows = docs.select("key", "text").mapInArrow(_stretch_rows(length, PART_BYTES), "anchor long, digest long, key long, start long, size int")
    repeated = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    places = stored(rows.join(repeated, "anchor"), "repeats")

    different = places.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "size")).alias("one"))
    different = stored(different, "repeats")
    anchors = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches")).filter("stretches > 1")
    # A stretch with several places is a repeat from end to end.
    equal = different.filter("n > 1").select("anchor", "digest", F.array(F.struct(F.lit(0).alias("at"), F.col("one.size").alias("length"))).alias("spans"))

    wanted = different.join(anchors, "anchor").select("anchor", "digest", "one.*", (F.col("stretches") > ANCHOR_STRETCHES).alias("crowded"))
    wanted = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "digest", "start", "size", "crowded")).alias("wanted"))
    texts = docs.select("key", F.col("text").cast("binary").alias("data")).join(wanted.hint("shuffle_hash"), "key")
    cut = F.transform("wanted", lambda w: F.struct(w["anchor"].alias("anchor"), w["digest"].alias("digest"), w["crowded"].alias("crowded"), F.substring("data", w["start"].cast("int") + 1, w["size"]).alias("text")))
    stretches = stored(texts.select(F.inline(cut)).distinct(), "repeats")

    calm = stretches.filter("not crowded").select("anchor", "digest", "text")
    found = calm.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_repeats(length), f"anchor long, digest long, spans {_SPANS}")
    crowded = stretches.filter("crowded").select("anchor", "digest", "text")
    windows = crowded.mapInArrow(_window_rows(length), "window binary, anchor long, digest long, at int")
    often = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    single = F.collect_list(F.struct("at", F.lit(length).alias("length"))).alias("spans")
    found = found.unionByName(windows.join(often, "window").groupBy("anchor", "digest").agg(single)).unionByName(equal)
    return places.join(found, ["anchor", "digest"]).select("key", "start", "spans")


def _cut_texts(whole_characters: bool):
    """Task function that takes the spans out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = text.as_py()
                edges = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    at = found.values.field(0).to_numpy(zero_copy_only=False)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + found.values.field(1).to_numpy(zero_copy_only=False), -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()))
                left = np.frombuffer(data, np.uint8)[~gone].tobytes() if removed[-1] else data
                kept.append(left.decode(errors="ignore").encode() if whole_characters else left)
            columns = [batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary()), batch.column(3)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_removed", "n_spans", "kept", "row"])

    return run


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES, whole_characters: bool = False) -> DataFrame:
    """``doc_id, n_removed, n_spans, kept, row`` for every document.

    ``kept`` holds the text's UTF-8 bytes without those covered by a string
    of ``length`` bytes that also starts anywhere else, in the same document
    too; every copy goes.  With ``whole_characters``, what is left of a
    character that was cut goes as well.  ``n_spans`` counts the removed runs,
    and ``row`` holds the other columns of ``docs``, whatever their names.
    Repeated rows are copies of each other; a null or empty text stays empty;
    rows without an id are left out; an empty table gives no rows.
    """
    rows = _keyed(docs)
    places = repeated_spans(rows, length)
    moved = F.transform("spans", lambda s: F.struct((s["at"] + F.col("start")).alias("at"), s["length"].cast("long").alias("length")))
    spans = places.groupBy("key").agg(F.flatten(F.collect_list(moved)).alias("spans"))
    joined = rows.join(spans.hint("shuffle_hash"), "key", "left").select("doc_id", F.col("text").cast("binary").alias("data"), "spans", "row")
    out = StructType.fromDDL("doc_id long, n_removed long, n_spans long, kept binary").add(joined.schema["row"])
    return joined.mapInArrow(_cut_texts(whole_characters), out)


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeats of 200 bytes leaves of each document of a data folder."""
    cut = without_repeats(documents(spark, data_dir))
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
