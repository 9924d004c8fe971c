"""Near duplicates by SimHash fingerprints, linked with covering bit masks.

A fingerprint is the bitwise majority of the hashes of a text's word
shingles.  Texts whose fingerprints differ in at most ``radius`` bits are
linked, and linked texts form groups.

Candidates come from a covering family of masks: every bit position gets a
non-zero vector of ``radius + 1`` bits, and the mask of a vector v keeps the
positions whose vector has an odd product with v.  Any ``radius`` positions
span less than the whole space, so some v is orthogonal to all of them: two
fingerprints that differ only there agree under that mask.  Hence each pair
within the radius meets in at least one of the ``2 ** (radius + 1) - 1``
tables, with certainty and not with some probability.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.components import smallest_reachable
from logwatch.llm.tables import documents, id_and_text, stored

BITS = 64
SEED = 42
#: Fingerprints of one bucket that a task compares with each other; larger buckets are split by further masks.
BUCKET_LIMIT = 1 << 16

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of one text; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle_words - 1 :].tolist())], np.uint64)
    ones = np.zeros((8, 8), np.int64)  # [bit within its byte, byte]
    for at in range(0, len(hashes), 1 << 16):
        part = (hashes[at : at + (1 << 16)] >> _SHIFTS) & _LANES
        sums = np.add.reduceat(part, np.arange(0, part.shape[1], 255), axis=1)  # bytes cannot overflow
        ones += np.ascontiguousarray(sums).view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    bits = (2 * ones > len(hashes)).T.ravel()  # order: byte, then bit
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fp`` (a signed long holding the 64 bits) for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fp long")


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """The masks of one covering family, as signed longs; each level draws its own."""
    draw = random.Random(1000 * radius + level)
    vectors = [draw.randrange(1, 1 << (radius + 1)) for _ in range(BITS)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() & 1) for v in range(1, 1 << (radius + 1))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _forest(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links within one bucket, not all its pairs."""
    bits = fps.view(np.uint64)
    if len(fps) == 2:
        return [(int(fps[0]), int(fps[1]))] if int(bits[0] ^ bits[1]).bit_count() <= radius else []
    group, out = np.arange(len(fps)), []
    for i in range(len(fps) - 1):
        near = np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= radius) + i + 1
        for j in near[group[near] != group[i]]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                out.append((int(fps[i]), int(fps[j])))
    return out


def _bucket_links(radius: int, limit: int):
    """Task function over rows sorted by (mask, key, fp): links, or the rows of a bucket beyond ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        open_key, size, spilled = None, 0, False

        def emit(a, b, mask):
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(mask, pa.int64())], ["a", "b", "mask"])

        def close():
            if size > 1 and not spilled:
                links.extend(_forest(np.concatenate(held), radius))

        for batch in batches:
            mask, key, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(fp):
                continue
            links: list[tuple[int, int]] = []
            large: list[tuple[np.ndarray, int]] = []
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            bounds = [0, *cuts.tolist(), len(fp)]
            for s, e in zip(bounds, bounds[1:]):
                this = (int(mask[s]), int(key[s]))
                if this != open_key:
                    close()
                    open_key, held, size, spilled = this, [], 0, False
                held.append(fp[s:e])
                size += e - s
                if size > limit:
                    spilled = True
                    large.extend((h, this[0]) for h in held)
                    held = []
            if links:
                a, b = zip(*links)
                yield emit(a, b, [None] * len(a))
            for fps, m in large:
                yield emit(fps, [None] * len(fps), np.full(len(fps), m))
        links = []
        close()
        if links:
            a, b = zip(*links)
            yield emit(a, b, [None] * len(a))

    return run


def fingerprint_links(fps: DataFrame, radius: int = 4, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within ``radius`` bits of each other.

    Linked fingerprints end up in one component; pairs that a chain already
    connects are not listed.  A bucket with more than ``limit`` members is
    taken through a further family of masks on top of its own, as often as
    needed, so no bucket is cut short and none fills a task.
    """
    members, level, found = fps.select("fp", F.lit(0).cast("long").alias("base")), 0, []
    while members is not None:
        masks = F.array(*[F.lit(m) for m in covering_masks(radius, level)])
        keyed = members.select("fp", F.explode(F.transform(masks, lambda m: m.bitwiseOR(F.col("base")))).alias("mask"))
        keyed = keyed.select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp")
        if level:
            keyed = keyed.distinct()
        dealt = keyed.repartition("mask", "key").sortWithinPartitions("mask", "key", "fp")
        result = stored(dealt.mapInArrow(_bucket_links(radius, limit), "a long, b long, mask long"), "simhash")
        found.append(result.filter("b is not null").select("a", "b"))
        large = result.filter("b is null").select(F.col("a").alias("fp"), F.col("mask").alias("base"))
        members, level = (large if large.take(1) else None), level + 1
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fp, component_id`` for every document.

    ``component_id`` is the smallest doc_id that links reach from the
    document, itself included.  Equal fingerprints are combined first, so a
    large group of copies is one node.  Texts without words (null, empty,
    only spaces) have fingerprint 0 and are linked like any other.  Repeated
    rows of a document give repeated rows here; rows without an id are left
    out; an empty table gives no rows.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "simhash")
    roots = smallest_reachable(fingerprint_links(nodes, radius))
    members = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "first_doc", F.coalesce("root", "fp").alias("root"))
    firsts = members.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return marked.join(members.join(firsts, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) ``, component_id`` for the documents of a data folder."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
