"""Compressed token-id files: an adaptive range coder over independent blocks.

Ids are coded with predictions of three orders.  The two
ids before (order 2) and the one before (order 1) each propose the id that
followed them last time, with a confidence.  First comes which of them is
right, if any; the pair of confidences selects the counts for that.  An id that
neither proposed is coded by how often it occurred so far (order 0), a new one
as a plain number.  So the mix of the orders adapts to how well each has done.

A block holds up to about two million ids, starts with a fresh model and carries
a checksum, so damage stays within it and any block can be read alone.  Its ids
are dealt over lanes, one stretch each.  Numpy codes all lanes in step, and they
share one model, which so learns fast and stays small enough for the caches.

A block is stored as one binary value, all numbers little-endian:
``b"TID2"``, ids (uint32), crc32 of the ids as uint32 values (uint32), pieces
(uint32), then for each piece ``doc_id, start, length, doc_tokens`` (int64),
then the coded 32-bit words, of which the first is the number of ids again.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwatch.llm.tables import documents, id_and_text, raw_text, slices, stored
from logwatch.llm.tokens import encoder, tokenizer_file

#: Stretches of a block that are coded in step, at most 65,536, and the ids in each.
LANES, STRETCH = 8192, 256
END_ID = 2

_MAGIC, _HEADER = b"TID2", struct.Struct("<4sIII")
_WORD = np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)
_IDS, _ORDERS = 1 << 16, 1 << 12  # parts of the interval for an id and for the order that is right
_NEW, _PREDICTED = _IDS, _IDS + 1
_PAIRS = 1 << 16  # cells that pairs of ids share
_TEXT_BYTES = 1 << 24  # text encoded at once


class DamagedBlockError(ValueError):
    """A block whose ids do not match its checksum."""


class _Writer:
    """A carry-free range coder for each lane, narrowed step by step."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
        self.lanes, self.words = [], []

    def narrow(self, share: np.ndarray, below: np.ndarray, size: np.ndarray) -> None:
        """Take part ``[below, below + size)`` in units of ``share``."""
        self.low += share * below
        self.range = share * size

    def settle(self) -> None:
        """Move a word wherever the interval has become narrow."""
        moving = np.flatnonzero(self.range <= _LOW)
        if len(moving):
            low = self.low.take(moving)
            # An interval across a word's edge is cut there, so that its leading word is settled.
            self.range[moving] = np.minimum(self.range.take(moving), _LOW + np.uint64(1) - (low & _LOW)) << _WORD
            self.low[moving] = low << _WORD
            self.move(moving, low >> _WORD)

    def move(self, moving: np.ndarray, settled: np.ndarray) -> None:
        self.lanes.append(moving.astype(np.uint16))
        self.words.append(settled.astype("<u4"))

    def coded(self) -> bytes:
        """All lanes' words, in the order in which a reader takes them: two words ahead of the writer."""
        every = np.arange(len(self.low), dtype=np.uint16)
        words = np.concatenate([*self.words, (self.low >> _WORD).astype("<u4"), (self.low & _LOW).astype("<u4")])
        written, taken = np.concatenate([*self.lanes, every, every]), np.concatenate([every, every, *self.lanes])
        out = np.empty_like(words)
        out[np.argsort(taken, kind="stable")] = words[np.argsort(written, kind="stable")]
        return out.tobytes()


class _Reader(_Writer):
    """Reads what a writer coded."""

    def __init__(self, lanes: int, coded: np.ndarray):
        super().__init__(lanes)
        self.source, self.at = coded.astype(np.uint64), 0
        self.point = self._next(lanes) << _WORD | self._next(lanes)

    def _next(self, count: int) -> np.ndarray:
        self.at += count
        if self.at > len(self.source):
            raise DamagedBlockError("block ends too early")
        return self.source[self.at - count : self.at]

    def move(self, moving: np.ndarray, settled: np.ndarray) -> None:
        self.point[moving] = self.point.take(moving) << _WORD | self._next(len(moving))


def _look_up(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The cells' values; only damage leads outside the table, and clipping is faster than a check."""
    return table.take(cells, mode="clip")


class _Model:
    """Predictions and counts of a block, which all its lanes share; both directions drive it alike."""

    def __init__(self, steps: int, lanes: int):
        self.last, self.mixed = np.zeros((2, lanes), np.int64)
        #: What followed the last two ids and the last one: id << 2 | confidence.
        self.followed = np.zeros(_PAIRS, np.int32), np.zeros(_IDS, np.int32)
        #: What each step coded: ids spelled out, and three times the pair of confidences plus the order that was right.
        self.spelled, self.orders = np.zeros((steps, lanes), np.int32), np.zeros((steps, lanes), np.uint8)
        self.done = self.learned = self.due = 0
        self.counts = np.zeros(_IDS, np.int64)
        self.right = np.tile([1, 1, 2], (16, 1))
        #: Each id's part of the interval, below << 32 | size; a new id and an id that was predicted follow.
        self.part = np.zeros(_IDS + 2, np.uint64)
        self.part[_PREDICTED] = _IDS

    def learn(self) -> None:
        """Turn what was coded so far into the parts of the interval; due ever more seldom."""
        new = slice(self.learned, self.done)
        self.learned, self.due = self.done, self.done + self.done // 4 + 1
        self.counts += np.bincount(self.spelled[new].ravel(), minlength=_IDS + 2)[:_IDS]
        self.right += np.bincount(self.orders[new].ravel(), minlength=48).reshape(16, 3)
        # As many ids will be new as were seen only once; ids too rare for a part of their own count as new.
        total = int(self.counts.sum())
        known = min(_IDS - 16, _IDS * (total - np.count_nonzero(self.counts == 1)) // (total + 1))
        size = self.counts * known // max(total, 1)
        ends = np.cumsum(size)
        self.part[:_IDS] = np.where(size, ends - size << 32 | size, 0)
        self.part[_NEW] = ends[-1] << 32 | _IDS - ends[-1]
        self.at = np.full(_IDS, _NEW, np.int32)
        self.at[: ends[-1]] = np.repeat(np.arange(_IDS, dtype=np.int32), size)
        share = self.right * (_ORDERS - 3) // self.right.sum(axis=1, keepdims=True) + 1
        share[:, 2] += _ORDERS - share.sum(axis=1)
        ends = np.cumsum(share, axis=1)
        self.second_to, self.first_to = ends[:, :2].T.astype(np.uint64)
        self.order_size, self.order_below = share.ravel().astype(np.uint64), (ends - share).ravel().astype(np.uint64)

    def code(self, coder: _Writer, wanted: np.ndarray | None = None) -> np.ndarray:
        """The next id of every lane: ``wanted`` when writing, else as read."""
        if self.done == self.due:
            self.learn()
        mixed = self.last * 0x9E3B
        cells = (mixed ^ self.mixed >> 5) & _PAIRS - 1, self.last
        held = [_look_up(f, c) for f, c in zip(self.followed, cells)]
        sure = [h & 3 for h in held]
        second, first = (h >> 2 for h in held)
        pair = sure[0] << 2 | sure[1]
        # The order that is right: 0 for order 2, 1 for order 1, 2 for neither.
        share = coder.range // np.uint64(_ORDERS)
        if wanted is None:
            place = coder.point - coder.low
            order = np.add(place >= share * _look_up(self.second_to, pair), place >= share * _look_up(self.first_to, pair), dtype=np.int64)
        else:
            order = np.where(second == wanted, 0, 2 - (first == wanted))
        chosen = 3 * pair + order
        coder.narrow(share, _look_up(self.order_below, chosen), _look_up(self.order_size, chosen))
        # An id that neither predicted; the others' intervals stay as they are.
        share = coder.range // np.uint64(_IDS)
        if wanted is None:
            spelled = _look_up(self.at, ((coder.point - coder.low) // share).view(np.int64))
        else:
            spelled = np.where(_look_up(self.part, wanted) == 0, _NEW, wanted)
        spelled = np.where(order == 2, spelled, _PREDICTED)
        part = _look_up(self.part, spelled)
        coder.narrow(share, part >> _WORD, part & _LOW)
        coder.settle()
        if wanted is None:
            ids = spelled.copy()
            for number, guess in enumerate((second, first)):
                right = np.flatnonzero(order == number)
                ids[right] = guess.take(right)
        else:
            ids = wanted
        new = np.flatnonzero(spelled == _NEW)
        if len(new):
            low, share = coder.low.take(new), coder.range.take(new) // np.uint64(_IDS)
            value = np.minimum((coder.point.take(new) - low) // share, np.uint64(_IDS - 1)) if wanted is None else wanted.take(new).astype(np.uint64)
            coder.low[new], coder.range[new] = low + share * value, share
            coder.settle()
            ids[new] = spelled[new] = value
        self.spelled[self.done], self.orders[self.done] = spelled, chosen
        fresh = ids << 2 | 1
        for followed, cell, was, guess, certain in zip(self.followed, cells, held, (second, first), sure):
            followed[cell] = np.where(guess == ids, np.minimum(was + 1, was | 3), np.where(certain <= 1, fresh, was - 1))
        self.last, self.mixed = ids, mixed
        self.done += 1
        return ids


def _shape(ids: int) -> tuple[int, int]:
    """Steps and lanes of a block."""
    lanes = -(-ids // STRETCH)
    return -(-ids // max(lanes, 1)), lanes


def encode_blocks(blocks: Iterable[np.ndarray]) -> list[bytes]:
    """The coded words of each block of ids, values below 65,536; the first word is their number."""
    out = []
    for ids in blocks:
        steps, lanes = _shape(len(ids))
        rows = np.zeros(steps * lanes, np.int64)
        rows[: len(ids)] = ids
        model, coder = _Model(steps, lanes), _Writer(lanes)
        for column in np.ascontiguousarray(rows.reshape(lanes, steps).T):
            model.code(coder, column)
        out.append(len(ids).to_bytes(4, "little") + coder.coded())
    return out


def decode_blocks(coded: Iterable[bytes]) -> list[np.ndarray]:
    """The ids of each block that ``encode_blocks`` coded."""
    out = []
    for block in coded:
        words = np.frombuffer(block, "<u4")
        steps, lanes = _shape(int(words[0]))
        model, coder = _Model(steps, lanes), _Reader(lanes, words[1:])
        out.append(np.stack([model.code(coder) for _ in range(steps)], axis=1).ravel()[: words[0]])
    return out


def pack_block(ids: np.ndarray, pieces: np.ndarray, coded: bytes) -> bytes:
    return _HEADER.pack(_MAGIC, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), len(pieces)) + pieces.astype("<i8").tobytes() + coded


def read_blocks(blocks: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``ids, pieces`` of each stored block; raises ``DamagedBlockError`` if a checksum fails."""
    for block in blocks:
        magic, n, crc, count = _HEADER.unpack_from(block)
        coded = block[_HEADER.size + 32 * count :]
        if magic != _MAGIC or coded[:4] != n.to_bytes(4, "little"):
            raise DamagedBlockError("not a block of ids, or its number of ids is damaged")
        ids = decode_blocks([coded])[0].astype("<u4")
        if zlib.crc32(ids.tobytes()) != crc:
            raise DamagedBlockError(f"block of {n} ids does not match its checksum")
        yield ids, np.frombuffer(block, "<i8", 4 * count, _HEADER.size).reshape(-1, 4)


def crc_before(crc: int, size: int) -> int:
    """What ``crc`` of some bytes adds to the crc32 of those and ``size`` more bytes."""

    def times(a: int, b: int) -> int:  # product of polynomials in the crc's reversed bit order
        product = 0
        for bit in range(31, -1, -1):
            if a >> bit & 1:
                product ^= b
            b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
        return product

    power = 1 << 23  # x to the power 8: one byte
    while size:
        if size & 1:
            crc = times(power, crc)
        power, size = times(power, power), size >> 1
    return crc


def write_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents' ids in ascending ``doc_id`` order; returns the files' table ``part, first, ids, block``.

    ``part`` numbers the id ranges; ``first`` counts the part's ids before the
    block, ``ids`` those in it.  Each document ends with ``end_id``.  A null or empty text is just
    that; rows without an id are left out; an empty table gives no blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer).encode, TaskContext.get().partitionId()
        held, pieces, size, done = [], [], 0, 0

        def close(last: bool) -> pa.RecordBatch:
            nonlocal held, pieces, size, done
            ids = np.concatenate(held) if held else np.zeros(0, np.uint32)
            upto = len(ids) if last else len(ids) // block_ids * block_ids
            coded = encode_blocks(ids[a : min(a + block_ids, upto)] for a in range(0, upto, block_ids))
            table = np.array(pieces, np.int64).reshape(-1, 3)  # doc_id, where it starts here, its ids
            begin, end = table[:, 1], table[:, 1] + table[:, 2]
            blocks = []
            for i, words in enumerate(coded):
                a, b = i * block_ids, min((i + 1) * block_ids, upto)
                own = slice(np.searchsorted(end, a, side="right"), np.searchsorted(begin, b))
                start, to = np.maximum(begin[own], a), np.minimum(end[own], b)
                listed = np.stack([table[own, 0], start - begin[own], to - start, table[own, 2]], axis=1)
                blocks.append(pack_block(ids[a:b], listed, words))
            firsts = done + np.arange(len(blocks)) * block_ids
            # A document that goes on keeps its place, which then lies before 0.
            pieces = [(d, s - upto, n) for d, s, n in pieces if s + n > upto]
            columns = [pa.array(np.full(len(blocks), number), pa.int32()), pa.array(firsts, pa.int64()), pa.array(np.minimum(upto - firsts + done, block_ids), pa.int64()), pa.array(blocks, pa.binary())]
            held, size, done = [ids[upto:]], len(ids) - upto, done + upto
            return pa.RecordBatch.from_arrays(columns, ["part", "first", "ids", "block"])

        for batch in batches:
            for at, to in slices(raw_text(batch.column(1))[1], _TEXT_BYTES):
                part = batch.slice(at, to - at)
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    pieces.append((doc, size, len(ids) + 1))
                    held += [ids, np.array([end_id], np.uint32)]
                    size += len(ids) + 1
                if size >= block_ids:
                    yield close(last=False)
        yield close(last=True)

    block_ids = LANES * STRETCH
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = id_and_text(docs).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(run, "part int, first long, ids long, block binary"), "token_ids")


def read_ids(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files of ``write_ids``.

    ``start`` counts the ids of all documents before; the checksum is over the
    ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, first, (ids, pieces) in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), read_blocks(batch.column(3).to_pylist())):
                at = 0
                for doc, start, length, total in pieces.tolist():
                    crc = zlib.crc32(ids[at : at + length].tobytes())
                    after = 4 * (total - start - length)
                    rows.append((doc, number, first + at - start, length, crc_before(crc, after) if after else crc))
                    at += length
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "part", "place", "length", "crc"])

    pieces = files.mapInArrow(run, "doc_id long, part long, place long, length long, crc long")
    whole = pieces.groupBy("part", "place", "doc_id").agg(F.sum("length").alias("n_tokens"), F.bit_xor("crc").alias("ids_crc32"))
    sizes = files.groupBy("part").agg(F.max(F.col("first") + F.col("ids")).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))  # one row for each part
    return whole.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def document_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of a data folder's documents and return what the files hold of each."""
    return read_ids(write_ids(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json", tokenizer_dir)))
