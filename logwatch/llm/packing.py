"""Packs tokenised documents into training sequences of a fixed size.

Each task reads its documents once and keeps a fixed number of open windows.
A document's full windows are cut off first; its rest goes to the open window
that it fills best.  When none has room, the fullest one is completed with
the head of the rest and emitted.  What is still open when a task ends is
merged across tasks in groups of bounded size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.tables import documents, id_and_text, stored
from logwatch.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 1
OPEN_WINDOWS = 16
#: A gap smaller than this is padded and not filled by cutting a document.
SMALLEST_CUT = 16
#: Tasks whose left-over windows are merged together.
MERGED_TASKS = 256

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, still_open boolean, token_ids array<int>"
)


class _Packer:
    """The open windows of one task; ``rows`` collects pieces in the order of ``PIECES``."""

    def __init__(self, task: int, size: int, most_open: int, keep_ids: bool):
        self.next_id, self.size, self.most_open, self.keep_ids = task << 32, size, most_open, keep_ids
        self.open: dict[int, list] = {}  # sequence id -> [filled, rows]
        self.rows: list[tuple] = []

    def _row(self, doc, ids, start, end, sequence, offset) -> tuple:
        part = ids[start:end]
        kept = part.astype(np.int32) if self.keep_ids else None
        return (doc, start, end - start, zlib.crc32(part.astype("<u4").tobytes()), len(ids), sequence, offset, kept)

    def _new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def _place(self, doc, ids, start, end, sequence) -> None:
        window = self.open.setdefault(sequence, [0, []])
        window[1].append(self._row(doc, ids, start, end, sequence, window[0]))
        window[0] += end - start
        if window[0] == self.size:
            self._emit(sequence)

    def _emit(self, sequence: int, still_open: bool = False) -> None:
        self.rows.extend((*r[:7], still_open, r[7]) for r in self.open.pop(sequence)[1])

    def add(self, doc: int, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.size:
            self.rows.append((*(r := self._row(doc, ids, start, start + self.size, self._new(), 0))[:7], False, r[7]))
            start += self.size
        while start < total:
            left = total - start
            fitting = [(self.size - filled, s) for s, (filled, _) in self.open.items() if self.size - filled >= left]
            if fitting:
                self._place(doc, ids, start, total, min(fitting)[1])
                return
            if len(self.open) < self.most_open:
                self._place(doc, ids, start, total, self._new())
                return
            filled, fullest = max((filled, -s) for s, (filled, _) in self.open.items())
            gap = self.size - filled
            if gap < SMALLEST_CUT:
                self._emit(-fullest)
            else:
                self._place(doc, ids, start, start + gap, -fullest)
                start += gap

    def finish(self) -> None:
        for sequence in list(self.open):
            self._emit(sequence, still_open=True)

    def drain(self) -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.bool_(), pa.list_(pa.int32())]
        columns = list(zip(*self.rows)) or [[]] * 9
        self.rows = []
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def _merge_windows(size: int):
    """Pandas function over one group of left-over windows: where each one moves."""

    def run(windows: pd.DataFrame) -> pd.DataFrame:
        windows = windows.sort_values(["filled", "sequence_id"], ascending=[False, True])
        rooms: list[list[int]] = []  # [room, sequence id], kept for best fit
        moves = []
        for sequence, filled in zip(windows["sequence_id"].tolist(), windows["filled"].tolist()):
            fitting = [r for r in rooms if r[0] >= filled]
            home = min(fitting) if fitting else [size, sequence]
            if not fitting:
                rooms.append(home)
            moves.append((sequence, home[1], size - home[0]))
            home[0] -= filled
        return pd.DataFrame(moves, columns=["sequence_id", "moved_to", "shift"])

    return run


def pack(
    docs: DataFrame,
    tokenizer: str,
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    open_windows: int = OPEN_WINDOWS,
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document: which tokens it holds and where they stand.

    ``doc_id, start, length`` name the tokens (``end_id`` closes each
    document), ``sequence_id, offset`` their place; offsets in a sequence
    have no gaps.  ``ids_crc32`` is the checksum of the ids as little-endian
    32-bit integers, ``doc_tokens`` the document's length, and ``token_ids``
    the ids if ``keep_ids`` is set.  A null or empty text is one ``end_id``;
    repeated rows are packed each time; a very long text spans several
    sequences; rows without an id are left out; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(TaskContext.get().partitionId(), size, open_windows, keep_ids)
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    packer.add(doc, np.append(ids, np.uint32(end_id)))
                yield packer.drain()
        packer.finish()
        yield packer.drain()

    pieces = stored(id_and_text(docs).mapInArrow(run, PIECES), "packing")
    left = pieces.filter("still_open")
    windows = left.groupBy("sequence_id").agg(F.sum("length").alias("filled"))
    group = F.shiftright("sequence_id", 32) / MERGED_TASKS
    moves = windows.groupBy(group.cast("long")).applyInPandas(_merge_windows(size), "sequence_id long, moved_to long, shift long")
    moved = left.join(moves, "sequence_id").withColumns({"sequence_id": F.col("moved_to"), "offset": F.col("offset") + F.col("shift")})
    return pieces.filter("not still_open").unionByName(moved.select(pieces.columns)).drop("still_open")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents of a data folder, packed into sequences of 2048 tokens."""
    return pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir)).drop("token_ids")
