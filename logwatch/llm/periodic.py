"""Finds stretches of text that repeat with a period, and collapses them.

A run is a maximal stretch of words in which words ``period`` apart are equal
and that is at least two periods long: a stuck generator, a copied table row,
a menu that was scraped again and again.  Every word of a run occurs in it at
least twice, so a word that occurs once within a segment of the text cannot
belong to a run there.  Such words split the segment.  Its parts are counted
anew and split again until nothing changes; of ordinary prose nothing is left.

The segments that survive are scanned lag by lag.  Equal words at lag ``q``
that belong to a run form a stretch of ``q`` or more.  For lags of ``2 b`` to
``4 b`` it therefore holds a whole block of ``b`` words that starts at a
multiple of ``b``, and only such blocks are compared.  The scan of a segment of
``n`` words then takes about ``n log n`` comparisons, however repetitive it is.

Each document is handled by itself, within one task and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.llm.hashing import RollingHash, mixed
from logwatch.llm.tables import id_and_text

MIN_WORDS = 12
#: Lags below this are compared word by word, longer ones by blocks.
SHORT_LAGS = 8

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words: where the word stands first."""
    first: dict[bytes, int] = {}
    return np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))


def repeating_segments(ids: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """``[start, end)`` of the segments in which every word occurs at least twice."""
    found, left = [], [(0, len(ids))]
    while left:
        start, end = left.pop()
        if end - start < min_words:
            continue
        _, word, times = np.unique(ids[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(times[word] < 2) + start
        if len(rare):
            edges = np.concatenate(([start - 1], rare, [end]))
            wide = np.flatnonzero(np.diff(edges) > min_words)
            left += [(int(edges[i]) + 1, int(edges[i + 1])) for i in wide]
        else:
            found.append((start, end))
    return found


def _extent(ids: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around ``at`` whose words are equal to those ``lag`` later, as ``[start, end)``."""
    end, step = at, 16
    while end + lag < len(ids):
        same = ids[end : min(end + step, len(ids) - lag)] == ids[end + lag : end + lag + step]
        if not same.all():
            end += int(same.argmin())
            break
        end, step = end + len(same), 2 * step
    start, step = at, 16
    while start:
        low = max(start - step, 0)
        same = (ids[low:start] == ids[low + lag : start + lag])[::-1]
        if not same.all():
            start -= int(same.argmin())
            break
        start, step = low, 2 * step
    return start, end


def _segment_runs(ids: np.ndarray, min_words: int) -> dict[tuple[int, int], int]:
    """The least period of every run of a segment, by the run's ``start, end``."""
    runs: dict[tuple[int, int], int] = {}

    def add(start: int, end: int, lag: int) -> None:
        # Multiples of a run's period cover the same words and come later.
        if end - start >= max(lag, min_words - lag):
            runs.setdefault((start, end + lag), lag)

    n = len(ids)
    for lag in range(1, min(SHORT_LAGS, n // 2 + 1)):
        same = np.zeros(n - lag + 2, bool)
        same[1:-1] = ids[:-lag] == ids[lag:]
        edges = np.flatnonzero(same[1:] != same[:-1])
        wide = np.diff(edges)[::2] >= max(lag, min_words - lag)
        for start, end in edges.reshape(-1, 2)[wide].tolist():
            add(start, end, lag)
    block = SHORT_LAGS // 2
    rolling = RollingHash(mixed(ids.astype(np.uint64) + np.uint64(1))) if n >= 4 * block else None
    while 4 * block <= n:
        hashes = rolling.windows(block)
        # Two blocks within a run of a short period are equal at its multiples, which say nothing new.
        known = np.zeros(n + 1, np.int64)
        for (start, end), period in runs.items():
            if period <= block:
                np.maximum(known[start:end], end, out=known[start:end])
        before = np.zeros(2 * block, bool)
        for at in range(0, len(hashes) - 2 * block, block):
            later = hashes[at + 2 * block : at + 4 * block]
            same = np.zeros(2 * block, bool)
            same[: len(later)] = later == hashes[at]
            if same.any():
                for lag in (np.flatnonzero(same & ~before) + 2 * block).tolist():
                    if known[at] < at + lag + block:
                        add(*_extent(ids, at, lag), lag)
            before = same
        block *= 2
    return runs


def runs_of(ids: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """``start, length, period`` of every run of ``min_words`` or more, in order."""
    rows = []
    for a, b in repeating_segments(ids, min_words):
        rows += [(a + start, end - start, period) for (start, end), period in _segment_runs(ids[a:b], min_words).items()]
    found = np.array(rows, np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, runs, collapsed`` for every document.

    ``runs`` lists ``start, length, period`` in words, by start and then
    period, of every run of at least ``min_words`` words and two periods.
    ``collapsed`` holds the text's words, joined by single spaces, without
    those that a run contains after its first period.  Words stand between
    ASCII white space.  A null or empty text has no words and no runs; rows
    that repeat a ``doc_id`` are handled each; rows without an id are left
    out; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [np.zeros((0, 3), np.int64)], []
            for text in batch.column(1):
                words = text.as_py().encode().split()
                runs = runs_of(word_numbers(words), min_words) if len(words) >= min_words else np.zeros((0, 3), np.int64)
                if len(runs):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                found.append(runs)
                collapsed.append(b" ".join(words))
            rows = np.concatenate(found)
            fields = [pa.array(rows[:, i]) for i in range(3)]
            ends = np.cumsum([len(f) for f in found]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return id_and_text(docs).mapInArrow(run, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: its longest run, and digests of all runs and of the collapsed text.

    Of runs equally long the one that starts first counts, then the one with
    the shortest period.  ``exponent_milli`` says how often the run holds its
    period, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
