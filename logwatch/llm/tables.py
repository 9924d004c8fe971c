"""Helpers shared by the corpus operators: reading, cutting lineage, raw text access."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.sources.store import delete_folder, run_dir, write_table

#: Text handled at once inside a task, so that numpy work arrays stay small.
SLICE_BYTES = 1 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage at a point that several later steps read, with a copy
    that outlives lost executors.
    """
    return write_table(df, run_dir(df.sparkSession, job))


@contextmanager
def short_lived(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like :func:`stored` for tables that only this block reads.

    They are removed at its end, so what outlives the block must be stored
    within it.  Meanwhile Spark removes the shuffle files of each query as the
    query ends, and not only when the driver collects garbage.
    """
    folder, numbers = run_dir(spark, job), count()
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield lambda df: write_table(df, os.path.join(folder, str(next(numbers))))
    finally:
        spark.conf.set(setting, before)
        delete_folder(spark, folder)


def dealt(df: DataFrame, key: str, job: str) -> DataFrame:
    """Write ``df`` dealt by ``key`` and read it back as a bucketed table.

    Later joins on ``key`` then move only their other side.  The table lies in
    a new folder under ``spark.checkpoint.dir``.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{job}_{os.path.basename(path)}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(name)
    return spark.table(name)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``; rows without an id take no part, a null text is empty."""
    return docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def raw_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row offsets into them."""
    col = column.cast(pa.large_binary()).fill_null(b"")
    if not len(col):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = col.buffers()
    ends = np.frombuffer(offsets, np.int64)[col.offset : col.offset + len(col) + 1]
    buf = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    return buf, ends - ends[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer row is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        upto = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        upto = min(max(upto, row + 1), rows)
        yield row, upto
        row = upto
