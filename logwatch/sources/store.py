"""Where jobs write: run folders, tables and a key-value serving table.

Jobs write under the shared folder named by the session's
``spark.checkpoint.dir``, so that every executor sees it and a lost executor
loses nothing.  Each run takes a fresh sub-folder, so nothing written by an
earlier run is ever overwritten or removed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Sends ``key, value, expires_at`` rows to a store outside Spark.
Publish = Callable[[DataFrame], None]

#: Commands sent to a server at once.
COMMANDS = 1000


class NoCheckpointDir(RuntimeError):
    """Raised when a job must write but the session names no shared folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Raises :class:`NoCheckpointDir` if neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        raise NoCheckpointDir("set spark.checkpoint.dir to a folder shared by all executors")
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a plan would otherwise recompute an expensive input for
    several branches (a prefix scan reads its input twice).  The checkpoint
    survives lost executors, unlike a cache.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(checkpoint_root(spark), "logwatch", "rdd"))
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "logwatch", job, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class KeyValueTable:
    """A serving table of ``(key, value, expires_at)`` kept as a log of upserts.

    Every upsert writes one batch folder; re-running a batch with the same
    name replaces its folder, so retries are idempotent.  Reading keeps, per
    key, the row with the greatest ``version``: an older version can never
    overwrite a newer one, whatever order batches arrive in.

    After ``compact_after`` numbered batches the log is merged into one table,
    ``base=<n>``, which stands for all batches up to ``n`` and is dealt into
    buckets by key.  A look at some keys then reads their buckets and the few
    batches since.  A table has one writer, whose batch numbers rise.
    """

    BUCKETS = 64

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 16):
        self.spark = spark
        self.path = path
        self.compact_after = compact_after
        self.written: list[int] = []

    def upsert(self, rows: DataFrame, batch: str, version: Column | str = "expires_at", publish: Publish | None = None) -> None:
        """Add ``rows`` (``key, value, expires_at``) as batch ``batch``.

        ``publish`` then gets the table's current rows of these keys, so a
        late older version cannot overwrite a newer one elsewhere either.
        """
        version = F.col(version) if isinstance(version, str) else version
        out = rows.select(
            "key",
            "value",
            F.col("expires_at").cast("timestamp").alias("expires_at"),
            F.unix_micros(version.cast("timestamp")).alias("version"),
        )
        path = os.path.join(self.path, f"batch={batch}")
        out.write.mode("overwrite").parquet(path)
        if publish:
            publish(self.read(self.spark.read.parquet(path).select("key")))
        if batch.isdigit():
            self.written.append(int(batch))
            if len(self._loose(self._newest_base())) >= self.compact_after:
                self._compact(int(batch))

    def _newest_base(self) -> int:
        numbers = sorted((int(n[5:]) for n in list_names(self.spark, self.path) if n.startswith("base=")), reverse=True)
        return next((n for n in numbers if path_exists(self.spark, os.path.join(self.path, f"base={n}", "_SUCCESS"))), -1)

    def _loose(self, base: int) -> list[str]:
        """Batch folders that the merged table does not stand for."""
        names = [n for n in list_names(self.spark, self.path) if n.startswith("batch=")]
        return [os.path.join(self.path, n) for n in names if not n[6:].isdigit() or int(n[6:]) > base]

    def _rows(self, keys: DataFrame | None = None) -> DataFrame:
        """The newest row of each key, or of some keys, with its version."""
        base = self._newest_base()
        schema = "key string, value string, expires_at timestamp, version bigint"
        parts = [self.spark.read.schema(schema).parquet(p) for p in self._loose(base)]
        if base >= 0:
            merged = self.spark.read.schema(f"{schema}, bucket int").parquet(os.path.join(self.path, f"base={base}"))
            if keys is not None:
                touched = [r.bucket for r in keys.select(_bucket(self.BUCKETS).alias("bucket")).distinct().collect()]
                merged = merged.filter(F.col("bucket").isin(touched))
            parts.append(merged.drop("bucket"))
        log = reduce(DataFrame.unionByName, parts)
        if keys is not None:
            log = log.join(keys.distinct(), "key", "left_semi")
        best = F.max_by(F.struct("value", "expires_at", "version"), F.struct("version", "value"))
        return log.groupBy("key").agg(best.alias("r")).select("key", "r.*")

    def _compact(self, upto: int) -> None:
        """Merge all numbered batches; those of this run that an older merged table stands for are removed."""
        older = self._newest_base()
        rows = self._rows().withColumn("bucket", _bucket(self.BUCKETS))
        rows.repartition("bucket").write.partitionBy("bucket").mode("overwrite").parquet(os.path.join(self.path, f"base={upto}"))
        for batch in [b for b in self.written if b <= older]:
            delete_folder(self.spark, os.path.join(self.path, f"batch={batch}"))
            self.written.remove(batch)

    def exists(self) -> bool:
        return bool(self._loose(-1)) or self._newest_base() >= 0

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Latest row per key: ``key, value, expires_at``; only those in the ``key`` column of ``keys`` if given."""
        return self._rows(keys).drop("version")

    def live(self, as_of: str | Column) -> DataFrame:
        """Keys present at ``as_of``: no expiry, or an expiry after it."""
        t = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
        cur = self.read()
        return cur.filter(F.col("expires_at").isNull() | (F.col("expires_at") > t))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")


def set_keys(client, rows: Iterable) -> None:
    """Set ``key, value, expires_at`` rows through a Redis client, some commands at a time.

    A row with an expiry is set with an absolute expiry time, so a replay
    writes the same state; a row without one is set without expiry.
    """
    for part in batched(rows, COMMANDS):
        pipe = client.pipeline(transaction=False)
        for r in part:
            expiry = {} if r["expires_at"] is None else {"pxat": int(r["expires_at"].timestamp() * 1000)}
            pipe.set(r["key"], r["value"], **expiry)
        pipe.execute()


def publish_redis(rows: DataFrame, host: str, port: int = 6379) -> None:
    """Write ``key, value, expires_at`` rows to a Redis server; each partition has its own connection."""

    def write(part):
        import redis  # imported on executors only when this sink is used

        set_keys(redis.Redis(host=host, port=port), part)

    rows.select("key", "value", "expires_at").foreachPartition(write)


def publish_console(rows: DataFrame) -> None:
    """Print the rows that a job publishes, for watching it by eye."""
    rows.show(truncate=False)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def move_folder(spark: SparkSession, path: str, to: str) -> None:
    """Rename folder ``path`` to ``to``, whose parent is created if needed."""
    p, fs = _hadoop_path(spark, path)
    target, _ = _hadoop_path(spark, to)
    fs.mkdirs(target.getParent())
    if not fs.rename(p, target):
        raise OSError(f"could not move {path} to {to}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)
