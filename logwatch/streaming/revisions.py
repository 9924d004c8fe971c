"""Window counts as a change log: a late request corrects a count that was published.

A window's count is published when the watermark passes its end.  A request
that arrives after that, but within the allowed lateness, publishes the count
again, one higher, as the next revision.  Requests later still are dropped.

Whether a request is late depends on the greatest event time delivered before
it, in the order ``(record_ts, kpart, offset)``, and not on where one batch
ends and the next begins.  So any cut into batches gives the same revisions.
Between batches the job keeps that time, and the counts of windows that can
still change: those of the last few seconds, however long the job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwatch.functions.time import seconds
from logwatch.operators.scan import Prefix, prefix_scan, time_bucket
from logwatch.sources.store import Publish
from logwatch.streaming.common import Snapshots, read_batches, write_batch
from logwatch.streaming.landing import start

REVISION_SCHEMA = "window_end timestamp, req_uri string, revision int, cnt bigint"
#: Counts of a window that can still change; ``published`` is its newest revision.
OPEN_SCHEMA = "window_end timestamp, req_uri string, on_time bigint, late bigint, published bigint"
SECOND = 1_000_000


def _judged(requests: DataFrame, latest: int | None, size: str, slide: str, delay: str, lateness: str) -> DataFrame:
    """On-time and late requests per window and URI.

    ``latest`` is the greatest event time, in microseconds, of all batches before.
    """
    order = [F.col("record_ts"), F.col("kpart"), F.col("offset")]
    seen = Prefix("seen", F.unix_micros("ts"))
    rows = prefix_scan(requests.select("record_ts", "kpart", "offset", "ts", "req_uri"), [], order, time_bucket(F.col("record_ts"), 60), [seen])
    mark = F.greatest(F.col("seen"), F.lit(latest).cast("bigint")) - seconds(delay) * SECOND
    placed = rows.select(F.window("ts", size, slide).end.alias("window_end"), "req_uri", mark.alias("mark"))
    behind = F.coalesce(F.col("mark") - F.unix_micros("window_end"), F.lit(-1))  # the first request has no watermark
    return placed.groupBy("window_end", "req_uri").agg(
        F.count_if(behind < 0).alias("on_time"),
        F.count_if((behind >= 0) & (behind < seconds(lateness) * SECOND)).alias("late"),
    )


def _revisions(counts: DataFrame) -> DataFrame:
    """The revisions after ``published`` up to ``due``: the on-time count, then one more for each late request."""
    new = counts.filter("due > published").withColumn("revision", F.explode(F.sequence(F.col("published") + 1, F.col("due"))))
    cnt = F.col("revision") + F.greatest(F.col("on_time") - 1, F.lit(0))
    return new.select("window_end", "req_uri", F.col("revision").cast("int").alias("revision"), cnt.alias("cnt"))


def _due(closed: Column) -> Column:
    """How many revisions there are to be: one per late request, and one for the on-time count of a closed window."""
    return F.col("late") + (closed & (F.col("on_time") > 0)).cast("bigint")


def run_count_revisions(
    spark: SparkSession,
    requests: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    size: str = "10 seconds",
    slide: str = "5 seconds",
    delay: str = "1 second",
    lateness: str = "1 second",
    show_counts: Publish | None = None,
) -> StreamingQuery:
    """Start counting a stream of request rows (a landed table) into ``out_dir/revisions``.

    ``show_counts`` gets the revisions of each batch, for example to print them.
    """
    latest_ts = Snapshots(spark, os.path.join(out_dir, "latest_ts"), "latest bigint")
    windows = Snapshots(spark, os.path.join(out_dir, "open_windows"), OPEN_SCHEMA)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        known = latest_ts.before(batch_id)
        before = None if known is None else known.first().latest
        now = df.agg(F.greatest(F.max(F.unix_micros("ts")), F.lit(before).cast("bigint")).alias("latest"))
        latest = now.first().latest
        counts = _judged(df, before, size, slide, delay, lateness).withColumn("published", F.lit(0).cast("bigint"))
        still_open = windows.before(batch_id)
        if still_open is not None:
            counts = counts.unionByName(still_open).groupBy("window_end", "req_uri")
            counts = counts.agg(*[F.sum(c).alias(c) for c in ("on_time", "late", "published")])
        behind = F.lit(latest).cast("bigint") - seconds(delay) * SECOND - F.unix_micros("window_end")
        counts = counts.withColumn("due", _due(behind >= 0)).withColumn("behind", behind).persist()
        write_batch(_revisions(counts), os.path.join(out_dir, "revisions"), batch_id)
        if show_counts:
            show_counts(_revisions(counts))
        kept = counts.filter(F.col("behind") < seconds(lateness) * SECOND)
        windows.write(kept.select("window_end", "req_uri", "on_time", "late", F.greatest("due", "published").alias("published")), batch_id)
        latest_ts.write(now, batch_id)
        counts.unpersist()
        df.unpersist()

    return start(requests.writeStream.foreachBatch(batch), os.path.join(out_dir, "checkpoint"), trigger)


def close_count_revisions(spark: SparkSession, out_dir: str, show_counts: Publish | None = None) -> None:
    """Publish the windows still open, once the topic has ended and the job has stopped."""
    still_open = Snapshots(spark, os.path.join(out_dir, "open_windows"), OPEN_SCHEMA).before()
    if still_open is None:
        return
    last = _revisions(still_open.withColumn("due", _due(F.lit(True))))
    write_batch(last, os.path.join(out_dir, "revisions"), "drain")
    if show_counts:
        show_counts(last)


def count_revisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every revision published so far: ``window_end, req_uri, revision, cnt``."""
    return read_batches(spark, os.path.join(out_dir, "revisions"), REVISION_SCHEMA)


def newest_counts(revisions: DataFrame) -> DataFrame:
    """The newest count per window and URI."""
    return revisions.groupBy("window_end", "req_uri").agg(F.max_by("cnt", "revision").alias("cnt"))
