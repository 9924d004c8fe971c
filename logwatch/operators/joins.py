"""Joins that Spark has no single operator for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    ts: str,
    start: str,
    end: str,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Each point joined to the intervals of its key with ``start <= ts < end``.

    An equi-join on ``key`` alone would pair every point of a key with every
    interval of that key.  Instead each interval is listed once per time
    bucket it touches, and points join on ``(key, bucket)`` before the exact
    range test, so the work grows with the matches, not with their product.
    Interval columns other than ``key`` keep their names.
    """
    step = bucket_seconds * 1_000_000
    first = F.floor(F.unix_micros(F.col(start)) / step).cast("bigint")
    last = F.floor((F.unix_micros(F.col(end)) - 1) / step).cast("bigint")
    spread = intervals.filter(F.col(end) > F.col(start)).withColumn("_bucket", F.explode(F.sequence(first, last)))
    probes = points.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / step).cast("bigint"))
    joined = probes.join(spread, on=[key, "_bucket"], how="inner")
    return joined.filter((F.col(ts) >= F.col(start)) & (F.col(ts) < F.col(end))).drop("_bucket")
