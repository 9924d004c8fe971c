"""Ordered prefix aggregates that stay parallel when one key is huge.

Several jobs need, for each row, an aggregate over all earlier rows of its
key in time order: the latest failure before a login, the greatest event
time delivered so far, the number of failures up to a row.  A plain
``Window.partitionBy(key).orderBy(ts)`` sends all rows of a key to one task,
so one hot account, proxy address or global rule group would serialise the
whole job.

``prefix_scan`` splits every key's timeline into time buckets and runs in two
levels, like a parallel prefix sum:

1. a window over ``(key, bucket)`` computes the aggregate inside each bucket;
2. a per-bucket summary (one row per key and bucket, so small) is scanned
   over buckets to carry the aggregate of all earlier buckets;
3. the carry is joined back on ``(key, bucket)`` and combined.

The first level shuffles the rows once by ``(key, bucket)``, and the join
reuses that partitioning.  The summary is aggregated before its shuffle, so
the rows do not move a second time for it.
Supported aggregates are associative: ``max``, ``min`` and ``sum``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Prefix:
    """One prefix aggregate: ``how`` of ``expr`` over earlier rows.

    ``inclusive`` also counts the row itself.  ``how`` is ``max``, ``min`` or
    ``sum``; nulls are ignored, and an empty prefix gives null (``sum``: 0).
    """

    name: str
    expr: Column
    how: str = "max"
    inclusive: bool = False


_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(how: str, local: Column, carry: Column) -> Column:
    if how == "max":
        return F.greatest(local, carry)
    if how == "min":
        return F.least(local, carry)
    return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column | str,
    prefixes: list[Prefix],
    descending: bool = False,
) -> DataFrame:
    """Add one column per :class:`Prefix` to ``df``.

    ``order`` must sort rows of a key totally, and ``bucket`` must be a
    non-decreasing function of it (for example the first order column
    truncated to the hour).  With ``descending=True`` the scan runs from the
    latest row backwards, which gives "following" instead of "preceding".

    ``bucket`` may name an existing column; chained scans that share it
    reuse the first scan's partitioning instead of shuffling again.
    """
    if isinstance(bucket, str):
        b, data = bucket, df
    else:
        b = "_scan_bucket"
        data = df.withColumn(b, bucket)
    ordering = [o.desc() if descending else o.asc() for o in order]
    local_w = Window.partitionBy(*keys, b).orderBy(*ordering)
    running = local_w.rowsBetween(Window.unboundedPreceding, 0)
    before = local_w.rowsBetween(Window.unboundedPreceding, -1)
    for p in prefixes:
        data = data.withColumn(f"_scan_in_{p.name}", p.expr)
    local = data.select(
        "*",
        *[
            _AGG[p.how](F.col(f"_scan_in_{p.name}")).over(running if p.inclusive else before).alias(f"_scan_local_{p.name}")
            for p in prefixes
        ],
    )
    # Not read from the window's output: that would shuffle all rows once more,
    # as the two branches need different columns of them.
    summary = data.groupBy(*keys, b).agg(*[_AGG[p.how](F.col(f"_scan_in_{p.name}")).alias(f"_scan_total_{p.name}") for p in prefixes])
    carry_base = Window.partitionBy(*keys) if keys else Window.partitionBy()
    bucket_order = F.col(b).desc() if descending else F.col(b).asc()
    carry_w = carry_base.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        b,
        *[_AGG[p.how](F.col(f"_scan_total_{p.name}")).over(carry_w).alias(f"_scan_carry_{p.name}") for p in prefixes],
    )
    joined = local.join(carry, on=[*keys, b], how="left")
    return joined.select(
        *df.columns,
        *([] if b in df.columns or isinstance(bucket, str) else []),
        *[_combine(p.how, F.col(f"_scan_local_{p.name}"), F.col(f"_scan_carry_{p.name}")).alias(p.name) for p in prefixes],
    )


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Bucket number of a timestamp: whole ``bucket_seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / (bucket_seconds * 1_000_000)).cast("bigint")
