"""Approximate top-k per group from bounded-memory counts.

Spark's ``approx_top_k`` keeps a frequent-items sketch per group: combined
before the shuffle, merged after it, and never larger than its number of
tracked items.  It leaves out items whose count is within its error, so
groups with very many different and no frequent items are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwatch.operators.windows import top_k
from logwatch.sources.store import run_dir, write_table

#: Items a group's sketch tracks at most; a count is off by about 3.5 / this of the group's rows, or less.
DEFAULT_CAPACITY = 10_000


def approx_top_k(rows: DataFrame, group: str, key: str, k: int = 2, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """``group, rank, key, cnt`` for the ``k`` largest estimated counts per group.

    Ranks follow the estimated count descending, ties by ``key`` ascending.
    Groups for which the sketch names fewer than ``k`` items are counted
    exactly, so each group has ``k`` rows, or one for each of its items.
    """
    if capacity < k:
        raise ValueError("capacity must be at least k")
    asked = min(capacity, k + 100)  # some more, so that ties for the last place go by key
    found = rows.groupBy(group).agg(F.call_function("approx_top_k", F.col(f"`{key}`"), F.lit(asked), F.lit(capacity)).alias("top"))
    ranked = F.array_sort(F.transform("top", lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("item"))))
    found = found.select(group, F.slice(ranked, 1, k).alias("top"))
    found = write_table(found, run_dir(rows.sparkSession, "approx_top_k"))  # read twice below; its size decides how the rows are joined
    placed = found.filter(F.size("top") >= k).select(group, F.posexplode("top"))
    placed = placed.select(group, (F.col("pos") + 1).alias("rank"), F.col("col.item").alias(key), (-F.col("col.less")).alias("cnt"))
    short = found.filter(F.size("top") < k).select(group)
    counts = rows.join(short, group, "left_semi").groupBy(group, key).agg(F.count("*").alias("cnt"))
    return placed.unionByName(top_k(counts, key, k, by=group))


def sliding_window_ends(ts: str, size_seconds: int, slide_seconds: int) -> Column:
    """Array of the ends of every ``[s, s + size)`` window (``s`` a multiple of ``slide``) holding ``ts``."""
    if size_seconds % slide_seconds:
        raise ValueError("size must be a multiple of slide")
    slide = slide_seconds * 1_000_000
    first_start = F.floor(F.unix_micros(F.col(ts)) / slide).cast("bigint") * slide
    ends = [
        F.timestamp_micros(first_start - i * slide + size_seconds * 1_000_000) for i in range(size_seconds // slide_seconds)
    ]
    return F.array(*ends)
