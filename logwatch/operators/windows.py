"""Sliding-window counts and per-window rankings (the hot-pages stages).

Windows are half-open ``[s, s + size)`` for every ``s`` that is a multiple of
``slide`` since the epoch, as Spark's ``window`` assigns them.  A count runs
as a partial aggregate before the shuffle, so the shuffle carries at most
one row per (task, window, key).  A ranking runs as a
``row_number() <= k`` filter, which Spark plans as ``WindowGroupLimit`` on
both sides of the shuffle, so a window with millions of keys sends only
``k`` rows per task to its ranking task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwatch.functions.time import seconds

HOT_LIST_SEP = "#-#"


def _names(cols: str | list[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def window_counts(
    df: DataFrame,
    key: str | list[str],
    size: str = "10 seconds",
    slide: str = "5 seconds",
    ts: str = "ts",
    count_name: str = "cnt",
) -> DataFrame:
    """Rows per (window, ``key``): ``window_start, window_end, *key, cnt``.

    ``key`` is one column or several.  Each row is counted in every window
    that holds it (``size / slide`` of them).  Windows without rows give
    nothing.
    """
    keys = _names(key)
    w = F.window(ts, size, slide) if size != slide else F.window(ts, size)
    return (
        df.groupBy(w.alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            count_name,
        )
    )


def window_count_runs(df: DataFrame, key: str | list[str], spans: dict[str, str], slide: str, ts: str = "ts") -> DataFrame:
    """Counts over several long windows at once, for windows that end at each multiple of ``slide``.

    ``spans`` maps a column name to a window size, a multiple of ``slide``.
    Rows are counted once per slide.  A slide's count is added where the first
    window with it ends, and taken off after the last one, so no row is copied
    into ``size / slide`` windows.  One row stands for successive windows of a
    key with the same counts: those that end at slide ``first`` up to, but
    without, ``until`` (numbered from the epoch).  Runs without any row are
    left out.  A key has a few rows per slide, however many requests it has.
    """
    keys, step = _names(key), seconds(slide)
    if any(seconds(size) % step for size in spans.values()):
        raise ValueError("each size must be a multiple of slide")
    pane = F.floor(F.unix_micros(ts) / F.lit(step * 1_000_000).cast("decimal(20,0)")).cast("bigint")
    counts = df.groupBy(pane.alias("pane"), *keys).agg(F.count(F.lit(1)).alias("n"))
    nothing = F.lit(0).cast("bigint")

    def change(after: int, by: dict[str, Column]) -> Column:
        return F.struct((F.col("pane") + 1 + after).alias("first"), *[by.get(name, nothing).alias(name) for name in spans])

    changes = [change(0, {name: F.col("n") for name in spans})]
    changes += [change(seconds(size) // step, {name: -F.col("n")}) for name, size in spans.items()]
    changed = counts.select(*keys, F.inline(F.array(*changes))).groupBy(*keys, "first").agg(*[F.sum(name).alias(name) for name in spans])
    order = Window.partitionBy(*keys).orderBy("first")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    runs = changed.select(*keys, "first", F.lead("first").over(order).alias("until"), *[F.sum(name).over(upto).alias(name) for name in spans])
    return runs.filter(F.greatest(*[F.col(name) for name in spans], nothing) > 0)


def each_window(runs: DataFrame, slide: str) -> DataFrame:
    """One row with ``window_end`` for each window of :func:`window_count_runs`."""
    ends = runs.withColumn("_end", F.explode(F.sequence("first", F.col("until") - 1)))
    return ends.withColumn("window_end", F.timestamp_micros(F.col("_end") * (seconds(slide) * 1_000_000))).drop("_end", "first", "until")


def long_window_counts(df: DataFrame, key: str | list[str], size: str, slide: str, ts: str = "ts", count_name: str = "cnt") -> DataFrame:
    """The result of :func:`window_counts`, for windows very much longer than their slide."""
    counts = each_window(window_count_runs(df, key, {count_name: size}, slide, ts), slide)
    begin = F.timestamp_micros(F.unix_micros("window_end") - seconds(size) * 1_000_000)
    return counts.select(begin.alias("window_start"), "window_end", *_names(key), count_name)


def surging(df: DataFrame, key: str, recent: str = "10 minutes", usual: str = "24 hours", slide: str = "1 minute", k: int = 2) -> DataFrame:
    """Per slide, the ``k`` keys furthest above their own average: ``window_end, rank, key, recent, day, excess``.

    ``excess`` is the count of the ``recent`` span less the average count of
    such a span over the ``usual`` one, which includes it.  Only keys above
    their average are ranked; ties go by ``key``.
    """
    parts = seconds(usual) // seconds(recent)
    if parts * seconds(recent) != seconds(usual):
        raise ValueError("usual must be a multiple of recent")
    runs = window_count_runs(df, key, {"recent": recent, "day": usual}, slide)
    above = runs.withColumn("above", F.col("recent") * parts - F.col("day")).filter("above > 0")  # whole numbers, so ties are exact
    ranked = top_k(each_window(above, slide), key, k, "above")
    return ranked.select("window_end", "rank", key, "recent", "day", (F.col("recent") - F.col("day") / parts).alias("excess"))


def top_k(
    counts: DataFrame,
    key: str,
    k: int = 2,
    count_name: str = "cnt",
    by: str | list[str] = "window_end",
) -> DataFrame:
    """The ``k`` largest counts per ``by`` (one or more columns), ties broken by ``key`` ascending.

    Adds ``rank`` (1-based, int).  String keys compare by code point.
    """
    w = Window.partitionBy(*_names(by)).orderBy(F.col(count_name).desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def hot_lists(ranked: DataFrame, key: str = "req_uri", by: str | list[str] = "window_end", sep: str = HOT_LIST_SEP) -> DataFrame:
    """Collapse each window's ranking to one string: keys in rank order, each followed by ``sep``.

    ``ranked`` holds at most ``k`` rows per window, so the collected list is
    bounded; the grouping reuses the ranking's partitioning on ``by``.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(key).alias("item"))))
    return ranked.groupBy(*_names(by)).agg(
        F.array_join(F.transform(entries, lambda e: F.concat(e["item"], F.lit(sep))), "").alias("hot_list")
    )


def hot_pages(
    requests: DataFrame,
    size: str = "10 seconds",
    slide: str = "5 seconds",
    k: int = 2,
    key: str = "req_uri",
) -> DataFrame:
    """``window_end, hot_list`` of the ``k`` most requested URIs of every window."""
    return hot_lists(top_k(window_counts(requests, key, size, slide), key, k), key)


def tumbling_counts(df: DataFrame, key: str, size: str = "1 minute", ts: str = "ts", count_name: str = "cnt") -> DataFrame:
    """Rows per (tumbling window, ``key``); the ``size == slide`` case of :func:`window_counts`."""
    return window_counts(df, key, size, size, ts, count_name)


def ranked_counts(counts: DataFrame, key: str, k: int, count_name: str = "cnt") -> DataFrame:
    """``window_end, rank, key, cnt`` of the top ``k`` per window."""
    return top_k(counts, key, k, count_name).select("window_end", "rank", key, count_name)

