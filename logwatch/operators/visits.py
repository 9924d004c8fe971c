"""Visits: a visitor's requests with no gap longer than half an hour between them.

Anonymous requests share one user id, so a single key may hold a large part of
all rows.  No operator here sorts all rows of a key in one task: sessions are
merged from partial ones, and the walks along a timeline are bucketed prefix
scans (:mod:`logwatch.operators.scan`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwatch.functions.uri import composed, search_term
from logwatch.operators.scan import Prefix, prefix_scan, time_bucket
from logwatch.sources.store import materialize

GAP_SECONDS = 1800
#: Seconds of one visitor's rows that the scans sort together.
SCAN_BUCKET = 300


def long_after(later: Column, earlier: Column, gap_seconds: int) -> Column:
    """Whether ``later`` is more than the gap after ``earlier``, for any two times."""
    return F.coalesce(F.try_subtract(F.unix_micros(later), F.unix_micros(earlier)) > gap_seconds * 1_000_000, F.lit(True))


def _stretch(ts: str, seconds: int) -> Column:
    """Number of the stretch of ``seconds`` that holds a time, exact for any time."""
    us, step = f"unix_micros({ts})", f"{seconds * 1_000_000}L"
    return F.expr(f"({us} - pmod({us}, {step})) div {step}")


def _with_start(stretches: DataFrame, key: list[str], gap_seconds: int) -> DataFrame:
    """``stretches`` of a key, with the ``session_start`` of the session that holds each."""
    in_order = Window.partitionBy(*key).orderBy("part")
    begins = F.when(long_after(F.col("first"), F.lag("last").over(in_order), gap_seconds), F.col("first"))
    return stretches.withColumn("begins", begins).withColumn("session_start", F.max("begins").over(in_order)).drop("begins")


def sessions(requests: DataFrame, key: str = "user_id", page: str = "req_uri", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``key, session_start, session_end, requests, pages`` of every session.

    Two requests within one stretch of ``gap_seconds`` always belong together.
    So the rows are first counted per key, stretch and page; then the
    stretches of a key, of which there are few, are joined to sessions.
    """
    parts = requests.groupBy(key, _stretch("ts", gap_seconds).alias("part"), page)
    parts = materialize(parts.agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")))
    stretches = parts.groupBy(key, "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = _with_start(stretches, [key], gap_seconds).select(key, "part", "session_start")
    whole = parts.join(starts, [key, "part"]).groupBy(key, "session_start", page)
    whole = whole.agg(F.sum("n").alias("n"), F.max("last").alias("last")).groupBy(key, "session_start")
    return whole.agg(F.max("last").alias("session_end"), F.sum("n").alias("requests"), F.count(F.lit(1)).alias("pages"))


def transitions(requests: DataFrame, visitor: list[str], page: str = "req_uri", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``from_uri, to_uri, moves, visitors, share``: how often one page follows another within a visit.

    ``requests`` are ordered by ``ts, offset, kpart``.  ``share`` is the part
    of all moves from a page that leads to this one.
    """
    order = ["ts", "offset", "kpart"]
    following = Prefix("next", F.struct(*order, page), "min")
    rows = prefix_scan(requests, visitor, [F.col(c) for c in order], time_bucket(F.col("ts"), SCAN_BUCKET), [following], descending=True)
    moves = rows.filter(F.col("next").isNotNull() & ~long_after(F.col("next.ts"), F.col("ts"), gap_seconds))
    source, target = "from_uri", "to_uri"
    per_visitor = moves.groupBy(F.col(page).alias(source), F.col(f"next.{page}").alias(target), *visitor).agg(F.count(F.lit(1)).alias("n"))
    pairs = materialize(per_visitor.groupBy(source, target).agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("visitors")))
    total = pairs.groupBy(source).agg(F.sum("moves").alias("total"))
    return pairs.join(total, source).select(source, target, "moves", "visitors", (F.col("moves") / F.col("total")).alias("share"))


def landing_pages(requests: DataFrame, visitor: list[str], page: str = "req_uri", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``landing_uri, visits, carts, purchases, conversion`` of every page that begins a visit.

    A visit counts as a purchase if a ``buy`` comes anywhere after a ``cart``,
    so its first cart and last buy tell.  Both, and the first page, combine
    from stretches of ``gap_seconds``; no task orders all rows of a visitor.
    """
    place = F.struct("ts", "offset", "kpart")
    stretches = requests.groupBy(*visitor, _stretch("ts", gap_seconds).alias("part")).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.min(F.struct("ts", "offset", "kpart", page)).alias("landing"),
        F.min(F.when(F.col("event") == "cart", place)).alias("cart"),
        F.max(F.when(F.col("event") == "buy", place)).alias("buy"),
    )
    visits = _with_start(stretches, visitor, gap_seconds).groupBy(*visitor, "session_start")
    visits = visits.agg(F.min("landing")[page].alias("landing_uri"), F.min("cart").alias("cart"), F.max("buy").alias("buy"))
    pages = visits.groupBy("landing_uri").agg(F.count(F.lit(1)).alias("visits"), F.count("cart").alias("carts"), F.count_if(F.col("buy") > F.col("cart")).alias("purchases"))
    return pages.withColumn("conversion", F.col("purchases") / F.col("visits"))


def search_terms(requests: DataFrame, visitor: list[str], page: str = "req_uri", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``term, searches, visitors, dead_ends`` of every search term, whatever its spelling in the URI.

    A dead end is a search that ends its visit.  Only the last request of a
    stretch of ``gap_seconds`` can do that, so the stretches of a visitor are
    compared and not all requests.
    """
    rows = materialize(requests.select(*visitor, "ts", "offset", "kpart", search_term(F.col(page)).alias("term")))
    searches = rows.filter("term IS NOT NULL").groupBy("term", *visitor).agg(F.count(F.lit(1)).alias("searches"), F.lit(0).cast("bigint").alias("dead_ends"))
    stretches = rows.groupBy(*visitor, _stretch("ts", gap_seconds).alias("part"))
    stretches = stretches.agg(F.min("ts").alias("first"), F.max(F.struct("ts", "offset", "kpart", "term")).alias("end"))
    following = F.lead("first").over(Window.partitionBy(*visitor).orderBy("part"))
    ends = stretches.withColumn("next", following).filter(F.col("end.term").isNotNull() & long_after(F.col("next"), F.col("end.ts"), gap_seconds))
    ends = ends.select(F.col("end.term").alias("term"), *visitor, F.lit(0).cast("bigint").alias("searches"), F.lit(1).cast("bigint").alias("dead_ends"))
    # Accents are composed here, where a visitor's equal searches are one row.
    each = searches.unionByName(ends).withColumn("term", composed("term")).groupBy("term", *visitor)
    each = each.agg(F.sum("searches").alias("searches"), F.sum("dead_ends").alias("dead_ends"))
    return each.groupBy("term").agg(F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("visitors"), F.sum("dead_ends").alias("dead_ends"))


def visits_from(points: DataFrame, requests: DataFrame, key: str = "user_id", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``points`` with ``requests, last_request_ts``: the visit of the same key that begins at each point's ``ts``.

    A visit holds the requests at or after the point, up to the first gap; the
    point counts as the visit's begin, so without a request in time it is
    empty.  Points are told apart by ``kpart, offset``.
    """
    some = requests.join(points.select(key).distinct(), key, "left_semi").select(key, "ts", "kpart", "offset", F.lit(1).alias("kind"))
    # Points go before requests of the same time, which belong to the visit.
    line = materialize(some.unionByName(points.select(key, "ts", "kpart", "offset", F.lit(0).alias("kind"))).withColumn("bucket", time_bucket(F.col("ts"), SCAN_BUCKET)))
    order = [F.col(c) for c in ("ts", "kind", "offset", "kpart")]
    is_request = F.col("kind") == 1
    counted = prefix_scan(line, [key], order, "bucket", [Prefix("upto", F.col("kind").cast("bigint"), "sum", inclusive=True)])
    later = prefix_scan(counted, [key], order, "bucket", [Prefix("next_ts", F.when(is_request, F.col("ts")), "min")], descending=True)
    pause = F.col("next_ts").isNull() | long_after(F.col("next_ts"), F.col("ts"), gap_seconds)
    ends = Prefix("end", F.when(is_request & pause, F.struct("ts", "upto")), "min")
    found = prefix_scan(later.withColumn("pause", pause), [key], order, "bucket", [ends], descending=True)
    visits = found.filter(~is_request).select(
        "kpart",
        "offset",
        F.when(F.col("pause"), 0).otherwise(F.col("end.upto") - F.col("upto")).cast("bigint").alias("requests"),
        F.when(~F.col("pause"), F.col("end.ts")).alias("last_request_ts"),
    )
    return points.join(visits, ["kpart", "offset"])
