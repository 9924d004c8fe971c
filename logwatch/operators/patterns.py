"""The consecutive-failure pattern: ``n`` adjacent failures of one key within a span.

A match ends at row ``r`` when ``r`` and the ``n - 1`` rows just before it
(same key, in time order) all fail and ``ts(r) - ts(first) < within``.  Any
other row of that key breaks the run; rows of other keys never do.  Matches
overlap, so four quick failures give two matches.

Scale: instead of one window per key (which puts a hot account or a proxy
address on one task), every key's timeline is cut into time buckets.  A row
also goes, as a halo copy, to the next bucket when it lies within ``within``
of that bucket's start.  The predecessors of any row that can still complete
a match are then in its own bucket, so each (key, bucket) is matched
independently.  With buckets of at least ``4 * within`` the halo adds under
a quarter of the rows (5 % for 30 s spans and the default 10-minute buckets).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WARNING_MSG = "登陆失败次数过多"  # the original warning text: "too many login failures"


def consecutive_matches(
    df: DataFrame,
    key: str,
    is_failure: Column,
    n: int = 3,
    within_seconds: int = 30,
    ts: str = "ts",
    tiebreak: list[str] | None = None,
    carry: list[str] | None = None,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Rows that complete a match, with columns of the ``n - 1`` rows before them.

    ``tiebreak`` orders rows with equal ``ts`` (for example offset and
    partition).  For every column ``c`` in ``carry`` the result has
    ``c_back1 .. c_back{n-1}`` from the rows 1..n-1 places earlier, plus
    ``ts_back{n-1}`` for the first row of the match.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    tiebreak = tiebreak or []
    carry = carry or []
    within_us = within_seconds * 1_000_000
    bucket_us = max(bucket_seconds, 4 * within_seconds, 1) * 1_000_000
    us = F.unix_micros(F.col(ts))
    own = F.floor(us / bucket_us).cast("bigint")
    halo = us >= (own + 1) * bucket_us - within_us
    spread = F.when(halo, F.array(own, own + 1)).otherwise(F.array(own))
    rows = df.withColumn("_fail", F.coalesce(is_failure, F.lit(False))).select("*", F.posexplode(spread).alias("_copy", "_bucket"))

    w = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    back = range(1, n)
    lagged = rows
    for i in back:
        lagged = lagged.withColumn(f"_fail_back{i}", F.lag("_fail", i).over(w))
        for c in carry:
            lagged = lagged.withColumn(f"{c}_back{i}", F.lag(c, i).over(w))
    first_ts = F.lag(ts, n - 1).over(w) if n > 1 else F.col(ts)
    lagged = lagged.withColumn(f"ts_back{n - 1}", first_ts)

    ok = (F.col("_copy") == 0) & F.col("_fail")
    for i in back:
        ok = ok & F.coalesce(F.col(f"_fail_back{i}"), F.lit(False))
    ok = ok & (us - F.unix_micros(F.col(f"ts_back{n - 1}")) < within_us)
    keep = [*df.columns] + [f"{c}_back{i}" for i in back for c in carry if f"{c}_back{i}" != f"ts_back{n - 1}"]
    keep.append(f"ts_back{n - 1}")
    return lagged.filter(ok).select(*dict.fromkeys(keep))


def pattern_warnings(matches: DataFrame, msg: str = WARNING_MSG) -> DataFrame:
    """Project matches of logins to warnings: user, address and time of the last failure."""
    return matches.select(
        "user_id",
        F.col("ip").alias("fail_ip"),
        F.col("ts").alias("last_fail_ts"),
        F.lit(msg).alias("msg"),
        "kpart",
        "offset",
    )


def is_failure(outcome: str = "outcome", value: str = "fail") -> Column:
    """Exact, case-sensitive failure test; other rows stay so that they break runs."""
    return F.col(outcome).eqNullSafe(value)


def login_failure_matches(logins: DataFrame, n: int = 3, within_seconds: int = 30, **kw) -> DataFrame:
    """Matches of the login pattern per user, ordered by ``(ts, offset, kpart)``."""
    return consecutive_matches(logins, "user_id", is_failure(), n, within_seconds, tiebreak=["offset", "kpart"], **kw)
