"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds(text: str) -> int:
    """Whole seconds of an interval string such as ``"10 seconds"`` or ``"6 hours"``."""
    value, unit = text.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    factor = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    out = float(value) * factor
    if out != int(out):
        raise ValueError(f"interval {text!r} is not a whole number of seconds")
    return int(out)


def floor_time(ts: Column, step_seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``step_seconds`` since the epoch (UTC)."""
    step = step_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step).cast("bigint") * step)


def add_seconds(ts: Column, secs: Column | int) -> Column:
    """``ts`` plus a whole number of seconds, exact to the microsecond."""
    secs = F.lit(secs) if isinstance(secs, int) else secs
    return F.timestamp_micros(F.unix_micros(ts) + secs.cast("bigint") * 1_000_000)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(ts)


def ms_between(later: Column, earlier: Column) -> Column:
    """Milliseconds from ``earlier`` to ``later`` (both truncated to milliseconds)."""
    return F.unix_millis(later) - F.unix_millis(earlier)


def ntz_as_utc(ts: Column) -> Column:
    """Read a zone-less timestamp as a UTC instant, whatever the session zone."""
    return F.to_utc_timestamp(ts.cast("timestamp"), F.current_timezone())
