"""Times at the ends of their range stop no job and lose no alert."""

from __future__ import annotations

import pytest
from topic_rows import topic_frame
from pyspark.sql import functions as F

from logwatch.functions.text import MAX_EPOCH_MS
from logwatch.operators import ingest as ing
from logwatch.operators import windows as win
from logwatch.plans import logins as plogins

REFUSED = [-(2**63), 2**63 - 1, MAX_EPOCH_MS + 1, -MAX_EPOCH_MS - 1]


def _logins(spark, times):
    return topic_frame(spark, [f"{ms},event:login,requestUri:/login,ip:10.0.0.1,username:7,fail" for ms in times])


def test_requests_at_the_limits(spark):
    line = "{},event:view,requestUri:/a,ip:10.0.0.1,userId:7"
    msgs = topic_frame(spark, [line.format(ms) for ms in [*REFUSED, MAX_EPOCH_MS, -MAX_EPOCH_MS, 1000]])
    parsed = ing.parse_requests(msgs)
    assert {(r.offset, r.reason) for r in ing.rejected(parsed).collect()} == {(i, "time") for i in range(4)}
    lists = win.hot_pages(ing.requests(msgs)).select(F.unix_millis("window_end").alias("ms"), "hot_list").collect()
    assert len(lists) == 6 and {r.hot_list for r in lists} == {"/a#-#"}


def test_logins_at_the_limits(spark):
    times = [*REFUSED, *[MAX_EPOCH_MS - i for i in range(3)], *[i - MAX_EPOCH_MS for i in range(3)]]
    assert ing.rejected(ing.parse_logins(_logins(spark, times))).count() == 4
    warnings = plogins.warnings_of(ing.logins(_logins(spark, times)))
    assert warnings.select(F.unix_millis("last_fail_ts")).count() == 2
