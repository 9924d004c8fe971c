"""Physical plans: what Spark runs for the main jobs."""

from __future__ import annotations

import re

from logwatch.plans import logins, trending


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_pages_plan(spark, small_dir):
    df = trending.hot_page_lists(trending.accepted_requests(spark, small_dir, ["ts", "req_uri"]))
    text = _plan(df)
    assert "WindowGroupLimit" in text
    assert "ReadSchema: struct<kpart:int,offset:bigint,value:string>" in text
    assert "SortAggregate" not in text
