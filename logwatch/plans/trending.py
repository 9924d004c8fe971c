"""Hot-pages jobs: sliding-window counts, rankings and the published hot list."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.functions.time import floor_time
from logwatch.operators import heavy_hitters as hh
from logwatch.operators import ingest as ing
from logwatch.operators import serving as srv
from logwatch.operators import windows as win
from logwatch.plans.sqlparts import (
    LOGIN_PARSE_SQL,
    REQUEST_PARSE_SQL,
    counts_sql,
    floor_ts,
    hot_list_sql,
    ranked_sql,
    window_sql,
)
from logwatch.sources.store import KeyValueTable, run_dir, write_table
from logwatch.sources.topics import LOGIN_TOPIC, REQUEST_TOPIC, read_topic

HOT_SIZE, HOT_SLIDE, HOT_K = "10 seconds", "5 seconds", 2


def accepted_requests(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return ing.requests(read_topic(spark, data_dir, REQUEST_TOPIC), columns=columns)


def url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per URI in every 10 s window sliding by 5 s."""
    return win.window_counts(accepted_requests(spark, data_dir, ["ts", "req_uri"]), "req_uri", HOT_SIZE, HOT_SLIDE)


def top_urls_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most requested URIs of every window, with rank and count."""
    return win.ranked_counts(url_window_counts(spark, data_dir), "req_uri", HOT_K)


def hot_page_lists(requests: DataFrame) -> DataFrame:
    return win.hot_pages(requests, HOT_SIZE, HOT_SLIDE, HOT_K)


def run_hot_pages(spark: SparkSession, msgs: DataFrame, out_dir: str) -> DataFrame:
    """The batch hot-pages job.

    Parses request messages, writes the quarantine to ``out_dir/rejects``,
    writes every window's hot list to ``out_dir/hot_lists`` and publishes the
    latest list under ``hoturl`` (no expiry) in the serving table at
    ``out_dir/serving``.  Returns the hot-list table.
    """
    parsed = ing.parsed_once(ing.parse_requests(msgs), ["ts", "req_uri"])
    write_table(ing.rejected(parsed), os.path.join(out_dir, "rejects"))
    lists = write_table(hot_page_lists(ing.accepted(parsed, ["ts", "req_uri"])), os.path.join(out_dir, "hot_lists"))
    latest = srv.latest_hot_list(lists).select("key", "value", F.lit(None).cast("timestamp").alias("expires_at"), "window_end")
    KeyValueTable(spark, os.path.join(out_dir, "serving")).upsert(latest, batch="replay", version="window_end")
    return lists


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch replay of the hot-pages job: ``window_end, hot_list``."""
    return run_hot_pages(spark, read_topic(spark, data_dir, REQUEST_TOPIC), run_dir(spark, "hot_pages"))


def latest_hot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of ``hoturl`` after the replay, written to a serving table."""
    out = run_dir(spark, "latest_hot_list")
    latest = srv.latest_hot_list(hot_page_lists(accepted_requests(spark, data_dir, ["ts", "req_uri"])))
    latest = write_table(latest, os.path.join(out, "latest"))
    store = KeyValueTable(spark, os.path.join(out, "serving"))
    store.upsert(latest.select("key", "value", F.lit(None).cast("timestamp").alias("expires_at"), "window_end"), "replay", "window_end")
    return latest


def hot_list_serving_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each published hot list was live."""
    return srv.hot_list_history(hot_page_lists(accepted_requests(spark, data_dir, ["ts", "req_uri"])))


def tumbling_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per URI per minute."""
    counts = win.tumbling_counts(accepted_requests(spark, data_dir, ["ts", "req_uri"]), "req_uri", "1 minute")
    return counts.select("window_start", "req_uri", "cnt")


def top_ips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two busiest client addresses of every 10 s window sliding by 5 s."""
    counts = win.window_counts(accepted_requests(spark, data_dir, ["ts", "ip"]), "ip", HOT_SIZE, HOT_SLIDE)
    return win.ranked_counts(counts, "ip", HOT_K)


def event_mix_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per event type per minute."""
    reqs = accepted_requests(spark, data_dir, ["ts", "event"])
    return reqs.groupBy(floor_time(F.col("ts"), 60).alias("minute"), "event").agg(F.count(F.lit(1)).alias("cnt"))


def hot_pages_hourly_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested URIs of every 1 h window sliding by 30 min."""
    counts = win.window_counts(accepted_requests(spark, data_dir, ["ts", "req_uri"]), "req_uri", "1 hour", "30 minutes")
    return win.ranked_counts(counts, "req_uri", 10)


def surging_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minute, the two pages whose last 10 minutes are furthest above their average of 24 hours."""
    return win.surging(accepted_requests(spark, data_dir, ["ts", "req_uri"]), "req_uri")


def top_failing_ips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with the most failed logins in every 10 s window sliding by 5 s."""
    logins = ing.logins(read_topic(spark, data_dir, LOGIN_TOPIC), ["ts", "ip", "outcome"])
    fails = logins.filter(F.col("outcome") == "fail")
    counts = win.window_counts(fails, "ip", HOT_SIZE, HOT_SLIDE, count_name="failures")
    return win.ranked_counts(counts, "ip", HOT_K, "failures")


def hot_pages_per_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-pages ranking of every event type separately: ``window_end, event, hot_list``.

    Shows which pages are viewed, clicked or logged into most, where the
    overall list mixes them.  Windows and ranking are those of the hot-pages
    job, with the event type as a second grouping key.
    """
    reqs = accepted_requests(spark, data_dir, ["ts", "event", "req_uri"])
    counts = win.window_counts(reqs, ["event", "req_uri"], HOT_SIZE, HOT_SLIDE)
    ranked = win.top_k(counts, "req_uri", HOT_K, by=["window_end", "event"])
    return win.hot_lists(ranked, "req_uri", by=["window_end", "event"])


def hot_pages_approx(spark: SparkSession, data_dir: str, capacity: int = hh.DEFAULT_CAPACITY) -> DataFrame:
    """Top two URIs per 10 s window sliding by 5 s from bounded-memory counts.

    ``capacity`` bounds the URIs tracked per window; counts are exact while a
    window has fewer, and else off by a small part of its requests.
    """
    reqs = accepted_requests(spark, data_dir, ["ts", "req_uri"])
    rows = reqs.select(F.explode(hh.sliding_window_ends("ts", 10, 5)).alias("window_end"), "req_uri")
    return hh.approx_top_k(rows, "window_end", "req_uri", HOT_K, capacity)


URL_WINDOW_COUNTS_SQL = f"WITH {REQUEST_PARSE_SQL} {counts_sql('requests_ok', 'req_uri', 10, 5)}"

TOP_URLS_PER_WINDOW_SQL = f"WITH {REQUEST_PARSE_SQL} {ranked_sql(counts_sql('requests_ok', 'req_uri', 10, 5), 'req_uri', 2)}"

HOT_PAGES_SQL = (
    f"WITH {REQUEST_PARSE_SQL} "
    f"{hot_list_sql(ranked_sql(counts_sql('requests_ok', 'req_uri', 10, 5), 'req_uri', 2))}"
)

LATEST_HOT_LIST_SQL = (
    f"WITH {REQUEST_PARSE_SQL}, lists AS ({hot_list_sql(ranked_sql(counts_sql('requests_ok', 'req_uri', 10, 5), 'req_uri', 2))}) "
    "SELECT 'hoturl' AS key, window_end, hot_list AS value FROM lists ORDER BY window_end DESC LIMIT 1"
)

HOT_LIST_SERVING_HISTORY_SQL = (
    f"WITH {REQUEST_PARSE_SQL}, lists AS ({hot_list_sql(ranked_sql(counts_sql('requests_ok', 'req_uri', 10, 5), 'req_uri', 2))}) "
    "SELECT window_end, hot_list, window_end AS live_from, lead(window_end) OVER (ORDER BY window_end) AS live_to FROM lists"
)

TUMBLING_URL_COUNTS_SQL = (
    f"WITH {REQUEST_PARSE_SQL} SELECT window_start, req_uri, cnt FROM ({counts_sql('requests_ok', 'req_uri', 60, 60)})"
)

TOP_IPS_PER_WINDOW_SQL = f"WITH {REQUEST_PARSE_SQL} {ranked_sql(counts_sql('requests_ok', 'ip', 10, 5), 'ip', 2)}"

EVENT_MIX_PER_MINUTE_SQL = (
    f"WITH {REQUEST_PARSE_SQL} SELECT {floor_ts('ts', 60)} AS minute, event, count(*) AS cnt FROM requests_ok GROUP BY ALL"
)

HOT_PAGES_HOURLY_TOP10_SQL = (
    f"WITH {REQUEST_PARSE_SQL} {ranked_sql(counts_sql('requests_ok', 'req_uri', 3600, 1800), 'req_uri', 10)}"
)

TOP_FAILING_IPS_PER_WINDOW_SQL = (
    f"WITH {LOGIN_PARSE_SQL} "
    f"{ranked_sql(counts_sql('logins_ok', 'ip', 10, 5, 'failures', extra_where="outcome = 'fail'"), 'ip', 2, 'failures')}"
)

HOT_PAGES_PER_EVENT_TYPE_SQL = f"""WITH {REQUEST_PARSE_SQL},
w AS {window_sql("requests_ok", "event, req_uri", 10, 5)},
c AS (SELECT window_end, event, req_uri, count(*) AS cnt FROM w GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end, event ORDER BY cnt DESC, req_uri ASC NULLS FIRST) AS rank FROM c
)
SELECT window_end, event, string_agg(req_uri || '#-#', '' ORDER BY rank) AS hot_list FROM r WHERE rank <= 2 GROUP BY ALL"""

SURGING_PAGES_SQL = f"""
WITH {REQUEST_PARSE_SQL},
per_minute AS (SELECT req_uri, floor(epoch_us(ts) / 60000000)::BIGINT AS minute, count(*) AS n FROM requests_ok GROUP BY ALL),
ends AS (SELECT DISTINCT req_uri, minute + i AS e FROM per_minute, range(1, 11) t(i)),
counted AS (
  SELECT req_uri, e, sum(n) FILTER (minute >= e - 10)::BIGINT AS recent, sum(n)::BIGINT AS day
  FROM ends JOIN per_minute USING (req_uri) WHERE minute < e AND minute >= e - 1440 GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY 144 * recent - day DESC, req_uri) AS rank FROM counted WHERE 144 * recent > day
)
SELECT timezone('UTC', make_timestamp(e * 60000000)) AS window_end, rank::INTEGER AS rank, req_uri, recent, day, recent - day / 144 AS excess
FROM ranked WHERE rank <= 2
"""
