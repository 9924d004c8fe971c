"""Serving-store jobs: the store after the batch jobs have published."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logwatch.operators import serving as srv
from logwatch.plans.logins import FLAG_AS_OF, FLAGGED_USERS_SQL, accepted_logins, warnings_of
from logwatch.plans.trending import HOT_PAGES_SQL, accepted_requests, hot_page_lists
from logwatch.sources.store import run_dir, write_table
from logwatch.sources.topics import read_kv_dump

MERGE_AS_OF = "2026-03-03 00:00:00+00:00"


def merged_store(spark: SparkSession, data_dir: str, as_of: str = MERGE_AS_OF) -> DataFrame:
    """The merged store as a DataFrame (not written)."""
    lists = hot_page_lists(accepted_requests(spark, data_dir, ["ts", "req_uri"]))
    flags = srv.flagged_users(warnings_of(accepted_logins(spark, data_dir)), as_of)
    return srv.merge_store(read_kv_dump(spark, data_dir), lists, flags, as_of)


def kv_store_merge(spark: SparkSession, data_dir: str, as_of: str = MERGE_AS_OF) -> DataFrame:
    """The serving store after the batch jobs, written as a table.

    The result depends only on the inputs and ``as_of``, and is written with
    overwrite, so running the merge again gives the same store.
    """
    return write_table(merged_store(spark, data_dir, as_of), os.path.join(run_dir(spark, "kv_store_merge"), "store"))


def _kv_merge_sql(as_of: str) -> str:
    flags = FLAGGED_USERS_SQL.replace(FLAG_AS_OF, as_of)
    hot = HOT_PAGES_SQL
    return f"""
WITH flags AS ({flags}),
lists AS ({hot}),
hot AS (
  SELECT 'hoturl' AS key, arg_max(hot_list, window_end) AS value, NULL::TIMESTAMPTZ AS expires_at
  FROM lists WHERE window_end <= TIMESTAMPTZ '{as_of}' HAVING count(*) > 0
),
upserts AS (SELECT key, value, expires_at FROM hot UNION ALL SELECT key, value, expires_at FROM flags),
kept AS (SELECT key, value, expires_at FROM kv_dump WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '{as_of}')
SELECT * FROM kept WHERE key NOT IN (SELECT key FROM upserts) UNION ALL SELECT * FROM upserts"""


KV_STORE_MERGE_SQL = _kv_merge_sql(MERGE_AS_OF)
