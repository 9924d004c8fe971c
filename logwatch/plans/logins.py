"""Login-pattern jobs: warnings, matches, and the flagged-user keys they set."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.functions.time import add_seconds, floor_time
from logwatch.operators import campaigns as camp
from logwatch.operators import ingest as ing
from logwatch.operators import patterns as pat
from logwatch.operators import serving as srv
from logwatch.operators.joins import interval_join
from logwatch.plans.sqlparts import LOGIN_PARSE_SQL, REQUEST_PARSE_SQL, floor_ts
from logwatch.sources.store import KeyValueTable, run_dir, write_table
from logwatch.sources.topics import LOGIN_TOPIC, REQUEST_TOPIC, read_topic

PATTERN_N, PATTERN_WITHIN_S = 3, 30
FLAG_AS_OF = "2026-03-02 12:00:00+00:00"


def accepted_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.logins(read_topic(spark, data_dir, LOGIN_TOPIC))


def warnings_of(logins: DataFrame) -> DataFrame:
    return pat.pattern_warnings(pat.login_failure_matches(logins, PATTERN_N, PATTERN_WITHIN_S))


def run_login_warnings(spark: SparkSession, msgs: DataFrame, out_dir: str) -> DataFrame:
    """The batch login-pattern job.

    Writes the quarantine (``out_dir/rejects``), the warnings
    (``out_dir/warnings``) and, in the serving table ``out_dir/serving``, a
    key ``logfail<user_id> = yes`` per warned user expiring 120 s after that
    user's latest warning.  Returns the warnings table.
    """
    parsed = ing.parsed_once(ing.parse_logins(msgs), ing.LOGIN_COLUMNS)
    write_table(ing.rejected(parsed), os.path.join(out_dir, "rejects"))
    warns = write_table(warnings_of(ing.accepted(parsed, ing.LOGIN_COLUMNS)), os.path.join(out_dir, "warnings"))
    latest = warns.groupBy("user_id").agg(F.max("last_fail_ts").alias("last"))
    flags = latest.select(
        F.concat(F.lit(srv.FLAG_PREFIX), F.col("user_id").cast("string")).alias("key"),
        F.lit(srv.FLAG_VALUE).alias("value"),
        add_seconds(F.col("last"), srv.FLAG_TTL_SECONDS).alias("expires_at"),
    )
    KeyValueTable(spark, os.path.join(out_dir, "serving")).upsert(flags, batch="replay", version="expires_at")
    return warns


def login_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch replay of the login-pattern job: one warning per match."""
    return run_login_warnings(spark, read_topic(spark, data_dir, LOGIN_TOPIC), run_dir(spark, "login_warnings"))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login warnings grouped into attacks; also writes which campaign each warning belongs to."""
    named = camp.warning_campaigns(warnings_of(accepted_logins(spark, data_dir)))
    return camp.campaigns(write_table(named, os.path.join(run_dir(spark, "attack_campaigns"), "warnings")))


def consecutive_failure_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of the login pattern with all three events."""
    m = pat.login_failure_matches(accepted_logins(spark, data_dir), PATTERN_N, PATTERN_WITHIN_S, carry=["ts", "ip"])
    return m.select(
        "user_id",
        F.col("ts_back2").alias("first_ts"),
        F.col("ts_back1").alias("second_ts"),
        F.col("ts").alias("third_ts"),
        F.col("ip_back2").alias("first_ip"),
        F.col("ip").alias("third_ip"),
        F.col("kpart").alias("third_kpart"),
        F.col("offset").alias("third_offset"),
    )


def ip_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login pattern keyed by client address, whatever the accounts."""
    m = pat.consecutive_matches(
        accepted_logins(spark, data_dir),
        "ip",
        pat.is_failure(),
        PATTERN_N,
        PATTERN_WITHIN_S,
        tiebreak=["offset", "kpart"],
        carry=["user_id"],
    )
    users = F.array("user_id_back2", "user_id_back1", "user_id")
    return m.select(
        "ip",
        F.col("ts").alias("last_fail_ts"),
        "user_id",
        F.size(F.array_distinct(users)).cast("int").alias("distinct_users"),
        "kpart",
        "offset",
    )


def login_warnings_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login pattern matched in arrival order against arrival time."""
    m = pat.consecutive_matches(
        accepted_logins(spark, data_dir),
        "user_id",
        pat.is_failure(),
        PATTERN_N,
        PATTERN_WITHIN_S,
        ts="record_ts",
        tiebreak=["kpart", "offset"],
    )
    return m.select(
        "user_id",
        F.col("ip").alias("fail_ip"),
        F.col("ts").alias("last_fail_ts"),
        F.col("record_ts").alias("arrival_ts"),
        F.lit(pat.WARNING_MSG).alias("msg"),
        "kpart",
        "offset",
    )


def flagged_users(spark: SparkSession, data_dir: str, as_of: str = FLAG_AS_OF) -> DataFrame:
    """Users whose flag is live at ``as_of``, upserted into a serving table."""
    flags = srv.flagged_users(warnings_of(accepted_logins(spark, data_dir)), as_of)
    out = run_dir(spark, "flagged_users")
    flags = write_table(flags, os.path.join(out, "flags"))
    KeyValueTable(spark, os.path.join(out, "serving")).upsert(flags, batch="replay", version="expires_at")
    return flags


def flagged_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history of each user's merged flag intervals."""
    return srv.flagged_intervals(warnings_of(accepted_logins(spark, data_dir)))


def flagged_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests made while their user was flagged."""
    intervals = srv.flagged_intervals(warnings_of(accepted_logins(spark, data_dir))).select("user_id", "flag_from", "flag_to")
    reqs = ing.requests(read_topic(spark, data_dir, REQUEST_TOPIC), columns=["ts", "user_id", "req_uri"]).select(
        "kpart", "offset", "ts", F.col("user_id").cast("bigint").alias("user_id"), "req_uri"
    )
    hits = interval_join(reqs, intervals, "user_id", "ts", "flag_from", "flag_to")
    return hits.select("kpart", "offset", "ts", "user_id", "req_uri", "flag_from")


def login_outcomes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins per hour of event time and outcome exactly as sent, with distinct users and addresses.

    Shows the volume of guessing and of outcomes the pattern does not count
    as failures (``FAIL``, ``fail `` and the like).
    """
    rows = ing.logins(read_topic(spark, data_dir, LOGIN_TOPIC), ["ts", "user_id", "ip", "outcome"])
    return rows.groupBy(floor_time(F.col("ts"), 3600).alias("hour"), "outcome").agg(
        F.count(F.lit(1)).alias("logins"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("ip").alias("ips"),
    )


def ip_failure_rate_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client address and hour: attempts, failures, distinct accounts and failure share.

    An address failing against many accounts is the case the address-keyed
    rules are tuned for; one failing against one account is a forgotten
    password.
    """
    rows = ing.logins(read_topic(spark, data_dir, LOGIN_TOPIC), ["ts", "user_id", "ip", "outcome"])
    per = rows.groupBy("ip", floor_time(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(pat.is_failure(), 1)).alias("failures"),
        F.countDistinct("user_id").alias("users"),
    )
    return per.withColumn("failure_share", (F.col("failures") / F.col("attempts")).cast("double"))


_MATCHES_SQL = f"""
WITH {LOGIN_PARSE_SQL},
o AS (
  SELECT *, lag(outcome, 1) OVER w AS o1, lag(outcome, 2) OVER w AS o2, lag(ts, 1) OVER w AS t1,
         lag(ts, 2) OVER w AS t2, lag(ip, 2) OVER w AS ip2
  FROM logins_ok WINDOW w AS (PARTITION BY user_id ORDER BY ts, "offset", kpart)
),
matches AS (
  SELECT * FROM o WHERE outcome = 'fail' AND o1 = 'fail' AND o2 = 'fail' AND epoch_us(ts) - epoch_us(t2) < 30000000
),
warnings AS (
  SELECT user_id, ip AS fail_ip, ts AS last_fail_ts, '{pat.WARNING_MSG}' AS msg, kpart, "offset" FROM matches
)"""

LOGIN_WARNINGS_SQL = f"{_MATCHES_SQL} SELECT * FROM warnings"

CONSECUTIVE_FAILURE_MATCHES_SQL = (
    f"{_MATCHES_SQL} SELECT user_id, t2 AS first_ts, t1 AS second_ts, ts AS third_ts, ip2 AS first_ip, "
    "ip AS third_ip, kpart AS third_kpart, \"offset\" AS third_offset FROM matches"
)

IP_FAILURE_RUNS_SQL = f"""
WITH {LOGIN_PARSE_SQL},
o AS (
  SELECT *, lag(outcome, 1) OVER w AS o1, lag(outcome, 2) OVER w AS o2, lag(ts, 2) OVER w AS t2,
         lag(user_id, 1) OVER w AS u1, lag(user_id, 2) OVER w AS u2
  FROM logins_ok WINDOW w AS (PARTITION BY ip ORDER BY ts, "offset", kpart)
)
SELECT ip, ts AS last_fail_ts, user_id, CAST(len(list_distinct([u2, u1, user_id])) AS INTEGER) AS distinct_users,
       kpart, "offset"
FROM o WHERE outcome = 'fail' AND o1 = 'fail' AND o2 = 'fail' AND epoch_us(ts) - epoch_us(t2) < 30000000"""

LOGIN_WARNINGS_ARRIVAL_TIME_SQL = f"""
WITH {LOGIN_PARSE_SQL},
o AS (
  SELECT *, lag(outcome, 1) OVER w AS o1, lag(outcome, 2) OVER w AS o2, lag(record_ts, 2) OVER w AS r2
  FROM logins_ok WINDOW w AS (PARTITION BY user_id ORDER BY record_ts, kpart, "offset")
)
SELECT user_id, ip AS fail_ip, ts AS last_fail_ts, record_ts AS arrival_ts, '{pat.WARNING_MSG}' AS msg, kpart, "offset"
FROM o WHERE outcome = 'fail' AND o1 = 'fail' AND o2 = 'fail' AND epoch_us(record_ts) - epoch_us(r2) < 30000000"""

FLAGGED_USERS_SQL = f"""{_MATCHES_SQL},
latest AS (
  SELECT user_id, max(last_fail_ts) + INTERVAL 120 SECOND AS expires_at FROM warnings
  WHERE last_fail_ts <= TIMESTAMPTZ '{FLAG_AS_OF}' GROUP BY user_id
)
SELECT 'logfail' || CAST(user_id AS VARCHAR) AS key, user_id, 'yes' AS value, expires_at FROM latest
WHERE expires_at > TIMESTAMPTZ '{FLAG_AS_OF}'"""

_INTERVALS_SQL = f"""{_MATCHES_SQL},
gaps AS (
  SELECT user_id, last_fail_ts AS t,
    CASE WHEN lag(last_fail_ts) OVER (PARTITION BY user_id ORDER BY last_fail_ts, kpart, "offset") IS NULL
           OR epoch_us(last_fail_ts) - epoch_us(lag(last_fail_ts) OVER (PARTITION BY user_id ORDER BY last_fail_ts, kpart, "offset")) > 120000000
         THEN 1 ELSE 0 END AS opens,
    kpart, "offset"
  FROM warnings
),
islands AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t, kpart, "offset" ROWS UNBOUNDED PRECEDING) AS island FROM gaps
),
intervals AS (
  SELECT user_id, min(t) AS flag_from, max(t) + INTERVAL 120 SECOND AS flag_to, count(*) AS warnings
  FROM islands GROUP BY user_id, island
)"""

FLAGGED_INTERVALS_SQL = f"{_INTERVALS_SQL} SELECT * FROM intervals"

FLAGGED_USER_REQUESTS_SQL = (
    _INTERVALS_SQL.replace("WITH ", f"WITH {REQUEST_PARSE_SQL},", 1)
    + """
SELECT r.kpart, r."offset", r.ts, CAST(r.user_id AS BIGINT) AS user_id, r.req_uri, i.flag_from
FROM requests_ok r JOIN intervals i ON CAST(r.user_id AS BIGINT) = i.user_id AND r.ts >= i.flag_from AND r.ts < i.flag_to"""
)

LOGIN_OUTCOMES_PER_HOUR_SQL = (
    f"WITH {LOGIN_PARSE_SQL} SELECT {floor_ts('ts', 3600)} AS hour, outcome, count(*) AS logins, "
    "count(DISTINCT user_id) AS users, count(DISTINCT ip) AS ips FROM logins_ok GROUP BY ALL"
)

IP_FAILURE_RATE_PER_HOUR_SQL = (
    f"WITH {LOGIN_PARSE_SQL} SELECT ip, {floor_ts('ts', 3600)} AS hour, count(*) AS attempts, "
    "count(*) FILTER (WHERE outcome = 'fail') AS failures, count(DISTINCT user_id) AS users, "
    "(count(*) FILTER (WHERE outcome = 'fail')) / count(*) AS failure_share FROM logins_ok GROUP BY ALL"
)
