"""What visitors do: their sessions, their paths, and what followed a guessed password."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.operators import patterns as pat
from logwatch.operators import serving as srv
from logwatch.operators import streaks as st
from logwatch.operators import visits as vis
from logwatch.plans.logins import LOGIN_WARNINGS_SQL, accepted_logins, warnings_of
from logwatch.plans.sqlparts import REQUEST_PARSE_SQL
from logwatch.plans.trending import accepted_requests
from logwatch.sources.store import materialize


def user_request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions, split at gaps of over 30 minutes, with their requests and distinct pages."""
    return vis.sessions(accepted_requests(spark, data_dir, ["ts", "user_id", "req_uri"]))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page is followed by each other one; a visitor is a user id with an address."""
    return vis.transitions(accepted_requests(spark, data_dir, ["ts", "user_id", "ip", "req_uri"]), ["user_id", "ip"])


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which entry pages lead to purchases."""
    return vis.landing_pages(accepted_requests(spark, data_dir, ["ts", "user_id", "ip", "req_uri", "event"]), ["user_id", "ip"])


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors search for, and how often a search is the last thing they do."""
    return vis.search_terms(accepted_requests(spark, data_dir, ["ts", "user_id", "ip", "req_uri"]), ["user_id", "ip"])


def takeovers_of(logins: DataFrame, requests: DataFrame) -> DataFrame:
    """Successful logins of users whose previous login completed a failure pattern and still flags them.

    With the unbroken run of failures before, and the visit that followed.
    """
    logins = materialize(logins.select("kpart", "offset", "ts", "user_id", "ip", "outcome"))
    grouped = logins.select(F.lit(0).alias("rule_id"), F.col("user_id").cast("string").alias("group_key"), "*")
    marked = st.mark_streaks(grouped, pat.is_failure())
    # The row that ends a streak comes right after a failure, its group's latest.
    ended = marked.filter(F.col("_end") & (F.col("outcome") == "success")).select(
        "kpart", "offset", "ts", "user_id", "ip",
        (F.col("_fails_before") - F.col("_start._fails_before")).alias("failures"),
        F.col("_last_fail.k0").alias("warning_offset"),
        F.col("_last_fail.k1").alias("warning_kpart"),
    )
    warned = warnings_of(logins).select(F.col("kpart").alias("warning_kpart"), F.col("offset").alias("warning_offset"), "last_fail_ts")
    flagged = F.unix_micros("ts") - F.unix_micros("last_fail_ts") < srv.FLAG_TTL_SECONDS * 1_000_000
    taken = materialize(ended.join(warned, ["warning_kpart", "warning_offset"]).filter(flagged))
    visits = vis.visits_from(taken, requests.withColumn("user_id", F.col("user_id").cast("bigint")))
    return visits.select("kpart", "offset", F.col("ts").alias("login_ts"), "user_id", "ip", "failures", "requests", "last_request_ts")


def account_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose password was probably guessed, with what was done afterwards."""
    return takeovers_of(accepted_logins(spark, data_dir), accepted_requests(spark, data_dir, ["ts", "user_id"]))


USER_REQUEST_SESSIONS_SQL = f"""WITH {REQUEST_PARSE_SQL},
gaps AS (
  SELECT user_id, ts, req_uri, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) AS gap FROM requests_ok
),
numbered AS (
  SELECT *, sum(CASE WHEN gap <= 1800000000 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n
  FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests, count(DISTINCT req_uri) AS pages
FROM numbered GROUP BY user_id, n"""

PAGE_TRANSITIONS_SQL = f"""WITH {REQUEST_PARSE_SQL},
pairs AS (
  SELECT user_id, ip, req_uri AS from_uri, lead(req_uri) OVER w AS to_uri, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS gap
  FROM requests_ok WINDOW w AS (PARTITION BY user_id, ip ORDER BY ts, "offset", kpart)
),
counted AS (
  SELECT from_uri, to_uri, count(*) AS moves, count(DISTINCT (user_id, ip)) AS visitors
  FROM pairs WHERE gap <= 1800000000 GROUP BY ALL
)
SELECT from_uri, to_uri, moves, visitors, moves / sum(moves) OVER (PARTITION BY from_uri) AS share
FROM counted"""

LANDING_PAGE_CONVERSION_SQL = f"""WITH {REQUEST_PARSE_SQL},
gaps AS (
  SELECT *, row_number() OVER w AS n, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap
  FROM requests_ok WINDOW w AS (PARTITION BY user_id, ip ORDER BY ts, "offset", kpart)
),
numbered AS (
  SELECT *, sum(CASE WHEN gap <= 1800000000 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id, ip ORDER BY n) AS visit FROM gaps
),
carts AS (
  SELECT *, max(CASE WHEN event = 'cart' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id, ip, visit ORDER BY n) AS filled FROM numbered
),
visits AS (
  SELECT arg_min(req_uri, n) AS landing_uri, max(filled) AS cart, max(CASE WHEN event = 'buy' THEN filled ELSE 0 END) AS bought
  FROM carts GROUP BY user_id, ip, visit
)
SELECT landing_uri, count(*) AS visits, CAST(sum(cart) AS BIGINT) AS carts, CAST(sum(bought) AS BIGINT) AS purchases, sum(bought) / count(*) AS conversion
FROM visits GROUP BY landing_uri"""

SEARCH_TERM_REPORT_SQL = f"""WITH {REQUEST_PARSE_SQL},
following AS (
  SELECT user_id, ip, split_part(req_uri, '#', 1) AS address, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS gap
  FROM requests_ok WINDOW w AS (PARTITION BY user_id, ip ORDER BY ts, "offset", kpart)
),
sent AS (
  SELECT *, substr(list_filter(string_split(substr(address, strpos(address, '?') + 1), '&'), lambda p: split_part(p, '=', 1) = 'q')[1], 3) AS q
  FROM following WHERE contains(address, '?')
),
decoded AS (
  SELECT *, CASE WHEN NOT contains(regexp_replace(q, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%') THEN TRY(url_decode(replace(q, '+', ' '))) END AS plain FROM sent
),
terms AS (
  SELECT *, trim(regexp_replace(nfc_normalize(lower(coalesce(plain, q))), '\\s+', ' ', 'g')) AS term FROM decoded
)
SELECT term, count(*) AS searches, count(DISTINCT (user_id, ip)) AS visitors, count_if(coalesce(gap > 1800000000, true))::BIGINT AS dead_ends
FROM terms WHERE term <> '' GROUP BY term"""

ACCOUNT_TAKEOVERS_SQL = f"""{LOGIN_WARNINGS_SQL.replace("WITH ", f"WITH {REQUEST_PARSE_SQL},", 1).removesuffix(" SELECT * FROM warnings")},
before AS (
  SELECT *, lag(kpart) OVER w AS p, lag("offset") OVER w AS o, row_number() OVER w AS n
  FROM logins_ok WINDOW w AS (PARTITION BY user_id ORDER BY ts, "offset", kpart)
),
runs AS (
  SELECT *, n - 1 - coalesce(max(CASE WHEN outcome IS DISTINCT FROM 'fail' THEN n END) OVER (
    PARTITION BY user_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failures
  FROM before
),
taken AS (
  SELECT r.kpart, r."offset", r.ts AS login_ts, r.user_id, r.ip, r.failures
  FROM runs r JOIN warnings w ON r.p = w.kpart AND r.o = w."offset"
  WHERE r.outcome = 'success' AND epoch_us(r.ts) - epoch_us(w.last_fail_ts) < 120000000
),
later AS (
  SELECT t.kpart, t."offset", q.ts,
         epoch_us(q.ts) - epoch_us(coalesce(lag(q.ts) OVER (PARTITION BY t.kpart, t."offset" ORDER BY q.ts), t.login_ts)) AS gap
  FROM taken t JOIN requests_ok q ON CAST(q.user_id AS BIGINT) = t.user_id AND q.ts >= t.login_ts
),
visit AS (
  SELECT kpart, "offset", ts, max(gap) OVER (PARTITION BY kpart, "offset" ORDER BY ts) AS widest FROM later
)
SELECT t.*, count(v.ts) AS requests, max(v.ts) AS last_request_ts
FROM taken t LEFT JOIN visit v ON v.kpart = t.kpart AND v."offset" = t."offset" AND v.widest <= 1800000000
GROUP BY ALL"""
