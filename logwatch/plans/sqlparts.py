"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

The reference SQL restates each query's definition in plain SQL over the raw
tables (registered as views under their table names).  It is test material
only: the jobs themselves are Spark DataFrame plans.
"""

from __future__ import annotations


def split(expr: str, sep: str) -> str:
    """SQL list of fields, empty trailing fields dropped (JVM ``split``)."""
    stripped = f"regexp_replace({expr}, '{sep}+$', '')"
    return f"(CASE WHEN {stripped} = '' THEN []::VARCHAR[] ELSE string_split({stripped}, '{sep}') END)"


def trim(expr: str) -> str:
    """Strip code points up to U+0020 from both ends (JVM ``trim``)."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def is_long(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS BIGINT) IS NOT NULL, false)"


def is_int(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS INTEGER) IS NOT NULL, false)"


def ms_to_ts(expr: str) -> str:
    """Epoch milliseconds to a UTC timestamp."""
    return f"timezone('UTC', make_timestamp(({expr}) * 1000))"


def ts_ms(expr: str) -> str:
    """Epoch milliseconds of a timestamp, truncated."""
    return f"(epoch_us({expr}) // 1000)"


def floor_ts(expr: str, step_seconds: int) -> str:
    """Truncate a timestamp to a multiple of ``step_seconds`` since the epoch."""
    step = step_seconds * 1_000_000
    return f"timezone('UTC', make_timestamp((floor(epoch_us({expr}) / {step}) * {step})::BIGINT))"


def _value(field: str, keep_colons: bool) -> str:
    if keep_colons:
        pos = f"strpos({field}, ':')"
        return f"(CASE WHEN {pos} > 0 AND length({field}) > {pos} THEN substr({field}, {pos} + 1) END)"
    return f"{split(field, ':')}[2]"


def request_parse_sql(keep_colons: bool = False) -> str:
    """CTEs ``requests_parsed`` (every message, with reason) and ``requests_ok``."""
    return f"""
requests_split AS (
  SELECT kpart, "offset", record_ts, value, {split('value', ',')} AS f
  FROM (SELECT DISTINCT ON (kpart, "offset") * FROM request_records)
),
requests_fields AS (
  SELECT *, {trim('f[1]')} AS t1,
         {_value('f[2]', keep_colons)} AS v1, {_value('f[3]', keep_colons)} AS v2,
         {_value('f[4]', keep_colons)} AS v3, {_value('f[5]', keep_colons)} AS v4
  FROM requests_split
),
requests_parsed AS (
  SELECT kpart, "offset", record_ts, value,
    CASE WHEN value IS NULL OR len(f) < 5 THEN 'fields'
         WHEN NOT ({is_long('t1')} AND abs(try_cast(t1 AS BIGINT)) <= 9223372036854775) THEN 'time'
         WHEN v1 IS NULL OR v2 IS NULL OR v3 IS NULL OR v4 IS NULL THEN 'value'
         WHEN NOT {is_int(trim('v4'))} THEN 'user' END AS reason,
    t1, {trim('v1')} AS event, {trim('v2')} AS req_uri, {trim('v3')} AS ip, {trim('v4')} AS user_text
  FROM requests_fields
),
requests_ok AS (
  SELECT kpart, "offset", record_ts, {ms_to_ts('CAST(t1 AS BIGINT)')} AS ts, event, req_uri, ip,
         CAST(user_text AS INTEGER) AS user_id
  FROM requests_parsed WHERE reason IS NULL
)"""


REQUEST_PARSE_SQL = request_parse_sql()

LOGIN_PARSE_SQL = f"""
logins_split AS (
  SELECT kpart, "offset", record_ts, value, {split('value', ',')} AS f
  FROM (SELECT DISTINCT ON (kpart, "offset") * FROM login_records)
),
logins_fields AS (
  SELECT *, f[1] AS t1, {split('f[4]', ':')}[2] AS ip, {split('f[5]', ':')}[2] AS user_text, f[6] AS outcome
  FROM logins_split
),
logins_parsed AS (
  SELECT *,
    CASE WHEN value IS NULL OR len(f) < 6 THEN 'fields'
         WHEN NOT ({is_long('t1')} AND abs(try_cast(t1 AS BIGINT)) <= 9223372036854775) THEN 'time'
         WHEN ip IS NULL OR user_text IS NULL THEN 'value'
         WHEN NOT {is_long('user_text')} THEN 'user' END AS reason
  FROM logins_fields
),
logins_ok AS (
  SELECT kpart, "offset", record_ts, {ms_to_ts('CAST(t1 AS BIGINT)')} AS ts, CAST(user_text AS BIGINT) AS user_id,
         ip, outcome
  FROM logins_parsed WHERE reason IS NULL
)"""

RULE_PARSE_SQL = f"""
rules_split AS (
  SELECT kpart, "offset", record_ts, value, {split('value', ',')} AS f
  FROM (SELECT DISTINCT ON (kpart, "offset") * FROM rule_records)
),
rules_fields AS (
  SELECT *, f[1] AS id_text, f[2] AS action, {split("replace(replace(f[3], '{', ''), '}', '')", '#')} AS key_names,
         f[4] AS duration_text, f[5] AS max_text
  FROM rules_split
),
rules_parsed AS (
  SELECT *,
    CASE WHEN value IS NULL OR len(f) < 5 THEN 'fields'
         WHEN NOT ({is_int('id_text')} AND {is_long('duration_text')} AND {is_int('max_text')}) THEN 'number'
         WHEN action IN ('add', 'update')
              AND len(list_filter(key_names, lambda n: n NOT IN ('userId', 'ip', 'eventType', 'eventTime'))) > 0
           THEN 'field_name' END AS reason
  FROM rules_fields
),
rules_ok AS (
  SELECT kpart, "offset", record_ts AS effective_ts, CAST(id_text AS INTEGER) AS rule_id, action, key_names,
         CAST(duration_text AS BIGINT) AS duration_s, CAST(max_text AS INTEGER) AS max_times
  FROM rules_parsed WHERE reason IS NULL
)"""


def window_sql(source: str, key: str, size_s: int, slide_s: int, extra_where: str = "TRUE") -> str:
    """Rows of ``source`` assigned to every ``[s, s + size)`` window, ``s`` a multiple of ``slide``."""
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    n = -(-size_s // slide_s)
    return f"""(
  SELECT {key}, timezone('UTC', make_timestamp(ws)) AS window_start, timezone('UTC', make_timestamp(ws + {size})) AS window_end
  FROM (
    SELECT {key}, epoch_us(ts) AS us, (floor(epoch_us(ts) / {slide}) * {slide})::BIGINT - i * {slide} AS ws
    FROM {source}, range(0, {n}) t(i) WHERE {extra_where}
  ) WHERE ws <= us AND us < ws + {size}
)"""


def counts_sql(source: str, key: str, size_s: int, slide_s: int, cnt: str = "cnt", extra_where: str = "TRUE") -> str:
    return (
        f"SELECT window_start, window_end, {key}, count(*) AS {cnt} FROM {window_sql(source, key, size_s, slide_s, extra_where)} "
        f"GROUP BY window_start, window_end, {key}"
    )


def ranked_sql(counts: str, key: str, k: int, cnt: str = "cnt") -> str:
    return (
        f"SELECT window_end, rank, {key}, {cnt} FROM (SELECT *, CAST(row_number() OVER "
        f"(PARTITION BY window_end ORDER BY {cnt} DESC, {key} ASC NULLS FIRST) AS INTEGER) AS rank FROM ({counts})) WHERE rank <= {k}"
    )


def hot_list_sql(ranked: str, key: str = "req_uri") -> str:
    return f"SELECT window_end, string_agg({key} || '#-#', '' ORDER BY rank) AS hot_list FROM ({ranked}) GROUP BY window_end"
