"""Ingest jobs: raw topic messages to typed rows plus a quarantine.

Each ``parse_*`` function adds the typed columns and a ``reject_reason``
(null when the line is accepted) to every message.  ``accepted`` and
``rejected`` then split the result; both count each ``(kpart, offset)`` once.
The de-duplication runs after parsing, so the shuffle carries the narrow
typed columns and not the raw lines (which may be several KB long).

Line formats::

    request  <epoch_ms>,<label>:<event>,<label>:<uri>,<label>:<ip>,<label>:<user_id>
    login    <epoch_ms>,<ignored>,<ignored>,<label>:<ip>,<label>:<user_id>,<outcome>
    rule     <rule_id>,<action>,{<field>#<field>...},<duration_s>,<max_times>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwatch.functions.text import after_first, drop_trailing, epoch_ms_in_range, is_int, is_long, jvm_split, jvm_trim
from logwatch.sources.store import materialize

REQUEST_COLUMNS = ["kpart", "offset", "record_ts", "ts", "event", "req_uri", "ip", "user_id"]
LOGIN_COLUMNS = ["kpart", "offset", "record_ts", "ts", "user_id", "ip", "outcome"]
RULE_CHANGE_COLUMNS = ["kpart", "offset", "effective_ts", "rule_id", "action", "key_names", "duration_s", "max_times"]
REJECT_COLUMNS = ["kpart", "offset", "record_ts", "value", "reason"]

# Field names a rule may group by, and the login column each one reads.
RULE_KEY_FIELDS = ("userId", "ip", "eventType", "eventTime")
# Actions that change the rule set; any other action is accepted and ignored.
RULE_ACTIONS = ("add", "update", "delete")


class RejectedLinesError(RuntimeError):
    """Raised in strict mode when a topic holds a line the parser refuses."""


def _time_ok(text: Column) -> Column:
    return is_long(text) & epoch_ms_in_range(text.try_cast("bigint"))


def _to_ts(text: Column) -> Column:
    ms = text.try_cast("bigint")
    return F.when(epoch_ms_in_range(ms), F.timestamp_millis(ms))


def _fields(value: Column, sep: str) -> Column:
    """Fields of ``value`` with empty trailing ones dropped (empty text gives ``[""]``)."""
    return F.split(drop_trailing(value, sep), sep, -1)


def _finish(staged: DataFrame, typed: list[Column], reason: Column) -> DataFrame:
    """Attach typed columns and the reject reason through a one-row generator.

    Each parse step is its own projection over the previous one's columns, so
    a line is split once and each field once.  The last step is an ``inline``
    of one struct: a filter on ``reject_reason`` cannot be pushed below a
    generator, so it never re-evaluates the parse.
    """
    out = F.inline(F.array(F.struct(*typed, reason.alias("reject_reason"))))
    return staged.select(*_base(staged), out)


_MESSAGE = ["kpart", "offset", "record_ts", "value"]


def _base(msgs: DataFrame) -> list[str]:
    """Message columns, then any extra input columns, which are carried through."""
    extra = [c for c in msgs.columns if c not in (*_MESSAGE, "record_key") and not c.startswith("_")]
    return [*_MESSAGE, *extra]


def parse_requests(msgs: DataFrame, keep_colons: bool = False) -> DataFrame:
    """Parse request messages.

    Fields are trimmed of code points up to U+0020.  By default a value is the
    second ``:``-separated token of its field, which cuts IPv6 addresses and
    absolute URLs at their first colon, as the original parser did;
    ``keep_colons=True`` keeps all text after the first colon instead.
    Reasons, first failure wins: ``fields`` (null or fewer than 5 fields),
    ``time`` (not a 64-bit integer), ``value`` (a field without a value),
    ``user`` (user id not a 32-bit integer).
    """
    base = _base(msgs)
    split = msgs.select(*base, _fields(F.col("value"), ",").alias("_f"))
    pick = (lambda c: after_first(c)) if keep_colons else (lambda c: F.get(_fields(c, ":"), 1))
    tokens = split.select(
        *base,
        F.size("_f").alias("_n"),
        jvm_trim(F.get(F.col("_f"), 0)).alias("_t"),
        *[pick(F.get(F.col("_f"), i)).alias(f"_v{i}") for i in range(1, 5)],
    )
    trimmed = tokens.select(
        *base, "_n", "_t", *[F.col(f"_v{i}") for i in range(1, 5)], *[jvm_trim(F.col(f"_v{i}")).alias(f"_w{i}") for i in range(1, 5)]
    )
    reason = (
        F.when(F.col("value").isNull() | (F.col("_n") < 5), "fields")
        .when(~_time_ok(F.col("_t")), "time")
        .when(F.col("_v1").isNull() | F.col("_v2").isNull() | F.col("_v3").isNull() | F.col("_v4").isNull(), "value")
        .when(~is_int(F.col("_w4")), "user")
    )
    typed = [
        _to_ts(F.col("_t")).alias("ts"),
        F.col("_w1").alias("event"),
        F.col("_w2").alias("req_uri"),
        F.col("_w3").alias("ip"),
        F.col("_w4").try_cast("int").alias("user_id"),
    ]
    return _finish(trimmed, typed, reason)


def parse_logins(msgs: DataFrame) -> DataFrame:
    """Parse login messages; nothing is trimmed.

    Reasons, first failure wins: ``fields`` (null or fewer than 6 fields),
    ``time`` (field 1 not a 64-bit integer), ``value`` (field 4 or 5 without a
    second ``:`` token), ``user`` (user id not a 64-bit integer).
    """
    base = _base(msgs)
    split = msgs.select(*base, _fields(F.col("value"), ",").alias("_f"))
    tokens = split.select(
        *base,
        F.size("_f").alias("_n"),
        F.get(F.col("_f"), 0).alias("_t"),
        F.get(_fields(F.get(F.col("_f"), 3), ":"), 1).alias("_ip"),
        F.get(_fields(F.get(F.col("_f"), 4), ":"), 1).alias("_user"),
        F.get(F.col("_f"), 5).alias("_outcome"),
    )
    reason = (
        F.when(F.col("value").isNull() | (F.col("_n") < 6), "fields")
        .when(~_time_ok(F.col("_t")), "time")
        .when(F.col("_ip").isNull() | F.col("_user").isNull(), "value")
        .when(~is_long(F.col("_user")), "user")
    )
    typed = [
        _to_ts(F.col("_t")).alias("ts"),
        F.col("_user").try_cast("bigint").alias("user_id"),
        F.col("_ip").alias("ip"),
        F.col("_outcome").alias("outcome"),
    ]
    return _finish(tokens, typed, reason)


def parse_rule_changes(msgs: DataFrame) -> DataFrame:
    """Parse rule-change messages; nothing is trimmed.

    ``key_names`` is field 3 without braces split at ``#``.  Adds and updates
    must name only fields in ``RULE_KEY_FIELDS``; other actions are not
    checked.  Reasons: ``fields``, ``number``, ``field_name``.
    """
    base = _base(msgs)
    split = msgs.select(*base, _fields(F.col("value"), ",").alias("_f"))
    tokens = split.select(
        *base,
        F.size("_f").alias("_n"),
        *[F.get(F.col("_f"), i).alias(f"_v{i}") for i in range(5)],
    )
    names = jvm_split(F.translate(F.col("_v2"), "{}", ""), "#")
    valid = F.array(*[F.lit(n) for n in RULE_KEY_FIELDS])
    bad_name = F.exists(names, lambda n: ~F.array_contains(valid, n))
    reason = (
        F.when(F.col("value").isNull() | (F.col("_n") < 5), "fields")
        .when(~(is_int(F.col("_v0")) & is_long(F.col("_v3")) & is_int(F.col("_v4"))), "number")
        .when(F.col("_v1").isin("add", "update") & bad_name, "field_name")
    )
    typed = [
        F.col("record_ts").alias("effective_ts"),
        F.col("_v0").try_cast("int").alias("rule_id"),
        F.col("_v1").alias("action"),
        names.alias("key_names"),
        F.col("_v3").try_cast("bigint").alias("duration_s"),
        F.col("_v4").try_cast("int").alias("max_times"),
    ]
    return _finish(tokens, typed, reason)


def _with_ids(columns: list[str]) -> list[str]:
    return ["kpart", "offset", *[c for c in columns if c not in ("kpart", "offset")]]


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted rows, one per message, with ``kpart, offset`` and ``columns``.

    Copies of a message are identical, so their parsed columns are too: a
    ``distinct`` over the message id and just the needed columns removes them
    with a hash aggregate (partial before the shuffle), shuffling only those
    narrow columns.
    """
    return parsed.filter(F.col("reject_reason").isNull()).select(*_with_ids(columns)).distinct()


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantined messages with the first failed check, one per message."""
    return (
        parsed.filter(F.col("reject_reason").isNotNull())
        .select("kpart", "offset", "record_ts", "value", F.col("reject_reason").alias("reason"))
        .distinct()
    )


def split_rejects(parsed: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` of a parsed topic."""
    return accepted(parsed, columns), rejected(parsed)


def without_accepted_lines(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """A parsed topic cut down for jobs that keep it to write both outputs.

    Keeps the message id, ``record_ts``, ``columns`` and the reason, and the
    raw line only for rejected messages: nobody reads an accepted one again.
    """
    keep = _with_ids(["record_ts", *columns])
    raw = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    return parsed.select(*dict.fromkeys(keep), raw, "reject_reason")


def parsed_once(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The narrow parsed topic of :func:`without_accepted_lines`, checkpointed once.

    Both :func:`accepted` and :func:`rejected` read the checkpoint instead of
    parsing twice.
    """
    return materialize(without_accepted_lines(parsed, columns))


def requests(msgs: DataFrame, keep_colons: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Accepted request rows of a topic (optionally only ``columns`` besides the id)."""
    return accepted(parse_requests(msgs, keep_colons), columns or REQUEST_COLUMNS)


def logins(msgs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Accepted login rows of a topic (optionally only ``columns`` besides the id)."""
    return accepted(parse_logins(msgs), columns or LOGIN_COLUMNS)


def rule_changes(msgs: DataFrame) -> DataFrame:
    """Accepted rule changes of a topic."""
    return accepted(parse_rule_changes(msgs), RULE_CHANGE_COLUMNS)


def fail_on_rejects(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted rows, or :class:`RejectedLinesError` if any message is refused.

    This is the original jobs' behaviour, where one bad line stopped the job.
    The check is one filtered ``limit(1)`` scan; no rows are returned on error.
    """
    bad = parsed.filter(F.col("reject_reason").isNotNull()).select("kpart", "offset", "reject_reason").limit(1).collect()
    if bad:
        row = bad[0]
        raise RejectedLinesError(
            f"unparseable line at kpart={row['kpart']} offset={row['offset']} ({row['reject_reason']})"
        )
    return accepted(parsed, columns)
