"""Rule alerts from two live topics, with late rows and open streaks kept as state.

The job runs two queries.  The first reads logins and rule changes side by
side.  In each batch it applies the rule changes, sends rejected lines of both
topics to a quarantine, and fans the logins out to the rules in force at
their event time.  The second query reads these rows as a stream.  Each row
waits in state until the watermark passes it, apart from the others of its
group, so a group with very much traffic is spread over all tasks.  The rows
that have become final then continue the open streaks of their groups.

A batch writes only the streaks of groups that have final rows or a deadline
that came due (:class:`OpenStreaks`), so a streak that stays open costs no writes.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwatch.functions.time import seconds
from logwatch.operators import ingest as ing
from logwatch.operators import rules as rl
from logwatch.operators import streaks as st
from logwatch.sources.store import list_names, materialize
from logwatch.streaming.common import Snapshots, batch_path, latest_batch, publish_batch, read_batches, write_batch
from logwatch.streaming.delivered import Delivered
from logwatch.streaming.landing import rejects, start
from logwatch.streaming.logins import ALERT_SCHEMA, CHANGE_SCHEMA

ROW_SCHEMA = (
    "rule_id int, group_key string, ts timestamp, offset bigint, kpart int, user_id bigint, fails boolean, "
    "deadline_us bigint, max_times int"
)
#: Waiting rows need not fit in memory, and a batch stores only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Streak:
    """A run of failures: its first one, and what happened up to its deadline."""

    def __init__(self, us, offset, kpart, user_id, deadline_us, max_times):
        self.first = (us, offset, kpart, user_id, deadline_us, max_times)
        self.deadline_us, self.max_times = deadline_us, max_times
        self.count, self.last_us, self.judged = 0, None, False

    def add(self, us: int) -> None:
        if us <= self.deadline_us:
            self.count, self.last_us = self.count + 1, us

    def judge(self, upto: int) -> bool:
        """Whether the streak alerts, once all rows up to its deadline are known; it does so at most once."""
        due = not self.judged and self.deadline_us <= upto
        self.judged |= due
        return due and self.count > self.max_times


def advance(streak: Streak | None, rows: list[tuple], upto: int) -> tuple[Streak | None, list[Streak]]:
    """One group's open streak after ``rows``, and those that alerted; all rows up to ``upto`` are known.

    This is the rule in plain steps, for the few rows of one group; the job
    applies it to all groups at once.  ``rows`` are in order and hold event
    time, offset, partition, user, whether it fails, deadline and ``max_times``.
    """
    alerted = []
    for us, offset, kpart, user_id, fails, deadline_us, max_times in rows:
        if streak and streak.judge(us - 1):
            alerted.append(streak)
        if not fails:
            streak = None
            continue
        streak = streak or Streak(us, offset, kpart, user_id, deadline_us, max_times)
        streak.add(us)
    if streak and streak.judge(upto):
        alerted.append(streak)
    return streak, alerted


class OpenStreaks:
    """The open streak of each group, kept as a log under ``path``.

    A batch adds one row for each group that it changed, without a streak if
    that has ended.  After every :data:`CHANGES` batches all open streaks are
    written together, and a reader needs only these and the changes since.
    """

    CHANGES = 16

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.changes = spark, os.path.join(path, "changes")
        self.all = Snapshots(spark, os.path.join(path, "all"), st.OPEN_STREAK_SCHEMA)

    def _since(self, batch: int) -> list[int]:
        """The batches before ``batch`` whose changes are not in the newest table of all streaks."""
        newest = latest_batch(self.spark, self.all.path, batch)
        first = -1 if newest is None else int(newest.rpartition("=")[2])
        numbers = (int(n.partition("=")[2]) for n in list_names(self.spark, self.changes))
        return sorted(n for n in numbers if first < n < batch)

    def before(self, batch: int) -> DataFrame:
        """The open streaks that the batches before ``batch`` left, one per group."""
        whole = self.all.before(batch)
        parts = [self.spark.createDataFrame([], st.OPEN_STREAK_SCHEMA) if whole is None else whole]
        parts += [self.spark.read.schema(st.OPEN_STREAK_SCHEMA).parquet(batch_path(self.changes, n)) for n in self._since(batch)]
        log = reduce(DataFrame.unionByName, [part.withColumn("at", F.lit(i)) for i, part in enumerate(parts)])
        fields = [c for c in parts[0].columns if c not in st.GROUP]
        newest = log.groupBy(*st.GROUP).agg(F.max_by(F.struct(*fields), "at").alias("streak"))
        return newest.select(*st.GROUP, "streak.*").filter("first_fail_ts is not null")

    def write(self, streaks: DataFrame, since: int | None, batch: int) -> None:
        """Store what ``streaks`` (of :func:`streaks.advance_streaks`) leave open; those begun up to ``since`` were open before."""
        order = F.struct("first_fail_ts", "first_offset", "first_kpart")
        fields = [c for c in self.spark.createDataFrame([], st.OPEN_STREAK_SCHEMA).columns if c not in st.GROUP]
        groups = streaks.groupBy(*st.GROUP).agg(
            F.max_by(F.struct(*fields, "reset_ts"), order).alias("last"), F.min(F.unix_micros("first_fail_ts")).alias("begun")
        )
        is_open = F.col("last.reset_ts").isNull()
        changed = groups.filter(is_open | (F.col("begun") <= F.lit(since).cast("bigint")))
        write_batch(changed.select(*st.GROUP, *[F.when(is_open, F.col(f"last.{c}")).alias(c) for c in fields]), self.changes, batch)
        if len(self._since(batch + 1)) >= self.CHANGES:
            self.all.write(self.before(batch + 1), batch)


def final_rows(rows: DataFrame) -> DataFrame:
    """Each row of a stream with a watermark on ``ts``, once the watermark has passed it.

    A row is a group of its own here, so the waiting rows of one rule group lie in all partitions.
    """
    return rows.groupBy(*rows.columns).count().drop("count")


def judge_job(spark: SparkSession, out_dir: str, publish: Callable[[DataFrame], None] | None = None) -> Callable[[DataFrame, int], None]:
    """The batch function of the second query; its input are the rows that have become final, and no earlier ones can follow."""
    final = Snapshots(spark, os.path.join(out_dir, "final"), "upto bigint")
    stored = Snapshots(spark, os.path.join(out_dir, "final_rows"), ROW_SCHEMA)
    open_streaks = OpenStreaks(spark, os.path.join(out_dir, "streaks"))

    def run(df: DataFrame, batch: int) -> None:
        # Read back, the rows are not taken from state again, and the plans below adapt to their number.
        stored.write(df, batch)
        df = stored.before(batch + 1)
        upto = df.agg(F.max(F.unix_micros("ts"))).first()[0]
        if upto is not None:
            known = final.before(batch)
            since = None if known is None else known.first().upto
            length = F.floor((F.col("deadline_us").cast("decimal(20,0)") - F.unix_micros("ts")) / 1_000_000).cast("bigint")
            rows = df.filter("group_key <> ''").withColumn("duration_s", length).withColumn("outcome", F.when(F.col("fails"), "fail"))
            moved = rows.select(*st.GROUP).distinct().withColumn("moved", F.lit(True))
            before = open_streaks.before(batch).withColumn("deadline_ts", st.deadline_of(F.col("first_fail_ts"), F.col("duration_s")))
            before = before.join(moved, st.GROUP, "left").filter(F.col("moved") | _due(since, upto))
            streaks = materialize(st.advance_streaks(rows, before))
            write_batch(st.streak_alerts(streaks.filter(_due(since, upto))), os.path.join(out_dir, "alerts"), batch)
            if publish:
                publish(spark.read.schema(ALERT_SCHEMA).parquet(batch_path(os.path.join(out_dir, "alerts"), batch)))
            open_streaks.write(streaks, since, batch)
            final.write(spark.createDataFrame([(upto,)], "upto bigint"), batch)

    return run


def _due(since: int | None, upto: int) -> Column:
    """Whether a streak is to be judged now: at its deadline, or at once if that lies before its first failure."""
    at = F.unix_micros(F.greatest("deadline_ts", "first_fail_ts"))
    return (at <= upto) & (F.lit(True) if since is None else at > since)


def without_group(times: DataFrame) -> DataFrame:
    """Rows for ``ts`` that belong to no group and only tell how far time has come."""
    fields = dict(f.split() for f in ROW_SCHEMA.split(", "))
    values = {"ts": F.col("ts"), "group_key": F.lit("")}
    return times.select(*[values.get(f, F.lit(0)).cast(kind).alias(f) for f, kind in fields.items()])


def fan_out_job(spark: SparkSession, out_dir: str, delay: str = "5 seconds") -> Callable[[DataFrame, int], None]:
    """The batch function of the first query; its input has a ``topic`` column, ``rule`` for rule changes."""
    changes = Snapshots(spark, os.path.join(out_dir, "changes"), CHANGE_SCHEMA)
    delivered = {rule: Delivered(spark, os.path.join(out_dir, "delivered_rules" if rule else "delivered_logins")) for rule in (True, False)}

    def run(df: DataFrame, batch: int) -> None:
        df = df.persist()
        parsed = {rule: parse(df.filter(F.col("is_rule") == rule)).persist() for rule, parse in ((True, ing.parse_rule_changes), (False, ing.parse_logins))}
        bad = [delivered[rule].new(rejects(rows), batch).withColumn("is_rule", F.lit(rule)) for rule, rows in parsed.items()]
        write_batch(bad[0].unionByName(bad[1]), os.path.join(out_dir, "rejects"), batch)
        good = {rule: rows.filter(F.col("reject_reason").isNull()) for rule, rows in parsed.items()}
        new = delivered[True].new(good[True].select(*ing.RULE_CHANGE_COLUMNS), batch)
        known = changes.before(batch)
        changes.write(new if known is None else known.unionByName(new), batch)
        logins = delivered[False].new(good[False].select(*ing.LOGIN_COLUMNS), batch)
        versions = rl.rule_versions(spark.read.schema(CHANGE_SCHEMA).parquet(os.path.join(out_dir, "changes", f"batch={batch}")))
        fanned = rl.apply_rules(logins, versions).select(
            "rule_id", "group_key", "ts", "offset", "kpart", "user_id",
            F.coalesce(F.col("outcome") == "fail", F.lit(False)).alias("fails"),
            F.unix_micros(st.deadline_of(F.col("ts"), F.col("duration_s"))).alias("deadline_us"),
            "max_times",
        )
        # The newest login moves the watermark even if no rule is in force.  A
        # second row, at the watermark itself, is final at once: deadlines up to it are due.
        newest = logins.agg(F.max("ts").alias("ts")).filter("ts is not null")
        reached = newest.select(F.timestamp_micros(F.unix_micros("ts") - seconds(delay) * 1_000_000).alias("ts"))
        publish_batch(fanned.unionByName(without_group(newest.unionByName(reached))), os.path.join(out_dir, "fanned"), batch)
        for rule, rows in parsed.items():
            delivered[rule].add(rows, batch)
            rows.unpersist()
        df.unpersist()

    return run


def start_alerts(
    spark: SparkSession,
    logins: DataFrame,
    rule_changes: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    delay: str = "5 seconds",
    publish: Callable[[DataFrame], None] | None = None,
) -> list[StreamingQuery]:
    """Start both queries; alerts are appended to ``out_dir/alerts`` and handed to ``publish``.

    Started again with the same folder, the job goes on with its rules,
    streaks and pending deadlines.
    """
    both = logins.withColumn("is_rule", F.lit(False)).unionByName(rule_changes.withColumn("is_rule", F.lit(True)))
    fan_out = start(both.writeStream.foreachBatch(fan_out_job(spark, out_dir, delay)), os.path.join(out_dir, "checkpoint_fanned"), trigger)
    return [fan_out, start_streaks(spark, out_dir, trigger, delay, publish)]


def start_streaks(
    spark: SparkSession, out_dir: str, trigger: dict | None = None, delay: str = "5 seconds", publish: Callable[[DataFrame], None] | None = None
) -> StreamingQuery:
    """Start the second query alone, over the rows that the first one has written."""
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    rows = spark.readStream.schema(ROW_SCHEMA).parquet(os.path.join(out_dir, "fanned", "batch=*")).withWatermark("ts", delay)
    writer = final_rows(rows).writeStream.outputMode("append").foreachBatch(judge_job(spark, out_dir, publish))
    return start(writer, os.path.join(out_dir, "checkpoint_alerts"), trigger)


def close_topics(spark: SparkSession, out_dir: str, publish: Callable[[DataFrame], None] | None = None) -> None:
    """Judge every pending deadline, once both topics have ended and the job has stopped."""
    # The later row moves the watermark past the first, and that past all deadlines.
    end = spark.range(2).select(F.timestamp_micros(F.lit(st.FAR_MICROS) + F.col("id") * 60_000_000).alias("ts"))
    publish_batch(without_group(end), os.path.join(out_dir, "fanned"), "end")
    start_streaks(spark, out_dir, publish=publish).awaitTermination()


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return read_batches(spark, os.path.join(out_dir, "alerts"), ALERT_SCHEMA)


def differences(live: DataFrame, replayed: DataFrame) -> DataFrame:
    """Alerts that only one side has, with ``side`` (``live`` or ``replay``)."""
    columns = [f.split()[0] for f in ALERT_SCHEMA.split(", ")]
    live, replayed = live.select(*columns), replayed.select(*columns)
    only = live.exceptAll(replayed).withColumn("side", F.lit("live"))
    return only.unionByName(replayed.exceptAll(live).withColumn("side", F.lit("replay")))
