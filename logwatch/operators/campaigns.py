"""Attack campaigns: login warnings connected by a shared account or address at nearly the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwatch.operators.serving import FLAG_TTL_SECONDS
from logwatch.sources.store import materialize


def _run_links(warnings: DataFrame, key: str, within_seconds: int) -> DataFrame:
    """``node, other``: each warning and the first one of its run.

    A run holds warnings of one key of which each lies less than
    ``within_seconds`` after the one before.  Those in one stretch of that
    length always belong together, so only stretches are put in order.
    """
    us, length = F.unix_micros("last_fail_ts"), within_seconds * 1_000_000
    rows = warnings.select("node", key, F.expr(f"(unix_micros(last_fail_ts) - pmod(unix_micros(last_fail_ts), {length}L)) div {length}L").alias("part"), us.alias("us"))
    stretches = rows.groupBy(key, "part").agg(F.min("node").alias("first"), F.min("us").alias("begin"), F.max("us").alias("end"))
    in_order = Window.partitionBy(key).orderBy("part")
    apart = F.coalesce(F.try_subtract(F.col("begin"), F.lag("end").over(in_order)) >= length, F.lit(True))
    runs = stretches.withColumn("starts", F.when(apart, F.col("first"))).select(key, "part", F.max("starts").over(in_order).alias("other"))
    return rows.join(runs, [key, "part"]).select("node", "other")


def first_connected(links: DataFrame) -> DataFrame:
    """``node, other``: the smallest node connected with each node of ``links`` that is not the smallest itself.

    Every round hangs the neighbours of each node below the smallest of them,
    first the larger neighbours and then the smaller ones, until nothing
    changes.  The number of rounds grows with the logarithm of the longest path.
    """
    nodes = F.col("node"), F.col("other")
    links = links.filter("node <> other").select(F.greatest(*nodes).alias("node"), F.least(*nodes).alias("other")).distinct()
    before = None
    while True:
        links = materialize(links)
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return links
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
        hung = both.join(smallest, "node").filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        smallest = hung.groupBy("node").agg(F.min("other").alias("low"))
        rest = hung.join(smallest, "node").filter("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        links = rest.unionByName(smallest.withColumnRenamed("low", "other")).distinct()


def warning_campaigns(warnings: DataFrame, within_seconds: int = FLAG_TTL_SECONDS) -> DataFrame:
    """``warnings`` with ``first_kpart, first_offset``, the first warning of the campaign that each belongs to.

    Two warnings are linked if they share the user or the address and lie less
    than ``within_seconds`` apart; a campaign is all that links connect.
    """
    marked = materialize(warnings.withColumn("node", F.struct("last_fail_ts", "offset", "kpart")))
    links = _run_links(marked, "user_id", within_seconds).unionByName(_run_links(marked, "fail_ip", within_seconds))
    first = F.coalesce("other", "node")
    named = marked.join(first_connected(links), "node", "left")
    return named.select(*warnings.columns, first["kpart"].alias("first_kpart"), first["offset"].alias("first_offset"))


def campaigns(named: DataFrame) -> DataFrame:
    """One row for each campaign of ``warning_campaigns``, with its extent in time, accounts and addresses."""
    return named.groupBy("first_kpart", "first_offset").agg(
        F.min("last_fail_ts").alias("campaign_start"),
        F.max("last_fail_ts").alias("campaign_end"),
        F.count(F.lit(1)).alias("warnings"),
        F.count_distinct("user_id").alias("accounts"),
        F.count_distinct("fail_ip").alias("addresses"),
    )
