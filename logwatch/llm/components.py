"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.llm.tables import stored


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)``: the smallest node it reaches.

    Alternates large-star and small-star steps until the links no longer
    change; then each node links straight to its root.  Every step is an
    aggregate and a join, so a node with very many links is combined before
    the shuffle and split by adaptive execution.  Each step's links go to
    the shared folder, which keeps the plan short and survives lost
    executors.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    links = stored(links, "components")
    before = _signature(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(joined.select("a", F.col("low").alias("b")))
        links = stored(small.filter("a <> b").distinct(), "components")
        now = _signature(links)
        if now == before:
            break
        before = now
    roots = links.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
