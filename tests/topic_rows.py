"""Topic messages built in a test."""

from __future__ import annotations

from pyspark.sql import functions as F


def topic_frame(spark, values, start_ms=1_000_000, kpart=0):
    """Topic messages built in a test: one per value, offsets 0.., arrival one second apart."""
    rows = [(kpart, i, start_ms + i * 1000, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "kpart int, offset bigint, ms bigint, value string")
    return df.select("kpart", "offset", F.timestamp_millis("ms").alias("record_ts"), F.lit(None).cast("string").alias("record_key"), "value")
