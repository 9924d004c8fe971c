"""Readers for message topics, consumer commits and the serving-store dump.

A topic is a table of delivered messages ``(kpart, offset, record_ts,
record_key, value)``: a Kafka topic read with the ``kafka`` source, or a dump
of one stored as Parquet.  ``(kpart, offset)`` names one message; a dump may
hold exact copies of a message, which every job counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_TOPIC = "req_log"
LOGIN_TOPIC = "login_log"
RULE_TOPIC = "login_rule"

# Topic name -> table holding its messages.
TOPIC_TABLES = {
    REQUEST_TOPIC: "request_records",
    LOGIN_TOPIC: "login_records",
    RULE_TOPIC: "rule_records",
}

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kpart", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kpart", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

KV_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of ``data_dir``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Batch read of a topic dump, every stored row, copies included."""
    return read_table(spark, data_dir, TOPIC_TABLES[topic], TOPIC_SCHEMA)


def read_topic_stream(spark: SparkSession, source: str, topic: str, **options: str) -> DataFrame:
    """Streaming read of a topic.

    ``source`` is either ``"kafka"`` (options such as ``kafka.bootstrap.servers``
    are passed through and the topic is subscribed) or a data folder: the
    topic's table there, ``<table>.parquet`` as one file or a folder, or a
    folder ``<table>`` of message files arriving over time.
    """
    from logwatch.sources.store import is_file, path_exists

    if source == "kafka":
        raw = spark.readStream.format("kafka").option("subscribe", topic)
        for k, v in options.items():
            raw = raw.option(k, v)
        return raw.load().select(
            F.col("partition").alias("kpart"),
            F.col("offset"),
            F.col("timestamp").alias("record_ts"),
            F.col("key").cast("string").alias("record_key"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    for k, v in options.items():
        reader = reader.option(k, v)
    table = TOPIC_TABLES[topic]
    single = table_path(source, table)
    if is_file(spark, single):
        return reader.option("pathGlobFilter", os.path.basename(single)).parquet(source)
    if path_exists(spark, single):
        return reader.parquet(single)
    return reader.parquet(os.path.join(source, table))


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Plain text files of log lines as topic messages.

    Text has no partition or offset: together, ``kpart`` and ``offset`` are a
    line id that is unique within the read, and ``record_ts`` is null.  The
    parsers and jobs then run unchanged; equal lines stay distinct messages.

    With ``streaming``, ``path`` is a folder where finished files arrive.  A
    line's id is then its file and its place there, the same after a restart.
    Each file is read whole, so it must fit a task's memory.
    """
    if streaming:
        stored = spark.readStream.schema("path string, modificationTime timestamp, length long, content binary")
        files = stored.format("binaryFile").load(path).select(F.col("path").alias("file"), F.col("content").cast("string").alias("value"))
        lines = F.split(F.regexp_replace("value", r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n")
        lines = files.filter("value <> ''").select("file", F.posexplode(lines).alias("at", "value"))
        kpart, offset = F.hash("file"), F.shiftleft(F.xxhash64("file"), 32) + F.col("at")
    else:
        lines = spark.read.text(path)
        kpart, offset = F.lit(0), F.monotonically_increasing_id()
    return lines.select(
        kpart.alias("kpart"),
        offset.alias("offset"),
        F.lit(None).cast("timestamp").alias("record_ts"),
        F.lit(None).cast("string").alias("record_key"),
        F.col("value"),
    )


def read_line_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Text files that arrive in ``folder``, line by line, as messages without an id.

    Files are read in splits, so one may be larger than a task's memory.  Each
    is read once; it must be moved into the folder when it is complete.
    Lines have null ``kpart``, ``offset`` and ``record_ts``.  Jobs that put
    messages in order need those: give them ``read_lines``.
    """
    reader = spark.readStream
    for k, v in options.items():
        reader = reader.option(k, v)
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA if f.name != "value"]
    return reader.text(folder).select(*empty, "value")


def with_topic(df: DataFrame, topic: str) -> DataFrame:
    """Prefix a topic column."""
    return df.select(F.lit(topic).alias("topic"), *df.columns)


def messages(df: DataFrame) -> DataFrame:
    """One row per message: copies of a ``(kpart, offset)`` are counted once."""
    return df.dropDuplicates(["kpart", "offset"])


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed consumer positions, one row per commit as stored."""
    return read_table(spark, data_dir, "offset_commits", COMMIT_SCHEMA)


def read_kv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dump of the key-value serving store."""
    return read_table(spark, data_dir, "kv_dump", KV_SCHEMA)
