"""Message-log topics (Kafka): bounded and streaming reads, replays and text decoding.

The connector functions need the Spark Kafka package on the classpath.  Every step after the read
works on any DataFrame with the source's columns (``key, value, topic, partition, offset,
timestamp, timestampType``), so the same code runs over exported topic records.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylark.sources.connectors import with_connector

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def replay_options(topic: str, start_offsets: dict[int, int]) -> dict[str, str]:
    """Kafka source options that read only the given partitions from the given offsets."""
    partitions = sorted(start_offsets)
    return {
        "assign": json.dumps({topic: partitions}),
        "startingOffsets": json.dumps({topic: {str(p): int(start_offsets[p]) for p in partitions}}),
    }


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    start_offsets: dict[int, int] | None = None,
    **options: str,
) -> DataFrame:
    """Bounded read of a topic: the records present when the read starts, then it ends."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if start_offsets:
        reader = reader.options(**replay_options(topic, start_offsets))
    else:
        reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
    reader = reader.option("endingOffsets", "latest").options(**options)
    return with_connector("kafka", reader.load)


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to a topic as a stream; offsets are tracked by the query's checkpoint."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return with_connector("kafka", reader.options(**options).load)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket with their arrival time (``received_at``, ``line``)."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
        .select(F.col("timestamp").alias("received_at"), F.col("value").alias("line"))
    )


def topic_dump(records: DataFrame) -> DataFrame:
    """Every record with its position: ``key, value, partition, offset``."""
    return records.select("key", "value", "partition", "offset")


def topic_replay(records: DataFrame, start_offsets: dict[int, int]) -> DataFrame:
    """Records of the chosen partitions at or after each partition's starting offset."""
    if not start_offsets:
        raise ValueError("choose at least one partition")
    keep = None
    for partition, offset in sorted(start_offsets.items()):
        term = (F.col("partition") == int(partition)) & (F.col("offset") >= int(offset))
        keep = term if keep is None else keep | term
    return records.where(keep).select("partition", "offset", "key", "value", "timestamp")


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8; each maximal ill-formed sequence becomes one U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def message_text(records: DataFrame) -> DataFrame:
    """Key and value of each record as strings: ``partition, offset, key, value``."""
    return records.select(
        "partition",
        "offset",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )
