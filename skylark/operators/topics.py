"""Tweet-topic records: decoding framed payloads, quarantining rejects, offsets and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions.payloads import decode_tweet_bodies, payload_body, payload_header_reason

DECODED_COLUMNS = ["name", "screename", "location", "id", "tweet_content", "tweet_time"]


def decode_tweet_records(records: DataFrame, schema_id: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Every record with ``reason`` (NULL when it decodes) and the six decoded tweet fields.

    Reasons, first that applies: ``null_value``, ``short`` (under 5 bytes), ``bad_magic`` (first byte
    not zero), ``unknown_schema`` (bytes 2-5 differ from ``schema_id``), ``bad_body`` (the rest is
    not exactly one record).  The frame check is SQL; only well-framed bodies reach the decoder.
    """
    keep = keep if keep is not None else ["partition", "offset", "value", "timestamp"]
    value = F.col("value")
    header = payload_header_reason(value, schema_id)
    framed = records.select(*keep, header.alias("_header"))
    body = F.when(F.col("_header").isNull(), payload_body(F.col("value")))
    decoded = framed.select(*keep, "_header", decode_tweet_bodies(body).alias("_d"))
    reason = F.coalesce(F.col("_header"), F.when(~F.col("_d.ok"), F.lit("bad_body")))
    return decoded.select(
        *keep,
        reason.alias("reason"),
        F.col("_d.name").alias("name"),
        F.col("_d.screename").alias("screename"),
        F.col("_d.location").alias("location"),
        F.col("_d.id").alias("id"),
        F.col("_d.tweet_content").alias("tweet_content"),
        F.timestamp_millis(F.col("_d.tweet_time_ms")).alias("tweet_time"),
    )


def decoded_tweets(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of ``decode_tweet_records`` that decoded: ``[keep], name .. tweet_time``."""
    keep = keep if keep is not None else ["partition", "offset"]
    return decoded.where(F.col("reason").isNull()).select(*keep, *DECODED_COLUMNS)


def payload_rejects(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_tweet_records`` that did not decode: ``partition, offset, value, reason``."""
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def partition_offset_ranges(decoded: DataFrame) -> DataFrame:
    """Per partition: record count, offset range, gaps, decodable records, first and last time."""
    return (
        decoded.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.sum(F.col("reason").isNull().cast("bigint")).alias("decodable"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .select(
            "partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
            "decodable",
            "first_time",
            "last_time",
        )
    )


def dedupe_tweets(tweets: DataFrame) -> DataFrame:
    """One row per distinct tweet (all six fields, NULL matching NULL) with its ``copies``."""
    return tweets.groupBy(*DECODED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
