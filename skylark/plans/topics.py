"""Batch jobs over exported topic records (``tweet_records``, ``text_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.splitting import split_on_whitespace
from skylark.operators import topics as tp
from skylark.operators.words import explode_present
from skylark.plans.common import table
from skylark.session import job_folder, saved
from skylark.sources import topics as src


def _tweet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "tweet_records")


def stream_topic_tweets(
    spark: SparkSession, tables_dir: str, schema_id: int = 1, rejects: str | None = None
) -> DataFrame:
    """Bounded decode of the tweet topic: ``partition, offset`` and the six tweet fields.

    Records that do not decode are written to the folder ``rejects`` with their reason.
    """
    records = saved(tp.decode_tweet_records(_tweet_records(spark, tables_dir), schema_id), "decoded-tweets")
    tp.payload_rejects(records).write.mode("overwrite").parquet(rejects or job_folder(spark, "tweet-rejects"))
    return tp.decoded_tweets(records)


def tweet_payload_rejects(spark: SparkSession, tables_dir: str, schema_id: int = 1) -> DataFrame:
    """Records whose payload does not decode, with the reason."""
    return tp.payload_rejects(tp.decode_tweet_records(_tweet_records(spark, tables_dir), schema_id))


def dedupe_tweet_records(spark: SparkSession, tables_dir: str, schema_id: int = 1) -> DataFrame:
    """Decoded tweets collapsed over producer retries, with their number of copies."""
    return tp.dedupe_tweets(tp.decoded_tweets(tp.decode_tweet_records(_tweet_records(spark, tables_dir), schema_id)))


def partition_offset_ranges(spark: SparkSession, tables_dir: str, schema_id: int = 1) -> DataFrame:
    """Per partition: records, offset range, gaps, decodable records, first and last time."""
    return tp.partition_offset_ranges(tp.decode_tweet_records(_tweet_records(spark, tables_dir), schema_id))


def topic_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the tweet topic with its position."""
    return src.topic_dump(_tweet_records(spark, tables_dir))


def midpoint_offsets(records: DataFrame, partitions: int = 2) -> dict[int, int]:
    """Start offsets halfway (rounded down) through each of the lowest-numbered partitions.

    Only ``partitions`` rows reach the driver.
    """
    ranges = (
        records.groupBy("partition")
        .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
        .orderBy("partition")
        .limit(partitions)
        .collect()
    )
    return {int(r["partition"]): (int(r["lo"]) + int(r["hi"])) // 2 for r in ranges}


def topic_replay(
    spark: SparkSession, tables_dir: str, start_offsets: dict[int, int] | None = None
) -> DataFrame:
    """Re-read chosen partitions from their starting offsets (default: midpoints of the two lowest)."""
    records = _tweet_records(spark, tables_dir)
    starts = start_offsets or midpoint_offsets(records)
    return src.topic_replay(records, starts)


def message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of the plain-text topic as strings."""
    return src.message_text(table(spark, tables_dir, "text_records"))


def approx_heavy_words(spark: SparkSession, tables_dir: str, min_share: float = 0.0075) -> DataFrame:
    """Words of the plain-text topic whose share of all word occurrences is at least ``min_share``.

    Counts come from one partially aggregated ``groupBy(word)`` and are saved; the total number of
    occurrences is their sum.  With the default threshold every word with a share of 1% or more
    is reported and no word under 0.5% is; reported shares are exact.
    """
    text = src.message_text(table(spark, tables_dir, "text_records"))
    words = explode_present(text, split_on_whitespace(F.col("value")), "word").where(F.col("word") != "")
    counts = saved(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 1  # without words there are no counts to divide
    return counts.select("word", (F.col("n") / F.lit(float(total))).alias("share")).where(
        F.col("share") >= F.lit(min_share)
    )


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the same tables (registered as views under their table names).

TOPIC_DUMP_SQL = 'SELECT key, value, "partition", "offset" FROM tweet_records'

TOPIC_REPLAY_SQL = (
    'WITH r AS (SELECT "partition", (min("offset") + max("offset")) // 2 AS start FROM tweet_records '
    'GROUP BY "partition" ORDER BY "partition" LIMIT 2) '
    'SELECT t."partition", t."offset", t.key, t.value, t."timestamp" FROM tweet_records t '
    'JOIN r ON t."partition" = r."partition" AND t."offset" >= r.start'
)
