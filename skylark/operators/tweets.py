"""Post-feed steps: flattening, keyword tracking, de-duplication, sequence ids and previews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.functions.tokens import wordpunct_tokens

TWEET_COLUMNS = ["name", "screename", "location", "tweet_content", "tweet_time"]


def status_to_tweet(statuses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten nested statuses into tweet rows; a NULL location becomes the schema default ``none``."""
    keep = ["status_id"] if keep is None else keep
    return statuses.select(
        *keep,
        F.col("user.name").alias("name"),
        F.col("user.screen_name").alias("screename"),
        F.coalesce(F.col("user.location"), F.lit("none")).alias("location"),
        F.col("text").alias("tweet_content"),
        F.date_trunc("millisecond", F.col("created_at")).alias("tweet_time"),
    )


def keyword_matches(text: Column, keywords: Iterable[str]) -> Column:
    """Distinct tracked keywords found as whole tokens of ``text``, lower-cased and sorted."""
    wanted = sorted({k.lower() for k in keywords})
    if not wanted:
        raise ValueError("give at least one keyword")
    return F.array_sort(F.array_intersect(wordpunct_tokens(text), F.array(*[F.lit(k) for k in wanted])))


def track_keywords(posts: DataFrame, keywords: Iterable[str], text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Posts containing any keyword as a whole token, ignoring case, with ``matched`` keywords."""
    keep = ["status_id"] if keep is None else keep
    matched = keyword_matches(F.col(text_col), keywords)
    return (
        posts.select(*keep, text_col, matched.alias("matched"))
        .where(F.col(text_col).isNotNull() & (F.size("matched") > 0))
    )


def dedupe_by_key(frame: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key; rows sharing a key are copies.  Partial aggregation collapses copies before the shuffle."""
    return frame.dropDuplicates(keys)


def sequence_ids(
    frame: DataFrame, order: list[str], id_col: str = "id", partitions: int | None = None
) -> DataFrame:
    """Number all rows 1..n by ``order`` (dense and unique), without a single-partition window.

    Rows are range-partitioned on the order keys plus a random salt, which spreads runs of equal
    keys over several tasks, and sorted within each partition.  The partitioned rows are
    checkpointed so positions are fixed, each partition's size is counted, and the cumulative
    sizes (one row per partition, a proven-small table) are broadcast back to give every row its
    global number.  Exact ties take consecutive ids in an unspecified order.
    """
    spark = frame.sparkSession
    from skylark.session import checkpoint_root

    checkpoint_root(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    salted = frame.withColumn("_salt", F.rand(seed=7))
    ranged = salted.repartitionByRange(n, *order, "_salt").sortWithinPartitions(*order, "_salt")
    placed = (
        ranged.withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + local + F.lit(1)).cast("bigint"))
        .drop("_part", "_mono", "_offset", "_salt")
    )


def newest_first(frame: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``created_at`` then ``status_id``, both descending (a top-k)."""
    return frame.orderBy(F.col("created_at").desc(), F.col("status_id").desc()).limit(n)


def posts_per_user(statuses: DataFrame) -> DataFrame:
    """Per ``user.screen_name``: distinct posts and the first and last creation time."""
    return (
        statuses.select(F.col("user.screen_name").alias("screen_name"), "status_id", "created_at")
        .groupBy("screen_name")
        .agg(
            F.countDistinct("status_id").alias("posts"),
            F.min("created_at").alias("first_post"),
            F.max("created_at").alias("last_post"),
        )
    )
