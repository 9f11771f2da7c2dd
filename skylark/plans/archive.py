"""Batch jobs over the Parquet tweet archive and the staging search index."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.times import parse_utc, utc_day, utc_hour_of_day
from skylark.operators import language as lang
from skylark.plans.common import stopwords, table
from skylark.session import job_folder
from skylark.sources import archive as arch
from skylark.sources import index as idx

# Timestamp-millis range a Spark timestamp can hold (years 1 to 9999).
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def _archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "archived_tweets")


def keep_content(rows: DataFrame) -> DataFrame:
    """Rows whose content is present and not the literal text ``null`` (exact, case-sensitive)."""
    return rows.where(F.col("content").isNotNull() & (F.col("content") != F.lit("null")))


def filter_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived tweets without missing or ``null`` content, all columns unchanged."""
    return keep_content(_archived(spark, tables_dir))


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived row with the four tweet columns."""
    return arch.scan_parquet(_archived(spark, tables_dir))


def scan_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows of ``.parquet`` objects tagged with their folder and hour."""
    return arch.scan_archive(_archived(spark, tables_dir))


def with_day_hour(rows: DataFrame, ts: str = "date") -> DataFrame:
    """Adds the UTC ``day`` and ``hour`` (0-23) of ``ts``; both NULL when it is NULL."""
    return rows.withColumn("day", utc_day(F.col(ts))).withColumn("hour", utc_hour_of_day(F.col(ts)))


def write_day_hour_archive(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows as Parquet partitioned by ``day`` and ``hour``.

    The rebalance hint groups rows by partition folder (few files per folder) while adaptive
    execution splits a hot hour over several tasks and merges small ones.
    """
    rows.hint("rebalance", "day", "hour").write.mode(mode).partitionBy("day", "hour").parquet(path)


def archive_tweets(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write archived tweets into a day/hour partitioned archive and return it read back."""
    output = output or job_folder(spark, "archive_tweets")
    rows = with_day_hour(arch.scan_parquet(_archived(spark, tables_dir)))
    write_day_hour_archive(rows, output, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(output).select(*arch.ARCHIVE_COLUMNS, "day", "hour")


def archive_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder and hour pairs shared by several archive objects, which a per-object download into
    ``<folder>/<hour>.parquet`` would overwrite: ``folder, hour, objects, rows, lost_rows``.

    ``lost_rows`` counts the rows of all but the largest object of the pair (the least a single
    surviving file loses).
    """
    rows = _archived(spark, tables_dir).where(F.col("object_key").endswith(".parquet"))
    key = F.col("object_key")
    per_object = rows.groupBy(
        arch.object_folder(key).alias("folder"), arch.object_hour(key).alias("hour"), "object_key"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_object.groupBy("folder", "hour")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("n").alias("rows"), F.max("n").alias("_largest"))
        .where(F.col("objects") > 1)
        .select("folder", "hour", "objects", "rows", (F.col("rows") - F.col("_largest")).alias("lost_rows"))
    )


def archive_unique_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct tweet with its number of copies and of distinct objects holding it."""
    return _archived(spark, tables_dir).groupBy(*arch.ARCHIVE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("object_key").alias("objects")
    )


def archive_daily_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and unicode label, the number of archived tweets with content."""
    rows = keep_content(_archived(spark, tables_dir)).select("date", "content")
    labelled = lang.label_posts_auto(rows, stopwords(spark, tables_dir), "unicode", text_col="content")
    return labelled.groupBy(utc_day(F.col("date")).alias("day"), "language").agg(F.count(F.lit(1)).alias("tweets"))


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "search_hits")


def scan_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit of the index export with its id, score and stored document fields."""
    return idx.scan_index(_hits(spark, tables_dir))


def unwrap_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit replaced by its document."""
    return idx.unwrap_hits(_hits(spark, tables_dir))


def parse_index_date(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.mmmZ``, ``YYYY-MM-DD HH:MM:SS`` (UTC) or epoch milliseconds, else NULL."""
    millis = text.try_cast("bigint")
    in_range = millis.between(_MIN_MILLIS, _MAX_MILLIS)
    return (
        F.when(
            text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"),
            parse_utc(text, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"),
        )
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), parse_utc(text, "yyyy-MM-dd HH:mm:ss"))
        .when(text.rlike(r"^\d+\z") & in_range, F.timestamp_millis(millis))
    )


def staged_rows(hits: DataFrame) -> DataFrame:
    """Staged hits as archive rows: one per ``_id``, date parsed, UTC day and hour added."""
    docs = hits.where(F.col("_source").isNotNull()).dropDuplicates(["_id"])
    rows = docs.select(
        "_id",
        F.col("_source.content").alias("content"),
        parse_index_date(F.col("_source.date")).alias("date"),
        F.col("_source.location").alias("location"),
        F.col("_source.username").alias("username"),
    )
    return with_day_hour(rows)


STAGED_COLUMNS = ["_id", "content", "date", "location", "username", "day", "hour"]
STAGED_SCHEMA = "_id string, content string, date timestamp, location string, username string, day date, hour int"


def read_staged_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive that ``archive_staged_hits`` fills."""
    return spark.read.schema(STAGED_SCHEMA).parquet(archive).select(*STAGED_COLUMNS)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def archive_staged_hits(
    spark: SparkSession,
    hits: DataFrame,
    archive: str,
    remove_staged: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Append hits not yet archived to the day/hour archive at ``archive``, each ``_id`` once.

    Hits already present (same ``_id``, day and hour) are skipped, so a rerun after success or
    failure adds nothing twice.  ``remove_staged`` (for example an index delete by id) is called
    with the usable ids of ``hits`` only after the archive write has committed.
    """
    rows = rows_staged = staged_rows(hits)
    if _path_exists(spark, archive):
        done = read_staged_archive(spark, archive).select("_id", "day", "hour")
        # Dated rows join on the partition columns, so only the archive folders of the staged days
        # and hours are read (dynamic partition pruning); undated rows meet the NULL folder only.
        dated = rows.where(F.col("day").isNotNull()).join(done, ["_id", "day", "hour"], "left_anti")
        undated = rows.where(F.col("day").isNull()).join(
            done.where(F.col("day").isNull()).select("_id"), ["_id"], "left_anti"
        )
        rows = dated.unionByName(undated)
    write_day_hour_archive(rows.select(*STAGED_COLUMNS), archive, mode="append")
    if remove_staged is not None:
        # All of this run's hits are in the archive now, whether this run or an earlier one put them there.
        remove_staged(rows_staged.select("_id").distinct())
    return read_staged_archive(spark, archive)


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the same tables (registered as views under their table names).

FILTER_CONTENT_SQL = "SELECT * FROM archived_tweets WHERE content IS NOT NULL AND content <> 'null'"

SCAN_PARQUET_SQL = "SELECT content, date, location, username FROM archived_tweets"

SCAN_ARCHIVE_SQL = (
    "SELECT content, date, location, username, split_part(object_key, '/', 1) AS folder, "
    "substr(regexp_replace(object_key, '^[^/]*/', ''), 1, 2) AS hour "
    "FROM archived_tweets WHERE object_key LIKE '%.parquet'"
)

ARCHIVE_KEY_COLLISIONS_SQL = (
    "SELECT folder, hour, count(*) AS objects, sum(n) AS rows, sum(n) - max(n) AS lost_rows FROM ("
    "SELECT split_part(object_key, '/', 1) AS folder, substr(regexp_replace(object_key, '^[^/]*/', ''), 1, 2) AS hour, "
    "object_key, count(*) AS n FROM archived_tweets WHERE object_key LIKE '%.parquet' GROUP BY ALL) "
    "GROUP BY folder, hour HAVING count(*) > 1"
)

ARCHIVE_UNIQUE_TWEETS_SQL = (
    "SELECT content, date, location, username, count(*) AS copies, count(DISTINCT object_key) AS objects "
    "FROM archived_tweets GROUP BY ALL"
)

ARCHIVE_TWEETS_SQL = (
    "SELECT content, date, location, username, "
    "(DATE '1970-01-01' + CAST(floor(epoch_us(date) / 86400000000) AS INTEGER)) AS day, "
    "CAST(floor(epoch_us(date) / 3600000000) % 24 AS INTEGER) AS hour FROM archived_tweets"
)

SCAN_INDEX_SQL = (
    "SELECT _id, _score, _source.content AS content, _source.date AS date, _source.location AS location, "
    "_source.username AS username FROM search_hits"
)

UNWRAP_HITS_SQL = (
    "SELECT _source.content AS content, _source.date AS date, _source.location AS location, "
    "_source.username AS username FROM search_hits"
)
