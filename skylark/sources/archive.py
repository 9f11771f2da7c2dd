"""The Parquet archive of tweets: hourly objects under day folders (``<day>/<HH>...parquet``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_COLUMNS = ["content", "date", "location", "username"]


def read_archive_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.parquet`` object below ``root`` as one table, with its key relative to ``root``.

    One scan over all files (no per-file union), so the plan stays small however many objects exist.
    """
    frame = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
    )
    # The archive has two levels, so the key is the last two segments of the file path.
    key = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)\z", 1)
    return frame.select(*ARCHIVE_COLUMNS, key.alias("object_key"))


def object_folder(key: Column) -> Column:
    """The part of an object key before its first ``/``."""
    return F.substring_index(key, "/", 1)


def object_hour(key: Column) -> Column:
    """The first two characters after the first ``/`` of an object key, kept as text."""
    return F.substring(F.regexp_replace(key, r"^[^/]*/", ""), 1, 2)


def scan_archive(rows: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Rows of ``.parquet`` objects tagged with ``folder`` and ``hour`` from their object key."""
    key = F.col(key_col)
    return rows.where(key.endswith(".parquet")).select(
        *ARCHIVE_COLUMNS, object_folder(key).alias("folder"), object_hour(key).alias("hour")
    )


def scan_parquet(rows: DataFrame) -> DataFrame:
    """The archive's rows with the four tweet columns, every file and every row kept."""
    return rows.select(*ARCHIVE_COLUMNS)
