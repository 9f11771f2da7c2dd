"""Plain text files as one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the given files or folders: ``file_name``, ``value``.

    Spark's text reader already ends lines at ``\\n``, ``\\r\\n`` and ``\\r``.
    """
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"), "value")


def as_read_line(line: Column) -> Column:
    """A stored line as a text reader returns it: one trailing carriage return removed."""
    return F.regexp_replace(line, r"\r\z", "")


def scan_text(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows of (file_name, line_no, line) as a text reader returns them: ``file_name, line_no, value``."""
    return lines.select("file_name", "line_no", as_read_line(F.col(line_col)).alias("value"))
