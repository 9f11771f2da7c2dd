"""Stopword files: one word per line, one file per language (``english.txt`` and so on)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stopword_table(lines: DataFrame, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """Distinct ``(language, word)`` pairs from stopword file lines.

    The language is the file name without ``.txt``; words are trimmed of surrounding whitespace
    (carriage returns included) and empty lines are dropped.  Case and accents are kept.
    """
    base = F.regexp_extract(F.col(file_col), r"([^/]*)\z", 1)
    language = F.regexp_replace(base, r"\.txt\z", "")
    word = F.regexp_replace(F.col(line_col), r"(?U)^\s+|\s+\z", "")
    return (
        lines.select(language.alias("language"), word.alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def read_stopword_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``<language>.txt`` files into the ``(language, word)`` table."""
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )
    return stopword_table(lines)
