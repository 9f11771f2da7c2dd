"""Batch jobs over plain text files (``text_lines``) and the stopword files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.splitting import split_on_spaces
from skylark.operators.words import count_words, report_lines, stepped_word_scores
from skylark.plans.common import LEXICON_SQL, SPACE_SPLIT, java_split_sql, stopwords, table
from skylark.session import job_folder
from skylark.sources.text import as_read_line
from skylark.sources.text import scan_text as read_lines


def _text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "text_lines")


def scan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line as a text reader returns it: ``file_name, line_no, value``."""
    return read_lines(_text_lines(spark, tables_dir))


def word_report(lines: DataFrame, output: str, line_col: str = "value") -> DataFrame:
    """Count space-separated words and write one ``word: count`` line per word as text files."""
    counts = report_lines(count_words(lines, split_on_spaces(F.col(line_col)), name="count"))
    counts.select("line").write.mode("overwrite").text(output)
    return counts


def file_word_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Word counts of the text files, written as report lines; returns ``word, count, line``."""
    output = output or job_folder(spark, "file_word_report")
    lines = _text_lines(spark, tables_dir).select(as_read_line(F.col("line")).alias("value"))
    return word_report(lines, output).select("word", "count", "line")


def stepped_word_count(spark: SparkSession, tables_dir: str, step: int = 1) -> DataFrame:
    """Per distinct word of the text files: ``score = 1 + step * (n - 1)``."""
    lines = _text_lines(spark, tables_dir).select(as_read_line(F.col("line")).alias("value"))
    return stepped_word_scores(lines, split_on_spaces(F.col("value")), step)


def stopword_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``(language, word)`` lexicon from the stopword file lines."""
    return stopwords(spark, tables_dir)


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the same tables (registered as views under their table names).

SCAN_TEXT_SQL = "SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS value FROM text_lines"

_LINE_WORDS = java_split_sql("regexp_replace(line, '\\r$', '')", SPACE_SPLIT)

STEPPED_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS score FROM (SELECT unnest({_LINE_WORDS}) AS word FROM text_lines) GROUP BY word"
)

FILE_WORD_REPORT_SQL = (
    f"SELECT word, count(*) AS count, word || ': ' || CAST(count(*) AS VARCHAR) AS line "
    f"FROM (SELECT unnest({_LINE_WORDS}) AS word FROM text_lines) GROUP BY word"
)

STOPWORD_TABLE_SQL = f"WITH {LEXICON_SQL} SELECT language, word FROM lexicon"
