"""Shared pieces of the batch jobs: table reads and the stopword lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylark.operators.language import load_lexicon
from skylark.sources.stopwords import stopword_table
from skylark.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``(language, word)`` lexicon table built from the stopword file lines."""
    return stopword_table(table(spark, tables_dir, "stopword_lines"))


def lexicon(spark: SparkSession, tables_dir: str) -> dict[str, list[str]]:
    """The lexicon as word lists per language (a small, size-checked dimension)."""
    return load_lexicon(stopwords(spark, tables_dir))


# ---------------------------------------------------------------- SQL fragments
# Shared pieces of the DuckDB statements that state the jobs' results over the same tables
# (registered as views under their table names).


def java_split_sql(expr: str, separator: str) -> str:
    """DuckDB expression splitting ``expr`` at regex ``separator`` like Java's ``String.split``."""
    trimmed = f"regexp_replace({expr}, '({separator})+$', '')"
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = '' THEN [''] "
        f"WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({trimmed}, '{separator}') END"
    )


SPACE_SPLIT = " "
WHITESPACE_SPLIT = "[ \\t\\n\\v\\f\\r]+"

LEXICON_SQL = r"""
lexicon AS (
    SELECT DISTINCT language, word FROM (
        SELECT regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.txt$', '') AS language,
               regexp_replace(line, '^\s+|\s+$', '', 'g') AS word
        FROM stopword_lines
    ) WHERE word <> ''
),
lists AS (
    SELECT coalesce(list(word) FILTER (WHERE language = 'english'), []::VARCHAR[]) AS en_words,
           coalesce(list(word) FILTER (WHERE language = 'spanish'), []::VARCHAR[]) AS es_words,
           coalesce(list(word) FILTER (WHERE language = 'italian'), []::VARCHAR[]) AS it_words,
           coalesce(list(word) FILTER (WHERE language = 'french'), []::VARCHAR[]) AS fr_words
    FROM lexicon
)"""

ASCII_TOKENS_SQL = java_split_sql("lower(regexp_replace(text, '[^a-zA-Z ]', '', 'g'))", " +")
WORDPUNCT_TOKENS_SQL = (
    r"list_transform(regexp_extract_all(text, '[\pL\pN_]+|[^\pL\pN_\s]+'), lambda t: lower(t))"
)


def scores_sql(tokens: str) -> str:
    """Distinct stopword hits per language for a token list (``lists`` must be in scope)."""
    return (
        f"len(list_intersect({tokens}, en_words)) AS en, len(list_intersect({tokens}, es_words)) AS es, "
        f"len(list_intersect({tokens}, it_words)) AS it, len(list_intersect({tokens}, fr_words)) AS fr"
    )


ASCII_LABEL_SQL = (
    "CASE WHEN es >= en AND es >= it AND es >= fr THEN 'spanish' WHEN en >= it AND en >= fr THEN 'english' "
    "WHEN it >= fr THEN 'italian' ELSE 'french' END"
)
UNICODE_LABEL_SQL = (
    "CASE WHEN en >= es AND en >= it AND en >= fr THEN 'english' WHEN es >= it AND es >= fr THEN 'spanish' "
    "WHEN it >= fr THEN 'italian' ELSE 'french' END"
)


def utc_day_sql(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


def labelled_sql(columns: str, profile: str) -> str:
    """CTEs ``lexicon, lists, scored, labelled``: statuses with non-NULL text and their label."""
    tokens = ASCII_TOKENS_SQL if profile == "ascii" else WORDPUNCT_TOKENS_SQL
    label = ASCII_LABEL_SQL if profile == "ascii" else UNICODE_LABEL_SQL
    return (
        f"WITH {LEXICON_SQL},\n"
        f"tokens AS (SELECT {columns}, {tokens} AS tok FROM statuses WHERE text IS NOT NULL),\n"
        f"scored AS (SELECT {columns}, {scores_sql('tok')} FROM tokens, lists),\n"
        f"labelled AS (SELECT {columns}, {label} AS language FROM scored)\n"
    )
