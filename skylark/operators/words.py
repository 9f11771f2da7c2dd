"""Word splitting into rows and word counting.

Counting is ``groupBy(word)`` with a partial (map-side) aggregate before the shuffle, so a very
frequent word costs one partial row per task, not one shuffled row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_present(frame: DataFrame, array: Column, name: str, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``array``: the ``keep`` columns and the element as ``name``.

    Empty and NULL arrays give no row.  The outer generator plus a NULL filter is used because a
    plain ``explode`` makes Spark infer a ``size(array) > 0`` filter below the generator, which
    copies the whole array expression (tokenizers, labels) and evaluates it twice per row.
    """
    keep = keep or []
    return frame.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())


def explode_words(frame: DataFrame, words: Column, keep: list[str] | None = None, name: str = "word") -> DataFrame:
    """One row per element of the ``words`` array: the ``keep`` columns, ``pos`` (0-based) and ``name``."""
    keep = keep or []
    return (
        frame.select(*keep, F.posexplode_outer(words).alias("pos", name))
        .where(F.col("pos").isNotNull())
        .withColumn("pos", F.col("pos").cast("int"))
    )


def count_words(frame: DataFrame, words: Column, name: str = "count", by: list[str] | None = None) -> DataFrame:
    """Occurrences of each distinct word (and ``by`` keys): ``[*by], word, <name>``."""
    by = by or []
    return explode_present(frame, words, "word", by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias(name))


def stepped_score(occurrences: Column, step: int) -> Column:
    """``1 + step * (n - 1)``: a word scores 1, plus ``step`` per repeat (``step=1`` is a count)."""
    if step < 0:
        raise ValueError("step must be non-negative")
    return (F.lit(1) + F.lit(int(step)) * (occurrences - F.lit(1))).cast("bigint")


def stepped_word_scores(frame: DataFrame, words: Column, step: int = 1, by: list[str] | None = None) -> DataFrame:
    """Per distinct word (and ``by`` keys): ``score = 1 + step * (n - 1)`` for ``n`` occurrences."""
    counts = count_words(frame, words, name="_n", by=by)
    return counts.select(*(by or []), "word", stepped_score(F.col("_n"), step).alias("score"))


def report_lines(counts: DataFrame, word_col: str = "word", count_col: str = "count") -> DataFrame:
    """Adds ``line``: the word, a colon, a space and the count (``the: 12``)."""
    return counts.withColumn(
        "line", F.concat(F.col(word_col), F.lit(": "), F.col(count_col).cast("string"))
    )
