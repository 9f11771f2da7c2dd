"""Word splitting with the semantics of Java's ``String.split``.

The counting jobs split text the way a JVM program does with ``text.split(" ")`` or
``text.split("\\s+")``: leading and inner empty strings are kept, trailing empty strings are
dropped, and an empty text gives one empty word.  Spark's ``split`` keeps trailing empties, so the
trailing separators are removed first and a text made only of separators gives an empty array.
Everything stays a built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return (ASCII only).
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
SPACE = " "
SPACE_RUN = " +"


def java_split(text: Column, separator: str, trailing: str) -> Column:
    """Split ``text`` at regex ``separator`` like Java's ``String.split(separator)``.

    ``trailing`` matches a run of separators at the very end of the text (it must end in ``\\z``).
    NULL text gives NULL.
    """
    trimmed = F.regexp_replace(text, trailing, "")
    empty = F.array().cast("array<string>")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(trimmed == "", empty)
        .otherwise(F.split(trimmed, separator, -1))
    )


def split_on_spaces(text: Column) -> Column:
    """Words between single spaces (U+0020 only); tabs and newlines stay inside words."""
    return java_split(text, SPACE, r" +\z")


def split_on_whitespace(text: Column) -> Column:
    """Words between runs of space, tab, newline, vertical tab, form feed and carriage return."""
    return java_split(text, WHITESPACE_RUN, WHITESPACE_RUN + r"\z")


def split_on_space_runs(text: Column) -> Column:
    """Words between runs of spaces (used after everything but letters and spaces is deleted)."""
    return java_split(text, SPACE_RUN, r" +\z")
