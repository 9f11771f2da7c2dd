"""Text quality rules: a table of thresholds compiled into one projection of built-in functions.

Words are runs of characters other than a space, tab, line feed, vertical tab, form feed or
carriage return.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "in", "is", "it", "not", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "das", "dem", "den", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "und", "von", "zu",
    "au", "aux", "ce", "dans", "des", "du", "est", "et", "le", "les", "par", "pas", "pour", "que", "qui", "un", "une",
    "como", "con", "de", "del", "el", "en", "es", "la", "las", "los", "no", "para", "por", "se", "su", "una", "y",
)


class Rule(NamedTuple):
    """Keep a text only if ``low <= measure <= high``; a bound of None is open."""

    measure: str
    low: float | None
    high: float | None


# Ratios are per word unless they say otherwise.  Rules on lines and stop words are wide enough
# for lists, tables of contents and short notes.
RULES = (
    Rule("mean_word_length", 2.0, 16.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("doubled_marks_per_word", None, 0.2),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.5),
    Rule("ellipsis_line_share", None, 0.5),
)
_WORK_COLUMNS = ("_text", "_words", "_lines", "_hashes", "_windows", "_sorted", "_places")
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 8-word windows that occur twice or more in ``_words``."""
    size = F.size("_words")
    frame = frame.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    full = F.slice("_hashes", 1, F.greatest(size - (WINDOW - 1), F.lit(0)))
    windows = F.transform(full, lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, WINDOW)]))
    frame = frame.withColumn("_windows", windows)
    # Only texts with a repeated window are sorted: equal windows then stand side by side.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    frame = frame.withColumn("_sorted", F.when(repeats, F.sort_array(placed)))
    again = F.filter(
        "_sorted",
        lambda s, k: (s["w"] == F.get("_sorted", k - 1)["w"]) | (s["w"] == F.get("_sorted", k + 1)["w"]),
    )
    frame = frame.withColumn("_places", F.sort_array(F.transform(again, lambda s: s["i"])))
    covered = F.aggregate(
        "_places",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words")),
    )["words"]
    return frame.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))


def _count(condition: Column) -> Column:
    return F.size(condition).cast("bigint")


def text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add counts and ratios of each text to ``documents``; see ``RULES`` for their use.

    Ratios of texts without words or lines are 0.  Columns of the same names are replaced.
    """
    frame = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    frame = frame.withColumn("_words", F.array_remove(F.split("_text", BLANKS + "+"), ""))
    worded = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    frame = _repeated_words(frame.withColumn("_lines", worded))
    stops = F.filter("_words", lambda w: w.isin(*STOP_WORDS))
    counts = {
        "n_words": _count(F.col("_words")),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": _count(F.col("_lines")) - _count(F.array_distinct("_lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": _count(F.col("_lines")),
        "n_stop_words": _count(stops),
        "n_doubled_marks": F.regexp_count("_text", F.lit(r"[!?*#$%&]{2}")).cast("bigint"),
        "n_ellipsis_lines": _count(F.filter("_lines", lambda line: line.rlike(r"(\.\.\.|…)[\x20\x09-\x0D]*$"))),
    }
    frame = frame.withColumns(counts).drop(*_WORK_COLUMNS)

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return frame.withColumns({
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "doubled_marks_per_word": ratio("n_doubled_marks", "n_words"),
        "stop_word_share": ratio("n_stop_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "ellipsis_line_share": ratio("n_ellipsis_lines", "n_lines"),
    })


def quality_verdicts(documents: DataFrame, text: str = "text", rules: Iterable[Rule] = RULES) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept`` to ``documents``.

    ``base_failed``: fewer than 20 words, or more than 30 percent of the words in repeated windows.
    ``failed_rules`` names the measures outside their bounds.  A text is kept if both are clear.
    Null and empty texts fail; equal texts get equal verdicts.
    """
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        outside = (value < rule.low if rule.low is not None else F.lit(False)) | (
            value > rule.high if rule.high is not None else F.lit(False)
        )
        broken.append(F.when(outside, rule.measure))
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    frame = text_measures(documents, text).withColumns({"base_failed": base, "failed_rules": failed})
    return frame.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def keep_good_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text passes the rules, with their own columns."""
    # The row number keeps Spark from moving the filter, with a copy of every measure, below them.
    once = F.when(F.monotonically_increasing_id() >= 0, F.col("kept"))
    # Numbered names keep the documents' own columns apart from the measures.
    numbered = [f"_{k}" for k in range(len(documents.columns))]
    verdicts = quality_verdicts(documents.toDF(*numbered), numbered[documents.columns.index(text)])
    return verdicts.withColumn("kept", once).where("kept").select(*numbered).toDF(*documents.columns)
