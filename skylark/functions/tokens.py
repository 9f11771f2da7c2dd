"""Tokenizers used for language identification, keyword matching and text features.

All of them are built-in regular-expression functions evaluated on the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylark.functions.splitting import split_on_space_runs

# Word runs (Unicode letters, numbers, underscore) or runs of other non-whitespace characters.
WORDPUNCT_PATTERN = r"(?U)[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"
# A tag ('<', then one or more non-newline characters, as few as possible, then '>') or any
# character that is not an ASCII letter.
CLEAN_PATTERN = r"<[^\n]+?>|[^a-zA-Z]"


def ascii_tokens(text: Column, exact: bool = True) -> Column:
    """Delete all but ASCII letters and spaces, lower-case, split at runs of spaces.

    Accented letters, digits, tabs and newlines vanish, so words around a newline fuse.
    With ``exact`` the empty tokens follow Java's ``split``: a leading space run gives one empty
    first token and a text left empty gives one empty token.  Without it, empty tokens may appear
    anywhere; that form references ``text`` once and suits lookups, where empty tokens never match.
    """
    letters = F.lower(F.regexp_replace(text, "[^a-zA-Z ]", ""))
    if not exact:
        return F.split(letters, " +", -1)
    return split_on_space_runs(letters)


def wordpunct_tokens(text: Column) -> Column:
    """Maximal runs of word characters and of punctuation, each lower-cased by Unicode rules."""
    runs = F.regexp_extract_all(text, F.lit(WORDPUNCT_PATTERN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def clean_tokens(text: Column) -> Column:
    """Blank tags and non-letters, split at whitespace (no empty tokens), lower-case."""
    cleaned = F.lower(F.regexp_replace(text, CLEAN_PATTERN, " "))
    return F.regexp_extract_all(cleaned, F.lit("[a-z]+"), 0)


def remove_words(tokens: Column, words: Iterable[str]) -> Column:
    """Drop tokens found in ``words``, keeping order and repeats (unlike ``array_except``)."""
    word_list = sorted(set(words))
    if not word_list:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(word_list))
