"""Porter stemming, as published in M. F. Porter, "An algorithm for suffix stripping" (1980).

``porter_stem`` implements steps 1a to 5b of the paper for one lower-case word.  It is a small
per-word helper: the Spark step ``stem_token_arrays`` is an Arrow-batched pandas UDF that stems the
distinct words of each Arrow batch once, so repeated words cost a dictionary lookup.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Step 2 rules of the paper (suffix, replacement); applied when the remaining stem has m > 0.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
# Step 3 rules of the paper; applied when the remaining stem has m > 0.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
    ("ness", ""),
]
# Step 4 suffixes of the paper; removed when the remaining stem has m > 1 ("ion" also needs the
# stem to end in s or t).
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
    "ism", "ate", "iti", "ous", "ive", "ize",
]


def _consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in "aeiou":
        return False
    if ch == "y":
        return i == 0 or not _consonant(word, i - 1)
    return True


def measure(stem: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-consonant sequences."""
    m = 0
    after_vowel = False
    for i in range(len(stem)):
        consonant = _consonant(stem, i)
        if consonant and after_vowel:
            m += 1
        after_vowel = not consonant
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _consonant(stem, i) for i in range(len(stem)))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _consonant(word, len(word) - 1)


def _cvc(word: str) -> bool:
    n = len(word)
    return (
        n >= 3
        and _consonant(word, n - 3)
        and not _consonant(word, n - 2)
        and _consonant(word, n - 1)
        and word[-1] not in "wxy"
    )


def _longest(word: str, suffixes):
    best = None
    for suffix in suffixes:
        key = suffix[0] if isinstance(suffix, tuple) else suffix
        if word.endswith(key) and (best is None or len(key) > len(best[0] if isinstance(best, tuple) else best)):
            best = suffix
    return best


def _step1(word: str) -> str:
    if word.endswith("sses") or word.endswith("ies"):
        word = word[:-2]
    elif word.endswith("ss"):
        pass
    elif word.endswith("s"):
        word = word[:-1]

    tidy = False
    if word.endswith("eed"):
        if measure(word[:-3]) > 0:
            word = word[:-1]
    elif word.endswith("ed") and _has_vowel(word[:-2]):
        word, tidy = word[:-2], True
    elif word.endswith("ing") and _has_vowel(word[:-3]):
        word, tidy = word[:-3], True
    if tidy:
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif _double_consonant(word) and word[-1] not in "lsz":
            word = word[:-1]
        elif measure(word) == 1 and _cvc(word):
            word += "e"

    if word.endswith("y") and _has_vowel(word[:-1]):
        word = word[:-1] + "i"
    return word


def _replace(word: str, rules, min_measure: int) -> str:
    rule = _longest(word, rules)
    if rule is None:
        return word
    suffix, replacement = rule
    stem = word[: len(word) - len(suffix)]
    if measure(stem) > min_measure:
        return stem + replacement
    return word


def _step4(word: str) -> str:
    suffix = _longest(word, STEP4_SUFFIXES)
    if suffix is None:
        return word
    stem = word[: len(word) - len(suffix)]
    if measure(stem) <= 1:
        return word
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return word
    return stem


def _step5(word: str) -> str:
    if word.endswith("e"):
        stem = word[:-1]
        m = measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            word = stem
    if measure(word) > 1 and _double_consonant(word) and word.endswith("l"):
        word = word[:-1]
    return word


def porter_stem(word: str) -> str:
    """Stem one lower-case word; words of one or two letters are returned unchanged."""
    if len(word) <= 2:
        return word
    word = _step1(word)
    word = _replace(word, STEP2_RULES, 0)
    word = _replace(word, STEP3_RULES, 0)
    word = _step4(word)
    return _step5(word)


def _stem_array(tokens, cache: dict[str, str]):
    if tokens is None:
        return None
    out = []
    for token in tokens:
        stem = cache.get(token)
        if stem is None:
            stem = cache[token] = porter_stem(token)
        if stem:
            out.append(stem)
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def stem_token_arrays(tokens: pd.Series) -> pd.Series:
    """Stem every token of each array; empty stems are dropped and NULL arrays stay NULL."""
    cache: dict[str, str] = {}
    return tokens.map(lambda arr: _stem_array(arr, cache))
