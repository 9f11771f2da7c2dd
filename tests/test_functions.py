"""Splitting, tokenizers, stemming and UTF-8 decoding on small hand-made rows."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skylark.functions.porter import porter_stem
from skylark.functions.splitting import split_on_spaces, split_on_whitespace
from skylark.functions.tokens import ascii_tokens, clean_tokens, remove_words, wordpunct_tokens
from skylark.sources.topics import utf8_text


def java_split(text: str, pattern: str) -> list[str]:
    """What Java's String.split(pattern) returns (trailing empty strings removed)."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def evaluate(spark, texts, expr):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = frame.select("i", expr(F.col("t")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


SPLIT_CASES = [
    ("a  a ", ["a", "", "a"], ["a", "a"]),
    (" a", ["", "a"], ["", "a"]),
    ("a\na", ["a\na"], ["a", "a"]),
    ("", [""], [""]),
    ("  ", [], []),
]


def test_split_matches_java_examples(spark):
    texts = [c[0] for c in SPLIT_CASES]
    assert evaluate(spark, texts, split_on_spaces) == [c[1] for c in SPLIT_CASES]
    assert evaluate(spark, texts, split_on_whitespace) == [c[2] for c in SPLIT_CASES]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\r\x0b\x0cab é", max_size=12), min_size=1, max_size=20))
def test_split_matches_java_on_random_text(spark, texts):
    assert evaluate(spark, texts, split_on_spaces) == [java_split(t, " ") for t in texts]
    assert evaluate(spark, texts, split_on_whitespace) == [java_split(t, "[ \t\n\x0b\x0c\r]+") for t in texts]


def test_split_keeps_null(spark):
    assert evaluate(spark, [None], split_on_spaces) == [None]


def test_ascii_tokens(spark):
    texts = ["el perro está", " Hello, World!", "12345 !!!", "the\nand", "  ", "don't", "", "123"]
    got = evaluate(spark, texts, ascii_tokens)
    assert got == [["el", "perro", "est"], ["", "hello", "world"], [], ["theand"], [], ["dont"], [""], [""]]


def test_wordpunct_tokens(spark):
    got = evaluate(spark, ["don't", "RT @bob:", "COVID-19", "Está ÉL", "#Covid19 x"], wordpunct_tokens)
    assert got == [["don", "'", "t"], ["rt", "@", "bob", ":"], ["covid", "-", "19"], ["está", "él"], ["#", "covid19", "x"]]


def test_clean_tokens(spark):
    texts = [
        "<b>Running</b> dogs, running!",
        "café COVID-19",
        "RT @bob https://t.co/Ab1 #Virus",
        "x < y and y > z",
        "x <b\nc> z",
        "x <b\rc> z",
    ]
    got = evaluate(spark, texts, clean_tokens)
    assert got == [
        ["running", "dogs", "running"],
        ["caf", "covid"],
        ["rt", "bob", "https", "t", "co", "ab", "virus"],
        ["x", "z"],
        ["x", "b", "c", "z"],
        ["x", "z"],
    ]


def test_remove_words_keeps_order_and_repeats(spark):
    stop = ["the", "and", "of", "i", "can", "t"]
    got = evaluate(spark, ["I can't go go", "the and of", "b a b"], lambda c: remove_words(clean_tokens(c), stop))
    assert got == [["go", "go"], [], ["b", "a", "b"]]


@pytest.mark.parametrize(
    "word,stem",
    [
        ("running", "run"), ("caresses", "caress"), ("relational", "relat"), ("ponies", "poni"),
        ("agreed", "agre"), ("plastered", "plaster"), ("motoring", "motor"), ("hopping", "hop"),
        ("filing", "file"), ("happy", "happi"), ("generalizations", "gener"), ("oscillators", "oscil"),
        ("be", "be"), ("a", "a"), ("controll", "control"), ("adoption", "adopt"),
    ],
)
def test_porter_examples(word, stem):
    assert porter_stem(word) == stem


@settings(max_examples=40, deadline=None)
@given(st.lists(st.binary(max_size=8), min_size=1, max_size=12))
def test_utf8_decoding_matches_replacement_decoder(spark, values):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, b binary")
    got = [r["s"] for r in frame.select("i", utf8_text(F.col("b")).alias("s")).orderBy("i").collect()]
    assert got == [v.decode("utf-8", "replace") for v in values]
