"""Plain-Python statements of query results, row by row, for queries without a SQL statement."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import pyarrow.parquet as pq
from skylark.functions.porter import porter_stem

LANGS = ("english", "spanish", "italian", "french")
ORDER = {"unicode": ("english", "spanish", "italian", "french"), "ascii": ("spanish", "english", "italian", "french")}


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def java_split(text: str, pattern: str) -> list[str]:
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lexicon(tables_dir: str) -> dict[str, set[str]]:
    lex = {lang: set() for lang in LANGS}
    for r in rows(tables_dir, "stopword_lines"):
        word = r["line"].strip()
        if word:
            lex.setdefault(r["file_name"].removesuffix(".txt"), set()).add(word)
    return lex


def ascii_tokens(text: str) -> list[str]:
    return java_split(re.sub("[^a-zA-Z ]", "", text).lower(), " +")


def wordpunct_tokens(text: str) -> list[str]:
    return [t.lower() for t in re.findall(r"[^\W]+|[^\w\s]+", text)]


def label(text: str | None, lex, profile: str) -> str | None:
    if text is None:
        return None
    tokens = set(ascii_tokens(text) if profile == "ascii" else wordpunct_tokens(text))
    scores = {lang: len(tokens & lex.get(lang, set())) for lang in LANGS}
    best = max(scores.values())
    return next(lang for lang in ORDER[profile] if scores[lang] == best)


def clean_tokens(text: str) -> list[str]:
    return re.sub(r"<[^\n]+?>|[^a-zA-Z]", " ", text).lower().split()


def stems(text: str, english: set[str]) -> list[str]:
    return [s for s in (porter_stem(t) for t in clean_tokens(text) if t not in english) if s]


def utf8(data: bytes | None) -> str | None:
    return None if data is None else bytes(data).decode("utf-8", "replace")


def second(ts: dt.datetime) -> dt.datetime:
    return utc(ts).replace(microsecond=0)


def text_topic_counts(tables_dir: str) -> Counter:
    counts: Counter = Counter()
    for r in rows(tables_dir, "text_records"):
        value = utf8(r["value"])
        if value is None:
            continue
        for w in java_split(value, "[ \t\n\x0b\x0c\r]+"):
            counts[(second(r["timestamp"]), w)] += 1
    return counts


def socket_scores(tables_dir: str, step: int = 1) -> dict:
    counts: Counter = Counter()
    for r in rows(tables_dir, "socket_lines"):
        ts = utc(r["received_at"])
        start = dt.datetime(1970, 1, 1) + dt.timedelta(
            seconds=5 * math.floor((ts - dt.datetime(1970, 1, 1)).total_seconds() / 5)
        )
        for w in java_split(r["line"], " "):
            counts[(start, w)] += 1
    return {k: 1 + step * (n - 1) for k, n in counts.items()}


def feature_statistics(tables_dir: str):
    """Per term: (term_count, doc_freq), and the number of documents."""
    english = lexicon(tables_dir)["english"]
    term_count: Counter = Counter()
    doc_freq: Counter = Counter()
    n_docs = 0
    for r in rows(tables_dir, "archived_tweets"):
        if r["content"] is None or r["content"] == "null":
            continue
        n_docs += 1
        tokens = stems(r["content"], english)
        term_count.update(tokens)
        doc_freq.update(set(tokens))
    return term_count, doc_freq, n_docs
