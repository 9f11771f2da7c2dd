"""Phrase mining against a plain count, on made-up texts."""

from __future__ import annotations

import collections
import random
import re

from skylark.llm.phrases import mine_phrases, top_phrases

SCHEMA = "text string, lang string, phrase int"


def expected(rows, longest=4, least=30, inside=80):
    counts, totals = collections.Counter(), collections.Counter()
    for text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    phrases = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    covered = {
        (p[0], *p[i:j]) for p, a in phrases.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) - 1 and 100 * a >= inside * counts[(p[0], *p[i:j])]
    }
    found = set()
    for p, a in phrases.items():
        if p not in covered:
            cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])], k) for k in range(1, len(p) - 1)]
            score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for left, right, k in cuts)
            found.add((p[0], " ".join(p[1:]), a, left, right, score))
    return found, totals


def made_up(n):
    draw = random.Random(n)
    words = ["New", "york", "city", "É", "é", "a", "b", "the", "of", "x-y", "日本"]
    texts = []
    for k in range(n):
        parts = [draw.choice(["New York City ", "of the a", *words]) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", ""]) for _ in range(draw.randrange(40))]
        texts.append(("".join(parts), draw.choice(["en", "fr", None]), k))
    return [*texts, *texts[:40], (None, "en", 1), ("", None, 1), (" \t.", "xx", None), ("a " * 5000, "long", 0)]


def test_phrases_match_a_plain_count(spark):
    rows = made_up(300)
    phrases, words = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least=5)
    found, totals = expected(rows, least=5)
    assert {tuple(r) for r in phrases.collect()} == found and len(found) > 100
    assert dict(words.collect()) == {lang: n for lang, n in totals.items() if n}


def test_top_phrases(spark, small_tables):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    found, totals = expected([(r.text, r.lang, None) for r in documents.select("text", "lang").collect()])
    wanted = set()
    for lang, total in totals.items():
        own = sorted((-score, -a, phrase.encode(), left, right) for name, phrase, a, left, right, score in found if name == lang)
        wanted |= {(lang, k + 1, p.decode(), -a, left, right, total, -s) for k, (s, a, p, left, right) in enumerate(own[:5])}
    assert {tuple(r) for r in top_phrases(documents, most=5).collect()} == wanted
    assert top_phrases(documents.limit(0)).count() == 0
