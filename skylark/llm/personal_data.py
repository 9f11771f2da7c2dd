"""Personal data in texts: e-mail and IP addresses, card and phone numbers, secrets.

Strict patterns find the certain spans.  Looser patterns propose further ones, on which several
weak labelers vote: the form, lists of known endings and prefixes, the words nearby and the
characters around.  Expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeler is, and a logistic classifier learnt from its verdicts decides each span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.session import job_folder

KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Matches begin where a run of digits does: a search from each digit would reread long runs.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")

_LOOSE = (
    ("phone", re.compile(r"(?<![\w+.-])(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])")),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")),
    ("secret", re.compile(r"\b[A-Z]{4}[A-Z0-9]{16}\b")),
)
_ASSIGNED = re.compile(r"(?i:password|passwd|token|secret|api_?key)\s*[=:]\s*(\"[^\"\n]{8,}\"|[^\s\"]{8,})")
_SPELLED = re.compile(r"[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]+)+")

# Endings, prefixes and words that speak for a kind.
_KNOWN = {
    "email": re.compile(r"(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$"),
    "ip": re.compile(r"^(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.|^[0-9a-fA-F]+:"),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    "phone": re.compile(r"^(?:\+(?:1|33|34|39|44|49)\D|\(?[2-9][0-9]{2}\D)"),
    "secret": re.compile(r"^(?:AKIA|ASIA|(?i:password|passwd|token|secret|api))"),
}
_NEAR = re.compile(r"(?i)\b(?:e-?mail|mail|contact|call|phone|tel|fax|mobile|card|visa|credit|server|host|address|login|key|write)\b")
_AGAINST = re.compile(r"(?i)\b(?:isbn|issn|version|invoice|order|article|section|page|pages|figure|table|item|total|sum|year)\b")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    pattern: str


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@``: a search from every letter would reread long words."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans of the strict patterns, by start and then by kind."""
    if not _ANY.search(text):
        return []
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in _LOOSE:
        for m in pattern.finditer(text):
            yield kind, *m.span()
    if "=" in text or ":" in text:
        for m in _ASSIGNED.finditer(text):
            yield "secret", *m.span()
    if "at]" in text or "at)" in text:
        done = 0
        for m in _SPELLED.finditer(text):
            # As with ``@``, the name is read backwards from the sign.
            last = start = m.start() - (text[m.start() - 1 : m.start()] == " ")
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < last:
                done = m.end()
                yield "email", start, done


def _votes(text: str, kind: str, start: int, end: int) -> str:
    """What each labeler says (+, - or 0), then features of the span, as one short string."""
    found, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 20]
    digits, letters = sum(c.isdigit() for c in found), sum(c.isalpha() for c in found)
    form = {
        "email": "@" in found or "at" in found, "ip": found.count(".") == 3 or found.count(":") == 7,
        "card": digits in (15, 16), "phone": digits in range(9, 13), "secret": digits >= 1 and letters >= 2,
    }[kind]
    near = "-" if _AGAINST.search(before) else "+" if _NEAR.search(before) or kind == "secret" and "=" in found else "0"
    closed = (not before or not before[-1].isalnum()) and (not after or not after[0].isalnum())
    votes = ("+" if form else "-") + ("+" if _KNOWN[kind].search(found) else "0") + near + ("+" if closed else "-")
    return f"{kind}:{votes}:{min(digits // 4, 5)}{min(letters // 8, 3)}{int(' ' in found)}"


def propose_spans(text: str) -> list[Span]:
    """Certain spans and the looser ones that reach beyond them, each with its vote pattern.

    A secret may hold digits that pass for a card number; both are listed, as the card alone would
    leave the rest of the secret.
    """
    certain = certain_spans(text)
    spans = [Span(*s, True, _votes(text, *s)) for s in certain]
    reach, after = 0, 0  # how far the spans reach that begin no later, and the first one that does
    for kind, start, end in sorted(set(_loose_spans(text)), key=lambda s: (s[1], -s[2])):
        while after < len(certain) and certain[after][1] <= start:
            reach, after = max(reach, certain[after][2]), after + 1
        if end > reach:
            reach = end
            spans.append(Span(kind, start, end, False, _votes(text, kind, start, end)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


# How often the labelers (form, known parts, words nearby, borders) vote for true and for false spans.
EXPECTED = np.array([[0.85, 0.85, 0.85, 0.85], [0.75, 0.25, 0.2, 0.75]])

_SPANS = "array<struct<kind:string,start:bigint,end:bigint,certain:boolean,pattern:string>>"
_ARROW_SPANS = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_()), ("pattern", pa.string()),
]))


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[s._asdict() for s in propose_spans(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _ARROW_SPANS)], ["doc_id", "spans"])


@dataclass
class SpanModel:
    """Accuracies of the labelers and the vote patterns whose spans count as personal data."""

    reliability: list[tuple[float, float]]
    accepted: frozenset[str]


def fit_span_model(patterns: dict[str, tuple[int, int]], rounds: int = 50) -> SpanModel:
    """Estimate the labelers from pattern counts ``{pattern: (spans, certain spans)}``.

    Each labeler has a chance of voting for a true span and for a false one; both start from
    ``EXPECTED``, worth 20 spans, which decides alone where a corpus has hardly any.
    """
    if not patterns:
        return SpanModel([], frozenset())
    keys = sorted(patterns)
    counts = np.array([patterns[k] for k in keys], dtype=float)
    votes = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in k.split(":")[1]] for k in keys])
    sure, open_spans = counts[:, 1], counts[:, 0] - counts[:, 1]
    truth = np.where(votes.sum(axis=1) >= 2, 0.8, 0.3)
    for _ in range(rounds):
        yes, no = sure + open_spans * truth, open_spans * (1 - truth)
        prior = ((open_spans * truth).sum() + 10) / (open_spans.sum() + 20)
        said = votes != 0
        for_true = ((yes[:, None] * (votes > 0)).sum(0) + 20 * EXPECTED[0]) / ((yes[:, None] * said).sum(0) + 20)
        for_false = ((no[:, None] * (votes > 0)).sum(0) + 20 * EXPECTED[1]) / ((no[:, None] * said).sum(0) + 20)
        gain = np.where(votes > 0, np.log(for_true / for_false), np.where(votes < 0, np.log((1 - for_true) / (1 - for_false)), 0.0))
        truth = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + gain.sum(1))))
    # The classifier sees the kind, the votes and the features of the open spans, and learns their
    # estimated truth.
    kinds = np.array([[k.startswith(kind + ":") for kind in KINDS] for k in keys], dtype=float)
    features = np.array([[int(c) / 5 for c in k.split(":")[2]] for k in keys])
    x = np.hstack((np.ones((len(keys), 1)), kinds, votes > 0, votes < 0, features))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (open_spans * (chance - truth)) + w
        bend = (x * (open_spans * chance * (1 - chance))[:, None]).T @ x + np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    accepted = frozenset(k for k, p in zip(keys, chance, strict=True) if p >= 0.5)
    return SpanModel(list(zip(for_true.tolist(), for_false.tolist(), strict=True)), accepted)


def _learn(proposed: DataFrame) -> SpanModel:
    """Count the vote patterns of all spans; their number is bounded by the labelers' answers."""
    spans = proposed.select(F.explode("spans").alias("s")).groupBy("s.pattern")
    counted = spans.agg(F.count("*").alias("n"), F.count(F.when(F.col("s.certain"), 1)).alias("sure"))
    return fit_span_model({r["pattern"]: (r["n"], r["sure"]) for r in counted.collect()})


def _read_texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.col("text").cast("string"))


def personal_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: an array of (kind, start, end, certain, pattern).

    Places are code points, the end exclusive.  Null and empty texts have no spans; repeated rows
    give a row each.
    """
    rows = _read_texts(documents)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {_SPANS}"
    path = job_folder(documents.sparkSession, "personal-spans")
    rows.mapInArrow(_propose, schema).write.parquet(path)
    proposed = documents.sparkSession.read.schema(schema).parquet(path)
    accepted = sorted(_learn(proposed).accepted)
    kept = F.filter("spans", lambda s: s["certain"] | (s["pattern"].isin(accepted) if accepted else F.lit(False)))
    return proposed.select("doc_id", kept.alias("spans"))


def _redact(batches: Iterator[pa.RecordBatch], accepted: frozenset[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for value in batch.column("text"):
            text, parts, at = value.as_py(), [], 0
            for s in propose_spans(text or ""):
                if s.certain or s.pattern in accepted:
                    if s.start >= at:
                        parts += [text[at : s.start], f"[{s.kind}]"]
                    at = max(at, s.end)
            texts.append("".join([*parts, text[at:]]) if at else text)
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind, such as ``[email]``."""
    counted = _read_texts(documents).mapInArrow(_propose, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, spans {_SPANS}")
    accepted = _learn(counted).accepted
    return documents.mapInArrow(partial(_redact, accepted=accepted), documents.schema)


def _listed(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(documents: DataFrame) -> DataFrame:
    """Per document: certain spans by kind, a digest of them, and the list of all spans."""
    found = personal_spans(documents).withColumn("_certain", F.filter("spans", lambda s: s["certain"]))
    kinds = F.transform("_certain", lambda s: s["kind"])
    # Removing a kind from the list of kinds shortens it by the number of its spans.
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS[:4]]
    total = F.size("spans").cast("bigint").alias("n_spans")
    return found.select("doc_id", *counts, F.sha2(_listed("_certain"), 256).alias("base_sha256"), _listed("spans").alias("spans"), total)
