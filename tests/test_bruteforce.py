"""Queries without a SQL statement against plain-Python statements of their results (sf0.01)."""

from __future__ import annotations

import math
from collections import Counter

from skylark.plans import features, posts, topics
from tests import bruteforce as bf


def as_counter(frame, key_cols, value_col):
    return Counter({tuple(r[c] for c in key_cols): r[value_col] for r in frame.collect()})


def test_message_text(spark, mid_tables):
    got = {(r["partition"], r["offset"]): (r["key"], r["value"]) for r in topics.message_text(spark, mid_tables).collect()}
    want = {(r["partition"], r["offset"]): (bf.utf8(r["key"]), bf.utf8(r["value"])) for r in bf.rows(mid_tables, "text_records")}
    assert got == want


def test_vocabulary_idf_and_tfidf(spark, mid_tables):
    term_count, doc_freq, n_docs = bf.feature_statistics(mid_tables)
    vocab = {r["term"]: (r["index"], r["term_count"], r["doc_freq"]) for r in features.vocabulary(spark, mid_tables).collect()}
    ranked = sorted(term_count, key=lambda t: (-term_count[t], t))
    assert vocab == {t: (i, term_count[t], doc_freq[t]) for i, t in enumerate(ranked)}
    pruned = [r["term"] for r in features.vocabulary_pruned(spark, mid_tables).orderBy("index").collect()]
    assert pruned == [t for t in ranked if doc_freq[t] >= 2][:1000]
    idf = {r["term"]: r["idf"] for r in features.idf_weights(spark, mid_tables).collect()}
    for t in ranked:
        assert math.isclose(idf[t], math.log((n_docs + 1) / (doc_freq[t] + 1)), rel_tol=1e-12, abs_tol=1e-12)
    total = features.tfidf(spark, mid_tables).groupBy().sum("tfidf").first()[0]
    want = sum(term_count[t] * math.log((n_docs + 1) / (doc_freq[t] + 1)) for t in ranked)
    assert math.isclose(total, want, rel_tol=1e-9)


def test_stems_of_posts(spark, mid_tables):
    english = bf.lexicon(mid_tables)["english"]
    got = {}
    for r in posts.tokenize_corpus(spark, mid_tables).collect():
        got.setdefault(r["status_id"], r["tokenized_content"])
    for r in bf.rows(mid_tables, "statuses"):
        want = None if r["text"] is None else bf.stems(r["text"], english)
        assert got[r["status_id"]] == want
