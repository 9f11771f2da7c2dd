"""Archive search against the cosine of whole weight vectors, computed in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

from skylark.operators import features as feat
from skylark.plans import features, search
from skylark.plans.common import stopwords
from tests.test_plans import formatted

PHRASES = [*search.PHRASES, "QUARANTINE the outbreak, in virus", "the of", "unheardof virus virus"]


def nulls_first(value):
    return (value is not None, value)


def test_search_equals_plain_cosine(spark, small_tables):
    words = stopwords(spark, small_tables)
    rows = spark.read.parquet(f"{small_tables}/archived_tweets.parquet").where("content <> 'null'").select(*search.DOCUMENT)
    tokens = [(tuple(r)[:-1], r.tokens) for r in feat.add_tokens(rows, words, "content").collect()]
    idf = {r.term: r.idf for r in features.idf_weights(spark, small_tables).collect()}

    def vector(terms):
        weights = defaultdict(float)
        for term in terms:
            weights[term] += idf.get(term, 0)
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()} if length else {}

    documents = [(document, vector(terms)) for document, terms in tokens]
    asked = spark.createDataFrame([(p,) for p in PHRASES], "phrase string")
    expected = {}
    for phrase in feat.add_tokens(asked, words, "phrase").collect():
        own = vector(phrase.tokens)
        scores = [(round(sum(w * v.get(t, 0) for t, w in own.items()), 6), d) for d, v in documents]
        # document: content, date, username, object_key
        best = sorted((-s, nulls_first(d[2]), nulls_first(d[1]), nulls_first(d[0]), nulls_first(d[3]), d) for s, d in scores if s > 0)[:10]
        expected |= {(phrase.phrase, k + 1): (-b[0], b[-1]) for k, b in enumerate(best)}
    found = search.archive_search(spark, small_tables, PHRASES)
    assert {(r.phrase, r["rank"]): (r.score, tuple(r)[3:]) for r in found.collect()} == expected
    assert len(expected) > 30 and not any(phrase == "the of" for phrase, _ in expected)


def test_search_opens_only_the_folders_of_its_terms(spark, small_tables, tmp_path):
    index = str(tmp_path / "index")
    search.build_search_index(spark, small_tables, index)
    files = search.find_postings(spark, index, ["viru"]).selectExpr("input_file_name() AS f").distinct().collect()
    assert {r.f.rsplit("/", 2)[1] for r in files} == {f"folder={spark.sql(f'SELECT pmod(xxhash64(\"viru\"), {search.FOLDERS})').first()[0]}"}
    plan = formatted(search.find_postings(spark, index, ["viru"]))
    assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(term,viru)" in plan
