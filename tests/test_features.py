"""Vocabulary, term counts, IDF and TF-IDF in long form, checked against MLlib on a toy corpus."""

from __future__ import annotations

import collections
import math
import random

from pyspark.sql import functions as F

from skylark.operators import features as feat

DOCS = [["a", "b", "a"], ["a", "c"], ["a", "b"], []]


def documents(spark, docs=DOCS):
    frame = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "doc int, tokens array<string>")
    return frame.withColumn("terms", feat.term_counts(F.col("tokens")))


def test_term_counts_match_counter(spark):
    rng = random.Random(3)
    docs = [[rng.choice("abcdefg") for _ in range(rng.randint(0, 30))] for _ in range(50)]
    rows = documents(spark, docs).orderBy("doc").collect()
    for doc, row in zip(docs, rows):
        assert {t["term"]: t["tf"] for t in row["terms"]} == dict(collections.Counter(doc))
        assert [t["term"] for t in row["terms"]] == sorted(set(doc))


def test_toy_vocabulary_idf_and_weights(spark):
    docs = documents(spark)
    vocab = feat.fit_vocabulary(feat.term_statistics(docs))
    assert [(r["term"], r["index"], r["term_count"], r["doc_freq"]) for r in vocab.orderBy("index").collect()] == [
        ("a", 0, 4, 3), ("b", 1, 2, 2), ("c", 2, 1, 1),
    ]
    weights = feat.with_idf(vocab, 4)
    idf = {r["term"]: round(r["idf"], 6) for r in weights.collect()}
    assert idf == {"a": 0.223144, "b": 0.510826, "c": 0.916291}
    rows = feat.term_frequencies(docs, weights, ["doc"], vocabulary_columns=["idf"])
    first = {r["term"]: round(r["tf"] * r["idf"], 6) for r in rows.where("doc = 0").collect()}
    assert first == {"a": 0.446287, "b": 0.510826}
    assert rows.where("doc = 3").count() == 0


def test_matches_mllib(spark):
    from pyspark.ml.feature import IDF, CountVectorizerModel

    docs = documents(spark)
    vocab = feat.with_idf(feat.fit_vocabulary(feat.term_statistics(docs)), 4)
    terms = [r["term"] for r in vocab.orderBy("index").collect()]
    tf = CountVectorizerModel.from_vocabulary(terms, "tokens", "tf").transform(docs)
    model = IDF(inputCol="tf", outputCol="w").fit(tf)
    assert [round(x, 6) for x in model.idf.toArray()] == [round(r["idf"], 6) for r in vocab.orderBy("index").collect()]
    mllib = {}
    for row in model.transform(tf).collect():
        for i, v in zip(row["w"].indices, row["w"].values):
            mllib[(row["doc"], terms[int(i)])] = round(float(v), 6)
    ours = {
        (r["doc"], r["term"]): round(r["tf"] * r["idf"], 6)
        for r in feat.term_frequencies(docs, vocab, ["doc"], vocabulary_columns=["idf"]).collect()
    }
    assert ours == mllib


def test_pruned_vocabulary_thresholds(spark):
    stats = feat.term_statistics(documents(spark))
    assert [r["term"] for r in feat.fit_vocabulary(stats, 10, 2).orderBy("index").collect()] == ["a", "b"]
    assert [r["term"] for r in feat.fit_vocabulary(stats, 1, 1).collect()] == ["a"]
    # a fraction of the 4 documents: 0.5 * 4 = 2 documents
    assert [r["term"] for r in feat.fit_vocabulary(stats, 10, 0.5, 4).orderBy("index").collect()] == ["a", "b"]
    assert math.isclose(feat.min_df_threshold(0.25, 8), 2.0)


def test_top_terms_orders_ties_by_term(spark):
    weights = spark.createDataFrame(
        [("x", "b", 1.0), ("x", "a", 1.0), ("x", "c", 3.0), ("y", "z", 1.0)], "g string, term string, w double"
    )
    got = [(r["g"], r["rank"], r["term"]) for r in feat.top_terms(weights, "g", "w", k=2).orderBy("g", "rank").collect()]
    assert got == [("x", 1, "c"), ("x", 2, "a"), ("y", 1, "z")]


def test_archive_features_save_vocabulary_and_idf(spark, small_tables, tmp_path):
    from skylark.plans import features as plans

    out = str(tmp_path / "features")
    rows = plans.tweet_archive_features(spark, small_tables, output=out)
    assert rows.columns == ["object_key", "username", "date", "language", "term", "tf", "tfidf"]
    vocab = spark.read.parquet(f"{out}/vocabulary")
    idf = spark.read.parquet(f"{out}/idf")
    assert vocab.columns == ["term", "index", "term_count", "doc_freq"]
    assert sorted(r["index"] for r in vocab.collect()) == list(range(vocab.count()))
    direct = {r["term"]: round(r["idf"], 9) for r in plans.idf_weights(spark, small_tables).collect()}
    assert {r["term"]: round(r["idf"], 9) for r in idf.collect()} == direct
    weights = {r["term"]: r["idf"] for r in idf.collect()}
    for r in rows.limit(200).collect():
        assert abs(r["tfidf"] - r["tf"] * weights[r["term"]]) < 1e-9


def test_topic_clusters_cover_every_document(spark, small_tables):
    from skylark.plans import features as plans

    topics = plans.tweet_topic_clusters(spark, small_tables, k=4)
    docs = plans.documents(spark, small_tables)
    assert topics.count() == docs.count()
    assert {r["topic"] for r in topics.collect()} <= set(range(4))


def test_long_stopword_lists_are_joined(spark, small_tables):
    from skylark.plans.common import stopwords

    posts = spark.read.parquet(f"{small_tables}/statuses.parquet").select("status_id", "text")
    words = stopwords(spark, small_tables)
    # Words that occur in no post change nothing, however many they are.
    more = words.unionAll(spark.range(25_000).select(F.lit("english"), F.format_string("0unused%d", "id")))
    for stem in (False, True):
        short = feat.add_tokens(posts, words, "text", stem=stem)
        long = feat.add_tokens(posts, more, "text", stem=stem)
        assert short.exceptAll(long).count() == 0 and long.exceptAll(short).count() == 0
