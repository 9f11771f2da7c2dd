"""Language scores and labels with a small hand-made lexicon, and their plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from skylark.operators import language as lang
from skylark.plans import common, posts

# A made-up lexicon for the tests (not the shipped stopword lists).
LEXICON = {
    "english": ["the", "is", "on", "and", "don", "t", "a"],
    "spanish": ["el", "los", "con", "está", "est", "de", "que", "la"],
    "italian": ["il", "è", "nella", "la", "con"],
    "french": ["de", "la", "nous", "une", "dans", "on"],
}


def labels(spark, texts, profile):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = frame.select("i", lang.language_label(F.col("text"), LEXICON, profile).alias("l")).orderBy("i")
    return [r["l"] for r in out.collect()]


def test_labels_and_tie_orders(spark):
    texts = ["the cat is on the mat", "el perro está con los", "il gatto è nella casa", "nous dans une", "", None, "de"]
    assert labels(spark, texts, "unicode") == ["english", "spanish", "italian", "french", "english", None, "spanish"]
    assert labels(spark, texts, "ascii") == ["english", "spanish", "italian", "french", "spanish", None, "spanish"]


def test_tie_between_english_and_spanish(spark):
    # one english and one spanish hit: unicode favours english, ascii favours spanish
    assert labels(spark, ["the que"], "unicode") == ["english"]
    assert labels(spark, ["the que"], "ascii") == ["spanish"]


def test_profiles_tokenize_differently(spark):
    # unicode keeps the accent (está), ascii deletes it (est); both are spanish words here
    frame = spark.createDataFrame([(1, "don't está")], "id int, text string")
    rows = lang.language_scores(frame, LEXICON, keep=["id"]).orderBy("profile").collect()
    ascii_row, unicode_row = rows
    assert (ascii_row["profile"], ascii_row["english"], ascii_row["spanish"]) == ("ascii", 0, 1)
    assert (unicode_row["profile"], unicode_row["english"], unicode_row["spanish"]) == ("unicode", 2, 1)


def test_scores_count_distinct_tokens(spark):
    frame = spark.createDataFrame([(1, "the the the de que")], "id int, text string")
    row = lang.language_scores(frame, LEXICON, keep=["id"]).where("profile = 'unicode'").first()
    assert (row["english"], row["spanish"], row["italian"], row["french"]) == (1, 2, 0, 1)


def test_shipped_lexicon_example(spark, small_tables):
    lex = common.lexicon(spark, small_tables)
    frame = spark.createDataFrame([(1, "the the the de que")], "id int, text string")
    row = lang.language_scores(frame, lex, keep=["id"]).where("profile = 'unicode'").first()
    assert (row["english"], row["spanish"], row["italian"], row["french"]) == (1, 2, 0, 2)


def test_label_filter_keeps_one_tokenizer_copy(spark, small_tables):
    plan = posts.filter_language(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[^a-zA-Z ]") == 1


def test_lexicon_bound_is_enforced(spark):
    words = spark.createDataFrame([("english", f"w{i}") for i in range(30)], "language string, word string")
    try:
        lang.load_lexicon(words, max_words=10)
    except lang.LexiconTooLarge:
        return
    raise AssertionError("oversize lexicon was accepted")


def test_join_path_equals_literal_path(spark, small_tables):
    from skylark.plans.common import stopwords

    table = stopwords(spark, small_tables)
    posts = spark.read.parquet(f"{small_tables}/statuses.parquet").select("status_id", "text")
    lex = lang.load_lexicon(table)
    for profile in lang.PROFILES:
        literal = lang.label_posts(posts, lex, profile).select("status_id", "text", "language")
        joined = lang.label_posts_joined(posts, table, profile).select("status_id", "text", "language")
        assert literal.exceptAll(joined).count() == 0 and joined.exceptAll(literal).count() == 0
    literal_scores = lang.language_scores(posts, lex, keep=["status_id"])
    joined_scores = lang.language_scores_joined(posts, table, keep=["status_id"])
    assert literal_scores.exceptAll(joined_scores).count() == 0
    assert joined_scores.exceptAll(literal_scores).count() == 0
    forced = lang.label_posts_auto(posts, table, "ascii", max_words=5)
    assert forced.exceptAll(lang.label_posts(posts, lex, "ascii")).count() == 0
