"""Results do not depend on partitioning, and counts add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from skylark.plans import posts
from tests.compare import spark_rows


def test_word_counts_sum_to_token_rows(spark, mid_tables):
    total = posts.word_count(spark, mid_tables).agg(F.sum("count")).first()[0]
    assert total == posts.words_by_whitespace(spark, mid_tables).count()
    english = posts.english_word_count(spark, mid_tables).agg(F.sum("total")).first()[0]
    by_day = posts.english_word_count_by_day(spark, mid_tables).agg(F.sum("total")).first()[0]
    assert english == by_day


def test_results_do_not_depend_on_partitioning(spark, mid_tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [spark_rows(f(spark, mid_tables)) for f in (posts.english_word_count, posts.language_share_by_day, posts.sequence_ids)]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [spark_rows(f(spark, mid_tables)) for f in (posts.english_word_count, posts.language_share_by_day, posts.sequence_ids)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
