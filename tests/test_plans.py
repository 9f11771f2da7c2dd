"""Plan shapes that matter at scale: pruned scans, pushed filters, one shuffle, no cross products."""

from __future__ import annotations

from skylark.plans import archive, features, posts


def formatted(frame) -> str:
    jvm = frame.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return frame._jdf.queryExecution().explainString(mode)


def test_flagship_reads_one_column_and_shuffles_once(spark, small_tables):
    plan = formatted(posts.english_word_count(spark, small_tables))
    assert "ReadSchema: struct<text:string>" in plan
    assert plan.count("Arguments: hashpartitioning") == 1
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_content_filter_reaches_the_scan(spark, small_tables):
    plan = formatted(archive.filter_content(spark, small_tables))
    assert "PushedFilters: [IsNotNull(content), Not(EqualTo(content,null))]" in plan


def test_top_words_cut_before_the_shuffle(spark, small_tables):
    plan = formatted(posts.top_words_by_language(spark, small_tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_vocabulary_join_is_broadcast(spark, small_tables):
    plan = formatted(features.tfidf(spark, small_tables))
    assert "BroadcastHashJoin" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_vocabulary_is_not_ranked_in_one_task(spark, small_tables):
    plan = formatted(features.vocabulary(spark, small_tables))
    assert "TakeOrdered" not in plan and "Window" not in plan and "Scan parquet" in plan


def test_no_cross_products_anywhere(spark, small_tables):
    jobs = [
        posts.language_share_by_day, posts.detector_disagreement, posts.keyword_mentions_by_hour,
        posts.posts_per_user, archive.archive_unique_tweets, archive.archive_daily_language_counts,
    ]
    for job in jobs:
        plan = formatted(job(spark, small_tables))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
