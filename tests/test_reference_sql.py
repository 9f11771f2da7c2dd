"""Each query equals the DuckDB statement of its result over the sf0.01 tables and the odd tables
(a small copy with NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from skylark.plans import archive, events, files, posts, topics, trends
from tests.compare import diff, duckdb_rows, spark_rows

CASES = [
    ("word_count", posts.word_count, posts.WORD_COUNT_SQL),
    ("english_word_count", posts.english_word_count, posts.ENGLISH_WORD_COUNT_SQL),
    ("english_word_count_by_day", posts.english_word_count_by_day, posts.ENGLISH_WORD_COUNT_BY_DAY_SQL),
    ("words_by_space", posts.words_by_space, posts.WORDS_BY_SPACE_SQL),
    ("words_by_whitespace", posts.words_by_whitespace, posts.WORDS_BY_WHITESPACE_SQL),
    ("ascii_tokens", posts.ascii_tokens, posts.ASCII_TOKENS_BY_POST_SQL),
    ("wordpunct_tokens", posts.wordpunct_tokens, posts.WORDPUNCT_TOKENS_BY_POST_SQL),
    ("clean_tokens", posts.clean_tokens, posts.CLEAN_TOKENS_BY_POST_SQL),
    ("remove_stopwords", posts.remove_stopwords, posts.REMOVE_STOPWORDS_SQL),
    ("language_scores", posts.language_scores, posts.LANGUAGE_SCORES_SQL),
    ("detect_language_ascii", posts.detect_language_ascii, posts.DETECT_LANGUAGE_ASCII_SQL),
    ("detect_language_unicode", posts.detect_language_unicode, posts.DETECT_LANGUAGE_UNICODE_SQL),
    ("detector_disagreement", posts.detector_disagreement, posts.DETECTOR_DISAGREEMENT_SQL),
    ("filter_language", posts.filter_language, posts.FILTER_LANGUAGE_SQL),
    ("route_languages", posts.route_languages, posts.ROUTE_LANGUAGES_SQL),
    ("language_share_by_day", posts.language_share_by_day, posts.LANGUAGE_SHARE_BY_DAY_SQL),
    ("top_words_by_language", posts.top_words_by_language, posts.TOP_WORDS_BY_LANGUAGE_SQL),
    ("keyword_mentions_by_hour", posts.keyword_mentions_by_hour, posts.KEYWORD_MENTIONS_BY_HOUR_SQL),
    ("track_keywords", posts.track_keywords, posts.TRACK_KEYWORDS_SQL),
    ("keyword_language_mix_by_hour", posts.keyword_language_mix_by_hour, posts.KEYWORD_LANGUAGE_MIX_BY_HOUR_SQL),
    ("posts_per_user", posts.posts_per_user, posts.POSTS_PER_USER_SQL),
    ("preview", posts.preview, posts.PREVIEW_SQL),
    ("dedupe_statuses", posts.dedupe_statuses, posts.DEDUPE_STATUSES_SQL),
    ("sequence_ids", posts.sequence_ids, posts.SEQUENCE_IDS_SQL),
    ("status_to_tweet", posts.status_to_tweet, posts.STATUS_TO_TWEET_SQL),
    ("filter_content", archive.filter_content, archive.FILTER_CONTENT_SQL),
    ("scan_parquet", archive.scan_parquet, archive.SCAN_PARQUET_SQL),
    ("scan_archive", archive.scan_archive, archive.SCAN_ARCHIVE_SQL),
    ("archive_unique_tweets", archive.archive_unique_tweets, archive.ARCHIVE_UNIQUE_TWEETS_SQL),
    ("archive_key_collisions", archive.archive_key_collisions, archive.ARCHIVE_KEY_COLLISIONS_SQL),
    ("archive_tweets", archive.archive_tweets, archive.ARCHIVE_TWEETS_SQL),
    ("scan_index", archive.scan_index, archive.SCAN_INDEX_SQL),
    ("unwrap_hits", archive.unwrap_hits, archive.UNWRAP_HITS_SQL),
    ("scan_text", files.scan_text, files.SCAN_TEXT_SQL),
    ("stepped_word_count", files.stepped_word_count, files.STEPPED_WORD_COUNT_SQL),
    ("file_word_report", files.file_word_report, files.FILE_WORD_REPORT_SQL),
    ("stopword_table", files.stopword_table, files.STOPWORD_TABLE_SQL),
    ("topic_dump", topics.topic_dump, topics.TOPIC_DUMP_SQL),
    ("topic_replay", topics.topic_replay, topics.TOPIC_REPLAY_SQL),
    ("scan_json", events.scan_json, events.SCAN_JSON_SQL),
    ("drop_incomplete", events.drop_incomplete, events.DROP_INCOMPLETE_SQL),
    ("event_line_rejects", events.event_line_rejects, events.EVENT_LINE_REJECTS_SQL),
    ("device_action_report", events.device_action_report, events.DEVICE_ACTION_REPORT_SQL),
    ("action_counts_by_device", events.action_counts_by_device, events.ACTION_COUNTS_BY_DEVICE_SQL),
    ("customer_sessions", events.customer_sessions, events.CUSTOMER_SESSIONS_SQL),
    ("trending_words_by_day", trends.trending_words_by_day, trends.TRENDING_WORDS_BY_DAY_SQL),
    ("keyword_companions", trends.keyword_companions, trends.KEYWORD_COMPANIONS_SQL),
    ("repair_timestamps", events.repair_timestamps, events.REPAIR_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, mid_tables, name, job, sql):
    got = spark_rows(job(spark, mid_tables))
    want = duckdb_rows(mid_tables, sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, name, job, sql):
    got = spark_rows(job(spark, odd_tables))
    want = duckdb_rows(odd_tables, sql)
    assert got == want, diff(got, want)
