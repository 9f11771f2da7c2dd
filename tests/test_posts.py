"""Post-feed steps: sequence ids, flattening, keyword tracking and approximate reports."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skylark.functions.splitting import split_on_whitespace
from skylark.operators import tweets
from skylark.plans import posts, topics

T0 = dt.datetime(2020, 3, 1)


def test_sequence_ids_dense_and_ordered(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 40))
        rows.append((rng.randint(1, 60), ts))
    rows += rows[:50]  # exact repeats
    rows += [(7, T0)] * 40  # one hot key
    frame = spark.createDataFrame(rows, "status_id long, created_at timestamp")
    got = tweets.sequence_ids(frame, ["created_at", "status_id"], partitions=7).collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(1, len(rows) + 1))
    by_id = sorted(got, key=lambda r: r["id"])
    keys = [(r["created_at"], r["status_id"]) for r in by_id]
    assert keys == sorted(keys)


def test_status_to_tweet_defaults_location(spark):
    frame = spark.createDataFrame(
        [(1, T0 + dt.timedelta(microseconds=123456), "hi", ("N", "n", None)), (2, T0, None, ("M", "m", ""))],
        "status_id long, created_at timestamp, text string, user struct<name:string,screen_name:string,location:string>",
    )
    rows = {r["status_id"]: r for r in tweets.status_to_tweet(frame).collect()}
    assert rows[1]["location"] == "none" and rows[2]["location"] == ""
    assert rows[1]["tweet_time"] == T0 + dt.timedelta(microseconds=123000)
    assert rows[2]["tweet_content"] is None


def test_track_keywords_whole_tokens_any_case(spark):
    frame = spark.createDataFrame(
        [(1, "#Covid19 now"), (2, "COVID and Quarantine, covid"), (3, None), (4, "virus")], "status_id long, text string"
    )
    rows = {r["status_id"]: r["matched"] for r in tweets.track_keywords(frame, ["Covid", "quarantine"]).collect()}
    assert rows == {2: ["covid", "quarantine"]}


def test_published_records_are_keyless_and_decode_to_the_tweets(spark, small_tables, tmp_path):
    from skylark.operators.topics import DECODED_COLUMNS, decode_tweet_records

    tweets = posts.keyword_tweet_publish(spark, small_tables, folder=str(tmp_path))
    records = spark.read.parquet(str(tmp_path / "kafka-tweets"))
    assert records.where("key IS NOT NULL").count() == 0
    decoded = decode_tweet_records(records, keep=["value"]).where("reason IS NULL").select(*DECODED_COLUMNS)
    assert sorted(map(str, decoded.collect())) == sorted(map(str, tweets.select(*DECODED_COLUMNS).collect()))
    assert tweets.count() > 0


def test_approx_distinct_words_within_bound(spark, mid_tables):
    approx = {r["day"]: r["distinct_words"] for r in posts.approx_distinct_words_by_day(spark, mid_tables).collect()}
    statuses = spark.read.parquet(f"{mid_tables}/statuses.parquet")
    words = statuses.select(
        F.to_date("created_at").alias("day"), F.explode(split_on_whitespace(F.col("text"))).alias("w")
    ).where("w != ''")
    exact = {r["day"]: r["n"] for r in words.groupBy("day").agg(F.countDistinct("w").alias("n")).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.1 * n


def test_heavy_words_bounds(spark, mid_tables):
    got = {r["word"]: r["share"] for r in topics.approx_heavy_words(spark, mid_tables).collect()}
    text = spark.read.parquet(f"{mid_tables}/text_records.parquet").select(
        F.explode(split_on_whitespace(F.make_valid_utf8(F.col("value").cast("string")))).alias("w")
    ).where("w != ''")
    counts = Counter({r["w"]: r["n"] for r in text.groupBy("w").agg(F.count("*").alias("n")).collect()})
    total = sum(counts.values())
    for word, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert word in got
        if share < 0.005:
            assert word not in got
        if word in got:
            assert got[word] == pytest.approx(share, rel=0.1)


def test_arrival_quantiles_rank_bounds(spark, mid_tables):
    got = {r["day"]: r for r in posts.arrival_delay_quantiles(spark, mid_tables).collect()}
    statuses = spark.read.parquet(f"{mid_tables}/statuses.parquet").dropDuplicates(["status_id"])
    delays = defaultdict(list)
    for r in statuses.select("created_at", "received_at").collect():
        delays[r["created_at"].date()].append((r["received_at"] - r["created_at"]).total_seconds())
    assert set(got) == set(delays)
    for day, values in delays.items():
        values.sort()
        n = len(values)
        assert got[day]["posts"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            estimate = got[day][name]
            below = sum(1 for v in values if v < estimate)
            at_most = sum(1 for v in values if v <= estimate)
            assert at_most >= (q - 0.01) * n - 1e-9 and below <= (q + 0.01) * n + 1e-9
