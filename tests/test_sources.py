"""Readers over real files: text, event JSON, stopword files, index exports, the two-level archive,
topic options and connector errors."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from skylark.sources import archive, index, stopwords, text, topics
from skylark.sources.connectors import ConnectorMissing


def write(path, content: str | bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(content.encode() if isinstance(content, str) else content)


def test_text_lines_and_stopword_files(spark, tmp_path):
    write(str(tmp_path / "t" / "a.txt"), "one two\r\n\n  three\rfour\n")
    lines = text.read_text_lines(spark, str(tmp_path / "t"))
    assert [r["value"] for r in lines.collect()] == ["one two", "", "  three", "four"]
    write(str(tmp_path / "s" / "english.txt"), "the\nand \nthe\n\n")
    write(str(tmp_path / "s" / "french.txt"), "de\r\nla\r\n")
    table = stopwords.read_stopword_files(spark, str(tmp_path / "s"))
    assert sorted((r["language"], r["word"]) for r in table.collect()) == [
        ("english", "and"), ("english", "the"), ("french", "de"), ("french", "la"),
    ]


def test_index_export(spark, tmp_path):
    hits = [
        {"_index": "tweets", "_id": "a", "_score": 1.0, "_source": {"content": "hi", "date": "x", "location": "l", "username": "u"}},
        {"_index": "tweets", "_id": "b", "_score": None, "_source": None},
    ]
    write(str(tmp_path / "h" / "hits.json"), "\n".join(json.dumps(h) for h in hits))
    frame = index.read_index_export(spark, str(tmp_path / "h"))
    assert [tuple(r) for r in index.unwrap_hits(frame).orderBy("content").collect()] == [
        (None, None, None, None), ("hi", "x", "l", "u"),
    ]


def test_two_level_archive_objects(spark, tmp_path):
    root = tmp_path / "bucket"
    rows = [("a", dt.datetime(2020, 3, 1, 9), "l", "u")]
    frame = spark.createDataFrame(rows, "content string, date timestamp, location string, username string")
    for key in ["2020-03-01/09-00-00-x", "2020-03-01/9-20-00-y"]:
        frame.coalesce(1).write.parquet(str(tmp_path / "w" / key))
        part = [n for n in os.listdir(tmp_path / "w" / key) if n.endswith(".parquet")][0]
        os.makedirs(root / key.split("/")[0], exist_ok=True)
        os.replace(tmp_path / "w" / key / part, root / f"{key}.parquet")
    write(str(root / "2020-03-01" / "notes.txt"), "ignored")
    objects = archive.read_archive_objects(spark, str(root))
    tagged = archive.scan_archive(objects)
    assert sorted((r["folder"], r["hour"]) for r in tagged.collect()) == [("2020-03-01", "09"), ("2020-03-01", "9-")]


def test_replay_options_and_filter(spark):
    options = topics.replay_options("kafka-tweets", {1: 10, 0: 5})
    assert json.loads(options["assign"]) == {"kafka-tweets": [0, 1]}
    assert json.loads(options["startingOffsets"]) == {"kafka-tweets": {"0": 5, "1": 10}}
    records = spark.createDataFrame(
        [(0, 4), (0, 5), (1, 9), (1, 10), (2, 50)], "partition int, offset long"
    ).selectExpr("partition", "offset", "cast(null as binary) as key", "cast(null as binary) as value", "current_timestamp() as timestamp")
    kept = topics.topic_replay(records, {0: 5, 1: 10}).collect()
    assert sorted((r["partition"], r["offset"]) for r in kept) == [(0, 5), (1, 10)]


def test_missing_connector_is_named(spark):
    with pytest.raises(ConnectorMissing, match="spark-sql-kafka"):
        topics.read_topic(spark, "localhost:9", "kafka-tweets")


def test_union_all_keeps_duplicates(spark):
    from skylark.operators.tables import union_all

    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1)], "s string, n int")
    assert union_all([a, a]).count() == 2
    assert [tuple(r) for r in union_all([a, b], by_name=True).collect()] == [(1, "x"), (1, "x")]
