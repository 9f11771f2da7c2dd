"""Archive layout round trip, staged-index archiving across reruns and index date parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skylark.plans import archive
from skylark.sources.index import HIT_SCHEMA


def hits(spark, rows):
    return spark.createDataFrame(rows, HIT_SCHEMA)


ROWS = [
    ("tweets", "A1", 1.0, ("hi", "2020-03-01T10:15:00.250Z", "x", "u")),
    ("tweets", "A1", 1.0, ("hi", "2020-03-01T10:15:00.250Z", "x", "u")),
    ("tweets", "B2", None, ("null", "2020-03-02 23:59:59", None, "v")),
    ("tweets", "C3", 1.0, ("yo", "1583020800000", "none", "w")),
    ("tweets", "D4", 1.0, (None, "junk", "none", "w")),
    ("tweets", "E5", 1.0, None),
]


def test_index_dates(spark):
    rows = {r["_id"]: r for r in archive.staged_rows(hits(spark, ROWS)).collect()}
    assert set(rows) == {"A1", "B2", "C3", "D4"}
    assert rows["A1"]["date"] == dt.datetime(2020, 3, 1, 10, 15, 0, 250000) and rows["A1"]["hour"] == 10
    assert rows["B2"]["day"] == dt.date(2020, 3, 2) and rows["B2"]["hour"] == 23
    assert rows["C3"]["date"] == dt.datetime(2020, 3, 1)
    assert rows["D4"]["date"] is None and rows["D4"]["day"] is None and rows["D4"]["hour"] is None


def test_staged_archive_keeps_each_id_once_across_reruns(spark, tmp_path):
    path = str(tmp_path / "archive")
    first = archive.archive_staged_hits(spark, hits(spark, ROWS[:3]), path)
    assert sorted(r["_id"] for r in first.collect()) == ["A1", "B2"]
    removed = []
    again = archive.archive_staged_hits(spark, hits(spark, ROWS), path, remove_staged=lambda ids: removed.append(ids.count()))
    assert sorted(r["_id"] for r in again.collect()) == ["A1", "B2", "C3", "D4"]
    archive.archive_staged_hits(spark, hits(spark, ROWS[:1]), path, remove_staged=lambda ids: removed.append(ids.count()))
    assert removed == [4, 1]  # each run removes its own hits
    third = archive.archive_staged_hits(spark, hits(spark, ROWS), path)
    assert third.count() == 4


def test_empty_and_undated_archives(spark, tmp_path):
    schema = "content string, date timestamp, location string, username string, object_key string"
    for name, rows, count in (("empty", [], 0), ("undated", [("a", None, "b", "c", "k")], 1)):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/archived_tweets.parquet")
        result = archive.archive_tweets(spark, folder)
        assert result.count() == count
        assert dict(result.dtypes)["day"] == "date" and dict(result.dtypes)["hour"] == "int"


def test_daily_language_counts(spark, tmp_path, small_tables):
    schema = "content string, date timestamp, location string, username string, object_key string"
    day = dt.datetime(2020, 3, 1, 23, 59, tzinfo=dt.timezone.utc)
    rows = [("the and of", day, "", "", ""), ("the and was", day, "", "", ""), ("null", day, "", "", ""), ("que los las", None, "", "", "")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/archived_tweets.parquet")
    spark.read.parquet(f"{small_tables}/stopword_lines.parquet").write.parquet(f"{tmp_path}/stopword_lines.parquet")
    found = {tuple(r) for r in archive.archive_daily_language_counts(spark, str(tmp_path)).collect()}
    assert found == {(dt.date(2020, 3, 1), "english", 2), (None, "spanish", 1)}



def test_archive_round_trip(spark, small_tables, tmp_path):
    written = archive.archive_tweets(spark, small_tables, output=str(tmp_path / "a"))
    source = spark.read.parquet(f"{small_tables}/archived_tweets.parquet")
    expected = source.select(
        "content", "date", "location", "username",
        F.to_date("date").alias("day"), F.hour("date").alias("hour"),
    )
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_key_collisions(spark, tmp_path):
    from skylark.plans.archive import archive_key_collisions

    rows = [
        ("a", "2020-03-01/09-00-00-x.parquet"), ("b", "2020-03-01/09-00-00-x.parquet"),
        ("c", "2020-03-01/09-20-00-y.parquet"), ("d", "2020-03-01/10-00-00-z.parquet"),
        ("e", "2020-03-01/9-40-00-w.parquet"), ("f", "2020-03-01/9-50-00-v.parquet"),
        ("g", "2020-03-01/09-00-00-x.json"),
    ]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, "content string, object_key string").selectExpr(
        "content", "cast(null as timestamp) as date", "'l' as location", "'u' as username", "object_key"
    ).coalesce(1).write.parquet(str(folder / "archived_tweets.parquet"))
    got = {(r["folder"], r["hour"]): (r["objects"], r["rows"], r["lost_rows"]) for r in archive_key_collisions(spark, str(folder)).collect()}
    assert got == {("2020-03-01", "09"): (2, 3, 1), ("2020-03-01", "9-"): (2, 2, 1)}
