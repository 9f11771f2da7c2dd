"""Device-event parsing, timestamp repair, completeness and rejects on hand-made lines."""

from __future__ import annotations

import datetime as dt

from skylark.operators import events as ev

FIRST_FILE = [
    '{"time":"2024-01-01 03:04:05","customer":"c","action":"on","device":"d"}',
    '{"time":"2024-01-01 03:04:05 PM","customer":"c","action":"on","device":"d"}',
]
SECOND_FILE = [
    '{"time":"2024-01-01 04:00:00","customer":"c","action":"off"}',
    "not json",
    '{"time":"2024-01-01 05:00:00","customer":"c","action":"off","device":"d"}',
]


def event_lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def counts(frame):
    return {r["action"]: r["count"] for r in ev.action_counts(frame).collect()}


def test_sessions_need_two_shuffles(spark):
    """Events are added up, then dealt out by customer once; rows are made up for the test."""
    start = dt.datetime(2024, 1, 1, 10, 0)
    events = [
        ("a", 0, "d", "on"), ("a", 29, "d", "off"), ("a", 29, "d", "off"), ("a", 58, "e", "on"), ("a", 88, "d", "on"),
        ("a", 117, None, "on"), ("b", 10, "d", None), ("b", 39, "", "on"), ("B", 10, "d", "on"), (None, 0, "d", "on"), ("b", None, "d", "on"),
    ]
    rows = [(c, None if m is None else start + dt.timedelta(minutes=m), d, a) for c, m, d, a in events]
    sessions = ev.customer_sessions(spark.createDataFrame(rows, "customer string, time timestamp, device string, action string"))
    assert sessions._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    found = {(r[0], *((t - start).seconds // 60 for t in r[1:3]), *r[3:]) for r in sessions.collect()}
    assert found == {("a", 0, 58, 4, 2, 2), ("a", 88, 117, 2, 1, 1), ("b", 10, 39, 2, 2, 1), ("B", 10, 10, 1, 1, 1)}
