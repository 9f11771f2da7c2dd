"""Batch jobs over device-event JSON lines (``event_lines``: file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import events as ev
from skylark.plans.common import table
from skylark.sources.events import is_blank, parse_event_line, parse_events, strip_meridiem

KEYS = ["file_name", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "event_lines")


def scan_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines parsed with the fixed schema and no timestamp repair (12-hour times become NULL)."""
    return parse_events(_lines(spark, tables_dir), repair=None, keep=KEYS)


def repair_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-blank line: the stripped line and the time read in strip mode and in parse mode."""
    lines = _lines(spark, tables_dir).where(~is_blank(F.col("line")))
    stripped = strip_meridiem(F.col("line"))
    strip_time = parse_event_line(stripped, repair=None)["time"]
    parse_time = parse_event_line(F.col("line"), repair="parse")["time"]
    return lines.select(
        *KEYS, stripped.alias("stripped"), strip_time.alias("time_strip"), parse_time.alias("time_parse")
    )


def parsed_events(spark: SparkSession, tables_dir: str, with_flag: bool = False) -> DataFrame:
    """Lines repaired in parse mode and parsed; blank lines give no row."""
    return parse_events(_lines(spark, tables_dir), repair="parse", keep=KEYS, with_flag=with_flag)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events whose four fields are all present."""
    return ev.drop_incomplete(parsed_events(spark, tables_dir))


def event_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines that are not complete events, with the reason."""
    parsed = parse_events(
        _lines(spark, tables_dir), repair="parse", keep=[*KEYS, "line"], with_flag=True
    )
    return ev.event_rejects(parsed, KEYS)


def device_action_report(spark: SparkSession, tables_dir: str, view: str = ev.ACTION_COUNTS_VIEW) -> DataFrame:
    """Complete events per action, summed in SQL from the named per-action counts view."""
    return ev.device_action_totals(drop_incomplete(spark, tables_dir), view)


def action_counts_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete events per device and action."""
    return ev.action_counts_by_device(drop_incomplete(spark, tables_dir))


def customer_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of activity per customer, separated by ``gap_minutes`` or more without events."""
    return ev.customer_sessions(drop_incomplete(spark, tables_dir), gap_minutes)


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the same tables (registered as views under their table names).

# ``obj`` is the line when it is a JSON object, else NULL; fields are only extracted from ``obj``.
_OBJECT_OF = "CASE WHEN json_type(CASE WHEN json_valid({c}) THEN {c} END) = 'OBJECT' THEN {c} END"
_TIME_TEXT = "json_extract_string(obj, '$.time')"
_STRIPPED_TIME_TEXT = "json_extract_string(sobj, '$.time')"


def _parsed_sql(time_expr: str) -> str:
    return (
        f"SELECT file_name, line_no, line, obj IS NULL AS not_json, {time_expr} AS time, "
        f"json_extract_string(obj, '$.customer') AS customer, json_extract_string(obj, '$.action') AS action, "
        f"json_extract_string(obj, '$.device') AS device "
        f"FROM (SELECT *, {_OBJECT_OF.format(c='line')} AS obj FROM event_lines "
        f"WHERE NOT regexp_full_match(line, '\\s*'))"
    )


def _time_24h_sql(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN timezone('UTC', try_strptime({t}, '%Y-%m-%d %H:%M:%S')) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
        f"THEN timezone('UTC', try_strptime({t}, '%Y-%m-%dT%H:%M:%SZ')) END"
    )


def _time_12h_sql(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} (AM|PM)') "
        f"THEN timezone('UTC', try_strptime({t}, '%Y-%m-%d %I:%M:%S %p')) ELSE {_time_24h_sql(t)} END"
    )


SCAN_JSON_SQL = (
    "SELECT file_name, line_no, time, customer, action, device FROM (" + _parsed_sql(_time_24h_sql(_TIME_TEXT)) + ")"
)

_PARSED_EVENTS = _parsed_sql(_time_12h_sql(_TIME_TEXT))

DROP_INCOMPLETE_SQL = (
    f"SELECT file_name, line_no, time, customer, action, device FROM ({_PARSED_EVENTS}) "
    f"WHERE time IS NOT NULL AND customer IS NOT NULL AND action IS NOT NULL AND device IS NOT NULL"
)

EVENT_LINE_REJECTS_SQL = (
    f"SELECT file_name, line_no, line, CASE WHEN not_json THEN 'not_json' WHEN time IS NULL THEN 'missing_time' "
    f"WHEN customer IS NULL THEN 'missing_customer' WHEN action IS NULL THEN 'missing_action' "
    f"WHEN device IS NULL THEN 'missing_device' END AS reason FROM ({_PARSED_EVENTS}) "
    f"WHERE not_json OR time IS NULL OR customer IS NULL OR action IS NULL OR device IS NULL"
)

DEVICE_ACTION_REPORT_SQL = f"SELECT action, count(*) AS total_count FROM ({DROP_INCOMPLETE_SQL}) GROUP BY action"

ACTION_COUNTS_BY_DEVICE_SQL = (
    f"SELECT device, action, count(*) AS events FROM ({DROP_INCOMPLETE_SQL}) GROUP BY device, action"
)

REPAIR_TIMESTAMPS_SQL = (
    f"SELECT file_name, line_no, stripped, {_time_24h_sql(_STRIPPED_TIME_TEXT)} AS time_strip, "
    f"{_time_12h_sql(_TIME_TEXT)} AS time_parse "
    f"FROM (SELECT *, {_OBJECT_OF.format(c='line')} AS obj, {_OBJECT_OF.format(c='stripped')} AS sobj "
    "FROM (SELECT file_name, line_no, line, regexp_replace(line, '^(.*?) (AM|PM)', '\\1', 's') AS stripped "
    "FROM event_lines WHERE NOT regexp_full_match(line, '\\s*')))"
)

CUSTOMER_SESSIONS_SQL = f"""
WITH events AS ({DROP_INCOMPLETE_SQL}),
steps AS (SELECT *, lag(time) OVER (PARTITION BY customer ORDER BY time) AS before FROM events),
numbered AS (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR time - before >= INTERVAL 30 MINUTE)
        OVER (PARTITION BY customer ORDER BY time RANGE UNBOUNDED PRECEDING) AS session
    FROM steps
)
SELECT customer, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       count(DISTINCT device) AS devices, count(DISTINCT action) AS actions
FROM numbered GROUP BY customer, session"""
