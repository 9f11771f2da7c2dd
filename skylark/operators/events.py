"""Device-event steps: completeness, rejects and action counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.session import job_folder
from skylark.sources.events import EVENT_FIELDS

# Name of the in-session view holding per-action counts in ``device_action_totals``.
ACTION_COUNTS_VIEW = "action_counts"

ACTION_TOTALS_SQL = """
SELECT action, CAST(SUM(`count`) AS BIGINT) AS total_count
FROM {view}
GROUP BY action
"""


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Events whose four fields are all present (empty strings count as present)."""
    complete = None
    for name in EVENT_FIELDS:
        term = F.col(name).isNotNull()
        complete = term if complete is None else complete & term
    return events.where(complete)


def event_rejects(parsed: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Parsed lines that are not complete events, with a reason.

    ``parsed`` must carry ``not_json`` and the raw line.  The reason is ``not_json``, else
    ``missing_<field>`` for the first NULL field in the order time, customer, action, device.
    """
    reason = F.when(F.col("not_json"), F.lit("not_json"))
    for name in EVENT_FIELDS:
        reason = reason.when(F.col(name).isNull(), F.lit(f"missing_{name}"))
    return parsed.select(*keep, line_col, reason.alias("reason")).where(F.col("reason").isNotNull())


def action_counts(events: DataFrame) -> DataFrame:
    """Per action: ``count`` of events (NULL action is its own group)."""
    return events.groupBy("action").count()


def device_action_totals(complete_events: DataFrame, view: str = ACTION_COUNTS_VIEW) -> DataFrame:
    """Counts per action saved and named ``view``, then totals summed from them in SQL."""
    spark, counts = complete_events.sparkSession, action_counts(complete_events)
    path = job_folder(spark, "action-counts")
    counts.write.parquet(path)
    spark.read.schema(counts.schema).parquet(path).createOrReplaceTempView(view)
    return spark.sql(ACTION_TOTALS_SQL.format(view=view))


def action_counts_by_device(complete_events: DataFrame) -> DataFrame:
    """Per device and action: ``events``."""
    return complete_events.groupBy("device", "action").agg(F.count(F.lit(1)).alias("events"))


def customer_sessions(complete_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per customer the runs of events with less than ``gap_minutes`` between one and the next.

    Events of the same stretch of ``gap_minutes`` always share a session, so those of one device and
    action are added up first.  What a busy customer leaves then depends on the time covered and on
    the kinds of events, not on their number, and all later steps find it in one partition.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("time")
    stretched = complete_events.where("customer IS NOT NULL AND time IS NOT NULL").withColumn("_stretch", at - F.pmod(at, F.lit(gap)))
    parts = stretched.groupBy("customer", "_stretch", "device", "action").agg(
        F.min("time").alias("_first"), F.max("time").alias("_last"), F.count(F.lit(1)).alias("_n")
    )

    by_time = Window.partitionBy("customer").orderBy("_first")
    before = F.max("_last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    silence = F.unix_micros("_first") - F.unix_micros(before)
    opening = F.when(silence.isNull() | (silence >= gap), F.col("_first"))
    placed = parts.withColumn("_opening", opening).withColumn("session_start", F.max("_opening").over(by_time))

    # Both sets hold a few kinds each.  Distinct counts would deal all parts out twice more, with a copy for each count.
    return placed.groupBy("customer", "session_start").agg(
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("events"),
        F.size(F.collect_set("device")).cast("bigint").alias("devices"),
        F.size(F.collect_set("action")).cast("bigint").alias("actions"),
    )
