"""Time bucketing and parsing in UTC, independent of the session time zone.

Buckets are computed from epoch arithmetic, and parsed texts carry an explicit zero offset, so a
session configured with any time zone gives the same days, hours and instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (86_400 * _MICROS_PER_SECOND)).cast("int"))


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long interval holding ``ts``, intervals aligned to the epoch."""
    start = F.floor(F.unix_micros(ts) / (seconds * _MICROS_PER_SECOND)) * seconds
    return F.timestamp_seconds(start)


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return floor_seconds(ts, 3600)


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / (3600 * _MICROS_PER_SECOND)), F.lit(24)).cast("int")


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` with a Spark datetime ``pattern`` as UTC; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
