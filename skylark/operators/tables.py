"""Whole-table steps."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: Iterable[DataFrame], by_name: bool = False) -> DataFrame:
    """Concatenate tables, keeping duplicates: by column position, or by column name.

    For many files of one layout, prefer one multi-path read, which keeps the plan small.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("give at least one table")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), frames)
    return reduce(lambda a, b: a.union(b), frames)
