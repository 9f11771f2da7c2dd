"""Packing documents into as few sequences as possible, each bin filled by minimum bin slack.

Only the lengths of the pieces matter for packing, and there are no more lengths than places in a
sequence.  So the pieces are counted by length, and the plan is made on the counts: the longest
length left is joined by the combination of other lengths that fills its sequence best, which a
bit set of all reachable sums finds; that combination is taken as often as the counts allow.  The
plan is small at any size of the corpus, holds for all of it, and wastes no space at the borders of
partitions.  The pieces of each length are then numbered, and their numbers tell their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.llm.components import stored
from skylark.llm.token_ids import LowerCaseEncoder, encoder, text_slices

CONTEXT = 2048
SLICE_BYTES = 4 << 20


class Slot(NamedTuple):
    """A place that pieces of one length take in equal sequences, one piece in each of them.

    The pieces numbered from ``first`` to ``last`` lie at ``offset`` in the sequences from ``sequence`` on.
    """

    length: int
    first: int
    last: int
    sequence: int
    offset: int


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The available lengths whose sum comes closest to ``room`` without passing it, long ones first."""
    sums, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            # Doubling the copies reaches every number of them with few steps.
            taken = min(copies, left)
            steps.append((length, taken, sums))
            sums |= (sums << length * taken) & within
            left, copies = left - taken, copies * 2
            if sums >> room:
                left = 0
        if sums >> room:
            break
    at, found = sums.bit_length() - 1, []
    for length, taken, before in reversed(steps):
        if not before >> at & 1:
            found += [length] * taken
            at -= length * taken
    return sorted(found, reverse=True)


def plan_slots(counts: dict[int, int], context: int = CONTEXT) -> list[Slot]:
    """Places for all pieces, given the number of pieces of each length."""
    left, used = dict(counts), dict.fromkeys(counts, 0)
    slots, sequence = [], 0
    while left:
        longest = max(left)
        others = {**left, longest: left[longest] - 1}
        chosen = [longest, *fullest({n: c for n, c in others.items() if c}, context - longest)]
        times = min(left[n] // chosen.count(n) for n in set(chosen))
        offset = 0
        for length in chosen:
            slots.append(Slot(length, used[length], used[length] + times - 1, sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequence += times
        left = {n: c for n, c in left.items() if c}
    return slots


_PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary, task int, number bigint"


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, context: int) -> Iterator[pa.RecordBatch]:
    """The pieces of every document, numbered by length within the task."""
    from pyspark import TaskContext

    task, coder = TaskContext.get().partitionId(), encoder(tokenizer_file, LowerCaseEncoder)
    seen = np.zeros(context + 1, dtype=np.int64)
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for rows in text_slices(batch, "text", SLICE_BYTES):
            ids, bounds = coder.encode(rows.column("text"))
            raw, bounds = ids.astype("<u4").tobytes(), bounds.tolist()
            found: list[tuple] = []
            for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                own = raw[4 * bounds[k] : 4 * bounds[k + 1]] + end
                for piece, start in enumerate(range(0, len(own) // 4, context)):
                    part = own[4 * start : 4 * (start + context)]
                    length = len(part) // 4
                    found.append((doc_id, piece, start, length, part, task, int(seen[length])))
                    seen[length] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
            columns = list(zip(*found, strict=True)) or [[]] * len(types)
            names = [part.split()[0] for part in _PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack_tightly(documents: DataFrame, tokenizer_file: str, context: int = CONTEXT, end_id: int = 0) -> DataFrame:
    """Pack the token ids of every document, each closed by ``end_id``, into few sequences.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), where it starts in its document, its
    ``length`` and ``ids`` (little-endian 32-bit), its ``sequence_id`` and ``offset`` there.  Only
    documents longer than ``context`` are cut, into whole sequences and a rest.  A null text counts
    as empty; repeated rows are packed each; null ids stay null.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    pieces = stored(rows.mapInArrow(partial(_cut, tokenizer_file=tokenizer_file, end_id=end_id, context=context), _PIECES), "pieces")
    by_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    # At most one row per length comes to the driver, and the plan grows with the number of lengths only.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = documents.sparkSession.createDataFrame(
        plan_slots(counts, context), "slot_length int, first bigint, last bigint, sequence bigint, offset bigint"
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")), "piece-numbers")
    numbered = pieces.join(bases, ["task", "length"]).withColumn("number", F.col("base") + F.col("number"))
    placed = numbered.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & F.col("number").between(F.col("first"), F.col("last")))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids",
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset",
    )
