"""Packing documents into training sequences of several context sizes.

A document's ids fill whole sequences of the largest context first.  What remains goes to the
shortest context (tier) that holds it.  Each tier is packed from its own rest pieces; gaps are
filled with the best-fitting pieces of this and the shorter tiers, and the last gap by cutting a
piece, so that sequences are full.  Only the last sequence of a Spark partition may need padding.
Sequences are dealt to step groups of equal numbers of tokens.

Packing works within each partition, in one pass and without a shuffle: a partition holds far more
text than a sequence, so packing across partitions would save at most one part-filled sequence each.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.llm.token_ids import encoder, text_slices

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 16
# Rest pieces waiting to be packed; more of them give better fits and fewer cuts.
POOL_PIECES = 2_000
# Bytes of text encoded at once; a task needs about 50 times as much memory while it encodes them.
SLICE_BYTES = 4 << 20

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier int, step_id bigint"
)


class TierPacker:
    """Packs pieces ``(document, start, length)`` into full sequences.

    ``take()`` returns finished rows ``(document, start, length, sequence, offset, tier, step)``.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS, pool: int = POOL_PIECES):
        if step_tokens < max(tiers):
            raise ValueError("a step must hold a sequence of the largest tier")
        self.tiers, self.context, self.step_tokens, self.pool = sorted(tiers), max(tiers), step_tokens, pool
        self.rest: list[tuple[int, int, int]] = []  # (length, document, start) in order
        self.rows: list[tuple] = []
        self.open: list[tuple[int, list]] = []  # packed sequences that wait for a step group
        self.waiting = self.sequences = self.steps = 0

    def add(self, document: int, tokens: int) -> None:
        whole = tokens - tokens % self.context
        for start in range(0, whole, self.context):
            self._close(self.context, [(self.context, document, start)])
        if tokens > whole:
            insort(self.rest, (tokens - whole, document, whole))
        if len(self.rest) >= self.pool:
            self._pack(self.pool // 2)

    def _pack(self, leave: int) -> None:
        """Pack rest pieces, the longest first, until at most ``leave`` are left."""
        while len(self.rest) > leave:
            piece = self.rest.pop()
            tier = next(t for t in self.tiers if t >= piece[0])
            sequence, gap = [piece], tier - piece[0]
            while gap and self.rest:
                fit = bisect_right(self.rest, (gap, float("inf"), 0))
                if fit and (self.rest[fit - 1][0] == gap or len(sequence) < 4):
                    piece = self.rest.pop(fit - 1)
                else:
                    # No piece fits well: cut the shortest one that reaches over the gap.
                    length, document, start = self.rest.pop(min(fit, len(self.rest) - 1))
                    piece = (min(length, gap), document, start)
                    if length > gap:
                        insort(self.rest, (length - gap, document, start + gap))
                sequence.append(piece)
                gap -= piece[0]
            self._close(tier, sequence)

    def _close(self, tier: int, sequence: list) -> None:
        self.open.append((tier, sequence))
        self.waiting += tier
        if self.waiting >= 4 * self.step_tokens:
            self._deal()

    def _deal(self) -> None:
        """Give every step group the same tokens and, as far as possible, the same mix of tiers."""
        self.open.sort(key=lambda s: s[0])
        groups = max(1, self.waiting // self.step_tokens)
        room = [self.step_tokens] * groups
        left = []
        turn = 0
        while self.open:
            tier, sequence = self.open.pop()
            for k in range(groups):
                group = (turn + k) % groups
                if room[group] >= tier:
                    room[group] -= tier
                    turn = group + 1
                    self._emit(tier, sequence, self.steps + group)
                    break
            else:
                left.append((tier, sequence))
        self.open, self.waiting = left, sum(t for t, _ in left)
        self.steps += groups

    def _emit(self, tier: int, sequence: list, step: int) -> None:
        offset = 0
        for length, document, start in sequence:
            self.rows.append((document, start, length, self.sequences, offset, tier, step))
            offset += length
        self.sequences += 1

    def finish(self) -> None:
        self._pack(0)
        while self.open:
            self._deal()

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def _pack_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, tiers: tuple[int, ...], end_id: int, step_tokens: int
) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    # Sequence and step numbers are unique: the partition's number stands above the running ones.
    base = TaskContext.get().partitionId() << 33
    coder, packer = encoder(tokenizer_file), TierPacker(tiers, step_tokens)
    names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
    held: dict[int, list] = {}  # documents with pieces to come: id, ids, tokens still unpacked
    number = 0

    def pieces() -> Iterator[pa.RecordBatch]:
        rows = packer.take()
        for k in range(0, len(rows), 20_000):
            columns: list[list] = [[] for _ in names]
            for document, start, length, sequence, offset, tier, step in rows[k : k + 20_000]:
                entry = held[document]
                doc_id, ids = entry[0], entry[1]
                values = (doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, base + sequence, offset, tier, base + step)
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
                entry[2] -= length
                if not entry[2]:
                    del held[document]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        for rows in text_slices(batch, "text", SLICE_BYTES):
            ids, bounds = coder.encode(rows.column("text"))
            raw, bounds = ids.astype("<u4").tobytes(), bounds.tolist()
            end = np.array([end_id], dtype="<u4").tobytes()
            for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                own = raw[4 * bounds[k] : 4 * bounds[k + 1]] + end
                held[number] = [doc_id, own, len(own) // 4]
                packer.add(number, len(own) // 4)
                number += 1
            yield from pieces()
    coder.forget()
    packer.finish()
    yield from pieces()


def pack_documents(
    documents: DataFrame, tokenizer_file: str, tiers: tuple[int, ...] = TIERS, end_id: int = 1, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """Pack the token ids of every document, each closed by ``end_id``, into sequences.

    Returns one row per piece: the document, where the piece starts in it and how long it is, its
    ids (little-endian 32-bit), the document's number of ids, the sequence with the place of the
    piece in it, the sequence's tier and its step group.  Every id lies in exactly one piece.
    Sequences are full, or padded to the tier (at most one per partition and tier).  A null text
    counts as empty; repeated rows are packed each; null ids stay null.  Tiers are powers of two.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(
        partial(_pack_batches, tokenizer_file=tokenizer_file, tiers=tuple(tiers), end_id=end_id, step_tokens=step_tokens),
        PIECE_SCHEMA,
    )
