"""Repair of damaged conversations: the cheapest edits that make the turns alternate again.

Sound conversations hold pairs of a user's and an assistant's turn, after at most one system turn.
Blank turns and repeated ones must go; a truncated turn may stay at a price.  What an edit costs
depends only on who speaks and what is wrong with the turn, so a conversation is reduced to its
*signature*, one letter per turn, and conversations with equal signatures share one repair.

Signatures that end alike also share the repair of that end.  They are kept in a word graph that is
built from the last turn to the first: a node stands for everything that follows, and holds for
each state of the grammar what the rest costs and which edit comes next.  The distinct signatures
reach a task in the order of their last letters, so each node is worked out once, and a task keeps
only the nodes below the signature at hand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.llm.components import stored

#: What the edits cost: keep, change the role, delete, insert; and a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# States of the grammar: nothing said yet, and the speaker of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a turn of this role leads to, from each state that allows it.
_HEARD = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The state after a turn that gets the role it needs.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
# Letters of a signature: the speaker, in capitals for a truncated turn; a turn that must go.
GONE = "x"

_CHARACTER = re.compile(r"[^\x20\x09-\x0D]")

Node = tuple[tuple[int, str], ...]  # for each state: cost of the rest, its first edit
_END: Node = ((0, ""), (INSERT * 2, "I"), (INSERT, "I"), (0, ""))


def signature(turns: list[tuple[str, str]]) -> tuple[str, dict[str, int]]:
    """The letters of ``(role, text)`` turns, and how many are blank, duplicate, truncated or out of turn."""
    letters, seen = [], set()
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    for k, (role, text) in enumerate(turns):
        if k and turns[k - 1][0][:1] + role[:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        speaker = role[:1] if role[:1] in _HEARD else "o"
        if not _CHARACTER.search(text):
            counts["blank"] += 1
            speaker = GONE
        elif (role, text) in seen:
            counts["duplicate"] += 1
            speaker = GONE
        elif _last_character(text) not in ".!?":
            counts["truncated"] += 1
            speaker = speaker.upper()
        seen.add((role, text))
        letters.append(speaker)
    return "".join(letters), counts


def _last_character(text: str) -> str:
    return text.rstrip(" \t\n\v\f\r")[-1]


def _before(letter: str, rest: Node) -> Node:
    """The node for a turn and what follows it.

    Each edit leads to one state only, so of equally cheap repairs the one whose edits spell the
    smallest word begins with the smallest edit.
    """
    price = TRUNCATED if letter.isupper() else 0
    heard = _HEARD.get(letter.lower(), {})
    found = []
    for state in range(4):
        ways = [(rest[state][0] + DELETE, "D")]
        if letter != GONE:
            ways.append((rest[_NEXT[state]][0] + REROLE + price, "R"))
            if state in heard:
                ways.append((rest[heard[state]][0] + KEEP + price, "K"))
        found.append(min(ways))
    # A turn put in first leads to a user's or assistant's state; two in a row never pay.
    return tuple(min(found[state], (found[_NEXT[state]][0] + INSERT, "I")) for state in range(4))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures, which come sorted by their letters from the last to the first."""
    path, nodes = "", [_END]  # nodes[k] stands for the last k letters
    for batch in batches:
        costs, audits = [], []
        for letters in batch.column("signature").to_pylist():
            backwards = letters[::-1]
            same = len(_common(path, backwards))
            del nodes[same + 1 :]
            for letter in backwards[same:]:
                nodes.append(_before(letter, nodes[-1]))
            path = backwards
            costs.append(nodes[-1][START][0])
            audits.append(_audit(letters, nodes))
        columns = [batch.column("signature"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["signature", "cost", "audit"])


def _common(a: str, b: str) -> str:
    """The common beginning of two words."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return a[:low]


def _audit(letters: str, nodes: list[Node]) -> str:
    """The edits on the way from the first node to the end."""
    edits, state, left = [], START, len(letters)
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit == "K":
            state = _HEARD[letters[len(letters) - left].lower()][state]
        elif edit != "D":
            state = _NEXT[state]
        left -= edit != "I"
    return "".join(edits)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits: K keeps one, D deletes one, R gives one the role it needs, I puts one in."""
    repaired, state, at = [], START, 0
    for edit in audit:
        if edit == "K":
            state = _HEARD[turns[at][0][:1]][state]
            repaired.append(turns[at])
        elif edit != "D":
            state = _NEXT[state]
            repaired.append((_ROLES[state], turns[at][1] if edit == "R" else ""))
        at += edit != "I"
    return repaired


_FAULTS = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, signature string"


def _said(row: list[dict]) -> list[tuple[str, str]]:
    return [(t["role"], t["text"]) for t in row]


def _inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [signature(_said(turns)) for turns in batch.column("turns").to_pylist()]
        columns = {name: pa.array([c[name] for _, c in found], pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal")}
        columns["signature"] = pa.array([s for s, _ in found], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        pairs = zip(batch.column("turns").to_pylist(), batch.column("audit").to_pylist(), strict=True)
        repaired = [[{"role": r, "text": t} for r, t in apply_edits(_said(turns), audit)] for turns, audit in pairs]
        kept = [c for c in batch.schema.names if c != "turns"]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(repaired, kind)], [*kept, "repaired"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may name more ``conv_id`` that
    get a row even if no turn of theirs is left.  Turns follow ``turn`` (nulls first), then role and
    text; a null role or text counts as one space.  Rows without ``conv_id`` form one conversation.
    Other columns are ignored.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by
    their first fault, ``illegal`` the neighbours that do not follow each other.  ``audit`` spells
    the edits: Keep, Rerole, Delete, Insert; ``repaired`` holds the turns after them.  A conversation
    without turns has no faults and needs no edits.  Each conversation is handled as one row.
    """
    blank = F.lit(" ")
    said = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    rows = turns.select("conv_id", said.alias("_said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_said")).alias("turns"))
    numbers = F.array_distinct(F.array_compact("turns.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    grouped = grouped.withColumn("gaps", F.coalesce(gaps, F.lit(0)).cast("bigint"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turns array<struct<role:string,text:string>>, gaps bigint"
    grouped = grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    found = stored(grouped.mapInArrow(_inspect, f"{schema}, {_FAULTS}"), "inspected-conversations")
    distinct = found.select("signature").distinct()
    ordered = distinct.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    plans = stored(ordered.mapInArrow(_plan, "signature string, cost bigint, audit string"), "repair-plans")
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    planned = found.join(plans, "signature").select(*columns, "turns")
    types = schema.split(", ")[0] + ", gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    return planned.mapInArrow(_repair, f"{types}, repaired array<struct<role:string,text:string>>")


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair_conversations`` with a digest of the repaired turns, to compare corpora by.

    ``repaired_sha256`` covers ``role:text`` of every turn, with line feeds between.
    """
    found = repair_conversations(turns, conversations)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
