"""Conversation repair against a search through all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from skylark.llm.turn_repair import repair_conversations, repair_digests

TURNS = "conv_id int, turn int, role string, text string, lang string"
SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns):
    """The first fault of each (role, text), in plain words."""
    found = []
    for k, (role, text) in enumerate(turns):
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not said else "duplicate" if (role, text) in turns[:k] else "truncated" if said[-1] not in ".!?" else "")
    return found


def cheapest_repair(turns):
    """Cost, edits and turns of the cheapest repair, by trying all edits in the order of their cost."""
    wrong, best = faults(turns), None
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, at, made = heapq.heappop(queue)
        if best and cost > best[0]:
            break
        if at == len(turns) and SOUND.fullmatch("".join(role[:1] or "-" for role, _ in made)):
            best = min(best or (cost, audit, made), (cost, audit, made))
        if len(made) > len(turns) + 3 or cost > 3 * len(turns):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, (*made, (role, ""))))
        if at < len(turns):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, made))
            if wrong[at] not in ("blank", "duplicate"):
                price = cost + (wrong[at] == "truncated")
                heapq.heappush(queue, (price, audit + "K", at + 1, (*made, turns[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (price + 2, audit + "R", at + 1, (*made, (role, turns[at][1]))))
    return best


@pytest.fixture(scope="module")
def made_up():
    """Conversations of up to four turns with every kind of fault."""
    draw = random.Random(3)
    said = ["Yes.", "No!\n", "cut off", "", "\t ", None, "Really?"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = []
    for conversation in range(250):
        for turn in range(draw.randrange(1, 5)):
            number = draw.choice([turn, turn, turn, turn + 2, None])
            rows.append((conversation if conversation else None, number, draw.choice(roles), draw.choice(said) if turn % 2 else f"{turn}?", "x"))
    return rows + rows[:3]


def test_cheapest_repairs(spark, made_up):
    own = {}
    for conversation, turn, role, text, _ in made_up:
        own.setdefault(conversation, []).append((turn is not None, turn or 0, role is None and " " or role or "", " " if text is None else text))
    found = repair_conversations(spark.createDataFrame(made_up, TURNS)).collect()
    assert {r.conv_id for r in found} == set(own) and len(found) == len(own)
    for r in found:
        rows = sorted(own[r.conv_id])
        turns = [(role, text) for *_, role, text in rows]
        wrong = faults(turns)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(wrong.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        numbers = {turn for known, turn, *_ in rows if known}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        cost, audit, made = cheapest_repair(turns)
        assert (r.cost, r.audit) == (cost, audit), turns
        assert [(t.role, t.text) for t in r.repaired] == list(made)


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", ""), (1, 1, "assistant", "Hi.", "")], TURNS)
    named = spark.createDataFrame([(1,), (1,), (2,)], "conv_id int")
    found = {r.conv_id: r for r in repair_digests(turns, named).collect()}
    assert found[1].audit == "KK" and found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hi.").hexdigest()
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_digests(turns.limit(0)).count() == 0


def test_long_conversation(spark):
    rows = [(1, k, "user" if k % 2 else "assistant", f"Turn {k}.", "") for k in range(20_000)]
    found = repair_conversations(spark.createDataFrame(rows, TURNS)).first()
    assert found.cost == 4 and found.audit == "I" + "K" * 20_000 + "I"
