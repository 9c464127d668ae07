"""Repairs of conversations equal those of a search over all edits. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from talentflow.llm import conversations
from talentflow.llm.jobs import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def turn_faults(turns: list[tuple]) -> list[str]:
    faults, seen = [], set()
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, audit and repaired text, by trying edits in the order of their cost and initials."""
    faults, done, waiting = turn_faults(turns), set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, at, before, lines = heapq.heappop(waiting)
        if (at, before) in done:
            continue
        done.add((at, before))
        if at == len(turns) and before in ("", "a"):
            return cost, audit, "\n".join(lines)
        due = FOLLOWS[before]
        heapq.heappush(waiting, (cost + 3, audit + "I", at, due, (*lines, f"{NAMES[due]}:")))
        if at < len(turns):
            (_, role, text), fault = turns[at], faults[at]
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, before, lines))
            if fault in ("", "truncated"):
                cost += 3 * bool(fault)
                heapq.heappush(waiting, (cost + 3, audit + "R", at + 1, due, (*lines, f"{NAMES[due]}:{text}")))
                if role[:1] == due or before == "" and role[:1] == "s":
                    heapq.heappush(waiting, (cost, audit + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))


def test_equals_search_over_all_edits(spark):
    rng = random.Random(2)
    texts = ["Yes.", "No!", "cut off", "cut", "", " \n", None, "Again.", "Why?  ", "é"]
    rows = []
    for conv_id in range(400):
        numbers = rng.choices([None, *range(-1, 9)], k=rng.randint(1, 9))
        rows += [(conv_id, turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts)) for turn in numbers]
        if conv_id % 5 == 0:
            rows += rows[-2:]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, turns.select("conv_id").distinct()).collect()}
    assert len(got) == 400
    for conv_id in got:
        mine = sorted(((t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv_id),
                      key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2], hashlib.md5(t[2].encode()).digest()))
        faults, numbers = turn_faults(mine), [t for t, _, _ in mine if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))
        cost, audit, text = cheapest(mine)
        want = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert got[conv_id] == want, mine


def test_long_and_empty_conversations(spark):
    turns = spark.range(30000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    wanted = spark.createDataFrame([(1,), (2,)], "conv_id long")
    long, empty = repair_conversations(turns, wanted).orderBy("conv_id").collect()
    assert (long.cost, long.audit) == (0, "K" * 30000)
    assert tuple(empty) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversations.conversation_faults(turns.limit(0)).count() == 0


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "user", "Who?")],
                                  "conv_id long, turn long, role string, text string")
    repaired = conversations.repaired_turns(turns, conversations.conversation_faults(turns)).orderBy("place").collect()
    assert [(r.edit, r.role, r.text) for r in repaired] == [
        ("K", "system", "Be kind."), ("K", "user", "Hello."), ("R", "assistant", "Who?")]
