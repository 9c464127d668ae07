"""Repairs conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or has pairs of a user's and an assistant's turn,
after a system turn or none. Each conversation is described by a signature, one
letter for each turn, that tells its role and fault. What the rest of a
conversation costs to repair depends only on the rest of its signature, so
signatures that end alike share the nodes of one automaton; the cheapest edits
from each node and grammar state on are found once for all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.operators.components import saved

BLANKS = " \t\n\x0b\x0c\r"

# Edits by their initials, and what each costs. A turn that is cut off costs CUT_OFF more if it stays.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3
NEVER = 1 << 40

# Grammar states: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# The state after a user's or assistant's turn, whichever has to come next.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
LEGAL = {"su", "ua", "au"}

# Signature letters: a turn that has to go; else the role's initial, upper case if the turn is cut off.
GONE, OTHER_ROLE = "d", "x"

DESCRIBED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string")


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with nulls read as one space, and what orders those with equal numbers."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.substring(text, 1, 40).alias("opening"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


# Spark sorts nulls first.
ORDER = ("turn", "role", "opening", "digest")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes turns in order; gives one row for each conversation."""
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal")), ("signature", pa.string())])
    now, before = None, None
    for batch in batches:
        done = []
        for conv_id, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if now is None or conv_id != now["conv_id"]:
                if now is not None:
                    done.append(_closed(now))
                now, before = {"conv_id": conv_id, "first": None, "last": None, "turns": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "letters": bytearray()}, None
            if turn is not None and turn != now["last"]:
                now["first"] = turn if now["first"] is None else now["first"]
                now["last"], now["turns"] = turn, now["turns"] + 1
            if fault:
                now[fault] += 1
            if before is not None and before + initial not in LEGAL:
                now["illegal"] += 1
            before = initial
            letter = initial if initial in ("s", "u", "a") else OTHER_ROLE
            now["letters"] += (GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter).encode()
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if now is not None:
        yield pa.RecordBatch.from_pylist([_closed(now)], schema)


def _closed(now: dict) -> dict:
    gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
    return now | {"gaps": gaps, "signature": now["letters"].decode()}


def _node(letter: str, rest: tuple) -> tuple:
    """The cheapest edit in each grammar state before a turn, where ``rest`` is the node after it; an empty letter ends the conversation."""
    costs, edits = [NEVER] * 4, [""] * 4
    if letter == "":
        costs[START] = costs[ASSISTANT] = 0
    else:
        stays = CUT_OFF if letter.isupper() else 0
        for state in STATES:
            choices = [(COSTS[DELETE] + rest[0][state], DELETE)]
            if letter != GONE:
                choices.append((COSTS[REROLE] + stays + rest[0][NEXT[state]], REROLE))
                if (state, letter.lower()) in KEPT:
                    choices.append((COSTS[KEEP] + stays + rest[0][KEPT[state, letter.lower()]], KEEP))
            costs[state], edits[state] = min(choices)
    for _ in range(2):  # an inserted turn may follow another one
        for state in STATES:
            costs[state], edits[state] = min((costs[state], edits[state]), (COSTS[INSERT] + costs[NEXT[state]], INSERT))
    return tuple(costs), "".join(e or "." for e in edits)


def _after(edit: str, letter: str, state: int) -> int:
    """The grammar state after an edit of a turn with this signature letter."""
    return state if edit == DELETE else KEPT[state, letter.lower()] if edit == KEEP else NEXT[state]


def _cheapest_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes signatures in the order of their reversed text, so that those with a common end follow each other."""
    made: dict[tuple, tuple] = {}
    path, before = [_node("", ())], ""
    for batch in batches:
        costs, audits = [], []
        backwards = batch.column("backwards").to_pylist()
        for letters in backwards:
            shared = 0
            for a, b in zip(before, letters):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for letter in letters[shared:]:
                # Nodes with the same edits and costs ahead are one.
                low = min(path[-1][0])
                key = letter, tuple(c - low for c in path[-1][0])
                if key not in made:
                    made[key] = _node(letter, (key[1],))
                relative, edits = made[key]
                path.append((tuple(c + low for c in relative), edits))
            before = letters
            left, state, audit = len(letters), START, []
            while left or path[0][1][state] != ".":
                edit = path[left][1][state]
                audit.append(edit)
                if edit == INSERT:
                    state = NEXT[state]
                else:
                    left -= 1
                    state = _after(edit, letters[left], state)
            costs.append(path[-1][0][START])
            audits.append("".join(audit))
        yield pa.RecordBatch.from_arrays([pa.array([x[::-1] for x in backwards], pa.string()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         ["signature", "cost", "audit"])


def conversation_faults(conversations: DataFrame) -> DataFrame:
    """A row for each conversation of ``conversations`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Columns: conv_id; gaps (turn numbers missing between the first and the last);
    blank, duplicate and truncated (turns with that fault, each counted for its first
    one); illegal (neighbours whose roles don't follow each other); signature; cost;
    audit (the initials of the edits KEEP, REROLE, DELETE and INSERT in order). Of equally
    cheap repairs the one whose audit sorts first is taken.

    Null roles and texts are read as one space. Turns are ordered by number, nulls
    first, then by role and text. Rows without a conv_id are one conversation. A
    conversation is read as a stream by one task, which keeps one letter for each turn.
    """
    turns = _turns(conversations)
    end = F.right(F.rtrim(F.col("text"), F.lit(BLANKS)), F.lit(1))
    narrow = turns.select("conv_id", "turn", "role", "opening", "digest", F.left("role", F.lit(1)).alias("initial"), end.alias("end"))
    repeats = (narrow.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
               .select(*(F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "digest", "first"))))
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    # Of repeated turns with equal numbers all but one are duplicates; grouped, they take little room.
    grouped = narrow.groupBy(*narrow.columns).agg(F.count("*").alias("copies")).join(repeats, same, "left")
    later = F.col("_first").isNotNull() & ~F.col("_first.turn").eqNullSafe(F.col("turn"))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    fault = (F.when(F.col("end") == "", "blank").when(F.col("later") | (F.col("copy") > 1), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    ordered = (grouped.withColumn("later", later).withColumn("copy", copy).withColumn("fault", fault)
               .select("conv_id", "turn", "role", "opening", "digest", "copy", "initial", "fault")
               .repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "copy"))
    described = saved(ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(_describe, DESCRIBED))
    signatures = described.select(F.reverse("signature").alias("backwards")).distinct()
    edits = (signatures.repartitionByRange("backwards").sortWithinPartitions("backwards")
             .mapInArrow(_cheapest_edits, "signature string, cost long, audit string"))
    return described.join(edits, "signature").select(*described.columns, "cost", "audit")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes each conversation's audit, then its turns in order; gives the repaired turns in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    conv_id, audit, at, state, place = None, "", 0, START, 0
    for batch in batches:
        done = []

        def put(edit: str, role: str, text: str) -> None:
            nonlocal place
            done.append({"conv_id": conv_id, "place": place, "edit": edit, "role": role, "text": text})
            place += 1

        for new_id, new_audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if new_audit is not None:
                conv_id, audit, at, state, place = new_id, new_audit, 0, START, 0
            else:
                edit = audit[at]
                at += 1
                if edit != DELETE:
                    state = _after(edit, role[:1], state)
                    put(edit, role if edit == KEEP else ROLES[state], text)
            while at < len(audit) and audit[at] == INSERT:
                state, at = NEXT[state], at + 1
                put(INSERT, ROLES[state], "")
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)


def repaired_turns(conversations: DataFrame, faults: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), edit, role, text.

    ``faults`` is what :func:`conversation_faults` has found. A conversation's turns
    lie in order in one partition. Conversations without turns after the repair have no rows.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    audits = faults.select("conv_id", *(F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in turns.columns[1:-1]), "audit")
    return (turns.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
            .select("conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id long, place long, edit string, role string, text string"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, digests, now = [], [], None
    for batch in batches:
        for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if now is not None:
                    digests.append(now.hexdigest())
                ids.append(conv_id)
                now = hashlib.sha256()
            now.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    if now is not None:
        digests.append(now.hexdigest())
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation that :func:`repaired_turns` gives."""
    return turns.mapInArrow(_digest, "conv_id long, sha256 string")
