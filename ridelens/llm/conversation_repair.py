"""Repair of the turn structure of conversations by the cheapest edits.

Roles must read: an optional system turn, then pairs of a user and an assistant
turn. The edits, by their initials, and what they cost:

* D deletes a turn (3); blank and duplicate turns must go.
* I inserts an empty user or assistant turn (2).
* K keeps a turn (0).
* R gives a turn the role of user or assistant (2).

A truncated turn that stays costs 1 more. The search is an iterative-deepening
A*: depth first, in the order D, I, K, R, under a cost bound that grows by one.
A table of failed states (turn, last role) with the budget they had spares
searching them again. The first path that is accepted is thus the cheapest, and
the first in order among equally cheap ones. Long conversations are searched in
segments, from every role that the one before can end with.

Turns come in the order of ``turn``, null first, then by a digest of role and
text. The first fault of a turn counts: blank (only white space), duplicate
(role and text came before in the conversation), truncated (does not end in
``.``, ``!`` or ``?``). A search sees two characters per turn, never its text,
so a conversation may be of any length.

Defined cases: a null role or text counts as empty; rows without ``conv_id``
form one conversation; an empty table gives empty results; other columns are
ignored, whatever they are called.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = frozenset({START, ASSISTANT})
# Which role initial may follow which state, and the state it leads to.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
LEGAL_PAIRS = ("su", "ua", "au")
DELETE, INSERT, RELABEL, TRUNCATED = 3, 2, 2, 1
SEGMENT = 200
WHITE = r"\x20\x09-\x0D"
# The fault of a turn in one character.
GOOD, BLANK, DUPLICATE, CUT = "gbdt"


def _least_costs(turns: list[tuple[str, str]]) -> list[int]:
    """For every turn, a cost that the rest of the conversation has at least.

    Beside what single turns cost, neighbours that stay must not clash: every
    two of them that do, apart from other such pairs, take one more edit.
    """
    costs = [0] * (len(turns) + 1)
    clashes = [0, 0]  # from the next turn that may stay, and from the one after it
    following, base = None, 0
    for i in range(len(turns) - 1, -1, -1):
        initial, fault = turns[i]
        if fault in (BLANK, DUPLICATE):
            base += DELETE
        else:
            base += TRUNCATED if fault == CUT else 0
            clash = following is not None and initial + following not in LEGAL_PAIRS
            clashes = [max(clashes[0], clashes[1] + 1) if clash else clashes[0], clashes[0]]
            following = initial
        costs[i] = base + RELABEL * clashes[0]
    return costs


def cheapest_edits(turns: list[tuple[str, str]], start: int = START, ends: frozenset = COMPLETE) -> tuple[int, str] | None:
    """Cost and edits of the best way from ``start`` to one of ``ends``; None if there is none.

    ``turns`` gives the role's initial and the fault of each turn.
    """
    least = _least_costs(turns)
    failed: dict[tuple[int, int], int] = {}
    path: list[str] = []

    def steps(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        needed = USER if state != USER else ASSISTANT
        if at < len(turns):
            yield "D", DELETE, at + 1, state
        yield "I", INSERT, at, needed
        if at < len(turns) and turns[at][1] in (GOOD, CUT):
            extra = TRUNCATED if turns[at][1] == CUT else 0
            if (state, turns[at][0]) in FOLLOWS:
                yield "K", extra, at + 1, FOLLOWS[state, turns[at][0]]
            yield "R", RELABEL + extra, at + 1, needed

    def reaches(at: int, state: int, budget: int) -> bool:
        if at == len(turns) and state in ends:
            return True
        if least[at] > budget or failed.get((at, state), -1) >= budget:
            return False
        for edit, cost, next_at, next_state in steps(at, state):
            if cost <= budget:
                path.append(edit)
                if reaches(next_at, next_state, budget - cost):
                    return True
                path.pop()
        failed[at, state] = budget
        return False

    # Deleting every turn and inserting two reaches all that can be reached, but for a kept system turn.
    for bound in range(least[0], DELETE * len(turns) + 2 * INSERT + 1):
        if reaches(0, start, bound):
            return bound, "".join(path)
    return None


def repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the best repair of a whole conversation."""
    best = {START: (0, "")}
    for first in range(0, max(len(turns), 1), SEGMENT):
        part = turns[first:first + SEGMENT]
        final = first + SEGMENT >= len(turns)
        found: dict[int, tuple[int, str]] = {}
        for state, (cost, edits) in best.items():
            for ends in [COMPLETE] if final else [frozenset({end}) for end in (START, SYSTEM, USER, ASSISTANT)]:
                way = cheapest_edits(part, state, ends) if final or _may_reach(part, state, min(ends)) else None
                if way:
                    candidate, key = (cost + way[0], edits + way[1]), min(ends)
                    found[key] = min(found.get(key, candidate), candidate)
        best = found
    return best[START]


def _may_reach(turns: list[tuple[str, str]], start: int, end: int) -> bool:
    """No edit leads back to the start or, but for a kept system turn, to the place behind it."""
    kept_system = any(initial == "s" and fault in (GOOD, CUT) for initial, fault in turns)
    return end in (USER, ASSISTANT) or end == start or (start == START and kept_system)


def _initial(role: str | None) -> str:
    return (role or "")[:1]


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn with its role and text, null as empty, and a digest of both."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    plain = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    return plain.withColumn("digest", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"))))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of sorted batches, conversation by conversation, as (conv_id, turns)."""
    current, rows = None, []
    for batch in batches:
        for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and conv_id != current:
                yield current, rows
                rows = []
            current = conv_id
            rows.append(row)
    if rows:
        yield current, rows


REPORT = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []
    types = None

    def flush() -> pa.RecordBatch:
        names = ["conv_id", "turns", *(field.split()[0] for field in REPORT.split(", "))]
        columns = [pa.array(c, t) for c, t in zip(zip(*found), [types, *[pa.int64()] * 6, pa.string()])]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def typed() -> Iterator[pa.RecordBatch]:
        nonlocal types
        for batch in batches:
            types = batch.schema.field("conv_id").type
            yield batch.select(["conv_id", "initial", "fault"])

    for conv_id, turns in _conversations(typed()):
        faults = [fault for _, fault in turns]
        illegal = sum(a + b not in LEGAL_PAIRS for (a, _), (b, _) in zip(turns, turns[1:]))
        found.append((conv_id, len(turns), *(faults.count(f) for f in (BLANK, DUPLICATE, CUT)), illegal, *repair(turns)))
        if len(found) == 5_000:
            yield flush()
            found = []
    if found:
        yield flush()


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, and cost and initials of the cheapest edits.

    ``gaps`` counts missing numbers between the smallest and largest ``turn``;
    ``illegal`` counts neighbouring turns whose roles must not follow each other.
    """
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn"))
    end = F.right(F.regexp_replace("text", f"[{WHITE}]+$", ""), F.lit(1))
    seen = _marked(turns).select("conv_id", "turn", "digest", F.left("role", F.lit(1)).alias("initial"), end.alias("end"))
    fault = F.when(F.col("end") == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(
        F.col("end").isin(".", "!", "?"), GOOD).otherwise(CUT)
    faults = seen.withColumn("copy", earlier).select("conv_id", "turn", "digest", "copy", "initial", fault.alias("fault"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    audits = faults.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest", "copy").mapInArrow(
        _audits, f"conv_id {id_type}, turns bigint, {REPORT}")
    numbers = turns.groupBy(F.col("conv_id").alias("numbered")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    return audits.join(numbers, F.col("conv_id").eqNullSafe(F.col("numbered"))).drop("numbered")


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after the edits that come ahead of each conversation."""
    state, edits, at, place, current = START, "", 0, 0, None
    for batch in batches:
        found = []

        def add(role: str, text: str) -> None:
            nonlocal state, place
            state = FOLLOWS[state, _initial(role)]
            found.append((current, place, role, text))
            place += 1

        def insert() -> None:
            nonlocal at
            while at < len(edits) and edits[at] == "I":
                add(needed(), "")
                at += 1

        def needed() -> str:
            return "assistant" if state == USER else "user"

        for conv_id, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                state, edits, at, place, current = START, audit, 0, 0, conv_id
            else:
                edit = edits[at]
                at += 1
                if edit != "D":
                    add(needed() if edit == "R" else role, text)
            insert()
        columns = zip(*found) if found else [()] * 4
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain or are new after the edits in ``audits``, numbered by ``place`` from 0.

    Every conversation's turns come together and in order.
    """
    rows = _marked(turns).withColumn("audit", F.lit(None).cast("string"))
    # The edits stand ahead of the conversation's turns.
    edits = audits.select("conv_id", "audit")
    both = rows.withColumn("kind", F.lit(1)).unionByName(edits.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "digest").select(
        "conv_id", "role", "text", "audit").mapInArrow(
        _applied, f"conv_id {id_type}, place bigint, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, types = None, None, None
    for batch in batches:
        types = batch.schema.field(0).type
        done = []
        for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _digest_batch(done, types)
    if digest:
        yield _digest_batch([(current, digest.hexdigest())], types)


def _digest_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())], names=["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, for turns that come as ``repaired_turns`` gives them."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {id_type}, sha256 string")
