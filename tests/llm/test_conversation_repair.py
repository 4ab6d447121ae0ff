"""Repair of conversations against a search through all states. All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from ridelens.llm import conversation_repair
from ridelens.llm.conversation_repair import audit_conversations, conversation_digests, repair, repaired_turns

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def _cheapest(turns):
    """Least cost, then first edits in order, by exploring paths from the cheapest on."""
    paths, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(paths)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        needed = "a" if last == "u" else "u"
        heapq.heappush(paths, (cost + 2, edits + "I", at, needed))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(paths, (cost + 3, edits + "D", at + 1, last))
            if fault in "gt":
                extra = cost + (fault == "t")
                heapq.heappush(paths, (extra + 2, edits + "R", at + 1, needed))
                if (last, initial) in FOLLOWS:
                    heapq.heappush(paths, (extra, edits + "K", at + 1, initial))


@pytest.mark.parametrize("segment", [200, 5])
def test_edits_equal_exhaustive_search(monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    pick = random.Random(3)
    for _ in range(300):
        turns = [(pick.choice("suaua "), pick.choice("ggggbdt")) for _ in range(pick.randint(0, 17))]
        assert repair(turns) == _cheapest(turns)


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Why?"), (2, 3, "user", "And how"), (2, 3, "user", "And how"), (2, 5, "assistant", " \n"),
        (3, None, None, None), (None, 4, "assistant", "Yes."), (4, 1, "tool", "4 + 4 = 8."),
    ]
    turns = spark.createDataFrame([(*r, "x", 7) for r in rows], "conv_id int, turn int, role string, text string, audit string, cost int")
    audits = audit_conversations(turns.repartition(3))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 9, "KRDD"), 3: (0, 1, 0, 0, 0, 3, "D"),
                     None: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 0, 0, 0, 0, 3, "D")}
    repaired = repaired_turns(turns, audits)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {1: ["system:Be kind.", "user:Hello!", "assistant:Hi."], 2: ["user:Why?", "assistant:And how"],
                     None: ["user:", "assistant:Yes."]}
    assert {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()} == {
        key: hashlib.sha256("\n".join(lines).encode()).hexdigest() for key, lines in texts.items()}


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    audits = audit_conversations(turns)
    assert audits.count() == 0 and conversation_digests(repaired_turns(turns, audits)).count() == 0
