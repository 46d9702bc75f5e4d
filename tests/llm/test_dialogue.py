"""Conversation repair against an exhaustive search, on made-up turns."""

import heapq
import random
import re

from roadpulse.llm import dialogue as d

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def _exhaustive(roles, faults):
    """Least (cost, letters) over all edits, found by trying them in order of cost."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, letters, at, written = heapq.heappop(heap)
        # What was written matters only by its end.
        if (at, written[-1:]) in seen:
            continue
        seen.add((at, written[-1:]))
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", written):
            return cost, letters
        options = [(2, "I", at, written + r) for r in "ua"]
        if at < len(roles):
            options.append((3, "D", at + 1, written))
            if faults[at] not in "bd":
                cut = faults[at] == "t"
                options += [(2 + cut, "R", at + 1, written + r) for r in "ua"] + [(cut, "K", at + 1, written + roles[at])]
        for more, letter, to, text in options:
            if re.fullmatch("s?(ua)*u?", text):
                heapq.heappush(heap, (cost + more, letters + letter, to, text))


def test_cheapest_edits_equal_an_exhaustive_search():
    rng = random.Random(2)
    for _ in range(1500):
        n = rng.randint(0, 9)
        roles, faults = "".join(rng.choices("suax", [1, 4, 4, 1], k=n)), "".join(rng.choices(" bdt", [6, 1, 1, 2], k=n))
        codes = bytes("suax".index(r) * d.FAULTS + " bdt".index(f) for r, f in zip(roles, faults))
        want = _exhaustive(roles, faults)
        assert d.cheapest_repair(codes) == want
        assert d.cheapest_repair(codes, block=rng.randint(1, 4)) == want


def test_conversations_are_repaired(spark):
    # Turns invented for the test.
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 1, "assistant", "Yes."), (2, 5, "user", "no end"), (2, 6, "user", " \t"), (2, 6, "user", "no end"),
        (3, None, None, None), (4, 3, "robot", "Beep."), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], SCHEMA).repartition(3)
    named = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    repaired, audits = d.repair_conversations(table, named)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[2] == (3, 1, 1, 1, 3, 11, "KIKDDD")
    assert got[3] == (0, 1, 0, 0, 0, 3, "D") and got[4] == (0, 0, 0, 0, 0, 3, "D")
    assert got[9] == (0, 0, 0, 0, 0, 0, "") and got[None][-1] == "KK"
    lines = {}
    for r in repaired.collect():
        assert r.place == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append((r.role, r.text))
    assert lines[1] == [("user", "Hi."), ("assistant", "Hello!")] and lines[None][0] == ("user", "Lost.")
    assert all(re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns)) for turns in lines.values())
    empty, none = d.repair_conversations(table.limit(0))
    assert empty.count() == none.count() == 0


def test_a_very_long_conversation_with_a_hot_text(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", "Same." if i % 3 else f"Turn {i}.", "x") for i in range(6000)]
    audits = d.audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    seen, repeats = set(), 0
    for _, _, role, text, _ in rows:
        repeats += (role, text) in seen
        seen.add((role, text))
    assert [r.duplicate for r in audits] == [repeats] and audits[0].audit.count("D") >= repeats
