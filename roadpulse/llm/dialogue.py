"""Repair conversations whose turns are out of order, empty, repeated or cut off.

A conversation should be an optional system turn, then pairs of a user turn
and an assistant turn.  The cheapest edits that make it so are a shortest path
through a lattice of (turns read, role written last), which is searched from
both ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import new_work_dir

KEEP, REROLE, DELETE, INSERT = "KRDI"
RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

SYSTEM, USER, ASSISTANT, OTHER = range(4)  # role of a turn, by its first letter
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)  # first fault of a turn
FAULTS = 4  # a turn's code is role * FAULTS + fault

# States of the lattice: nothing written yet, or the role written last.
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
COMPLETE = (EMPTY, AFTER_ASSISTANT)
_ALTERNATE = [AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER]  # where a new user or assistant turn leads
_WRITTEN = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
_WHITE = " \t\n\x0b\x0c\r"


def _kept(state: int, role: int) -> int | None:
    """The state after keeping a turn of this role, or None where it may not stand."""
    if role == SYSTEM:
        return AFTER_SYSTEM if state == EMPTY else None
    return _ALTERNATE[state] if role != OTHER and _ALTERNATE[state] == (AFTER_USER if role == USER else AFTER_ASSISTANT) else None


def _moves(code: int) -> list[list[tuple[str, int, int]]]:
    """For each state, the edits that consume a turn: (letter, next state, cost)."""
    role, fault = divmod(code, FAULTS)
    out = []
    for state in range(4):
        moves = [(DELETE, state, DELETE_COST)]
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if _kept(state, role) is not None:
                moves.append((KEEP, _kept(state, role), extra))
            moves.append((REROLE, _ALTERNATE[state], RETYPE_COST + extra))
        out.append(moves)
    return out


_FORWARD = [_moves(code) for code in range(4 * FAULTS)]
_BACKWARD = [[[(p, cost) for p in range(4) for _, to, cost in moves[p] if to == state] for state in range(4)] for moves in _FORWARD]
_INSERTED = [[p for p in range(4) if _ALTERNATE[p] == state] for state in range(4)]


def shortest_edits(codes: bytes, entry: int = EMPTY, exits: tuple = COMPLETE) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from one state to any of ``exits``; the least letters of equals.

    Two searches, from the start and from the end, take turns at the cheaper
    front until no cheaper or equal path can be left between them.  Then all
    places where they met on a cheapest path are followed back, and the
    letters are read off from the start.
    """
    n = len(codes)
    ahead, behind = {entry: 0}, {4 * n + q: 0 for q in exits}  # a node is 4 * turns read + state
    fronts = [(0, entry)], [(0, -node) for node in behind]
    heapq.heapify(fronts[1])
    done = set(), set()
    best = min((cost + behind[node] for node, cost in ahead.items() if node in behind), default=float("inf"))
    while fronts[0] and fronts[1] and fronts[0][0][0] + fronts[1][0][0] <= best:
        backward = fronts[1][0][0] < fronts[0][0][0]
        cost, node = heapq.heappop(fronts[backward])
        node = abs(node)
        if node in done[backward]:
            continue
        done[backward].add(node)
        at, state = divmod(node, 4)
        if backward:
            steps = [(4 * at + p, INSERT_COST) for p in _INSERTED[state]]
            if at:
                steps += [(4 * (at - 1) + p, c) for p, c in _BACKWARD[codes[at - 1]][state]]
        else:
            steps = [(4 * at + _ALTERNATE[state], INSERT_COST)]
            if at < n:
                steps += [(4 * (at + 1) + q, c) for _, q, c in _FORWARD[codes[at]][state]]
        own, other = (behind, ahead) if backward else (ahead, behind)
        for to, more in steps:
            if cost + more < own.get(to, float("inf")):
                own[to] = cost + more
                heapq.heappush(fronts[backward], (cost + more, -to if backward else to))
                if to in other:
                    best = min(best, cost + more + other[to])
    if best == float("inf"):
        return None
    # Nodes on a cheapest path that the search from the start reached: the crossings and what leads to them.
    good = {node for node, cost in ahead.items() if cost + behind.get(node, float("inf")) == best}
    open_nodes = list(good)
    while open_nodes:
        at, state = divmod(open_nodes.pop(), 4)
        before = [(4 * at + p, INSERT_COST) for p in _INSERTED[state]]
        if at:
            before += [(4 * (at - 1) + p, c) for p, c in _BACKWARD[codes[at - 1]][state]]
        for node, cost in before:
            if node not in good and node in ahead and ahead[node] + cost == ahead[4 * at + state]:
                good.add(node)
                open_nodes.append(node)
    letters, node, spent = [], entry, 0
    while True:
        at, state = divmod(node, 4)
        if at == n and state in exits and spent == best:
            return best, "".join(letters)
        moves = [(INSERT, 4 * at + _ALTERNATE[state], INSERT_COST)]
        if at < n:
            moves += [(letter, 4 * (at + 1) + q, c) for letter, q, c in _FORWARD[codes[at]][state]]
        letter, node, spent = min(
            (letter, to, spent + c)
            for letter, to, c in moves
            if (to in good and ahead[to] == spent + c) or spent + c + behind.get(to, float("inf")) == best
        )
        letters.append(letter)


def cheapest_repair(codes: bytes, block: int = 2048) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation, searched in blocks of turns.

    Between blocks, each state keeps its cheapest edits so far, so memory does
    not depend on the conversation's length but for the letters.
    """
    reached = {EMPTY: (0, "")}
    for start in range(0, max(len(codes), 1), block):
        last = start + block >= len(codes)
        onward: dict[int, tuple[int, str]] = {}
        for state, (cost, letters) in reached.items():
            for target in [COMPLETE] if last else [(q,) for q in range(4)]:
                found = shortest_edits(codes[start : start + block], state, target)
                if found:
                    onward[target[0]] = min(onward.get(target[0], (float("inf"), "")), (cost + found[0], letters + found[1]))
        reached = onward
    return reached[EMPTY]


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them: equal turn numbers go by two hashes of role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select("*", F.xxhash64("role", "text").alias("h1"), F.hash("role", "text").alias("h2"))


def _code(seen: Column) -> Column:
    """Role and first fault of a turn as one number; ``seen``: an equal turn came before."""
    initial, solid = F.substring("role", 1, 1), F.rtrim("text", F.lit(_WHITE))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    ends = F.substring(solid, -1, 1).isin(".", "!", "?")
    return role * FAULTS + F.when(solid == "", BLANK).when(seen, DUPLICATE).when(~ends, TRUNCATED).otherwise(SOUND)


def _judge(codes: bytes) -> tuple:
    """blank, duplicate, truncated, illegal, cost and audit of a conversation."""
    faults = bytes(c % FAULTS for c in codes)
    roles = bytes(c // FAULTS for c in codes)
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    illegal = sum(pair not in legal for pair in zip(roles, roles[1:]))
    return faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, *cheapest_repair(codes)


AUDIT_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are not read.  ``conversations`` may name further ``conv_id``
    values to report, which then have no faults and an empty audit.

    Turns are taken by ``turn``, NULL first.  The first fault of each counts:
    blank (nothing but white space), duplicate (an earlier turn has the same
    role and text), truncated (no ``.``, ``!`` or ``?`` at the end).
    ``gaps`` counts the numbers missing between the first and the last turn,
    ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` has one letter per edit: Keep, Rerole, Delete, Insert (an empty
    turn).  Blank and duplicate turns must go.  A NULL role or text counts as
    empty, and a NULL ``conv_id`` as a conversation of its own.

    Only numbers about each turn are exchanged here, not the texts, and they
    pass through a task in batches, however long a conversation is.
    """
    rows = _ordered(turns).select("conv_id", "turn", "h1", "h2", _code(F.lit(False)).alias("code"))
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    # One exchange serves the search for repeats and the order of turns.
    spread = rows.repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "h1", "h2").orderBy("turn")) > 1
    fault = F.col("code") % FAULTS
    repeated = seen & (fault != BLANK)
    code = F.when(repeated, F.col("code") - fault + DUPLICATE).otherwise(F.col("code"))
    ready = spread.select("conv_id", "turn", "h1", "h2", seen.alias("seen"), code.alias("code")).sortWithinPartitions("conv_id", "turn", "h1", "h2", "seen")

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge_short = lru_cache(1 << 16)(_judge)
        current, codes, first, last, numbers = (), bytearray(), None, None, 0

        def row() -> tuple:
            gaps = 0 if first is None else last - first + 1 - numbers
            return (*current, gaps, *(judge_short if len(codes) <= 64 else _judge)(bytes(codes)))

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 8
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(columns[7], pa.string())], [c.split()[0] for c in AUDIT_SCHEMA.split(", ")])

        for batch in batches:
            done = []
            for key, group in groupby(zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "code")), strict=True), lambda r: r[:1]):
                if key != current:
                    if current:
                        done.append(row())
                    current, codes, first, last, numbers = key, bytearray(), None, None, 0
                for _, turn, code in group:
                    if code is not None:
                        codes.append(code)
                        if turn is not None and turn != last:
                            first, last, numbers = turn if first is None else first, turn, numbers + 1
            yield table(done)
        if current:
            yield table([row()])

    return ready.select("conv_id", "turn", F.col("code").cast("int").alias("code")).mapInArrow(audit, AUDIT_SCHEMA)


def apply_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and the ``edit`` that made each turn.

    ``audits`` come from :func:`audit_conversations` over the same turns.  Turns
    of a conversation stay together and in order.  Deleted turns are left out.
    """
    read = F.lit(None).cast("string").alias("audit")
    heads = audits.select("conv_id", "audit", F.lit(False).alias("body"))
    body = _ordered(turns).select("*", (_code(F.lit(False)) / F.lit(FAULTS)).cast("int").alias("initial"), read, F.lit(True).alias("body"))
    rows = body.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "body", "turn", "h1", "h2")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, state, place = None, "", 0, EMPTY, 0
        for batch in batches:
            out: list[tuple] = []

            def insert() -> None:
                nonlocal at, state, place
                while audit[at : at + 1] == INSERT:
                    state = _ALTERNATE[state]
                    out.append((conv_id, place, _WRITTEN[state], "", INSERT))
                    at, place = at + 1, place + 1

            for key, body, edits, role, text, initial in zip(*(batch[c].to_pylist() for c in ("conv_id", "body", "audit", "role", "text", "initial")), strict=True):
                if not body:
                    conv_id, audit, at, state, place = key, edits, 0, EMPTY, 0
                    insert()
                    continue
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    state = _kept(state, initial) if edit == KEEP else _ALTERNATE[state]
                    out.append((conv_id, place, role if edit == KEEP else _WRITTEN[state], text, edit))
                    place += 1
                insert()
            columns = list(zip(*out, strict=True)) if out else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "place", "role", "text", "edit"])

    return rows.select("conv_id", "body", "audit", "role", "text", "initial").mapInArrow(repair, "conv_id long, place int, role string, text string, edit string")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The repaired turns and the audit of every conversation; the audits are written to a table first."""
    path = new_work_dir(turns.sparkSession, "audits")
    audit_conversations(turns, conversations).write.parquet(path)
    audits = turns.sparkSession.read.parquet(path)
    return apply_audits(turns, audits), audits
