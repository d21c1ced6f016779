"""Repair of conversations: the cheapest edits that restore the turn order.

A well-formed conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Its damaged turns can be kept, given another role or
deleted, and empty turns can be inserted, each at a price. The choices form a
lattice: a node says how many turns are done and which role came last. Two searches
by distance, one from the start and one from the end, meet in the middle. Once no
cheaper or equal path can be left, all edges where a cheapest path crosses from one
search into the other are known, and of these paths the one whose edits read
smallest is taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.session import ship_package

SPACE = "\x20\t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
LEGAL = {"su", "ua", "au"}

#: What the last turn was: none yet, system, user, assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = 4
_NEXT = {_NONE: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_CLOSED = (_NONE, _ASSISTANT)

REPAIRED = ("conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
            "cost long, audit string, repaired array<struct<role: string, text: string>>")


@dataclass(frozen=True)
class Turn:
    """What the search needs to know of a turn."""

    initial: str
    must_go: bool = False
    truncated: bool = False


class Lattice:
    """Nodes are numbered 4 * turns done + last role."""

    def __init__(self, turns: list[Turn]):
        self.turns, self.start = turns, _NONE
        self.ends = [_STATES * len(turns) + state for state in _CLOSED]

    def _kept(self, turn: Turn, state: int) -> int | None:
        """The state after keeping a turn, if its role may stand there."""
        if turn.initial == "s" and state == _NONE:
            return _SYSTEM
        return _NEXT[state] if turn.initial == _ROLES[_NEXT[state]][0] else None

    def after(self, node: int) -> Iterator[tuple[int, int, str]]:
        """(next node, cost, edit) of every edit at a node."""
        done, state = divmod(node, _STATES)
        yield node - state + _NEXT[state], INSERT_COST, INSERT
        if done == len(self.turns):
            return
        turn, above = self.turns[done], node - state + _STATES
        yield above + state, DELETE_COST, DELETE
        if not turn.must_go:
            extra = TRUNCATED_COST * turn.truncated
            kept = self._kept(turn, state)
            if kept is not None:
                yield above + kept, extra, KEEP
            yield above + _NEXT[state], REROLE_COST + extra, REROLE

    def before(self, node: int) -> Iterator[tuple[int, int, str]]:
        """(previous node, cost, edit) of every edit that leads to a node."""
        level = node - node % _STATES
        for earlier in range(max(0, level - _STATES), level + _STATES):
            for reached, cost, edit in self.after(earlier):
                if reached == node:
                    yield earlier, cost, edit


class _Search:
    """One of the two searches; among equal distances, nodes closer to where it
    began come first, so a node is final when it is taken."""

    def __init__(self, nodes: list[int], steps, sign: int):
        self.cost, self.steps, self.sign = dict.fromkeys(nodes, 0), steps, sign
        self.heap = [(0, sign * node, node) for node in nodes]
        heapq.heapify(self.heap)
        self.taken: dict[int, None] = {}

    @property
    def least(self) -> float:
        while self.heap and self.heap[0][2] in self.taken:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else inf

    def take(self, other: _Search) -> float:
        """Settle the nearest node; the cheapest path known through it."""
        cost, _, node = heapq.heappop(self.heap)
        self.taken[node] = None
        best = cost + other.cost.get(node, inf)
        for reached, step, _ in self.steps(node):
            if cost + step < self.cost.get(reached, inf):
                self.cost[reached] = cost + step
                heapq.heappush(self.heap, (cost + step, self.sign * reached, reached))
            best = min(best, cost + step + other.cost.get(reached, inf))
        return best


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """(cost, edits) that make the turns well-formed; of equally cheap edits those whose
    letters read smallest."""
    lattice = Lattice(turns)
    ahead = _Search([lattice.start], lattice.after, 1)
    back = _Search(lattice.ends, lattice.before, -1)
    best = inf
    while ahead.least + back.least <= best:
        best = min(best, ahead.take(back) if ahead.least <= back.least else back.take(ahead))
    # From the crossings back to the start: what is left to pay on a cheapest path.
    left = {node: back.cost[node] for node in back.taken}
    for node in reversed(ahead.taken):
        for reached, step, _ in lattice.after(node):
            if ahead.cost[node] + step + left.get(reached, back.cost.get(reached, inf)) == best:
                left[node] = best - ahead.cost[node]
                left.setdefault(reached, left[node] - step)
    node, rest, edits = lattice.start, best, []
    while rest or node not in lattice.ends:
        edit, node, rest = min((edit, reached, rest - step) for reached, step, edit
                               in lattice.after(node) if left.get(reached, inf) == rest - step)
        edits.append(edit)
    return int(best), "".join(edits)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The (role, text) turns after the edits."""
    out, at, state = [], 0, _NONE
    for edit in edits:
        if edit == DELETE:
            at += 1
            continue
        if edit == KEEP and state == _NONE and turns[at][0][:1] == "s":
            state = _SYSTEM
        else:
            state = _NEXT[state]
        role, text = ("", "") if edit == INSERT else turns[at]
        out.append({"role": role if edit == KEEP else _ROLES[state], "text": text})
        at += edit != INSERT
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults of a conversation's turns, given in order, and their cheapest repair."""
    known = [n for n in numbers if n is not None]
    counts, seen, found = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for role, text in turns:
        body = text.rstrip(SPACE)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else None)
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        found.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest_edits(found)
    return {"gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0, **counts,
            "illegal": sum(a.initial + b.initial not in LEGAL for a, b in zip(found, found[1:])),
            "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit)}


def _repair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = {"audit": pa.string(), "repaired": pa.list_(turn)}
    for batch in batches:
        rows = [repair([t["turn"] for t in turns], [(t["role"], t["text"]) for t in turns])
                for turns in batch.column(1).to_pylist()]
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([r[n] for r in rows], kinds.get(n, pa.int64()))
                                for n in names)], names=["conv_id", *names])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id in ``turns`` (conv_id, turn, role, text): how many turn
    numbers are missing, how many turns are blank, repeated or cut short (the first fault
    of each counts), how many neighbours may not follow each other, the cost and the
    letters of the cheapest edits, and the repaired turns.

    Turns are read by number, NULL first; turns of one number by role, then text. A NULL
    role or text is one space. Blank and repeated turns are always deleted. A conversation
    is repaired in one task, as its repaired form is one row. Other columns are ignored, and
    a NULL conv_id is a conversation of its own."""
    ship_package(turns.sparkSession)
    value = {c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")}
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").cast("long").alias("turn"), value["role"], value["text"]))).alias("turns"))
    kind = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(_repair_rows, REPAIRED.format(kind=kind))


def with_digest(repaired: DataFrame) -> DataFrame:
    """``repaired`` with the digest of its turns, one ``role:text`` line each, in their place."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(
        t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
