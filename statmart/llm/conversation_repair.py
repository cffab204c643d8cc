"""Repair of damaged chat transcripts at the least cost.

A transcript that can be trained on starts with an optional system turn, after which user and
assistant turns alternate and the assistant has the last word. Turns can be kept, given to the
other speaker, deleted or inserted. The possible repairs of a conversation form a lattice: a node
is a number of turns used up and the last speaker written. A search from the start and one from
the end, each with a heap, meet at the cheapest repairs; of several the alphabetically least list
of edits counts.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}

# A turn's shape: the initial of its role (``x`` for any other), in upper case if the text is cut
# off, or GONE if the turn has to be deleted.
GONE = "-"

# The last speaker written: none yet, or the initial of a role. What may follow each:
NOBODY = ""
FOLLOWS = {NOBODY: "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = (NOBODY, "a")

Node = tuple[int, str]

RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<role:string,text:string>>"


def _edits(shape: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """Name, cost and next node of every edit possible at a node."""
    at, last = node
    written = FOLLOWS[last][-1]  # a system turn is never made up
    yield INSERT, INSERT_COST, (at, written)
    if at == len(shape):
        return
    yield DELETE, DELETE_COST, (at + 1, last)
    if shape[at] != GONE:
        extra = TRUNCATED_COST * shape[at].isupper()
        yield REROLE, REROLE_COST + extra, (at + 1, written)
        if (role := shape[at].lower()) in FOLLOWS[last]:
            yield KEEP, extra, (at + 1, role)


def _edits_before(shape: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """Name, cost and previous node of every edit that leads to a node."""
    at, last = node
    for before in FOLLOWS:
        for place in (at, at - 1):
            if place >= 0:
                yield from ((name, cost, (place, before)) for name, cost, to in _edits(shape, (place, before)) if to == node)


class _Search:
    """Dijkstra's search from some nodes, one settled node at a time."""

    def __init__(self, starts: list[Node], steps: Callable[[Node], Iterator[tuple[str, int, Node]]]):
        self.steps = steps
        self.heap = [(0, start) for start in starts]
        self.best = dict.fromkeys(starts, 0)
        self.settled: dict[Node, int] = {}

    def nearest(self) -> float:
        while self.heap and self.heap[0][1] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> Node:
        cost, node = heapq.heappop(self.heap)
        self.settled[node] = cost
        for _, more, to in self.steps(node):
            if cost + more < self.best.get(to, float("inf")):
                self.best[to] = cost + more
                heapq.heappush(self.heap, (cost + more, to))
        return node


@lru_cache(maxsize=10_000)
def cheapest_edits(shape: str) -> tuple[int, str]:
    """Cost and list of edits of the cheapest repair; the alphabetically least list of several."""
    ahead = _Search([(0, NOBODY)], lambda node: _edits(shape, node))
    back = _Search([(len(shape), last) for last in COMPLETE], lambda node: _edits_before(shape, node))
    total = float("inf")
    # Going on while the sum equals the total settles every node of every cheapest repair.
    while (near := ahead.nearest()) + (far := back.nearest()) <= total:
        side, other = (ahead, back) if near <= far else (back, ahead)
        if near == far and len(back.settled) < len(ahead.settled):
            side, other = back, ahead
        node = side.settle()
        if node in other.best:
            total = min(total, side.settled[node] + other.best[node])
    # What is left to pay from the nodes that only the search from the start has settled.
    left = dict(back.settled)
    for node in reversed(ahead.settled):
        if node not in left:
            left[node] = min((cost + left[to] for _, cost, to in _edits(shape, node) if to in left), default=float("inf"))
    node, spent, audit = (0, NOBODY), 0, []
    while node[0] < len(shape) or node[1] not in COMPLETE:
        name, cost, node = min(edit for edit in _edits(shape, node) if spent + edit[1] + left.get(edit[2], float("inf")) == total)
        spent += cost
        audit.append(name)
    return int(total), "".join(audit)


def repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    """The columns of ``RESULT`` for the turns (number, role, text) of one conversation, in order."""
    seen: set[tuple[str, str]] = set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    shape = []
    for _, role, text in turns:
        said = text.rstrip(SPACES)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ENDINGS else None
        if fault:
            faults[fault] += 1
        shape.append(GONE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        seen.add((role, text))
    cost, audit = cheapest_edits("".join(shape))
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {number for number, _, _ in turns if number is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    repaired, rest, last = [], iter(turns), NOBODY
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)[1:]
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[FOLLOWS[last][-1]]
        repaired.append({"role": role, "text": text})
        last = role[:1]
    return gaps, *faults.values(), illegal, cost, audit, repaired


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, its faults, the edits of its cheapest repair, and the repaired ``turns``.

    Turns are taken by number, those without one first; equal numbers by role and text. Keeping a turn
    costs nothing, giving it to another role 2, deleting it 3, and inserting an empty one 2. A turn that
    is ``blank`` or repeats an earlier one of the same role (``duplicate``) has to go; one that doesn't
    end in ``.``, ``!`` or ``?`` (``truncated``) costs 1 if it stays. Each turn has one fault at most, the
    first of these. ``gaps`` are missing turn numbers and ``illegal`` neighbours whose roles can't follow each
    other. ``audit`` has a letter for each edit: K, R, D or I.

    A NULL role or text counts as one space. Rows with a NULL id form a conversation of their own.
    No rows give no rows. A conversation is a single record of the result, so one task has to hold it.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("number"),
        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"),
    )
    schema = T.StructType([T.StructField(conversation, rows.schema["conversation"].dataType), *T.StructType.fromDDL(RESULT).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def record(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(arrow.names, row, strict=True)) for row in found], schema=arrow)

        current, open_ = None, []
        for batch in batches:
            done = []
            for key, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if open_ and key != current:
                    done.append((current, *repair(open_)))
                    open_ = []
                current = key
                open_.append(tuple(row))
            yield record(done)
        if open_:
            yield record([(current, *repair(open_))])

    return rows.repartition("conversation").sortWithinPartitions("conversation", "number", "role", "text").mapInArrow(run, schema)
