"""Repair of conversations whose turns are damaged, by the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given another role or deleted, and empty turns can be
inserted. Every edit has a cost and a letter, and the letters in order are the repair's audit.

The search runs over a graph of turns and roles. An edit's weight is one integer: its high digits
are the cost, and one low digit, at a place that stands for the edit's number, is its letter; places
that no edit uses stay zero at the end. The smallest sum thus is the cheapest repair and, among
equally cheap ones, that with the first audit in ASCII order. After BLOCK turns the best way to
every role is written down and goes on as a single digit, its place among the others, so integers
don't grow with the conversation. A conversation streams through one task in order, turn by turn,
since the digest of its repaired text needs that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
LEFT_TRUNCATED = 1  # for a truncated turn that stays
DIGITS = {letter: i for i, letter in enumerate(sorted(COSTS), 1)}
LETTERS = {i: letter for letter, i in DIGITS.items()}
BITS = 3  # of a digit
BLOCK = 64  # turns
PLACES = 3 * BLOCK + 2  # two inserted turns before each turn and at the end

# What the repaired turns so far end with, and the role initials that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
IN_ORDER = {"su", "ua", "au"}

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
ENDS = (".", "!", "?")
REPORT = pa.schema([
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


class Turn(NamedTuple):
    role: str
    text: str
    deleted: bool  # must go
    truncated: bool


@dataclass
class Way:
    """The best repair of all turns so far whose last role is a certain one.

    ``rank`` is the place of its audit among those of the other ways, in ASCII order. No two
    ways agree, and none begins another, since all end with an edit of the latest turn.
    """

    cost: int
    rank: int
    digest: object  # of the repaired text
    letters: str = ""  # edits of the latest block; earlier ones are in ``before``
    turns: list[tuple[str, str]] | None = None
    before: Way | None = None

    def blocks(self) -> list[Way]:
        found, way = [], self
        while way:
            found.append(way)
            way = way.before
        return found[::-1]


Nodes = dict[int, tuple[int, int]]  # state: smallest weight so far, and how many edits of this block it has


def _relax(nodes: Nodes, state: int, weight: int, count: int, letter: str, extra: int = 0) -> None:
    """Reach ``state`` by one more edit, if that is lighter than the way known so far."""
    weight += ((COSTS[letter] + extra) << BITS * (PLACES + 1)) + (DIGITS[letter] << BITS * (PLACES - 1 - count))
    if state not in nodes or weight < nodes[state][0]:
        nodes[state] = weight, count + 1


def _insert(nodes: Nodes) -> None:
    """Let up to two turns be inserted."""
    for _ in range(2):
        for state, (weight, count) in list(nodes.items()):
            for initial in ROLES:
                if initial in NEXT[state]:
                    _relax(nodes, NEXT[state][initial], weight, count, INSERT)


def _edit(nodes: Nodes, turn: Turn) -> Nodes:
    """Keep, rename or delete the next turn."""
    after: Nodes = {}
    for state, (weight, count) in nodes.items():
        _relax(after, state, weight, count, DELETE)
        if not turn.deleted:
            extra = LEFT_TRUNCATED * turn.truncated
            if turn.role[:1] in NEXT[state]:
                _relax(after, NEXT[state][turn.role[:1]], weight, count, KEEP, extra)
            for initial in ROLES:
                if initial in NEXT[state]:
                    _relax(after, NEXT[state][initial], weight, count, REROLE, extra)
    return after


def edited(turns: list[Turn], letters: str, state: int) -> list[tuple[str, str]]:
    """The turns that an audit makes of ``turns``, after others that end in ``state``."""
    out, left = [], iter(turns)
    for letter in letters:
        turn = None if letter == INSERT else next(left)
        if letter == DELETE:
            continue
        initial = turn.role[:1] if letter == KEEP else next(i for i in ROLES if i in NEXT[state])
        out.append((turn.role if letter == KEEP else ROLES[initial], turn.text if turn else ""))
        state = NEXT[state][initial]
    return out


class Repair:
    """One conversation, taken turn by turn: its faults and its cheapest repair."""

    def __init__(self, with_turns: bool = False) -> None:
        self.ways = {START: Way(0, 0, hashlib.sha256(), turns=[])}
        self.block: list[Turn] = []
        self.with_turns = with_turns
        self.turn = self.first = self.initial = None
        self.distinct = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        """The next turn in order; ``again`` tells that its role and text came before."""
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.distinct += 1
            self.turn = turn
        if self.initial is not None:
            self.faults["illegal"] += self.initial + role[:1] not in IN_ORDER
        self.initial = role[:1]
        words = text.strip(WHITE)
        fault = "blank" if not words else "duplicate" if again else "truncated" if not words.endswith(ENDS) else None
        if fault:
            self.faults[fault] += 1
        self.block.append(Turn(role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        if len(self.block) == BLOCK:
            self._settle(self._search())

    def _search(self) -> Nodes:
        nodes = {state: ((way.cost << BITS * (PLACES + 1)) + (way.rank << BITS * PLACES), 0) for state, way in self.ways.items()}
        for turn in self.block:
            _insert(nodes)
            nodes = _edit(nodes, turn)
        return nodes

    def _settle(self, nodes: Nodes) -> None:
        """Write down the best way to every state, and start a new block."""
        came = {way.rank: (state, way) for state, way in self.ways.items()}
        audits = sorted(weight % (1 << BITS * (PLACES + 1)) for weight, _ in nodes.values())
        ways = {}
        for state, (weight, count) in nodes.items():
            audit = weight % (1 << BITS * (PLACES + 1))
            start, before = came[audit >> BITS * PLACES]
            letters = "".join(LETTERS[(audit >> BITS * (PLACES - 1 - i)) % (1 << BITS)] for i in range(count))
            turns = edited(self.block, letters, start)
            digest = before.digest.copy()
            text = "\n".join(f"{role}:{text}" for role, text in turns)
            digest.update((("\n" if turns and start != START else "") + text).encode("utf-8", "surrogatepass"))
            ways[state] = Way(weight >> BITS * (PLACES + 1), audits.index(audit), digest, letters, turns if self.with_turns else None, before)
        self.ways, self.block = ways, []

    def report(self) -> dict:
        nodes = self._search()
        _insert(nodes)
        state = min((s for s in COMPLETE if s in nodes), key=lambda s: nodes[s][0])
        self._settle({state: nodes[state]})
        blocks = self.ways[state].blocks()
        return {
            "gaps": 0 if self.first is None else self.turn - self.first + 1 - self.distinct, **self.faults, "cost": blocks[-1].cost,
            "audit": "".join(b.letters for b in blocks), "repaired_sha256": blocks[-1].digest.hexdigest(),
            "repaired": [{"role": r, "text": t} for b in blocks for r, t in b.turns] if self.with_turns else None}


def repaired(conversations: DataFrame, with_turns: bool = True) -> DataFrame:
    """Faults, cheapest repair and repaired turns of every conversation, from conv_id, turn, role and text.

    Turns count in the order of ``turn``, nulls first; on a tie by role and text. A null role or text
    is read as one space. ``gaps`` counts the numbers missing between the first and the last turn.
    A turn's first fault counts: blank, duplicate (the same role and text came before) or truncated
    (no end mark). ``illegal`` counts neighbours whose roles don't follow each other. Other columns
    are left out; an empty table gives an empty one.
    """
    space = F.lit(" ")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text")).orderBy(F.asc_nulls_first("turn"))
    sorted_turns = (turns.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
                    .sortWithinPartitions("conv_id", *order, "again"))
    schema = to_arrow_schema(turns.select("conv_id").schema)
    for field in REPORT:
        schema = schema.append(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, done = None, None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "again"))):
                if repair is None or row[0] != current:
                    if repair is not None:
                        done.append({"conv_id": current, **repair.report()})
                    current, repair = row[0], Repair(with_turns)
                repair.add(*row[1:])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if repair is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, **repair.report()}], schema)

    return sorted_turns.mapInArrow(run, from_arrow_schema(schema))
