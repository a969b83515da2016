"""Repair of conversations: blank, repeated and cut-off turns, and roles out of order.

A conversation is an optional system turn and then pairs of a user's and an
assistant's turn.  Each is parsed with error correction over a graph-structured
stack: a turn may be kept, deleted or given another role, and missing turns may
be put in, each at a cost.  Stacks with equal tops are merged, which leaves the
cheapest edits, and among those the first in alphabetical order.

The parser sees a few bytes of each turn.  Its findings then travel to the
sorted turns, which are read one batch at a time, so that a conversation may
hold a large share of all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parser states: nothing read; after the system turn; after a user's turn; after a whole pair.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
#: The state after a turn with this initial.  An assistant's turn reduces its pair, whatever lay below it.
SHIFT = {(EMPTY, "s"): OPENED, (EMPTY, "u"): ASKED, (OPENED, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
WHOLE = (EMPTY, ANSWERED)
ROLES = {"u": "user", "a": "assistant"}
#: Costs of the edits, and of a cut-off turn that stays.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: The stack tops after a turn: for each state its cost above the cheapest and the rank of its edits, or None.
Tops = tuple[tuple[int, int] | None, ...]
FIRST: Tops = ((0, 0), None, None, None)


def _with_inserts(tops: Tops) -> dict[int, tuple[int, int, str, int]]:
    """(cost, rank, edits since, state before) of each state within reach of inserted turns."""
    reached = {state: (*top, "", state) for state, top in enumerate(tops) if top}
    waiting = list(reached)
    while waiting:
        state = waiting.pop()
        cost, rank, edits, origin = reached[state]
        for role in ROLES:
            to, found = SHIFT.get((state, role)), (cost + INSERT, rank, edits + "I", origin)
            if to is not None and (to not in reached or found < reached[to]):
                reached[to] = found
                waiting.append(to)
    return reached


@cache
def advance(tops: Tops, initial: str, must_go: bool, cut_off: bool) -> tuple[Tops, int, tuple[tuple[int, str] | None, ...]]:
    """Read one turn: the new tops, what the cheapest cost more, and how each was reached.

    Ranks order the edits up to the last turn.  No two of them are the same or
    begin with one another, since each ends with an edit of that turn, so their
    order stays whatever follows.
    """
    merged: dict[int, tuple[int, int, str, int]] = {}

    def offer(to: int | None, found: tuple[int, int, str, int]) -> None:
        if to is not None and (to not in merged or found < merged[to]):
            merged[to] = found

    for state, (cost, rank, edits, origin) in _with_inserts(tops).items():
        offer(state, (cost + DELETE, rank, edits + "D", origin))
        if not must_go:
            offer(SHIFT.get((state, initial)), (cost + CUT_OFF * cut_off, rank, edits + "K", origin))
            for role in ROLES:
                offer(SHIFT.get((state, role)), (cost + REROLE + CUT_OFF * cut_off, rank, edits + "R", origin))
    least = min(found[0] for found in merged.values())
    order = sorted(found[1:3] for found in merged.values())
    states = range(len(tops))
    new = tuple((merged[s][0] - least, order.index(merged[s][1:3])) if s in merged else None for s in states)
    return new, least, tuple((merged[s][3], merged[s][2]) if s in merged else None for s in states)


class Parse:
    """The edits of one conversation, read turn by turn."""

    def __init__(self) -> None:
        self.tops, self.cost, self.links = FIRST, 0, []

    def read(self, initial: str, must_go: bool, cut_off: bool) -> None:
        self.tops, more, links = advance(self.tops, initial, must_go, cut_off)
        self.cost += more
        self.links.append(links)

    def finish(self) -> tuple[int, str]:
        """The least cost and the first of the edits that have it."""
        reached = _with_inserts(self.tops)
        cost, _, edits, state = min(reached[s] for s in WHOLE if s in reached)
        parts = [edits]
        for links in reversed(self.links):
            state, edits = links[state]
            parts.append(edits)
        return self.cost + cost, "".join(reversed(parts))


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" ")).alias(column)


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with a key of role and text, which also orders turns of equal number."""
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), _filled("role"), _filled("text"))
    return plain.withColumns({"key": F.xxhash64("role", "text"), "check": F.hash("text", "role")})


def audit(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that repair it.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit):
    missing turn numbers; turns whose first fault is to be blank, to repeat the
    role and text of an earlier one, or to end without a full stop, question or
    exclamation mark; neighbours whose roles can't follow each other; and the
    edits in order, as K for keep, D for delete, R for another role and I for an
    inserted turn.

    Turns go by number, null first; those of equal number in an order that their
    role and text decide.  A null role or text counts as one space.  Rows with a
    null conv_id are one conversation.  An empty table gives an empty one.
    """
    text, role = F.col("text"), F.substring("role", 1, 1)
    codes = _turns(turns).select(
        "conv_id", "turn", "key", "check", F.when(role.isin("s", "u", "a"), role).otherwise("").alias("initial"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut_off"))
    same = Window.partitionBy("conv_id", "key", "check").orderBy("turn")
    codes = codes.withColumn("again", F.row_number().over(same) > 1)
    ordered = codes.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "key", "check", "again")
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return ordered.mapInArrow(_audited, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {counts}, audit string")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _audited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, done, held = None, [], 0
    parse = conversation = None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string())])
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "blank", "again", "cut_off"))
        for found, turn, initial, blank, again, cut_off in zip(*columns):
            if parse is None or found != conversation:
                if parse is not None:
                    done.append(_findings(conversation, count, numbers, parse))
                    held += len(done[-1][-1])
                parse, conversation, before = Parse(), found, None
                count, numbers = dict.fromkeys(COUNTS, 0), []
            if turn is not None and turn not in numbers[-1:]:
                numbers = [*numbers[:1], turn]
                count["gaps"] -= 1
            fault = "blank" if blank else "duplicate" if again else "truncated" if cut_off else None
            if fault:
                count[fault] += 1
            count["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            parse.read(initial, fault in ("blank", "duplicate"), fault == "truncated")
            if held > 1 << 24:
                yield _batch(done, schema)
                done, held = [], 0
    if parse is not None:
        done.append(_findings(conversation, count, numbers, parse))
        yield _batch(done, schema)


def _findings(conversation: object, count: dict[str, int], numbers: list[int], parse: Parse) -> tuple:
    """One row of the audit; ``numbers`` holds the first and the last turn number."""
    count["cost"], edits = parse.finish()
    count["gaps"] += numbers[-1] - numbers[0] + 1 if numbers else 0
    return conversation, *count.values(), edits


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation once its ``audit`` is applied.

    Returns (conv_id, turn, role, text, edit) with turns numbered from 0; an
    inserted turn has an empty text.  Conversations of which nothing is left
    have no rows.  A conversation's rows follow each other in order within one
    partition, so they can be written or read on as they are.
    """
    heads = audits.select("conv_id", F.lit(0).alias("part"), "audit")
    rows = heads.unionByName(_turns(turns).withColumn("part", F.lit(1)), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "key", "check")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, f"conv_id {kind}, turn long, role string, text string, edit string")


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
        out = []
        for conversation, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                edits, at, state, turn = audit, 0, EMPTY, 0
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    initial = role[0] if edit == "K" else _wanted(state)
                    out.append((conversation, turn, role if edit == "K" else ROLES[initial], text, edit))
                    state, turn = SHIFT[state, initial], turn + 1
            while edits[at: at + 1] == "I":
                initial, at = _wanted(state), at + 1
                out.append((conversation, turn, ROLES[initial], "", "I"))
                state, turn = SHIFT[state, initial], turn + 1
        if out:
            yield _batch(out, schema)


def _wanted(state: int) -> str:
    """The initial of the turn that can be put in after ``state``."""
    return "a" if state == ASKED else "u"


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over ``role:text`` of each conversation of ``repair``, turns joined by newlines."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = state = None
        for batch in batches:
            schema, done = pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())]), []
            for conversation, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
                if turn == 0:
                    if state:
                        done.append((held, state.hexdigest()))
                    held, state = conversation, hashlib.sha256()
                state.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
            if done:
                yield _batch(done, schema)
        if state:
            yield _batch([(held, state.hexdigest())], schema)

    return repaired.mapInArrow(read, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
