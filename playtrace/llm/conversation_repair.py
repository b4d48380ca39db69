"""Repair the turn structure of conversations at the least cost.

A conversation should open with at most one system turn and then alternate
between user and assistant, ending with the assistant. Turns may be kept (K), given
another role (R) or deleted (D), and empty turns inserted (I). Blank and repeated
turns must be deleted. The cheapest edits are a shortest path through a lattice
with one column for each number of turns dealt with and one node in it for each
thing that the transcript so far can end with.

The path is found by the auction algorithm: a path grows from its origin to the
neighbour that is cheapest at the current node prices, and where none is worth
the node's price, the price rises and the path shrinks by that node. Prices never
overstate the cost of the way to the end. They start from what the faults of the
remaining turns cost in any case, and origins are taken from the back of the
conversation to its front, some columns at a time, so that each path only runs to
the last origins, whose prices are final. Every arc of every cheapest path is then
tight: its cost equals the difference of its prices. Following tight arcs in the
order of their letters gives the first of the cheapest edit lists.

Conversations are streamed, sorted, through the tasks. Finding the edits moves no
texts and holds a few numbers for each turn; applying them holds one turn.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: What a transcript can end with: nothing, the system turn, a user turn, an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = 4
#: The state after a user or assistant turn was put where it belongs.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: Kinds of roles by their first letter, any other one last, and where a turn of that kind may follow.
_ROLES = ("s", "u", "a")
_FOLLOWS = {0: (_NOTHING,), 1: (_NOTHING, _SYSTEM, _ASSISTANT), 2: (_USER,), 3: ()}
_LEGAL_PAIRS = {(0, 1), (1, 2), (2, 1)}
_FINE, _TRUNCATED, _BLANK, _DUPLICATE = range(4)
#: Cost of the inserts that complete a transcript after its last turn.
_COMPLETION = (0, 2 * INSERT_COST, INSERT_COST, 0)
_COLUMNS_AT_ONCE = 16


def _arcs(kind: int, fault: int, state: int) -> list[tuple[str, int, int]]:
    """``(letter, cost, step to the next node)`` of all edits at a turn, in the order of their letters."""
    arcs = [("D", DELETE_COST, _STATES), ("I", INSERT_COST, _NEXT[state] - state)]
    if fault in (_FINE, _TRUNCATED):
        extra = TRUNCATED_COST if fault == _TRUNCATED else 0
        if state in _FOLLOWS[kind]:
            arcs.append(("K", extra, _STATES + kind + 1 - state))
        arcs.append(("R", RELABEL_COST + extra, _STATES + _NEXT[state] - state))
    return arcs


# A turn's symbol is 4 * kind + fault.
_ARCS = [[_arcs(symbol // 4, symbol % 4, state) for state in range(_STATES)] for symbol in range(16)]
_AT_END = [[("I", INSERT_COST, _NEXT[state] - state)] for state in range(_STATES)]
_AT_LEAST = (0, TRUNCATED_COST, DELETE_COST, DELETE_COST)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """``(cost, edits)`` for a conversation given as one symbol for each turn."""
    end = _STATES * len(turns)
    prices = array("q", bytes(8 * end)) + array("q", _COMPLETION)
    rest = 0
    for row in range(len(turns) - 1, -1, -1):
        rest += _AT_LEAST[turns[row] % 4]
        prices[_STATES * row : _STATES * (row + 1)] = array("q", [rest] * _STATES)

    final = len(turns)
    while final:
        first = max(0, final - _COLUMNS_AT_ONCE)
        for origin in range(_STATES * first, _STATES * (first + 1)):
            path = [origin]
            while path[-1] < _STATES * final:
                node = path[-1]
                price, onward = min((cost + prices[node + step], node + step) for _, cost, step in _ARCS[turns[node // _STATES]][node % _STATES])
                if prices[node] == price:
                    path.append(onward)
                else:
                    prices[node] = price
                    if node != origin:
                        path.pop()
        final = first

    path, edits, dead = [0], [], set()
    while path[-1] not in (end + _NOTHING, end + _ASSISTANT):
        node = path[-1]
        arcs = _ARCS[turns[node // _STATES]] if node < end else _AT_END
        for letter, cost, step in arcs[node % _STATES]:
            if prices[node] == cost + prices[node + step] and node + step not in dead:
                path.append(node + step)
                edits.append(letter)
                break
        else:
            dead.add(path.pop())
            edits.pop()
    return prices[0], "".join(edits)


#: Short conversations repeat a few patterns of roles and faults.
_cheapest_of_short = lru_cache(maxsize=20_000)(cheapest_edits)
_SHORT = 32


def _in_order(turns: DataFrame, *columns: Column) -> DataFrame:
    """Conversations whole and in order within a partition; ``columns`` come before the turn in the order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *columns, F.asc_nulls_first("turn"), "role", "mark")


def _turns(conversations: DataFrame, id_col: str) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select(
        F.col(id_col).alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.md5(text.cast("binary"))).alias("mark"),
    )


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096, most_text: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    held, text = [], 0
    for row in rows:
        held.append(row)
        text += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == size or text > most_text:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, text = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _streamed(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], id_type: str, columns: str) -> DataFrame:
    """Run ``work`` over the rows of each partition. Its results begin with the conversation's id, as its input does."""

    def run(batches: Iterator[pa.RecordBatch], kinds: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), *kinds])

        def whole() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        yield from _in_batches(work(_rows_of(whole())), schema)

    arrow = {"long": pa.int64(), "string": pa.string()}
    kinds = [(name, arrow[kind]) for name, kind in (column.split() for column in columns.split(", "))]
    return rows.mapInArrow(partial(run, kinds=kinds), f"conv_id {id_type}, {columns}")


def _audits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One audit for each run of rows ``(conv_id, turn, kind, fault, role and text as a digest)`` with one id."""
    current, started = None, False

    def result() -> tuple:
        cost, edits = (_cheapest_of_short if len(turns) <= _SHORT else cheapest_edits)(bytes(turns))
        gaps = last - lowest + 1 - distinct if distinct else 0
        return (current, gaps, faults[_BLANK], faults[_DUPLICATE], faults[_TRUNCATED], illegal, cost, edits)

    for conv_id, turn, kind, fault, content in rows:
        if not started or conv_id != current:
            if started:
                yield result()
            current, started = conv_id, True
            turns, seen, faults = bytearray(), set(), [0, 0, 0, 0]
            illegal, before, lowest, last, distinct = 0, None, None, None, 0
        if turn is not None and turn != last:
            lowest, last, distinct = turn if lowest is None else lowest, turn, distinct + 1
        if fault != _BLANK:
            if content in seen:
                fault = _DUPLICATE
            seen.add(content)
        faults[fault] += 1
        illegal += before is not None and (before, kind) not in _LEGAL_PAIRS
        before = kind
        turns.append(4 * kind + fault)
    if started:
        yield result()


def audit(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``conversations`` has ``turn``, ``role`` and ``text``. Returns ``conv_id``; ``gaps``,
    the turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated``, the turns with that fault, each counted under the first that applies:
    no text, role and text as in an earlier turn, no ``.``, ``!`` or ``?`` at the end;
    ``illegal``, the neighbours whose roles may not follow each other; ``cost``; and
    ``edits``, one letter each, of equally cheap lists the first in ASCII order.

    A null turn number comes first and leaves no gap. Turns that share a number are ordered
    by role and then by a digest of the text. A null role or text counts as empty. Other
    columns are ignored. An empty table gives an empty result.
    """
    text, role = F.col("text"), F.col("role")
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), _BLANK)
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), _TRUNCATED).otherwise(_FINE)
    )
    kind = F.lit(len(_ROLES))
    for n, letter in enumerate(_ROLES):
        kind = F.when(role.startswith(letter), n).otherwise(kind)
    # The order needs the role, the audit only its kind and a digest of role and text.
    facts = _turns(conversations, id_col).select("conv_id", "turn", "role", "mark", kind.alias("kind"), fault.alias("fault"))
    ordered = _in_order(facts).select("conv_id", "turn", "kind", "fault", F.concat("mark", role.cast("binary")).alias("content"))
    return _streamed(
        ordered, _audits, conversations.schema[id_col].dataType.simpleString(),
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply edits to rows ``(conv_id, edits, turn, role, text)``; the first row of a conversation has only its edits."""
    conv_id, edits, at, place, after_user = None, "", 0, 0, False

    def fitting() -> str:
        return "assistant" if after_user else "user"

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, after_user
        while at < len(edits) and edits[at] == "I":
            yield conv_id, place, None, fitting(), ""
            at, place, after_user = at + 1, place + 1, not after_user

    for next_id, new_edits, turn, role, text in rows:
        if new_edits is not None:
            yield from inserted()
            conv_id, edits, at, place, after_user = next_id, new_edits, 0, 0, False
            continue
        yield from inserted()
        if edits[at] != "D":
            role = fitting() if edits[at] == "R" else role
            yield conv_id, place, turn, role, text
            place, after_user = place + 1, role.startswith("u")
        at += 1
    yield from inserted()


def repair(conversations: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``conv_id, place, turn, role, text``, with ``place`` from 0 on.

    ``audits`` comes from :func:`audit` of the same conversations. Inserted turns have a null
    ``turn`` and an empty text. A conversation of which nothing stays has no rows. Each
    conversation is whole and in order within a partition, as :func:`transcript_digests` needs it.
    """
    nothing = F.lit(None)
    edits = audits.select(
        "conv_id", "edits", nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"),
        nothing.cast("string").alias("text"), nothing.cast("binary").alias("mark"))
    turns = _turns(conversations, id_col).withColumn("edits", nothing.cast("string"))
    ordered = _in_order(edits.unionByName(turns), F.col("edits").isNull()).select("conv_id", "edits", "turn", "role", "text")
    return _streamed(
        ordered, _repaired, conversations.schema[id_col].dataType.simpleString(),
        "place long, turn long, role string, text string")


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    current, digest = None, None
    for conv_id, place, _, role, text in rows:
        if place == 0:
            if digest:
                yield current, digest.hexdigest()
            current, digest = conv_id, sha256()
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    if digest:
        yield current, digest.hexdigest()


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, for the unchanged output of :func:`repair`."""
    return _streamed(repaired, _digests, repaired.schema["conv_id"].dataType.simpleString(), "sha256 string")
