"""Repairing conversations whose turns are missing, repeated, blank, cut off or under the wrong role.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs. The repair is the cheapest list of edits that gives one:
keep a turn, change its role, delete it, or insert an empty turn. Among equally cheap
lists the one whose initials (D, I, K, R) come first in the alphabet is taken.

What matters of the turns so far is one of four states, so the edits are found by
Hirschberg's divide and conquer: costs of all states are carried forward from the start
and backward from the end of a stretch, the best state at its middle is fixed, and both
halves are solved alike. A stretch's costs are never stored, only one byte a turn.

Every turn is sent to its conversation's task twice, sorted so that short summaries
of all turns come first. The edits are known when the texts arrive, which then pass
through one by one. A conversation of any length needs about a hundred bytes a turn.

Nulls: a null text is blank, a null role is no known role, and null conversation ids
form one conversation. Turns are taken by turn number, nulls first; those that share
one go by role and by a hash of their text. An empty table gives an empty result, and
other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
SPACES = " \t\n\x0b\x0c\r"
BATCH_ROWS = 2000

# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# The only role but system that may follow each state.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# A turn's kind: its role's state (0: no known role), plus 4 if cut off; or one to delete; or the end.
CUT_OFF, UNUSABLE, END = 4, 8, 9
# A state this much dearer than another can't be part of the cheapest way to a user or assistant
# turn: two insertions and a deletion make up for whatever the dearer state has ahead.
HOPELESS = 2 * INSERT + DELETE + 1


def _steps(kind: int, state: int) -> Iterator[tuple[int, int, str]]:
    """(new state, cost, edits) of all ways to pass one turn, with the insertions before it."""
    for inserted in range(3):
        cost, edits = inserted * INSERT, "I" * inserted
        if kind == END:
            if state in (START, ASSISTANT):
                yield ASSISTANT, cost, edits
        else:
            yield state, cost + DELETE, edits + "D"
            if kind != UNUSABLE:
                extra = TRUNCATED if kind >= CUT_OFF else 0
                role = kind % CUT_OFF
                if role == FOLLOWS[state] or (role == SYSTEM and state == START):
                    yield role, cost + KEEP + extra, edits + "K"
                yield FOLLOWS[state], cost + REROLE + extra, edits + "R"
        state = FOLLOWS[state]


def _cheapest_steps(kind: int) -> dict[tuple[int, int], tuple[int, str]]:
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for state in STATES:
        for new, cost, edits in _steps(kind, state):
            best[state, new] = min(best.get((state, new), (cost, edits)), (cost, edits))
    return best


STEPS = [_cheapest_steps(kind) for kind in range(END + 1)]
# For each state that can be reached: (state, cost above the cheapest, place in the order of edits).
Costs = tuple[tuple[int, int, int], ...]


def _relative(costs: dict[int, tuple[int, int]]) -> Costs:
    least = min(cost for cost, _ in costs.values())
    return tuple((s, c - least, rank) for s, (c, rank) in sorted(costs.items()) if c - least <= HOPELESS)


@lru_cache(maxsize=100_000)
def _forward(costs: Costs, kind: int, last: int) -> Costs:
    """Costs and order of the cheapest edits up to and with one more turn, on the way to ``last``."""
    best: dict[int, tuple[int, int, str]] = {}
    for state, cost, rank in costs:
        # Nothing leads back to the start or to a system turn.
        for new in STATES if last >= USER else range(last + 1):
            if (state, new) in STEPS[kind]:
                more, edits = STEPS[kind][state, new]
                way = (cost + more, rank, edits)
                best[new] = min(best.get(new, way), way)
    order = sorted(way[1:] for way in best.values())
    return _relative({s: (way[0], order.index(way[1:])) for s, way in best.items()})


@lru_cache(maxsize=100_000)
def _backward(costs: Costs, kind: int) -> Costs:
    """Costs of the cheapest edits from before one more turn to the end."""
    best: dict[int, tuple[int, int]] = {}
    for new, cost, _ in costs:
        for state in STATES:
            if (state, new) in STEPS[kind]:
                way = (cost + STEPS[kind][state, new][0], 0)
                best[state] = min(best.get(state, way), way)
    return _relative(best)


def least_edits(kinds: bytes) -> list[str]:
    """The edits of each turn, those inserted before it first, and last what follows all turns."""
    kinds += bytes([END])
    edits = [""] * len(kinds)
    open_parts = [(0, len(kinds), START, ASSISTANT)]
    while open_parts:
        low, high, first, last = open_parts.pop()
        if high - low == 1:
            edits[low] = STEPS[kinds[low]][first, last][1]
            continue
        middle = (low + high) // 2
        before: Costs = ((first, 0, 0),)
        for kind in kinds[low:middle]:
            before = _forward(before, kind, last)
        after: Costs = ((last, 0, 0),)
        for kind in reversed(kinds[middle:high]):
            after = _backward(after, kind)
        rest = {state: cost for state, cost, _ in after}
        # Edits that end in different states differ, so their order settles every tie.
        *_, crossing = min((cost + rest[s], rank, s) for s, cost, rank in before if s in rest)
        open_parts += [(low, middle, first, crossing), (middle, high, crossing, last)]
    return edits


_short_edits = lru_cache(maxsize=100_000)(least_edits)


@dataclass
class Repair:
    """What is wrong with a conversation, and the edits that mend it."""

    edits: list[str]
    turns: int = 0
    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0


def _examined(summaries: Iterable[tuple]) -> Repair:
    """The repair of a conversation from (turn, initial, fault, digest) of its turns in order."""
    found, kinds, seen = Repair([]), bytearray(), set()
    first = last = before = None
    distinct = 0
    for turn, initial, fault, digest in summaries:
        if turn is not None:
            first = turn if first is None else first
            distinct += turn != last
            last = turn
        if found.turns and before + initial not in ("su", "ua", "au"):
            found.illegal += 1
        before = initial
        found.turns += 1
        if fault == "blank":
            found.blank += 1
            kinds.append(UNUSABLE)
        elif digest in seen:
            found.duplicate += 1
            kinds.append(UNUSABLE)
        else:
            seen.add(digest)
            found.truncated += fault == "truncated"
            kinds.append(INITIALS.get(initial, START) + (CUT_OFF if fault == "truncated" else 0))
    found.gaps = 0 if first is None else last - first + 1 - distinct
    found.edits = (_short_edits if len(kinds) <= 64 else least_edits)(bytes(kinds))
    for kind, edits in zip(chain(kinds, [END]), found.edits, strict=True):
        found.cost += INSERT * edits.count("I") + REROLE * edits.count("R") + DELETE * edits.count("D")
        found.cost += TRUNCATED if CUT_OFF <= kind < UNUSABLE and "D" not in edits else 0
    return found


def _mended(edits: list[str], texts: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn of the repaired conversation."""
    state = START
    for group, (role, text) in zip(edits, chain(texts, [("", "")]), strict=True):
        for edit in group:
            if edit == "D":
                continue
            state = SYSTEM if edit == "K" and role[:1] == "s" else FOLLOWS[state]
            if edit == "K":
                yield edit, role, text
            else:
                yield edit, ROLES[state], text if edit == "R" else ""


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, its repair, its repaired turns); the turns must be read before the next."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
    for key, both in groupby(rows, itemgetter(0)):
        parts = groupby(both, itemgetter(1))
        found = _examined(row[2:6] for row in next(parts)[1])
        yield key, found, _mended(found.edits, (row[6:8] for row in next(parts)[1]))


def _sent_twice(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Summaries of each conversation's turns in order, then their texts in the same order."""
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    body = F.rtrim(text, F.lit(SPACES))
    fault = F.when(body == "", "blank").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.left(role, F.lit(1)).alias("initial"),
        fault.alias("fault"),
        F.unhex(F.md5(F.concat(role, F.lit("\0"), text))).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    kinds = F.array(
        F.struct(F.lit(False).alias("full"), F.lit("").alias("text")),
        F.struct(F.lit(True).alias("full"), F.col("text").alias("text")),
    )
    return (
        rows.withColumn("copy", F.explode(kinds))
        .select("id", "copy.full", "turn", "initial", "fault", "digest", "role", "copy.text")
        .repartition("id")
        .sortWithinPartitions("id", "full", "turn", "role", "digest")
    )


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    size = 0
    for row in rows:
        waiting.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(waiting) >= BATCH_ROWS or size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _mapped(rows: DataFrame, produce, columns: str) -> DataFrame:
    """``rows`` through ``produce``, which makes tuples of the id and ``columns``."""
    id_kind = rows.schema["id"].dataType.simpleString()
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [c.split() for c in columns.split(", ")]

    def run(batches):
        batches = iter(batches)
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([("id", first.schema.field(0).type), *((name, kinds[kind]) for name, kind in fields)])
            yield from _in_batches(produce(chain([first], batches)), schema)

    return rows.mapInArrow(run, f"id {id_kind}, {columns}")


def repaired_turns(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The turns of all repaired conversations: id, place from 0, role, text and edit (K, R or I)."""

    def produce(batches):
        for key, _, mended in _repairs(batches):
            for place, (edit, role, text) in enumerate(mended):
                yield key, place, role, text, edit

    rows = _sent_twice(turns, id_col, turn_col, role_col, text_col)
    out = _mapped(rows, produce, "place long, role string, text string, edit string")
    return out.withColumnRenamed("id", id_col)


def repair_report(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its faults, the repair's cost, and the edits' initials in order.

    ``gaps`` counts turn numbers missing between the least and the greatest. A turn is
    counted under its first fault: blank, duplicate (role and text came before), truncated
    (does not end in ``.``, ``!`` or ``?``). ``illegal`` counts neighbours whose roles may
    not follow each other. ``repaired_sha256`` is the digest of the repaired turns, each as
    ``role:text``, joined by line breaks.
    """

    def produce(batches):
        for key, found, mended in _repairs(batches):
            digest = hashlib.sha256()
            for place, (_, role, text) in enumerate(mended):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            counts = (found.gaps, found.blank, found.duplicate, found.truncated, found.illegal, found.cost)
            yield key, *counts, "".join(found.edits), digest.hexdigest()

    rows = _sent_twice(turns, id_col, turn_col, role_col, text_col)
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    out = _mapped(rows, produce, f"{counts}, audit string, repaired_sha256 string")
    return out.withColumnRenamed("id", id_col)
