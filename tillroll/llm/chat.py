"""Chat formatting with minimum-cost role repair.

A legal conversation may open with a system turn, then user and assistant take turns, user first;
it may end with either.  Where the recorded roles break this, each turn can be merged into the one
before, relabelled, or preceded by empty turns, each at a cost.  Dynamic programming over the
states of this automaton finds the cheapest repair of the whole conversation.

Turns are range-partitioned and sorted by conversation and turn.  A conversation that crosses from
one range into the next is solved in pieces: each piece first gives the cheapest cost between any
two states, which is enough to choose the states at the borders; the pieces are then repaired
between these.  So no conversation is too long for a task.

A text may hold the markers that open and close turns.  There they get a backslash behind the
``<``, one more than they have, so that no text can pose as a turn and ``plain`` finds it again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table
from tillroll.session import ensure_checkpoint_dir

#: Costs of the repairs.
MERGE, INSERT, RELABEL = 1, 2, 3
OPEN, CLOSE = "<|im_start|>{role}\n", "<|im_end|>\n"

_MARKER = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")

START = "start"
#: Which turns may follow each state; a state is the role of the last turn.
NEXT = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(NEXT)
ENDS = ("user", "assistant")


def escaped(text: str | None) -> str:
    """A turn's text as it is rendered."""
    return _MARKER.sub(r"<\\\1", text or "")


def plain(rendered: str) -> str:
    """The text that ``escaped`` was given."""
    return _ESCAPED.sub(r"<\1", rendered)


def _way(state: str, role: str) -> tuple[str, ...] | None:
    """The fewest empty turns after ``state`` that allow a turn of ``role``."""
    ways = [((), state)]
    for inserted, last in ways:
        if role in NEXT[last]:
            return inserted
        if len(inserted) < len(STATES):
            ways += [((*inserted, r), r) for r in NEXT[last]]
    return None


def _steps(role: str | None) -> dict[tuple[str, str], tuple[int, str, tuple[str, ...]]]:
    """(state before, state after) -> (cost, repair, inserted turns) of the cheapest way to take a turn of ``role``."""
    steps: dict = {}
    for before in STATES:
        for after in STATES[1:]:
            relabel = 0 if role == after else RELABEL
            found = []
            if before == after:
                found.append((MERGE + relabel, "merge", ()))
            inserted = _way(before, after)
            if inserted is not None:
                repair = "relabel" if relabel else "insert" if inserted else "keep"
                found.append((relabel + INSERT * len(inserted), repair, inserted))
            if found:
                steps[before, after] = min(found)
    return steps


STEPS = {role: _steps(role) for role in (*STATES[1:], None)}


def costs_between(roles: list[str | None], before: str) -> list[dict[str, tuple[int, str | None]]]:
    """After each turn: the least cost of every state from ``before``, and the state it came from."""
    table: list[dict] = [{before: (0, None)}]
    for role in roles:
        steps, last, now = STEPS[role if role in STEPS else None], table[-1], {}
        for (a, b), (cost, _, _) in steps.items():
            if a in last and (b not in now or (last[a][0] + cost, a) < now[b]):
                now[b] = (last[a][0] + cost, a)
        table.append(now)
    return table


def end_cost(state: str) -> int:
    """What it costs to end in ``state``: an empty user turn if it is no legal end."""
    return 0 if state in ENDS else INSERT


def repair(roles: list[str | None], before: str = START, after: str | None = None) -> list[tuple[str, str, tuple[str, ...]]]:
    """(role, repair, inserted turns) for each turn of a conversation or a piece of one.

    ``after`` is the state to end in; without it, the cheapest legal end is chosen.
    """
    table = costs_between(roles, before)
    state = after or min(table[-1], key=lambda s: (table[-1][s][0] + end_cost(s), s))
    chosen = []
    for role, row in zip(reversed(roles), reversed(table)):
        came_from = row[state][1]
        _, what, inserted = STEPS[role if role in STEPS else None][came_from, state]
        chosen.append((state, what, inserted))
        state = came_from
    return chosen[::-1]


def border_states(pieces: list[dict[str, dict[str, int]]]) -> list[tuple[str, str]]:
    """The states before and after each piece of one conversation, from the pieces' cost tables."""
    table: list[dict] = [{START: (0, None)}]
    for piece in pieces:
        now: dict = {}
        for a, (so_far, _) in table[-1].items():
            for b, cost in piece[a].items():
                now[b] = min(now.get(b, (float("inf"), "")), (so_far + cost, a))
        table.append(now)
    state = min(table[-1], key=lambda s: (table[-1][s][0] + end_cost(s), s))
    borders = []
    for row in reversed(table[1:]):
        borders.append((row[state][1], state))
        state = row[state][1]
    return borders[::-1]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """(conversation, its turns) of sorted rows."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _piece_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost tables of the first and the last conversation of a range, as the others lie within it."""
    ends: list[tuple] = []
    for conversation, turns in _conversations(batches):
        del ends[1:]
        ends.append((conversation, [role for _, _, role, _ in turns]))
    place = TaskContext.get().partitionId()
    rows = [(place, conversation, len(roles), before, after, cost) for conversation, roles in ends for before in STATES
            for after, (cost, _) in costs_between(roles, before)[-1].items()]
    columns = list(zip(*rows)) or [()] * 6
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                     ["range", "conv_id", "turns", "before", "after", "cost"])


def _borders(rows: list) -> dict[tuple[int, int | None], tuple[str, str, int, bool]]:
    """(range, conversation) -> states before and after, turns before, whether it is the last piece."""
    pieces: dict = {}
    for row in rows:
        piece = pieces.setdefault(row["conv_id"], {}).setdefault(row["range"], (row["turns"], {s: {} for s in STATES}))
        piece[1][row["before"]][row["after"]] = row["cost"]
    found = {}
    for conversation, by_range in pieces.items():
        if len(by_range) > 1:
            places, earlier = sorted(by_range), 0
            for place, states in zip(places, border_states([by_range[p][1] for p in places])):
                found[place, conversation] = (*states, earlier, place == places[-1])
                earlier += by_range[place][0]
    return found


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render ``turns`` (conv_id, turn, role, text).

    One row for each turn: conv_id, place (from 0), turn, role (after the repair), repair (keep,
    merge, relabel or insert), inserted (roles of the empty turns put before it) and rendered.
    The ``rendered`` strings of a conversation, joined by place, are its formatted text.  Equal
    rows with a turn number are one turn, as copies of a row are; without a number, each is a turn of its own.
    Turns with equal or null numbers follow in the order of role and text, null numbers last.  A null
    text is empty; a null or unknown role is always relabelled; turns without a conv_id form one conversation.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "text"]
    known = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
             .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).cast("int").alias("rows"))
             .withColumn("row", F.explode(F.sequence(F.lit(1), F.when(F.col("turn").isNull(), F.col("rows")).otherwise(1))))
             .drop("rows", "row"))
    # the checkpoint keeps the ranges as they are, also when a task is run again
    ranges = known.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    costs = ranges.mapInArrow(_piece_costs, "range int, conv_id long, turns long, before string, after string, cost long")
    borders = _borders(costs.collect())  # two conversations a range

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId()
        for conversation, rows in _conversations(batches):
            piece = list(rows)
            before, after, earlier, last = borders.get((place, conversation), (START, None, 0, True))
            repairs = repair([role for _, _, role, _ in piece], before, after)
            out = []
            for i, ((_, turn, _, text), (role, what, inserted)) in enumerate(zip(piece, repairs)):
                empty = "".join(OPEN.format(role=r) + CLOSE for r in inserted)
                if what == "merge":
                    shown = "\n" + escaped(text)
                else:
                    shown = (CLOSE if earlier + i else "") + empty + OPEN.format(role=role) + escaped(text)
                if last and i == len(piece) - 1:
                    shown += CLOSE + (OPEN.format(role="user") + CLOSE if role not in ENDS else "")
                out.append((conversation, earlier + i, turn, role, what, list(inserted), shown))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             ["conv_id", "place", "turn", "role", "repair", "inserted", "rendered"])

    return ranges.mapInArrow(render, "conv_id long, place long, turn long, role string, repair string, "
                                     "inserted array<string>, rendered string")


def run_chat_format(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render every conversation."""
    return format_chats(corpus_table(spark, folder, "conversations"))
