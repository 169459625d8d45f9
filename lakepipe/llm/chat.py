"""Repairing the turns of conversations and rendering them for training.

A legal conversation has an optional system turn, then user and assistant
turns that alternate and end with the assistant.  A turn can take another
role, be merged into the turn before it, or have empty turns inserted before
it.  Dynamic programming over the states of that automaton finds the cheapest
repair.

Conversations may be of any length: turns are handled in segments.  A
segment's costs from each state to each other form a small table; folding the
tables in order gives the state in which every segment begins and ends, and
each segment is then repaired by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .. import workspace

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
#: States that may follow each state.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
IMPOSSIBLE = 1 << 40
SEGMENT_TURNS = 256


class Costs(NamedTuple):
    relabel: int = 3
    merge: int = 1
    insert: int = 2


class Step(NamedTuple):
    cost: int
    inserted: tuple[int, ...]
    merged: bool


@lru_cache
def step(state: int, role: int, costs: Costs) -> Step:
    """The cheapest way to add a turn of ``role`` after ``state``."""
    ways = [Step(costs.merge, (), True)] if state == role else []
    ways += [Step(0, (), False)] if role in LEGAL[state] else []
    ways += [Step(costs.insert, (a,), False) for a in LEGAL[state] if role in LEGAL[a]]
    ways += [Step(2 * costs.insert, (a, b), False) for a in LEGAL[state] for b in LEGAL[a] if role in LEGAL[b]]
    return min(ways, default=Step(IMPOSSIBLE, (), False))


def repair(roles: list[int | None], first: int, costs: Costs) -> tuple[list[int], list[list[int]]]:
    """Least cost to reach each state from ``first`` over all turns, and for each turn and state the state before it."""
    reached, back = [0 if s == first else IMPOSSIBLE for s in range(4)], []
    for given in roles:
        best, came = [IMPOSSIBLE] * 4, [START] * 4
        for role in (SYSTEM, USER, ASSISTANT):
            for state in range(4):
                cost = reached[state] + step(state, role, costs).cost + (0 if role == given else costs.relabel)
                if cost < best[role]:
                    best[role], came[role] = cost, state
        reached = best
        back.append(came)
    return reached, back


def missing_end(state: int) -> tuple[int, ...]:
    """Empty turns that a conversation needs after its last state to end with the assistant."""
    return {ASSISTANT: (), USER: (ASSISTANT,)}.get(state, (USER, ASSISTANT))


class Template(NamedTuple):
    """What stands before and after a turn, and between turns that are merged."""

    before: str = "<|im_start|>{role}\n"
    after: str = "<|im_end|>\n"
    between: str = "\n"

    def empty(self, states: tuple[int, ...]) -> str:
        return "".join(self.before.format(role=ROLES[s - 1]) + self.after for s in states)


def _runs(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[list[dict]]:
    """Successive rows with equal keys, of batches in that order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (list(run) for _, run in groupby(rows, key=itemgetter(*keys)))


def _batches(rows: Iterator[dict], names: list[str], types: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, types[n]) for n in names])
    while held := list(islice(rows, 5000)):
        yield pa.RecordBatch.from_pylist(held, schema)


def _tables(runs: Iterator[list[dict]], costs: Costs) -> Iterator[dict]:
    """For each segment the least cost from each state to each state."""
    for run in runs:
        roles = [row["given"] for row in run]
        yield {"conv": run[0]["conv"], "segment": run[0]["segment"], "costs": [c for first in range(4) for c in repair(roles, first, costs)[0]]}


def _ends(runs: Iterator[list[dict]], costs: Costs) -> Iterator[dict]:
    """For each segment the states in which it begins and ends in the cheapest repair of its conversation."""
    for run in runs:
        reached, back = [0] + [IMPOSSIBLE] * 3, []
        for row in run:
            ways = [[(reached[a] + row["costs"][4 * a + b], a) for a in range(4)] for b in range(4)]
            reached = [min(w)[0] for w in ways]
            back.append(bytes(min(w)[1] for w in ways))
        state = min(range(1, 4), key=lambda s: reached[s] + costs.insert * len(missing_end(s)))
        last = True
        for row, came in zip(reversed(run), reversed(back)):
            yield {"of_conv": row["conv"], "of_segment": row["segment"], "first": came[state], "last": state, "is_end": last}
            state, last = came[state], False


def _rendered(runs: Iterator[list[dict]], costs: Costs, template: Template) -> Iterator[dict]:
    for run in runs:
        back = repair([row["given"] for row in run], run[0]["first"], costs)[1]
        states = [run[0]["last"]]
        for came in reversed(back):
            states.append(came[states[-1]])
        states.reverse()
        for k, (row, before, state) in enumerate(zip(run, states, states[1:])):
            _, inserted, merged = step(before, state, costs)
            closing = template.after if before != START else ""
            opening = template.between if merged else closing + template.empty(inserted) + template.before.format(role=ROLES[state - 1])
            added = missing_end(state) if row["is_end"] and k == len(run) - 1 else None
            yield {
                "conv": row["conv"],
                "turn": row["turn"],
                "part": k,
                "given_role": row["role"],
                "role": ROLES[state - 1],
                "merged": merged,
                "inserted": [ROLES[s - 1] for s in (*inserted, *(added or ()))],
                "rendered": opening + row["text"] + ("" if added is None else template.after + template.empty(added)),
            }


def format_chats(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    costs: Costs = Costs(),
    template: Template = Template(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """One row per source turn: conversation, turn, part, given_role, role, merged, inserted, rendered.

    The ``rendered`` parts of a conversation, joined in the order of turn and
    part, are its repaired form.  Empty turns inserted before a turn, or after
    the last, belong to its rendering and are listed in ``inserted``.  A turn
    of an unknown or null role takes one of the three.  A null text is empty;
    turns without number come first; a null conversation is one like others.
    Turns with the same number follow in the order of role and text, and rows
    that repeat all four columns count once.  Other columns are ignored; an
    empty table gives an empty result.
    """
    spark = turns.sparkSession
    workspace.ship_package(spark)
    given = F.array_position(F.array(*map(F.lit, ROLES)), F.col(role_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"), given.alias("given"))
    rows = rows.distinct().withColumn("segment", F.coalesce(F.floor(F.col("turn") / segment_turns).cast("long"), F.lit(-(2**62))))
    order = ["conv", "segment", "turn", "role", "text"]
    kinds = {n: rows.schema[n].dataType for n in ("conv", "turn")}
    conv, turn = (kinds[n].simpleString() for n in ("conv", "turn"))
    types = {n: to_arrow_type(k) for n, k in kinds.items()} | {"of_conv": to_arrow_type(kinds["conv"])}
    types |= dict.fromkeys(["segment", "of_segment"], pa.int64()) | dict.fromkeys(["first", "last", "part"], pa.int32())
    types |= dict.fromkeys(["given_role", "role", "rendered"], pa.string()) | dict.fromkeys(["is_end", "merged"], pa.bool_())
    types |= {"costs": pa.list_(pa.int64()), "inserted": pa.list_(pa.string())}

    def mapped(table: DataFrame, keys: tuple[str, ...], function, schema: str) -> DataFrame:
        names = [part.split()[0] for part in schema.split(", ")]
        return table.mapInArrow(lambda batches: _batches(function(_runs(batches, keys)), names, types), schema)

    by_segment = rows.repartition("conv", "segment").sortWithinPartitions(*order).select("conv", "segment", "given")
    tables = mapped(by_segment, ("conv", "segment"), lambda runs: _tables(runs, costs), f"conv {conv}, segment long, costs array<long>")
    tables = tables.repartition("conv").sortWithinPartitions("conv", "segment")
    ends = mapped(tables, ("conv",), lambda runs: _ends(runs, costs), f"of_conv {conv}, of_segment long, first int, last int, is_end boolean")
    known = rows.join(ends, F.col("conv").eqNullSafe(F.col("of_conv")) & (F.col("segment") == F.col("of_segment"))).drop("of_conv", "of_segment")
    known = known.repartition("conv", "segment").sortWithinPartitions(*order)
    schema = f"conv {conv}, turn {turn}, part int, given_role string, role string, merged boolean, inserted array<string>, rendered string"
    return mapped(known, ("conv", "segment"), lambda runs: _rendered(runs, costs, template), schema).withColumnsRenamed({"conv": conv_col, "turn": turn_col})
