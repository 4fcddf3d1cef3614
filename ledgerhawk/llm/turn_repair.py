"""Repair the turn structure of conversations at the least cost.

A sound conversation may open with a system turn, after which user and
assistant take turns, the assistant last. Each turn can be kept, given another
role or deleted, and empty turns can be inserted. The ways to do so form a
lattice: a node for each turn and each role that may come next, an arc for each
edit. Its cheapest path comes from the auction algorithm: nodes have prices,
and a path grows along arcs whose cost equals the drop in price. Where no such
arc leads on, the node's price rises and the path steps back. Among tight arcs
the edit that is first in ASCII order is taken, which makes the result unique.

Conversations are solved in sections of bounded length, the last one first, so
the time grows with their length. Texts are not needed for that. They
move once, to meet the edits of their conversation, and stream past them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.text import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SECTION = 32
# What came last: nothing (0), a system (1), user (2) or assistant turn (3). Which turn a role's initial leads to:
FITS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The turn that user and assistant would take next.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
# Cost and edits that end a conversation after each of them.
CLOSE = ((0, ""), (2 * INSERT_COST, INSERT * 2), (INSERT_COST, INSERT), (0, ""))
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _arcs(turn: tuple[str, str], at: int, last: int) -> list[tuple[int, str, int]]:
    """Cost, edit and next node of each way to go on, in ASCII order of the edits. Nodes are 4 * position + what came last."""
    initial, fault = turn
    ways = [(DELETE_COST, DELETE, 4 * at + 4 + last), (INSERT_COST, INSERT, 4 * at + NEXT[last])]
    if fault in ("", "truncated"):
        extra = TRUNCATED_COST if fault else 0
        if (last, initial) in FITS:
            ways.append((extra, KEEP, 4 * at + 4 + FITS[last, initial]))
        ways.append((REROLE_COST + extra, REROLE, 4 * at + 4 + NEXT[last]))
    return ways


def auction(turns: list[tuple[str, str]], ends: list[int], starts: range) -> list[tuple[int, str, int]]:
    """Cost, edits and last state of the cheapest path from each of ``starts``, where ``ends`` are the costs after the section."""
    goal = 4 * len(turns)
    price = [min(ends)] * goal + ends
    arcs: list = [None] * goal
    found = []
    for start in starts:
        path, edits = [start], []
        while path[-1] < goal:
            here = path[-1]
            arcs[here] = arcs[here] or _arcs(turns[here // 4], here // 4, here % 4)
            least, edit, there = min(((cost + price[to], edit, to) for cost, edit, to in arcs[here]))
            if price[here] < least:
                price[here] = least
                if edits:
                    path.pop()
                    edits.pop()
            else:
                path.append(there)
                edits.append(edit)
        found.append((price[start], "".join(edits), path[-1] - goal))
    return found


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits for turns given as (initial of the role, fault)."""
    ends, sections = [cost for cost, _ in CLOSE], []
    for low in reversed(range(0, len(turns), SECTION)):
        sections.append(auction(turns[low:low + SECTION], ends, range(4 if low else 1)))
        ends = [cost for cost, _, _ in sections[-1]]
    last, audit = 0, []
    for section in reversed(sections):
        _, edits, last = section[last]
        audit.append(edits)
    return ends[0], "".join(audit) + CLOSE[last][1]


def _diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; its turns come in order."""
    conv_type, conv, turns, seen, numbers = None, None, [], set(), set()

    def plan() -> tuple:
        faults = [fault for _, fault in turns]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        return (conv, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, *cheapest_edits(turns))

    def made(done: list[tuple]) -> pa.RecordBatch:
        types = [conv_type, *[pa.int64()] * 6, pa.string()]
        names = ["conv", *[c.split()[0] for c in PLAN.split(", ")]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    for batch in batches:
        conv_type, done = batch.schema.field("conv").type, []
        for own, number, initial, state, mark in zip(*(c.to_pylist() for c in batch.columns)):
            if own != conv and turns:
                done.append(plan())
                turns, seen, numbers = [], set(), set()
            conv = own
            turns.append((initial, "duplicate" if mark in seen and state != "blank" else state))
            seen.add(mark)
            if number is not None:
                numbers.add(number)
        if done:
            yield made(done)
    if turns:
        yield made([plan()])


def _mark(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))


def _known(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    return turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), _mark(role, text).alias("mark"))


def diagnose(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
             text_col: str = "text") -> DataFrame:
    """Faults of each conversation, and its cheapest repair.

    Columns: the conversation, ``gaps`` (turn numbers missing between the
    first and the last), ``blank``, ``duplicate`` and ``truncated`` turns
    (each counts for its first fault), ``illegal`` (neighbours whose roles can't follow each
    other), ``cost`` and ``audit`` (edits in order: K keep, R other role, D
    delete, I insert). Blank and duplicate turns must go; truncated ones may.

    Turns go by number, nulls first; ties by role, then by a hash. Null roles
    and texts are empty. Rows without a conversation id are one conversation.
    Other columns are ignored. An empty table gives no rows.
    """
    bare = F.btrim("text", F.lit(WHITE_SPACE))
    state = F.when(bare == "", "blank").when(F.right(bare, F.lit(1)).isin(".", "!", "?"), "").otherwise("truncated")
    light = _known(turns, conv_col, turn_col, role_col, text_col).select(
        "conv", "turn", "role", F.left("role", F.lit(1)).alias("initial"), state.alias("state"), "mark")
    ordered = light.repartition("conv").sortWithinPartitions("conv", "turn", "role", "mark").drop("role")
    conv_type = turns.schema[conv_col].dataType.simpleString()
    return ordered.mapInArrow(_diagnose, f"conv {conv_type}, {PLAN}").withColumnRenamed("conv", conv_col)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns as edited. Each conversation's edits come first, then its turns in order."""
    conv, audit, at, last, place = None, "", 0, 0, 0
    done: list[tuple] = []

    def insert() -> None:
        nonlocal at, last, place
        while audit[at:at + 1] == INSERT:
            last = NEXT[last]
            done.append((conv, place, INSERT, ROLES[last], ""))
            at, place = at + 1, place + 1

    for batch in batches:
        for own, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not is_turn:
                conv, audit, at, last, place = own, text, 0, 0, 0
                insert()
                continue
            edit, at = audit[at], at + 1
            if edit != DELETE:
                last = FITS[last, role[0]] if edit == KEEP else NEXT[last]
                role = role if edit == KEEP else ROLES[last]
            done.append((own, place, edit, role, text))
            place += 1
            insert()
        types = [batch.schema.field("conv").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)],
                                             ["conv", "place", "edit", "role", "text"])
            done.clear()


def repair(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """All turns with their ``edit``, deleted and inserted ones too, as ``plans`` from ``diagnose`` ask.

    Columns: the conversation, ``place`` (0-based), ``edit``, ``role`` and
    ``text``. A conversation's rows follow each other in one partition, in
    order. Leave out those with edit D to get the repaired conversation.
    """
    edits = plans.select(F.col(conv_col).alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit(None).cast("binary").alias("mark"), F.lit(False).alias("is_turn"))
    both = edits.union(_known(turns, conv_col, turn_col, role_col, text_col).withColumn("is_turn", F.lit(True)))
    ordered = (both.repartition("conv").sortWithinPartitions("conv", "is_turn", "turn", "role", "mark")
               .select("conv", "is_turn", "role", "text"))
    conv_type = turns.schema[conv_col].dataType.simpleString()
    return ordered.mapInArrow(_apply, f"conv {conv_type}, place long, edit string, role string, text string") \
        .withColumnRenamed("conv", conv_col)
