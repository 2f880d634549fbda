"""Repair the turn structure of conversations at the least cost, keeping the order of turns.

A sound conversation is an optional system turn and then user and assistant turns in
pairs, or nothing at all.  Rows are kept, given another role, deleted, or joined by
inserted empty turns.  The cheapest way is a shortest path over four states (nothing yet,
system, user, assistant), taken from the last row to the first.

A vector holds the cost to the end from each state.  Less its minimum, only a few different
vectors occur, so tables tell for each of them, and for every block of rows, the vector
before the block and what the block adds.  A conversation takes one lookup a block.  For the
edits themselves the blocks are gone through from the first on, each taken apart again
backward from the vector stored behind it; the alphabetically first edit that stays
on a cheapest path is taken, so equal costs always give the same edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import cut_lineage

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
BLOCK = 4

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")  # by state
FOLLOWING = (USER, USER, ASSISTANT, USER)  # the state that an inserted turn or another role leads to
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})  # the state after a kept row, by its role's initial

INITIALS = "sua?"  # ?: any other role
MUST_GO = 2 * len(INITIALS)  # symbols before it: 2 * initial + truncated
SYMBOLS = MUST_GO + 1
_WORTH = SYMBOLS ** np.arange(BLOCK)[::-1]


def _edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a row, in the order of the letters: letter, cost, state after it."""
    yield "D", DELETE, state
    if symbol != MUST_GO:
        extra = KEEP_TRUNCATED * (symbol % 2)
        if INITIALS[symbol // 2] in KEPT[state]:
            yield "K", extra, KEPT[state][INITIALS[symbol // 2]]
        yield "R", REROLE + extra, FOLLOWING[state]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(c, INSERT + costs[FOLLOWING[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


class Transitions:
    """All vectors, and for each vector and symbol or block the vector before it and the added cost."""

    def __init__(self) -> None:
        high = INSERT * len(ROLES)  # more than any state needs at the end
        self.vectors = [_with_inserts([0, high, high, 0])]
        before, added = [], []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(SYMBOLS):
                costs = _with_inserts([min(cost + vector[then] for _, cost, then in _edits(symbol, s)) for s in range(len(ROLES))])
                least = min(costs)
                plain = tuple(c - least for c in costs)
                if plain not in self.vectors:
                    self.vectors.append(plain)
                row.append((self.vectors.index(plain), least))
            before.append([v for v, _ in row])
            added.append([c for _, c in row])
        self.before, self.added = np.array(before), np.array(added)
        self.block_before, self.block_added = self.before, self.added
        for _ in range(BLOCK - 1):  # one more symbol in front of each block
            self.block_added = (self.block_added[:, None, :] + self.added[self.block_before].transpose(0, 2, 1)).reshape(len(before), -1)
            self.block_before = self.before[self.block_before].transpose(0, 2, 1).reshape(len(before), -1)


TABLES = Transitions()


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str, list[tuple[int, int]]]:
    """Cost, letters, and of each turn that is left the row (from 1; 0: inserted) and the state of its new role, or 0."""
    t, short = TABLES, len(symbols) % BLOCK
    behind, cost = [0], 0  # the vector behind each block, from the last block on
    for block in (symbols[short:].reshape(-1, BLOCK) @ _WORTH)[::-1]:
        cost += int(t.block_added[behind[-1], block])
        behind.append(int(t.block_before[behind[-1], block]))

    letters, turns, state = [], [], START
    for number, vector in enumerate(reversed(behind)):
        first, end = max(0, short + BLOCK * (number - 1)), short + BLOCK * number
        inside = [(vector, 0)]  # from behind: the vector before each row, and what the row added
        for symbol in symbols[first:end][::-1]:
            inside.append((int(t.before[inside[-1][0], symbol]), int(t.added[inside[-1][0], symbol])))
        if number == 0:
            cost += sum(added for _, added in inside) + t.vectors[inside[-1][0]][START]
        for row in range(first, end):
            (here, added), (after, _) = inside[end - row], inside[end - row - 1]
            letter = "I"
            while letter == "I":
                left = t.vectors[here][state] + added
                ways = [(way, then) for way, c, then in _edits(int(symbols[row]), state) if c + t.vectors[after][then] == left]
                if INSERT + t.vectors[here][FOLLOWING[state]] + added == left:
                    ways.append(("I", FOLLOWING[state]))
                letter, state = min(ways)
                letters.append(letter)
                if letter != "D":
                    turns.append((0 if letter == "I" else row + 1, 0 if letter == "K" else state))
    while state in (SYSTEM, USER):
        state = FOLLOWING[state]
        letters.append("I")
        turns.append((0, state))
    return cost, "".join(letters), turns


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cheapest_edits(np.frombuffer(s.as_py().encode(), np.uint8).astype(np.int64) - ord("0")) for s in batch.column("symbols")]
        turns = [turn for _, _, left in found for turn in left]
        ends = np.cumsum([0, *(len(left) for _, _, left in found)])
        left = pa.StructArray.from_arrays([pa.array([row for row, _ in turns], pa.int64()), pa.array([ROLES[role] or None for _, role in turns], pa.string())], ["row", "new_role"])
        known = [c for c in batch.schema.names if c != "symbols"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in known), pa.array([c for c, _, _ in found], pa.int64()), pa.array([a for _, a, _ in found], pa.string()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), left)],
            [*known, "cost", "audit", "left"])


def in_order(rows: DataFrame) -> DataFrame:
    """The rows of each conversation numbered from 1, with their first fault: ``blank``, ``duplicate``, ``truncated`` or null."""
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.withColumn("copy", F.row_number().over(same)).select("conv_id", "turn", "role", "text", fault.alias("fault"), F.row_number().over(conversation).cast("bigint").alias("row"))


def _symbol() -> Column:
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", 0).when(initial == "u", 2).when(initial == "a", 4).otherwise(6)
    return F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(number + F.coalesce((F.col("fault") == "truncated").cast("int"), F.lit(0)))


@dataclass
class Repaired:
    conversations: DataFrame  # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    turns: DataFrame  # conv_id, position, role, text


def repair_conversations(rows: DataFrame) -> Repaired:
    """Find the faults of conversations that are kept one turn a row, and mend them.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't matter.
    Rows go by turn, null first, and equal turns by role and text.  A null role or text
    counts as empty.  Faults of a row, of which the first counts: ``blank`` (white space
    only), ``duplicate`` (role and text came before), ``truncated`` (does not end in
    ``.``, ``!`` or ``?``).  ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    whose roles can't follow each other.

    Edits: (K)eep a row, (D)elete it (2; blank and duplicate rows must go), change its
    (R)ole (1), (I)nsert an empty turn (5).  A truncated row that stays costs 5 more.
    ``audit`` lists the letters in order, the alphabetically first of the cheapest ways.
    ``turns`` are what is left, numbered from 0; a conversation may end up with none.
    One conversation's rows are numbered in one task, which spills; only a byte or so a
    turn is held in memory, as in ``audit`` itself.
    """
    rows = cut_lineage(in_order(rows))
    conversation = Window.partitionBy("conv_id").orderBy("row")
    pair = F.concat(F.substring(F.lag("role").over(conversation), 1, 1), F.substring("role", 1, 1))
    marked = rows.select("conv_id", "turn", "fault", "row", _symbol().alias("symbol"),
                         (F.lag("row").over(conversation).isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
                         (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(conversation))).alias("new_turn"))
    symbols = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("row", "symbol"))), lambda s: s["symbol"].cast("string")), "")
    summary = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"), symbols.alias("symbols"))
    kind = summary.schema["conv_id"].dataType.simpleString()
    plans = cut_lineage(summary.mapInArrow(_plan, f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                                                  "cost bigint, audit string, left array<struct<row:bigint,new_role:string>>"))
    left = plans.select("conv_id", F.posexplode("left").alias("position", "turn")).select("conv_id", "position", "turn.*")
    turns = left.join(rows.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repaired(plans.drop("left"), turns)
