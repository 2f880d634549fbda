"""Conversation repair against a search over all edits.  All conversations are made up."""

import functools
import random

import numpy as np

from blotter.llm.conversations import MUST_GO, TABLES, cheapest_edits, repair_conversations

ROWS = "conv_id long, turn long, role string, text string"


def best_edits(symbols):
    """Smallest (cost, letters) over all ways, without blocks."""
    n = len(symbols)

    @functools.cache
    def best(at, state, inserts=0):  # state: the last role's initial
        ways = [(0, "")] if at == n and state in ("", "a") else []

        def go(cost, letter, *then):
            rest = best(*then)
            if rest:
                ways.append((cost + rest[0], letter + rest[1]))

        other = "a" if state == "u" else "u"
        if inserts < 3:
            go(5, "I", at, other, inserts + 1)
        if at < n:
            go(2, "D", at + 1, state)
            if symbols[at] != MUST_GO:
                role, extra = "sua?"[symbols[at] // 2], 5 * (symbols[at] % 2)
                if role == other or (role == "s" and state == ""):
                    go(extra, "K", at + 1, role)
                go(1 + extra, "R", at + 1, other)
        return min(ways) if ways else None

    return best(0, "")


def test_block_tables_give_the_cheapest_and_first_edits():
    rng = random.Random(1)
    for _ in range(3000):
        symbols = [rng.choice([0, 2, 4, 2, 4, rng.randrange(9)]) for _ in range(rng.randrange(15))]
        cost, letters, turns = cheapest_edits(np.array(symbols, dtype=np.int64))
        assert (cost, letters) == best_edits(tuple(symbols)), symbols
        assert len(turns) == len(letters) - letters.count("D")
    assert len(TABLES.vectors) < 100


def repaired(spark, rows):
    result = repair_conversations(spark.createDataFrame(rows, ROWS))
    turns = {}
    for r in result.turns.orderBy("conv_id", "position").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in result.conversations.collect()}, turns


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!  "),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two."), (2, 5, "user", "\t"),
        (3, 1, "user", "Why?"), (3, 2, "user", "Because."),
        (4, None, None, None), (4, None, "bot", "no end"),
        (5, 7, "assistant", "Alone."),
    ]
    found, turns = repaired(spark, rows)
    assert {k: tuple(r)[1:] for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 0, 1, 4, "KDKD"), 3: (0, 0, 0, 0, 1, 1, "KR"), 4: (0, 1, 0, 1, 1, 4, "DD"), 5: (0, 0, 0, 0, 0, 2, "D")}
    assert turns == {1: [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi!  ")], 2: [("user", "One?"), ("assistant", "Two.")],
                     3: [("user", "Why?"), ("assistant", "Because.")]}


def test_a_very_long_conversation_and_no_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20001)]
    found, turns = repaired(spark, rows)
    assert found[1].cost == 2 and len(found[1].audit) == 20001 and len(turns[1]) == 20000
    assert repaired(spark, []) == ({}, {})

