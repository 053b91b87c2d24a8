"""Conversation repair against a search over all edits. The turns are made up for these tests."""

from __future__ import annotations

import functools
import hashlib
import random

import pandas as pd
import pytest

from geotrack.llm import conversation_repair
from geotrack.llm.queries import repaired_conversation_digests

SCHEMA = "conv_id long, turn long, role string, text string"
SPACES = " \t\n\x0b\f\r"
NOTHING = hashlib.sha256(b"").hexdigest()


def searched(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[str]]:
    """Cost, audit and resulting roles (null: as it was) of the least edits; ``turns`` are role and fault."""
    def after(state: int, initial: str) -> int | None:
        return {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}.get((state, initial))

    @functools.cache
    def best(i: int, state: int, inserted: int) -> tuple:
        fitting = "a" if state == 2 else "u"
        ways = [(0, "", ())] if i == len(turns) and state in (0, 3) else []

        def add(price: int, letter: str, rest: tuple, line: tuple) -> None:
            ways.append((price + rest[0], letter + rest[1], line + rest[2]))

        if inserted < 2:
            add(5, "I", best(i, after(state, fitting), inserted + 1), ((None, fitting),))
        if i < len(turns):
            role, fault = turns[i]
            add(2, "D", best(i + 1, state, 0), ())
            if fault in (None, "truncated"):
                price = 5 * (fault == "truncated")
                if after(state, role[:1]) is not None:
                    add(price, "K", best(i + 1, after(state, role[:1]), 0), ((i, None),))
                add(price + 1, "R", best(i + 1, after(state, fitting), 0), ((i, fitting),))
        return min(ways, key=lambda w: w[:2]) if ways else (10 ** 9, "~", ())

    return best(0, 0, 0)


def expected(rows: list[tuple]) -> dict:
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        seen, faults = set(), []
        for _, _, role, text in turns:
            bare = text.strip(SPACES)
            faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
            seen.add((role, text))
        cost, audit, lines = searched([(t[2], f) for t, f in zip(turns, faults)])
        said = "\n".join(f"{turns[i][2] if role is None else {'u': 'user', 'a': 'assistant'}[role]}:{'' if i is None else turns[i][3]}"
                         for i, role in lines)
        numbers = [t[1] for t in turns if t[0]]
        initials = [t[2][:1] for t in turns]
        out[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[faults.count(f) for f in conversation_repair.FAULTS],
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256(said.encode()).hexdigest())
    return out


def made_up(seed: int, conversations: int, longest: int) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(draw.randint(1, longest)):
            role = draw.choice(["user", "assistant"]) if draw.random() < 0.2 else ["user", "assistant"][turn % 2]
            role = draw.choice([None, "", "system", "tool"]) if draw.random() < 0.1 else role
            text = draw.choice(["Yes.", "no", " ", "", None, "Why?\n"]) if draw.random() < 0.3 else f"Line {turn} é!"
            rows.append((conv, None if draw.random() < 0.05 else turn + draw.randint(0, 1), role, text))
    return rows + rows[:5]


@pytest.mark.parametrize("block", [3, 4096])
def test_equals_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rows = made_up(block, 60, 14)
    found = repaired_conversation_digests(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected(rows)


def test_conversation_that_loses_everything(spark):
    found = repaired_conversation_digests(spark.createDataFrame([(1, 0, "user", " ")], SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1, 0, 1, 0, 0, 0, 2, "D", NOTHING)]


def test_empty_table(spark):
    assert repaired_conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []


def test_inserts_where_they_are_cheap(monkeypatch):
    monkeypatch.setattr(conversation_repair, "INSERT", 1)
    codes = pd.Series(["D", "AD"])  # a user turn; a system turn before a user turn
    ends, start = pd.Series([conversation_repair.FINISHED] * 2), pd.Series([0, 0])
    plans = conversation_repair._plans.func(codes, ends, start)
    assert plans.values.tolist() == [[1, "KI", [0, None], "ka"], [1, "KKI", [0, 1, None], "kka"]]
