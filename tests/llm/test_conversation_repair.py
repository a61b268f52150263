"""Conversation repair against a plain search over all repairs. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from cinelake.llm import conversation_repair as repair


def cheapest_by_trying_all(letters: str) -> str:
    """Repairs in order of cost, then alphabetically, until one is a legal conversation."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(letters) and re.fullmatch(r"(s?(ua)+)?", roles):
            return edits
        if (at, roles) in seen or len(roles) > 2 * len(letters) + 2:
            continue
        seen.add((at, roles))
        for role in "ua":
            heapq.heappush(waiting, (cost + 2, edits + "I", at, roles + role))
        if at < len(letters):
            letter = letters[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, roles))
            if letter not in "bd":
                heapq.heappush(waiting, (cost + letter.isupper(), edits + "K", at + 1, roles + letter.lower()))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 2 + letter.isupper(), edits + "R", at + 1, roles + role))


def test_short_conversations_get_the_cheapest_first_repair():
    for turns in range(4):
        for letters in map("".join, itertools.product(repair.LETTERS, repeat=turns)):
            assert repair.cheapest_edits(letters) == cheapest_by_trying_all(letters), letters


@pytest.mark.parametrize("seed", range(40))
def test_longer_conversations_get_the_cheapest_first_repair(seed):
    pick = random.Random(seed)
    letters = "".join(pick.choices("uauauaUAdbsx", k=pick.randint(4, 7)))
    assert repair.cheapest_edits(letters) == cheapest_by_trying_all(letters), letters


@pytest.mark.parametrize("letters", ["ua" * 50_000, "u" * 50_000, "s" * 50_000, "xxsA" * 10_000])
def test_very_long_conversations_are_repaired(letters):
    edits = repair.cheapest_edits(letters)
    assert len(edits) - edits.count("I") == len(letters)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),  # nothing to repair
    (2, 0, "user", "One?"), (2, 4, "user", "Two"), (2, 4, "user", "Two"), (2, 5, "assistant", " \n"),
    (3, None, None, None), (3, None, "tool", "ok."), (None, 7, "user", "No id."), (None, 8, "assistant", "None."),
    (4, 3, "assistant", "Only me."),
]


def test_report_of_odd_conversations(spark):
    table = spark.createDataFrame([(*row, "extra") for row in ROWS], "conv_id long, turn int, role string, text string, name string")
    ids = table.select("conv_id").unionAll(spark.range(99, 100).toDF("conv_id"))
    repaired = repair.repair_conversations(table)
    got = {row.conv_id: tuple(row)[1:] for row in repair.repair_report(repaired, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (3, 1, 1, 1, 2, 9, "KRDD", digest("user:One?", "assistant:Two")),
        3: (0, 1, 0, 0, 1, 6, "DD", digest()),
        4: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Only me.")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:No id.", "assistant:None.")),
        99: (0, 0, 0, 0, 0, 0, "", digest()),
    }
    kept = repaired.where("conv_id = 2 and edit != 'D'").orderBy("step").collect()
    assert [(row.role, row.text, row.old_role, row.fault) for row in kept] == [
        ("user", "One?", "user", None), ("assistant", "Two", "user", "truncated")]


def test_long_conversations_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(repair, "PIECE_TURNS", 7)
    monkeypatch.setattr(repair, "BATCH_EDITS", 5)
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}.") for i in range(300) if i % 50 != 7]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    [row] = repair.repair_report(repair.repair_conversations(table), table).collect()
    assert (row.gaps, row.illegal, row.cost, row.audit.count("I")) == (6, 6, 12, 6)
    said = [f"{('user', 'assistant')[i % 2]}:" + (f"turn {i}." if i % 50 != 7 else "") for i in range(300)]
    assert row.repaired_sha256 == hashlib.sha256("\n".join(said).encode()).hexdigest()


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repaired = repair.repair_conversations(table)
    assert repaired.count() == 0 and repair.repair_report(repaired, table).count() == 0
