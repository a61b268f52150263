"""Line de-duplication over documents that come and go, against a plain reading. All texts are made up for the tests."""

from __future__ import annotations

import random
import string

import pytest

from cinelake.llm import cuckoo, line_dedup
from cinelake.llm.line_dedup import LineIndex

SCHEMA = "doc_id long, text string, keys string, document int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows: list[tuple]) -> list[tuple]:
    """Each document without the lines that one with a smaller id holds."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    result = []
    for doc_id, text, *rest in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == doc_id]
        result.append((doc_id, text if len(kept) == len(lines) else "\n".join(kept), *rest, len(lines), len(lines) - len(kept)))
    return result


def cleaned(index: LineIndex, table) -> list[tuple]:
    return [tuple(row) for row in index.clean(table).select(
        "document.doc_id", "text", "document.keys", "document.document", "n_lines", "n_dropped").collect()]


def same(got: list[tuple], wanted: list[tuple]) -> bool:
    return sorted(map(repr, got)) == sorted(map(repr, wanted))


def test_filters_hold_what_was_put_in():
    pick = random.Random(2)
    for count in (1, 2, 5, 700, 20_000):
        keys = [pick.randbytes(16) for _ in range(count)]
        table = cuckoo.build(keys)
        assert cuckoo.contains(table, keys).all()
        assert cuckoo.contains(table, [pick.randbytes(16) for _ in range(2000)]).mean() < 0.01
        cuckoo.delete(table, keys[::2])
        assert cuckoo.contains(table, keys[1::2]).all() and (table > 0).sum() == count // 2


def test_filters_hold_keys_that_share_a_fingerprint():
    keys = [b"same word" + bytes([i]) * 7 for i in range(6)]
    table = cuckoo.build(keys)
    cuckoo.delete(table, keys[:5])
    assert cuckoo.contains(table, keys).all() and (table > 0).sum() == 1


@pytest.mark.parametrize("shard_lines, common", [(line_dedup.SHARD_LINES, line_dedup.COMMON_LINES), (20, 10)])
def test_documents_come_and_go(spark, scratch_folder, monkeypatch, shard_lines, common):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(line_dedup, "COMMON_LINES", common)
    pick = random.Random(4)
    pool = ["A line of its own, %d" % i for i in range(30)] + ["short", "", " \t", "ÄÖÜ äöü ß 漢字漢字", "  a LINE of its own, 3\r", "everywhere, always"]
    rows = [(i, "\n".join(pick.choices(pool, k=pick.randint(0, 12)) + ["Everywhere, always"]), "x", i) for i in range(60)]
    rows += [(100, None, None, 1), (101, "", "x", 2), (102, "long " * 50_000 + "\n" + pool[0], "x", 3), (None, "no id at all\n" + pool[1], "x", 4)]
    make = lambda some: spark.createDataFrame(some, SCHEMA)
    index = LineIndex(spark, scratch_folder)
    first, second = rows[::2], rows[1::2]
    index.add(make(first))
    assert same(cleaned(index, make(first)), expected(first))
    index.add(make(second))
    assert same(cleaned(index, make(rows)), expected(rows))
    index = LineIndex(spark, scratch_folder)  # opened again
    gone, left = rows[:25], rows[25:]
    index.remove(make(gone))
    assert same(cleaned(index, make(left)), expected(left))
    index.add(make(gone[:10]))
    assert same(cleaned(index, make(gone[:10] + left)), expected(gone[:10] + left))


def test_repeated_documents_and_none(spark, scratch_folder):
    text = "a line that repeats\na line that repeats\nanother one, only once"
    table = spark.createDataFrame([(7, text, "x", 1), (7, text, "x", 1), (9, text, "x", 1)], SCHEMA)
    index = LineIndex(spark, scratch_folder)
    index.add(table)
    assert same(cleaned(index, table), [(7, text, "x", 1, 3, 0)] * 2 + [(9, "", "x", 1, 3, 3)])
    empty = LineIndex(spark, scratch_folder + "/empty")
    empty.add(table.limit(0))
    assert cleaned(empty, table.limit(0)) == []
