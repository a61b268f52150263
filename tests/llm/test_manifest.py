"""The dataset manifest against a hash tree built node by node. All documents are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cinelake.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, `odd name` int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings joined from the leaf up."""
    beside, at = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        beside = [own + "".join(nodes[i] for i in (place - place % 2, place - place % 2 + 1) if i != place and i < len(nodes))
                  for own, place in zip(beside, at)]
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], beside


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars, *_ = row
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    langs = ["en"] * 21 + ["é"] * 8 + [None] * 5 + ["de"] + ["", "EN"]
    rows = [(i, [None, "", "ä\n" * i, "x" * 5000][i % 4], lang, None if i % 3 else "s", None if i % 5 == 0 else i, "n", i)
            for i, lang in enumerate(langs)]
    rows += [rows[0], (None, "no id", "en", None, 1, None, 1)]  # a repeated row and one without an id
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees, expected = {}, []
    for lang in order:
        by_lang[lang].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees[lang] = tree([leaf(row) for row in by_lang[lang]])
    root, above = tree([trees[lang][0] for lang in order])
    for lang, up in zip(order, above):
        subroot, beside = trees[lang]
        expected += [(row[0], leaf(row), subroot, root, digest(own + up), root) for row, own in zip(by_lang[lang], beside)]
    got = manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(4)).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("siblings")),
        manifest.folded_root(F.col("leaf"), F.col("siblings")))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_changed_documents_lead_elsewhere(spark):
    rows = [(i, "text", "en", "s", 4, None, i) for i in range(5)]
    table = spark.createDataFrame(rows, SCHEMA)
    changed = manifest.leaf_digest(*[F.lit("new") if name == "text" else F.col(name) for name in manifest.LEAF_COLUMNS])
    checked = manifest.dataset_manifest(table, changed=changed)
    assert checked.where(manifest.folded_root(F.col("changed"), F.col("siblings")) == F.col("root")).count() == 0
    assert manifest.dataset_manifest(table.limit(0)).count() == 0
