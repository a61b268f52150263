"""A manifest of a dataset: one hash tree per language under one root, and each document's way up.

Whoever holds the root can check any document with the few hashes beside its way to the root. Leaves
stand in blocks of consecutive ones. A block keeps each level of its tree as one string of hashes, so
a parent is the hash of a piece of fixed width, and the pieces next to a node are its siblings. The
blocks' own roots are the leaves of the next round, until each tree has one root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import numbered, saved

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
RUN = 2  # nodes under one parent; the last parent of a level may have fewer
BLOCK_LEVELS = 7  # a block holds RUN ** BLOCK_LEVELS leaves
DIGITS = 64


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*columns: Column) -> Column:
    """Hash of a row's values. Each stands with its length in bytes, so that no two rows read alike; a null
    is a dash."""
    values = [column.cast("string") for column in columns]
    return digest(F.concat(*[
        F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]))


def piece(level: Column, first: Column, nodes: Column | int) -> Column:
    """The hashes of ``nodes`` nodes of a level, starting at number ``first``."""
    # Bytes are cut at once, where text would be searched for its characters from the start.
    start, length = (first * DIGITS + 1).cast("int"), (F.lit(nodes) * DIGITS).cast("int")
    return F.substr(level.cast("binary"), start, length).cast("string")


def parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * DIGITS)).cast("int"))
    return F.array_join(F.transform(runs, lambda run: digest(piece(level, run * RUN, RUN))), "")


def block_levels(leaves: Column, height: Column) -> Column:
    """All levels of a block, from its leaves up, each as one string."""
    steps = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(leaves), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def siblings(levels: Column, leaf: Column) -> Column:
    """Per level below the block's root, the hashes left and right of the leaf's ancestor in its run."""

    def beside(level: Column, height: Column) -> Column:
        node = F.floor(leaf / F.pow(F.lit(float(RUN)), height))
        before = node % RUN
        return F.struct(piece(level, node - before, before).alias("left"),
                        piece(level, node + 1, RUN - 1 - before).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def ways_up(nodes: DataFrame) -> DataFrame:
    """Of nodes with ``tree``, ``place`` in it, the tree's ``size``, ``node`` (its hash) and ``kept``: tree, node,
    kept, the tree's ``root`` and the ``siblings`` on the way there."""
    width = RUN ** BLOCK_LEVELS
    # A block of a larger tree always has all levels, also where its last nodes have no neighbour.
    height = sum((F.col("size") > RUN ** level).cast("int") for level in range(BLOCK_LEVELS))
    members = F.array_sort(F.collect_list(F.struct("place", "node", "kept")))
    blocks = (nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block"), "size").agg(members.alias("members"))
              .withColumn("levels", block_levels(F.array_join("members.node", ""), height)))
    blocks = saved(blocks.withColumn("top", F.element_at("levels", -1)), "manifest")
    tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"),
                         F.col("top").alias("node"), F.col("block").alias("kept"))
    if tops.where("size > 1").isEmpty():
        whole = blocks.withColumns({"root": F.col("top"), "above": F.array().cast("array<struct<left: string, right: string>>")})
    else:
        above = ways_up(tops).select("tree", F.col("kept").alias("block"), "root", F.col("siblings").alias("above"))
        whole = blocks.join(above, ["tree", "block"])
    member = F.transform("members", lambda own, i: F.struct(own["node"].alias("node"), own["kept"].alias("kept"),
                                                            siblings(F.col("levels"), i).alias("beside")))
    return whole.select("tree", "root", "above", F.explode(member).alias("own")).select(
        "tree", "own.node", "own.kept", "root", F.concat("own.beside", "above").alias("siblings"))


def dataset_manifest(documents: DataFrame, **kept: Column) -> DataFrame:
    """doc_id, ``leaf``, ``subroot`` of its language, ``root`` of the dataset and ``siblings`` of each document.

    A leaf covers the document's ``LEAF_COLUMNS``. Leaves stand in ascending doc_id (nulls first, equal ones
    by their hash), languages in byte order, a missing language first. While a level has several nodes,
    every ``RUN`` consecutive ones become the hash of their hashes. ``kept`` names further expressions over
    the documents to return. Repeated rows are leaves of their own, and an empty table has no manifest.
    """
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"), "doc_id",
        leaf_digest(*map(F.col, LEAF_COLUMNS)).alias("node"),
        F.struct("doc_id", *[value.alias(name) for name, value in kept.items()]).alias("kept"))
    by_language = saved(ways_up(numbered(leaves, "tree", ["doc_id", "node"])), "manifest-languages")
    subroots = by_language.groupBy(F.col("tree").alias("kept")).agg(F.first("root").alias("node"))
    top = ways_up(numbered(subroots.withColumn("tree", F.lit("")), "tree", ["kept"])).select(
        F.col("kept").alias("tree"), F.col("root").alias("dataset"), F.col("siblings").alias("above"))
    return by_language.join(top, "tree").select(
        "kept.doc_id", F.col("node").alias("leaf"), F.col("root").alias("subroot"), F.col("dataset").alias("root"),
        F.concat("siblings", "above").alias("siblings"), *[F.col(f"kept.`{name}`") for name in kept])


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the hashes beside its way up lead to."""
    return F.aggregate(siblings, leaf, lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))


def proof_digest(siblings: Column) -> Column:
    """Hash of all siblings of a way up, level by level and from left to right."""
    return digest(F.array_join(F.transform(siblings, lambda beside: F.concat(beside["left"], beside["right"])), ""))
