"""Bottom-k sketches of documents: small, mergeable fingerprints of their five-word shingles.

A sketch keeps the ``SKETCH_SIZE`` smallest distinct 64-bit hashes of a text's shingles. Sketches
of a text's parts merge into the sketch of their union; two sketches estimate resemblance and
containment, and one estimates the number of distinct shingles.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import read_table, shingle_hashes

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(text: str) -> np.ndarray:
    """Sketch of a text, letters A-Z lower-cased and words split at white space."""
    return np.unique(shingle_hashes(text.encode().lower().split(), SHINGLE_WORDS))[:SKETCH_SIZE]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of the union of two shingle sets."""
    return np.union1d(a, b)[:SKETCH_SIZE]


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below ``SKETCH_SIZE``."""
    return float(len(a)) if len(a) < SKETCH_SIZE else (SKETCH_SIZE - 1) / ((float(a[-1]) + 1) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the union's shingles that both texts have; 1 for two texts without words."""
    union = merge(a, b)
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b) * distinct_shingles(merge(a, b)) / distinct_shingles(a))


def encode(a: np.ndarray) -> str:
    return base64.b64encode(a.astype(">u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def _sketch_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [encode(sketch(text or "")) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.string())], ["doc_id", "fingerprint"])


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every document; null text is empty, an empty text's fingerprint is ''."""
    return documents.select("doc_id", "text").mapInArrow(_sketch_column,
                       f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by block and doc_id; a block's last row is the document that follows the block."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
    held = None
    for batch in batches:
        rows = []
        for block, follows, doc_id, text in zip(*(batch[c].to_pylist() for c in
                                                  ("block", "follows", "doc_id", "text"))):
            text = text or ""
            own = sketch(text)
            if held and held[0] == block:
                _, held_id, before, before_sketch = held
                n = len(before)
                edited = before[:n - n // 2] + text[:n // 2]
                changed = sketch(edited)
                rows.append((held_id, n, hashlib.sha256(edited.encode()).hexdigest(), encode(before_sketch),
                             encode(changed), resemblance(before_sketch, changed), resemblance(before_sketch, own)))
            held = None if follows else (block, doc_id, text, own)
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and a spliced copy whose second half is the next document's start.

    The next document is the one with the next higher doc_id; the first follows the last. Documents
    are cut into blocks at doc_id quantiles, and each block also receives the document that follows
    it, so neighbours meet without one task ordering the whole table.

    Null text is empty. Null doc_ids come last; rows of one doc_id are ordered by text. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", "text")
    cuts = [i / blocks for i in range(1, blocks)]
    first, found = rows.agg(F.min("doc_id"), F.percentile_approx("doc_id", cuts)).first()
    bounds = sorted(set(found or []) - {first})
    # Quantiles are values of the data, so each bound is the first doc_id of its block.
    bound_list = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    own = F.when(F.col("doc_id").isNull(), F.lit(len(bounds))).otherwise(
        F.size(F.filter(bound_list, lambda bound: bound <= F.col("doc_id"))))
    wraps = F.lit(True) if first is None else F.col("doc_id") == first
    place = F.struct(own.alias("block"), F.lit(False).alias("follows"))
    before = F.struct(F.when(wraps, F.lit(len(bounds))).otherwise(own - 1).alias("block"),
                      F.lit(True).alias("follows"))
    starts_block = F.coalesce(F.array_contains(bound_list, F.col("doc_id")) | wraps, F.lit(False))
    placed = rows.select("doc_id", "text", F.inline(F.when(starts_block, F.array(place, before))
                                                    .otherwise(F.array(place))))
    ordered = placed.repartition("block").sortWithinPartitions("block", "follows", F.asc_nulls_last("doc_id"), "text")
    return ordered.mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                          "edited_fingerprint string, near_edited double, near_next double")


def fingerprint_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and with the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))
