"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits.

Fingerprints within three bits are found without comparing all pairs. A fingerprint has four
16-bit segments, so three errors leave one segment exact, and some exact segment is followed by one
with at most two errors. The following segment is decoded with the binary Golay code [23, 12, 7]:
its keys are the indices of all codewords within four bits, and two words that differ in up to two
bits always share one. Fingerprints that share an exact segment and a codeword meet, and their full
distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import read_table, saved, shingle_hashes, text_bytes
from cinelake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3

GOLAY_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS, SEGMENT_BITS = 4, 16


def simhash(hashes: np.ndarray) -> int:
    """A bit is 1 if it is set in over half of the hashes; 0 for none."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def golay_syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial; 0 for codewords."""
    rest = words.astype(np.uint32).copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, np.uint32(GOLAY_GENERATOR << (bit - 11)), np.uint32(0))
    return rest


def error_patterns() -> np.ndarray:
    """For each syndrome the error patterns of up to four bits, padded by repeating the first."""
    patterns = [sum(1 << bit for bit in bits) for weight in range(5) for bits in combinations(range(23), weight)]
    by_syndrome: dict[int, list[int]] = {}
    for pattern, syndrome in zip(patterns, golay_syndrome(np.array(patterns)).tolist()):
        by_syndrome.setdefault(syndrome, []).append(pattern)
    most = max(map(len, by_syndrome.values()))
    return np.array([(own := by_syndrome[s]) + own[:1] * (most - len(own)) for s in range(2048)], np.uint32)


ERROR_PATTERNS = error_patterns()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices (the 12 information bits) of the codewords within four bits of each 23-bit word."""
    return (words[:, None].astype(np.uint32) ^ ERROR_PATTERNS[golay_syndrome(words)]) >> 11


def meeting_keys(prints: np.ndarray) -> np.ndarray:
    """One row of keys per fingerprint; fingerprints within three bits share at least one key."""
    segments = [(prints >> np.uint64(SEGMENT_BITS * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(SEGMENTS)]
    return np.concatenate([
        (i << 28) | (segments[i][:, None] << 12) | codeword_indices(segments[(i + 1) % SEGMENTS]).astype(np.int64)
        for i in range(SEGMENTS)], axis=1)


def spanning_links(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Enough links to connect whatever fingerprints within ``MAX_BITS`` connect: each group found is
    given once, as one member and the others. Whatever has joined a group isn't compared again."""
    rest = prints
    while len(rest) > 1:
        root, frontier, rest = int(rest[0]), rest[:1], rest[1:]
        group = []
        while len(frontier) and len(rest):
            near = np.zeros(len(rest), bool)
            for one in frontier:
                near |= np.bitwise_count(rest ^ one) <= MAX_BITS
            frontier, rest = rest[near], rest[~near]
            group.append(frontier)
        if group and sum(map(len, group)):
            yield root, np.concatenate(group)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [simhash(shingle_hashes(text.lower().split(), SHINGLE_WORDS)) for text in text_bytes(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        for start in range(0, len(prints), 4096):
            some = prints[start:start + 4096]
            keys = np.sort(meeting_keys(some.view(np.uint64)), axis=1)
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new]), pa.array(np.repeat(some, new.sum(axis=1)))], ["key", "print"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by key; fingerprints of one key may go on in the next batch."""

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i in np.flatnonzero(np.diff(starts) > 1):
            for root, others in spanning_links(prints[starts[i]:starts[i + 1]].view(np.uint64)):
                b.append(others.view(np.int64))
                a.append(np.full(len(others), np.uint64(root)).view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, prints = batch["key"].to_numpy(), batch["print"].to_numpy()
        if not len(keys):
            continue
        if held and keys[-1] == held[0][0][0]:
            held.append((keys, prints))
            continue
        keys = np.concatenate([k for k, _ in held] + [keys])
        prints = np.concatenate([p for _, p in held] + [prints])
        last = np.searchsorted(keys, keys[-1])
        held = [(keys[last:], prints[last:])]
        if last:
            yield linked(keys[:last], prints[:last])
    if held:
        yield linked(np.concatenate([k for k, _ in held]), np.concatenate([p for _, p in held]))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group.

    Letters A-Z are lower-cased and words split at white space; a text of one or two words is one
    shingle, and a text without words (empty or null) has fingerprint zero. Documents whose
    fingerprints differ in at most three bits are linked, and links chain. Only distinct
    fingerprints are compared, so a large group of copies costs no more than one text. Null doc_ids
    take part but never name a group, unless it has no other. Other columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    prints = saved(documents.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {id_type}, print long"),
                   "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    keyed = first.select("print").mapInArrow(_keys, "key long, print long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long")
    roots = connected_components(links)
    group = (first.join(roots, F.col("print") == F.col("member"), "left")
             .withColumn("root", F.coalesce("root", "print")).select("print", "first", "root"))
    named = group.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = group.join(named, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with all its columns."""
    # Texts may share a doc_id, so rows are told apart by both; null doc_ids come last.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    groups = near_duplicate_groups(documents.select(row.alias("doc_id"), "text"))
    first = saved(groups.where("doc_id <=> component_id").groupBy(
        F.col("doc_id.doc_id").alias("first_id"), F.col("doc_id.digest").alias("first_digest")).count(), "near-duplicates")
    kept = documents.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("first_digest")),
                          "left_semi")
    # Rows equal in doc_id and text all stay so far; repeated ones go too.
    return kept if first.where("count > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def group_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the tables folder."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
