"""Remove every byte that lies in a ``PASSAGE_BYTES``-byte string found anywhere else in the corpus.

Only strings that may repeat are sorted. Each ``PASSAGE_BYTES``-byte string belongs to one anchor, the
``GRAM_BYTES``-byte gram in it with the smallest hash; equal strings have equal anchors, so an anchor found once
in the corpus rules out all strings it owns. An anchor and the strings it owns span a piece of text:

* pieces of an anchor that are all equal repeat as a whole;
* pieces that differ are sorted: packed into shards, each shard gets a suffix array (Larsson-Sadakane
  refinement) and its common prefixes (Kasai's rule), which show the strings that repeat within it.
  An anchor with more pieces than one shard holds is cut over several, and strings found in two of
  them are matched by binary search. Very common anchors are also cut over several tasks; each then
  gets the sorted digests of the strings that other tasks hold too, and searches them the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import others, read_table, restored, saved, text_bytes
from cinelake.llm.suffix_arrays import common_prefixes, suffix_array

PASSAGE_BYTES = 200
GRAM_BYTES = 32
SHARD_BYTES = 1 << 20
#: Bytes of one anchor's pieces, copies included, that go to one task; a more common anchor is spread over several.
PART_BYTES = 8 << 20

PLACE_BITS = np.uint64((1 << 28) - 1)
BYTE_CODES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
MULTIPLIERS = np.array([xxhash.xxh64_intdigest(bytes([b]), 1) | 1 for b in range(64)], np.uint64)


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on, joined from hashes of 1, 2, 4 ... bytes."""
    count = len(data) - width + 1
    part, size, level = BYTE_CODES[data], 1, 0
    joined, done = np.zeros(count, np.uint64), 0
    while size <= width:
        if width & size:
            joined = joined * MULTIPLIERS[32 + level] + part[done:done + count]
            done += size
        if 2 * size <= width:
            part = part[:-size] * MULTIPLIERS[level] + part[size:]
        size, level = 2 * size, level + 1
    joined ^= joined >> np.uint64(32)
    joined *= MULTIPLIERS[63]
    return joined ^ (joined >> np.uint64(29))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor of a text: the first string it owns, how many it owns, and the gram's hash."""
    if len(text) < PASSAGE_BYTES:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = gram_hashes(np.frombuffer(text, np.uint8), GRAM_BYTES)
    # Ordered by hash, then place: the low bits hold the place, so the minimum also says where it is.
    least = (grams & ~PLACE_BITS) | (np.arange(len(grams), dtype=np.uint64) & PLACE_BITS)
    reach, span = PASSAGE_BYTES - GRAM_BYTES + 1, 1
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if reach > span:
        least = np.minimum(least[:span - reach], least[reach - span:])
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    owned = np.diff(starts, append=len(least))
    places = starts + ((least[starts] - starts.astype(np.uint64)) & PLACE_BITS).astype(np.int64)
    return starts, owned, grams[places]


def repeated_in_shard(text: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Which strings of ``PASSAGE_BYTES`` bytes repeat. ``copies`` says how often the corpus holds the string at
    each position; 0 where none starts."""
    order = suffix_array(text)
    run = np.cumsum(common_prefixes(text, order) < PASSAGE_BYTES) - 1
    repeated = np.zeros(len(text), bool)
    repeated[order] = (np.bincount(run, weights=copies[order]) > 1)[run]
    return repeated & (copies > 0)


def repeated_windows(pieces: list[tuple[bytes, int]], elsewhere: np.ndarray) -> list[np.ndarray]:
    """For each piece (text, copies) which of its strings repeat, within it, in another piece or, by the
    digests ``elsewhere``, in another task's pieces."""
    shards: list[list[tuple[bytes, int]]] = [[]]
    size = 0
    for piece in pieces:
        if size >= SHARD_BYTES:
            shards.append([])
            size = 0
        shards[-1].append(piece)
        size += len(piece[0])
    found, digests = [], []
    for shard in shards:
        text = np.frombuffer(b"".join(data for data, _ in shard), np.uint8)
        lengths = np.array([len(data) for data, _ in shard])
        ends = np.cumsum(lengths)
        copies = np.repeat([n for _, n in shard], lengths)
        copies[np.repeat(ends, lengths) - np.arange(len(text)) < PASSAGE_BYTES] = 0
        found.append((repeated_in_shard(text, copies), copies > 0, ends))
        if len(shards) > 1 or len(elsewhere):
            digests.append(gram_hashes(text, PASSAGE_BYTES)[copies[:len(text) - PASSAGE_BYTES + 1] > 0])
    if digests:
        every = np.sort(np.concatenate([np.unique(d) for d in digests]))
        shared = np.unique(np.concatenate((every[1:][every[1:] == every[:-1]], elsewhere)))
        for (repeated, owned, _), own in zip(found, digests):
            at = np.minimum(np.searchsorted(shared, own), max(len(shared) - 1, 0))
            repeated[owned] |= shared[at] == own if len(shared) else False
    return [part[:len(part) - PASSAGE_BYTES + 1] for repeated, _, ends in found
            for part in np.split(repeated, ends[:-1])]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "start", "owned", "anchor", "piece"]
    for batch in batches:
        rows, starts, owned, grams, pieces = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [], []
        grams.append(np.empty(0, np.uint64))
        for row, text in zip(batch["row"].to_pylist(), text_bytes(batch["text"])):
            start, count, gram = anchors(text)
            rows += [row] * len(start)
            starts.append(start)
            owned.append(count)
            grams.append(gram)
            pieces += [xxhash.xxh64_intdigest(text[a:b]) for a, b in
                       zip(start.tolist(), (start + count + PASSAGE_BYTES - 1).tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), pa.array(np.concatenate(starts), pa.int32()),
             pa.array(np.concatenate(owned), pa.int32()), pa.array(np.concatenate(grams).view(np.int64)),
             pa.array(np.array(pieces, np.uint64).view(np.int64))], names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all strings in each piece."""
    for batch in batches:
        found = [gram_hashes(np.frombuffer(data, np.uint8), PASSAGE_BYTES) for data in batch["data"].to_pylist()]
        sizes = [len(own) for own in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch["anchor"].to_numpy(), sizes)), pa.array(np.repeat(batch["part"].to_numpy(), sizes)),
             pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))], ["anchor", "part", "digest"])


def _sorted_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces arrive by anchor and part, after the digests their part shares with others. Returns the
    ranges of each piece's strings that repeat."""

    def ranges(pack: list[tuple], elsewhere: list[np.ndarray]) -> pa.RecordBatch:
        out: list[tuple] = []
        windows = repeated_windows([(data, n) for *_, n, data in pack], np.concatenate(elsewhere))
        for (anchor, _, piece, _, _), repeated in zip(pack, windows):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], repeated.view(np.int8), [0]))))
            out += [(anchor, piece, a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)],
                                          ["anchor", "piece", "first", "last"])

    pack: list[tuple] = []
    elsewhere: list[np.ndarray] = []
    size = 0
    for batch in batches:
        elsewhere.append(batch["shared"].flatten().to_numpy().view(np.uint64))
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "part", "piece", "copies", "data"))):
            if row[-1] is None:
                continue
            if size >= SHARD_BYTES and row[:2] != pack[-1][:2]:
                yield ranges(pack, elsewhere)
                # Digests of the next part may have come with the batch before.
                pack, elsewhere, size = [], elsewhere[-2:], 0
            pack.append(row)
            size += len(row[-1])
    if pack:
        yield ranges(pack, elsewhere)


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``row`` and ``spans`` (byte ranges, sorted, may overlap) of every text with repeated strings.
    ``rows`` has a number ``row`` for each text and the text."""
    owners = rows.mapInArrow(_anchor_rows, "row long, start int, owned int, anchor long, piece long")
    repeated = saved(owners.groupBy("anchor").agg(F.count("*").alias("n"), F.min("piece").alias("low"),
                                                  F.max("piece").alias("high"),
                                                  F.sum(F.col("owned") + PASSAGE_BYTES - 1).alias("bytes"))
                     .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ"),
                                            F.ceil(F.col("bytes") / PART_BYTES).alias("parts")), "anchors")
    owners = saved(owners.join(repeated, "anchor"), "anchored")
    alike, mixed = owners.where("not differ"), owners.where("differ").drop("differ")
    pieces = mixed.groupBy("anchor", "piece", "parts").agg(F.count("*").alias("copies"),
                                                           F.min(F.struct("row", "start", "owned")).alias("at"))
    texts = saved(pieces.join(rows, F.col("at.row") == F.col("row")).select(
        "anchor", F.pmod("piece", "parts").alias("part"), "parts", "piece", "copies",
        F.substring(F.col("text").cast("binary"), F.col("at.start") + 1, F.col("at.owned") + PASSAGE_BYTES - 1).alias("data")),
        "pieces")
    shared = (texts.where("parts > 1").select("anchor", "part", "data")
              .mapInArrow(_digests, "anchor long, part long, digest long")
              .groupBy("anchor", "digest").agg(F.collect_set("part").alias("parts")).where(F.size("parts") > 1)
              .select("anchor", F.explode("parts").alias("part"), "digest")
              .groupBy("anchor", "part").agg(F.collect_list("digest").alias("shared")))
    ranges = (texts.drop("parts").unionByName(shared, allowMissingColumns=True)
              .repartition("anchor", "part").sortWithinPartitions("anchor", "part", F.asc_nulls_first("piece"))
              .mapInArrow(_sorted_pieces, "anchor long, piece long, first int, last int"))
    spans = alike.select("row", "start", (F.col("start") + F.col("owned") + PASSAGE_BYTES - 1).alias("end")).unionAll(
        mixed.join(ranges, ["anchor", "piece"]).select(
            "row", (F.col("start") + F.col("first")).alias("start"),
            (F.col("start") + F.col("last") + PASSAGE_BYTES - 1).alias("end")))
    return spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The text without the spans, and the number of ranges cut."""
    kept, at, cuts = [], 0, 0
    for span in spans or []:
        if span["start"] > at or not cuts:
            kept.append(text[at:span["start"]])
            cuts += 1
        at = max(at, span["end"])
    return b"".join([*kept, text[at:]]), cuts


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_bytes(batch["text"])
        cuts = [cut(text, spans) for text, spans in zip(texts, batch["spans"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(map(len, texts), pa.int64()),
             pa.array([len(text) - len(kept) for text, (kept, _) in zip(texts, cuts)], pa.int64()),
             pa.array([n for _, n in cuts], pa.int64()),
             pa.array([hashlib.sha256(kept).hexdigest() for kept, _ in cuts], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch["spans"].to_pylist()
        texts = [text if not own else cut(text.encode(), own)[0].decode(errors="ignore")
                 for text, own in zip(batch["text"].to_pylist(), spans)]
        yield pa.RecordBatch.from_arrays([batch["document"], pa.array(texts, pa.string())], ["document", "text"])


def row_number() -> Column:
    """A number for a row, from its id and text: rows equal in both have equal spans, so they may share it."""
    return F.xxhash64("doc_id", "text").alias("row")


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, the bytes and ranges removed, and a digest of what is left.

    A string counts as repeated if it starts at two places, be they in one document or two; matches
    never cross documents. Null text is empty. Repeated rows are copies of each other.
    """
    spans = repeated_spans(documents.select(row_number(), "text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", row_number()).join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _report, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from their texts, all other columns unchanged. A character cut
    in part goes entirely. Texts may end up empty; null texts stay null."""
    spans = repeated_spans(documents.select(row_number(), "text"))
    rest = documents.select(others(documents), "text", row_number()).join(spans, "row", "left").select("document", "text", "spans")
    return restored(rest.mapInArrow(_remove, rest.drop("spans").schema), documents)


def repeat_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages in all documents of the tables folder."""
    return repeat_report(read_table(spark, folder, "documents"))
