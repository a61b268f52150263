"""Find and cut benchmark passages out of training documents.

Benchmark items are read into a generalised suffix automaton over normalised words. Streaming a
document's words through it gives, at every word, the longest run ending there that some item
contains. A run of ``WINDOW_WORDS`` words (the length limit), or a shorter item found whole (full
coverage), counts as leaked, and every word in it is hit.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.llm.common import others, read_table, restored, saved, text_bytes

WINDOW_WORDS = 10

#: Benchmark words held by one automaton (about 200 MB); a larger benchmark is scanned in parts.
AUTOMATON_WORDS = 200_000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of a text, letters A-Z lower-cased."""
    return text.translate(TO_WORDS).split()


class ItemAutomaton:
    """Suffix automaton of all items' word sequences.

    A state stands for the runs of words that end at the same places of the items; ``link`` leads to
    the longest shorter run that ends at more places."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = [(item, words, self._add_item(words)) for item, words in items if words]
        # Per state: items that contain its run of WINDOW_WORDS words, and shorter items it equals.
        windows: dict[int, set[str]] = {}
        whole: dict[int, dict[int, set[str]]] = {}
        for item, words, states in ends:
            if len(words) < WINDOW_WORDS:
                whole.setdefault(self._holding(states[-1], len(words)), {}).setdefault(len(words), set()).add(item)
            for state in states[WINDOW_WORDS - 1:]:
                windows.setdefault(self._holding(state, WINDOW_WORDS), set()).add(item)
        self.found: list[list[tuple[int, set[str]]]] = [[]] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            own = list(whole.get(state, {}).items())
            if state in windows:
                own.append((WINDOW_WORDS, windows[state]))
            inherited = self.found[self.link[state]]
            self.found[state] = own + inherited if own else inherited

    def _new_state(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the run of ``state`` plus ``word`` alone, parted from longer runs if need be."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._new_state(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = part
            state = self.link[state]
        return part

    def _add_item(self, words: list[bytes]) -> list[int]:
        """Extend the automaton by one item; the state after each of its words."""
        last, states = 0, []
        for word in words:
            if word in self.step[last]:
                last = self._split(last, word)
            else:
                new, state = self._new_state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.step[state]:
                    self.step[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            states.append(last)
        # A later item may split a state; the states of whole prefixes stay valid.
        return states

    def _holding(self, state: int, length: int) -> int:
        """The state whose runs include the last ``length`` words of this state's runs."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges that items leaked into, and those items."""
        step, link, length, found = self.step, self.link, self.length, self.found
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = run = 0
        for at, word in enumerate(words, 1):
            target = step[state].get(word)
            while target is None and state:
                state = link[state]
                run = length[state]
                target = step[state].get(word)
            if target is None:
                continue
            state = target
            run += 1
            if found[state]:
                longest = 0
                for size, whose in found[state]:
                    if size <= run:
                        longest = max(longest, size)
                        items |= whose
                if longest:
                    start = at - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        return spans, items


def _scan(items: list[tuple[str, bytes]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton([(item, words_of(text)) for item, text in items])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = [words_of(text) for text in text_bytes(batch["text"])]
            leaks = [automaton.scan(words) for words in texts]
            added = {"n_words": pa.array(map(len, texts), pa.int64()),
                     "hit_words": pa.array([[{"start": a, "end": b} for a, b in spans] for spans, _ in leaks], span),
                     "hit_items": pa.array([sorted(found) for _, found in leaks], pa.list_(pa.string()))}
            kept = [name for name in batch.schema.names if name not in added]
            if "hit_items" in batch.schema.names:  # an earlier part of the benchmark has been scanned
                added["hit_words"] = pa.array([_union(a, b) for a, b in zip(
                    batch["hit_words"].to_pylist(), added["hit_words"].to_pylist())], span)
                added["hit_items"] = pa.array([sorted({*a, *b}) for a, b in zip(
                    batch["hit_items"].to_pylist(), added["hit_items"].to_pylist())], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch[n] for n in kept] + list(added.values()), kept + list(added))

    return scan


def _union(a: list[dict], b: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in sorted(a + b, key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    return merged


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with n_words, hit_words (merged ranges of word positions) and hit_items (ids of
    the items leaked into it, as sorted strings).

    ``documents`` needs a text and may have any columns but these three; ``benchmark`` has item_id
    and text. A null text has no words; an item without words leaks nowhere; repeated items count
    once; a null item_id is the empty string. The benchmark is sent to the tasks in parts of about
    ``AUTOMATON_WORDS`` words; with more than one part, all documents are scanned once per part.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // (5 * AUTOMATON_WORDS)
    found = "n_words long, hit_words array<struct<start: long, end: long>>, hit_items array<string>"
    schema = StructType(documents.schema.fields + StructType.fromDDL(found).fields)
    marked = documents
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        marked = marked.mapInArrow(_scan([(r.item_id, r.text.encode()) for r in own]), schema)
        if part + 1 < parts:
            marked = saved(marked, "leaks")
    return marked


def leak_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, how many are hit, and the number and a digest of the items found."""
    marked = find_leaks(documents.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for row, spans in enumerate(batch["hit_words"].to_pylist()):
            if not spans:
                continue
            data = texts[row].encode()
            places = [m.span() for m in WORD.finditer(data.translate(TO_WORDS))]
            kept, at = [], 0
            for span in spans:
                kept.append(data[at:places[span["start"]][0]])
                at = places[span["end"] - 1][1]
            texts[row] = b"".join([*kept, data[at:]]).decode()
        yield pa.RecordBatch.from_arrays([batch["document"], pa.array(texts, pa.string())], ["document", "text"])


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with the leaked words, and what stands between them, cut from their texts. All
    rows and columns stay; only texts with leaks change."""
    rows = documents.select(others(documents), "text")
    return restored(find_leaks(rows, benchmark).drop("n_words", "hit_items").mapInArrow(_cut, rows.schema), documents)


def leak_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark leaks in all documents of the tables folder."""
    return leak_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
