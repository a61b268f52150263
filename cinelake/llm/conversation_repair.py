"""Repair conversations whose turns are missing, doubled, empty, cut off or said by the wrong side.

A conversation should be turns of user and assistant in turn, after at most one system turn. The cheapest
edits that make it so are found by iterative-deepening A*: a depth-first search that tries edits in
alphabetical order under a cost bound, which rises until some path gets through. States that failed with
as much left to spend are not entered again. The first path through is the answer.

The search sees one letter per turn, so texts stay spread over all tasks however long a conversation is.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import numbered, saved

EDITS = "DIKR"  # delete, insert, keep, rerole: tried in this order
DELETE, INSERT, KEEP, REROLE = range(4)
COSTS = [3, 2, 0, 2]
TRUNCATED_COST = 1  # of a cut-off turn that stays

WHITE_SPACE = " \t\n\x0b\x0c\r"

# What the repaired conversation said last, and what it says next if a turn is inserted or given a new role.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
ACCEPTING = (START, ASSISTANT)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

# A turn's letter is its role's initial (x for any other), a capital if the turn is cut off; a blank or
# duplicate turn, which must go, is b or d.
LETTERS = "suaxSUAXbd"
END = "."

PIECE_TURNS = 4096  # turns whose letters are put in order at once
BATCH_EDITS = 1 << 16

SEARCHED = pa.schema([("name", pa.string()), ("place", pa.int64()), ("step", pa.int64()), ("edit", pa.string()),
                      ("letter", pa.string()), ("new_role", pa.string())])


def possible_edits(letter: str, state: int) -> list[tuple[int, int] | None]:
    """For each edit its cost and the next state, or None where it can't be made."""
    extra = TRUNCATED_COST if letter.isupper() else 0
    speaker = SPEAKERS.get(letter.lower())
    may_speak = speaker == NEXT[state] or (speaker == SYSTEM and state == START)
    return [(COSTS[DELETE], state) if letter != END else None,
            (COSTS[INSERT], NEXT[state]),
            (COSTS[KEEP] + extra, speaker) if may_speak else None,
            (COSTS[REROLE] + extra, NEXT[state]) if letter not in (END, "b", "d") else None]


MOVES = {letter: [possible_edits(letter, state) for state in range(4)] for letter in LETTERS + END}


def least_costs(letters: str) -> array:
    """Lower bounds that guide the search: what the turns from each one on cost from each state, if a
    conversation might also stop after a user's or a system turn."""
    costs = array("q", bytes(32 * (len(letters) + 1)))
    after = [0, 0, 0, 0]
    for i in range(len(letters) - 1, -1, -1):
        own = [min(move[0] + after[move[1]] for edit, move in enumerate(moves) if move and edit != INSERT)
               for moves in MOVES[letters[i]]]
        after = [min(own[state], COSTS[INSERT] + own[NEXT[state]]) for state in range(4)]
        costs[4 * i:4 * i + 4] = array("q", after)
    return costs


def first_path(letters: str, least: array, failed: dict[int, int], bound: int) -> str | None:
    """The alphabetically first edits that repair the conversation for at most ``bound``, if any do.

    ``failed`` keeps, by turn and state, the most that was left to spend where no way led on.
    """
    letters += END
    trail = bytearray()  # of each edit on the path: the edit and the state before it
    at, state, left, edit = 0, START, bound, DELETE
    while at < len(letters) - 1 or state not in ACCEPTING:
        moves = MOVES[letters[at]][state]
        while edit < len(EDITS):
            if moves[edit]:
                cost, to = moves[edit]
                place = 4 * (at + (edit != INSERT)) + to
                if max(least[place], failed.get(place, -1) + 1) <= left - cost:
                    break
            edit += 1
        if edit < len(EDITS):
            trail.append(4 * edit + state)
            at, state, left, edit = place // 4, to, left - cost, DELETE
            continue
        failed[4 * at + state] = left
        if not trail:
            return None
        edit, state = divmod(trail.pop(), 4)
        at -= edit != INSERT
        left += MOVES[letters[at]][state][edit][0]
        edit += 1
    return "".join(EDITS[step // 4] for step in trail)


def cheapest_edits(letters: str) -> str:
    """The initials of the cheapest edits that repair a conversation; of several, the first in alphabetical order."""
    least = least_costs(letters)
    failed: dict[int, int] = {}
    bound = least[START]
    while (edits := first_path(letters, least, failed, bound)) is None:
        bound += 1
    return edits


def edit_table(letters: str, edits: str) -> dict[str, np.ndarray]:
    """One entry per edit: the turn it stands at (an insertion: the turn it precedes), its order, initial, the
    turn's letter, and who speaks where the edit decides that."""
    edit = np.frombuffer(edits.encode(), np.uint8)
    used, speaks, keeps = edit != ord("I"), edit != ord("D"), edit == ord("K")
    place = np.cumsum(used) - used
    letter = np.where(used, np.frombuffer(f"{letters}.".encode(), np.uint8)[place], ord(END)).astype(np.uint8)
    # Turns that speak alternate, after a system turn if the first one kept is that.
    system = int(speaks.any() and keeps[speaks][0] and chr(letter[speaks][0]) in "sS")
    role = np.where((np.cumsum(speaks) - system) % 2, "user", "assistant").astype(object)
    role[~speaks | keeps] = None
    return {"place": place, "step": np.arange(len(edit)), "edit": edit.view("S1").astype(str),
            "letter": letter.view("S1").astype(str), "new_role": role}


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits_for = lru_cache(1 << 14)(cheapest_edits)  # many short conversations have the same letters
    for batch in batches:
        names, tables, waiting = [], [], 0
        rows = list(zip(batch["name"].to_pylist(), batch["letters"].to_pylist()))
        for i, (name, letters) in enumerate(rows):
            tables.append(edit_table(letters, edits_for(letters)))
            names.append(np.full(len(tables[-1]["step"]), name, object))
            waiting += len(names[-1])
            if waiting < BATCH_EDITS and i < len(rows) - 1:
                continue
            columns = {"name": np.concatenate(names)} | {key: np.concatenate([t[key] for t in tables]) for key in tables[0]}
            for start in range(0, waiting, BATCH_EDITS):
                some = {key: column[start:start + BATCH_EDITS] for key, column in columns.items()}
                yield pa.RecordBatch.from_pydict(some, SEARCHED)
            names, tables, waiting = [], [], 0


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn and the edit made to it, and the turns inserted.

    Returns conv_id, ``step`` (the edits' order), ``edit`` (D, I, K or R: deleted, inserted, kept, given
    another role), ``role`` and ``text`` of the repaired turn (of a deleted one: what it was), and of
    the original turn ``turn``, ``old_role`` and ``fault``: blank, duplicate (of an earlier turn's role
    and text), truncated (no full stop, exclamation or question mark at the end) or null. The repaired
    conversation is all but the deleted turns, in order of ``step``.

    Turns stand in ascending ``turn``, nulls first, then by role and the first 100 characters of their text
    (after that by its digest). Null role or text is empty text. A null conv_id is a conversation of its own.
    Other columns are ignored; an empty table gives no rows.
    """
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("name"),
    ).withColumns({"head": F.substring("text", 1, 100), "digest": F.sha2("text", 256), "last": F.right(trimmed, F.lit(1)),
                   "copy": F.monotonically_increasing_id()})  # spreads copies of one turn over several tasks
    turns = saved(numbered(turns, "name", ["turn", "role", "head", "digest", "copy"]), "turns")

    # A turn is a duplicate unless it is the first of its role and text.
    first = turns.groupBy("name", "role", "digest").agg(F.min("place").alias("place")).select(
        "name", "place", F.lit(True).alias("is_first"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*SPEAKERS), initial).otherwise("x")
    letter = (F.when(F.col("last") == "", "b").when(F.col("is_first").isNull(), "d")
              .when(F.col("last").isin(".", "!", "?"), known).otherwise(F.upper(known)))
    lettered = turns.select("name", "place", "role", "last").join(first, ["name", "place"], "left").select(
        "name", "place", F.floor(F.col("place") / PIECE_TURNS).alias("piece"), letter.alias("letters"))

    def joined(rows: DataFrame, order: str, *group: str) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct(order, "letters")))
        return rows.groupBy(*group).agg(F.array_join(parts["letters"], "").alias("letters"))

    edits = joined(joined(lettered, "place", "name", "piece"), "piece", "name").mapInArrow(
        _search, "name string, place long, step long, edit string, letter string, new_role string")
    fault = (F.when(F.col("letter") == "b", "blank").when(F.col("letter") == "d", "duplicate")
             .when(F.col("letter").isin("S", "U", "A", "X"), "truncated"))
    id_type = conversations.schema["conv_id"].dataType
    own = {name: F.when(F.col("edit") != "I", F.col(name)) for name in ("turn", "role", "text")}
    return edits.join(turns.select("name", "place", "turn", "role", "text"), ["name", "place"], "left").select(
        F.when(F.col("name") != "", F.substr("name", F.lit(2)).cast(id_type)).alias("conv_id"), "step", "edit",
        F.coalesce("new_role", own["role"]).alias("role"), F.coalesce(own["text"], F.lit("")).alias("text"),
        own["turn"].alias("turn"), own["role"].alias("old_role"), fault.alias("fault"))


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


class Report:
    """What was wrong with one conversation and how it was repaired, gathered edit by edit."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns: list[int] = []  # first, last and number of different ones
        self.illegal = self.cost = 0
        self.said_by: str | None = None
        self.edits: list[str] = []
        self.text = hashlib.sha256()
        self.lines = 0

    def add(self, edit: str, role: str, text: str, turn: int | None, old_role: str | None, fault: str | None) -> None:
        self.edits.append(edit)
        self.cost += COSTS[EDITS.index(edit)]
        if edit != "D":
            self.cost += TRUNCATED_COST if fault == "truncated" else 0
            self.text.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.said_by is not None:
            self.illegal += self.said_by[:1] + old_role[:1] not in ("su", "ua", "au")
        self.said_by = old_role
        if turn is not None:
            first, last, different = self.turns or (turn, None, 0)
            self.turns = [first, turn, different + (turn != last)]

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.text.hexdigest()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits arrive by conversation and in order; a conversation may go on in the next batch."""
    current, report, kind = None, Report(), pa.int64()

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        types = [kind] + [pa.int64()] * 6 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], own) for i, own in enumerate(types)],
                                          ["conv_id", *REPORT])

    for batch in batches:
        rows = []
        kind = batch["conv_id"].type
        for conversation, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if current != (conversation,):
                if current:
                    rows.append((*current, *report.row()))
                current, report = (conversation,), Report()
            report.add(*edit)
        yield finished(rows)
    if current:
        yield finished([(*current, *report.row())])


def repair_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of ``conversations``: its faults, the repair's cost, its edits' initials, and a
    digest of the repaired turns (``role:text``, one a line).

    ``gaps`` counts missing turn numbers between the first and the last, ``illegal`` neighbours that may not
    follow each other. A conversation without turns in ``repaired`` has zeros and an empty repair. Turns are
    read one by one in order, so a long conversation takes no more memory than its edits' initials.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    ordered = repaired.select("conv_id", "step", "edit", "role", "text", "turn", "old_role", "fault").repartition(
        "conv_id").sortWithinPartitions("conv_id", "step").drop("step")
    counts = ", ".join(f"{name} long" for name in REPORT[:6])
    found = ordered.mapInArrow(_report, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    empty = dict(zip(REPORT, Report().row()))
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(empty[name])).alias(name) for name in REPORT])
