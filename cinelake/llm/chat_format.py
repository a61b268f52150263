"""Render conversations as training text that can be read back exactly.

Grammar of the text::

    conversation = turn*
    turn         = "### " role ": " text "</turn>\\n"
    role, text   = (any character | "\\\\" any character)*

A control string standing in a role or text without a backslash before it is structure. Each
turn is rendered plainly first and read back with the grammar's parser; while the result differs
from the source, one more kind of control string is escaped. Most turns need no escape at all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import read_table

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"
ESCAPES = ["\\", TURN_START, TURN_END, ROLE_END]
TOKEN = re.compile(r"\\(.)|### |</turn>|: ", re.DOTALL)

#: Characters after which a long conversation continues in a further row.
PART_CHARS = 1 << 20


def read_field(text: str, at: int, end: str) -> tuple[str, int]:
    """The unescaped field starting at ``at`` and the position after its ``end`` mark."""
    pieces = []
    start = at
    while token := TOKEN.search(text, at):
        at = token.end()
        if token[1] is not None:
            pieces += text[start:token.start()], token[1]
            start = at
        elif token[0] == end:
            return "".join(pieces) + text[start:token.start()], at
        elif token[0] != ROLE_END:
            break
    raise ValueError(f"no {end!r} ends the field at {start}")


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn; ValueError if ``text`` does not follow the grammar."""
    at = 0
    while at < len(text):
        if not text.startswith(TURN_START, at):
            raise ValueError(f"no turn starts at {at}")
        role, at = read_field(text, at + len(TURN_START), ROLE_END)
        body, at = read_field(text, at, TURN_END)
        if text[at:at + 1] != "\n":
            raise ValueError(f"the turn ending at {at} lacks its line end")
        at += 1
        yield role, body


def escape(text: str, marks: list[str]) -> str:
    return re.sub("|".join(map(re.escape, marks)), r"\\\g<0>", text) if marks else text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn's text, and where its body starts and ends in it."""
    for kinds in range(len(ESCAPES) + 1):
        marks = ESCAPES[:kinds]
        head = TURN_START + escape(role, marks) + ROLE_END
        body = escape(text, marks)
        turn = f"{head}{body}{TURN_END}\n"
        try:
            if list(parse_turns(turn)) == [(role, text)]:
                return turn, len(head), len(head) + len(body)
        except ValueError:
            continue
    raise AssertionError("a fully escaped turn reads back as itself")


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles = [role or "" for role in batch["role"].to_pylist()]
        turns = [render_turn(role, text or "") for role, text in zip(roles, batch["text"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["turn"], pa.array([t[0] for t in turns], pa.string()),
             pa.array([t[1] if role == "assistant" else None for role, t in zip(roles, turns)], pa.int64()),
             pa.array([t[2] if role == "assistant" else None for role, t in zip(roles, turns)], pa.int64())],
            ["conv_id", "turn", "rendered", "body_start", "body_end"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a conversation's turns, which arrive in order, into rows of bounded length."""
    done: dict[str, list] = {"conv_id": [], "part": [], "formatted": [], "loss_spans": []}
    kind = pa.int64()
    current, part, pieces, spans, length = None, 0, [], [], 0

    def close() -> None:
        if pieces:
            for key, value in zip(done, (current[0], part, "".join(pieces), list(spans))):
                done[key].append(value)

    def flush() -> pa.RecordBatch:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        out = pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(done.values(), (kind, pa.int32(), pa.string(), span))], list(done))
        for values in done.values():
            values.clear()
        return out

    for batch in batches:
        kind = batch["conv_id"].type
        for conv, turn, start, end in zip(*(batch[c].to_pylist() for c in
                                            ("conv_id", "rendered", "body_start", "body_end"))):
            if current != (conv,) or length >= PART_CHARS:
                close()
                part = part + 1 if current == (conv,) else 0
                current, pieces, spans, length = (conv,), [], [], 0
            if start is not None:
                spans.append({"start": length + start, "end": length + end})
            pieces.append(turn)
            length += len(turn)
        yield flush()
    close()
    if done["part"]:
        yield flush()


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per conversation, its turns in ascending ``turn``.

    Returns conv_id, part, formatted and loss_spans (character ranges of ``formatted`` that hold
    assistant text). A conversation of over ``PART_CHARS`` characters goes on in further parts,
    cut between turns, so no row grows without bound; all parts of a conversation are consecutive
    rows of one partition.

    Null role or text is empty text. Null turns come first; equal turns are ordered by their
    rendered text; repeated rows are repeated turns. A null conv_id is a conversation of its own.
    Other columns are ignored.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    turn_type = conversations.schema["turn"].dataType.simpleString()
    turns = conversations.select("conv_id", "turn", "role", "text").mapInArrow(_render,
                        f"conv_id {id_type}, turn {turn_type}, rendered string, body_start long, body_end long")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
    return ordered.mapInArrow(_pack, f"conv_id {id_type}, part int, formatted string, "
                                       "loss_spans array<struct<start: long, end: long>>")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, kind = None, pa.int64()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    rows: list[tuple] = []

    def close() -> None:
        if current:
            rows.append((current[0], n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

    def flush() -> pa.RecordBatch:
        types = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        out = pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)
        rows.clear()
        return out

    n_turns = loss_chars = chars = 0
    turns = loss = hashlib.sha256()
    for batch in batches:
        kind = batch["conv_id"].type
        for conv, text, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
            if current != (conv,):
                close()
                current, n_turns, loss_chars, chars = (conv,), 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for role, body in parse_turns(text):
                n_turns += 1
                turns.update(f"{role}\n{body}\n".encode())
            for span in spans:
                body = unescape(text[span["start"]:span["end"]])
                loss_chars += len(body)
                loss.update(body.encode())
            chars += len(text)
        yield flush()
    close()
    if rows:
        yield flush()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back with the parser: per conversation its turns, a digest of
    all roles and texts, the text under the loss mask and its digest, and the formatted length.

    ``formatted`` must come straight from :func:`format_conversations`, whose row order it uses."""
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(_read_back, f"conv_id {id_type}, n_turns long, turns_sha256 string, "
                                              "loss_chars long, loss_sha256 string, formatted_chars long")


def format_conversation_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the tables folder formatted, and read back as digests."""
    return conversation_digests(format_conversations(read_table(spark, folder, "conversations")))
