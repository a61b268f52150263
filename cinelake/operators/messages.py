"""Decoding of feed messages, and checks of how the feed arrives.

A message value is the text of an object with the eight critic-review fields. Keys and
strings may be single- or double-quoted; the escapes are JSON's plus ``\\'``. A value that
is not valid UTF-8, is cut short, holds another escape (such as ``\\xa0``) or is junk is
undecodable: all eight fields become NULL, but the message keeps its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions import whole_number_part
from cinelake.schemas import CRITIC_FIELDS

# A field of the element that is put after each message, to see that the message ends where it should.
_END = "_end_of_message"

_MESSAGE_SCHEMA = T.ArrayType(T.StructType([T.StructField(name, T.StringType(), True) for name in (*CRITIC_FIELDS, _END)]))

# Parser options: single quotes allowed (which also admits the \' escape), every other
# extension off, and NULL for unparseable text instead of a failed job.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}


def _elements(text: Column) -> Column:
    # The parser ignores what follows a complete value. As the first of two list elements, the
    # message must end where its object does.
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"."}}]')), _MESSAGE_SCHEMA, _PARSE_OPTIONS)


def _complete(elements: Column) -> Column:
    return (F.size(elements) == 2) & F.get(elements, F.lit(0)).isNotNull() & F.get(elements, F.lit(1))[_END].isNotNull()


def _parsed(value: Column) -> tuple[Column, Column]:
    text = value.cast("string")
    elements = _elements(text)
    return F.get(elements, F.lit(0)), F.coalesce(F.is_valid_utf8(text) & _complete(elements), F.lit(False))


def decodable(value: Column) -> Column:
    """True when a message value decodes into a critic review."""
    return _parsed(value)[1]


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight critic-review fields and the record time of every message, copies included.

    ``review_score`` becomes the integer part of a decimal number, or NULL. Other fields
    stay text, with empty fields kept as ''. Columns named in ``keep`` are carried along.
    Works on a batch table and on a stream.
    """
    record, ok = _parsed(F.col("value"))
    fields = [F.when(ok, record[name]).alias(name) for name in CRITIC_FIELDS]
    decoded = messages.select(*fields, "timestamp", *keep)
    return decoded.withColumn("review_score", whole_number_part(F.col("review_score")))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value does not decode, with the value as text (bad bytes as U+FFFD)."""
    return messages.where(~decodable(F.col("value"))).select(
        "partition",
        "offset",
        "timestamp",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
    )


def _with_json_escapes(text: Column) -> Column:
    r"""``text`` with the escapes ``\xHH`` and ``\UHHHHHHHH`` written as JSON has them.

    A backslash that is itself escaped starts no escape. Characters beyond U+FFFF, which JSON escapes
    can't name singly, are put in as they are; U+0001, which no valid message holds, marks their places.
    """
    start = r"(?<!\\)((?:\\\\)*)\\"
    short = F.regexp_replace(text, start + "x([0-9a-fA-F]{2})", r"$1\\u00$2")
    short = F.regexp_replace(short, start + "U0000([0-9a-fA-F]{4})", r"$1\\u$2")
    parts = F.split(F.regexp_replace(short, start + "U(000[1-9a-fA-F][0-9a-fA-F]{4}|0010[0-9a-fA-F]{4})", "$1\x01$2"), "\x01")
    return F.array_join(F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(
        F.concat(F.decode(F.unhex(F.substring(part, 1, 8)), "UTF-32"), F.substr(part, F.lit(9))))), "")


def _review_texts(messages: DataFrame, text: Column, *keep: str) -> DataFrame:
    """The eight fields as text, nothing changed, of the messages whose ``text`` decodes."""
    # Each text is parsed once: what it gives is named inside the expression, then unfolded to a row or none.
    review = F.transform(F.array(_elements(text)), lambda elements: F.when(_complete(elements), F.slice(elements, 1, 1)))
    return messages.where(F.is_valid_utf8(F.col("value").cast("string"))).select(*keep, F.inline(F.get(review, F.lit(0)))).drop(_END)


def recover_rejected_messages(messages: DataFrame) -> DataFrame:
    r"""Reviews in messages that do not decode only because they hold ``\xHH`` or ``\UHHHHHHHH`` escapes.

    Fields are text, with escapes resolved and nothing else changed. Messages that decode anyway, cut
    or junk text and bytes that aren't UTF-8 give no row.
    """
    text = F.col("value").cast("string")
    escaped = messages.where(text.rlike(r"\\[xU]") & ~F.contains(text, F.lit("\x01")))
    rejected = escaped.where(~decodable(F.col("value")))
    return _review_texts(rejected, _with_json_escapes(text), "partition", "offset", "timestamp")


def merge_feed_into_history(critic_reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """Each distinct review of the history and the feed once, with how often either holds it.

    Messages count if they decode or can be recovered. Empty fields are null; reviews are the same if
    all eight fields are. Copies are counted before they are shuffled.
    """
    feed = _review_texts(messages, F.col("value").cast("string")).unionByName(
        recover_rejected_messages(messages).select(*CRITIC_FIELDS))
    fields = [F.nullif(F.col(name), F.lit("")).alias(name) for name in CRITIC_FIELDS]
    both = critic_reviews.select(*fields, F.lit(1).alias("old"), F.lit(0).alias("new")).unionAll(
        feed.select(*fields, F.lit(0), F.lit(1)))
    return both.groupBy(*CRITIC_FIELDS).agg(F.sum("old").alias("history_copies"), F.sum("new").alias("feed_copies"))


def unusable_messages(messages: DataFrame) -> DataFrame:
    """Messages that neither decode nor can be recovered, with the value as text."""
    recovered = recover_rejected_messages(messages).select("partition", "offset")
    return undecodable_messages(messages).join(recovered, ["partition", "offset"], "left_anti")


def trending_titles(decoded: DataFrame, catalog: DataFrame, top: int = 10) -> DataFrame:
    """Per clock hour (UTC) the ``top`` movies with the most reviews, beside their count an hour earlier.

    ``decoded`` holds each message once. Ties are ordered by link. A link that the catalog lacks has no
    title; of several titles the first in code point order counts.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    counts = decoded.where("rotten_tomatoes_link != ''").groupBy(hour.alias("hour"), "rotten_tomatoes_link").agg(
        F.count(F.lit(1)).alias("review_count"))
    before = counts.select((F.col("hour") + 1).alias("hour"), "rotten_tomatoes_link", F.col("review_count").alias("previous"))
    order = Window.partitionBy("hour").orderBy(F.desc("review_count"), "rotten_tomatoes_link")
    titles = catalog.groupBy("rotten_tomatoes_link").agg(F.min("movie_title").alias("movie_title"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (ranked.join(before, ["hour", "rotten_tomatoes_link"], "left").join(titles, "rotten_tomatoes_link", "left")
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "rank", "rotten_tomatoes_link", "movie_title",
                    "review_count", F.coalesce("previous", F.lit(0)).alias("previous_hour_reviews")))


# Offsets per block in the lateness scan. A block's messages share one task, so the
# block size, not the size of a topic partition, bounds the work any task does.
OFFSET_BLOCK = 100_000


def late_message_report(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: messages, late messages and the largest lateness in seconds.

    A message is late when an earlier offset of its partition carries a later timestamp.
    The running maximum over offsets is computed in two levels: each block of ``block``
    consecutive offsets gets the latest timestamp of all blocks before it (a small table
    of one row per block), and inside a block a window finishes the scan. No task ever
    holds more than one block, even when a partition holds a third of the feed.
    """
    seconds = F.col("timestamp").cast("double")
    rows = messages.select(
        "partition", "offset", seconds.alias("t"), F.floor(F.col("offset") / block).alias("block")
    )
    block_latest = rows.groupBy("partition", "block").agg(F.max("t").alias("block_max"))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks = block_latest.select(
        "partition", "block", F.max("block_max").over(before).alias("prior_max")
    )
    inside = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = rows.join(prior_blocks, ["partition", "block"], "inner").select(
        "partition",
        "t",
        F.greatest(F.col("prior_max"), F.max("t").over(inside)).alias("earlier_max"),
    )
    lateness = F.when(F.col("t") < F.col("earlier_max"), F.col("earlier_max") - F.col("t"))
    return scanned.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(lateness).alias("late_messages"),
        F.coalesce(F.max(lateness), F.lit(0.0)).alias("max_lateness_seconds"),
    )


# Steps into which a feed's history is cut to compare its topic partitions.
PROGRESS_STEPS = 1000


def watermark_delay(history: DataFrame, minimum_seconds: int = 60) -> str:
    """A watermark delay that loses no message which arrives as those of ``history`` did, as Spark
    interval text: whole minutes, at least ``minimum_seconds``.

    A stream has one watermark over all topic partitions, so a message is as late as it stands behind the
    newest one read from any of them. Partitions are taken to be read at the same pace: each is cut into
    ``PROGRESS_STEPS`` offset ranges, and a range's oldest message is compared with the newest one
    that any partition holds up to that range.
    """
    seconds = F.col("timestamp").cast("double")
    ends = history.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    place = (F.col("offset") - F.col("low")) / (F.col("high") - F.col("low") + 1)
    steps = (history.select("partition", "offset", seconds.alias("t")).join(ends, "partition")
             .groupBy(F.floor(place * PROGRESS_STEPS).alias("step"))
             .agg(F.min("t").alias("oldest"), F.max("t").alias("newest")))
    # One row per step, however long the history is.
    newest = F.max("newest").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    largest = steps.select((newest - F.col("oldest")).alias("behind")).agg(F.max("behind")).first()[0] or 0.0
    seconds = max(minimum_seconds, 60 * math.ceil(largest / 60))
    return f"{seconds} seconds"
