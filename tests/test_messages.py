"""Decoding feed messages, exposing undecodable ones, and measuring lateness."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cinelake.operators import messages
from cinelake.schemas import CRITIC_FIELDS, CRITIC_MESSAGES
from tests.conftest import assert_same_rows

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)


def envelope(spark, values, step_seconds=1):
    rows = [(None, v, "critic-reviews", 0, i, T0 + timedelta(seconds=i * step_seconds), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CRITIC_MESSAGES)


def python_literal(**fields) -> bytes:
    """A message body written the way a Python dict prints."""
    body = {name: fields.get(name, "") for name in CRITIC_FIELDS}
    return str(body).encode("utf-8")


def test_scores_become_whole_numbers(spark):
    scores = ["4", "3.5", "-2.9", "3/5", "B+", ""]
    df = envelope(spark, [python_literal(review_score=s, critic_name="c") for s in scores])
    decoded = messages.decode_messages(df).collect()
    assert [r.review_score for r in decoded] == [4, 3, -2, None, None, None]
    assert [r.critic_name for r in decoded] == ["c"] * 6


def test_quotes_escapes_and_junk(spark):
    # Made-up message bodies: valid single- and double-quoted forms, then broken ones.
    values = [
        python_literal(review_content="it's \"fine\"", critic_name="Zoë"),
        json.dumps({"critic_name": "Ann", "review_type": "Fresh"}).encode(),
        b"{'critic_name': 'x\\xa0y', 'review_type': 'Fresh'}",
        b"{'critic_name': 'cut short', 'review_ty",
        b"H\xeb_^\x9a&\xb3n",
        b"{'critic_name': 'bad \xff byte', 'review_type': 'Fresh'}",
        b"",
    ]
    df = envelope(spark, values)
    decoded = messages.decode_messages(df).collect()
    assert len(decoded) == len(values)
    assert decoded[0].review_content == "it's \"fine\"" and decoded[0].critic_name == "Zoë"
    assert decoded[1].critic_name == "Ann" and decoded[1].review_type == "Fresh" and decoded[1].top_critic is None
    for row in decoded[2:]:
        assert all(row[name] is None for name in CRITIC_FIELDS)
        assert row.timestamp is not None
    bad = messages.undecodable_messages(df).orderBy("offset").collect()
    assert [r.offset for r in bad] == [2, 3, 4, 5, 6]
    assert [r.value_text for r in bad] == [v.decode("utf-8", errors="replace") for v in values[2:]]


def test_empty_fields_stay_empty(spark):
    decoded = messages.decode_messages(envelope(spark, [python_literal(publisher_name="")])).collect()[0]
    assert decoded.publisher_name == "" and decoded.review_score is None


def brute_force_lateness(rows):
    """Per partition, scan messages in offset order keeping the latest timestamp seen."""
    out = {}
    for partition in sorted({r["partition"] for r in rows}):
        ordered = sorted((r for r in rows if r["partition"] == partition), key=lambda r: r["offset"])
        latest, late, worst = None, 0, 0.0
        for r in ordered:
            t = r["timestamp"].timestamp()
            if latest is not None and t < latest:
                late += 1
                worst = max(worst, latest - t)
            latest = t if latest is None else max(latest, t)
        out[partition] = (partition, len(ordered), late, worst)
    return list(out.values())


def test_lateness_matches_a_sequential_scan(spark, odd):
    table = pq.read_table(f"{odd}/critic_messages.parquet", columns=["partition", "offset", "timestamp"]).to_pylist()
    expected = brute_force_lateness(table)
    df = spark.read.parquet(f"{odd}/critic_messages.parquet")
    for block in (7, 100_000):
        assert_same_rows(messages.late_message_report(df, block=block).collect(), expected)


def test_lateness_of_hand_built_feed(spark):
    seconds = [0, 10, 5, 30, 20, 31, 1]
    rows = [(None, b"{}", "t", 1, i, T0 + timedelta(seconds=s), 0) for i, s in enumerate(seconds)]
    rows.append((None, b"{}", "t", 2, 0, T0, 0))
    df = spark.createDataFrame(rows, CRITIC_MESSAGES)
    report = messages.late_message_report(df, block=2).orderBy("partition").collect()
    assert [tuple(r) for r in report] == [(1, 7, 3, 30.0), (2, 1, 0, 0.0)]


def test_undecodable_text_matches_utf8_replacement_on_whole_table(spark, odd):
    path = f"{odd}/critic_messages.parquet"
    got = {(r.partition, r.offset): r.value_text for r in messages.undecodable_messages(spark.read.parquet(path)).collect()}
    assert got
    values = {(r["partition"], r["offset"]): r["value"] for r in pq.read_table(path).to_pylist()}
    for key, text in got.items():
        assert text == values[key].decode("utf-8", errors="replace")
    decoded = messages.decode_messages(spark.read.parquet(path))
    assert decoded.count() == len(values)
    assert decoded.where(F.col("rotten_tomatoes_link").isNull()).count() == len(got)


def test_text_after_the_object_is_junk(spark):
    # Made-up message bodies: one complete object followed by something else.
    whole = b"{'critic_name': 'a'}"
    values = [whole, b" " + whole + b"\n", whole + b" junk", whole + whole, whole + b"] junk", b"[" + whole + b"]",
              whole + b",{}", whole + b",{}]", b"", b"null", b"7"]
    names = [row.critic_name for row in messages.decode_messages(envelope(spark, values)).collect()]
    assert names == ["a", "a"] + [None] * 9


def feed_of(spark, times):
    """A feed whose topic partitions hold records created at the given seconds, in order."""
    rows = [(None, b"x", "critic-reviews", partition, offset, T0 + timedelta(seconds=t), 0)
            for partition, own in enumerate(times) for offset, t in enumerate(own)]
    return spark.createDataFrame(rows, CRITIC_MESSAGES)


def test_watermark_delay_covers_late_records_and_partitions_that_lag(spark):
    even = list(range(0, 3000, 10))
    assert messages.watermark_delay(feed_of(spark, [even, even])) == "60 seconds"
    late = even[:200] + [1000] + even[200:]
    assert messages.watermark_delay(feed_of(spark, [late])) == "1020 seconds"
    lagging = [t + 7200 for t in even]
    assert messages.watermark_delay(feed_of(spark, [even, lagging])) == "7200 seconds"
    assert messages.watermark_delay(feed_of(spark, [even]), 21600) == "21600 seconds"
    assert messages.watermark_delay(feed_of(spark, [[]])) == "60 seconds"
