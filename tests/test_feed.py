"""Publishing critic reviews as messages: an exact round trip through JSON, and decoding back."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from cinelake import jobs
from cinelake.operators import messages
from cinelake.schemas import CRITIC_FIELDS
from cinelake.sources.feed import publish_message_files, read_message_files
from tests.conftest import assert_same_rows


def test_published_messages_parse_back_to_the_rows(spark, odd):
    published = [json.loads(r.value) for r in jobs.publish_critic_feed(spark, odd).collect()]
    assert all(sorted(body) == sorted(CRITIC_FIELDS) for body in published)
    rows = pq.read_table(f"{odd}/critic_reviews.parquet").to_pylist()
    expected = [tuple("" if row[f] is None else row[f] for f in CRITIC_FIELDS) for row in rows]
    assert_same_rows([tuple(body[f] for f in CRITIC_FIELDS) for body in published], expected)


def test_published_files_feed_the_live_decoder(spark, odd, scratch):
    reviews = spark.read.parquet(f"{odd}/critic_reviews.parquet")
    publish_message_files(reviews, f"{scratch}/feed")
    landed = spark.read.parquet(f"{scratch}/feed")
    assert landed.where("timestamp IS NULL").count() == 0
    decoded = messages.decode_messages(landed).select(*CRITIC_FIELDS[:5]).collect()
    expected = reviews.fillna("").select(*CRITIC_FIELDS[:5]).collect()
    assert_same_rows(decoded, expected)
    assert read_message_files(spark, f"{scratch}/feed").isStreaming
