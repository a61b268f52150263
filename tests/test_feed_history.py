"""Recovered messages, the merged review history, trends, score scales and spoiler words against plain readings.

All messages, reviews and names here are made up for the tests."""

from __future__ import annotations

import ast
import unicodedata
from collections import Counter
from datetime import datetime, timedelta

import pytest

from cinelake import jobs
from cinelake.operators import critics, messages, review_insights
from cinelake.schemas import CRITIC_FIELDS
from cinelake.sources.tables import read_table

WHEN = datetime(2026, 1, 1, 10, 30)


def feed(spark, values):
    rows = [(0, i, WHEN, value if isinstance(value, bytes) else value.encode()) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")


def test_escapes_are_recovered(spark):
    contents = {
        r"{'review_content': 'caf\xe9\xa0ok'}": "café\xa0ok",
        r"{'review_content': '\U0001f600 \U0001F601x \U000000e9'}": "\U0001f600 \U0001f601x é",
        r"{'review_content': '\\xa0 \\\xa0'}": "\\xa0 \\\xa0",
        r"{'review_content': 'quote \x22 \x27 \x5c end \xe9'}": "quote \" ' \\ end é",
        r"{'review_content': 'decodes \\xa0'}": None,
        r"{'review_content': 'bad \xg0'}": None,
        r"{'review_content': 'beyond \U00110000'}": None,
        r"{'review_content': 'cut \xa0": None,
        r"{'review_content': 'junk \xa0'} junk": None,
        "{'review_content': 'mark \x010001f600 \\xa0'}": None,
    }
    table = feed(spark, [*contents, b"{'review_content': '\xff \\xa0'}", ""])
    got = {row.offset: row.review_content for row in messages.recover_rejected_messages(table).collect()}
    assert got == {i: text for i, text in enumerate(contents.values()) if text is not None}
    assert messages.recover_rejected_messages(table.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_recovered_messages_read_as_python_literals(spark, request, tables):
    table = read_table(spark, request.getfixturevalue(tables), "critic_messages")
    expected = {}
    for row in table.where(~messages.decodable(table.value)).collect():
        try:
            record = ast.literal_eval(row.value.decode())
        except (ValueError, SyntaxError):
            continue
        expected[row.partition, row.offset] = tuple(record.get(name) for name in CRITIC_FIELDS)
    got = {tuple(row[:2]): tuple(row[3:]) for row in messages.recover_rejected_messages(table).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_history_holds_each_review_once(spark, request, tables):
    folder = request.getfixturevalue(tables)
    history, table = read_table(spark, folder, "critic_reviews"), read_table(spark, folder, "critic_messages")
    rows = jobs.merge_feed_into_history(spark, folder).collect()
    old = Counter(tuple(value or None for value in row) for row in history.select(*CRITIC_FIELDS).collect())
    assert len({row[:8] for row in rows}) == len(rows)
    assert {row[:8]: row.history_copies for row in rows if row.history_copies} == old
    unusable = messages.unusable_messages(table).count()
    assert sum(row.feed_copies for row in rows) == table.count() - unusable
    assert all(row.history_copies + row.feed_copies > 0 for row in rows)


def test_trends_of_each_hour(spark):
    links = [("b", 0, 3), ("a", 0, 3), ("c", 0, 1), ("a", 1, 1), ("c", 1, 2), ("", 1, 9), (None, 1, 9), ("b", 3, 1)]
    rows = [(link, WHEN + timedelta(hours=hour, minutes=i)) for link, hour, n in links for i in range(n)]
    decoded = spark.createDataFrame(rows, "rotten_tomatoes_link string, timestamp timestamp")
    catalog = spark.createDataFrame([("a", "Z"), ("a", "A"), ("b", "B")], "rotten_tomatoes_link string, movie_title string")
    got = sorted((row.hour_start.hour, *row[1:]) for row in messages.trending_titles(decoded, catalog, top=2).collect())
    assert got == [(10, 1, "a", "A", 3, 0), (10, 2, "b", "B", 3, 0), (11, 1, "c", None, 2, 1), (11, 2, "a", "A", 1, 3),
                   (13, 1, "b", "B", 1, 0)]
    assert messages.trending_titles(decoded.limit(0), catalog).count() == 0


def test_score_scales(spark):
    scores = {"x": ["3/5", " 4/5 ", "7/10", "3", "4.5", "B+", "-2.9", "3/6", "", None, "5\n"], "y": ["3/5", "3/4", "2"],
              "z": ["3/5", "6/10", "3/5", "7"], None: ["8"], "w": ["1/4"]}
    rows = [(name, "p", score) for name, own in scores.items() for score in own]
    table = spark.createDataFrame(rows, "critic_name string, publisher_name string, review_score string")
    got = {row.critic_name: tuple(row[2:]) for row in critics.critic_scores_by_critic_scale(table).collect()}
    assert got == {"x": (0, 2, 1, 0, 1, 2, 3, 5), "y": (1, 1, 0, 0, 0, 1, 0, None), "z": (0, 2, 1, 0, 0, 1, 0, 10),
                   None: (0, 0, 0, 0, 0, 1, 0, None), "w": (1, 0, 0, 0, 0, 0, 0, None)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_spoiler_words_match_a_plain_count(spark, request, tables):
    table = read_table(spark, request.getfixturevalue(tables), "user_reviews")
    counts = {True: Counter(), False: Counter()}
    reviews = Counter()
    for row in table.where("is_spoiler is not null and review_text != ''").select("is_spoiler", "review_text").collect():
        text = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in row.review_text.lower())
        counts[row.is_spoiler].update(set(text.split()))
        reviews[row.is_spoiler] += 1
    got = {row.word: row for row in review_insights.spoiler_words(table).collect()}
    assert set(got) == set(counts[True]) | set(counts[False])
    for word, row in got.items():
        a, b = counts[True][word], counts[False][word]
        assert (row.spoiler_reviews, row.other_reviews) == (a, b)
        assert row.lift == (pytest.approx(a / reviews[True] / (b / reviews[False])) if b and reviews[True] else None)


def test_live_reports_in_one_run(spark, odd):
    got = {row.report_table: tuple(row[1:]) for row in jobs.run_live_reports(spark, odd).collect()}
    alone = {"top_critic_by_publisher": jobs.stream_top_reviews_by_publisher, "critic_count": jobs.stream_reviews_by_title,
             "ratng_avg_rt": jobs.stream_fresh_windows, "top_critic_by_critics": jobs.stream_top_reviews_by_critic}
    for table, report in alone.items():
        rows = report(spark, odd).collect()
        assert got.pop(table) == (len(rows), sum(next(v for v in row if type(v) is int) for row in rows))
    assert not got
