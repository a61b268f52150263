"""The command line runs named jobs, refreshes a lake and keeps its live reports."""

from __future__ import annotations

import pytest

from cinelake import cli, jobs
from cinelake.plans import zones
from cinelake.sources.feed import publish_message_files
from cinelake.sources.files import write_csv, write_json_lines
from tests.conftest import assert_same_rows


def test_every_job_is_offered():
    names = cli.job_names()
    assert "rating_by_genre" in names and "stream_top_reviews_by_publisher" in names
    assert "report_store" not in names


def test_cli_writes_a_new_folder_only(spark, sf001, scratch):
    out = f"{scratch}/genres"
    cli.main(["rating_by_genre", sf001, out])
    assert_same_rows(spark.read.parquet(out).collect(), jobs.rating_by_genre(spark, sf001).collect())
    with pytest.raises(Exception):
        cli.main(["rating_by_genre", sf001, out])


def test_a_lake_is_refreshed_and_kept_live(spark, odd, scratch):
    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in zones.SOURCE_FORMATS}
    sources = []
    for name, (kind, _) in zones.SOURCE_FORMATS.items():
        (write_json_lines if kind == "json" else write_csv)(tables[name], f"{scratch}/in/{name}")
        sources += [f"--{name.replace('_', '-')}", f"{scratch}/in/{name}"]
    publish_message_files(tables["critic_reviews"], f"{scratch}/feed")
    lake = f"{scratch}/lake"
    cli.main(["land", lake, *sources[:2]])
    for _ in range(2):  # a second run replaces the first one's datasets and counts no message twice
        cli.main(["refresh", lake, *sources])
        cli.main(["live", lake, "--feed", f"{scratch}/feed", "--interval", "0 seconds", "--catch-up"])
    for name in ("user_reviews", "movie_details"):
        assert spark.read.json(f"{lake}/raw/{name}").count() == tables[name].count()
    store = cli.report_store(spark, lake)
    assert store.read("average_ratings").count() > 0
    top = tables["critic_reviews"].where("top_critic = 'True'").count()
    assert store.read("top_critic_by_publisher").agg({"top_critic_reviews": "sum"}).first()[0] == top
    # One of the reviewers asks to be forgotten, also in a delivery that came later.
    cli.main(["deliver", lake, "1", f"{scratch}/in/user_reviews"])
    cli.main(["deliver", lake, "1", f"{scratch}/in/user_reviews"])
    user = tables["user_reviews"].groupBy("user_id").count().where("user_id is not null").orderBy("count", ascending=False).first()
    spark.createDataFrame([(user.user_id,)], "value string").write.text(f"{scratch}/requests")
    cli.main(["erase", lake, f"{scratch}/requests"])
    for folder in ("raw/user_reviews", "transformation/reviews", "transformation/review_deliveries"):
        rows = (spark.read.json if folder.startswith("raw") else spark.read.parquet)(f"{lake}/{folder}")
        assert rows.count() > 0 and rows.where(rows.user_id == user.user_id).isEmpty()
