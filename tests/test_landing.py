"""Landing JSON-lines and CSV sources: exact round trips, quoting cases, and reruns."""

from __future__ import annotations

from pathlib import Path

from cinelake.schemas import CRITIC_REVIEWS, MOVIE_DETAILS, USER_REVIEWS
from cinelake.sources import files
from tests.conftest import assert_same_rows


def test_json_landing_keeps_values_exactly(spark, scratch):
    rows = [
        ("9 May 2003", "tt1", "ur1", True, "Café au lait " + "x" * 40_000, " 7 ", "Wow"),
        (None, "tt1", None, None, "", None, "  "),
        ("9 May 2003", "tt1", "ur1", True, "Café au lait " + "x" * 40_000, " 7 ", "Wow"),
    ]
    source = f"{scratch}/source"
    files.write_json_lines(spark.createDataFrame(rows, USER_REVIEWS), source)
    files.land_json(spark, source, f"{scratch}/raw", USER_REVIEWS)
    landed = files.land_json(spark, source, f"{scratch}/raw", USER_REVIEWS)
    assert_same_rows(landed.collect(), rows)


def test_json_landing_keeps_empty_and_null_lists(spark, scratch):
    rows = [("tt1", "p", "1h 57min", ["Drama"], "7.4", "2003", ""), ("tt2", None, "", [], "n/a", None, None),
            ("tt3", "p", None, None, None, "unknown", "s")]
    source = f"{scratch}/source"
    files.write_json_lines(spark.createDataFrame(rows, MOVIE_DETAILS), source)
    landed = files.land_json(spark, source, f"{scratch}/raw", MOVIE_DETAILS)
    assert_same_rows(landed.collect(), rows)


def test_csv_landing_keeps_quoted_cells_whole(spark, scratch):
    # Made-up critic reviews holding each CSV quoting case.
    rows = [
        ("m/a", "Ann", "True", "Daily ", "Fresh", "3/5", "2020-01-01", 'She said ""no"", then "yes"'),
        ("m/a", "Bob", "true", "Weekly, Inc.", "Rotten", "", "2020-01-02", "line one\nline two"),
        ("m/b", None, "False", None, None, None, "2020-01-03", "it's ,\"quoted\",\n\"again\""),
        ("m/b", None, "False", None, None, None, "2020-01-03", "it's ,\"quoted\",\n\"again\""),
    ]
    source = f"{scratch}/source"
    files.write_csv(spark.createDataFrame(rows, CRITIC_REVIEWS), source)
    files.land_csv(spark, source, f"{scratch}/raw", CRITIC_REVIEWS)
    landed = files.land_csv(spark, source, f"{scratch}/raw", CRITIC_REVIEWS)
    expected = [tuple(None if v == "" else v for v in row) for row in rows]
    assert_same_rows(landed.collect(), expected)


def test_csv_landing_keeps_awkward_text(spark, scratch):
    # Made-up review texts, one per awkward CSV case.
    texts = ["a\r\nb", "x\ry", "tab\there", "back\\slash", '"starts', 'ends"', " lead", "trail ", "comma,here",
             "#hash", "é ñ ü", "line\n", "\n", " ", "null", '""', "a\\nb"]
    rows = [("m/x", "c", "True", "p", "Fresh", "4", "2020-01-01", text) for text in texts]
    source = f"{scratch}/source"
    files.write_csv(spark.createDataFrame(rows, CRITIC_REVIEWS), source)
    landed = files.land_csv(spark, source, f"{scratch}/raw", CRITIC_REVIEWS)
    assert_same_rows(landed.collect(), rows)


def test_writes_count_their_rows_without_reading_back(spark, scratch):
    some = spark.range(1234).withColumnRenamed("id", "n")
    assert files.write_counting(some, lambda df: df.write.parquet(f"{scratch}/some")) == 1234
    none = some.where("n < 0")
    assert files.write_counting(none, lambda df: df.write.parquet(f"{scratch}/none")) == 0


def test_a_large_csv_file_is_read_by_many_tasks(spark, scratch):
    # Made-up reviews; many hold line breaks, so that records cross the places where the file is split.
    texts = ["plain", 'said ""so""', "two\nlines", ',\n"\n\n",', "x" * 300 + "\n" + "y" * 900, None]
    rows = [(f"m/{i}", "c", "True", "p", "Fresh", "4", "2020-01-01", texts[i % 6]) for i in range(2000)]
    files.write_csv(spark.createDataFrame(rows, CRITIC_REVIEWS).coalesce(1), f"{scratch}/source")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(f"{scratch}/source").rdd.getNumPartitions() > 10
        assert_same_rows(files.read_csv(spark, f"{scratch}/source", CRITIC_REVIEWS).collect(), rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_text_is_read_once_for_quotes_and_once_for_records(spark, scratch):
    # A made-up review with a line break.
    files.write_csv(spark.createDataFrame([("m/a", "c", "True", "p", "Fresh", "4", "2020-01-01", "two\nlines")], CRITIC_REVIEWS), f"{scratch}/source")
    got = files.read_csv(spark, f"{scratch}/source", CRITIC_REVIEWS)
    assert len(got.collect()) == 1
    final_plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan text") == 2


def test_csv_records_may_span_several_splits(spark, scratch):
    # Made-up reviews of up to 3000 characters, in splits of 500 bytes.
    texts = ["\n".join("x" * (i * k % 90) for k in range(i % 60)) + "." for i in range(150)]
    rows = [(f"m/{i}", "c", "True", "p", "Fresh", "4", "2020-01-01", text) for i, text in enumerate(texts)]
    files.write_csv(spark.createDataFrame(rows, CRITIC_REVIEWS).coalesce(1), f"{scratch}/source")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert_same_rows(files.read_csv(spark, f"{scratch}/source", CRITIC_REVIEWS).collect(), rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_from_other_writers(spark, scratch):
    # Made-up file with Windows line ends, a blank line, a header over two lines and no final line end.
    with open(f"{scratch}/a.csv", "w", newline="") as out:
        out.write('"rotten\nlink",critic_name\r\nm/a,"Ann, ""A"""\r\n\r\nm/b,"B\r\nC"\r\nm/c,')
    got = files.read_csv(spark, f"{scratch}/a.csv", CRITIC_REVIEWS).select("rotten_tomatoes_link", "critic_name")
    assert_same_rows(got.collect(), [("m/a", 'Ann, "A"'), ("m/b", "B\r\nC"), ("m/c", None)])


def test_json_lines_are_stored_compressed(spark, scratch):
    rows = spark.range(2000).selectExpr("cast(id as string) movie_id", "repeat('a fine film ', 20) review_text")
    files.write_json_lines(rows, f"{scratch}/reviews")
    stored = sum(path.stat().st_size for path in Path(f"{scratch}/reviews").iterdir())
    assert stored < 2000 * 240 / 5
    assert_same_rows(files.read_json_lines(spark, f"{scratch}/reviews", rows.schema).collect(), rows.collect())
