"""Run jobs from the command line: one named job over a tables folder, or the lake's regular work.

    python -m cinelake rating_by_genre /lake/tables /lake/out/rating_by_genre
    python -m cinelake refresh /lake --user-reviews /in/reviews --movie-details /in/movies \\
        --movie-catalog /in/catalog --critic-reviews /in/critics
    python -m cinelake live /lake --feed /in/messages
    python -m cinelake deliver /lake 17 /in/reviews-17
    python -m cinelake erase /lake /in/requests.txt

A named job's output folder must not exist yet. ``land`` and ``refresh`` replace the datasets of the
lake folder; ``live`` keeps its report tables up to date until it is stopped, and goes on where it
was when started again. ``deliver`` takes in one numbered delivery of reviews, once; ``erase`` removes all
reviews of the reviewers whose ids a text file lists, one a line.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.plans import zones
from cinelake.plans.deliveries import ReviewDeliveries
from cinelake.plans.erasure import erase_from_deliveries, erase_reviewers
from cinelake.schemas import USER_REVIEWS
from cinelake.session import create_session
from cinelake.sources.feed import read_message_files, read_topic
from cinelake.sources.files import read_json_lines
from cinelake.sources.report_tables import CatalogReportStore
from cinelake.streaming.live import catch_up, start_live_reports


def job_names() -> list[str]:
    """Every job of :mod:`cinelake.jobs`: public functions taking (spark, data_dir)."""
    names = []
    for name, function in inspect.getmembers(jobs, inspect.isfunction):
        if function.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = getattr(jobs, args.command)(spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.output)


def source_paths(args: argparse.Namespace) -> dict[str, str]:
    return {name: path for name in zones.SOURCE_FORMATS if (path := getattr(args, name))}


def report_store(spark: SparkSession, lake: str) -> CatalogReportStore:
    return CatalogReportStore(spark, "reports", f"{lake}/reports")


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    zones.row_counts(spark, zones.land_raw_zone(spark, source_paths(args), f"{args.lake}/raw")).show(truncate=False)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    zones.refresh_all_reports(spark, source_paths(args), args.lake, report_store(spark, args.lake)).show(truncate=False)


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    deliveries = ReviewDeliveries(spark, args.lake)
    if not deliveries.take_in(args.number, read_json_lines(spark, args.reviews, USER_REVIEWS)):
        print(f"delivery {args.number} was taken in before")
    deliveries.movie_report().orderBy(F.desc("comment_count")).show(truncate=False)


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    reviewers = spark.read.text(args.reviewers).select(F.col("value").alias("user_id"))
    erase_from_deliveries(spark, reviewers, args.lake)
    erase_reviewers(spark, reviewers, args.lake, report_store(spark, args.lake)).show(truncate=False)


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    messages = read_message_files(spark, args.feed) if args.feed else read_topic(spark, *args.topic)
    catalog = spark.read.parquet(f"{args.lake}/transformation/catalog")
    queries = start_live_reports(messages, catalog, report_store(spark, args.lake), f"{args.lake}/checkpoints", args.interval)
    if args.catch_up:
        catch_up(queries)
        return
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries.values():
            query.stop()


def parse(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, run, text in (("land", land, "copy source files into the lake's raw zone"),
                            ("refresh", refresh, "land all sources, clean them and replace the report tables")):
        command = commands.add_parser(name, help=text)
        command.set_defaults(run=run)
        command.add_argument("lake", help="the lake's folder")
        for source, (kind, _) in zones.SOURCE_FORMATS.items():
            command.add_argument(f"--{source.replace('_', '-')}", required=run is refresh, help=f"{kind} files")
    command = commands.add_parser("deliver", help="take in a numbered delivery of user reviews")
    command.set_defaults(run=deliver)
    command.add_argument("lake", help="the lake's folder")
    command.add_argument("number", type=int, help="the delivery's number; one taken in before adds nothing")
    command.add_argument("reviews", help="json files")
    command = commands.add_parser("erase", help="remove reviewers from all zones and reports of a refreshed lake")
    command.set_defaults(run=erase)
    command.add_argument("lake", help="the lake's folder")
    command.add_argument("reviewers", help="text file with one user id a line")
    command = commands.add_parser("live", help="keep the live reports up to date; needs a refreshed lake")
    command.set_defaults(run=live)
    command.add_argument("lake", help="the lake's folder")
    feed = command.add_mutually_exclusive_group(required=True)
    feed.add_argument("--feed", help="folder of message files")
    feed.add_argument("--topic", nargs=2, metavar=("SERVERS", "TOPIC"), help="message topic")
    command.add_argument("--interval", default="30 seconds", help="time between updates")
    command.add_argument("--catch-up", action="store_true", help="stop once all waiting messages are counted")
    for name in job_names():
        command = commands.add_parser(name, help=(inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0].replace("%", "%%"))
        command.set_defaults(run=run_job)
        command.add_argument("tables", help="folder holding <table>.parquet")
        command.add_argument("output", help="new folder for the result")
        command.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    args.run(create_session(app_name=f"cinelake-{args.command}"), args)


if __name__ == "__main__":
    main()
