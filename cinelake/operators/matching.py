"""Films listed by two sources without a common key: which listing and which catalog entry are the same,
and what critics and viewers make of such a film."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import release_year, runtime_minutes_any_form
from cinelake.operators.critics import fresh_share_by_title
from cinelake.operators.reviews import review_rating

# Runtimes of one film may differ by this many minutes between the sources.
RUNTIME_TOLERANCE = 5

SIMILARITY_DECIMALS = 6

# A viewer who gives this many of ten stars or more liked the film.
LIKED_FROM = 7


def distinct_words(text: Column) -> Column:
    """The different words of a text: runs of letters and combining marks, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))


def _films(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Both sources' films in one form. A listing repeated under its id counts once."""
    minutes = F.when(F.col("runtime").rlike(r"^[0-9]+\z"), F.col("runtime").try_cast("bigint"))
    listed = listings.dropDuplicates(["movie_id"]).select(
        F.lit(True).alias("listed"), F.col("movie_id").alias("id"), release_year(F.col("release_date")).alias("year"),
        runtime_minutes_any_form(F.col("duration")).alias("minutes"), distinct_words(F.col("plot_summary")).alias("words"))
    catalogued = catalog.select(
        F.lit(False), "rotten_tomatoes_link", release_year(F.col("original_release_date")), minutes,
        distinct_words(F.col("movie_info")))
    return listed.unionAll(catalogued)


def _weighed(films: DataFrame) -> DataFrame:
    """Films that can be matched, with the weight of each of their words: the rarer among all films, the more."""
    total = films.count()
    weights = films.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.log(F.lit(float(total)) / F.count(F.lit(1))).alias("weight"))
    key = ["listed", "id", "year", "minutes", "words"]
    # A link may be listed twice with one description, which then counts as one film here.
    usable = films.where("year is not null and minutes is not null and size(words) > 0").distinct()
    # Sorted, so that sums of weights don't depend on the order in which rows arrive.
    entries = F.array_sort(F.collect_list(F.struct("word", "weight")))
    return usable.select(*key, F.explode("words").alias("word")).join(weights, "word").groupBy(*key).agg(
        F.map_from_entries(entries).alias("weights")).drop("words")


def _sum_weights(words: Column, weights: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + F.element_at(weights, word))


def match_movie_sources(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of a listing and a catalog link that are each other's most similar film.

    Only films of one release year whose runtimes differ by at most ``RUNTIME_TOLERANCE`` minutes are compared.
    Their similarity is the weight of the words both descriptions use, over that of the words either uses.
    Equal similarities go to the smaller id. A link listed twice counts with its more similar entry.
    """
    films = _weighed(_films(listings, catalog))
    width = RUNTIME_TOLERANCE + 1
    span = F.floor(F.col("minutes") / width)
    left = films.where("listed").select(
        F.col("id").alias("movie_id"), "year", F.explode(F.array(span - 1, span, span + 1)).alias("span"),
        F.col("minutes").alias("listed_minutes"), F.col("weights").alias("listed_weights"))
    right = films.where("not listed").select(
        F.col("id").alias("rotten_tomatoes_link"), "year", span.alias("span"), "minutes", "weights")
    near = left.join(right, ["year", "span"]).where(F.abs(F.col("minutes") - F.col("listed_minutes")) <= RUNTIME_TOLERANCE)
    own, other = F.map_keys("listed_weights"), F.map_keys("weights")
    shared = _sum_weights(F.array_intersect(own, other), F.col("weights"))
    either = (_sum_weights(own, F.col("listed_weights"))
              + _sum_weights(F.array_except(other, own), F.col("weights")))
    similarity = F.round(F.try_divide(shared, either), SIMILARITY_DECIMALS)
    pairs = near.groupBy("movie_id", "rotten_tomatoes_link").agg(F.max(similarity).alias("similarity")).where("similarity > 0")

    def place(own: str, other: str) -> Column:
        """Where a pair stands among all pairs of ``own``, which only has pairs within its year."""
        return F.row_number().over(Window.partitionBy(own).orderBy(F.desc("similarity"), other))

    placed = pairs.withColumns({"_of_movie": place("movie_id", "rotten_tomatoes_link"), "_of_link": place("rotten_tomatoes_link", "movie_id")})
    return placed.where("_of_movie = 1 and _of_link = 1").select("movie_id", "rotten_tomatoes_link", "similarity")


def critics_versus_audience(matches: DataFrame, clean_reviews: DataFrame, critic_reviews: DataFrame) -> DataFrame:
    """Per matched film with ratings and verdicts: the share of viewers who liked it, the share of Fresh
    verdicts, and the gap between them. Reviews are counted per film before the joins."""
    rating = review_rating(clean_reviews)
    viewers = clean_reviews.groupBy("movie_id").agg(
        F.count(rating).alias("user_ratings"),
        (F.count_if(rating >= LIKED_FROM) / F.nullif(F.count(rating), F.lit(0))).alias("liked_share"))
    critics = fresh_share_by_title(critic_reviews).select(
        "rotten_tomatoes_link", (F.col("fresh_reviews") + F.col("rotten_reviews")).alias("critic_verdicts"), "fresh_share")
    return (
        matches.select("movie_id", "rotten_tomatoes_link")
        .join(viewers.where("user_ratings > 0"), "movie_id")
        .join(critics.where("critic_verdicts > 0"), "rotten_tomatoes_link")
        .select("movie_id", "rotten_tomatoes_link", "user_ratings", "liked_share", "critic_verdicts", "fresh_share",
                (F.col("fresh_share") - F.col("liked_share")).alias("gap"))
    )
