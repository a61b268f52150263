"""Further reports over clean reviews and listings: spoiler shares, rating mixes, coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import release_year, review_month
from cinelake.operators.reviews import review_rating, review_vs_listed_rating


def _spoiler_share_by(clean_reviews: DataFrame, key: str) -> DataFrame:
    return (
        clean_reviews.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("is_spoiler").alias("spoiler_share"))
    )


def spoiler_share_by_movie(clean_reviews: DataFrame) -> DataFrame:
    """Per movie: clean reviews and the share flagged as spoilers."""
    return _spoiler_share_by(clean_reviews, "movie_id")


def spoiler_share_by_user(clean_reviews: DataFrame) -> DataFrame:
    """Per reviewer: clean reviews and the share flagged as spoilers."""
    return _spoiler_share_by(clean_reviews, "user_id")


def movie_genres(clean_movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) pairs; a repeated listing adds nothing."""
    return clean_movies.select("movie_id", F.explode(F.array_distinct("genre")).alias("genre")).distinct()


def spoiler_share_by_genre(clean_reviews: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per genre: clean reviews of its movies and their spoiler share.

    Reviews are summed per movie first, so the join to genres handles one row per movie.
    """
    per_movie = (
        clean_reviews.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("is_spoiler").alias("spoilers"))
    )
    return (
        movie_genres(clean_movies)
        .join(per_movie, "movie_id", "inner")
        .groupBy("genre")
        .agg(
            F.sum("reviews").alias("review_count"),
            (F.sum("spoilers") / F.sum("reviews")).alias("spoiler_share"),
        )
    )


def rating_by_genre_and_year(clean_movies: DataFrame) -> DataFrame:
    """Per genre and release year: listing pairs and their mean listed rating."""
    return (
        clean_movies.select(
            F.explode("genre").alias("genre"), release_year(F.col("release_date")).alias("year"), "rating"
        )
        .groupBy("genre", "year")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.avg("rating").alias("avg_rating"))
    )


def review_counts_by_movie(clean_reviews: DataFrame) -> DataFrame:
    """Clean reviews per named movie."""
    return (
        clean_reviews.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def top_reviewed_movies(clean_reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed movies, ranked 1..k, ties broken by movie id.

    The limit keeps a running top-k per partition, so only k rows per task are shuffled.
    """
    order = [F.desc("review_count"), F.asc("movie_id")]
    top = review_counts_by_movie(clean_reviews).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "movie_id", "review_count")


def rating_histogram_by_movie(clean_reviews: DataFrame) -> DataFrame:
    """Per movie and whole star value 1..10: how many clean reviews gave it."""
    rating = review_rating(clean_reviews)
    stars = F.when((rating >= 1) & (rating <= 10) & (rating == F.floor(rating)), rating.cast("int"))
    return (
        clean_reviews.select("movie_id", stars.alias("stars"))
        .where(F.col("movie_id").isNotNull() & F.col("stars").isNotNull())
        .groupBy("movie_id", "stars")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def review_count_by_month(clean_reviews: DataFrame) -> DataFrame:
    """Clean reviews and their mean numeric rating per calendar month of the review date."""
    return clean_reviews.groupBy(review_month(F.col("review_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg(review_rating(clean_reviews)).alias("avg_rating")
    )


def reviews_of_unknown_movies(clean_reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie ids that reviews name but the listings lack, with their clean review counts."""
    listed = movies.select("movie_id").distinct()
    return review_counts_by_movie(clean_reviews).join(listed, "movie_id", "left_anti")


def movies_without_reviews(clean_reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Listed movie ids that no clean review names."""
    reviewed = clean_reviews.select("movie_id").distinct()
    return movies.select("movie_id").distinct().join(reviewed, "movie_id", "left_anti")


def review_vs_listed_gap_by_genre(clean_reviews: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per genre: how far users' mean rating sits from the listed rating, averaged over movies."""
    gaps = (
        review_vs_listed_rating(clean_reviews, clean_movies)
        .where(F.col("avg_review_rating").isNotNull() & F.col("listed_rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.max(F.col("avg_review_rating") - F.col("listed_rating")).alias("gap"))
    )
    return (
        movie_genres(clean_movies)
        .join(gaps, "movie_id", "inner")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.avg("gap").alias("mean_gap"))
    )


def dedupe_user_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct raw review (nulls equal to nulls), with how many copies it had.

    Copies are merged inside each task before the shuffle, so a heavily repeated row costs
    one row per task, not one per copy.
    """
    return reviews.groupBy(*[F.col(f"`{c}`") for c in reviews.columns]).agg(
        F.count(F.lit(1)).alias("copies")
    )


LENGTH_PERCENTILES = [10, 25, 50, 75, 90, 99]


def review_length_by_spoiler(reviews: DataFrame) -> DataFrame:
    """Per spoiler flag: reviews with a text, and exact percentiles of its length in characters.

    A percentile is the smallest length that at least that share of the reviews doesn't exceed.
    Reviews are counted per length first, so only one row per length is put in order.
    """
    lengths = (
        reviews.where(F.col("is_spoiler").isNotNull() & (F.length("review_text") > 0))
        .groupBy("is_spoiler", F.length("review_text").cast("long").alias("length"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy("is_spoiler")
    ranked = lengths.select(
        "is_spoiler", "length", "n", F.sum("n").over(group).alias("total"),
        F.sum("n").over(group.orderBy("length")).alias("up_to"),
    )
    reached = [
        F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("length"))).alias(f"p{p}_length")
        for p in LENGTH_PERCENTILES
    ]
    return ranked.groupBy("is_spoiler").agg(F.sum("n").alias("review_count"), *reached)


def genre_popularity_by_year(clean_reviews: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per year of review and genre: reviews of the genre's movies, their share of the year's reviews of
    movies with a genre, and the genre's rank. A review counts once for each genre of its movie.

    Reviews are summed per movie and year first, so the join to genres handles few rows per movie.
    """
    year = F.substring(review_month(F.col("review_date")), 1, 4).cast("int")
    per_movie = clean_reviews.groupBy("movie_id", year.alias("year")).agg(F.count(F.lit(1)).alias("reviews"))
    genres = movie_genres(clean_movies).where("genre is not null").groupBy("movie_id").agg(
        F.collect_set("genre").alias("genres")
    )
    counted = per_movie.join(genres, "movie_id")
    # A year's total counts each movie once: it rides on the first of the movie's genres.
    by_genre = (
        counted.select("year", "reviews", F.posexplode("genres").alias("place", "genre"))
        .groupBy("year", "genre")
        .agg(F.sum("reviews").alias("review_count"),
             F.sum(F.when(F.col("place") == 0, F.col("reviews")).otherwise(0)).alias("counted_once"))
    )
    own_year = Window.partitionBy("year")
    return by_genre.select(
        "year", "genre", "review_count",
        (F.col("review_count") / F.sum("counted_once").over(own_year)).alias("review_share"),
        F.rank().over(own_year.orderBy(F.desc("review_count"))).cast("long").alias("popularity_rank"),
    )


def spoiler_words(user_reviews: DataFrame) -> DataFrame:
    """Per word, how many spoiler and other reviews use it, and how much likelier it is in spoilers.

    Words are runs of letters and combining marks of the lower-cased text; a review counts once for each of
    its words. ``lift`` is NULL where no other review has the word.
    """
    flagged = user_reviews.where("is_spoiler is not null and review_text != ''")
    spoiler = F.count_if("is_spoiler")
    other = F.count_if(~F.col("is_spoiler"))
    spoilers, others = flagged.agg(spoiler, other).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    counts = flagged.select("is_spoiler", F.explode(words).alias("word")).groupBy("word").agg(
        spoiler.alias("spoiler_reviews"), other.alias("other_reviews"))
    share = F.try_divide(F.col("spoiler_reviews"), F.lit(spoilers))
    return counts.withColumn("lift", F.try_divide(share, F.col("other_reviews") / F.lit(max(others, 1))))
