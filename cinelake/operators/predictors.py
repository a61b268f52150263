"""Predictions before the fact: the stars a reviewer will give a movie, and how critics will receive a new one.

Both models are saved, so that later reviews and releases are predicted without learning again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.classifiers import positive_probability
from cinelake.operators.reviews import review_rating

# Reviews dated in this year or later are predicted, the others learned from.
PREDICT_REVIEWS_FROM = "2025"

# A movie's or reviewer's own mean counts as if this many reviews at the expected rating stood beside it.
MOVIE_PRIOR_REVIEWS = 20
USER_PRIOR_REVIEWS = 10

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0


def written_from(review_date: Column, year: str) -> Column:
    """Whether a review date ends in ``year`` or a later one; a date without a year doesn't."""
    return F.coalesce((F.length(review_date) >= 4) & (F.right(review_date, F.lit(4)) >= year), F.lit(False))


def rated_reviews(clean_reviews: DataFrame) -> DataFrame:
    """Reviews with a movie, a user and a numeric rating."""
    rated = clean_reviews.select("movie_id", "user_id", "review_date", review_rating(clean_reviews).alias("rating"))
    return rated.dropna(subset=["movie_id", "user_id", "rating"])


def learn_ratings(reviews: DataFrame, clean_movies: DataFrame, model_path: str) -> None:
    """Learn from :func:`rated_reviews` what each movie and each reviewer add to the mean rating.

    A movie is expected to be rated as far from the mean as its listed rating suggests, and moves from there
    towards its own reviews the more it has. A reviewer's offset is the mean distance from what their movies
    lead to expect, drawn towards zero for few reviews. Everything follows from sums per movie and per user.
    """
    spark = reviews.sparkSession
    listed = clean_movies.groupBy("movie_id").agg(F.max("rating").alias("listed"))
    own = reviews.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    movies = own.join(listed, "movie_id", "full").fillna(0, ["n", "stars"])
    with_listing = F.when(F.col("listed").isNotNull(), F.col("n"))
    mean, listed_mean = movies.agg(F.try_divide(F.sum("stars"), F.sum("n")),
                                   F.try_divide(F.sum(with_listing * F.col("listed")), F.sum(with_listing))).first()
    mean = (LOWEST_RATING + HIGHEST_RATING) / 2 if mean is None else mean
    above = F.coalesce(F.col("listed") - F.lit(listed_mean), F.lit(0.0))
    slope = movies.agg(F.try_divide(F.sum(above * (F.col("stars") - F.col("n") * mean)), F.sum(F.col("n") * above * above))).first()[0]
    guess = F.lit(mean) + F.lit(slope or 0.0) * above
    expected = (F.col("stars") + MOVIE_PRIOR_REVIEWS * guess) / (F.col("n") + MOVIE_PRIOR_REVIEWS)
    movies.select("movie_id", expected.alias("expected")).write.mode("overwrite").parquet(f"{model_path}/movies")
    spark.createDataFrame([(mean,)], "mean double").write.mode("overwrite").parquet(f"{model_path}/mean")

    per_pair = reviews.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    surprise = F.sum(F.col("stars") - F.col("n") * F.col("expected"))
    per_pair.join(spark.read.parquet(f"{model_path}/movies"), "movie_id").groupBy("user_id").agg(
        (surprise / (F.sum("n") + USER_PRIOR_REVIEWS)).alias("offset")).write.mode("overwrite").parquet(f"{model_path}/users")


def predict_ratings(reviews: DataFrame, model_path: str) -> DataFrame:
    """``reviews`` with ``predicted_rating``, from their movie and user alone. Unknown ones count as average."""
    spark: SparkSession = reviews.sparkSession
    mean = spark.read.parquet(f"{model_path}/mean").first()["mean"]
    known = reviews.join(spark.read.parquet(f"{model_path}/movies"), "movie_id", "left").join(
        spark.read.parquet(f"{model_path}/users"), "user_id", "left")
    rating = F.coalesce("expected", F.lit(mean)) + F.coalesce("offset", F.lit(0.0))
    return known.select(*reviews.columns, F.greatest(F.lit(LOWEST_RATING), F.least(F.lit(HIGHEST_RATING), rating)).alias("predicted_rating"))


def rating_predictor(clean_reviews: DataFrame, clean_movies: DataFrame, model_path: str) -> DataFrame:
    """Learn from earlier reviews, save the model at ``model_path`` and predict the ratings of later ones."""
    rated = rated_reviews(clean_reviews)
    later = written_from(F.col("review_date"), PREDICT_REVIEWS_FROM)
    learn_ratings(rated.where(~later), clean_movies, model_path)
    return predict_ratings(rated.where(later), model_path)


# Movies first released on or after this day (compared as text) are predicted, the others learned from.
NEW_MOVIES_FROM = "2015-01-01"

# Places in the vector of a movie's traits; traits whose hashes meet share one.
TRAIT_FEATURES = 1 << 16


def movie_traits(catalog: DataFrame) -> DataFrame:
    """Per catalog link its first release and the traits known before it: genres, directors, studio and content
    rating. A link listed twice has the traits of both entries."""
    def named(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda value: value != ""), lambda value: F.concat(F.lit(f"{kind}="), value))

    names = [named(kind, F.coalesce(F.split(F.col(column), r",\s*"), F.array().cast("array<string>")))
             for kind, column in (("genre", "genres"), ("director", "directors"), ("studio", "production_company"),
                                  ("rating", "content_rating"))]
    return catalog.groupBy("rotten_tomatoes_link").agg(
        F.min("original_release_date").alias("released"),
        F.array_distinct(F.flatten(F.collect_set(F.concat(*names)))).alias("traits"))


def reception_predictor(catalog: DataFrame, critic_reviews: DataFrame, model_path: str) -> DataFrame:
    """Learn how critics received earlier movies, save the model at ``model_path`` and predict new movies' Fresh shares.

    Each verdict is an example, but verdicts on one movie share its traits, so they enter as two weighted rows.
    The penalty on weights keeps traits seen on few movies from deciding. One Fresh and one Rotten verdict on a
    movie without traits are added, so that a catalog without any verdicts yet gets a prediction too.
    """
    fresh = F.count_if(F.col("review_type") == "Fresh")
    verdicts = critic_reviews.where(F.col("review_type").isin("Fresh", "Rotten")).groupBy("rotten_tomatoes_link").agg(
        F.count(F.lit(1)).alias("verdicts"), fresh.alias("fresh"))
    movies = movie_traits(catalog).join(verdicts, "rotten_tomatoes_link", "left").fillna(0, ["verdicts", "fresh"])
    new = F.coalesce(F.col("released") >= NEW_MOVIES_FROM, F.lit(False))
    outcome = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("fresh").alias("weight")),
                                F.struct(F.lit(0.0).alias("label"), (F.col("verdicts") - F.col("fresh")).alias("weight"))))
    learned = movies.where(~new).select("traits", outcome.alias("outcome")).select("traits", "outcome.*").where("weight > 0")
    learned = learned.unionAll(catalog.sparkSession.createDataFrame([([], 1.0, 1), ([], 0.0, 1)], learned.schema))
    Pipeline(stages=[
        HashingTF(inputCol="traits", outputCol="_features", binary=True, numFeatures=TRAIT_FEATURES),
        LogisticRegression(featuresCol="_features", labelCol="label", weightCol="weight", regParam=0.1, standardization=False,
                           probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction"),
    ]).fit(learned).write().overwrite().save(model_path)
    share = F.try_divide("fresh", "verdicts").alias("fresh_share")
    upcoming = movies.where(new).select("rotten_tomatoes_link", "verdicts", share, "traits")
    return positive_probability(PipelineModel.load(model_path), upcoming, "predicted_fresh_share").drop("traits")
