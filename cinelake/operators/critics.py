"""Reports over critic reviews. The running-count reports take either the critic-review table
or decoded feed messages, since both carry the same eight fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import critic_month, critic_score_fraction, decimal_number, iso_date

# The exact text that marks a top critic; 'true' and other spellings do not count.
TOP_CRITIC = "True"


def top_critic_reviews_by_publisher(critic_reviews: DataFrame) -> DataFrame:
    """Count of top-critic reviews (not distinct critics) per publisher, compared exactly."""
    return (
        critic_reviews.where(F.col("top_critic") == TOP_CRITIC)
        .groupBy("publisher_name")
        .agg(F.count(F.lit(1)).alias("top_critic_reviews"))
    )


def is_scored(score: Column) -> Column:
    """True when a score is a number: a decimal number as text, or an already decoded whole number."""
    return decimal_number(score.cast("string")).isNotNull()


def top_critic_reviews_by_critic(critic_reviews: DataFrame) -> DataFrame:
    """Count of top-critic reviews that carry a numeric score, per critic."""
    return (
        critic_reviews.where((F.col("top_critic") == TOP_CRITIC) & is_scored(F.col("review_score")))
        .groupBy("critic_name")
        .agg(F.count(F.lit(1)).alias("top_critic_reviews"))
    )


def review_counts_by_link(critic_reviews: DataFrame) -> DataFrame:
    """Critic reviews per movie link, repeats included."""
    return critic_reviews.groupBy("rotten_tomatoes_link").agg(F.count(F.lit(1)).alias("review_count"))


def with_titles(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog titles to per-link counts; a link listed twice gives two rows."""
    titles = catalog.select("rotten_tomatoes_link", "movie_title")
    return counts.join(titles, "rotten_tomatoes_link", "inner").select(
        "review_count", "rotten_tomatoes_link", "movie_title"
    )


def critic_review_count_by_title(critic_reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Critic reviews per catalogued movie, with its title. Counted before the join."""
    return with_titles(review_counts_by_link(critic_reviews), catalog)


def _fresh_share_by(critic_reviews: DataFrame, key: str) -> DataFrame:
    kind = F.col("review_type")
    counts = critic_reviews.groupBy(key).agg(
        F.sum(F.when(kind == "Fresh", 1).otherwise(0)).cast("bigint").alias("fresh_reviews"),
        F.sum(F.when(kind == "Rotten", 1).otherwise(0)).cast("bigint").alias("rotten_reviews"),
    )
    typed = F.col("fresh_reviews") + F.col("rotten_reviews")
    return counts.withColumn("fresh_share", F.when(typed > 0, F.col("fresh_reviews") / typed))


def fresh_share_by_title(critic_reviews: DataFrame) -> DataFrame:
    """Per movie link: Fresh and Rotten reviews and the Fresh share."""
    return _fresh_share_by(critic_reviews, "rotten_tomatoes_link")


def fresh_share_by_publisher(critic_reviews: DataFrame) -> DataFrame:
    """Per publisher: Fresh and Rotten reviews and the Fresh share."""
    return _fresh_share_by(critic_reviews, "publisher_name")


def uncatalogued_critic_reviews(critic_reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Movie links that critic reviews name but the catalog lacks, with their review counts."""
    listed = catalog.select("rotten_tomatoes_link").distinct()
    return review_counts_by_link(critic_reviews).join(listed, "rotten_tomatoes_link", "left_anti")


def critic_reviews_by_month(critic_reviews: DataFrame) -> DataFrame:
    """Critic reviews per calendar month of the review date and review type."""
    return critic_reviews.groupBy(
        critic_month(F.col("review_date")).alias("month"), "review_type"
    ).agg(F.count(F.lit(1)).alias("review_count"))


def critic_score_by_publisher(critic_reviews: DataFrame) -> DataFrame:
    """Per publisher: reviews whose score reads as a fraction or letter grade, and their mean
    score on a 0..1 scale (NULL when none reads)."""
    score = critic_score_fraction(F.col("review_score"))
    return critic_reviews.groupBy("publisher_name").agg(
        F.count(score).alias("scored_reviews"), F.avg(score).alias("mean_score")
    )


def critic_agreement(critic_reviews: DataFrame) -> DataFrame:
    """Per critic: verdicts on movies, how many could be judged, and how many agree with the majority of
    the other critics of the movie.

    A critic who called a movie both Fresh and Rotten has no verdict on it. The others' majority is the
    movie's counts less the critic's own verdict, so critics are never paired with each other.
    """
    types = critic_reviews.where(F.col("critic_name").isNotNull() & F.col("review_type").isin("Fresh", "Rotten"))
    verdicts = (
        types.groupBy("critic_name", "rotten_tomatoes_link")
        .agg(F.min("review_type").alias("verdict"), F.max("review_type").alias("other"))
        .where("verdict = other")
        .select("critic_name", "rotten_tomatoes_link", F.when(F.col("verdict") == "Fresh", 1).otherwise(-1).alias("vote"))
    )
    movies = verdicts.groupBy("rotten_tomatoes_link").agg(F.sum("vote").alias("balance"))
    others = (F.col("balance") - F.col("vote")) * F.col("vote")
    judged = F.count(F.when(others != 0, 1))
    agreed = F.count(F.when(others > 0, 1))
    return (
        verdicts.join(movies, "rotten_tomatoes_link")
        .groupBy("critic_name")
        .agg(F.count(F.lit(1)).alias("verdicts"), judged.alias("judged_verdicts"), agreed.alias("agreed_verdicts"),
             F.try_divide(agreed, judged).alias("agreement_share"))
    )


#: Days from the release on that count as a movie's first month.
FIRST_MONTH_DAYS = 30


def review_timing_by_publisher(critic_reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per publisher, how long after a movie's release its reviews appear: the share before the release, the share in
    the first month, and the median of days, negative before the release.

    Reviews count if they have a valid date and their movie a known release; of several, the first counts. The
    median is the smallest number of days that at least half of the reviews don't exceed. Reviews are counted
    per movie and day before the join, and per number of days before they are put in order.
    """
    releases = catalog.groupBy("rotten_tomatoes_link").agg(F.min(iso_date(F.col("original_release_date"))).alias("released"))
    dated = critic_reviews.groupBy("publisher_name", "rotten_tomatoes_link", iso_date(F.col("review_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    timed = dated.join(releases, "rotten_tomatoes_link").withColumn("days", F.date_diff("day", "released")).where("days is not null")
    by_days = timed.groupBy("publisher_name", "days").agg(F.sum("n").alias("n"))
    publisher = Window.partitionBy("publisher_name")
    ranked = by_days.withColumns({"total": F.sum("n").over(publisher), "up_to": F.sum("n").over(publisher.orderBy("days"))})

    def share(when: Column) -> Column:
        return F.sum(F.when(when, F.col("n")).otherwise(0)) / F.sum("n")

    return ranked.groupBy("publisher_name").agg(
        F.sum("n").alias("dated_reviews"), share(F.col("days") < 0).alias("before_release_share"),
        share(F.col("days").between(0, FIRST_MONTH_DAYS - 1)).alias("first_month_share"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("days"))).alias("median_days"))


#: Denominators of fraction scores.
SCORE_SCALES = [4, 5, 10, 100]


def critic_scores_by_critic_scale(critic_reviews: DataFrame) -> DataFrame:
    """Per critic and publisher the forms of their scores, and the scale that bare numbers seem to have.

    That scale is the denominator most used in the pair's fraction scores, of those no smaller than its
    largest bare number; NULL on a tie, without such fractions or without bare numbers.
    """
    score = F.trim("review_score")
    number = "[0-9]+([.][0-9]+)?"
    forms = {f"out_of_{scale}": score.rlike(rf"\A{number}/{scale}\z") for scale in SCORE_SCALES}
    forms |= {"letters": score.rlike(r"\A[A-F][+-]?\z"), "bare_numbers": score.rlike(rf"\A{number}\z")}
    counts = [F.count_if(matches).alias(name) for name, matches in forms.items()]
    largest = F.max(F.when(forms["bare_numbers"], score.cast("double"))).alias("largest")
    grouped = critic_reviews.where(score != "").groupBy("critic_name", "publisher_name").agg(
        *counts, F.count(F.lit(1)).alias("scores"), largest)
    used = F.filter(F.array(*[F.struct(F.col(f"out_of_{scale}").alias("n"), F.lit(scale).alias("scale")) for scale in SCORE_SCALES]),
                    lambda option: (option["n"] > 0) & (option["scale"] >= F.col("largest")))
    best = F.filter(used, lambda option: option["n"] == F.array_max(used)["n"])
    return grouped.select(
        "critic_name", "publisher_name", *forms, (F.col("scores") - sum(F.col(name) for name in forms)).alias("other_scores"),
        F.when(F.size(best) == 1, F.get(best, F.lit(0))["scale"]).alias("bare_scale"),
    )


def verdict_shift(live: DataFrame, history: DataFrame) -> DataFrame:
    """Per movie link with live verdicts: its Fresh share there and in the history, and how many standard errors
    lie between them.

    ``z_score`` compares two shares with the spread that both sides' verdicts have together; it is null
    without history and where all verdicts are alike. Verdicts are summed per link before the join.
    """
    def verdicts(reviews: DataFrame, side: str) -> DataFrame:
        return reviews.where(F.col("review_type").isin("Fresh", "Rotten") & (F.col("rotten_tomatoes_link") != "")).groupBy(
            "rotten_tomatoes_link").agg(F.count(F.lit(1)).alias(f"{side}_verdicts"),
                                        F.count_if(F.col("review_type") == "Fresh").alias(f"{side}_fresh"))

    now, then = F.col("live_verdicts"), F.col("history_verdicts")
    both = (F.col("live_fresh") + F.col("history_fresh")) / (now + then)
    error = F.sqrt(both * (1 - both) * (1 / now + F.try_divide(F.lit(1), then)))
    counted = verdicts(live, "live").join(verdicts(history, "history"), "rotten_tomatoes_link", "left").fillna(
        0, ["history_verdicts", "history_fresh"]).withColumns({
            "live_fresh_share": F.col("live_fresh") / now, "history_fresh_share": F.try_divide("history_fresh", "history_verdicts")})
    return counted.select(
        "rotten_tomatoes_link", "live_verdicts", "live_fresh_share", "history_verdicts", "history_fresh_share",
        F.try_divide(F.col("live_fresh_share") - F.col("history_fresh_share"), error).alias("z_score"))
