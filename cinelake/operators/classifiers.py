"""Text classifiers: spoiler reviews, and Fresh versus Rotten critic reviews.

Both use the same Spark ML model: the words a text contains become a sparse 0/1 vector,
each word's place given by its hash, and an L1-regularised
logistic regression learns which words matter. The L1 penalty keeps the few telling words
(plot reveals for spoilers, praise and pans for critics) and drops the long tail of names
and rare words. Training runs distributed over the training rows; no word is left out and no
word list is gathered, so the model is the same at every size of the data. The fitted model is saved so
that new reviews can be scored later without training again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places in the word vector; words whose hashes meet share one.
WORD_FEATURES = 1 << 18


def text_classifier(text_col: str, label_col: str) -> Pipeline:
    """An untrained text model reading ``text_col`` and learning the 0/1 ``label_col``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"\W+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_features", binary=True, numFeatures=WORD_FEATURES),
            LogisticRegression(
                featuresCol="_features",
                labelCol=label_col,
                maxIter=30,
                regParam=0.02,
                elasticNetParam=1.0,
                probabilityCol="_probability",
                rawPredictionCol="_raw",
                predictionCol="_prediction",
            ),
        ]
    )


def fit_text_classifier(train: DataFrame, text_col: str, label_col: str) -> PipelineModel:
    """Fit the text model. Score with the model saved and loaded back: a freshly fitted
    model still carries its training summary, which refers to the session and must not
    travel with scoring tasks. The training rows are kept in memory (spilling to disk) while the
    solver passes over them."""
    cached = train.select(text_col, F.col(label_col).cast("double").alias(label_col)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        return text_classifier(text_col, label_col).fit(cached)
    finally:
        cached.unpersist()


def positive_probability(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """Score ``rows`` with ``model``; ``name`` holds the probability of the positive class."""
    scored = model.transform(rows)
    keep = [c for c in rows.columns]
    return scored.select(*keep, vector_to_array("_probability")[1].alias(name))


def _has_text(text: Column) -> Column:
    return text.isNotNull() & (F.length(text) > 0)


def spoiler_classifier(reviews: DataFrame, model_path: str) -> DataFrame:
    """Learn spoiler flags from review text and score the held-out reviews.

    Reviews whose user id ends in 7 are held out; the model never sees their labels. The
    fitted model is saved at ``model_path``.
    """
    labelled = reviews.where(F.col("is_spoiler").isNotNull() & _has_text(F.col("review_text")))
    held_out = F.coalesce(F.col("user_id").endswith("7"), F.lit(False))
    train = labelled.where(~held_out).withColumn("_label", F.col("is_spoiler").cast("int"))
    model = fit_text_classifier(train, "review_text", "_label")
    model.write().overwrite().save(model_path)
    model = load_classifier(model_path)
    test = labelled.where(held_out).select("movie_id", "user_id", "review_date", "is_spoiler", "review_text")
    return positive_probability(model, test, "spoiler_probability").drop("review_text")


# Critic reviews dated on or after this day (compared as text) are held out.
REVIEW_TYPE_HOLDOUT_FROM = "2025-01-01"


def review_type_classifier(critic_reviews: DataFrame, model_path: str) -> DataFrame:
    """Learn Fresh versus Rotten from critic review text and score the held-out reviews.

    Reviews dated on or after 2025-01-01 are held out. The fitted model is saved at
    ``model_path``.
    """
    typed = critic_reviews.where(F.col("review_type").isin("Fresh", "Rotten") & _has_text(F.col("review_content")))
    held_out = F.coalesce(F.col("review_date") >= REVIEW_TYPE_HOLDOUT_FROM, F.lit(False))
    train = typed.where(~held_out).withColumn("_label", (F.col("review_type") == "Fresh").cast("int"))
    model = fit_text_classifier(train, "review_content", "_label")
    model.write().overwrite().save(model_path)
    model = load_classifier(model_path)
    test = typed.where(held_out).select(
        "rotten_tomatoes_link", "critic_name", "review_date", "review_type", "review_content"
    )
    return positive_probability(model, test, "fresh_probability").drop("review_content")


def load_classifier(model_path: str) -> PipelineModel:
    """A model saved by one of the classifiers, ready to score new reviews."""
    return PipelineModel.load(model_path)


def score_unflagged_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Spoiler probability, from a saved spoiler model, for reviews whose writer left the
    spoiler flag empty."""
    unflagged = reviews.where(F.col("is_spoiler").isNull() & _has_text(F.col("review_text")))
    rows = unflagged.select("movie_id", "user_id", "review_date", "review_text")
    return positive_probability(model, rows, "spoiler_probability").drop("review_text")
