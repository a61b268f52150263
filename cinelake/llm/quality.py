"""Judge documents by their text and by the sites they come from.

A classifier trained on labelled documents weighs the text. Sites add what their other documents
show: the share of good documents in each site (source) and in each of its sections (source and
language) is estimated by empirical Bayes. A section with few documents is drawn toward its site, a
site with few toward the corpus, each as strongly as the spread among well-covered ones suggests.
The text's evidence then shifts the section's share to the document's own probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.llm.common import others, read_table, restored, saved, text_bytes

#: Most labelled documents that the classifier is fitted on, drawn by hash of their ids.
TRAINING_DOCUMENTS = 6000
#: A document is rejected if it is less likely good than this.
MIN_PROBABILITY = 0.75
#: Bytes of a longer word's beginning that count as a word too, so that rare forms of a known word tell something.
WORD_START = 4

# Letters, capitals, digits, white space and symbols as classes, to measure a text's form.
CLASSES = bytes(ord("A") if 65 <= b <= 90 else ord("a") if b >= 128 or chr(b).isalpha() else ord("0") if chr(b).isdigit()
                else ord(" ") if b in b" \t\n\r\x0b\f" else ord("#") for b in range(256))


def read_text(text: bytes) -> tuple[list[int], list[float]]:
    """Hashes of the distinct words of a text and of their beginnings, and shares that tell prose from junk: symbols,
    capitals, digits, repeated and distinct words."""
    words, classes = text.lower().split(), text.translate(CLASSES)
    n, distinct = max(len(words), 1), set(words)
    same = sum(map(bytes.__eq__, words, words[1:]))
    names = {word.strip(b".,;:!?") for word in distinct}
    names |= {name[:WORD_START] + b"*" for name in names if len(name) > WORD_START}
    return [xxhash.xxh64_intdigest(name) for name in names], [
        min(1.0, classes.count(b"##") / n), classes.count(b"AA") / max(len(text), 1), classes.count(b" # ") / n,
        classes.count(b"0") / max(len(text), 1), same / n, len(distinct) / n, min(1.0, len(words) / 20)]


class TextClassifier:
    """Logistic regression on the words a text has and on its form."""

    def __init__(self, texts: list[bytes] | list[tuple[np.ndarray, list[float]]], good: np.ndarray, rounds: int = 200):
        """``texts`` may also be given as :func:`read_text` reads them, which takes less memory."""
        read = [read_text(text) if isinstance(text, bytes) else text for text in texts]
        words = np.concatenate([np.empty(0, np.uint64), *(np.array(own, np.uint64) for own, _ in read)])
        row_of = np.repeat(np.arange(len(read)), [len(own) for own, _ in read])
        names, columns, n = np.unique(words, return_inverse=True, return_counts=True)
        own = np.bincount(columns, good[row_of], len(names))
        # Only words whose share of good documents is no chance: over 3.5 standard errors from the mean.
        mean = float(good.mean()) if len(good) else 0.0
        telling = (own - n * mean)**2 > 3.5**2 * n * mean * (1 - mean)
        row_of, columns = row_of[telling[columns]], (np.cumsum(telling) - 1)[columns[telling[columns]]]
        names, n, own = names[telling].tolist(), n[telling], own[telling]
        forms = np.array([form for _, form in read]).reshape(len(texts), 7)
        # Weights start at half of what each word would say alone; without any texts, all documents count as good.
        good_odds = (own + mean) / (n - own + 1 - mean)
        weights = np.log(good_odds * (1 - mean) / mean) / 2 if names else np.zeros(0)
        shape, bias = np.zeros(7), 0.0 if texts else 10.0
        squares, shape_squares, bias_square = np.full(len(names), 1e-8), np.full(7, 1e-8), 1e-8
        for _ in range(rounds if len(texts) else 0):  # gradient descent, each weight at its own pace
            score = np.bincount(row_of, weights[columns], len(texts)) + forms @ shape + bias
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good) / len(texts)
            slope = np.bincount(columns, error[row_of], len(names)) + 1e-4 * weights
            shape_slope, bias_slope = error @ forms, error.sum()
            squares += slope**2
            shape_squares += shape_slope**2
            bias_square += bias_slope**2
            weights -= 0.3 * slope / np.sqrt(squares)
            shape -= shape_slope / np.sqrt(shape_squares)
            bias -= 0.3 * bias_slope / np.sqrt(bias_square)
        self.weights = {word: w for word, w in zip(names, weights.tolist()) if abs(w) > 0.01}
        self.shape, self.bias = shape, bias

    def score(self, text: bytes) -> float:
        """Log odds that the text is good."""
        words, form = read_text(text)
        known = self.weights
        return self.bias + float(np.dot(self.shape, form)) + sum(known[w] for w in words if w in known)


def _read_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = [read_text(text) for text in text_bytes(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["good"], pa.array([np.sort(np.array(words, np.uint64)).tobytes() for words, _ in read], pa.binary()),
             pa.array([form for _, form in read], pa.list_(pa.float64()))], ["good", "words", "form"])


def fit_classifier(documents: DataFrame, labels: DataFrame) -> tuple[TextClassifier, float]:
    """The classifier and the share of good documents among those it was fitted on.

    A labelled document is good if its quality is 1 and it isn't toxic. Up to ``TRAINING_DOCUMENTS``
    labelled documents are used."""
    chosen = (labels.where("quality is not null")
              .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text").mapInArrow(
        _read_labelled, "good boolean, words binary, form array<double>").collect()
    rows.sort(key=lambda row: (row.words, row.form, row.good))
    good = np.array([float(row.good) for row in rows])
    return TextClassifier([(np.frombuffer(row.words, np.uint64), row.form) for row in rows], good), float(good.mean()) if len(good) else 0.5


def site_name(column: str) -> Column:
    """A source's or language's name without nulls, for grouping and joins."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def pull(groups: DataFrame, parent: str) -> float:
    """How many documents of its own a group needs to weigh as much as its parent's share.

    ``groups`` has n, good and the parent's share. The spread of the groups' shares beyond what
    chance explains says how far groups really differ (method of moments)."""
    share = F.col("good") / F.col("n")
    n, chance, spread = groups.agg(
        F.sum("n"), F.sum(F.col(parent) * (1 - F.col(parent))),
        F.sum(F.col("n") * (share - F.col(parent)) ** 2)).first()
    if not n or not chance:
        return 1.0
    count = groups.count()
    real = (spread - chance) / n
    return float(min(max(chance / count / real - 1 if real > 0 else 1e6, 1.0), 1e6))


def section_shares(scored: DataFrame) -> DataFrame:
    """Per site and section the documents, how many are expected to be good, the site's share drawn
    toward the corpus's, and ``section_pull``, the weight of the site's share in the section's."""
    own = F.lit(1.0) / (1 + F.exp(-F.col("score")))
    sections = saved(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(own).alias("good")), "sections")
    everything = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn(
        "corpus_share", F.lit(everything if everything is not None else 0.5))
    weight = pull(sites, "corpus_share")
    sites = sites.select("site", ((F.col("good") + weight * F.col("corpus_share")) / (F.col("n") + weight)).alias("site_share"))
    sections = saved(sections.join(sites, "site"), "sections")
    return saved(sections.withColumn("section_pull", F.lit(pull(sections, "site_share"))), "sections")


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``document`` (all columns but the text), ``text``, ``score``, ``site_share``, ``section_share`` and
    ``probability`` of every document."""
    classifier, base = fit_classifier(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([classifier.score(text) for text in text_bytes(batch["text"])], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    places = [site_name("source").alias("site"), site_name("lang").alias("section")]
    narrow = documents.select(*places, "text").mapInArrow(score, "site string, section string, text string, score double")
    shares = section_shares(narrow.drop("text"))
    rows = documents.select(others(documents), *places, "text")
    scored = rows.mapInArrow(score, StructType([*rows.schema.fields]).add("score", "double"))
    # A document's own score counts once: it is left out of its section's share.
    own = F.lit(1.0) / (1 + F.exp(-F.col("score")))
    section_share = (F.greatest(F.col("good") - own, F.lit(0.0)) + F.col("section_pull") * F.col("site_share")) / (
        F.col("n") - 1 + F.col("section_pull"))
    bounded = F.least(F.greatest(section_share, F.lit(1e-6)), F.lit(1 - 1e-6))
    base = min(max(base, 1e-6), 1 - 1e-6)
    odds = F.col("score") - float(np.log(base / (1 - base))) + F.log(bounded / (1 - bounded))
    return scored.join(shares, ["site", "section"]).select(
        "document", "text", "score", "site_share", bounded.alias("section_share"),
        (F.lit(1.0) / (1 + F.exp(-odds))).alias("probability"))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (the text's log odds), site_share, section_share, probability of being good, and
    ``rejected`` for every document.

    Null text is empty; a null source or language is a site or section of its own. Without labels
    all documents count as good. Other columns are ignored.
    """
    return judged(documents.select("doc_id", "text", "source", "lang"), labels).select(
        "document.doc_id", "score", "site_share", "section_share", "probability",
        (F.col("probability") < MIN_PROBABILITY).alias("rejected"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    good = judged(documents, labels).where(F.col("probability") >= MIN_PROBABILITY)
    return restored(good, documents)


def judge_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of the tables folder."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
