"""Prepare a document corpus for training: each stage works on what the one before it kept.

Run all stages with ``run(spark, tables_folder)``; the folder holds the tables documents, labels and
benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import read_table, saved
from cinelake.llm.decontaminate import remove_leaks
from cinelake.llm.quality import keep_good
from cinelake.llm.repeated_passages import remove_repeats
from cinelake.llm.simhash_dedup import drop_near_duplicates
from cinelake.llm.source_mix import mix_documents


def recount(docs: DataFrame) -> DataFrame:
    """``n_chars`` of texts that a stage may have shortened."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier and their site's record take for bad or toxic."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in several places from all texts."""
    return recount(remove_repeats(docs))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items from all texts."""
    return recount(remove_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    return recount(mix_documents(docs))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus after all stages, each one's result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
