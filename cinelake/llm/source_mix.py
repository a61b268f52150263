"""Mix document sources to target weights, counted in words.

Every document gets a random key from a hash of its id. Within a source, documents are taken in key
order until the source's budget of words is reached: whole passes (epochs) first, then a prefix of
the order. The prefix's end is found from word counts summed per key range, then inside the one
range it falls into, so no task orders a whole source. Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.common import others, read_table, restored, saved

WEIGHTS = [5, 2, 1]  # of the sources in code point order, repeating
MAX_EPOCHS = 3
KEY_RANGE_BITS = 12  # a source's keys are summed in up to 2^12 ranges


def weighed(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of the documents, with their sources' ``name``, ``size`` in words and random ``key``.
    A null source is a source of its own; its name is not null, so that it can be joined."""
    return documents.select(
        *columns, F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("name"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("key"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``target`` words for each source, given its ``source_size``.

    Sources share the total by weight. A share above ``MAX_EPOCHS`` times the source's size stops
    there and the excess is shared among the others by weight, until none is above. That is one
    common level per unit of weight: the highest that any set of the tightest sources leaves.
    """
    cap = F.lit(float(MAX_EPOCHS)) * F.col("source_size")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(WEIGHTS) + 1)
    weights = sizes.withColumn("weight", weight.cast("double"))
    tightest = Window.orderBy(cap / F.col("weight"), "name")
    earlier = tightest.rowsBetween(Window.unboundedPreceding, -1)
    later = tightest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    levels = weights.withColumn("level", left / F.sum("weight").over(later))
    return levels.withColumn("target", F.least(cap, F.max("level").over(everything) * F.col("weight"))).drop(
        "weight", "level")


def source_cuts(documents: DataFrame) -> DataFrame:
    """One row per source: its size, target, whole epochs, and where its last, partial epoch ends: at
    key ``cut_key``, whose documents hold ``cut_size`` words and give ``cut_words`` of them."""
    rows = saved(weighed(documents, "source"), "mix-sizes")
    key_range = F.shiftright("key", 64 - KEY_RANGE_BITS)
    ranges = saved(rows.groupBy("name", "source", key_range.alias("range")).agg(F.sum("size").alias("words")),
                   "mix-ranges")
    sizes = ranges.groupBy("name", "source").agg(F.sum("words").alias("source_size"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = source_targets(sizes).withColumn("epochs", epochs).withColumn(
        "rest", budget - F.col("epochs") * F.col("source_size"))

    def holding_end(parts: DataFrame, order: str) -> DataFrame:
        """Of each source the part in which the first ``rest`` words end; ``rest`` then counts from there."""
        before = F.sum("words").over(Window.partitionBy("name").orderBy(order)) - F.col("words")
        return (parts.withColumn("rest", F.col("rest") - before)
                .where((F.col("rest") >= 0) & (F.col("rest") < F.col("words"))))

    end_range = holding_end(ranges.join(targets.select("name", "rest"), "name"), "range").select("name", "range", "rest")
    keys = (rows.withColumn("range", key_range).join(end_range, ["name", "range"])
            .groupBy("name", "key").agg(F.sum("size").alias("words"), F.first("rest").alias("rest")))
    ends = holding_end(keys, "key").select(
        "name", F.col("key").alias("cut_key"), F.col("words").alias("cut_size"), F.col("rest").alias("cut_words"))
    return saved(targets.drop("rest", "source").join(ends, "name", "left"), "mix-cuts")


def words_taken(size: Column, key: Column) -> Column:
    """Words of a document that the mix takes, repeats counted, given its source's cut. Documents of
    one key (repeated ids) share the cut in proportion to their sizes."""
    partial = F.when(key < F.col("cut_key"), size).when(
        key == F.col("cut_key"), F.floor(F.col("cut_words") * size / F.col("cut_size"))).otherwise(0)
    return (F.col("epochs") * size + partial).cast("long")


def plan_mix(documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken of every document.

    Words are runs of anything but ASCII white space; a null or empty text has none. The result
    depends only on the rows, so reruns agree. An empty table gives an empty result.
    """
    cuts = source_cuts(documents)
    rows = weighed(documents, "doc_id").join(cuts, "name")
    return rows.select("doc_id", "size", "source_size", "target",
                       words_taken(F.col("size"), F.col("key")).alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: each document once per epoch that takes it, with all its columns.

    The document at which a source's budget ends gives only its first words, joined by single
    spaces. Documents that the mix does not take are absent.
    """
    taken = weighed(documents, others(documents), "text").join(source_cuts(documents), "name").withColumn("taken", words_taken(F.col("size"), F.col("key")))
    whole, part = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    copies = taken.where("taken > 0").select("document", "text", F.explode(F.concat(
        F.array_repeat(F.lit(0).cast("long"), whole.cast("int")), F.when(part > 0, F.array(part)).otherwise(F.array())
    )).alias("words"))
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), 1,
                                       F.col("words").cast("int")), " ")
    text = F.when(F.col("words") > 0, first_words).otherwise(F.col("text"))
    return restored(copies.withColumn("text", text), documents)


def plan_document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of the tables folder."""
    return plan_mix(read_table(spark, folder, "documents"))
