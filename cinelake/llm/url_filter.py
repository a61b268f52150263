"""Judge URLs by host and path rules held in Bloom filter cascades.

A rule's key is its host and path, like ``example.com/en/``. Every URL offers the keys of all rules
that could fit it. A cascade answers exactly which of these keys are listed: its first filter holds
the listed keys, the second the keys of this corpus that the first takes for listed, the third the
listed keys that the second takes for those, and so on until a level errs nowhere. The corpus's
keys are all known, so no key is misjudged, and judging needs no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import read_table, saved

DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
NO_RULE_VERDICT = "allow"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Keys of all rules that would fit: the host and every domain above it, with each beginning of
    the path that is as long as some rule's path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                      lambda start: start.isNotNull())
    return F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))


class BloomFilter:
    """A Bloom filter over the ``key`` column, as a bit array that column expressions can test."""

    def __init__(self, keys: DataFrame, count: int, false_share: float, level: int):
        bits = max(64, math.ceil(-count * math.log(false_share) / math.log(2) ** 2))
        hashes = max(1, round(bits / count * math.log(2))) if bits > 64 else 4
        self.words, self.hashes, self.level = -(-bits // 64), min(hashes, 24), level
        positions = keys.select(F.explode(F.array(*self._positions(F.col("key")))).alias("at"))
        word, bit = (F.col("at") / 64).cast("int"), (F.col("at") % 64).cast("int")
        found = positions.groupBy(word.alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).collect()
        words = dict(found)
        self.bits = F.split(F.lit(",".join(str(words.get(i, 0)) for i in range(self.words))), ",").cast("array<bigint>")

    def _positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.level * 100 + i), key), F.lit(64 * self.words)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        """Whether the key may be in the filter."""
        test = F.lit(True)
        for at in self._positions(key):
            test &= F.getbit(F.get(self.bits, (at / 64).cast("int")), (at % 64).cast("int")) == 1
        return test


class BloomCascade:
    """Exact membership in ``listed`` for every key of ``universe`` (both with a column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = saved(listed.select("key").distinct(), "listed-keys")
        count = inside.count()
        # With as many false positives as listed keys, every level stays about as small as the first.
        known = universe.agg(F.approx_count_distinct("key")).first()[0]
        share = min(0.5, max(count, 1) / max(known, 1))
        self.levels: list[BloomFilter] = []
        outside = universe.select("key")
        while count:
            self.levels.append(BloomFilter(inside, count, share, len(self.levels)))
            passing = outside.where(self.levels[-1].holds(F.col("key")))
            inside, outside = saved(passing.join(inside, "key", "left_anti").distinct(), "passing-keys"), inside
            count, share = inside.count(), 0.5

    def lists(self, key: Column) -> Column:
        """Whether the key, one of the universe, is listed."""
        listed = F.lit(False)
        for level, bloom in reversed(list(enumerate(self.levels))):
            # A key that passes here but not the next level belongs to what this level holds.
            passes = bloom.holds(key)
            listed = (passes & ~listed) if level + 1 < len(self.levels) else passes
        return listed


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``rules`` has host, path (from its ``/`` on) and verdict (allow or block). A rule fits its host and
    all subdomains if the URL's path starts with the rule's path; the longest fitting rule decides, and
    a rule listed with both verdicts blocks. Without a fitting rule, ``rule`` is null and the verdict
    ``NO_RULE_VERDICT``. A URL that is null or lacks ``://`` has an empty host and path. Other
    columns are ignored.
    """
    keyed = rules.where("host is not null and path is not null").select(
        F.concat(F.translate("host", UPPER, LOWER), "path").alias("key"), F.length("path").alias("length"), "verdict")
    path_lengths = sorted(row.length for row in keyed.select("length").distinct().collect())
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), path_lengths) if path_lengths else F.array().cast("array<string>")
    universe = parts.select("host", F.substring("path", 1, max(path_lengths, default=0)).alias("path")).distinct().select(
        F.explode(keys).alias("key"))
    lists = {verdict: BloomCascade(keyed.where(F.col("verdict") == verdict), universe) for verdict in ("allow", "block")}

    def longest(verdict: str) -> Column:
        fitting = F.filter("keys", lists[verdict].lists)
        return F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))))

    judged = parts.withColumn("keys", keys).select(
        "page_id", "host", "path", longest("allow").alias("allow"), longest("block").alias("block"))
    blocks = F.coalesce(F.col("block.length"), F.lit(-1)) >= F.coalesce(F.col("allow.length"), F.lit(-1))
    rule = F.when(blocks, F.col("block.key")).otherwise(F.col("allow.key"))
    verdict = F.when(rule.isNull(), NO_RULE_VERDICT).when(blocks, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def judge_page_table(spark: SparkSession, folder: str) -> DataFrame:
    """The default rules' verdict on every page of the tables folder."""
    rule = [F.struct(*[F.lit(part).alias(name) for part, name in zip(row, ("host", "path", "verdict"))])
            for row in DEFAULT_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rule)))
    return judge_urls(read_table(spark, folder, "pages"), rules)
