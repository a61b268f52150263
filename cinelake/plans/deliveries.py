"""User reviews that arrive in numbered deliveries: each is cleaned and counted once, and no older one is read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.cleaning import clean_user_reviews, rejected_user_reviews
from cinelake.operators.reviews import review_rating
from cinelake.plans.zones import run_together


class ReviewDeliveries:
    """The reviews delivered to the lake at ``lake_root``.

    ``transformation/review_deliveries`` holds the clean reviews, ``quarantine/review_deliveries`` the rejected ones
    and ``reports/movie_sums`` each movie's counts and rating sums, all in one folder per delivery. A delivery
    is taken in once its number stands in ``taken``, which is written last: one that failed before is
    repeated in full and replaces what it left.
    """

    def __init__(self, spark: SparkSession, lake_root: str):
        self.spark, root = spark, lake_root.rstrip("/")
        self.clean, self.quarantine = f"{root}/transformation/review_deliveries", f"{root}/quarantine/review_deliveries"
        self.sums, self.taken = f"{root}/reports/movie_sums", f"{root}/reports/taken_deliveries"

    def _exists(self, name: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(path)

    def numbers(self) -> list[int]:
        """The deliveries taken in."""
        if not self._exists(self.taken):
            return []
        return sorted(row.number for row in self.spark.read.parquet(self.taken).select("number").collect())

    def take_in(self, number: int, reviews: DataFrame) -> bool:
        """Clean, quarantine and count the raw ``reviews`` of delivery ``number``; False if it was taken in before."""
        if self._exists(f"{self.taken}/delivery={number}/_SUCCESS"):
            return False
        run_together({"clean": lambda: self._write(clean_user_reviews(reviews), self.clean, number),
                      "rejected": lambda: self._write(rejected_user_reviews(reviews), self.quarantine, number)})
        self.count(number)
        self._write(self.spark.range(1).select(F.lit(number).alias("number")), self.taken, number)
        return True

    def _write(self, rows: DataFrame, folder: str, number: int) -> None:
        rows.write.mode("overwrite").parquet(f"{folder}/delivery={number}")

    def count(self, number: int) -> None:
        """Sum up a delivery's clean reviews per movie."""
        clean = self.spark.read.parquet(f"{self.clean}/delivery={number}")
        rating = review_rating(clean)
        self._write(clean.groupBy("movie_id").agg(F.count("movie_id").alias("reviews"), F.count(rating).alias("rated"),
                                                  F.sum(rating).alias("stars")), self.sums, number)

    def _read(self, folder: str) -> DataFrame:
        """The rows of ``folder`` from deliveries taken in."""
        taken = self.spark.read.parquet(self.taken).select("delivery").distinct()
        return self.spark.read.parquet(folder).join(taken, "delivery", "left_semi").drop("delivery")

    def clean_reviews(self) -> DataFrame:
        return self._read(self.clean)

    def rejected_reviews(self) -> DataFrame:
        return self._read(self.quarantine)

    def movie_report(self) -> DataFrame:
        """Reviews and mean rating per movie over all deliveries, from each one's sums alone."""
        return self._read(self.sums).groupBy("movie_id").agg(
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"), F.sum("reviews").alias("comment_count"))
