"""cinelake: batch and streaming analytics over a movie-review lake, built on Spark.

The package lands raw review data in a lake, cleans it into a transformation zone,
computes rating and spoiler reports, and keeps live counts over a critic-review feed.
Every operator is a function from DataFrames to a DataFrame, so one definition serves
batch tables and streams alike; the jobs in :mod:`cinelake.jobs` bind them to tables.
"""

__all__ = ["schemas"]
