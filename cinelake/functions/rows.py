"""Row-level checks over many columns at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_count(columns: list[Column]) -> Column:
    """How many of ``columns`` are NULL in a row, as an int. Empty text is not NULL."""
    flags = [F.when(c.isNull(), 1).otherwise(0) for c in columns]
    return reduce(lambda a, b: a + b, flags, F.lit(0))
