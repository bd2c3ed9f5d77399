"""Latest version per key.

A film is delivered many times; its current version is the delivery with the greatest
position. ``row_number() == 1`` over a window lets Spark plan a partial group limit before
the shuffle, so each map task forwards at most one row per key: repeated deliveries of a
hot key are reduced where they are read, not in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``order`` tuple (nulls lowest)."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") == 1).drop("_rank")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row with the smallest ``order`` tuple (nulls highest)."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") == 1).drop("_rank")
