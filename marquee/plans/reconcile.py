"""Comparing what was landed with what was stored, line by line and copies counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FEED_COLUMNS

CONTENT = ["load_date", *FEED_COLUMNS]


def differing_lines(landed: DataFrame, stored: DataFrame, content: Sequence[str] = CONTENT) -> DataFrame:
    """Each distinct content of which the two sides hold different numbers of copies, with both numbers.

    Lines are compared by the ``content`` columns only, exactly, null being equal to null. Copies
    are counted where they are read, so a line with very many copies doesn't meet in one task.
    """
    sides = landed.select(*content, F.lit(1).alias("landed_copies"), F.lit(0).alias("stored_copies"))
    sides = sides.unionAll(stored.select(*content, F.lit(0), F.lit(1)))
    counted = sides.groupBy(*content).agg(*(F.sum(c).alias(c) for c in ("landed_copies", "stored_copies")))
    return counted.filter("landed_copies <> stored_copies")
