"""The film history against time: what the catalogue held when a line arrived, and titles that clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.intervals import greatest_before, overlapping_periods
from ..schemas import DELIVERY_ORDER
from ..session import reliable_checkpoint

_HELD = ["title", "year", "rating", "metascore"]


def version_at_arrival(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """For every delivered line, the film version that the catalogue held when it arrived.

    That is the film's latest delivery among those received earlier (``held_from`` feed), else
    its stored version of that moment (stored), else nothing (none). A line that was landed
    twice is one line. Lines received later never change a row.
    """
    lines = feed.select("movie_id", *DELIVERY_ORDER, *_HELD).dropDuplicates(["source_file", "line_no"])
    lines = reliable_checkpoint(lines.select("movie_id", "source_file", "line_no", "received_at", F.struct(*DELIVERY_ORDER, *_HELD).alias("line")))
    seen = greatest_before(lines, ["movie_id"], "received_at", "line", "earlier")

    # Only a film's first arrivals look at the stored versions, and they share one moment.
    first = lines.groupBy("movie_id").agg(F.min("received_at").alias("first_at"))
    holds = (F.col("valid_from") <= F.col("first_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("first_at")))
    stored = versions.select("movie_id", "valid_from", "valid_to", "version_id", *_HELD).join(first, "movie_id").filter(holds)
    stored = stored.groupBy("movie_id").agg(F.max(F.struct("valid_from", "version_id", *_HELD)).alias("stored"))

    from_feed, from_store = F.col("earlier").isNotNull(), F.col("stored").isNotNull()
    held = lambda column: F.when(from_feed, F.col(f"earlier.{column}")).otherwise(F.col(f"stored.{column}"))
    return seen.join(stored, "movie_id", "left").select(
        "source_file",
        "line_no",
        "movie_id",
        F.when(from_feed, "feed").when(from_store, "stored").otherwise("none").alias("held_from"),
        F.when(from_feed, F.col("earlier.received_at")).otherwise(F.col("stored.valid_from")).alias("held_since"),
        held("title").alias("held_title"),
        held("year").alias("held_year"),
        held("rating").alias("held_rating"),
        F.when(from_feed | from_store, F.coalesce(held("metascore"), F.lit(0).cast("decimal(5,2)"))).alias("held_metascore"),
    )


def ambiguous_titles(versions: DataFrame) -> DataFrame:
    """Pairs of films that carried the same title and release year at the same time, and when."""
    pairs = overlapping_periods(versions, ["title", "year"], "movie_id", "valid_from", "valid_to")
    return pairs.select(
        F.col("a").alias("movie_id_a"), F.col("b").alias("movie_id_b"), "title", "year", F.col("start").alias("shared_from"), F.col("end").alias("shared_until")
    )
