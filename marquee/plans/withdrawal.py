"""Taking back landing files that arrived incomplete, and the films as they stand without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import DELIVERY_ORDER, MOVIE_COLUMNS
from ..session import reliable_checkpoint
from .incremental import with_stored_metascore


def incomplete_files(feed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """(source_file) of files that hold some lines, but fewer than the manifest states.

    Lines landed twice count once, and a file that the manifest doesn't list is sound.
    """
    held = feed.select("source_file", "line_no").distinct().groupBy("source_file").agg(F.count(F.lit(1)).alias("held"))
    stated = landing_files.groupBy("source_file").agg(F.max("expected_rows").alias("stated"))
    return held.join(stated, "source_file").filter("held < stated").select("source_file")


def films_without_incomplete_files(feed: DataFrame, landing_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every film of the feed and the catalog, as it stands once incomplete files are withdrawn.

    A film takes its latest line from a sound file (``outcome`` earlier_line), else its catalog
    row (stored), else it goes (removed). ``withdrawn_file`` names the incomplete file that held
    the film's current line; it is null for films that the withdrawal doesn't touch.
    """
    # Stored, so that the join can send a short list to every task or split a file with very many lines.
    withdrawn = reliable_checkpoint(incomplete_files(feed, landing_files)).withColumn("withdrawn", F.lit(True))
    lines = with_stored_metascore(feed).join(withdrawn, "source_file", "left")
    line = F.struct(*DELIVERY_ORDER, *MOVIE_COLUMNS[1:])
    latest = lines.groupBy("movie_id").agg(
        F.max(F.struct(*DELIVERY_ORDER, "withdrawn")).alias("last"),
        F.max(F.when(F.col("withdrawn").isNull(), line)).alias("line"),
    )
    stored = catalog.select("movie_id", F.struct(*MOVIE_COLUMNS[1:]).alias("stored")).dropDuplicates(["movie_id"])
    from_line = F.col("line").isNotNull()
    return latest.join(stored, "movie_id", "full").select(
        "movie_id",
        F.when(F.col("last.withdrawn"), F.col("last.source_file")).alias("withdrawn_file"),
        F.when(from_line, "earlier_line").when(F.col("stored").isNotNull(), "stored").otherwise("removed").alias("outcome"),
        "line.source_file",
        "line.line_no",
        *[F.when(from_line, F.col(f"line.{c}")).otherwise(F.col(f"stored.{c}")).alias(c) for c in MOVIE_COLUMNS[1:]],
    )
