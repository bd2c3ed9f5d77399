"""The current state of the catalogue, derived from every delivery of the feed.

*Current films* are, per movie_id, the delivered line with the greatest
(load_date, received_at, source_file, line_no): the newest delivery day wins, then the
latest landing, then the file and line. Two lines equal in (source_file, line_no) are exact
copies of one line, so the winner is unique. *Star films* are the current films that have a
director: only they get a row in the performance fact, so they are what the reports count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.latest import latest_per_key
from ..schemas import DELIVERY_ORDER, FEED_COLUMNS


def current_films(feed: DataFrame) -> DataFrame:
    """One row per movie_id: its latest delivered line, all columns kept as delivered."""
    return latest_per_key(feed, ["movie_id"], DELIVERY_ORDER)


def star_films(current: DataFrame) -> DataFrame:
    """Current films with a director, the films that reach the fact table."""
    return current.filter(F.col("director").isNotNull())


def current_snapshot(feed: DataFrame) -> DataFrame:
    """The current films with the file and line that delivered them."""
    cols = ["movie_id", "source_file", "line_no", *[c for c in FEED_COLUMNS if c != "movie_id"]]
    return current_films(feed).select(*cols)
