"""Small hand-made feed frames for edge-case tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.schemas import FEED_COLUMNS, FEED_TYPES

FEED_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *[T.StructField(c, FEED_TYPES[c]) for c in FEED_COLUMNS],
    ]
)

DEFAULTS = {
    "title": "A Film",
    "year": 2000,
    "certificate": "PG",
    "runtime_minutes": 100,
    "genre": "Drama",
    "rating": Decimal("7.0"),
    "metascore": Decimal("50.00"),
    "description": "Made-up synopsis.",
    "director": "Dir One",
    "stars": "Actor One, Actor Two",
    "votes": 1000,
    "gross_millions": Decimal("10.00"),
}


def feed(spark: SparkSession, films: list[dict], day: str = "2026-09-01") -> DataFrame:
    """One delivery line per dict; missing fields take defaults, explicit None stays null."""
    rows = []
    for i, film in enumerate(films, start=1):
        values = {**DEFAULTS, **film}
        load_date = dt.date.fromisoformat(values.pop("load_date", day))
        source = values.pop("source_file", f"landing/{load_date}/films_000000.csv")
        line_no = values.pop("line_no", i)
        received = values.pop("received_at", dt.datetime.combine(load_date, dt.time(3)))
        values.setdefault("movie_id", f"tt{i:010d}")
        for c in ("rating", "metascore", "gross_millions"):
            if isinstance(values[c], (int, float, str)):
                values[c] = Decimal(str(values[c]))
        rows.append((load_date, source, line_no, received, *[values[c] for c in FEED_COLUMNS]))
    return spark.createDataFrame(rows, FEED_SCHEMA)
