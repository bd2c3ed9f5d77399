"""Declared types of the film feed and of the warehouse tables.

The feed is a flat catalogue with one line per film delivery; the warehouse is a star schema
in three layers (staging, core, analytics). Types follow the warehouse DDL: natural keys and
names are strings, measures are integers or fixed-scale decimals, keys are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen feed columns, in the order the feed declares them.
FEED_COLUMNS = [
    "movie_id",
    "title",
    "year",
    "certificate",
    "runtime_minutes",
    "genre",
    "rating",
    "metascore",
    "description",
    "director",
    "stars",
    "votes",
    "gross_millions",
]

FEED_TYPES: dict[str, T.DataType] = {
    "movie_id": T.StringType(),
    "title": T.StringType(),
    "year": T.IntegerType(),
    "certificate": T.StringType(),
    "runtime_minutes": T.IntegerType(),
    "genre": T.StringType(),
    "rating": T.DecimalType(3, 1),
    "metascore": T.DecimalType(5, 2),
    "description": T.StringType(),
    "director": T.StringType(),
    "stars": T.StringType(),
    "votes": T.IntegerType(),
    "gross_millions": T.DecimalType(10, 2),
}

FEED_SCHEMA = T.StructType([T.StructField(c, FEED_TYPES[c], True) for c in FEED_COLUMNS])

# Columns a landing delivery adds to each feed line.
DELIVERY_COLUMNS = ["load_date", "source_file", "line_no", "received_at"]

# A delivery line's position: the latest version of a film is the greatest of these.
DELIVERY_ORDER = ["load_date", "received_at", "source_file", "line_no"]

# Descriptive film columns kept in the film dimension.
MOVIE_COLUMNS = [
    "movie_id",
    "title",
    "year",
    "certificate",
    "runtime_minutes",
    "rating",
    "metascore",
    "description",
]

# Columns whose change makes a new film version (type 1 and change detection).
TRACKED_COLUMNS = [
    "title",
    "year",
    "certificate",
    "runtime_minutes",
    "rating",
    "metascore",
    "description",
]

# Columns whose change opens a new history version (type 2).
HISTORY_TRACKED_COLUMNS = ["title", "year", "certificate", "runtime_minutes", "rating", "metascore"]

# Warehouse character limits, in code points, from the warehouse DDL.
TEXT_LIMITS = {"movie_id": 20, "title": 500, "certificate": 10, "director": 200}
TOKEN_LIMITS = {"genre": 50, "stars": 200}

# The list delimiter of the genre and stars fields: exactly a comma and one space.
LIST_DELIMITER = ", "

KEY = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _feed_fields(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, FEED_TYPES[n]) for n in names]


# The eleven warehouse tables by layer.
WAREHOUSE_SCHEMAS: dict[str, dict[str, T.StructType]] = {
    "staging": {
        "stg_movies": _struct(*_feed_fields(*FEED_COLUMNS), ("load_timestamp", TS)),
        "fact_performance_staging": _struct(
            *_feed_fields("movie_id", "director", "votes", "gross_millions"),
            ("revenue_per_vote", T.DecimalType(10, 4)),
        ),
        "bridge_movie_genre_staging": _struct(("movie_id", T.StringType()), ("genre_name", T.StringType())),
        "bridge_movie_actor_staging": _struct(("movie_id", T.StringType()), ("actor_name", T.StringType())),
    },
    "core": {
        "dim_movies": _struct(
            ("movie_key", KEY), *_feed_fields(*MOVIE_COLUMNS), ("created_at", TS), ("updated_at", TS)
        ),
        "dim_directors": _struct(("director_key", KEY), ("director_name", T.StringType()), ("created_at", TS)),
        "dim_genres": _struct(("genre_key", KEY), ("genre_name", T.StringType()), ("created_at", TS)),
        "dim_actors": _struct(("actor_key", KEY), ("actor_name", T.StringType()), ("created_at", TS)),
        "fact_movie_performance": _struct(
            ("performance_key", KEY),
            ("movie_key", KEY),
            ("director_key", KEY),
            *_feed_fields("votes", "gross_millions"),
            ("created_at", TS),
        ),
        "bridge_movie_genre": _struct(("movie_key", KEY), ("genre_key", KEY)),
        "bridge_movie_actor": _struct(("movie_key", KEY), ("actor_key", KEY)),
    },
}

STAGING_TABLES = list(WAREHOUSE_SCHEMAS["staging"])
DIMENSION_TABLES = ["dim_movies", "dim_directors", "dim_genres", "dim_actors"]
CORE_TABLES = list(WAREHOUSE_SCHEMAS["core"])
VIEW_NAMES = ["agg_director_stats", "agg_genre_stats", "agg_year_stats", "agg_decade_stats"]


def table_schema(name: str) -> T.StructType:
    for layer in WAREHOUSE_SCHEMAS.values():
        if name in layer:
            return layer[name]
    raise KeyError(name)


def layer_of(name: str) -> str:
    for layer, tables in WAREHOUSE_SCHEMAS.items():
        if name in tables:
            return layer
    return "analytics"
