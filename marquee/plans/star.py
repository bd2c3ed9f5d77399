"""Decomposing the current films into a star schema.

Staging tables keep natural keys; the core layer has four dimensions with dense surrogate
keys 1..N, a performance fact with one row per film that has a director, and two bridges of
distinct (film, genre) and (film, actor) key pairs.

Key order follows first appearance: films by ascending movie_id, directors by their first
film, genre and cast tokens by their first (film, position in list). Lists split on exactly
', ' and tokens compare exactly, so case, stray spaces, empty tokens and Unicode form all
make distinct names.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import distinct_tokens, split_list
from ..operators.latest import earliest_per_key
from ..operators.numbering import dense_keys
from ..session import reliable_checkpoint
from ..schemas import FEED_COLUMNS, MOVIE_COLUMNS

# Dimension layout for the two list-valued feed fields: feed column -> (key, name).
TOKEN_DIMENSIONS = {"genre": ("genre_key", "genre_name"), "stars": ("actor_key", "actor_name")}

# What the name dimensions, and the fact and bridges, read of each film.
NAME_COLUMNS = ["movie_id", "director", "genre", "stars"]
LINK_COLUMNS = ["movie_key", "director", "genre", "stars", "votes", "gross_millions"]


def run_timestamp(run_ts: str | None = None) -> Column:
    """The audit timestamp of a run: a fixed value when given, else the time the query starts."""
    if run_ts is None:
        return F.localtimestamp()
    return F.lit(run_ts).cast("timestamp_ntz")


def _zero(dtype: str) -> Column:
    return F.lit(0).cast(dtype)


# ---- staging -------------------------------------------------------------------------------


def stage_movies(current: DataFrame, run_ts: str | None = None) -> DataFrame:
    """The movie staging table: current films, missing metascore and gross stored as 0."""
    zero_filled = {"metascore": "decimal(5,2)", "gross_millions": "decimal(10,2)"}
    cols = [
        F.coalesce(c, _zero(zero_filled[c])).alias(c) if c in zero_filled else F.col(c) for c in FEED_COLUMNS
    ]
    return current.select(*cols, run_timestamp(run_ts).alias("load_timestamp"))


def fact_staging(current: DataFrame) -> DataFrame:
    """The fact staging table: natural keys and measures; revenue_per_vote is filled later."""
    return current.select(
        "movie_id",
        "director",
        "votes",
        F.coalesce("gross_millions", _zero("decimal(10,2)")).alias("gross_millions"),
        F.lit(None).cast("decimal(10,4)").alias("revenue_per_vote"),
    )


def staged_pairs(current: DataFrame, column: str, name: str) -> DataFrame:
    """One (movie_id, token) row per token occurrence; repeats kept, a null list gives none."""
    return current.select("movie_id", F.explode(split_list(column)).alias(name))


# ---- dimensions ----------------------------------------------------------------------------


def keyed_films(current: DataFrame) -> DataFrame:
    """Current films with movie_key 1..N by ascending movie_id (checkpointed)."""
    return current.join(dense_keys(current.select("movie_id"), ["movie_id"], "movie_key"), "movie_id")


def dim_movies(keyed: DataFrame, run_ts: str | None = None) -> DataFrame:
    """The film dimension from keyed films; a missing metascore is stored as 0."""
    ts = run_timestamp(run_ts)
    cols = [
        F.coalesce("metascore", _zero("decimal(5,2)")).alias("metascore") if c == "metascore" else F.col(c)
        for c in MOVIE_COLUMNS
    ]
    return keyed.select("movie_key", *cols, ts.alias("created_at"), ts.alias("updated_at"))


def dim_directors(current: DataFrame) -> DataFrame:
    """Distinct non-null directors, keyed 1..N in order of their first film."""
    firsts = earliest_per_key(
        current.filter(F.col("director").isNotNull()).select("director", "movie_id"), ["director"], ["movie_id"]
    )
    keyed = dense_keys(firsts, ["movie_id"], "director_key")
    return keyed.select("director_key", F.col("director").alias("director_name"))


def dim_tokens(current: DataFrame, column: str) -> DataFrame:
    """Distinct tokens of a list column, keyed 1..N in order of first (film, position)."""
    key, name = TOKEN_DIMENSIONS[column]
    occurrences = current.select("movie_id", F.posexplode(split_list(column)).alias("pos", name))
    firsts = earliest_per_key(occurrences, [name], ["movie_id", "pos"])
    return dense_keys(firsts, ["movie_id", "pos"], key).select(key, name)


# ---- fact and bridges ----------------------------------------------------------------------


def fact_movie_performance(keyed: DataFrame, directors: DataFrame) -> DataFrame:
    """One row per film with a director: film and director keys, votes, gross (missing as 0).

    performance_key equals movie_key, since the fact holds one row per film.
    """
    facts = keyed.filter(F.col("director").isNotNull()).select(
        "movie_key", "director", "votes", F.coalesce("gross_millions", _zero("decimal(10,2)")).alias("gross_millions")
    )
    resolved = facts.join(directors, facts["director"] == directors["director_name"])
    return resolved.select(
        F.col("movie_key").alias("performance_key"), "movie_key", "director_key", "votes", "gross_millions"
    )


def bridge(keyed: DataFrame, tokens: DataFrame, column: str) -> DataFrame:
    """Distinct (movie_key, token key) pairs for a list column.

    Repeats inside one list are removed with ``array_distinct`` before exploding, so the
    pairs are distinct without a shuffle of their own.
    """
    key, name = TOKEN_DIMENSIONS[column]
    pairs = keyed.select("movie_key", F.explode(distinct_tokens(column)).alias(name))
    return pairs.join(tokens, name).select("movie_key", key)


@dataclass
class StarSchema:
    """The eleven warehouse tables as DataFrames."""

    staging: dict[str, DataFrame]
    core: dict[str, DataFrame]

    def tables(self) -> dict[str, DataFrame]:
        return {**self.staging, **self.core}


def build_staging(current: DataFrame, run_ts: str | None = None) -> dict[str, DataFrame]:
    return {
        "stg_movies": stage_movies(current, run_ts),
        "fact_performance_staging": fact_staging(current),
        "bridge_movie_genre_staging": staged_pairs(current, "genre", "genre_name"),
        "bridge_movie_actor_staging": staged_pairs(current, "stars", "actor_name"),
    }


def build_dimensions(current: DataFrame, run_ts: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Keyed films plus the four dimensions (directors, genres and actors with created_at)."""
    ts = run_timestamp(run_ts)
    keyed = keyed_films(current)
    dims = {
        "dim_movies": dim_movies(keyed, run_ts),
        "dim_directors": dim_directors(current).withColumn("created_at", ts),
        "dim_genres": dim_tokens(current, "genre").withColumn("created_at", ts),
        "dim_actors": dim_tokens(current, "stars").withColumn("created_at", ts),
    }
    return keyed, dims


def build_dimensions_concurrently(
    current: DataFrame, run_ts: str | None = None, with_movies: bool = True
) -> dict[str, DataFrame]:
    """The four dimensions, their key numbering run as concurrent Spark jobs.

    Each numbering materialises a checkpoint, so the four run side by side instead of one
    after another; the returned frames read those checkpoints. Without the film dimension,
    ``current`` is computed once and stored with the few columns that the names come from.
    """
    ts = run_timestamp(run_ts)
    if not with_movies:
        current = reliable_checkpoint(current.select(*NAME_COLUMNS))
    builders = {
        "dim_movies": lambda: dim_movies(keyed_films(current), run_ts),
        "dim_directors": lambda: dim_directors(current).withColumn("created_at", ts),
        "dim_genres": lambda: dim_tokens(current, "genre").withColumn("created_at", ts),
        "dim_actors": lambda: dim_tokens(current, "stars").withColumn("created_at", ts),
    }
    if not with_movies:
        builders.pop("dim_movies")
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {name: pool.submit(build) for name, build in builders.items()}
        return {name: f.result() for name, f in futures.items()}


def build_links(
    keyed: DataFrame, dims: dict[str, DataFrame], run_ts: str | None = None
) -> dict[str, DataFrame]:
    """The fact and both bridges, resolved against the given dimensions.

    Unless ``keyed`` is cached, it is computed once and stored with the few columns that the
    three tables read.
    """
    if not keyed.is_cached:
        keyed = reliable_checkpoint(keyed.select(*LINK_COLUMNS))
    return {
        "fact_movie_performance": fact_movie_performance(keyed, dims["dim_directors"].drop("created_at")).withColumn(
            "created_at", run_timestamp(run_ts)
        ),
        "bridge_movie_genre": bridge(keyed, dims["dim_genres"].drop("created_at"), "genre"),
        "bridge_movie_actor": bridge(keyed, dims["dim_actors"].drop("created_at"), "stars"),
    }


def build_star(current: DataFrame, run_ts: str | None = None) -> StarSchema:
    """All eleven tables from the current films."""
    keyed, dims = build_dimensions(current, run_ts)
    return StarSchema(staging=build_staging(current, run_ts), core={**dims, **build_links(keyed, dims, run_ts)})


def summary_counts(current: DataFrame) -> DataFrame:
    """Row counts the seven core tables would have, in one row, without assigning keys.

    Counting needs no surrogate keys: each count is a distinct count over natural values,
    computed by its own aggregation and joined as scalar subqueries into one row.
    """
    current = reliable_checkpoint(current.select("movie_id", "director", "genre", "stars"))
    genres = current.select("movie_id", F.explode(distinct_tokens("genre")).alias("t"))
    actors = current.select("movie_id", F.explode(distinct_tokens("stars")).alias("t"))
    one = current.sparkSession.range(1)
    return one.select(
        current.select(F.count(F.lit(1))).scalar().alias("movies"),
        current.select(F.count_distinct("director")).scalar().alias("directors"),
        genres.select(F.count_distinct("t")).scalar().alias("genres"),
        actors.select(F.count_distinct("t")).scalar().alias("actors"),
        current.select(F.count("director")).scalar().alias("facts"),
        genres.select(F.count(F.lit(1))).scalar().alias("movie_genres"),
        actors.select(F.count(F.lit(1))).scalar().alias("movie_actors"),
    )
