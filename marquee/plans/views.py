"""The four aggregate views: standard film measures per director, genre, year and decade.

Each view takes one row per film (or per film and distinct genre) carrying the measure
columns, so it can be computed from the warehouse tables (fact joined to the film and
director dimensions) or straight from the star films; both give the same rows. Every
``total_movies`` is a plain count, which equals a distinct count of films because the input
holds each film once per group; that saves the second exchange a distinct count needs.
Grouping is a partial (map-side) then final hash aggregation, so a director holding a large
share of the films is combined where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import decade, exact_mean_of_int, standard_measures
from ..functions.text import distinct_tokens

FILM_MEASURES = ["rating", "metascore", "votes", "gross_millions", "runtime_minutes"]


def film_genres(films: DataFrame, *extra: str) -> DataFrame:
    """One row per film and distinct genre token; a null genre list gives no rows."""
    return films.select(
        "movie_id", *extra, *FILM_MEASURES, F.explode(distinct_tokens("genre")).alias("genre_name")
    )


def film_actors(films: DataFrame, *extra: str) -> DataFrame:
    """One row per film and distinct cast token; a null cast list gives no rows."""
    return films.select(
        "movie_id", *extra, *FILM_MEASURES, F.explode(distinct_tokens("stars")).alias("actor_name")
    )


def director_stats(films: DataFrame, director: str = "director") -> DataFrame:
    """Measures per exact director name, best mean rating first (nulls first), then name."""
    return (
        films.groupBy(F.col(director).alias("director_name"))
        .agg(*standard_measures())
        .orderBy(F.col("avg_rating").desc_nulls_first(), F.col("director_name").asc())
    )


def genre_stats(genres: DataFrame) -> DataFrame:
    """Measures and mean runtime per genre over film-genre rows, most films first."""
    return (
        genres.groupBy("genre_name")
        .agg(*standard_measures(), exact_mean_of_int("runtime_minutes", 0).alias("avg_runtime_minutes"))
        .orderBy(F.col("total_movies").desc(), F.col("genre_name").asc())
    )


def year_stats(films: DataFrame) -> DataFrame:
    """Measures per release year ascending; a null year is its own group, sorted last."""
    return films.groupBy("year").agg(*standard_measures()).orderBy(F.col("year").asc_nulls_last())


def decade_stats(films: DataFrame) -> DataFrame:
    """Measures per decade ((year div 10) * 10) ascending; null decade last."""
    return (
        films.groupBy(decade("year").alias("decade"))
        .agg(*standard_measures())
        .orderBy(F.col("decade").asc_nulls_last())
    )


def all_views(films: DataFrame, genres: DataFrame, director: str = "director") -> dict[str, DataFrame]:
    """The four views by name, in their export order."""
    return {
        "agg_director_stats": director_stats(films, director),
        "agg_genre_stats": genre_stats(genres),
        "agg_year_stats": year_stats(films),
        "agg_decade_stats": decade_stats(films),
    }
