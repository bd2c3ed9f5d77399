"""Film measures by decade, certificate and genre, with every subtotal and the grand total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import decade
from .views import film_genres

def _sums() -> dict[str, Column]:
    return {
        "total_movies": F.count(F.lit(1)),
        "rating": F.sum("rating"),
        "rated": F.count("rating"),
        "metascore": F.sum(F.coalesce("metascore", F.lit(0).cast("decimal(5,2)"))),
        "votes": F.sum(F.col("votes").cast("bigint")),
        "gross": F.sum(F.coalesce("gross_millions", F.lit(0).cast("decimal(10,2)"))),
    }


def _subtotals(films: DataFrame, fixed: list[str]) -> DataFrame:
    """Sums for every subset of decade and certificate, each time with the ``fixed`` columns.

    All measures are sums, so films are reduced to one row per finest group before any subtotal
    is made; only those rows are then repeated for each subset.
    """
    finest = films.groupBy("decade", "certificate", *fixed).agg(*(total.alias(name) for name, total in _sums().items()))
    subsets = [[], ["decade"], ["certificate"], ["decade", "certificate"]]
    totals = finest.groupingSets([[*subset, *fixed] for subset in subsets], "decade", "certificate", *fixed)
    label = F.concat_ws("+", *(F.when(F.grouping(c) == 0, c) for c in ("decade", "certificate")), *map(F.lit, fixed))
    return totals.agg(label.alias("grouped_by"), *(F.sum(name).alias(name) for name in _sums()))


def measures_with_subtotals(films: DataFrame) -> DataFrame:
    """The standard measures per group of each subset of decade, certificate and genre.

    ``grouped_by`` names the subset (``decade+genre``; ``total`` for none); a column outside it is
    null, while within it null is a group of its own. A film counts once under each of its
    genres, and once where genre isn't part of the subset.
    """
    films = films.withColumn("decade", decade("year"))
    plain = _subtotals(films, [])
    by_genre = _subtotals(film_genres(films, "decade", "certificate").withColumnRenamed("genre_name", "genre"), ["genre"])
    mean = lambda total, count: F.round(F.try_divide(total, count), 2).cast("decimal(10,2)")
    return plain.unionByName(by_genre, allowMissingColumns=True).filter("total_movies > 0").select(
        F.when(F.col("grouped_by") == "", "total").otherwise(F.col("grouped_by")).alias("grouped_by"),
        "decade",
        "certificate",
        F.col("genre").alias("genre_name"),
        "total_movies",
        mean("rating", "rated").alias("avg_rating"),
        mean("metascore", "total_movies").alias("avg_metascore"),
        F.col("votes").alias("total_votes"),
        F.col("gross").cast("decimal(20,2)").alias("total_gross_millions"),
    )
