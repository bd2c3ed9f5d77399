"""Keeping the four aggregate views up to date from the films that a delivery touches.

Each view's measures follow from sums and counts per group. A delivery takes its films' old
figures out of the stored totals and adds the new ones, so films that it doesn't touch are
never aggregated again. Sums are exact, hence the views equal a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import STANDARD_MEASURES, decade
from ..functions.text import distinct_tokens
from ..schemas import DELIVERY_ORDER
from .views import FILM_MEASURES

#: What is stored of each film to take it out of the totals later.
FILM_STATE = ["movie_id", *DELIVERY_ORDER, "director", "genre", "year", *FILM_MEASURES]
GROUP = ["view_name", "group_name"]
#: View name in the totals, stored table, its group column and that column's type.
VIEWS = [
    ("director", "agg_director_stats", "director_name", "string"),
    ("genre", "agg_genre_stats", "genre_name", "string"),
    ("year", "agg_year_stats", "year", "int"),
    ("decade", "agg_decade_stats", "decade", "int"),
]
TOTALS = {
    "films": "bigint",
    "rated": "bigint",
    "rating": "decimal(20,2)",
    "metascore": "decimal(20,2)",
    "voted": "bigint",
    "votes": "bigint",
    "gross": "decimal(20,2)",
    "timed": "bigint",
    "runtime": "bigint",
}
TOTALS_SCHEMA = ", ".join(["view_name string", "group_name string", *(f"{name} {kind}" for name, kind in TOTALS.items())])


def _in_groups(films: DataFrame) -> DataFrame:
    """One row per film and group it belongs to; a null year or decade is a group."""
    group = lambda view, value: F.struct(F.lit(view).alias("view_name"), value.cast("string").alias("group_name"))
    genres = F.transform(distinct_tokens("genre"), lambda g: group("genre", g))
    single = F.array(group("director", F.col("director")), group("year", F.col("year")), group("decade", decade("year")))
    groups = F.concat(single, F.coalesce(genres, F.array().cast("array<struct<view_name:string,group_name:string>>")))
    return films.select(F.explode(groups).alias("g"), *FILM_MEASURES).select("g.*", *FILM_MEASURES)


def group_totals(films: DataFrame, sign: int = 1) -> DataFrame:
    """The totals of every group of ``films``, negated if ``sign`` is -1."""
    known = lambda c: F.count(F.col(c))
    value = lambda c: F.coalesce(F.sum(c), F.lit(0))
    sums = {
        "films": F.count(F.lit(1)),
        "rated": known("rating"),
        "rating": value("rating"),
        "metascore": value("metascore"),
        "voted": known("votes"),
        "votes": value("votes"),
        "gross": value("gross_millions"),
        "timed": known("runtime_minutes"),
        "runtime": value("runtime_minutes"),
    }
    signed = [(total if sign > 0 else -total).cast(TOTALS[name]).alias(name) for name, total in sums.items()]
    return _in_groups(films).groupBy(*GROUP).agg(*signed)


def changed_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The totals after ``changes``, beside those before them in columns ``old_...``."""
    sides = stored.select(*GROUP, *TOTALS, *[F.col(t).alias(f"old_{t}") for t in TOTALS])
    sides = sides.unionAll(changes.select(*GROUP, *TOTALS, *[F.lit(0).cast(kind).alias(f"old_{t}") for t, kind in TOTALS.items()]))
    return sides.groupBy(*GROUP).agg(*[F.sum(p + t).cast(kind).alias(p + t) for p in ("", "old_") for t, kind in TOTALS.items()])


def _mean(total: Column, count: Column, places: int) -> Column:
    return F.round(F.try_divide(total.cast("decimal(20,2)"), count), places).cast(f"decimal(10,{places})")


def _measures(prefix: str = "") -> list[Column]:
    """The five standard measures from the totals; null for a group without films."""
    total = lambda name: F.col(prefix + name)
    values = [
        total("films"),
        _mean(total("rating"), total("rated"), 2),
        _mean(total("metascore"), total("films"), 2),
        F.when(total("voted") > 0, total("votes")),
        total("gross"),
    ]
    return [F.when(total("films") > 0, v).alias(name) for v, name in zip(values, STANDARD_MEASURES, strict=True)]


def views_of(totals: DataFrame) -> dict[str, DataFrame]:
    """The four views by table name, with the columns that a full refresh gives them."""
    runtime = _mean(F.col("runtime"), F.col("timed"), 0).alias("avg_runtime_minutes")
    return {
        table: totals.filter(F.col("view_name") == view).select(
            F.col("group_name").cast(kind).alias(column), *_measures(), *([runtime] if view == "genre" else [])
        )
        for view, table, column, kind in VIEWS
    }


def changed_groups(totals: DataFrame) -> DataFrame:
    """Groups whose measures differ from before, with the measures they have now."""
    change = F.when(F.col("old_films") == 0, "added").when(F.col("films") == 0, "removed").otherwise("changed")
    now, old = F.struct(*_measures()), F.struct(*_measures("old_"))
    return totals.filter(~now.eqNullSafe(old)).select(*GROUP, change.alias("change"), *_measures())
