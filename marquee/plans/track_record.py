"""What was known about a film's director and cast when the film first appeared.

A model that predicts ratings must not learn from what became known later. So the features of a
film come only from deliveries before its first one. Instead of comparing each film with all
earlier ones, every change of a film adds to and takes from daily totals per person; a running
sum over the days then gives a person's record on any day. There is one row per person and day,
so nobody's record grows with the number of their films.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import distinct_tokens
from ..operators.latest import latest_per_key
from ..schemas import DELIVERY_ORDER
from ..session import reliable_checkpoint

_TOTALS = {"films": "bigint", "rated": "bigint", "rating_sum": "decimal(20,1)"}


def _people(film: str) -> Column:
    """(role, name) of the director and of each distinct name in the cast."""
    person = lambda role, name: F.struct(F.lit(role).alias("role"), name.alias("name"))
    cast = F.transform(distinct_tokens(f"{film}.stars"), lambda name: person("cast", name))
    everyone = F.concat(F.array(person("director", F.col(f"{film}.director"))), F.coalesce(cast, F.array().cast("array<struct<role:string,name:string>>")))
    return F.filter(everyone, lambda p: p["name"].isNotNull())


def records_by_day(days: DataFrame) -> DataFrame:
    """(role, name, load_date, films, rated, rating_sum): each person's record before that day.

    ``days`` holds, per film and delivery day, the film as it stood (``now``) and as it stood
    after its delivery before (``before``, null at first).
    """
    now, before = (F.struct(F.lit(sign).alias("sign"), F.col(side).alias("film")) for sign, side in ((1, "now"), (-1, "before")))
    changes = days.select("load_date", F.explode(F.array(now, before)).alias("change")).select("load_date", "change.*").filter("film IS NOT NULL")
    changes = changes.select("load_date", "sign", "film.rating", F.explode(_people("film")).alias("person"))
    signed_rating = F.when(F.col("sign") > 0, F.col("rating")).otherwise(-F.col("rating"))
    daily = changes.groupBy("person.role", "person.name", "load_date").agg(
        F.sum("sign").alias("films"), F.sum(F.when(F.col("rating").isNotNull(), F.col("sign"))).alias("rated"), F.sum(signed_rating).alias("rating_sum")
    )
    earlier = Window.partitionBy("role", "name").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("role", "name", "load_date", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast(t).alias(c) for c, t in _TOTALS.items()])


def rating_training_table(feed: DataFrame) -> DataFrame:
    """One row per film: the record of its director and cast before its debut, and its latest rating.

    ``cast_credits`` adds up the known films of each distinct name in the cast. A missing
    director or cast has no films and a null rating. An empty feed gives an empty table.
    """
    lines = latest_per_key(feed.select("movie_id", *DELIVERY_ORDER, "director", "stars", "rating"), ["movie_id", "load_date"], DELIVERY_ORDER)
    film = F.struct("director", "stars", "rating")
    by_day = Window.partitionBy("movie_id").orderBy("load_date")
    days = reliable_checkpoint(lines.select("movie_id", "load_date", film.alias("now"), F.lag(film).over(by_day).alias("before")))

    # Stored, so that the join can split a director with very many debuts on one day.
    records = reliable_checkpoint(records_by_day(days))
    debuts = days.filter("before IS NULL").select("movie_id", "load_date", F.explode(_people("now")).alias("person"))
    debuts = debuts.select("movie_id", "load_date", "person.*").join(records, ["role", "name", "load_date"])

    def total(role: str, column: str) -> Column:
        return F.sum(F.when(F.col("role") == role, F.col(column)))

    def mean_rating(role: str) -> Column:
        mean = F.try_divide(total(role, "rating_sum").cast(_TOTALS["rating_sum"]), total(role, "rated"))
        return F.round(mean, 2).cast("decimal(10,2)").alias(f"{role}_rating")

    features = debuts.groupBy("movie_id").agg(
        total("director", "films").alias("director_films"), mean_rating("director"), total("cast", "films").alias("cast_credits"), mean_rating("cast")
    )
    films = days.groupBy("movie_id").agg(F.min("load_date").alias("debut"), F.max_by("now.rating", "load_date").alias("rating"))
    return films.join(features, "movie_id", "left").select(
        "movie_id",
        "debut",
        F.coalesce("director_films", F.lit(0)).alias("director_films"),
        "director_rating",
        F.coalesce("cast_credits", F.lit(0)).alias("cast_credits"),
        "cast_rating",
        "rating",
    )
