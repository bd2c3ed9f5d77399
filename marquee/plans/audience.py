"""Distinct films and actors for any range of delivery days, from one small summary per day.

Distinct counts of days can't be added up, but HyperLogLog sketches can be merged. Each day's lines
are read once, to store its two sketches; every longer period is answered from the sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_list
from ..sources import store

SUMMARIES = "day_summaries"
LOG_REGISTERS = 12  # 4,096 registers: estimates are off by about 1.6%


def day_summaries(feed: DataFrame) -> DataFrame:
    """(load_date, films, actors): a sketch of the film ids and one of the cast names of each day."""
    # A film without cast keeps one row with a null name; sketches ignore nulls and repeats.
    rows = feed.select("load_date", "movie_id", F.explode_outer(split_list("stars")).alias("actor"))
    sketch = lambda column: F.hll_sketch_agg(column, LOG_REGISTERS)
    return rows.groupBy("load_date").agg(sketch("movie_id").alias("films"), sketch("actor").alias("actors"))


def store_new_days(feed: DataFrame, root: str) -> DataFrame:
    """Stores summaries of the days that have none under ``root``; returns those of all days.

    Summaries that are there stay as they are, and the lines of their days aren't read.
    """
    spark = feed.sparkSession
    stored = lambda: [spark.read.parquet(store.version_path(root, SUMMARIES, v)) for v in store.list_versions(spark, root, SUMMARIES)]
    known = [row["load_date"] for part in stored() for row in part.select("load_date").collect()]  # one per day
    new = feed.filter(~F.col("load_date").isin(known)) if known else feed
    day_summaries(new).write.parquet(store.version_path(root, SUMMARIES, store.new_version()))
    first, *rest = stored()
    for part in rest:
        first = first.unionByName(part)
    return first


def distinct_by_period(summaries: DataFrame) -> DataFrame:
    """(period, period_start, films_estimate, actors_estimate) for each day, week, month and all days."""
    start = lambda unit: F.trunc("load_date", unit)
    periods = {"day": F.col("load_date"), "week": start("week"), "month": start("month"), "all": F.lit(None).cast("date")}
    rows = F.array(*(F.struct(F.lit(name).alias("period"), first.alias("start")) for name, first in periods.items()))
    merged = summaries.select("load_date", "films", "actors", F.inline(rows)).groupBy("period", "start")
    estimate = lambda column: F.hll_sketch_estimate(F.hll_union_agg(column)).cast("double")
    merged = merged.agg(F.min("load_date").alias("first"), estimate("films").alias("films_estimate"), estimate("actors").alias("actors_estimate"))
    return merged.select("period", F.coalesce("start", "first").alias("period_start"), "films_estimate", "actors_estimate")
