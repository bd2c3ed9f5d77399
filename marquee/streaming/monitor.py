"""Watching deliveries as a stream: lines landed per hour, and vote counts that fall.

Both keep state across restarts. Every micro-batch writes its rows to a folder of its own, which a
replay of the batch replaces, so a stop neither loses nor doubles anything. What is known of each
film's votes lies in these folders too, beside the drops found.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import store

_HOURS = "hour timestamp_ntz, on_time_lines bigint, late_lines bigint"
_PLACE = "struct<received_at: timestamp_ntz, source_file: string, line_no: bigint>"
_HIGHEST = "array<struct<votes: int, load_date: date>>"
_DROPS = "array<struct<source_file: string, line_no: bigint, received_at: timestamp_ntz, votes: int, highest_before: int>>"
_FILMS = f"movie_id string, last {_PLACE}, highest {_HIGHEST}, drops {_DROPS}"
_KEEP_ALL_EVERY = 20


def _batch_path(target: str, checkpoint: str, number: int) -> str:
    source = sha256(checkpoint.encode()).hexdigest()[:12]  # batches of another checkpoint keep their folders
    return store.version_path(target, "batches", f"{source}-{number:012d}")


def _write_batches(rows: DataFrame, target: str, checkpoint: str, reduced: Callable[[DataFrame, int], DataFrame]) -> StreamingQuery:
    """Runs a streaming frame over all that has landed; each micro-batch, reduced, gets its own folder."""

    def write(batch: DataFrame, number: int) -> None:
        reduced(batch, number).write.mode("overwrite").parquet(_batch_path(target, checkpoint, number))

    return rows.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(write).start()


def _read_paths(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, map(spark.read.schema(schema).parquet, paths), spark.createDataFrame([], schema))


def _read_batches(spark: SparkSession, target: str, schema: str) -> DataFrame:
    return _read_paths(spark, [store.version_path(target, "batches", name) for name in store.list_versions(spark, target, "batches")], schema)


def _hourly(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour").agg(F.sum("on_time_lines").alias("on_time_lines"), F.sum("late_lines").alias("late_lines"))


def count_landings(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Counts the lines of a feed stream by their hour of arrival; ``landings_by_hour`` reads the counts.

    A line that is landed twice counts once, however far apart. That takes a state of one key per
    line: late lines may be of any age, so there is no moment from which keys could be dropped.
    """
    once = stream.select("source_file", "line_no", "received_at", "load_date").dropDuplicates(["source_file", "line_no"])
    hour = F.date_trunc("hour", F.col("received_at").cast("timestamp")).cast("timestamp_ntz")
    late = F.to_date("received_at") > F.col("load_date")
    lines = once.select(hour.alias("hour"), (~late).cast("bigint").alias("on_time_lines"), late.cast("bigint").alias("late_lines"))
    return _write_batches(lines, target, checkpoint, lambda counts, _: _hourly(counts))


def landings_by_hour(spark: SparkSession, target: str) -> DataFrame:
    """(hour, on_time_lines, late_lines): a late line came on a later date than it belongs to."""
    return _hourly(_read_batches(spark, target, _HOURS))


def _after_line(film: Column, line: Column) -> Column:
    """A film's greatest votes and the drops found, after one more line.

    ``highest`` holds the greatest votes up to each delivery day that raised them, so it is at most
    one entry a day.
    """
    highest, drops, votes, day = film["highest"], film["drops"], line["votes"], line["load_date"]
    before = F.array_max(F.filter(highest, lambda h: h["load_date"] <= day))["votes"]
    # Later days that had no more votes than this are covered by it now.
    left = F.filter(highest, lambda h: (h["load_date"] < day) | (h["votes"] > votes))
    raised = F.concat(left, F.array(F.struct(votes.alias("votes"), day.alias("load_date"))))
    drop = F.struct(*(line[c].alias(c) for c in ("source_file", "line_no", "received_at", "votes")), before.alias("highest_before"))
    return F.struct(
        F.when(before >= votes, highest).otherwise(raised).alias("highest"),
        F.when(before > votes, F.concat(drops, F.array(drop))).otherwise(drops).alias("drops"),
    )


def _watched(lines: DataFrame, known: DataFrame, keep_all: bool) -> DataFrame:
    """The films of new lines, or all known ones, with their greatest votes and the drops among the new lines.

    ``last`` is the last line seen of a film: lines up to it are repeats. It only grows, so the
    greatest of a film's known rows is the newest.
    """
    place = ["received_at", "source_file", "line_no"]
    new = lines.filter("votes IS NOT NULL").select("movie_id", F.struct(*place, "load_date", "votes").alias("line"))
    rows = new.unionByName(known.select("movie_id", F.struct("last", "highest").alias("known")), allowMissingColumns=True)
    films = rows.groupBy("movie_id").agg(F.array_sort(F.collect_set("line")).alias("lines"), F.max("known").alias("known"))
    if not keep_all:
        films = films.filter(F.size("lines") > 0)

    def at(line: Column) -> Column:
        return F.struct(*(line[c].alias(c) for c in place))

    last, none = F.col("known.last"), F.array()
    unseen = F.filter("lines", lambda line: last.isNull() | (at(line) > last))
    start = F.struct(F.coalesce("known.highest", none.cast(_HIGHEST)).alias("highest"), none.cast(_DROPS).alias("drops"))
    now = films.select("movie_id", F.greatest(last, at(F.array_max("lines"))).alias("last"), F.aggregate(unseen, start, _after_line).alias("now"))
    return now.select("movie_id", "last", "now.highest", "now.drops")


def watch_votes(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Looks for falling votes in a feed stream; ``vote_drops`` reads what it found.

    Lines must land in the order in which they were received, as they do in a landing folder;
    within a micro-batch any order will do. Repeated lines and lines without votes raise nothing.
    A micro-batch keeps what is known of its own films; now and then one keeps all films, so that
    later ones need no folder before it.
    """

    def watched(lines: DataFrame, number: int) -> DataFrame:
        since = max(number - 1, 0) // _KEEP_ALL_EVERY * _KEEP_ALL_EVERY
        earlier = [_batch_path(target, checkpoint, i) for i in range(since, number)]
        return _watched(lines, _read_paths(lines.sparkSession, earlier, _FILMS), number % _KEEP_ALL_EVERY == 0)

    lines = stream.select("movie_id", "source_file", "line_no", "received_at", "load_date", "votes")
    return _write_batches(lines, target, checkpoint, watched)


def vote_drops(spark: SparkSession, target: str) -> DataFrame:
    """Each line whose votes were below the film's greatest by then, with that greatest count.

    Only earlier lines of the same or an earlier delivery day count, so a late file is never
    measured against newer deliveries.
    """
    drops = _read_batches(spark, target, _FILMS).select("movie_id", F.explode("drops").alias("drop"))
    return drops.select("drop.source_file", "drop.line_no", "movie_id", "drop.received_at", "drop.votes", "drop.highest_before")
