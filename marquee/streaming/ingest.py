"""Continuous ingestion of feed deliveries into a latest-version-per-film table.

The target keeps, per movie_id, the line with the greatest (load_date, received_at,
source_file, line_no) seen so far. That rule is a maximum, so it is idempotent and order-free:
a late file with an older load_date never replaces newer values, and an exact repeated line
changes nothing.

Every micro-batch writes its films' latest lines to a folder of its own. A batch that is
replayed after a stop replaces only that folder, so nothing is lost or doubled, and the cost of
a batch does not depend on the size of the table. Readers take the latest line per film over
all folders. From time to time the folders are merged into a new base, which readers use once
it is complete; folders that a base covers can be removed at leisure.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.latest import latest_per_key
from ..schemas import DELIVERY_ORDER, FEED_COLUMNS
from ..sources import store

TARGET_COLUMNS = ["movie_id", "load_date", "received_at", "source_file", "line_no"] + [
    c for c in FEED_COLUMNS if c != "movie_id"
]


def _folders(spark: SparkSession, target: str) -> tuple[str | None, list[str]]:
    """The newest complete base and the complete batch folders that it does not cover."""
    base = store.list_versions(spark, target, "base")[-1:]
    batches = store.list_versions(spark, target, "batches")
    if not base:
        return None, batches
    covered = spark.read.parquet(store.version_path(target, "covered", base[0]))
    done = {r["batch"] for r in covered.collect()}
    return base[0], [b for b in batches if b not in done]


def write_batch(batch: DataFrame, target: str, name: str) -> None:
    """Write the latest line of each film in a batch to the batch's own folder."""
    latest = latest_per_key(batch.select(*TARGET_COLUMNS), ["movie_id"], DELIVERY_ORDER)
    latest.write.mode("overwrite").parquet(store.version_path(target, "batches", name))


def merge_batches(spark: SparkSession, target: str) -> None:
    """Merge base and batches into a new base; readers switch once it is complete."""
    _, batches = _folders(spark, target)
    if not batches:
        return
    version = store.new_version()
    earlier = store.list_versions(spark, target, "base")[-1:]
    covered = [spark.read.parquet(store.version_path(target, "covered", v)) for v in earlier]
    names = spark.createDataFrame([(b,) for b in batches], "batch string")
    for more in covered:
        names = names.unionByName(more)
    # The list of covered batches comes first: a base is used only when it is there too.
    names.coalesce(1).write.parquet(store.version_path(target, "covered", version))
    read_target(spark, target).write.parquet(store.version_path(target, "base", version))


def ingest(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    merge_every: int = 20,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that keeps ``target`` at the latest version of each film.

    ``stream`` is any streaming DataFrame of feed lines (files, a message bus). With
    ``available_now`` the query processes what is there and stops; otherwise it runs on a
    processing-time trigger. Restarting with the same ``checkpoint`` resumes without loss or
    duplicates. After every ``merge_every`` batches the target is merged into a new base.
    """
    source = sha256(checkpoint.encode()).hexdigest()[:12]  # batches of another checkpoint keep their folders

    def take(batch: DataFrame, number: int) -> None:
        write_batch(batch, target, f"{source}-{number:012d}")
        if (number + 1) % merge_every == 0:
            merge_batches(batch.sparkSession, target)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The ingested films: one row per movie_id with its latest delivered line."""
    base, batches = _folders(spark, target)
    paths = [store.version_path(target, "batches", b) for b in batches]
    if base:
        paths.append(store.version_path(target, "base", base))
    if not paths:
        raise LookupError(f"nothing has been ingested to {target} yet")
    rows = reduce(DataFrame.unionByName, [spark.read.parquet(p).select(*TARGET_COLUMNS) for p in paths])
    return latest_per_key(rows, ["movie_id"], DELIVERY_ORDER).select(*TARGET_COLUMNS)


def feed_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int = 8) -> DataFrame:
    """Feed lines from Parquet files landing in ``landing``, read as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
