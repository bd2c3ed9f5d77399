"""Warehouse jobs: full refresh, its two halves, view export, load checks and incremental loads.

A ``Warehouse`` is a root folder (any Hadoop-compatible URI) with the layers staging, core
and analytics; every table is published as a new complete version and then made visible
(``sources.store``), so a failed run leaves readers on the previous tables and a rerun writes
the same rows again. Row counts come from observed metrics of each write, so counting costs
no second pass. Checks run before the first write; an empty feed stops the job with nothing
written.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import CORE_TABLES, DELIVERY_ORDER, DIMENSION_TABLES, FEED_COLUMNS, MOVIE_COLUMNS, STAGING_TABLES, VIEW_NAMES, WAREHOUSE_SCHEMAS, layer_of, table_schema
from ..session import checkpoint_dir, reliable_checkpoint
from ..sources import store
from . import incremental, names, quality, star, track_record, view_refresh, views, withdrawal
from .snapshot import current_films, star_films

log = logging.getLogger(__name__)

QUALITY_TABLE = "load_violations"
VISIBLE_TABLE = "visible_versions"


@dataclass
class Warehouse:
    """The warehouse's tables under ``root``; ``database_prefix`` also names catalog databases."""

    spark: SparkSession
    root: str
    database_prefix: str | None = None
    written: dict[str, int] = field(default_factory=dict)
    read_counts: dict[str, int] = field(default_factory=dict)
    _new: dict[str, str] = field(default_factory=dict)
    _depth: int = 0

    @contextmanager
    def run(self) -> Iterator[None]:
        """Tables published inside become visible to readers together, when the run ends.

        The run itself reads its own new versions. A run that fails shows none of them. Runs
        may be nested; the outermost one counts.
        """
        self._depth += 1
        try:
            yield
            if self._depth == 1 and self._new:
                rows = self.spark.createDataFrame(sorted(self._new.items()), "table_name string, version string")
                store.publish(rows.coalesce(1), self.root.rstrip("/"), VISIBLE_TABLE)
                for table, version in self._new.items():
                    store.switch_readers(self.spark, self._layer_root(table), table, version, self._database(table))
        finally:
            self._depth -= 1
            if not self._depth:
                self._new = {}

    def _visible(self) -> dict[str, str]:
        """The version of each table that readers see: the newest that a finished run has listed.

        Every run lists only its own tables, so runs at the same time don't undo each other.
        """
        root = self.root.rstrip("/")
        lists = [store.version_path(root, VISIBLE_TABLE, v) for v in store.list_versions(self.spark, root, VISIBLE_TABLE)]
        rows = self.spark.read.parquet(*lists).collect() if lists else []
        return dict(sorted((r["table_name"], r["version"]) for r in rows))

    def _version(self, table: str) -> str | None:
        return self._new.get(table) or self._visible().get(table)

    def _layer_root(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer_of(table)}"

    def _database(self, table: str) -> str | None:
        return f"{self.database_prefix}{layer_of(table)}" if self.database_prefix else None

    def read(self, table: str) -> DataFrame:
        return self.read_all([table])[table]

    def read_all(self, tables: list[str]) -> dict[str, DataFrame]:
        """Tables that belong together, all as they stand at one moment."""
        known = self._new if set(tables) <= self._new.keys() else self._visible() | self._new
        for table in tables:
            if table not in known:
                raise LookupError(f"table {table} has not been written under {self.root}")
        return {t: self.spark.read.parquet(store.version_path(self._layer_root(t), t, known[t])) for t in tables}

    def exists(self, table: str) -> bool:
        return self._version(table) is not None

    def publish(self, table: str, df: DataFrame, version: str | None = None) -> DataFrame:
        """Write a new version of ``table`` and record the rows written (observed during the write).

        A table with a declared schema must match its column names and types exactly; a
        mismatch stops the write, so a stored table never drifts from its declaration.
        """
        _check_declared(table, df)
        obs = Observation(f"rows_{table}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        version = version or store.new_version()
        path = store.version_path(self._layer_root(table), table, version)
        observed.write.mode("errorifexists").parquet(path)
        self.written[table] = int(obs.get["rows"])
        log.info("wrote %s rows to %s", self.written[table], table)
        if self._depth:
            self._new[table] = version
        else:
            with self.run():
                self._new[table] = version
        return self.spark.read.parquet(path)

    def row_metrics(self) -> DataFrame:
        """(table_name, rows_read, rows_written) for the tables this run wrote.

        rows_read counts the source rows each table was derived from: the feed lines read for
        the staging tables and the current films for the tables built from them.
        """
        rows = [(t, self.read_counts.get(t), n) for t, n in self.written.items()]
        return self.spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")

    def publish_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables as concurrent Spark jobs sharing the cluster."""
        with self.run(), ThreadPoolExecutor(max_workers=max(1, min(len(tables), 4))) as pool:
            futures = {name: pool.submit(self.publish, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def declare(self) -> None:
        """Create the eleven typed warehouse tables, empty, where they do not exist yet."""
        known = self._visible() | self._new
        absent = {t: schema for tables in WAREHOUSE_SCHEMAS.values() for t, schema in tables.items() if t not in known}
        if absent:
            self.publish_all({t: self.spark.createDataFrame([], schema) for t, schema in absent.items()})

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Publish ``table`` with ``rows`` added, matching columns by name.

        A table that does not exist yet is created from ``rows``. Stored rows are carried over
        unchanged into the new version, so readers never see a half-appended table.
        """
        if not self.exists(table):
            return self.publish(table, rows)
        stored = self.read(table)
        return self.publish(table, stored.unionByName(rows.select(*stored.columns)))

    def truncate(self, tables: list[str]) -> None:
        """Replace each table by an empty version with the same columns."""
        with self.run():
            for table in tables:
                schema = self.read(table).schema if self.exists(table) else table_schema(table)
                self.publish(table, self.spark.createDataFrame([], schema))

    def counts(self, tables: list[str]) -> DataFrame:
        """(table_name, row_count) for tables written by this run, in the given order."""
        rows = [(t, self.written[t]) for t in tables]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


def _check_declared(table: str, df: DataFrame) -> None:
    declared = {t: schema for tables in WAREHOUSE_SCHEMAS.values() for t, schema in tables.items()}
    if table not in declared:
        return
    want = [(f.name, f.dataType.simpleString()) for f in declared[table].fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if got != want:
        raise TypeError(f"{table} does not match its declared columns: {got} != {want}")


def _require_rows(current: DataFrame) -> None:
    if current.isEmpty():
        raise ValueError("the feed holds no films; nothing was written")


def _checked_current(feed: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Current films, their load-check violations and the feed lines read, all computed
    before anything is written."""
    lines = Observation("feed_lines_read")
    current = reliable_checkpoint(current_films(feed.observe(lines, F.count(F.lit(1)).alias("rows"))))
    _require_rows(current)
    checks = reliable_checkpoint(quality.violations(current, feed))
    return current, checks, int(lines.get["rows"])


def load_staging_and_dims(wh: Warehouse, feed: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Stage the current films and load the four keyed dimensions; returns the eight counts."""
    current, checks, lines_read = _checked_current(feed)
    with wh.run():
        wh.declare()
        wh.publish_all(star.build_staging(current, run_ts))
        stg = wh.read("stg_movies")
        films = wh.written["stg_movies"]
        wh.read_counts.update({t: lines_read for t in STAGING_TABLES})
        wh.read_counts.update({t: films for t in DIMENSION_TABLES})
        dims = star.build_dimensions_concurrently(stg, run_ts)
        wh.publish_all({**dims, QUALITY_TABLE: checks.withColumn("checked_at", star.run_timestamp(run_ts))})
    for table, n in wh.read_counts.items():
        log.info("%s: read %s rows, wrote %s", table, n, wh.written.get(table))
    return wh.counts([*STAGING_TABLES, "dim_movies", "dim_directors", "dim_genres", "dim_actors"])


def keyed_from_warehouse(wh: Warehouse) -> DataFrame:
    """Staged films with their movie_key, resolved through the film dimension's natural key."""
    films = wh.read("dim_movies").select("movie_key", "movie_id")
    return wh.read("stg_movies").join(films, "movie_id")


def load_fact_and_bridges(wh: Warehouse, run_ts: str | None = None) -> DataFrame:
    """Resolve natural keys against the stored dimensions and reload fact and bridges.

    Each table is replaced by a new version, so a rerun leaves the same rows, never duplicates.
    """
    # Three writers read the keyed films; cached, the join of two stored tables runs once
    # (a lost executor recomputes its share from storage).
    keyed = keyed_from_warehouse(wh).select(*star.LINK_COLUMNS).persist()
    dims = {t: wh.read(t) for t in ["dim_directors", "dim_genres", "dim_actors"]}
    films = wh.written.get("stg_movies") or wh.read("stg_movies").count()
    wh.read_counts.update({t: films for t in ["fact_movie_performance", "bridge_movie_genre", "bridge_movie_actor"]})
    try:
        wh.publish_all(star.build_links(keyed, dims, run_ts))
    finally:
        keyed.unpersist()
    return wh.counts(["fact_movie_performance", "bridge_movie_genre", "bridge_movie_actor"])


def star_frames(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Film rows (fact joined to film and director dimensions) and film-genre rows from storage.

    They hold only what the views read, so caching them keeps no titles or descriptions.
    """
    fact = wh.read("fact_movie_performance")
    films = (
        fact.join(wh.read("dim_movies").drop("created_at", "updated_at"), "movie_key")
        .join(wh.read("dim_directors").drop("created_at"), "director_key")
        .select("movie_key", "director_name", "year", *views.FILM_MEASURES)
    )
    genres = (
        wh.read("bridge_movie_genre")
        .join(wh.read("dim_genres").drop("created_at"), "genre_key")
        .join(films.select("movie_key", *views.FILM_MEASURES), "movie_key")
        .select("genre_name", *views.FILM_MEASURES)
    )
    return films, genres


def build_views(wh: Warehouse) -> DataFrame:
    """Compute the four views from the stored star, store them and register them by name."""
    films, genres = star_frames(wh)
    # Four views read the same joins of stored tables; cache them for the concurrent writes.
    films, genres = films.persist(), genres.persist()
    try:
        wh.publish_all(views.all_views(films, genres, director="director_name"))
    finally:
        films.unpersist()
        genres.unpersist()
    return wh.counts(VIEW_NAMES)


def full_refresh(wh: Warehouse, feed: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse from the feed; returns the row count of every table."""
    with wh.run():
        load_staging_and_dims(wh, feed, run_ts)
        load_fact_and_bridges(wh, run_ts)
        build_views(wh)
    return wh.counts([*STAGING_TABLES, *CORE_TABLES, *VIEW_NAMES])


def append_to_dimensions(wh: Warehouse, current: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Append the films and names of ``current`` that the four dimensions lack, keyed after the largest key.

    Absent tables are created; stored rows stay as they are. Returns (table_name, rows_before,
    rows_appended, rows_after).
    """
    ts = star.run_timestamp(run_ts)
    current = reliable_checkpoint(current)
    rows = []
    with wh.run():
        for table in DIMENSION_TABLES:
            stored = wh.read(table) if wh.exists(table) else wh.spark.createDataFrame([], table_schema(table))
            if table == "dim_movies":
                added = incremental.new_films(stored, current).withColumn("created_at", ts).withColumn("updated_at", ts)
            else:
                known = stored.select(ROW_IDENTITIES[table][0])
                added = incremental.append_names(stored, current, table, run_ts).join(known, known.columns[0], "left_anti")
            before = stored.count()
            wh.append(table, reliable_checkpoint(added.select(*stored.columns)))
            rows.append((table, before, wh.written[table] - before, wh.read(table).count()))
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_appended bigint, rows_after bigint")


def truncate_core(wh: Warehouse) -> DataFrame:
    """Empty the core tables, those that refer to others first; (table_name, rows_removed, rows_left)."""
    tables = [t for t in CORE_TABLES if t not in DIMENSION_TABLES] + [t for t in CORE_TABLES if t in DIMENSION_TABLES]
    removed = {t: wh.read(t).count() for t in tables}
    wh.truncate(tables)
    rows = [(t, n, wh.read(t).count()) for t, n in removed.items()]
    return wh.spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")


def load_summary_long(wh: Warehouse) -> DataFrame:
    """(table_name, row_count) for the seven core tables and the four views, as stored."""
    tables = [*CORE_TABLES, *VIEW_NAMES]
    return wh.spark.createDataFrame([(t, wh.read(t).count()) for t in tables], "table_name string, row_count bigint")


def data_quality_check(wh: Warehouse) -> DataFrame:
    """Row counts of the seven stored core tables; fails unless every table has rows."""
    counts = wh.spark.createDataFrame(
        [(t, wh.read(t).count()) for t in CORE_TABLES], "table_name string, row_count bigint"
    )
    return quality.core_table_check(counts)


def export_views(wh: Warehouse, films: DataFrame, genres: DataFrame, out_dir: str) -> DataFrame:
    """Store the four views and export each as one headed CSV file, in report order.

    Decimals are written as plain numbers. The returned counts are read back from the files,
    so they prove the export round-trips.
    """
    counts = []
    for name, view in views.all_views(films, genres, director="director_name").items():
        stored = wh.publish(name, view)
        path = f"{out_dir.rstrip('/')}/{name}"
        # Checkpointed, so that many tasks sort and the last one only writes the file. Unlike a
        # table read back, a checkpoint keeps its partitions in order.
        checkpoint_dir(wh.spark)
        stored.orderBy(*_view_order(name)).checkpoint().coalesce(1).write.mode("overwrite").csv(
            path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        counts.append((name, wh.spark.read.csv(path, header=True, escape='"', multiLine=True).count()))
    return wh.spark.createDataFrame(counts, "view_name string, row_count bigint")


def conform_names(wh: Warehouse, films: DataFrame) -> DataFrame:
    """Store ``films`` under merged names; returns each name with its merged spelling."""
    found, renamed = names.conform_names(films)
    wh.publish("conformed_films", renamed)
    return found


def quarantine_load(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Load each film's latest line that passes all rules, and store every other line once with its reasons.

    Both tables become visible together. A loaded film's ``newer_rejected`` counts its
    quarantined lines that came after the loaded one. A line landed twice is one line.
    """
    lines = quality.judged_lines(feed.select(*DELIVERY_ORDER, *FEED_COLUMNS))
    with wh.run():
        bad = wh.publish("quarantined_lines", lines.filter(F.size("reasons") > 0).dropDuplicates(["source_file", "line_no"]))
        good = reliable_checkpoint(current_films(lines.filter(F.size("reasons") == 0)).drop("reasons"))
        place = F.struct(*DELIVERY_ORDER)
        pairs = bad.select("movie_id", place.alias("_bad")).join(good.select("movie_id", place.alias("_loaded")), "movie_id")
        newer = pairs.filter(F.col("_bad") > F.col("_loaded")).groupBy("movie_id").agg(F.count(F.lit(1)).alias("newer_rejected"))
        loaded = good.join(newer, "movie_id", "left").withColumns(
            {c: F.coalesce(c, F.lit(0).cast(good.schema[c].dataType)) for c in ("metascore", "gross_millions")}
        )
        columns = ["movie_id", "source_file", "line_no", *FEED_COLUMNS[1:]]
        return wh.publish("loaded_films", loaded.select(*columns, F.coalesce("newer_rejected", F.lit(0)).cast("bigint").alias("newer_rejected")))


def _view_order(name: str):
    if name == "agg_director_stats":
        return [F.col("avg_rating").desc_nulls_first(), F.col("director_name").asc()]
    if name == "agg_genre_stats":
        return [F.col("total_movies").desc(), F.col("genre_name").asc()]
    key = "year" if name == "agg_year_stats" else "decade"
    return [F.col(key).asc_nulls_last()]


# ---- incremental jobs ----------------------------------------------------------------------


def append_new_films(stored: DataFrame, current: DataFrame, root: str, name: str = "dim_movies") -> DataFrame:
    """Publish the dimension with unseen films appended; returns only the appended rows.

    Stored rows are carried over unchanged; a rerun against the published version finds no
    unseen film and appends nothing.
    """
    added = reliable_checkpoint(incremental.new_films(stored, current))
    ts = star.run_timestamp(None)
    stamped = added.withColumn("created_at", ts).withColumn("updated_at", ts)
    store.publish(stored.unionByName(stamped, allowMissingColumns=True), root, name)
    return added


def upsert_scd1(stored: DataFrame, current: DataFrame, root: str, run_ts: str, name: str = "dim_movies") -> DataFrame:
    """Merge the batch into the dimension, publish it to a new location and switch readers."""
    return store.publish(incremental.upsert_scd1(stored, current, run_ts), root, name)


def dimension_scd2(versions: DataFrame, current: DataFrame, root: str, as_of: str, name: str = "film_versions"):
    """Apply one run to the film history and publish the new history."""
    return store.publish(incremental.dimension_scd2(versions, current, as_of), root, name)


def history_backfill(versions: DataFrame, feed: DataFrame, root: str, name: str = "film_versions") -> DataFrame:
    """Replay every delivery day onto the stored film history and publish the rebuilt history."""
    return store.publish(incremental.replay_history(versions, feed), root, name)


DONE_DAYS = "loaded_days"


def daily_incremental_load(
    spark: SparkSession,
    feed: DataFrame,
    initial: DataFrame,
    root: str,
    max_days: int | None = None,
    run_ts: str | None = None,
    name: str = "dim_movies",
) -> DataFrame:
    """Apply pending delivery days in date order to the stored dimension.

    Each day's rows are read alone (the day filter reaches the Parquet scan), reduced to one per
    film and stored as the day's batch. A rerun after a stop goes on with the days that have no
    batch yet. The batches are then merged into the dimension in one pass, and a ``loaded_days``
    table beside it lists the merged days; with nothing pending a rerun changes nothing.
    ``max_days`` bounds the days merged per pass.
    """
    available = [r["load_date"] for r in feed.select("load_date").distinct().collect()]
    return _load_days(
        spark, available, lambda days: feed.filter(F.col("load_date").isin(days)), initial, root, max_days, run_ts, name
    )


def landing_days(spark: SparkSession, landing_root: str) -> list:
    """Delivery days that have a ``YYYY-MM-DD`` folder under the landing root."""
    import datetime as dt

    jpath = spark._jvm.org.apache.hadoop.fs.Path(landing_root)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    days = []
    for status in fs.listStatus(jpath):
        if status.isDirectory():
            try:
                days.append(dt.date.fromisoformat(status.getPath().getName()))
            except ValueError:
                continue
    return days


def daily_load_from_landing(
    spark: SparkSession,
    landing_root: str,
    initial: DataFrame,
    root: str,
    max_days: int | None = None,
    run_ts: str | None = None,
    name: str = "dim_movies",
) -> DataFrame:
    """The day-by-day load reading landing folders: each pass reads only its days' folders."""
    from ..sources.landing import read_landing_days

    return _load_days(
        spark,
        landing_days(spark, landing_root),
        lambda days: read_landing_days(spark, landing_root, days),
        initial,
        root,
        max_days,
        run_ts,
        name,
    )


def _day_batches(spark: SparkSession, days: list, rows_of_days, root: str) -> DataFrame:
    """The latest line per film of each day, every day stored by a job of its own."""

    def stored(day) -> str:
        table = f"day_batches/{day}"
        if versions := store.list_versions(spark, root, table):
            return store.version_path(root, table, versions[-1])
        path = store.version_path(root, table, store.new_version())
        batch = incremental.daily_batches(rows_of_days([day]).select(*DELIVERY_ORDER, *MOVIE_COLUMNS))
        batch.write.parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=4) as pool:
        return spark.read.parquet(*pool.map(stored, days))


def _load_days(spark, available, rows_of_days, initial, root, max_days, run_ts, name) -> DataFrame:
    while True:
        current_dim = store.read_latest(spark, root, name)
        if current_dim is None:
            current_dim = initial
        done = store.read_latest(spark, root, DONE_DAYS)
        done_days = {r["load_date"] for r in done.collect()} if done is not None else set()
        pending = sorted(d for d in set(available) if d not in done_days)
        if not pending:
            return current_dim
        batch_days = pending[: max_days or len(pending)]
        batches = _day_batches(spark, batch_days, rows_of_days, root)
        store.publish(incremental.apply_days(current_dim, batches, run_ts), root, name)
        done_now = spark.createDataFrame([(d,) for d in batch_days], "load_date date")
        store.publish(done_now if done is None else done.unionByName(done_now), root, DONE_DAYS)


# ---- one-day refresh of the whole star ------------------------------------------------------

# What a row stands for. Surrogate keys never change, so in links they stand for their names.
ROW_IDENTITIES = {
    "dim_movies": ["movie_id"],
    "dim_directors": ["director_name"],
    "dim_genres": ["genre_name"],
    "dim_actors": ["actor_name"],
    "fact_movie_performance": ["movie_key"],
    "bridge_movie_genre": ["movie_key", "genre_key"],
    "bridge_movie_actor": ["movie_key", "actor_key"],
}
NAME_DIMENSIONS = ["dim_directors", "dim_genres", "dim_actors"]


def core_before_day(catalog: DataFrame, feed: DataFrame, day, run_ts: str | None = None) -> dict[str, DataFrame]:
    """The seven core tables as they stood before ``day``: the stored catalog merged with the
    films delivered earlier, and the name dimensions, fact and bridges built from them."""
    before = current_films(feed.filter(F.col("load_date") < day))
    movies = reliable_checkpoint(incremental.upsert_scd1(catalog, before, run_ts))
    dims = star.build_dimensions_concurrently(before, run_ts, with_movies=False)
    core = {"dim_movies": movies, **{t: dims[t] for t in NAME_DIMENSIONS}}
    keyed = before.join(movies.select("movie_key", "movie_id"), "movie_id")
    links = star.build_links(keyed, {t: core[t].drop("created_at") for t in NAME_DIMENSIONS}, run_ts)
    core.update({t: reliable_checkpoint(df) for t, df in links.items()})
    return core


def refresh_summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, rows_added, rows_removed, rows_after) for the seven core tables."""

    def compared(table: str) -> DataFrame:
        identity = ROW_IDENTITIES[table]
        sides = before[table].select(*identity, F.lit(1).alias("old"), F.lit(0).alias("new"))
        sides = sides.union(after[table].select(*identity, F.lit(0), F.lit(1)))
        both = sides.groupBy(*identity).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        return both.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("old"), F.lit(0)).alias("rows_before"),
            F.count_if(F.col("old") == 0).alias("rows_added"),
            F.count_if(F.col("new") == 0).alias("rows_removed"),
            F.coalesce(F.sum("new"), F.lit(0)).alias("rows_after"),
        )

    return reliable_checkpoint(reduce(DataFrame.unionByName, [compared(table) for table in CORE_TABLES]))


def refresh_warehouse_from_day(wh: Warehouse, day_rows: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Apply one delivery day to the stored core tables and publish their new versions.

    Existing surrogate keys never change; readers switch to the new versions only once all
    seven are written. Returns the per-table summary of rows before and after.
    """
    before = wh.read_all(CORE_TABLES)
    with wh.run():
        after = incremental.refresh_star_from_day(before, day_rows, run_ts, store=wh.publish_all)
    return refresh_summary(before, after)


# ---- views, withdrawals and training data ---------------------------------------------------


def refresh_views(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Bring the four stored views up to date with delivered ``rows``; returns the groups that changed.

    The first call builds the views. The warehouse keeps each film's latest figures beside them,
    so rows that it already holds, or older ones, change nothing. All tables switch together.
    """
    batch = reliable_checkpoint(current_films(rows.select(*view_refresh.FILM_STATE)))
    stored = wh.read("viewed_films") if wh.exists("viewed_films") else wh.spark.createDataFrame([], batch.schema)
    totals = wh.read("view_totals") if wh.exists("view_totals") else wh.spark.createDataFrame([], view_refresh.TOTALS_SCHEMA)
    old = reliable_checkpoint(stored.join(batch.select("movie_id"), "movie_id", "left_semi"))
    new = reliable_checkpoint(current_films(old.unionByName(batch)))
    changes = view_refresh.group_totals(star_films(old), -1).unionByName(view_refresh.group_totals(star_films(new)))
    after = reliable_checkpoint(view_refresh.changed_totals(totals, changes))
    filled = after.filter("films > 0").select(*totals.columns)
    untouched = stored.join(batch.select("movie_id"), "movie_id", "left_anti")
    wh.publish_all({"viewed_films": untouched.unionByName(new), "view_totals": filled, **view_refresh.views_of(filled)})
    return view_refresh.changed_groups(after)


def withdraw_incomplete_files(wh: Warehouse, feed: DataFrame, landing_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store all films as they stand without incomplete landing files; returns those that this touches."""
    films = reliable_checkpoint(withdrawal.films_without_incomplete_files(feed, landing_files, catalog))
    wh.publish("films_after_withdrawal", films.filter("outcome <> 'removed'").select(*MOVIE_COLUMNS))
    touched = films.filter("withdrawn_file IS NOT NULL")
    return touched.select("movie_id", "withdrawn_file", "outcome", "source_file", "line_no", "title", "year", "rating")


def rating_training_table(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Store the training table for rating prediction; returns it as stored."""
    return wh.publish("rating_training", track_record.rating_training_table(feed))
