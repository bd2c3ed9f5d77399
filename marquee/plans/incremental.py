"""Incremental maintenance of the film dimension from feed deliveries.

* change detection classifies films as insert, update, delete or unchanged;
* append adds unseen films with keys continuing above the largest stored key;
* type 1 upsert overwrites changed films in place, keeping surrogate keys and created_at;
* type 2 history closes changed current versions and opens new ones;
* day-by-day loading applies delivery days in date order and records which are done.

Comparisons are null-safe (a null equals only a null). A missing metascore is stored as 0,
so the feed side is read with that fill before comparing. All steps are joins on movie_id
and aggregations; per-film windows only ever see one row per delivery day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import split_list
from ..operators.latest import earliest_per_key, latest_per_key
from ..operators.numbering import dense_keys
from ..schemas import HISTORY_TRACKED_COLUMNS, MOVIE_COLUMNS, TRACKED_COLUMNS
from ..session import reliable_checkpoint
from . import star as star_plan
from .star import run_timestamp


def with_stored_metascore(films: DataFrame) -> DataFrame:
    """Feed rows with a missing metascore read as 0, as the dimension stores it."""
    return films.withColumn("metascore", F.coalesce("metascore", F.lit(0).cast("decimal(5,2)")))


def same_values(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when every column is equal between two aliased sides, nulls equal to nulls."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _next_key(stored: DataFrame, key: str = "movie_key") -> Column:
    """Largest stored key plus one, as a scalar subquery (1 for an empty table)."""
    return stored.select(F.coalesce(F.max(key), F.lit(0)) + 1).scalar()


def detect_changes(stored: DataFrame, current: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """(movie_id, change_type) for every film on either side."""
    new = with_stored_metascore(current).select("movie_id", *tracked).alias("n")
    old = stored.select("movie_id", *tracked).alias("o")
    joined = new.join(old, F.col("n.movie_id") == F.col("o.movie_id"), "full_outer")
    change = (
        F.when(F.col("o.movie_id").isNull(), "insert")
        .when(F.col("n.movie_id").isNull(), "delete")
        .when(same_values("n", "o", tracked), "unchanged")
        .otherwise("update")
    )
    return joined.select(F.coalesce("n.movie_id", "o.movie_id").alias("movie_id"), change.alias("change_type"))


def new_films(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Current films not yet stored, keyed after the largest stored key by ascending movie_id."""
    unseen = with_stored_metascore(current).join(stored.select("movie_id"), "movie_id", "left_anti")
    keyed = dense_keys(unseen.select(*MOVIE_COLUMNS), ["movie_id"], "movie_key", start=_next_key(stored))
    return keyed.select("movie_key", *MOVIE_COLUMNS)


def _stored_join(batch: DataFrame, old: DataFrame) -> DataFrame:
    """The films of ``batch`` (alias n) and ``old`` (alias o) side by side, as structs ``n`` and ``o``.

    Joined and stored once: matched rows give the merged films, the others the new ones.
    """
    joined = batch.join(old, F.col("n.movie_id") == F.col("o.movie_id"), "full_outer")
    side = lambda name, columns: F.when(F.col(f"{name}.movie_id").isNotNull(), F.struct(*(f"{name}.{c}" for c in columns))).alias(name)
    return reliable_checkpoint(joined.select(side("n", batch.columns), side("o", old.columns)))


def upsert_scd1(
    stored: DataFrame, current: DataFrame, run_ts: str | None = None, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """The merged dimension: new films inserted, changed films overwritten, keys kept.

    Stored films that are absent from the batch or unchanged stay exactly as stored, so
    replaying a batch changes nothing.
    """
    ts = run_timestamp(run_ts)
    batch = with_stored_metascore(current).select(*MOVIE_COLUMNS).alias("n")
    old = stored.select("movie_key", *MOVIE_COLUMNS, "created_at", "updated_at").alias("o")
    joined = _stored_join(batch, old)
    kept = joined.filter(F.col("o.movie_id").isNotNull())
    unseen = joined.filter(F.col("o.movie_id").isNull()).select(*[F.col(f"n.{c}").alias(c) for c in MOVIE_COLUMNS])
    changed = F.col("n.movie_id").isNotNull() & ~same_values("n", "o", tracked)
    merged = kept.select(
        F.col("o.movie_key").alias("movie_key"),
        *[F.when(changed, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in MOVIE_COLUMNS],
        F.col("o.created_at").alias("created_at"),
        F.when(changed, ts).otherwise(F.col("o.updated_at")).alias("updated_at"),
    )
    inserted = dense_keys(unseen, ["movie_id"], "movie_key", start=_next_key(stored)).select(
        "movie_key", *MOVIE_COLUMNS, ts.alias("created_at"), ts.alias("updated_at")
    )
    return merged.unionByName(inserted)


def dimension_scd2(
    versions: DataFrame,
    current: DataFrame,
    as_of: str,
    tracked: Sequence[str] = HISTORY_TRACKED_COLUMNS,
) -> DataFrame:
    """Full film history after one run: changed current versions closed at ``as_of`` and
    new versions opened; films new to the history get their first version."""
    at = F.lit(as_of).cast("timestamp_ntz")
    cols = ["movie_id", *tracked]
    current = reliable_checkpoint(current.select(*cols))
    feed = with_stored_metascore(current).select(*cols).alias("n")
    history = versions.select(*cols, "valid_from", "valid_to", "is_current")
    open_versions = history.filter(F.col("is_current")).alias("o")
    compared = open_versions.join(feed, F.col("o.movie_id") == F.col("n.movie_id"), "left")
    closes = compared.filter(F.col("n.movie_id").isNotNull() & ~same_values("n", "o", tracked)).select(
        F.col("o.movie_id").alias("movie_id")
    )
    closed_ids = closes.withColumn("_close", F.lit(True))
    kept = history.join(closed_ids, "movie_id", "left").select(
        *cols,
        "valid_from",
        F.when(F.col("_close") & F.col("is_current"), at).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("_close") & F.col("is_current"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    unknown = feed.join(history.select("movie_id").distinct(), "movie_id", "left_anti").select("movie_id")
    opened_ids = closes.unionByName(unknown)
    opened = with_stored_metascore(current).select(*cols).join(opened_ids, "movie_id").select(
        *cols, at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current")
    )
    return kept.unionByName(opened)


def replay_history(versions: DataFrame, feed: DataFrame, tracked: Sequence[str] = HISTORY_TRACKED_COLUMNS) -> DataFrame:
    """The film history that applying every delivery day in date order leaves.

    After a day a film's current version equals that day's batch row, so a day opens a version
    exactly when its row differs from the film's previous batch row, or for the first day from
    the stored current version. Each version ends where the film's next one begins. A stored
    missing metascore compares as 0. Per film the windows hold at most one row per delivery day.
    """
    columns = [*tracked, "valid_from", "valid_to", "is_current"]
    batches = with_stored_metascore(daily_batches(feed)).select("movie_id", "load_date", F.struct(*tracked).alias("_now"))
    by_day = Window.partitionBy("movie_id").orderBy("load_date")
    current = with_stored_metascore(versions.filter("is_current")).select("movie_id", F.struct(*tracked).alias("_stored"))
    compared = batches.withColumn("_before", F.lag("_now").over(by_day)).join(current, "movie_id", "left")
    changes = compared.filter(~F.col("_now").eqNullSafe(F.coalesce("_before", "_stored")))
    at = F.col("load_date").cast("timestamp_ntz")
    opened = reliable_checkpoint(changes.select("movie_id", "_now.*", at.alias("valid_from"), F.lead(at).over(by_day).alias("valid_to")))
    closed = opened.groupBy("movie_id").agg(F.min("valid_from").alias("_closed"))
    closes = F.col("is_current") & F.col("_closed").isNotNull()
    stored = versions.join(closed, "movie_id", "left").withColumns({"valid_to": F.when(closes, F.col("_closed")).otherwise(F.col("valid_to")), "is_current": F.col("is_current") & ~closes})
    return stored.select("movie_id", *columns).unionByName(opened.withColumn("is_current", F.col("valid_to").isNull()).select("movie_id", *columns))


def daily_batches(feed: DataFrame) -> DataFrame:
    """Each delivery day's batch: per (movie_id, load_date) the latest landed line."""
    return latest_per_key(feed, ["movie_id", "load_date"], ["received_at", "source_file", "line_no"])


def changes_by_day(stored: DataFrame, feed: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Per delivery day, films inserted, updated and unchanged when days apply in date order.

    A film's state before a day is its previous day's batch row (``lag`` over at most one row
    per delivery day), or the stored row before its first batch.
    """
    batches = with_stored_metascore(daily_batches(feed)).select("movie_id", "load_date", *tracked)
    state = F.struct(*[F.col(c) for c in tracked])
    w = Window.partitionBy("movie_id").orderBy("load_date")
    with_prev = batches.select(
        "movie_id",
        "load_date",
        state.alias("_now"),
        F.lag(state).over(w).alias("_prev"),
        (F.row_number().over(w) == 1).alias("_first"),
    )
    stored_state = with_stored_metascore(stored).select("movie_id", F.struct(*[F.col(c) for c in tracked]).alias("_stored"))
    joined = with_prev.join(stored_state, "movie_id", "left")
    before = F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_prev"))
    same = F.lit(True)
    for c in tracked:
        same = same & before[c].eqNullSafe(F.col("_now")[c])
    status = F.when(before.isNull(), "inserted").when(same, "unchanged").otherwise("updated")
    return (
        joined.select("load_date", status.alias("_s"))
        .groupBy("load_date")
        .agg(
            F.count_if(F.col("_s") == "inserted").alias("inserted"),
            F.count_if(F.col("_s") == "updated").alias("updated"),
            F.count_if(F.col("_s") == "unchanged").alias("unchanged"),
        )
        .orderBy("load_date")
    )


def apply_days(stored: DataFrame, day_rows: DataFrame, run_ts: str | None = None) -> DataFrame:
    """The dimension after applying the given delivery days in date order.

    Applying days one after another leaves each film with its values from the last day that
    delivered it, and numbers new films by (first day delivered, movie_id) after the largest
    stored key. Both follow from one pass over the days' rows, so a backlog of several days
    is applied with the same result as a loop over the days, without one job per day.
    """
    ts = run_timestamp(run_ts)
    latest = with_stored_metascore(
        latest_per_key(day_rows, ["movie_id"], ["load_date", "received_at", "source_file", "line_no"])
    )
    first_day = day_rows.groupBy("movie_id").agg(F.min("load_date").alias("_first_day"))
    batch = latest.join(first_day, "movie_id").select(*MOVIE_COLUMNS, "_first_day").alias("n")
    old = stored.select("movie_key", *MOVIE_COLUMNS, "created_at", "updated_at").alias("o")
    joined = _stored_join(batch, old)
    delivered = F.col("n.movie_id").isNotNull()
    changed = delivered & ~same_values("n", "o", TRACKED_COLUMNS)
    kept = joined.filter(F.col("o.movie_id").isNotNull()).select(
        F.col("o.movie_key").alias("movie_key"),
        *[F.when(delivered, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in MOVIE_COLUMNS],
        F.col("o.created_at").alias("created_at"),
        F.when(changed, ts).otherwise(F.col("o.updated_at")).alias("updated_at"),
    )
    unseen = joined.filter(F.col("o.movie_id").isNull()).select(
        *[F.col(f"n.{c}").alias(c) for c in MOVIE_COLUMNS], F.col("n._first_day").alias("_first_day")
    )
    inserted = dense_keys(unseen, ["_first_day", "movie_id"], "movie_key", start=_next_key(stored)).select(
        "movie_key", *MOVIE_COLUMNS, ts.alias("created_at"), ts.alias("updated_at")
    )
    return kept.unionByName(inserted)


# ---- refreshing the whole star from one delivery day ----------------------------------------

_NAME_DIMENSIONS = {
    "dim_directors": ("director", "director_key", "director_name"),
    "dim_genres": ("genre", "genre_key", "genre_name"),
    "dim_actors": ("stars", "actor_key", "actor_name"),
}


def append_names(dim: DataFrame, batch: DataFrame, table: str, run_ts: str | None = None) -> DataFrame:
    """A name dimension with the batch's unseen names appended, keyed after the largest key
    in order of first appearance (films by movie_id, lists left to right)."""
    column, key, name = _NAME_DIMENSIONS[table]
    if column == "director":
        seen = batch.filter(F.col("director").isNotNull()).select(
            "movie_id", F.lit(0).alias("pos"), F.col("director").alias(name)
        )
    else:
        seen = batch.select("movie_id", F.posexplode(split_list(column)).alias("pos", name))
    firsts = earliest_per_key(seen, [name], ["movie_id", "pos"]).join(dim.select(name), name, "left_anti")
    added = dense_keys(firsts, ["movie_id", "pos"], key, start=_next_key(dim, key)).select(
        key, name, run_timestamp(run_ts).alias("created_at")
    )
    return dim.select(key, name, "created_at").unionByName(added)


def _checkpointed(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: reliable_checkpoint(df) for t, df in tables.items()}


def refresh_star_from_day(
    core: dict[str, DataFrame],
    day_rows: DataFrame,
    run_ts: str | None = None,
    store: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] = _checkpointed,
) -> dict[str, DataFrame]:
    """The seven core tables after one delivery day, every existing surrogate key kept.

    Films of the day are upserted into the film dimension; unseen directors, genres and
    actors are appended to their dimensions; the fact and bridge rows of the day's films are
    replaced and all other rows kept. Only the day's films are re-resolved, so the work grows
    with the delivery, not with the warehouse.

    ``store`` writes tables by name and returns them as stored. Every table passes through it
    once, the dimensions first, and later steps read the stored rows.
    """
    batch = reliable_checkpoint(latest_per_key(day_rows, ["movie_id"], ["received_at", "source_file", "line_no"]))
    movies = upsert_scd1(core["dim_movies"], batch, run_ts)
    # The three name dimensions are independent: their key numbering runs as concurrent jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = {t: pool.submit(append_names, core[t], batch, t, run_ts) for t in _NAME_DIMENSIONS}
        dims = store({"dim_movies": movies, **{t: f.result() for t, f in futures.items()}})
    keys = dims["dim_movies"].select("movie_key", "movie_id")
    keyed = reliable_checkpoint(batch.join(keys, "movie_id").select(*star_plan.LINK_COLUMNS))
    links = star_plan.build_links(keyed, {t: dims[t].drop("created_at") for t in _NAME_DIMENSIONS}, run_ts)
    touched = keyed.select("movie_key")
    kept = {t: core[t].join(touched, "movie_key", "left_anti").select(*core[t].columns) for t in links}
    return {**dims, **store({t: kept[t].unionByName(links[t].select(*core[t].columns)) for t in links})}


def history_as_of(versions: DataFrame, as_of: str) -> DataFrame:
    """The film dimension as it stood at ``as_of``: per film the version whose half-open
    interval [valid_from, valid_to) holds that time; films not yet known are absent."""
    at = F.lit(as_of).cast("timestamp_ntz")
    live = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return versions.filter(live).select("movie_id", *HISTORY_TRACKED_COLUMNS, "valid_from", "valid_to")


def field_changes(stored: DataFrame, feed: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Every tracked field a delivery day changed: (movie_id, load_date, column_name,
    old_value, new_value), values as text, days applied in date order.

    The state before a film's first day is its stored row; a film not stored has no earlier
    state, so its first day lists no changes (it is an insert). Per film the window holds at
    most one row per delivery day.
    """
    batches = with_stored_metascore(daily_batches(feed)).select("movie_id", "load_date", *tracked)
    state = F.struct(*[F.col(c).cast("string").alias(c) for c in tracked])
    w = Window.partitionBy("movie_id").orderBy("load_date")
    with_prev = batches.select(
        "movie_id", "load_date", state.alias("_now"), F.lag(state).over(w).alias("_prev"),
        (F.row_number().over(w) == 1).alias("_first"),
    )
    stored_state = with_stored_metascore(stored).select(
        "movie_id", F.struct(*[F.col(c).cast("string").alias(c) for c in tracked]).alias("_stored")
    )
    joined = with_prev.join(stored_state, "movie_id", "left")
    before = F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_prev"))
    diffs = F.array(
        *[
            F.when(
                before.isNotNull() & ~before[c].eqNullSafe(F.col("_now")[c]),
                F.struct(F.lit(c).alias("column_name"), before[c].alias("old_value"), F.col("_now")[c].alias("new_value")),
            )
            for c in tracked
        ]
    )
    return joined.select("movie_id", "load_date", F.inline(F.filter(diffs, lambda d: d.isNotNull())))
