"""Warehouse jobs: reruns, empty feeds, failed runs, incremental loads and streaming."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import incremental, jobs, quality
from marquee.plans.snapshot import current_films
from marquee.schemas import CORE_TABLES, MOVIE_COLUMNS
from marquee.sources import store
from marquee.sources.tables import read_catalog, read_feed, read_versions
from marquee.streaming.ingest import feed_stream, ingest, merge_batches, read_target, write_batch

from .builders import feed


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_full_refresh_rerun_gives_same_tables(spark, small_root, scratch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    source = read_feed(spark, small_root)
    jobs.full_refresh(wh, source, "2026-12-01 00:00:00")
    first = {t: _rows(wh.read(t).drop("created_at", "updated_at", "load_timestamp")) for t in jobs.CORE_TABLES}
    jobs.full_refresh(wh, source, "2026-12-01 00:00:00")
    for table, rows in first.items():
        assert _rows(wh.read(table).drop("created_at", "updated_at", "load_timestamp")) == rows
    assert len(store.list_versions(spark, os.path.join(scratch, "wh", "core"), "dim_movies")) == 3


def test_empty_feed_writes_nothing(spark, small_root, scratch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    empty = read_feed(spark, small_root).limit(0)
    with pytest.raises(ValueError):
        jobs.full_refresh(wh, empty)
    assert not os.path.exists(os.path.join(scratch, "wh"))


def test_failed_run_leaves_previous_tables_readable(spark, small_root, scratch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.load_staging_and_dims(wh, read_feed(spark, small_root))
    before = wh.read("dim_movies").count()
    with pytest.raises(ValueError):
        jobs.load_staging_and_dims(wh, read_feed(spark, small_root).limit(0))
    assert wh.read("dim_movies").count() == before


def test_data_quality_check_fails_on_empty_core_table(spark, scratch):
    counts = spark.createDataFrame([("dim_movies", 3), ("dim_actors", 0)], "table_name string, row_count bigint")
    with pytest.raises(ValueError):
        jobs.quality.core_table_check(counts)


def test_scd1_replay_changes_nothing(spark, medium_root, scratch):
    stored = read_catalog(spark, medium_root)
    current = current_films(read_feed(spark, medium_root))
    once = jobs.upsert_scd1(stored, current, scratch, "2026-12-01 00:00:00")
    twice = incremental.upsert_scd1(once, current, "2026-12-02 00:00:00")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_append_rerun_appends_nothing(spark, small_root, scratch):
    current = current_films(read_feed(spark, small_root))
    added = jobs.append_new_films(read_catalog(spark, small_root), current, scratch)
    assert added.count() > 0
    published = store.read_latest(spark, scratch, "dim_movies")
    assert jobs.append_new_films(published, current, scratch).count() == 0


def test_backlog_in_one_pass_equals_day_by_day(spark, small_root, scratch):
    feed_rows = read_feed(spark, small_root).filter(F.col("load_date") <= dt.date(2026, 9, 12))
    catalog = read_catalog(spark, small_root)
    one_pass = jobs.daily_incremental_load(spark, feed_rows, catalog, os.path.join(scratch, "a"), run_ts="2026-12-01")
    daily = jobs.daily_incremental_load(spark, feed_rows, catalog, os.path.join(scratch, "b"), max_days=1, run_ts="2026-12-01")
    cols = ["movie_key", *MOVIE_COLUMNS]
    assert _rows(one_pass, cols) == _rows(daily, cols)
    done = store.read_latest(spark, os.path.join(scratch, "b"), jobs.DONE_DAYS).count()
    assert done == feed_rows.select("load_date").distinct().count()
    again = jobs.daily_incremental_load(spark, feed_rows, catalog, os.path.join(scratch, "b"), max_days=1)
    assert _rows(again, cols) == _rows(daily, cols)


def test_stream_survives_restart_and_replay(spark, small_root, scratch):
    source = read_feed(spark, small_root)
    landing = os.path.join(scratch, "landing")
    days = sorted(r[0] for r in source.select("load_date").distinct().collect())
    half = days[len(days) // 2]
    source.filter(F.col("load_date") < half).write.parquet(os.path.join(landing, "part1"))
    target, checkpoint = os.path.join(scratch, "target"), os.path.join(scratch, "checkpoint")
    stream = feed_stream(spark, os.path.join(landing, "*"), source.schema, 2)
    ingest(stream, target, checkpoint, 8).awaitTermination()
    # A restart with new files and a landed copy of old lines.
    source.filter(F.col("load_date") >= half).write.parquet(os.path.join(landing, "part2"))
    source.filter(F.col("load_date") < half).write.parquet(os.path.join(landing, "part3"))
    ingest(feed_stream(spark, os.path.join(landing, "*"), source.schema, 2), target, checkpoint, 8).awaitTermination()
    got = read_target(spark, target)
    want = current_films(source).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    # Replaying an already merged batch leaves the target unchanged.
    write_batch(source.filter(F.col("load_date") < half), target, "again")
    assert read_target(spark, target).exceptAll(want).count() == 0
    merge_batches(spark, target)
    got = read_target(spark, target)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_stream_batch_stopped_while_writing_loses_nothing(spark, scratch):
    target = os.path.join(scratch, "target")
    half_written = os.path.join(store.version_path(target, "batches", "x-0"), "_temporary")
    os.makedirs(half_written)  # what a first batch leaves when it stops before its commit
    with pytest.raises(LookupError):
        read_target(spark, target)
    write_batch(feed(spark, [{"movie_id": "tt1"}, {"movie_id": "tt2"}]), target, "x-0")
    os.makedirs(os.path.join(store.version_path(target, "batches", "x-1"), "_temporary"))
    assert {r["movie_id"] for r in read_target(spark, target).collect()} == {"tt1", "tt2"}


def test_quick_publishes_read_back_the_newest():
    labels = [store.new_version() for _ in range(1000)]
    assert labels == sorted(set(labels))


def test_stopped_refresh_leaves_the_old_star(spark, small_root, scratch, monkeypatch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.load_staging_and_dims(wh, read_feed(spark, small_root))
    before = _rows(wh.read("dim_movies"))

    def stop(*_):
        raise RuntimeError("stopped between dimensions and fact")

    monkeypatch.setattr(jobs, "load_fact_and_bridges", stop)
    with pytest.raises(RuntimeError):
        jobs.full_refresh(wh, read_feed(spark, small_root).filter(F.col("load_date") > dt.date(2026, 10, 1)))
    assert _rows(wh.read("dim_movies")) == before


def test_append_truncate_and_row_metrics(spark, small_root, scratch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    rows = spark.createDataFrame([(1, "a")], "k bigint, v string")
    wh.append("extra_table", rows)
    wh.append("extra_table", spark.createDataFrame([("b", 2)], "v string, k bigint"))
    assert _rows(wh.read("extra_table")) == [(1, "a"), (2, "b")]
    jobs.load_staging_and_dims(wh, read_feed(spark, small_root))
    metrics = {r["table_name"]: r for r in wh.row_metrics().collect()}
    assert metrics["stg_movies"]["rows_read"] == read_feed(spark, small_root).count()
    assert metrics["dim_movies"]["rows_written"] == wh.read("dim_movies").count()
    wh.truncate(["dim_movies"])
    assert wh.read("dim_movies").count() == 0 and "movie_key" in wh.read("dim_movies").columns


def test_one_day_refresh_keeps_keys_and_matches_a_rebuild(spark, small_root):
    from marquee.plans import star

    source = read_feed(spark, small_root)
    last_day = source.select(F.max("load_date")).first()[0]
    before = current_films(source.filter(F.col("load_date") < last_day))
    keyed, dims = star.build_dimensions(before, "2026-12-01 00:00:00")
    core = {**dims, **star.build_links(keyed, {t: dims[t].drop("created_at") for t in
                                               ["dim_directors", "dim_genres", "dim_actors"]})}
    after = incremental.refresh_star_from_day(core, source.filter(F.col("load_date") == last_day), "2026-12-01 00:00:00")
    for table, key, name in [("dim_movies", "movie_key", "movie_id"), ("dim_directors", "director_key", "director_name"),
                             ("dim_genres", "genre_key", "genre_name"), ("dim_actors", "actor_key", "actor_name")]:
        old = core[table].select(name, F.col(key).alias("old"))
        assert after[table].join(old, name).filter(F.col(key) != F.col("old")).count() == 0
        assert after[table].select(key).distinct().count() == after[table].count()
    for table, df in after.items():
        assert df.columns == core[table].columns, table
    rebuilt = star.build_star(current_films(source), "2026-12-01 00:00:00").core
    def natural_fact(tables):
        return _rows(tables["fact_movie_performance"].join(tables["dim_movies"].select("movie_key", "movie_id"), "movie_key")
                     .join(tables["dim_directors"].select("director_key", "director_name"), "director_key")
                     .select("movie_id", "director_name", "votes", "gross_millions"))
    def natural_bridge(tables, bridge, dim, key, name):
        return _rows(tables[bridge].join(tables["dim_movies"].select("movie_key", "movie_id"), "movie_key")
                     .join(tables[dim].select(key, name), key).select("movie_id", name))
    assert natural_fact(after) == natural_fact(rebuilt)
    assert natural_bridge(after, "bridge_movie_genre", "dim_genres", "genre_key", "genre_name") == natural_bridge(
        rebuilt, "bridge_movie_genre", "dim_genres", "genre_key", "genre_name")
    assert natural_bridge(after, "bridge_movie_actor", "dim_actors", "actor_key", "actor_name") == natural_bridge(
        rebuilt, "bridge_movie_actor", "dim_actors", "actor_key", "actor_name")


def _core_of(wh, films):
    from marquee.plans import star

    keyed, dims = star.build_dimensions(films, "2026-12-01")
    wh.publish_all({**dims, **star.build_links(keyed, dims, "2026-12-01")})


def test_day_refresh_with_nulls_and_repeats(spark, scratch):
    # Made-up deliveries: a film without id, null lists and names, repeated tokens and a line landed twice.
    old = feed(spark, [{}, {"director": None}, {"genre": None, "stars": "A, A"}])
    day = feed(spark, [{"genre": "Drama, Drama, New"}, {"stars": None}, {"movie_id": None}, {"movie_id": "tt9", "director": None}], day="2026-09-02")
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    _core_of(wh, old)
    summary = {r[0]: r[1:] for r in jobs.refresh_warehouse_from_day(wh, day.union(day.limit(1)), "2026-12-02").collect()}
    assert summary == {
        "dim_movies": (3, 2, 0, 5),
        "dim_directors": (1, 0, 0, 1),
        "dim_genres": (1, 1, 0, 2),
        "dim_actors": (3, 0, 0, 3),
        "fact_movie_performance": (2, 1, 0, 3),
        "bridge_movie_genre": (2, 2, 0, 4),
        "bridge_movie_actor": (5, 2, 2, 5),
    }
    again = jobs.refresh_warehouse_from_day(wh, day.filter("movie_id IS NOT NULL"), "2026-12-03").collect()
    assert all(r["rows_removed"] == 0 for r in again)


def test_day_refresh_stores_each_table_once_and_shows_all_or_none(spark, scratch, monkeypatch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    _core_of(wh, feed(spark, [{}, {}]))
    before, stored = {t: wh.read(t).inputFiles() for t in CORE_TABLES}, []

    def store(tables):
        stored.extend(tables)
        return wh.publish_all(tables)

    day = feed(spark, [{"movie_id": "tt9", "director": "New"}], day="2026-09-02")
    with pytest.raises(RuntimeError), wh.run():
        after = incremental.refresh_star_from_day(wh.read_all(CORE_TABLES), day, store=store)
        raise RuntimeError("stopped before the tables are shown")
    assert sorted(stored) == sorted(CORE_TABLES)
    assert all("/wh/core/" in f for df in after.values() for f in df.inputFiles())  # no other copies are read
    assert {t: wh.read(t).inputFiles() for t in CORE_TABLES} == before


def test_derived_films_are_computed_once_for_all_names_and_links(spark):
    from marquee.plans import star

    films = current_films(feed(spark, [{}, {}]))
    dims = star.build_dimensions_concurrently(films, with_movies=False)
    links = star.build_links(films.withColumn("movie_key", F.lit(1).cast("bigint")), dims)
    assert len(links) == 3
    for table, df in links.items():
        assert "row_number" not in df._jdf.queryExecution().optimizedPlan().toString(), table


def test_repeated_deliveries_with_nulls_and_copies(spark):
    # Made-up lines: a copy, another version, a null field in both copies, and lines without a film id.
    films = [{"movie_id": "a"}, {"movie_id": "a"}, {"movie_id": "a", "year": 1999}, {"movie_id": "b", "year": None},
             {"movie_id": "b", "year": None}, {"movie_id": "c"}, {"movie_id": None}, {"movie_id": None}]
    rows = feed(spark, films).union(feed(spark, [{"movie_id": "c"}], day="2026-09-02"))
    day = dt.date(2026, 9, 1)
    assert _rows(quality.check_unique(rows)) == [(day, "a", 3, 2), (day, "b", 2, 1)]
    found = _rows(quality.violations(current_films(rows), rows).filter("check = 'unique'"), ["movie_id", "detail"])
    assert found == [("a", 3), ("b", 2)]


def test_load_checks_count_repeats_without_reading_the_lines_again(spark):
    rows = feed(spark, [{}, {}])
    plan = quality.violations(rows, rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_view_inputs_hold_only_what_the_views_read(spark, scratch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    _core_of(wh, feed(spark, [{}, {"director": None}, {"genre": None, "year": None}]))
    films, genres = jobs.star_frames(wh)
    assert not {"title", "description", "certificate"} & {*films.columns, *genres.columns}
    assert jobs.build_views(wh).collect() == [("agg_director_stats", 1), ("agg_genre_stats", 1), ("agg_year_stats", 2), ("agg_decade_stats", 2)]


def test_daily_load_from_landing_folders_matches_the_table(spark, small_root, scratch):
    from marquee.sources.csv_feed import write_feed_csv
    from marquee.schemas import FEED_COLUMNS

    source = read_feed(spark, small_root).filter(F.col("load_date") <= dt.date(2026, 9, 6))
    landing = os.path.join(scratch, "landing")
    for (day,) in source.select("load_date").distinct().collect():
        rows = source.filter(F.col("load_date") == day).orderBy("source_file", "line_no").coalesce(1)
        write_feed_csv(rows.select(*FEED_COLUMNS), os.path.join(landing, str(day)))
    catalog = read_catalog(spark, small_root)
    from_files = jobs.daily_load_from_landing(spark, landing, catalog, os.path.join(scratch, "a"), run_ts="2026-12-01")
    from_table = jobs.daily_incremental_load(spark, source, catalog, os.path.join(scratch, "b"), run_ts="2026-12-01")
    cols = ["movie_key", "movie_id", "year", "rating", "metascore"]
    assert _rows(from_files, cols) == _rows(from_table, cols)


def test_full_refresh_into_catalog_databases(spark, small_root, scratch):
    prefix = "wh_" + os.path.basename(scratch).replace("-", "_") + "_"
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"), database_prefix=prefix)
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(wh, read_feed(spark, small_root)).collect()}
    assert spark.table(f"{prefix}core.dim_movies").count() == counts["dim_movies"]
    assert spark.table(f"{prefix}analytics.agg_genre_stats").count() == counts["agg_genre_stats"]
    jobs.full_refresh(wh, read_feed(spark, small_root))
    assert spark.table(f"{prefix}core.fact_movie_performance").count() == counts["fact_movie_performance"]


def test_declared_tables_reject_other_types(spark, scratch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    wrong = spark.createDataFrame([(1, "x")], "genre_key int, genre_name string")
    with pytest.raises(TypeError):
        wh.publish("dim_genres", wrong)
    assert not wh.exists("dim_genres")


def test_appending_to_dimensions_adds_each_name_once(spark, scratch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    first = current_films(feed(spark, [{"movie_id": "tt1", "director": "A"}, {"movie_id": "tt2", "director": "B"}]))
    got = {r["table_name"]: r[1:] for r in jobs.append_to_dimensions(wh, first).collect()}
    assert got["dim_movies"] == (0, 2, 2) and got["dim_directors"] == (0, 2, 2) and got["dim_actors"] == (0, 2, 2)
    more = current_films(feed(spark, [{"movie_id": "tt2", "director": "B"}, {"movie_id": "tt3", "director": "C"}]))
    got = {r["table_name"]: r[1:] for r in jobs.append_to_dimensions(wh, more).collect()}
    assert got["dim_movies"] == (2, 1, 3) and got["dim_directors"] == (2, 1, 3) and got["dim_genres"] == (1, 0, 1)
    assert _rows(wh.read("dim_directors"), ["director_key", "director_name"]) == [(1, "A"), (2, "B"), (3, "C")]


def test_truncating_the_core_leaves_typed_empty_tables(spark, small_root, scratch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.load_staging_and_dims(wh, read_feed(spark, small_root))
    jobs.load_fact_and_bridges(wh)
    schema = wh.read("dim_movies").schema
    rows = jobs.truncate_core(wh).collect()
    assert len(rows) == 7 and all(r["rows_removed"] > 0 and r["rows_left"] == 0 for r in rows)
    assert wh.read("dim_movies").schema == schema


def test_exported_names_keep_their_spaces(spark, scratch):
    from marquee.plans import views

    films = current_films(feed(spark, [{"movie_id": "tt1", "director": " A"}, {"movie_id": "tt2", "director": "A "}]))
    films = films.withColumnRenamed("director", "director_name")
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.export_views(wh, films, views.film_genres(films), os.path.join(scratch, "out"))
    back = spark.read.csv(os.path.join(scratch, "out", "agg_director_stats"), header=True)
    assert {r["director_name"] for r in back.collect()} == {" A", "A "}


def test_exports_sorted_by_many_tasks_are_one_file_in_order(spark, small_root, scratch):
    from marquee.plans import views

    films = current_films(read_feed(spark, small_root)).withColumnRenamed("director", "director_name")
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.export_views(wh, films, views.film_genres(films), os.path.join(scratch, "out"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    folder = os.path.join(scratch, "out", "agg_year_stats")
    (name,) = [n for n in os.listdir(folder) if n.endswith(".csv")]
    with open(os.path.join(folder, name), encoding="utf-8") as lines:
        header, *rows = [line.rstrip("\n").split(",") for line in lines]
    years = [int(row[header.index("year")]) for row in rows if row[header.index("year")].isdigit()]
    assert len(years) > 10 and years == sorted(years)


def test_spellings_of_a_name_merge_and_stay_merged(spark, scratch):
    from marquee.plans.names import conform_names

    rows = [
        {"movie_id": "tt1", "director": "Ana Li", "stars": "JO\u00a0 B, Jose\u0301,Jo B , Al"},
        {"movie_id": "tt2", "director": " ana  li", "stars": "Jo B, Jos\u00e9"},
        {"movie_id": "tt3", "director": "Ana Li ", "stars": "Jose, "},
        {"movie_id": "tt4", "director": " ", "stars": None, "genre": ""},
    ]
    names, films = conform_names(current_films(feed(spark, rows)))
    got = {(r["kind"], r["name"]): (r["canonical_name"], r["films"]) for r in names.collect()}
    assert got["director", " ana  li"] == got["director", "Ana Li "] == ("Ana Li", 1)
    assert got["actor", "JO\u00a0 B"] == ("Jo B", 1) and got["actor", "Jose\u0301"] == ("Jos\u00e9", 1) and got["actor", "Jose"] == ("Jose", 1)
    assert ("actor", "") not in got and ("director", " ") not in got
    stored = {r["movie_id"]: (r["director"], r["stars"], r["genre"]) for r in films.collect()}
    assert stored["tt1"] == ("Ana Li", "Jo B, Jos\u00e9, Al", "Drama") and stored["tt4"] == (None, None, "")
    again, _ = conform_names(films)
    assert all(r["name"] == r["canonical_name"] for r in again.collect())


def test_quarantine_and_load_share_out_all_lines(spark, small_root, scratch):
    rows = [
        {"movie_id": "tt1", "line_no": 1},
        {"movie_id": "tt1", "line_no": 2, "votes": -1, "title": None},
        {"movie_id": "tt1", "line_no": 2, "votes": -1, "title": None},
        {"movie_id": "tt2", "line_no": 3, "genre": None},
        {"movie_id": "tt3", "line_no": 4, "metascore": None, "runtime_minutes": None, "genre": ""},
    ]
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    loaded = {r["movie_id"]: (r["line_no"], r["newer_rejected"], r["metascore"]) for r in jobs.quarantine_load(wh, feed(spark, rows)).collect()}
    assert loaded == {"tt1": (1, 1, 50), "tt3": (4, 0, 0)}
    bad = {r["line_no"]: r["reasons"] for r in wh.read("quarantined_lines").collect()}
    assert bad == {2: ["title_missing", "votes_non_negative"], 3: ["genre_missing"]}


def test_replayed_history_has_no_gaps(spark, small_root):
    history = incremental.replay_history(read_versions(spark, small_root), read_feed(spark, small_root))
    assert history.filter("is_current").count() == history.select("movie_id").distinct().count()
    following = history.selectExpr("valid_to", "lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from) AS next")
    assert following.filter("NOT valid_to <=> next").count() == 0


def test_comparing_chosen_members(spark):
    from marquee.plans.reports import compare_members

    films = current_films(feed(spark, [{"director": "B"}, {"director": "B"}, {"director": "A", "votes": None}]))
    got = {(r["kind"], r["measure"]): r[2:] for r in compare_members(films, directors=["A", "Nobody"]).collect()}
    assert len(got) == 10 and got["director", "total_votes"] == ("A", 0, None, None)
    assert got["genre", "total_movies"] == ("Drama", 3, None, None)


def test_daily_load_goes_on_after_a_stop(spark, small_root, scratch):
    source = read_feed(spark, small_root).filter(F.col("load_date") <= dt.date(2026, 9, 8))
    days = sorted(r[0] for r in source.select("load_date").distinct().collect())
    read = []

    def rows_of(wanted):
        if wanted[0] == days[5] and len(read) < 6:
            read.append("stop")
            raise RuntimeError("stopped at the sixth day")
        read.append(wanted[0])
        return source.filter(F.col("load_date").isin(wanted))

    root = os.path.join(scratch, "daily")
    with pytest.raises(RuntimeError):
        jobs._day_batches(spark, days[:6], rows_of, root)
    assert set(read) == {*days[:5], "stop"}
    read[:] = ["again"] * 6
    jobs._day_batches(spark, days, rows_of, root)
    assert set(read[6:]) == set(days[5:])


def test_runs_at_the_same_time_keep_each_others_tables(spark, scratch):
    first, second = jobs.Warehouse(spark, scratch), jobs.Warehouse(spark, scratch)
    names = lambda n: spark.createDataFrame([(n,)], "n int")
    with first.run():
        first.publish("conformed_films", names(1))
        second.publish("load_violations", names(2))
        assert not second.exists("conformed_films")
    second.publish("load_violations", names(3))
    later = jobs.Warehouse(spark, scratch)
    assert later.read("conformed_films").first()[0] == 1 and later.read("load_violations").first()[0] == 3
