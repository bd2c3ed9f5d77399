"""Refreshing views, withdrawing incomplete files and track records, on small made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marquee.plans import jobs, views
from marquee.plans.snapshot import current_films, star_films
from marquee.plans.track_record import rating_training_table
from marquee.sources.tables import read_catalog, read_feed, read_landing_files

from .builders import feed

FIRST, SECOND, THIRD = "2026-09-01", "2026-09-02", "2026-09-03"


def rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refreshed_views_equal_a_full_recomputation(spark, medium_root, scratch):
    lines = read_feed(spark, medium_root)
    days = [r[0] for r in lines.select("load_date").distinct().orderBy("load_date").collect()]
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    middle, last = F.lit(days[len(days) // 2]), F.lit(days[-1])
    jobs.refresh_views(wh, lines.filter(F.col("load_date") < middle))
    jobs.refresh_views(wh, lines.filter((F.col("load_date") >= middle) & (F.col("load_date") < last)))
    assert not jobs.refresh_views(wh, lines.filter(F.col("load_date") == last)).isEmpty()
    films = star_films(current_films(lines))
    full = {name: (view.dtypes, rows(view)) for name, view in views.all_views(films, views.film_genres(films)).items()}
    assert {name: (wh.read(name).dtypes, rows(wh.read(name))) for name in full} == full
    # Neither the day again nor an older one changes anything.
    assert jobs.refresh_views(wh, lines.filter(F.col("load_date") >= middle)).isEmpty()
    assert jobs.refresh_views(wh, lines.filter(F.col("load_date") < middle)).isEmpty()
    assert {name: (wh.read(name).dtypes, rows(wh.read(name))) for name in full} == full


def test_groups_appear_and_vanish(spark, scratch):
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    old = {"movie_id": "tt1", "director": "A", "genre": "Drama, Drama", "year": None, "votes": None, "rating": None}
    found = lambda df: {(r["view_name"], r["group_name"]): (r["change"], r["total_movies"], r["total_votes"]) for r in df.collect()}
    first = found(jobs.refresh_views(wh, feed(spark, [old], FIRST)))
    assert first == {k: ("added", 1, None) for k in [("director", "A"), ("genre", "Drama"), ("year", None), ("decade", None)]}
    second = found(jobs.refresh_views(wh, feed(spark, [{**old, "director": "B", "votes": 5}], SECOND)))
    assert second["director", "A"] == ("removed", None, None) and second["director", "B"] == ("added", 1, 5)
    assert second["year", None] == ("changed", 1, 5)
    third = found(jobs.refresh_views(wh, feed(spark, [{**old, "director": None}], THIRD)))
    assert {change for change, _, _ in third.values()} == {"removed"} and len(third) == 4
    assert jobs.refresh_views(wh, feed(spark, [old]).limit(0)).isEmpty()


def test_films_fall_back_when_a_file_is_withdrawn(spark, small_root, scratch):
    stored = read_catalog(spark, small_root).limit(1)
    known = stored.first()
    lines = [
        {"movie_id": "tt1", "source_file": "sound", "line_no": 1, "title": None, "load_date": FIRST},
        {"movie_id": "tt1", "source_file": "short", "line_no": 1, "load_date": SECOND},
        {"movie_id": "tt2", "source_file": "short", "line_no": 2, "load_date": SECOND},
        {"movie_id": "tt2", "source_file": "short", "line_no": 2, "load_date": SECOND},  # landed twice
        {"movie_id": known["movie_id"], "source_file": "short", "line_no": 3, "load_date": SECOND},
        {"movie_id": "tt3", "source_file": "short", "line_no": 4, "load_date": SECOND},
        {"movie_id": "tt3", "source_file": "unlisted", "line_no": 1, "load_date": THIRD},
    ]
    listed = spark.createDataFrame([("sound", 1), ("short", 5), ("absent", 9)], "source_file string, expected_rows int")
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    got = {r["movie_id"]: tuple(r)[1:6] for r in jobs.withdraw_incomplete_files(wh, feed(spark, lines), listed, stored).collect()}
    assert got == {
        "tt1": ("short", "earlier_line", "sound", 1, None),
        "tt2": ("short", "removed", None, None, None),
        known["movie_id"]: ("short", "stored", None, None, known["title"]),
    }
    films = rows(wh.read("films_after_withdrawal"))
    assert [f[0] for f in films] == sorted(["tt1", "tt3", known["movie_id"]])
    jobs.withdraw_incomplete_files(wh, feed(spark, lines), listed, stored)
    assert rows(wh.read("films_after_withdrawal")) == films


def test_every_film_is_stored_after_a_withdrawal(spark, medium_root, scratch):
    lines, catalog = read_feed(spark, medium_root), read_catalog(spark, medium_root)
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    touched = jobs.withdraw_incomplete_files(wh, lines, read_landing_files(spark, medium_root), catalog)
    everything = lines.select("movie_id").union(catalog.select("movie_id")).distinct().count()
    left = wh.read("films_after_withdrawal")
    assert left.count() == left.select("movie_id").distinct().count() == everything - touched.filter("outcome = 'removed'").count()


def test_track_record_counts_films_known_before_the_debut(spark):
    lines = [
        {"movie_id": "tt1", "load_date": FIRST, "director": "A", "stars": "X, Y, X", "rating": 6},
        {"movie_id": "tt2", "load_date": FIRST, "director": "A", "stars": "Y", "rating": None},
        {"movie_id": "tt1", "load_date": SECOND, "director": "B", "stars": "X", "rating": 9},
        {"movie_id": "tt3", "load_date": SECOND, "director": "A", "stars": "X, Y, Z, Y", "rating": 5},
        {"movie_id": "tt4", "load_date": THIRD, "director": "B", "stars": "Y", "rating": 4},
        {"movie_id": "tt5", "load_date": THIRD, "director": None, "stars": None, "rating": None},
    ]
    got = {r["movie_id"]: tuple(r)[2:] for r in rating_training_table(feed(spark, lines)).collect()}
    assert got == {
        "tt1": (0, None, 0, None, 9),
        "tt2": (0, None, 0, None, None),
        "tt3": (2, 6, 3, 6, 5),
        "tt4": (1, 9, 2, 5, 4),
        "tt5": (0, None, 0, None, None),
    }
    assert rating_training_table(feed(spark, lines).limit(0)).isEmpty()


def test_later_deliveries_never_change_a_track_record(spark, medium_root):
    lines = read_feed(spark, medium_root)
    days = [r[0] for r in lines.select("load_date").distinct().orderBy("load_date").collect()]
    day = days[len(days) // 2]
    early = rating_training_table(lines.filter(F.col("load_date") <= F.lit(day))).drop("rating")
    late = rating_training_table(lines).filter(F.col("debut") <= F.lit(day)).drop("rating")
    assert rows(early) == rows(late)
