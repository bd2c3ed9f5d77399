"""Edge cases of splitting, keys, rounding, decades and ordering on hand-made films."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from marquee.plans import reports, star, views
from marquee.plans.snapshot import current_films, star_films

from .builders import feed


def test_latest_delivery_wins_and_copies_are_one(spark):
    rows = feed(
        spark,
        [
            {"movie_id": "tt1", "title": "old", "load_date": "2026-09-01"},
            {"movie_id": "tt1", "title": "new", "load_date": "2026-09-03"},
            {"movie_id": "tt1", "title": "late file, older day", "load_date": "2026-09-02",
             "received_at": __import__("datetime").datetime(2026, 9, 9)},
            {"movie_id": "tt2", "title": "copy", "line_no": 7},
            {"movie_id": "tt2", "title": "copy", "line_no": 7},
        ],
    )
    got = {r["movie_id"]: r["title"] for r in current_films(rows).collect()}
    assert got == {"tt1": "new", "tt2": "copy"}


def test_split_is_exact(spark):
    rows = feed(
        spark,
        [
            {"movie_id": "tt1", "genre": "A,B"},
            {"movie_id": "tt2", "genre": "A, a"},
            {"movie_id": "tt3", "genre": "A, A"},
            {"movie_id": "tt4", "genre": ""},
            {"movie_id": "tt5", "genre": "B, "},
            {"movie_id": "tt6", "genre": None},
        ],
    )
    current = current_films(rows)
    staged = sorted(tuple(r) for r in star.staged_pairs(current, "genre", "genre_name").collect())
    assert staged == [("tt1", "A,B"), ("tt2", "A"), ("tt2", "a"), ("tt3", "A"), ("tt3", "A"),
                      ("tt4", ""), ("tt5", ""), ("tt5", "B")]
    keyed = star.keyed_films(current)
    genres = star.dim_tokens(current, "genre")
    assert [r["genre_name"] for r in genres.orderBy("genre_key").collect()] == ["A,B", "A", "a", "", "B"]
    bridge = star.bridge(keyed, genres, "genre")
    assert bridge.filter(F.col("movie_key") == 3).count() == 1


def test_keys_follow_first_appearance_at_any_partition_count(spark):
    rows = feed(spark, [{"movie_id": f"tt{i}", "director": d} for i, d in enumerate(["Z", "A", "Z", "M", "A"])])
    for parts in (1, 3, 8):
        current = current_films(rows).repartition(parts)
        directors = star.dim_directors(current)
        assert [r["director_name"] for r in directors.orderBy("director_key").collect()] == ["Z", "A", "M"]
        keys = [r["movie_key"] for r in star.keyed_films(current).orderBy("movie_id").collect()]
        assert keys == [1, 2, 3, 4, 5]


def test_exact_mean_rounds_half_away_from_zero(spark):
    films = [{"movie_id": f"tt{i}", "director": "D", "rating": r} for i, r in enumerate(["7.9", "7.9", "7.9", "8.0"])]
    films += [{"movie_id": f"tu{i}", "director": "E", "rating": "7.1"} for i in range(100)]
    films += [{"movie_id": f"tv{i}", "director": "E", "rating": "7.0"} for i in range(1901)]
    out = {r["director_name"]: r["avg_rating"] for r in views.director_stats(star_films(current_films(feed(spark, films)))).collect()}
    assert out == {"D": Decimal("7.93"), "E": Decimal("7.00")}


def test_runtime_mean_and_metascore_zero_fill(spark):
    films = [
        {"movie_id": "tt1", "runtime_minutes": 120, "metascore": 80},
        {"movie_id": "tt2", "runtime_minutes": 121, "metascore": None},
    ]
    g = views.genre_stats(views.film_genres(star_films(current_films(feed(spark, films))))).first()
    assert g["avg_runtime_minutes"] == Decimal("121")
    assert g["avg_metascore"] == Decimal("40.00")


def test_decades_and_null_order(spark):
    films = [{"movie_id": "tt1", "year": 1999}, {"movie_id": "tt2", "year": 2000}, {"movie_id": "tt3", "year": None}]
    out = [r["decade"] for r in views.decade_stats(star_films(current_films(feed(spark, films)))).collect()]
    assert out == [1990, 2000, None]


def test_director_without_ratings_sorts_first(spark):
    films = [{"movie_id": "tt1", "director": "Rated", "rating": "9.0"},
             {"movie_id": "tt2", "director": "Unrated", "rating": None}]
    out = views.director_stats(star_films(current_films(feed(spark, films)))).collect()
    assert [r["director_name"] for r in out] == ["Unrated", "Rated"]
    assert out[0]["avg_rating"] is None


def test_genre_gets_full_gross_and_large_votes_sum(spark):
    films = [{"movie_id": "tt1", "genre": "X, Y", "gross_millions": "10.00", "votes": 2_000_000_000},
             {"movie_id": "tt2", "genre": "X", "gross_millions": "1.00", "votes": 2_000_000_000}]
    s = star_films(current_films(feed(spark, films)))
    genres = {r["genre_name"]: r for r in views.genre_stats(views.film_genres(s)).collect()}
    assert genres["Y"]["total_gross_millions"] == Decimal("10.00")
    assert genres["X"]["total_votes"] == 4_000_000_000
    assert views.year_stats(s).first()["total_gross_millions"] == Decimal("11.00")


def test_revenue_per_vote_without_votes_is_zero(spark):
    films = [{"movie_id": "tt1", "gross_millions": "5.00", "votes": 0},
             {"movie_id": "tt2", "gross_millions": "1.00", "votes": 3}]
    out = {r["movie_id"]: r["revenue_per_vote"] for r in reports.revenue_per_vote(current_films(feed(spark, films))).collect()}
    assert out == {"tt1": Decimal("0.0000"), "tt2": Decimal("0.3333")}


def test_percentile_rank_ties_and_nulls(spark):
    films = [{"movie_id": f"tt{i}", "rating": r} for i, r in enumerate(["5.0", "6.0", "6.0", "9.0", None])]
    out = {r["movie_id"]: r["pct_rank"] for r in reports.percentile_rankings(star_films(current_films(feed(spark, films)))).collect()}
    assert out == {"tt0": 0.0, "tt1": 1 / 3, "tt2": 1 / 3, "tt3": 1.0, "tt4": None}
