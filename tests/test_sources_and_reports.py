"""CSV reading, schema validation, approximate sketches and rating prediction."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import queries
from marquee.plans import prediction, quality, reports
from marquee.plans.snapshot import current_films, star_films
from marquee.sources.csv_feed import read_feed_csv, write_feed_csv
from marquee.sources.tables import read_feed

from .builders import feed


def test_csv_binds_by_header_and_keeps_awkward_text(spark, scratch):
    path = os.path.join(scratch, "films.csv")
    # Made-up feed lines: reordered columns, a quoted comma, doubled quotes, a line break,
    # spaces at both ends, a missing-value token and a value that is not a number.
    header = "votes,movie_id,title,year,certificate,runtime_minutes,genre,rating,metascore,description,director,stars,gross_millions"
    lines = [
        header,
        '12,tt1,"Say ""Hi"", then go",1999.0,PG,90,"Drama, Comedy",7.25,N/A,"Line one\nline two", Dir ,"A, B",1.50',
        'NA,tt2,Plain,abc,R,,Drama,100,50,,Dir,A,',
    ]
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    rows = {r["movie_id"]: r for r in read_feed_csv(spark, path).collect()}
    first, second = rows["tt1"], rows["tt2"]
    assert first["title"] == 'Say "Hi", then go'
    assert first["description"] == "Line one\nline two"
    assert first["director"] == " Dir "
    assert first["rating"] == Decimal("7.3")
    assert first["year"] == 1999  # written as 1999.0
    assert first["metascore"] is None and first["votes"] == 12
    assert second["votes"] is None and second["year"] is None and second["runtime_minutes"] is None
    assert second["rating"] is None  # 100 overflows decimal(3,1)


def test_csv_columns_are_looked_up_once_per_file(spark, scratch):
    # Made-up files: other orders and capitals, a missing column, a repeated name, a short line and blank fields.
    for name, text in {"a": "movie_id,YEAR,title,title\na1,1999,First,Second\na2\n,,,\n", "b": "title, votes ,movie_id\nNA,7,b1\nb,None,b2\n"}.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8") as handle:
            handle.write(text)
    films = read_feed_csv(spark, scratch)
    rows = sorted((tuple(r) for r in films.select("movie_id", "title", "year", "votes").collect()), key=str)
    assert rows == [("a1", "First", 1999, None), ("a2", None, None, None), ("b1", None, None, 7), ("b2", "b", None, None), (None, None, None, None)]
    above_join = films._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "element_at" in above_join and "array_position" not in above_join


def test_csv_round_trip_of_feed_lines(spark, small_root, scratch):
    source = read_feed(spark, small_root)
    folder = os.path.join(scratch, "feed")
    cols = ["movie_id", "title", "year", "certificate", "runtime_minutes", "genre", "rating", "metascore",
            "description", "director", "stars", "votes", "gross_millions"]
    write_feed_csv(source.select(*reversed(cols), "source_file"), folder, partition_by=["source_file"])
    back = read_feed_csv(spark, folder).select("source_file", *cols)
    blanked = source.select(
        "source_file",
        *[(F.when(F.col(c) != "", F.col(c)) if t == "string" else F.col(c)).alias(c) for c, t in source.select(*cols).dtypes],
    )
    assert back.exceptAll(blanked).count() == 0 and blanked.exceptAll(back).count() == 0
    mixed = read_feed_csv(spark, folder).select(*cols)
    plain = back.select(*cols)
    assert mixed.exceptAll(plain).count() == 0 and plain.exceptAll(mixed).count() == 0


def test_schema_problems():
    schema = T.StructType(
        [
            T.StructField("MOVIE_ID", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("year", T.StringType()),
            T.StructField("load_date", T.DateType()),
            T.StructField("surprise", T.IntegerType()),
        ]
    )
    problems = set(quality.schema_problems(schema))
    assert ("year", "type") in problems and ("surprise", "extra") in problems
    assert ("rating", "missing") in problems and ("movie_id", "missing") not in problems
    assert not any(name == "load_date" for name, _ in problems)


def test_stored_feed_schema_conforms(spark, small_root):
    assert queries.validate_schema(spark, small_root).count() == 0


def test_distinct_estimates_within_ten_percent(spark, medium_root):
    s = star_films(current_films(read_feed(spark, medium_root)))
    est = {r["genre_name"]: r for r in reports.approx_distinct_by_genre(s).collect()}
    genres = s.select("movie_id", "stars", F.explode(F.array_distinct(F.split("genre", ", ", -1))).alias("g"))
    exact_films = {r["g"]: r["n"] for r in genres.groupBy("g").agg(F.count_distinct("movie_id").alias("n")).collect()}
    exact_actors = {
        r["g"]: r["n"]
        for r in genres.select("g", F.explode(F.split("stars", ", ", -1)).alias("a"))
        .groupBy("g").agg(F.count_distinct("a").alias("n")).collect()
    }
    assert set(est) == set(exact_films)
    for g, row in est.items():
        assert abs(row["films_estimate"] - exact_films[g]) <= 0.1 * exact_films[g]
        assert abs(row["actors_estimate"] - exact_actors.get(g, 0)) <= 0.1 * max(exact_actors.get(g, 0), 1)


def test_quantile_sketch_within_one_percent_of_rank(spark, medium_root):
    s = star_films(current_films(read_feed(spark, medium_root)))
    approx = {r["certificate"]: r for r in reports.approx_certificate_quantiles(s).collect()}
    for cert, row in approx.items():
        votes = sorted(r[0] for r in s.filter(F.col("certificate").eqNullSafe(F.lit(cert))).select("votes").collect()
                       if r[0] is not None)
        n = len(votes)
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            if n == 0:
                assert row[name] is None
                continue
            target = -(-p * n // 1)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(votes) if v == row[name]]
            assert any(abs(pos - target) <= slack for pos in positions), (cert, name)


def test_rating_prediction_learns_a_planted_signal(spark):
    # Made-up films whose rating follows runtime and genre, plus a small deterministic wobble.
    films = []
    for i in range(600):
        runtime = 80 + (i * 37) % 90
        genre = ["Drama", "Comedy", "Horror"][i % 3]
        base = 3.0 + (runtime - 80) / 30 + {"Drama": 1.5, "Comedy": 0.5, "Horror": -0.5}[genre]
        wobble = ((i * 7919) % 11 - 5) / 50
        rating = max(0.0, min(10.0, round(base + wobble, 1)))
        films.append({"movie_id": f"tt{i:05d}", "runtime_minutes": runtime, "genre": genre,
                      "rating": f"{rating:.1f}", "director": f"Dir {i % 40}"})
    scored = prediction.rating_predictions(star_films(current_films(feed(spark, films))))
    model, baseline = prediction.holdout_rmse(scored)
    assert scored.filter("held_out").count() > 60
    assert model < 0.3 * baseline


def test_rating_prediction_is_no_worse_than_the_mean_on_stored_films(spark, medium_root):
    films = current_films(read_feed(spark, medium_root))
    scored = prediction.rating_predictions(films).cache()
    model, baseline = prediction.holdout_rmse(scored)
    assert scored.filter("held_out").count() > 100
    assert model <= 1.05 * baseline
    assert scored.count() == films.count() == scored.filter("predicted_rating BETWEEN 0 AND 10").count()
    assert dict(scored.dtypes) == {"movie_id": "string", "rating": "decimal(3,1)", "predicted_rating": "double", "held_out": "boolean"}
    assert scored.filter("held_out AND NOT coalesce(rating BETWEEN 0 AND 10, false)").isEmpty()


@pytest.mark.parametrize("step", [0.1, 2.0])
def test_rating_prediction_finds_what_the_certificate_decides(spark, step):
    # Made-up films without other attributes; ratings may differ by little or much.
    films = [{"movie_id": f"tt{i:05d}", "certificate": "ABC"[i % 3], "rating": f"{3 + step * (i % 3):.1f}", "year": None, "runtime_minutes": None, "genre": None, "director": None} for i in range(330)]
    films += [{"movie_id": "ttnone", "rating": None}, {"movie_id": "tthigh", "rating": "11.0"}]
    scored = prediction.rating_predictions(current_films(feed(spark, films)))
    model, baseline = prediction.holdout_rmse(scored)
    assert scored.count() == 332 and model <= 0.5 * baseline


def test_rating_prediction_without_any_rating(spark):
    scored = prediction.rating_predictions(current_films(feed(spark, [{"movie_id": "tt1", "rating": None}])))
    assert [tuple(r) for r in scored.collect()] == [("tt1", None, 5.0, False)]


def test_related_movies_share_cast_or_director(spark):
    films = [
        {"movie_id": "tt1", "stars": "A, B", "director": "D1", "genre": "X", "votes": 900},
        {"movie_id": "tt2", "stars": "B, C", "director": "D2", "genre": "X", "votes": 10},
        {"movie_id": "tt3", "stars": "E", "director": "D1", "genre": "Y", "votes": 10},
        {"movie_id": "tt4", "stars": "F", "director": "D3", "genre": "X", "votes": 10},
    ]
    s = star_films(current_films(feed(spark, films)))
    seeds = spark.createDataFrame([("tt1",)], "movie_id string")
    out = [(r["related_id"], r["rank"], round(r["score"], 6)) for r in reports.related_movies(s, seeds).orderBy("rank").collect()]
    # tt1 {g:X, a:A, a:B, d:D1}; tt2 {g:X, a:B, a:C, d:D2} -> 2/6; tt3 {g:Y, a:E, d:D1} -> 1/6
    assert out == [("tt2", 1, round(2 / 6, 6)), ("tt3", 2, round(1 / 6, 6))]


def test_cast_failures_per_file_and_column(spark, scratch):
    from marquee.sources.csv_feed import cast_failures

    path = os.path.join(scratch, "bad.csv")
    # Made-up lines with numbers that do not parse.
    header = "movie_id,title,year,certificate,runtime_minutes,genre,rating,metascore,description,director,stars,votes,gross_millions"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(header + "\n")
        handle.write("tt1,T,1999.0,PG,90,Drama,7.1,50,d,D,A,10,1.00\n")
        handle.write("tt2,T,abc,PG,ninety,Drama,100,NA,d,D,A,,1.00\n")
        handle.write("tt3,T,1999.7,PG,90.5,Drama,7.04,50,d,D,A,10,1.00\n")
    got = {(r["column_name"], r["failures"], r["rounded"]) for r in cast_failures(spark, path).collect()}
    assert got == {("year", 1, 1), ("runtime_minutes", 1, 1), ("rating", 1, 1)}
    rows = {r["movie_id"]: (r["year"], r["runtime_minutes"], str(r["rating"])) for r in read_feed_csv(spark, path).collect()}
    assert rows["tt1"][0] == 1999 and rows["tt3"] == (2000, 91, "7.0")


@pytest.mark.parametrize("narrow", ["a.csv", "z.csv"])
def test_files_with_fewer_columns_cost_others_nothing(spark, scratch, narrow):
    # Made-up files; whichever Spark opens first, the complete one keeps all its values.
    with open(os.path.join(scratch, "m.csv"), "w", encoding="utf-8") as handle:
        handle.write('title,movie_id,votes,"gross_millions"\n"One, ""two""\nlines",tt1,7,1.50\ntitle,movie_id,votes,gross_millions\n')
    with open(os.path.join(scratch, narrow), "w", encoding="utf-8") as handle:
        handle.write("movie_id\ntt2\n")
    rows = {r["movie_id"]: (r["title"], r["votes"], str(r["gross_millions"])) for r in read_feed_csv(spark, scratch).collect()}
    assert rows == {"tt1": ('One, "two"\nlines', 7, "1.50"), "tt2": (None, None, "None"), "movie_id": ("title", None, "None")}


def test_landing_day_folder(spark, scratch):
    from marquee.sources.landing import read_landing_day

    folder = os.path.join(scratch, "landing", "2026-10-15")
    os.makedirs(folder)
    header = "movie_id,title,year,certificate,runtime_minutes,genre,rating,metascore,description,director,stars,votes,gross_millions"
    with open(os.path.join(folder, "films_000000.csv"), "w", encoding="utf-8") as handle:
        handle.write(header + "\ntt1,Made-up title,2001,PG,90,Drama,7.0,50,d,D,A,10,1.00\n")
    with open(os.path.join(folder, "films_000001.csv"), "w", encoding="utf-8") as handle:
        handle.write(header + "\ntt2,Second,2002,PG,90,Drama,7.0,50,\"two\nlines\",D,A,10,1.00\ntt3,Third,2003,PG,90,Drama,7.0,50,d,D,A,10,1.00\n")
    rows = read_landing_day(spark, os.path.join(scratch, "landing"), "2026-10-15").orderBy("source_file", "line_no").collect()
    assert [(r["source_file"], r["line_no"], r["movie_id"]) for r in rows] == [
        ("landing/2026-10-15/films_000000.csv", 1, "tt1"),
        ("landing/2026-10-15/films_000001.csv", 1, "tt2"),
        ("landing/2026-10-15/films_000001.csv", 2, "tt3"),
    ]
    assert all(str(r["load_date"]) == "2026-10-15" and r["received_at"] is not None for r in rows)
    assert rows[1]["description"] == "two\nlines"
    mixed = read_landing_day(spark, os.path.join(scratch, "landing"), "2026-10-15")
    assert sorted(tuple(r) for r in mixed.collect()) == sorted(tuple(r) for r in rows)
    assert read_landing_day(spark, os.path.join(scratch, "landing"), "2026-10-16") is None


def test_catalog_tables_follow_published_versions(spark, scratch):
    from marquee.sources import store

    db = "marquee_test_" + os.path.basename(scratch).replace("-", "_")
    store.publish(spark.createDataFrame([(1,)], "k int"), scratch, "t", database=db)
    store.publish(spark.createDataFrame([(2,), (3,)], "k int"), scratch, "t", database=db)
    assert sorted(r["k"] for r in spark.table(f"{db}.t").collect()) == [2, 3]
    assert sorted(r["k"] for r in spark.table("t").collect()) == [2, 3]


def test_csv_files_with_different_header_orders(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    cols = ["movie_id", "title", "year", "certificate", "runtime_minutes", "genre", "rating", "metascore",
            "description", "director", "stars", "votes", "gross_millions"]
    # Two made-up files listing the same columns in different orders.
    first = dict(zip(cols, ["tt1", '"One, two"', "2001", "PG", "90", "Drama", "7.1", "NA", "d", "D", "A", "10", "1.00"]))
    second = dict(zip(cols, ["tt2", "Two", "2002", "R", "95", "Comedy", "6.0", "50", '"x\ny"', "E", "B", "20", ""]))
    for name, row, order in [("a.csv", first, cols), ("b.csv", second, list(reversed(cols)))]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(",".join(order) + "\n" + ",".join(row[c] for c in order) + "\n")
    got = {r["movie_id"]: r for r in read_feed_csv(spark, folder).collect()}
    assert got["tt1"]["title"] == "One, two" and got["tt1"]["metascore"] is None and got["tt1"]["year"] == 2001
    assert got["tt2"]["description"] == "x\ny" and got["tt2"]["gross_millions"] is None
    assert got["tt2"]["votes"] == 20 and str(got["tt2"]["rating"]) == "6.0"
