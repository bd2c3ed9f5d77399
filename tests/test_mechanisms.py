"""Misspelt names, day summaries, JSON deliveries and line comparison on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.plans.audience import distinct_by_period, store_new_days
from marquee.plans.names import misspelt_names
from marquee.plans.reconcile import differing_lines
from marquee.sources.json_feed import read_feed_json
from marquee.sources.tables import read_feed

from .builders import feed


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_names_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("aé日b", k=rng.randrange(1, 8))) for _ in range(150)}
    rows = [(name,) for name in sorted(names) for _ in range(len(name))]
    got = {tuple(r) for r in misspelt_names(spark.createDataFrame(rows, "name string")).collect()}
    assert got == {(a, b, edits(a, b), len(a), len(b)) for a in names for b in names if a < b and edits(a, b) <= 2}


def test_day_summaries_are_stored_once_and_merged(spark, medium_root, scratch):
    lines = read_feed(spark, medium_root)
    first = store_new_days(lines.filter("load_date < DATE'2026-10-20'"), scratch)
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")}
    before = files()
    got = distinct_by_period(store_new_days(lines, scratch)).collect()
    assert before.items() <= files().items() and first.count() < len([r for r in got if r["period"] == "day"])
    exact = lines.select("load_date", "movie_id", F.explode_outer(F.split("stars", ", ", -1)).alias("actor")).distinct().toPandas()
    end = {"day": 0, "week": 6, "all": 400}
    for r in got:
        start = r["period_start"]
        if r["period"] == "month":
            inside = exact[[d.replace(day=1) == start for d in exact.load_date]]
        else:
            inside = exact[(exact.load_date >= start) & (exact.load_date <= start + dt.timedelta(days=end[r["period"]]))]
        for column, estimate in (("movie_id", "films_estimate"), ("actor", "actors_estimate")):
            assert abs(r[estimate] - inside[column].nunique()) <= 0.1 * inside[column].nunique()


def test_json_fields_in_any_form(spark, scratch):
    path = os.path.join(scratch, "a.json")
    # Made-up deliveries: lists and text for the same field, a field nobody has declared, a broken line.
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('{"movie_id": "tt1", "genre": ["A", "B, C"], "votes": "12", "rating": 7.25, "new": {"x": [1]}, "gone": null}\n')
        handle.write('{"movie_id": "tt2", "genre": "[\\"A\\"]", "votes": 3, "title": "", "new": " \\"q\\"\\n"}\nnot json\n[1]\n')
    schema = StructType.fromDDL("movie_id string, title string, genre string, votes int, rating decimal(3,1)")
    got = [tuple(map(str, r)) for r in read_feed_json(spark, path, schema).orderBy("movie_id").collect()]
    assert got == [("tt1", "None", "A, B, C", "12", "7.3", "{'new': '{\"x\":[1]}'}"), ("tt2", "", '["A"]', "3", "None", "{'new': ' \"q\"\\n'}")]


def test_differing_lines_count_copies(spark):
    landed = feed(spark, [{"movie_id": "tt1", "title": None}, {"movie_id": "tt1", "title": None}, {"movie_id": "tt2"}, {"movie_id": "tt3 "}])
    stored = feed(spark, [{"movie_id": "tt1", "title": None}, {"movie_id": "tt2"}, {"movie_id": "tt3"}])
    got = {(r["movie_id"], r["landed_copies"], r["stored_copies"]) for r in differing_lines(landed, stored).collect()}
    assert got == {("tt1", 2, 1), ("tt3 ", 1, 0), ("tt3", 0, 1)}
    assert differing_lines(landed, landed).isEmpty()
