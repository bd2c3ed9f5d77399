"""Joins by time on small made-up rows: equal moments, touching periods, keys spread over slices."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.intervals import greatest_before, overlapping_periods
from marquee.plans.timeline import version_at_arrival

from .builders import feed

DAY = dt.datetime(2026, 9, 1)


@pytest.mark.parametrize("slice_by", ["hour", "day", "year"])
def test_greatest_before_looks_only_at_earlier_rows(spark, slice_by):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), DAY + dt.timedelta(hours=rng.randrange(60)), i) for i in range(200)]
    frame = spark.createDataFrame(rows, "k string, at timestamp_ntz, v int")
    got = {r["v"]: r["best"] for r in greatest_before(frame.filter("k IS NOT NULL"), ["k"], "at", "v", "best", slice_by).collect()}
    assert got == {v: max((w for l, b, w in rows if l == k and b < at), default=None) for k, at, v in rows if k}


@pytest.mark.parametrize("slice_days", [1, 30, 4000])
def test_overlaps_match_comparing_all_pairs(spark, slice_days):
    rng = random.Random(2)
    rows = []
    for _ in range(150):
        start = DAY + dt.timedelta(days=rng.randrange(40))
        rows.append((rng.choice(["x", "y", None]), rng.choice("abcdef"), start, rng.choice([None, start, start + dt.timedelta(days=rng.randrange(1, 9))])))
    frame = spark.createDataFrame(rows, "k string, id string, start timestamp_ntz, end timestamp_ntz")
    never = dt.datetime.max
    want = {}
    for k, a, s, e in rows:
        for k2, b, s2, e2 in rows:
            if k and k == k2 and a < b and s < (e or never) and s2 < (e2 or never) and max(s, s2) < min(e or never, e2 or never):
                old = want.get((k, a, b), (never, DAY))
                want[k, a, b] = (min(old[0], max(s, s2)), max(old[1], min(e or never, e2 or never)))
    got = {(r["k"], r["a"], r["b"]): (r["start"], r["end"] or never) for r in overlapping_periods(frame, ["k"], "id", "start", "end", slice_days).collect()}
    assert got == want


def test_touching_periods_do_not_overlap(spark):
    later = DAY + dt.timedelta(days=1)
    frame = spark.createDataFrame([("x", "a", DAY, later), ("x", "b", later, None)], "k string, id string, start timestamp_ntz, end timestamp_ntz")
    assert overlapping_periods(frame, ["k"], "id", "start", "end").isEmpty()


def test_lines_received_later_change_no_row(spark):
    # Made-up deliveries; the third arrives before the second but belongs to a later day.
    lines = [
        {"movie_id": "tt1", "title": "First", "received_at": DAY, "metascore": None},
        {"movie_id": "tt1", "title": "Second", "received_at": DAY + dt.timedelta(hours=9)},
        {"movie_id": "tt1", "title": "Third", "received_at": DAY + dt.timedelta(hours=5), "load_date": "2026-09-02", "source_file": "landing/2026-09-02/films_000000.csv"},
    ]
    none = spark.createDataFrame([], "movie_id string, title string, year int, rating decimal(3,1), metascore decimal(5,2), valid_from timestamp_ntz, valid_to timestamp_ntz, version_id bigint")
    held = lambda some: {r["line_no"]: (r["held_from"], r["held_title"], r["held_metascore"]) for r in version_at_arrival(feed(spark, some), none).collect()}
    before, after = held(lines[:1]), held(lines)
    assert before == {1: ("none", None, None)} and after[1] == before[1]
    assert after[3][:2] == ("feed", "First") and after[3][2] == 0
    assert after[2][:2] == ("feed", "Third")
    assert version_at_arrival(feed(spark, lines).filter(F.lit(False)), none).isEmpty()
