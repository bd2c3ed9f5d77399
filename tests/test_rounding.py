"""Exact means against Python's decimal arithmetic on many made-up groups."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from marquee.functions.measures import decade, exact_mean_of_decimal, exact_mean_of_int


def _expected(values: list[Decimal], places: str) -> Decimal | None:
    present = [v for v in values if v is not None]
    if not present:
        return None
    return (sum(present) / Decimal(len(present))).quantize(Decimal(places), rounding=ROUND_HALF_UP)


def test_exact_mean_matches_decimal_half_up(spark):
    rng = random.Random(7)
    rows, groups = [], {}
    for g in range(300):
        n = rng.choice([1, 2, 3, 4, 8, 40, 200])
        # Values cluster on a few ratings so that many means sit exactly half-way.
        base = rng.choice([Decimal("7.0"), Decimal("7.1"), Decimal("-2.5"), Decimal("9.9")])
        vals = [base + Decimal(rng.choice([0, 1, 5, -5])) / 10 if rng.random() > 0.05 else None for _ in range(n)]
        groups[g] = vals
        rows += [(g, v) for v in vals]
    df = spark.createDataFrame(rows, "g int, r decimal(3,1)")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean_of_decimal("r").alias("m")).collect()}
    for g, vals in groups.items():
        assert got[g] == _expected(vals, "0.01"), (g, vals)


def test_integer_mean_and_decade(spark):
    rows = [(1, 120), (1, 121), (2, 1), (2, 2), (3, -3), (3, -4)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean_of_int("v").alias("m")).collect()}
    assert got == {1: Decimal("121"), 2: Decimal("2"), 3: Decimal("-4")}
    years = spark.createDataFrame([(1999,), (2000,), (-1999,), (None,)], "y int")
    assert [r[0] for r in years.select(decade("y")).collect()] == [1990, 2000, -1990, None]


def test_split_matches_python_on_random_lists(spark):
    from marquee.functions.text import distinct_tokens, split_list

    rng = random.Random(11)
    alphabet = ["A", "b", " ", ",", ", ", "é", "é", ""]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(len(texts), None)], "i int, t string")
    got = {r["i"]: (r["s"], r["d"]) for r in df.select("i", split_list("t").alias("s"), distinct_tokens("t").alias("d")).collect()}
    for i, text in enumerate(texts):
        parts = text.split(", ")
        assert got[i][0] == parts, text
        assert got[i][1] == list(dict.fromkeys(parts)), text
    assert got[len(texts)] == (None, None)
