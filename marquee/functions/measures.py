"""Column expressions for the report measures.

Every mean is exact: the decimal sum divided by the count, then rounded half away from zero.
Spark's decimal ``avg`` rounds its quotient before a later ``round`` does, so
``round(avg(x), 2)`` can be one cent off; sum over count keeps the quotient exact enough
(about twenty decimal places) that the final rounding is the only one that matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five standard measures of the aggregate views, in report order.
STANDARD_MEASURES = ["total_movies", "avg_rating", "avg_metascore", "total_votes", "total_gross_millions"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean_of_decimal(c: str | Column, places: int = 2, precision: int = 10) -> Column:
    """Mean of a decimal column, rounded half away from zero to ``places``."""
    value = _col(c)
    return F.round(F.try_divide(F.sum(value), F.count(value)), places).cast(f"decimal({precision},{places})")


def exact_mean_of_int(c: str | Column, places: int = 0, precision: int = 10) -> Column:
    """Mean of an integer column, computed in decimal arithmetic and rounded half away from zero."""
    value = _col(c).cast("decimal(10,0)")  # leaves the quotient enough places to round right
    return F.round(F.try_divide(F.sum(value), F.count(value)), places).cast(f"decimal({precision},{places})")


def total_gross(c: str | Column = "gross_millions") -> Column:
    """Sum of gross with missing values counted as 0."""
    return F.coalesce(F.sum(F.coalesce(_col(c), F.lit(0).cast("decimal(10,2)"))), F.lit(0)).cast(
        "decimal(20,2)"
    )


def standard_measures(
    rating: str = "rating",
    metascore: str = "metascore",
    votes: str = "votes",
    gross: str = "gross_millions",
) -> list[Column]:
    """The five standard measures over one row per film.

    total_movies counts rows, so the input must hold each film once per group; metascore
    and gross count a missing value as 0, as the warehouse stores them.
    """
    return [
        F.count(F.lit(1)).alias("total_movies"),
        exact_mean_of_decimal(rating).alias("avg_rating"),
        exact_mean_of_decimal(F.coalesce(F.col(metascore), F.lit(0).cast("decimal(5,2)"))).alias(
            "avg_metascore"
        ),
        F.sum(votes).cast("bigint").alias("total_votes"),
        total_gross(gross).alias("total_gross_millions"),
    ]


def decade(c: str | Column = "year") -> Column:
    """Decade of a year by integer division times ten: 1999 gives 1990; null stays null.

    ``c - c % 10`` equals ``(c div 10) * 10``: both truncate toward zero, unlike a floor.
    """
    y = _col(c)
    return (y - y % 10).cast("int")


def rating_bin(c: str | Column = "rating") -> Column:
    """Bin 1..10 of a 0-10 rating: b-1 <= r < b, with 10.0 in bin 10; null outside 0-10."""
    r = _col(c)
    b = F.floor(r).cast("int") + 1
    return F.when((r >= 0) & (r <= 10), F.least(b, F.lit(10)))


def digit_count(c: str | Column = "votes") -> Column:
    """Number of decimal digits of a non-negative integer; 0 for 0, null for negatives."""
    v = _col(c)
    return F.when(v == 0, F.lit(0)).when(v > 0, F.length(v.cast("string")))
