"""Joining rows by time: what held before a moment, and which periods overlap.

Neither pairs all rows of a key. Both cut a key's rows into slices of time, so a key that holds
a large part of a table is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def greatest_before(rows: DataFrame, keys: Sequence[str], time: str, value: str, name: str, slice_by: str = "day") -> DataFrame:
    """Adds ``name``: the greatest ``value`` among rows of equal ``keys`` with an earlier ``time``.

    Null where there is none; rows at the same time don't see each other. ``value`` may be a
    struct, whose first fields then decide. ``rows`` is read twice, so it should be stored.
    ``slice_by`` is a unit of ``date_trunc``; one slice of a key is handled by one task.
    """
    rows = rows.withColumn("_slice", F.date_trunc(slice_by, F.col(time).cast("timestamp")))
    slices = rows.groupBy(*keys, "_slice").agg(F.max(value).alias("_greatest"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, "_slice", F.max("_greatest").over(earlier).alias("_earlier")).filter("_earlier IS NOT NULL")
    within = Window.partitionBy(*keys, "_slice").orderBy(_micros(time)).rangeBetween(Window.unboundedPreceding, -1)
    joined = rows.withColumn("_within", F.max(value).over(within)).join(slices, [*keys, "_slice"], "left")
    return joined.withColumn(name, F.greatest("_within", "_earlier")).drop("_slice", "_within", "_earlier")


def overlapping_periods(periods: DataFrame, keys: Sequence[str], member: str, start: str, end: str, slice_days: int = 90) -> DataFrame:
    """(keys..., a, b, start, end): when two different members of equal ``keys`` held at once.

    A period holds from ``start`` up to, but not including, ``end``; a null end never comes.
    Members ``a`` < ``b`` are reported once, from the first moment that both held to the end of
    the last such time (null if it never ends). Null keys match nothing.

    Of two overlapping periods, one starts within the other. So each start is looked up among
    the periods that reach its slice of time, and then compared exactly.
    """
    held = periods.select(*keys, F.col(member).alias("_id"), F.col(start).alias("_from"), F.col(end).alias("_to"))
    held = held.filter((F.col("_to").isNull() | (F.col("_to") > F.col("_from"))) & F.col("_id").isNotNull())
    shared = held.groupBy(*keys).agg(F.min("_id").alias("_least"), F.max("_id").alias("_most"), F.max("_from").alias("_last"))
    held = held.join(shared.filter("_least < _most").select(*keys, "_last"), list(keys))
    slice_of = lambda c: F.floor(F.datediff(c, F.lit("1970-01-01").cast("date")) / slice_days)
    starts = held.select(*keys, slice_of("_from").alias("_slice"), F.col("_id").alias("_id2"), F.col("_from").alias("_from2"), F.col("_to").alias("_to2"))
    reaches = held.withColumn("_slice", F.explode(F.sequence(slice_of("_from"), slice_of(F.least("_to", "_last")))))
    both = reaches.join(starts, [*keys, "_slice"]).filter(
        (F.col("_id") != F.col("_id2")) & (F.col("_from2") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("_from2") < F.col("_to")))
    )
    until = F.least("_to", "_to2")
    return both.groupBy(*keys, F.least("_id", "_id2").alias("a"), F.greatest("_id", "_id2").alias("b")).agg(
        F.min("_from2").alias("start"), F.when(F.count_if(until.isNull()) == 0, F.max(until)).alias("end")
    )
