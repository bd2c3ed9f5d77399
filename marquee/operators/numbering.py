"""Gap-free numbering of rows in a global order, optionally restarting in each group.

A global ``row_number()`` window runs in a single task, and ``monotonically_increasing_id``
leaves gaps. Instead rows are range-partitioned on the (group, order) columns, sorted within
each partition and tagged with ``monotonically_increasing_id``, whose upper bits hold the
partition index and whose lower 33 bits count rows within the partition. A reliable
checkpoint then freezes that assignment (range bounds come from a sample, so a recomputation
could move rows). Each row's number is the count of rows before it in earlier partitions plus
its offset inside its own partition. A group that holds a third of all rows is spread over
several range partitions like any other run of keys, so no task receives it whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

_POS = "_num_pos"
_PART = "_num_part"
_FIRST = "_num_first"
_COUNT = "_num_count"
_OFFSET = "_num_offset"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _ranged(df: DataFrame, sort_cols: Sequence[str | Column], num_partitions: int | None) -> DataFrame:
    ranged = (
        df.repartitionByRange(_partitions(df, num_partitions), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    return ranged.withColumn(_PART, F.shiftright(F.col(_POS), 33))


def dense_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    key: str,
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start``, ``start + 1``, ... in ``order``, without gaps.

    ``order`` must be a total order (unique per row) for the numbers to be reproducible.
    ``start`` may be a column such as a scalar subquery for "largest stored key plus one".
    """
    ranged = _ranged(df, order, num_partitions)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT), F.min(_POS).alias(_FIRST))
    # One row per range partition, so this unpartitioned window is bounded by the partition count.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, _FIRST, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), _PART).withColumn(
        key, (start_col + F.col(_OFFSET) + F.col(_POS) - F.col(_FIRST)).cast("bigint")
    )
    return numbered.drop(_POS, _PART, _FIRST, _OFFSET)


def number_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering rows 1..n within each group in ``order``, without gaps.

    Equivalent to ``row_number()`` over ``partitionBy(groups).orderBy(order)``, but a hot group
    is split across range partitions instead of being sorted by one task. Null group values
    form their own group.
    """
    sort_cols = [*groups, *order]
    ranged = _ranged(df, sort_cols, num_partitions)
    counts = ranged.groupBy(_PART, *groups).agg(F.count(F.lit(1)).alias(_COUNT), F.min(_POS).alias(_FIRST))
    # Per group the rows here number at most the range partitions it spans.
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(g).alias(f"_num_g{i}") for i, g in enumerate(groups)],
        F.col(_PART).alias("_num_opart"),
        _FIRST,
        F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET),
    )
    cond = ranged[_PART] == offsets["_num_opart"]
    for i, g in enumerate(groups):
        cond = cond & ranged[g].eqNullSafe(offsets[f"_num_g{i}"])
    numbered = ranged.join(offsets, cond).withColumn(
        name, (F.lit(1) + F.col(_OFFSET) + F.col(_POS) - F.col(_FIRST)).cast("int")
    )
    return numbered.drop(_POS, _PART, _FIRST, _OFFSET, "_num_opart", *[f"_num_g{i}" for i in range(len(groups))])
