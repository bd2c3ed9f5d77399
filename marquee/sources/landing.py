"""Landing folders: one folder per delivery day, ``landing/YYYY-MM-DD/films_NNNNNN.csv``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import FEED_COLUMNS
from .csv_feed import read_feed_csv


def day_rows(feed: DataFrame, day: str | dt.date) -> DataFrame:
    """Stored feed lines of one delivery day, repeats included.

    Lines belong to their load_date, not the day they arrived. The equality filter reaches
    the Parquet scan (row-group skipping, or folder pruning for a table partitioned by
    load_date). A day without lines gives an empty result.
    """
    return feed.filter(F.col("load_date") == F.lit(day).cast("date"))


def day_folder(landing_root: str, day: str | dt.date) -> str:
    return f"{landing_root.rstrip('/')}/{str(day)}"


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def read_landing_days(spark: SparkSession, landing_root: str, days, **csv_options) -> DataFrame | None:
    """Feed lines of the given days' landing folders, read together; None if none exists.

    A missing folder means no delivery that day, which is not an error. The result has the
    stored feed's shape: load_date from the folder name, source_file as
    ``<landing folder name>/<day>/<file name>``, line_no counting data lines from 1 within
    each file, received_at from the file's modification time, then the thirteen columns.
    """
    folders = [f for f in (day_folder(landing_root, d) for d in days) if _exists(spark, f)]
    if not folders:
        return None
    rows = read_feed_csv(spark, folders, **csv_options)
    # One window partition per file: a file is a single split, as it is read whole.
    line = F.row_number().over(Window.partitionBy("file_path").orderBy("line_position"))
    place = F.regexp_extract("file_path", r"([^/]+/[^/]+)$", 1)
    return rows.select(
        F.substring_index(place, "/", 1).cast("date").alias("load_date"),
        F.concat(F.lit(f"{landing_root.rstrip('/').rsplit('/', 1)[-1]}/"), place).alias("source_file"),
        line.cast("bigint").alias("line_no"),
        F.col("received_at"),
        *FEED_COLUMNS,
    )


def read_landing_day(spark: SparkSession, landing_root: str, day: str | dt.date, **csv_options) -> DataFrame | None:
    """One day's landing folder as feed lines; None when the folder does not exist."""
    return read_landing_days(spark, landing_root, [day], **csv_options)
