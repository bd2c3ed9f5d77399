"""Reading and writing feed CSV files.

Feed files are headed and quoted: a field holding a comma, a quote or a line break is quoted,
and an inner quote is doubled. Columns are bound by their header names, never by position,
then cast once to the declared types. Empty fields and the usual missing-value tokens read as
null; all other text is kept exactly, leading and trailing spaces included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import null_tokens
from ..schemas import FEED_COLUMNS, FEED_TYPES
from ..session import reliable_checkpoint

# Field values read as missing, besides the empty field.
MISSING_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "None"]


def typed_value(text: Column, column: str) -> Column:
    """Text as the declared type of a feed column; null where it does not parse.

    Numbers are rounded to the declared scale. Whole numbers may be written with decimals
    (``1999.0``), as exports of columns with missing values do.
    """
    dtype = FEED_TYPES[column].simpleString()
    if dtype == "string":
        return text
    return F.round(text.try_cast("decimal(38,6)"), 0).try_cast(dtype) if dtype in ("int", "bigint") else text.try_cast(dtype)


def _headers(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, int]:
    """(file_path, _header) of each file, its column names in lower case; and the largest number of columns."""
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("line"))
    first = reliable_checkpoint(lines.groupBy("file_path").agg(F.min_by("value", "line").alias("value")))
    width = first.select(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    fields = [f"_c{i}" for i in range(width)]
    parsed = F.from_csv("value", ", ".join(f"{c} string" for c in fields), {"quote": '"', "escape": '"'})
    names = F.array(*(F.lower(F.trim(F.regexp_replace(parsed[c], "^\ufeff", ""))) for c in fields))
    return first.select("file_path", names.alias("_header")), width


def _with_headers(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Data lines with ``_places``, where their own file holds each of ``columns``, and the names of folder columns.

    Only first lines are looked at to learn the headers; the files are then parsed once, with
    room for the widest of them. Columns are looked up once per file, not on every line.
    """
    paths = [path] if isinstance(path, str) else list(path)
    headers, width = _headers(spark, paths)
    places = (F.nullif(F.array_position("_header", c.lower()).cast("int"), F.lit(0)).alias(c) for c in columns)
    headers = headers.select("file_path", F.struct(*places).alias("_places"))
    fields = [f"_c{i}" for i in range(width)]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in fields))
        .option("header", True)  # leaves each file's first line out; its names aren't used
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    folders = [c for c in raw.columns if c not in fields]
    lines = raw.select(
        F.array(*fields).alias("_values"),
        *folders,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.monotonically_increasing_id().alias("line_position"),
    )
    return lines.join(headers, "file_path"), folders


def _text(column: str, missing: Sequence[str]) -> Column:
    return null_tokens(F.try_element_at("_values", F.col("_places")[column]), list(missing))


def read_feed_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    missing: Sequence[str] = MISSING_TOKENS,
    columns: Sequence[str] = FEED_COLUMNS,
) -> DataFrame:
    """Feed rows from headed CSV files, with their file path, modification time and position.

    Each file's own header says which field feeds which column, so files may order their
    columns differently; a column that a file lacks reads as null. Columns from ``key=value``
    folders are kept. Files are read whole (quoted line breaks are allowed), so
    ``line_position`` orders a file's lines as they appear in it. Values that do not parse as
    their type become null; ``cast_failures`` reports them.
    """
    body, folders = _with_headers(spark, path, columns)
    values = [typed_value(_text(c, missing), c).alias(c) for c in columns]
    return body.select(*values, *folders, "file_path", "received_at", "line_position")


def write_feed_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows as headed, quoted CSV: inner quotes doubled, null as an empty field.

    Spaces at either end of a value are kept (Spark trims them on write by default).
    ``partition_by`` writes one folder per value, read back as a column by ``read_feed_csv``.
    """
    writer = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def cast_failures(spark: SparkSession, path: str | Sequence[str], missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """(file_path, column_name, failures, rounded): values that ``read_feed_csv`` had to change.

    ``failures`` counts text that doesn't parse as its column's type and was read as null,
    ``rounded`` numbers with more decimals than the column keeps. Counted per file and column,
    so a bad delivery can be traced; columns without either have no row.
    """
    typed = [c for c in FEED_COLUMNS if FEED_TYPES[c].simpleString() != "string"]
    body, _ = _with_headers(spark, path, typed)

    def counts(column: str) -> Column:
        text = _text(column, missing)
        value = typed_value(text, column)
        exact = text.try_cast("decimal(38,6)") == value.cast("decimal(38,6)")
        return F.struct(F.count_if(text.isNotNull() & value.isNull()).alias("failures"), F.count_if(~exact).alias("rounded")).alias(column)

    wide = body.groupBy("file_path").agg(*map(counts, typed))
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), f"{c}.failures", f"{c}.rounded") for c in typed])
    return wide.select("file_path", F.inline(rows)).filter("failures > 0 OR rounded > 0")
