"""Data quality checks on the feed, the current films and the stored tables.

Each check returns violations or one pass/fail line per rule as a DataFrame. Rule counts of
one stage share a single scan: every rule is a ``count_if`` in one aggregation, and the wide
result is turned into rows with ``inline`` over an array of structs. Checks that relate a big
table to a small one (feed lines to landing files, films to certificate codes) aggregate the
big side first, so the join only sees one row per file or code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import split_list
from ..schemas import DELIVERY_COLUMNS, FEED_COLUMNS, FEED_TYPES, TEXT_LIMITS, TOKEN_LIMITS
from ..session import reliable_checkpoint

# The documented value rules: rule name -> (column, test a non-null value must pass).
VALUE_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "year_range": ("year", lambda c: c.between(1900, 2024)),
    "rating_range": ("rating", lambda c: c.between(0, 10)),
    "runtime_positive": ("runtime_minutes", lambda c: c > 0),
    "votes_non_negative": ("votes", lambda c: c >= 0),
    "gross_non_negative": ("gross_millions", lambda c: c >= 0),
}

NOT_NULL_KEYS = ["movie_id", "director", "genre", "stars"]
REQUIRED_FIELDS = ["movie_id", "title", "year", "rating"]
REPORT_NOT_NULL = ["movie_id", "title", "year", "rating", "director", "genre", "stars"]


def _rule_broken(rule: str) -> Column:
    column, test = VALUE_RULES[rule]
    return F.col(column).isNotNull() & ~test(F.col(column))


def _as_rows(wide: DataFrame, label: str, names: Sequence[str], value: str) -> DataFrame:
    """Turn a one-row frame with one column per name into (label, value, passed) rows."""
    rows = F.array(*[F.struct(F.lit(n).alias(label), F.col(n).cast("bigint").alias(value)) for n in names])
    return wide.select(F.inline(rows)).withColumn("passed", F.col(value) == 0)


def null_counts(films: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, null_count, passed) for each column; an empty string is not null."""
    wide = films.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _as_rows(wide, "column_name", columns, "null_count")


def check_not_null(current: DataFrame) -> DataFrame:
    """Missing natural keys among current films: film id, director, genre and cast lists."""
    return null_counts(current, NOT_NULL_KEYS)


def validate_completeness(current: DataFrame) -> DataFrame:
    """Missing required fields among current films: id, title, year and rating."""
    return null_counts(current, REQUIRED_FIELDS)


def validate_rules(current: DataFrame) -> DataFrame:
    """Films whose non-null value breaks each documented value rule; null never fails."""
    wide = current.agg(*[F.count_if(_rule_broken(r)).alias(r) for r in VALUE_RULES])
    return _as_rows(wide, "rule", list(VALUE_RULES), "failed_rows")


def judged_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with ``reasons``: the required fields it lacks and the value rules it breaks."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c}_missing")) for c in REPORT_NOT_NULL if c != "movie_id"]
    broken = [F.when(_rule_broken(rule), F.lit(rule)) for rule in VALUE_RULES]
    return feed.withColumn("reasons", F.array_compact(F.array(*missing, *broken)))


def check_unique(feed: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """(load_date, movie_id) pairs delivered on more than one line, with distinct versions.

    A narrow aggregation over (load_date, movie_id) finds and stores the repeated pairs first.
    Their size is then known, so while they are few, only their lines (a small share of the
    feed) are shuffled to be grouped by all thirteen columns. Nulls compare equal, as grouping
    does; a line without day or film belongs to no pair. Callers that leave out
    ``distinct_versions`` don't read the lines again.
    """
    pair = ["load_date", "movie_id"]
    per_pair = feed.dropna(subset=pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("row_count"))
    repeated = reliable_checkpoint(per_pair.filter(F.col("row_count") > 1))
    lines = feed.join(repeated, pair, "left_semi")
    versions = lines.select("load_date", *columns).distinct().groupBy(*pair).agg(F.count(F.lit(1)).alias("distinct_versions"))
    return repeated.join(versions, pair, "left")


def check_foreign_keys(versions: DataFrame, catalog: DataFrame, feed: DataFrame, landing: DataFrame) -> DataFrame:
    """Child keys without a parent: history versions without their stored film, feed lines
    from files missing in the manifest. One row per relationship and offending value."""
    orphan_versions = (
        versions.filter(F.col("movie_key").isNotNull())
        .join(catalog.select("movie_key", "movie_id"), ["movie_key", "movie_id"], "left_anti")
        .groupBy("movie_key")
        .agg(F.count(F.lit(1)).alias("child_rows"))
        .select(
            F.lit("film_versions.movie_key").alias("relationship"),
            F.col("movie_key").cast("string").alias("child_value"),
            "child_rows",
        )
    )
    per_file = feed.filter(F.col("source_file").isNotNull()).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    orphan_files = per_file.join(landing.select("source_file"), "source_file", "left_anti").select(
        F.lit("film_feed.source_file").alias("relationship"), F.col("source_file").alias("child_value"), "child_rows"
    )
    return orphan_versions.unionByName(orphan_files)


def check_type_bounds(current: DataFrame) -> DataFrame:
    """Current films whose text exceeds a warehouse column limit, with the longest length."""
    checks = []
    for column, limit in TEXT_LIMITS.items():
        length = F.char_length(column)
        checks.append(F.when(length > limit, F.struct(F.lit(column).alias("column_name"), length.alias("value_length"))))
    for column, limit in TOKEN_LIMITS.items():
        longest = F.array_max(F.transform(split_list(column), lambda t: F.char_length(t)))
        checks.append(
            F.when(longest > limit, F.struct(F.lit(column).alias("column_name"), longest.alias("value_length")))
        )
    found = current.select("movie_id", F.filter(F.array(*checks), lambda s: s.isNotNull()).alias("_bad"))
    return found.select("movie_id", F.inline("_bad")).select(
        "movie_id", "column_name", F.col("value_length").cast("int")
    )


def validate_source(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """Per manifest file: did it arrive, how many distinct lines and landed copies it has."""
    lines = feed.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_found"), F.sum("_copies").alias("_rows")
    )
    joined = landing.join(per_file, "source_file", "left")
    rows_found = F.coalesce("rows_found", F.lit(0)).cast("bigint")
    copies = F.when(rows_found > 0, (F.col("_rows") / rows_found).cast("bigint")).otherwise(F.lit(0)).cast("bigint")
    passed = F.col("arrived_at").isNotNull() & (rows_found > 0) & (rows_found == F.col("expected_rows"))
    return joined.select(
        "source_file",
        "load_date",
        "expected_rows",
        rows_found.alias("rows_found"),
        copies.alias("landed_copies"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def schema_problems(
    schema: T.StructType, declared: dict[str, T.DataType] = FEED_TYPES, allowed: Sequence[str] = DELIVERY_COLUMNS
) -> list[tuple[str, str]]:
    """(column_name, problem) pairs for a schema: 'missing', 'type' or 'extra'."""
    present = {f.name.lower(): f for f in schema.fields}
    wanted = {name.lower(): dtype for name, dtype in declared.items()}
    problems = []
    for name, dtype in declared.items():
        field = present.get(name.lower())
        if field is None:
            problems.append((name, "missing"))
        elif field.dataType != dtype:
            problems.append((name, "type"))
    extras = {a.lower() for a in allowed}
    for field in schema.fields:
        if field.name.lower() not in wanted and field.name.lower() not in extras:
            problems.append((field.name, "extra"))
    return problems


def validate_schema(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Problems of the feed's schema against the declared thirteen columns and types.

    Only the schema (metadata) is inspected; no rows are read.
    """
    return spark.createDataFrame(schema_problems(feed.schema), "column_name string, problem string")


def validate_dimension_usage(certificates: DataFrame, current: DataFrame) -> DataFrame:
    """Certificate codes no current film uses, and film codes missing from the code list."""
    used = (
        current.filter(F.col("certificate").isNotNull())
        .groupBy("certificate")
        .agg(F.count(F.lit(1)).alias("films"))
    )
    codes = certificates.select("certificate", F.lit(True).alias("_listed"))
    both = codes.join(used, "certificate", "full_outer")
    return both.filter(F.col("_listed").isNull() | F.col("films").isNull()).select(
        "certificate",
        F.when(F.col("_listed").isNull(), "unknown").otherwise("unused").alias("problem"),
        F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
    )


def _bad_line() -> Column:
    missing = F.lit(False)
    for c in ["title", "year", "rating", "director", "genre", "stars"]:
        missing = missing | F.col(c).isNull()
    broken = F.lit(False)
    for rule in VALUE_RULES:
        broken = broken | _rule_broken(rule)
    return missing | broken


def quality_by_file(feed: DataFrame) -> DataFrame:
    """Per landing file: lines, lines breaking a quality rule, and their share."""
    return (
        feed.groupBy("source_file")
        .agg(
            F.max("load_date").alias("load_date"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_bad_line()).alias("bad_rows"),
        )
        .select(
            "source_file",
            "load_date",
            "rows",
            "bad_rows",
            (F.col("bad_rows") / F.col("rows")).cast("double").alias("bad_share"),
        )
        .orderBy(F.col("bad_rows").desc(), F.col("source_file"))
    )


def _stage_report(stage: str, rows: DataFrame) -> DataFrame:
    names = [f"not_null_{c}" for c in REPORT_NOT_NULL] + list(VALUE_RULES)
    counts = [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in REPORT_NOT_NULL]
    counts += [F.count_if(_rule_broken(r)).alias(r) for r in VALUE_RULES]
    per_id = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_id.select(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v")).scalar()
    wide = rows.agg(*counts).withColumn("unique_movie_id", repeated)
    return _as_rows(wide, "rule", [*names, "unique_movie_id"], "failed_rows").select(
        F.lit(stage).alias("stage"), "rule", "failed_rows", "passed"
    )


def quality_report(feed: DataFrame, current: DataFrame) -> DataFrame:
    """The whole rule suite on every feed line and on the current films: 13 rules per stage.

    Each stage is read twice (rule counts, repeated ids), so the current films, which cost a
    shuffle to derive, are materialised once with only the columns the rules need.
    """
    needed = ["movie_id", *REPORT_NOT_NULL[1:], *[c for c, _ in VALUE_RULES.values()]]
    current = reliable_checkpoint(current.select(*dict.fromkeys(needed)))
    return _stage_report("feed", feed).unionByName(_stage_report("current", current))


def violations(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows to keep in the warehouse's quality table: missing keys, over-long text, repeats.

    (check, movie_id, column_name, detail) rows: current films with a missing natural key or
    over-long text, and films delivered on several lines of one day (detail: the line count).
    """
    missing = F.array(
        *[
            F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("int").alias("detail")))
            for c in NOT_NULL_KEYS
        ]
    )
    nulls = current.select("movie_id", F.inline(F.filter(missing, lambda s: s.isNotNull())))
    nulls = nulls.select(F.lit("not_null").alias("check"), "movie_id", "column_name", "detail")
    bounds = check_type_bounds(current).select(
        F.lit("type_bounds").alias("check"), "movie_id", "column_name", F.col("value_length").alias("detail")
    )
    repeats = check_unique(feed).select(
        F.lit("unique").alias("check"),
        "movie_id",
        F.lit("movie_id").alias("column_name"),
        F.col("row_count").cast("int").alias("detail"),
    )
    return nulls.unionByName(bounds).unionByName(repeats)


def core_table_check(counts: DataFrame) -> DataFrame:
    """(table_name, row_count, passed) from table counts; raises unless every table has rows."""
    result = counts.select("table_name", "row_count", (F.col("row_count") > 0).alias("passed"))
    failed = [r["table_name"] for r in result.filter(~F.col("passed")).collect()]
    if failed:
        raise ValueError(f"core tables without rows: {', '.join(failed)}")
    return result


def late_deliveries(landing: DataFrame) -> DataFrame:
    """Landing files that arrived after their delivery day, with the delay in whole days.

    A late file still belongs to its load_date; arrival order and delivery order differ,
    which is why the current version of a film is chosen by load_date first.
    """
    delay = F.datediff(F.to_date("arrived_at"), F.col("load_date"))
    return (
        landing.filter(F.col("arrived_at").isNotNull())
        .select("source_file", "load_date", "arrived_at", delay.alias("days_late"))
        .filter(F.col("days_late") > 0)
    )


def history_consistency(versions: DataFrame, catalog: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Problems of the stored film history, one row per film and problem.

    'gap': a closed version's valid_to differs from the next version's valid_from;
    'open_not_last': a version without valid_to is followed by another;
    'current_count': the film has no current version, or more than one;
    'values_differ': the current version's tracked values differ from the stored catalog.
    detail is the number of offending versions (for 'current_count', the current versions).
    """
    w = Window.partitionBy("movie_id").orderBy("valid_from", "version_id")
    ordered = versions.select(
        "movie_id", "valid_to", "is_current", F.lead("valid_from").over(w).alias("_next_from")
    )
    per_film = ordered.groupBy("movie_id").agg(
        F.count_if(F.col("_next_from").isNotNull() & F.col("valid_to").isNotNull()
                   & (F.col("valid_to") != F.col("_next_from"))).alias("gap"),
        F.count_if(F.col("_next_from").isNotNull() & F.col("valid_to").isNull()).alias("open_not_last"),
        F.count_if(F.col("is_current")).alias("_current"),
    )
    current = versions.filter(F.col("is_current")).select("movie_id", *tracked).alias("v")
    stored = catalog.select("movie_id", *tracked).alias("c")
    cond = F.lit(True)
    for c in tracked:
        cond = cond & F.col(f"v.{c}").eqNullSafe(F.col(f"c.{c}"))
    differ = (
        current.join(stored, F.col("v.movie_id") == F.col("c.movie_id"))
        .filter(~cond)
        .groupBy(F.col("v.movie_id").alias("movie_id"))
        .agg(F.count(F.lit(1)).alias("values_differ"))
    )
    problems = per_film.join(differ, "movie_id", "left").select(
        "movie_id",
        F.inline(
            F.filter(
                F.array(
                    F.struct(F.lit("gap").alias("problem"), F.col("gap").cast("bigint").alias("detail")),
                    F.struct(F.lit("open_not_last").alias("problem"), F.col("open_not_last").cast("bigint").alias("detail")),
                    F.struct(
                        F.lit("current_count").alias("problem"),
                        F.when(F.col("_current") != 1, F.col("_current")).cast("bigint").alias("detail"),
                    ),
                    F.struct(F.lit("values_differ").alias("problem"), F.col("values_differ").cast("bigint").alias("detail")),
                ),
                lambda p: (p["problem"] == "current_count") & p["detail"].isNotNull() | (p["detail"] > 0),
            )
        ),
    )
    return problems


def delivery_status_by_day(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """Per delivery day: files expected, arrived on their day, arrived later, missing, and the
    distinct lines found. Feed lines are aggregated per file first, so the join only sees one
    row per file."""
    lines = feed.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_lines"))
    arrived = F.to_date("arrived_at")
    return (
        landing.join(per_file, "source_file", "left")
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("files_expected"),
            F.count_if(arrived == F.col("load_date")).alias("on_time"),
            F.count_if(arrived > F.col("load_date")).alias("late"),
            F.count_if(F.col("arrived_at").isNull()).alias("missing"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines_found"),
        )
        .orderBy("load_date")
    )
