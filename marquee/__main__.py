"""Run one query or job from the command line.

    python -m marquee agg_genre_stats --tables /data/film_tables --show 20
    spark-submit --py-files marquee.zip -m marquee full_refresh --tables s3a://bucket/tables \\
        --out s3a://bucket/reports/full_refresh --format parquet

The session comes from the environment (spark-submit settings or a local default); the shared
checkpoint folder is taken from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from . import queries
from .session import build_session


def available() -> dict[str, object]:
    """Query functions of (spark, root), by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description="Run a film warehouse query or job.")
    parser.add_argument("query", nargs="?", help="query name; omit with --list")
    parser.add_argument("--tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--list", action="store_true", help="list the available queries")
    args = parser.parse_args(argv)
    catalog = available()
    if args.list or not args.query:
        for name, fn in sorted(catalog.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.query not in catalog:
        parser.error(f"unknown query {args.query}; see --list")
    if not args.tables:
        parser.error("--tables is required")
    spark = build_session(app_name=f"marquee-{args.query}")
    result = catalog[args.query](spark, args.tables)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
