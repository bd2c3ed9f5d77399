"""Reading the catalogue's stored tables.

Every table is a Parquet dataset named ``<name>.parquet`` under one root folder (a local
path or any Hadoop-compatible URI). Reads are lazy, so filters and column selections made
later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "film_feed"
CATALOG = "film_catalog"
VERSIONS = "film_versions"
LANDING_FILES = "landing_files"
CERTIFICATES = "certificates"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """All delivered feed lines: delivery columns plus the thirteen film columns."""
    return read_table(spark, root, FEED)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The stored film dimension."""
    return read_table(spark, root, CATALOG)


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """The stored history of the film dimension."""
    return read_table(spark, root, VERSIONS)


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of expected landing files."""
    return read_table(spark, root, LANDING_FILES)


def read_certificates(spark: SparkSession, root: str) -> DataFrame:
    """The list of known certificate codes (a fixed, small table)."""
    return read_table(spark, root, CERTIFICATES)
