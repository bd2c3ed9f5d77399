"""Publishing tables: write a new version to a fresh location, then switch readers to it.

Parquet tables cannot be overwritten while they are being read, and a job that fails half
way must not leave readers on a half-written table. Every publish therefore writes a complete
new version under ``<root>/<name>/v=<version>`` and only then re-points the session's view
(and, when a database is named, the catalog table's location) at it. Old versions stay where
they are until an operator removes them.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


_lock = threading.Lock()
_last_label = 0


def new_version() -> str:
    """A unique version label that sorts after every label made before it in this process.

    It holds the time in nanoseconds, so labels of later runs sort after those of earlier ones.
    It starts with a letter so it is read back as text.
    """
    global _last_label
    with _lock:
        _last_label = max(_last_label + 1, time.time_ns())
        return f"r{_last_label:020d}x{uuid.uuid4().hex[:8]}"


def version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/v={version}"


def publish(
    df: DataFrame,
    root: str,
    name: str,
    version: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and switch readers to it.

    Returns the published table as read back from storage, so later steps read the stored
    rows rather than recomputing ``df``.
    """
    version = version or new_version()
    df.write.mode("errorifexists").parquet(version_path(root, name, version))
    return switch_readers(df.sparkSession, root, name, version, database)


def switch_readers(spark: SparkSession, root: str, name: str, version: str, database: str | None = None) -> DataFrame:
    """Point the session's view and, if named, the catalog table at a written version."""
    path = version_path(root, name, version)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    if database:
        _point_catalog_table(spark, database, name, path, stored)
    return stored


def _point_catalog_table(spark: SparkSession, database: str, name: str, path: str, stored: DataFrame) -> None:
    table = f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}'")


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local disk, HDFS or an object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def list_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Labels of the complete versions of ``name``, oldest first.

    A version counts once its write committed (the committer's ``_SUCCESS`` marker exists);
    a write that stopped half way is ignored.
    """
    fs, base = _filesystem(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    labels = []
    for status in fs.listStatus(base):
        folder = status.getPath()
        label = folder.getName()
        marker = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
        if label.startswith("v=") and fs.exists(marker):
            labels.append(label[2:])
    return sorted(labels)


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest complete version of ``name`` under ``root``, or None when there is none.

    This is how a restarted job finds the state an earlier run published.
    """
    labels = list_versions(spark, root, name)
    if not labels:
        return None
    return spark.read.parquet(version_path(root, name, labels[-1]))
