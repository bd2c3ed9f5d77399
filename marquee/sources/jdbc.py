"""Writing warehouse tables to, and reading views from, a relational database over JDBC.

The database is named by a JDBC URL; its driver jar must be on the cluster's classpath.
Writes are parallel (one connection per partition, bounded by ``num_partitions``) and
batched; reads of large tables split on a numeric column between known bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 10000,
) -> None:
    """Write ``df`` to ``table``; ``overwrite`` truncates instead of dropping, keeping the DDL."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", mode == "overwrite")
        .option("batchsize", batch_size)
        .option("numPartitions", num_partitions)
        .options(**(properties or {}))
        .mode(mode)
        .save()
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table or view; with a partition column the read is split into parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def export_warehouse(tables: dict[str, DataFrame], url: str, schema: str, properties: dict[str, str] | None = None):
    """Write each named table to ``<schema>.<name>`` in the database."""
    for name, df in tables.items():
        write_table(df, url, f"{schema}.{name}", properties=properties)
