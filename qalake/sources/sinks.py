"""Parquet and JDBC sinks.

Partitioned writes use a REBALANCE on the partition column: AQE then packs each date into a
bounded number of files and splits a date that holds a large share of the rows, instead of
sending a whole hot date to one task. Overwrites are pinned to static mode, so replacing a
table never leaves a stale partition behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, partition_col: str = "date", laid_out: bool = False) -> None:
    """Replace the whole table at `path`, partitioned by `partition_col`.

    `laid_out` tells that the rows are read from a table with the same partitions; they are then not shuffled.
    """
    (
        (df if laid_out else df.hint("rebalance", partition_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table at `path`."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a silver or gold table back; the partition column is recovered from directory names."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a relational table's rows over JDBC, keeping its definition (truncate, not drop)."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=properties or {})
    )
