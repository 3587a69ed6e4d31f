"""Session helpers: UTC pinning, checkpoint and warehouse locations."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so dates and zoneless timestamps are machine-independent."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; set one under the warehouse only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def new_run_root(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder under the warehouse for one job run's tables; never reused, never cleared."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_dir(spark)}/qalake/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def table_root(spark: SparkSession, name: str) -> str:
    """The folder under the warehouse whose tables every run of the named job replaces."""
    return f"{warehouse_dir(spark)}/qalake/{name}"


def written(frame: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write a frame as Parquet in the shared checkpoint folder; the frame read back, and its path.

    Like a checkpoint this cuts the lineage and survives a lost executor. It also gives the optimiser
    the true size: a checkpoint hands on the estimate, which a loop of joins squares in every round.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path), path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to `path` was committed; a folder left by a crashed write has no success marker."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def entries(spark: SparkSession, path: str) -> list[str]:
    """The names of all files and folders in a folder, none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def stored_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """The number of files in a folder and their size."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    summary = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder)
    return summary.getFileCount(), summary.getLength()


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The last committed folder `version=<number>` under `path`, or the last one below number `before`."""
    numbers = (int(n.removeprefix("version=")) for n in entries(spark, path) if n.startswith("version="))
    for number in sorted(numbers, reverse=True):
        if (before is None or number < before) and is_complete(spark, f"{path}/version={number}"):
            return f"{path}/version={number}"
    return None


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that `written` made earlier in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of earlier steps now.

    It deletes them once the frames that they belong to are collected as garbage, which can take as long as the
    whole job if the driver has memory to spare.
    """
    spark.sparkContext._jvm.System.gc()
