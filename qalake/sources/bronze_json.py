"""Bronze JSON snapshot files: land records as a named snapshot, and scan all snapshots back.

Two layouts exist. `array`: one JSON array per file (what the extractor lands, one file per
fetched page). `lines`: JSON Lines, as Spark writes them. Reading a JSON Lines file with the
multi-line option would silently keep only its first record, so the layout is explicit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_bronze_json(spark: SparkSession, path: str, schema: T.StructType, layout: str = "array",
                     prefix: str | None = None, mode: str = "FAILFAST") -> DataFrame:
    """All snapshot files under `path`, one row per record, with the file name as `snapshot`.

    Absent fields are null (declared schema). By default a corrupt file (truncated, or a value
    of the wrong type) fails the read instead of becoming an all-null row that key filtering
    would hide. With mode="PERMISSIVE" the read goes on and such rows carry the raw text in
    `_corrupt_record`, so `corrupt_files` can report them.
    """
    if layout not in ("array", "lines"):
        raise ValueError(f"unknown layout {layout!r}")
    if mode not in ("FAILFAST", "PERMISSIVE"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "PERMISSIVE":
        schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    reader = (
        spark.read.schema(schema)
        .option("mode", mode)
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("multiLine", layout == "array")
        .option("recursiveFileLookup", "true")
    )
    if prefix:
        reader = reader.option("pathGlobFilter", f"{prefix}_*")
    df = reader.json(path)
    name = F.col("_metadata.file_path")
    # Snapshots landed by Spark are folders `snapshot=<name>` (or `<name>`) holding part files;
    # snapshots landed as single files carry the name themselves.
    in_folder = F.regexp_extract(name, r"snapshot=([^/]+)/[^/]+$", 1)
    if layout == "array":
        own = F.element_at(F.split(name, "/"), -1)
    else:
        own = F.element_at(F.split(name, "/"), -2)
    return df.withColumn("snapshot", F.when(in_folder != "", in_folder).otherwise(own))


def corrupt_files(bronze: DataFrame) -> DataFrame:
    """(snapshot, corrupt_rows) for files that held unreadable records in a permissive read."""
    return (
        bronze.where(F.col("_corrupt_record").isNotNull())
        .groupBy("snapshot")
        .agg(F.count(F.lit(1)).alias("corrupt_rows"))
    )
