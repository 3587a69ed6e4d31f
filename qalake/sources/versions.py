"""Parquet tables whose partitions change together, however many a write touches.

    <path>/data/write=<id>/<column>=<value>/part-*.parquet     rows, never changed once written
    <path>/versions/version=<n>/part-*.parquet                 which write holds each partition

A write puts its rows into a folder of its own and then adds a version that names the folder of every
partition. The version counts once Spark has marked it as complete. A stop before that leaves the former
version in force, and whatever was written for the new one is never read. Readers who have begun keep the files
they have listed. One writer at a time: of two that commit the same version, the later one fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake.session import entries, latest_version, stored_bytes
from qalake.sources.sinks import write_partitioned

LOG = "partition string, write string"
#: A compacted file has about this size.
FILE_BYTES = 512 << 20


@dataclass(frozen=True)
class VersionedTable:
    """The table at `path`, partitioned by `partition`, or as a whole if that is None."""

    spark: SparkSession
    path: str
    schema: T.StructType
    partition: str | None = "date"

    def read(self) -> DataFrame:
        """All rows of the current version; a table that was never written has none."""
        return self._rows(self._current())

    def read_partitions(self, values: Iterable) -> DataFrame:
        """The rows of the named partitions; no other folder is listed."""
        names = set(map(self._name, values))
        return self._rows({n: w for n, w in self._current().items() if n in names})

    def partitions(self) -> list[str]:
        """The partitions of the current version that have rows, as `column=value`."""
        return sorted(self._current())

    def size(self) -> int:
        """Bytes of all files of the current version."""
        return sum(stored_bytes(self.spark, folder)[1] for folder in self._folders(self._current()))

    def replace(self, rows: DataFrame, values: Iterable | None = None, check: Callable[[DataFrame], object] | None = None) -> None:
        """Make `rows` the only rows of the partitions `values`, or of the whole table, in one step.

        Named partitions without rows go. `check` gets the rows as they were written; if it raises, the table
        stays as it is.
        """
        names = None if values is None else set(map(self._name, values))
        self._commit(names, lambda folder: self._write(rows.select(self.schema.names), folder), check)

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Rewrite partitions that have more files than their bytes need, into files of about `file_bytes`.

        Small partitions share a task, each with one file; a large one is dealt to as many tasks as it needs
        files. Partitions that are compact already are neither read nor written.
        """
        plan, task, filled = [], 0, 0
        current = self._current()
        for name, folder in zip(sorted(current), self._folders(current), strict=True):
            number, size = stored_bytes(self.spark, folder)
            files = max(1, -(-size // file_bytes))
            if number <= files:
                continue
            if filled and filled + size > file_bytes:
                task, filled = task + 1, 0
            plan.append((name, task, files))
            filled += size
            if files > 1:
                task, filled = task + files, 0
        if not plan:
            return
        names = {name for name, _, _ in plan}
        tasks = max(first + files for _, first, files in plan)
        rows = self._rows({n: w for n, w in current.items() if n in names})
        value = F.concat(F.lit(f"{self.partition}="), F.col(self.partition).cast("string"))
        known = F.broadcast(self.spark.createDataFrame(plan, "_name string, _task int, _files int"))  # a row per partition
        deal = F.col("_task") + F.pmod(F.xxhash64(*self.schema.names), F.col("_files")).cast("int")
        dealt = rows.join(known, value == F.col("_name")).repartitionById(tasks, deal).select(self.schema.names)
        self._commit(names, lambda folder: dealt.write.partitionBy(self.partition).parquet(folder), None)

    def _name(self, value: object) -> str:
        return f"{self.partition}={value}"

    def _current(self) -> dict[str, str]:
        """The write that holds each partition."""
        version = latest_version(self.spark, f"{self.path}/versions")
        return {r["partition"]: r["write"] for r in self.spark.read.schema(LOG).parquet(version).collect()} if version else {}

    def _rows(self, current: dict[str, str]) -> DataFrame:
        if not current:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("write", T.StringType())])
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*self._folders(current)).select(
            self.schema.names)

    def _folders(self, current: dict[str, str]) -> list[str]:
        return [f"{self.path}/data/write={write}/{name}".rstrip("/") for name, write in sorted(current.items())]

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self.partition:
            write_partitioned(rows, folder, self.partition)
        else:
            rows.write.parquet(folder)

    def _commit(self, names: set[str] | None, write: Callable[[str], None], check: Callable[[DataFrame], object] | None) -> None:
        token = uuid.uuid4().hex
        folder = f"{self.path}/data/write={token}"
        write(folder)
        found = [n for n in entries(self.spark, folder) if n.startswith(f"{self.partition}=")] if self.partition else [""]
        written = dict.fromkeys(found, token)
        if check:
            check(self._rows(written))
        if names is not None and not names.issuperset(found):
            raise ValueError(f"rows for other partitions than the replaced ones: {sorted(set(found) - names)[:5]}")
        kept = {} if names is None else {n: w for n, w in self._current().items() if n not in names}
        log = self.spark.createDataFrame(sorted((kept | written).items()), LOG)
        number = max((int(n.removeprefix("version=")) for n in entries(self.spark, f"{self.path}/versions")), default=0) + 1
        log.coalesce(1).write.parquet(f"{self.path}/versions/version={number}")
