"""Arrow-batch helpers shared by the operators that run numpy or tokenizer code inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_ROWS = 1_000


def map_columns(frame: DataFrame, columns: list[str], convert: Callable[..., Iterable[list]],
                schema: str, types: list[pa.DataType], names: list[str]) -> DataFrame:
    """Run `convert(*columns as Python lists)` on every Arrow batch of `columns`.

    `convert` returns one list per output column. Only the named columns reach Python, so any
    further columns of `frame`, whatever their names, are neither read nor returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = convert(*(part.column(i).to_pylist() for i in range(len(columns))))
                arrays = [v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v, t)
                          for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    # Whole texts are long: with fewer rows in a batch, the JVM and its workers hold less of them at a time.
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return frame.select(*columns).mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, target_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch of long texts into slices of about `target_bytes`, to bound a worker's memory."""
    rows = batch.num_rows
    if rows:
        step = max(1, int(rows * target_bytes / max(batch.nbytes, 1)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)
