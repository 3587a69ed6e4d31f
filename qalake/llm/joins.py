"""Joins of texts with small tables of findings about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.session import stored_bytes, written

#: Stored tables of up to so many bytes are sent to every task, where they take a few times as much.
FEW_BYTES = 16 << 20


def beside(large: DataFrame, small: DataFrame, path: str, on: str, how: str = "inner") -> DataFrame:
    """`large` joined with the table `small` that is stored at `path`.

    A table of few bytes goes to the texts; otherwise both are moved by key.
    """
    few = stored_bytes(large.sparkSession, path)[1] <= FEW_BYTES
    return large.join(F.broadcast(small) if few else small, on, how)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is not in `rejected`; rows without a doc_id stay."""
    ids, path = written(rejected.select("doc_id").where("doc_id IS NOT NULL").distinct(), "rejected")
    return beside(docs, ids, path, "doc_id", "left_anti").select(docs.columns)
