"""Data-quality rules.

Each check returns its violation count and raises DataQualityError when it fails. The silver
gate evaluates all of its rules in one fused aggregate (`gate_report`) instead of one Spark
job per rule, and reports them as rows (rule, column_name, violations, passed).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake.functions.time import DEFAULT_AS_OF, as_of_timestamp


class DataQualityError(ValueError):
    """A quality rule failed; `rule`, `column` and `violations` say which and how badly."""

    def __init__(self, rule: str, column: str, violations: int, message: str):
        super().__init__(message)
        self.rule = rule
        self.column = column
        self.violations = violations


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


@dataclass(frozen=True)
class GateSpec:
    """Rules of a silver gate: key not null and unique, extra not-null columns, a minimum row
    count and a valid (non-null, not future) timestamp column."""

    key: str
    not_null: Sequence[str] = ()
    min_rows: int = 1
    timestamp: str = "creation_date"
    as_of: str = DEFAULT_AS_OF


def gate_report(df: DataFrame, spec: GateSpec) -> DataFrame:
    """All gate rules in one pass: a per-key partial aggregate, then one global aggregate.

    The per-key step is a hash aggregate with map-side combine, so a hot key is reduced before
    the shuffle; on already-deduplicated input it reuses the key partitioning.
    """
    ts = F.col(spec.timestamp)
    per_key = df.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ts.isNull()).alias("null_ts"),
        F.count_if(ts > as_of_timestamp(spec.as_of)).alias("future_ts"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(spec.not_null)],
    )
    zero = F.lit(0).cast("long")
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(spec.key).isNull(), F.col("n"))), zero).alias("null_key"),
        F.count_if(F.col("n") > 1).alias("dup_keys"),
        F.coalesce(F.sum("n"), zero).alias("rows"),
        F.coalesce(F.sum("null_ts"), zero).alias("null_ts"),
        F.coalesce(F.sum("future_ts"), zero).alias("future_ts"),
        *[F.coalesce(F.sum(f"null_{i}"), zero).alias(f"null_{i}") for i in range(len(spec.not_null))],
    )
    rules = [
        ("not_null", spec.key, F.col("null_key")),
        ("unique", spec.key, F.col("dup_keys")),
        *[("not_null", c, F.col(f"null_{i}")) for i, c in enumerate(spec.not_null)],
        ("min_rows", "*", F.when(F.col("rows") < spec.min_rows, 1).otherwise(0).cast("long")),
        ("null_timestamp", spec.timestamp, F.col("null_ts")),
        ("future_timestamp", spec.timestamp, F.col("future_ts")),
    ]
    stacked = F.array(
        *[
            F.struct(F.lit(i).alias("ord"), F.lit(r).alias("rule"), F.lit(c).alias("column_name"),
                     v.cast("long").alias("violations"))
            for i, (r, c, v) in enumerate(rules)
        ]
    )
    return (
        totals.select(F.inline(stacked))
        .withColumn("passed", F.col("violations") == 0)
        .orderBy("ord")
        .drop("ord")
    )


def raise_on_failure(report_rows) -> None:
    """Raise for the first failed rule, in report order."""
    for row in report_rows:
        if not row["passed"]:
            raise DataQualityError(
                row["rule"], row["column_name"], row["violations"],
                f"quality rule {row['rule']}({row['column_name']}) failed with {row['violations']} violations",
            )


def enforce_gate(df: DataFrame, spec: GateSpec) -> list:
    """Evaluate the gate (one Spark job) and raise on the first failed rule."""
    rows = gate_report(df, spec).collect()
    raise_on_failure(rows)
    return rows
