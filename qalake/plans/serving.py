"""Serving layer: the four gold tables as typed, keyed tables that SQL reads by name.

Counts and scores narrow to int, rates become decimal(10,4) rounded half-up from the exact
counts, timestamps become zoneless UTC values. Constraints are checked before anything is
loaded (`serving_violations`), since Spark accepts NOT NULL and keys on Parquet tables
without enforcing them.

Each serving table is a view of a table that holds all published versions. The four views look up the
current version in one small log, so adding a line to it switches all of them at once: to a new version,
or back to an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.rates import rate_half_up
from qalake.functions.time import to_utc_ntz
from qalake.operators.quality import DataQualityError
from qalake.schemas import SERVING_DDL, SERVING_KEYS
from qalake.session import entries

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# Columns narrowed to int in each serving table.
INT_COLUMNS = {
    "fact_questions": ["score", "view_count", "answer_count"],
    "fact_answers": ["score", "owner_reputation"],
    "agg_question_acceptance": ["total_answers", "accepted_answers"],
    "agg_daily_activity": ["total_questions", "total_answers", "accepted_answers"],
}

# Columns that must not be null besides each table's key.
NOT_NULL_COLUMNS = {
    "fact_questions": [],
    "fact_answers": ["question_id"],
    "agg_question_acceptance": ["total_answers", "accepted_answers", "accepted_answer_rate"],
    "agg_daily_activity": [
        "total_answers", "accepted_answers", "total_questions", "accepted_answer_rate_daily",
    ],
}


def serving_fact_questions(fact: DataFrame) -> DataFrame:
    return fact.select(
        "question_id", "title", "tags",
        to_utc_ntz("creation_date").alias("creation_date"),
        "date",
        F.col("score").cast("int").alias("score"),
        F.col("view_count").cast("int").alias("view_count"),
        F.col("answer_count").cast("int").alias("answer_count"),
        "is_answered", "accepted_answer_id",
    )


def serving_fact_answers(fact: DataFrame) -> DataFrame:
    return fact.select(
        "answer_id", "question_id",
        to_utc_ntz("creation_date").alias("creation_date"),
        to_utc_ntz("last_activity_date").alias("last_activity_date"),
        "date",
        F.col("score").cast("int").alias("score"),
        "is_accepted", "owner_user_id", "owner_display_name",
        F.col("owner_reputation").cast("int").alias("owner_reputation"),
    )


def serving_question_acceptance(agg: DataFrame) -> DataFrame:
    return agg.select(
        "question_id",
        F.col("total_answers").cast("int").alias("total_answers"),
        F.col("accepted_answers").cast("int").alias("accepted_answers"),
        rate_half_up("accepted_answers", "total_answers").alias("accepted_answer_rate"),
    )


def serving_daily_activity(agg: DataFrame) -> DataFrame:
    """Columns in serving order; a day without answers has rate 0."""
    return agg.select(
        "date",
        F.col("total_questions").cast("int").alias("total_questions"),
        F.col("total_answers").cast("int").alias("total_answers"),
        F.col("accepted_answers").cast("int").alias("accepted_answers"),
        F.coalesce(
            rate_half_up("accepted_answers", "total_answers"), F.lit(0).cast("decimal(10,4)")
        ).alias("accepted_answer_rate_daily"),
    )


SERVING_BUILDERS = {
    "fact_questions": serving_fact_questions,
    "fact_answers": serving_fact_answers,
    "agg_question_acceptance": serving_question_acceptance,
    "agg_daily_activity": serving_daily_activity,
}


def _out_of_int(c: str) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < INT_MIN) | (F.col(c) > INT_MAX))


def serving_violations(table_name: str, gold: DataFrame) -> DataFrame:
    """Serving constraint violations of one gold table, one row per (rule, column), one job.

    Rows: null_key and duplicate_key on the key; not_null on required columns; int_range on
    each column narrowed to int. Duplicates count key values occurring more than once.
    """
    key = SERVING_KEYS[table_name]
    not_null = NOT_NULL_COLUMNS[table_name]
    ints = INT_COLUMNS[table_name]
    per_key = gold.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{i}") for i, c in enumerate(not_null)],
        *[F.count_if(_out_of_int(c)).alias(f"ir_{i}") for i, c in enumerate(ints)],
    )
    zero = F.lit(0).cast("long")
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), zero).alias("null_key"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("duplicate_key"),
        *[F.coalesce(F.sum(f"nn_{i}"), zero).alias(f"nn_{i}") for i in range(len(not_null))],
        *[F.coalesce(F.sum(f"ir_{i}"), zero).alias(f"ir_{i}") for i in range(len(ints))],
    )
    rules = [("null_key", key, "null_key"), ("duplicate_key", key, "duplicate_key")]
    rules += [("not_null", c, f"nn_{i}") for i, c in enumerate(not_null)]
    rules += [("int_range", c, f"ir_{i}") for i, c in enumerate(ints)]
    stacked = F.array(
        *[
            F.struct(F.lit(i).alias("ord"), F.lit(table_name).alias("table_name"), F.lit(r).alias("rule"),
                     F.lit(c).alias("column_name"), F.col(v).cast("long").alias("violations"))
            for i, (r, c, v) in enumerate(rules)
        ]
    )
    return totals.select(F.inline(stacked)).withColumn("passed", F.col("violations") == 0)


def serving_contract_report(golds: dict[str, DataFrame]) -> DataFrame:
    """Violations of all four gold tables against the serving constraints."""
    report = None
    for name in SERVING_DDL:
        part = serving_violations(name, golds[name])
        report = part if report is None else report.unionByName(part)
    return report.orderBy("table_name", "ord").drop("ord")


def check_serving_contract(golds: dict[str, DataFrame]) -> list:
    rows = serving_contract_report(golds).collect()
    for row in rows:
        if not row["passed"]:
            raise DataQualityError(
                row["rule"], f"{row['table_name']}.{row['column_name']}", row["violations"],
                f"serving constraint {row['rule']} on {row['table_name']}.{row['column_name']} "
                f"failed with {row['violations']} violations",
            )
    return rows


def serving_frames(golds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Serving-typed views of the four gold tables (lazy, nothing written)."""
    return {name: SERVING_BUILDERS[name](golds[name]) for name in SERVING_DDL}


PUBLICATIONS = "step BIGINT, version INT"


def _log_path(spark: SparkSession, database: str) -> str:
    """Where the log of publications lies. The catalog knows, so a database keeps its location."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`publications`")
    return described.where("col_name = 'Location'").first()["data_type"]


def publications(spark: SparkSession, database: str) -> list[tuple[int, int]]:
    """(step, version) of every publication, oldest first; a new database starts with version 0, which is empty."""
    if not spark.catalog.tableExists(f"`{database}`.`publications`"):
        return []
    path = _log_path(spark, database)
    return sorted(map(tuple, spark.read.schema(PUBLICATIONS).parquet(path).collect())) if entries(spark, path) else []


def _publish(spark: SparkSession, database: str, version: int) -> None:
    """Let readers of all four tables get `version`. The log grows by one file, which appears at once."""
    step = max((s for s, _ in publications(spark, database)), default=-1) + 1
    spark.createDataFrame([(step, version)], PUBLICATIONS).coalesce(1).write.mode("append").parquet(
        _log_path(spark, database))


def return_to_version(spark: SparkSession, database: str, version: int) -> None:
    """Let readers of all four tables get a version that was published before, without building it again.

    Readers who have begun keep the version they have. Nothing happens if it is the current one.
    """
    log = publications(spark, database)
    if version not in {v for _, v in log}:
        raise ValueError(f"version {version} was never published")
    if version != log[-1][1]:
        _publish(spark, database, version)


def create_serving_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the log, the tables of versions and the views that readers use, where they don't exist.

    `location` is for tables that are new; an existing database stays where it is.
    """
    location = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`publications` ({PUBLICATIONS}) USING parquet "
              f"LOCATION '{location}/publications'")
    if not publications(spark, database):
        _publish(spark, database, 0)
    for name, ddl in SERVING_DDL.items():
        versions = f"`{database}`.`{name}_versions`"
        if not spark.catalog.tableExists(versions):
            spark.sql(f"CREATE TABLE {versions} ({ddl}, version INT) USING parquet PARTITIONED BY (version) "
                      f"LOCATION '{location}/{name}'")
            if entries(spark, f"{location}/{name}"):  # a new catalog over old files
                spark.sql(f"ALTER TABLE {versions} RECOVER PARTITIONS")
        columns = ", ".join(f"`{c}`" for c in spark.table(versions).columns if c != "version")
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{name}` AS SELECT {columns} FROM {versions} "
                  f"WHERE version = (SELECT max_by(version, step) FROM parquet.`{_log_path(spark, database)}`)")


def version_counts(spark: SparkSession, database: str, versions: list[int]) -> DataFrame:
    """(version, table_name, row_count) of published versions; a table without rows has 0."""
    wanted = spark.createDataFrame([(v,) for v in versions], "version int")
    counts = None
    for name in SERVING_DDL:
        found = spark.table(f"`{database}`.`{name}_versions`").groupBy("version").agg(F.count("*").alias("n"))
        part = wanted.join(found, "version", "left").select(
            "version", F.lit(name).alias("table_name"), F.coalesce("n", F.lit(0)).alias("row_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def publish_serving_tables(spark: SparkSession, golds: dict[str, DataFrame], database: str,
                           location: str) -> DataFrame:
    """Write the four serving tables as a new version and let readers get it, all four at once.

    A failed constraint or a stop on the way leaves the former tables as they are; the next run takes the
    same number again. Earlier versions stay until their partitions are dropped. Returns (table_name, row_count).
    """
    check_serving_contract(golds)
    create_serving_tables(spark, database, location)
    version = max(v for _, v in publications(spark, database)) + 1
    for name, frame in serving_frames(golds).items():
        versions = f"`{database}`.`{name}_versions`"
        columns = [c for c in spark.table(versions).columns if c != "version"]
        spark.sql(f"INSERT OVERWRITE TABLE {versions} PARTITION (version = {version}) SELECT * FROM {{rows}}",
                  rows=frame.select(*columns))
    _publish(spark, database, version)
    return version_counts(spark, database, [version]).select("table_name", "row_count")
