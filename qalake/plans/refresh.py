"""Write jobs: silver with its quality gate, gold facts and marts, serving, and the full refresh.

Layout under a lake root:
    silver/questions, silver/answers            partitioned by date
    gold/fact_questions, gold/fact_answers      partitioned by date
    gold/agg_question_acceptance, gold/agg_daily_activity
    serving/<table>                             catalog tables in one database
    results/<query>                             ranking query results
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake.functions.time import DEFAULT_AS_OF
from qalake.operators.quality import GateSpec, enforce_gate
from qalake.plans import gold, ranking, serving, silver
from qalake.schemas import (
    AGG_DAILY_ACTIVITY_COLUMNS,
    AGG_QUESTION_ACCEPTANCE_COLUMNS,
    FACT_ANSWER_COLUMNS,
    FACT_QUESTION_COLUMNS,
    SILVER_ANSWER_COLUMNS,
    SILVER_QUESTION_COLUMNS,
)
from qalake.session import written
from qalake.sources.sinks import read_parquet, write_partitioned, write_table

COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


@dataclass(frozen=True)
class LakePaths:
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def silver_questions(self) -> str:
        return self.path("silver", "questions")

    @property
    def silver_answers(self) -> str:
        return self.path("silver", "answers")

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    @property
    def serving(self) -> str:
        return self.path("serving")

    def result(self, name: str) -> str:
        return self.path("results", name)


def gated_write(df: DataFrame, spec: GateSpec, path: str) -> None:
    """Persist once, evaluate the whole gate in one job, then write exactly the checked rows.

    A failed gate raises before anything is written, so the existing table stays as it was.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        enforce_gate(cached, spec)
        write_partitioned(cached, path)
    finally:
        cached.unpersist()


def build_silver_questions(bronze: DataFrame, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver questions job: dedupe, gate, replace the table partitioned by date; read it back."""
    spec = GateSpec(key="question_id", as_of=as_of)
    gated_write(silver.silver_questions(bronze), spec, path)
    return read_parquet(bronze.sparkSession, path, SILVER_QUESTION_COLUMNS)


def build_silver_answers(bronze: DataFrame, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver answers job: as questions, and a surviving null question_id fails the gate."""
    spec = GateSpec(key="answer_id", not_null=("question_id",), as_of=as_of)
    gated_write(silver.silver_answers(bronze), spec, path)
    return read_parquet(bronze.sparkSession, path, SILVER_ANSWER_COLUMNS)


def build_fact_questions(silver_questions: DataFrame, path: str, laid_out: bool = False) -> DataFrame:
    """The question fact; `laid_out` tells that the rows are read from the silver table."""
    write_partitioned(gold.fact_questions(silver_questions), path, laid_out=laid_out)
    return read_parquet(silver_questions.sparkSession, path, FACT_QUESTION_COLUMNS)


def build_fact_answers(silver_answers: DataFrame, path: str, laid_out: bool = False) -> DataFrame:
    """The answer fact; `laid_out` tells that the rows are read from the silver table."""
    write_partitioned(gold.fact_answers(silver_answers), path, laid_out=laid_out)
    return read_parquet(silver_answers.sparkSession, path, FACT_ANSWER_COLUMNS)


def build_agg_question_acceptance(fact_answers: DataFrame, path: str) -> DataFrame:
    write_table(gold.agg_question_acceptance(fact_answers), path)
    return read_parquet(fact_answers.sparkSession, path, AGG_QUESTION_ACCEPTANCE_COLUMNS)


def build_agg_daily_activity(fact_questions: DataFrame, fact_answers: DataFrame, path: str) -> DataFrame:
    write_table(gold.agg_daily_activity(fact_questions, fact_answers), path)
    return read_parquet(fact_questions.sparkSession, path, AGG_DAILY_ACTIVITY_COLUMNS)


def ranking_results(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven ranking queries over serving-typed frames."""
    q, a = frames["fact_questions"], frames["fact_answers"]
    acc, daily = frames["agg_question_acceptance"], frames["agg_daily_activity"]
    return {
        "busiest_days": ranking.busiest_days(daily),
        "best_acceptance_days": ranking.best_acceptance_days(daily),
        "low_acceptance_questions": ranking.low_acceptance_questions(q, acc),
        "top_tags": ranking.top_tags(q),
        "top_tags_by_acceptance": ranking.top_tags_by_acceptance(q, acc),
        "most_viewed_questions": ranking.most_viewed_questions(q),
        "unresolved_questions": ranking.unresolved_questions(q),
    }


def serving_rollback(spark: SparkSession, bronze_questions: DataFrame, bronze_answers: DataFrame, since: str,
                     database: str, location: str) -> DataFrame:
    """Publish the serving tables of the snapshots before `since`, then those of all, then return to the first.

    Each version passes the silver gates and serving constraints before readers get it. A restart goes on after
    the last version published. `since` is written as in snapshot names. Returns (version, table_name,
    row_count, is_current).
    """
    early = [rows.where(F.col("snapshot") < f"{entity}_{since}")
             for entity, rows in (("questions", bronze_questions), ("answers", bronze_answers))]
    for version, (questions, answers) in enumerate((early, (bronze_questions, bronze_answers)), 1):
        if version in {v for _, v in serving.publications(spark, database)}:
            continue
        sq, _ = written(silver.silver_questions(questions), "silver_questions")
        sa, _ = written(silver.silver_answers(answers), "silver_answers")
        enforce_gate(sq, silver.QUESTION_GATE)
        enforce_gate(sa, silver.ANSWER_GATE)
        fq, fa = gold.fact_questions(sq), gold.fact_answers(sa)
        serving.publish_serving_tables(spark, {
            "fact_questions": fq, "fact_answers": fa, "agg_question_acceptance": gold.agg_question_acceptance(fa),
            "agg_daily_activity": gold.agg_daily_activity(fq, fa)}, database, location)
    serving.return_to_version(spark, database, 1)
    current = serving.publications(spark, database)[-1][1]
    return serving.version_counts(spark, database, [1, 2]).withColumn("is_current", F.col("version") == current)


def full_refresh(spark: SparkSession, bronze_questions: DataFrame, bronze_answers: DataFrame,
                 root: str, database: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild silver, gold and serving from all bronze rows in dependency order, then write the
    seven ranking results. The first failed gate stops the run before any later table changes.
    Returns (table_name, row_count) for the six silver and gold tables.

    The facts are written from the silver tables just written, whose dates lie together already. All other
    stages are fed the persisted, checked frames.
    """
    lake = LakePaths(root)
    persisted = []

    def keep(df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(df)
        return df

    try:
        sq = keep(silver.silver_questions(bronze_questions))
        enforce_gate(sq, GateSpec(key="question_id", as_of=as_of))
        sa = keep(silver.silver_answers(bronze_answers))
        enforce_gate(sa, GateSpec(key="answer_id", not_null=("question_id",), as_of=as_of))
        write_partitioned(sq, lake.silver_questions)
        write_partitioned(sa, lake.silver_answers)
        fq = gold.fact_questions(sq)
        fa = gold.fact_answers(sa)
        build_fact_questions(read_parquet(spark, lake.silver_questions), lake.gold("fact_questions"), laid_out=True)
        build_fact_answers(read_parquet(spark, lake.silver_answers), lake.gold("fact_answers"), laid_out=True)
        acc = keep(gold.agg_question_acceptance(fa))
        daily = keep(gold.agg_daily_activity(fq, fa))
        write_table(acc, lake.gold("agg_question_acceptance"))
        write_table(daily, lake.gold("agg_daily_activity"))
        golds = {
            "fact_questions": fq, "fact_answers": fa,
            "agg_question_acceptance": acc, "agg_daily_activity": daily,
        }
        counts = serving.publish_serving_tables(spark, golds, database, lake.serving)
        tables = {name: spark.table(f"{database}.{name}") for name in golds}
        for name, result in ranking_results(tables).items():
            write_table(result, lake.result(name))
        sizes = {r["table_name"]: r["row_count"] for r in counts.collect()}
        rows = [
            ("silver_questions", sq.count()), ("silver_answers", sa.count()),
            ("fact_questions", sizes["fact_questions"]), ("fact_answers", sizes["fact_answers"]),
            ("agg_question_acceptance", sizes["agg_question_acceptance"]),
            ("agg_daily_activity", sizes["agg_daily_activity"]),
        ]
    finally:
        for df in persisted:
            df.unpersist()
    return spark.createDataFrame(rows, COUNT_SCHEMA)
