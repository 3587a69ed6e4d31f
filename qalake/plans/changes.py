"""Refreshes that replace the same tables on every run: what a refresh changed, and silver from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.plans import refresh, silver
from qalake.schemas import ANSWER_RECORD, QUESTION_RECORD, QUESTION_SNAPSHOTS
from qalake.session import written
from qalake.sources import api
from qalake.sources.bronze_json import read_bronze_json
from qalake.sources.sinks import write_table

TABLE_KEYS = {
    "silver_questions": "question_id", "silver_answers": "answer_id", "fact_questions": "question_id",
    "fact_answers": "answer_id", "agg_question_acceptance": "question_id", "agg_daily_activity": "date",
}


def _rebuild(questions: DataFrame, answers: DataFrame, lake: refresh.LakePaths) -> dict[str, DataFrame]:
    """The silver and gold tables from these snapshot rows, replaced in place. An entity without rows has no tables."""
    built = {}
    if not questions.isEmpty():
        built["silver_questions"] = refresh.build_silver_questions(questions, lake.silver_questions)
        built["fact_questions"] = refresh.build_fact_questions(built["silver_questions"], lake.gold("fact_questions"), laid_out=True)
    if not answers.isEmpty():
        built["silver_answers"] = refresh.build_silver_answers(answers, lake.silver_answers)
        built["fact_answers"] = refresh.build_fact_answers(built["silver_answers"], lake.gold("fact_answers"), laid_out=True)
        built["agg_question_acceptance"] = refresh.build_agg_question_acceptance(
            built["fact_answers"], lake.gold("agg_question_acceptance"))
    if built:
        none = {"fact_questions": silver.silver_questions(questions.limit(0)),
                "fact_answers": silver.silver_answers(answers.limit(0))}
        built["agg_daily_activity"] = refresh.build_agg_daily_activity(
            built.get("fact_questions", none["fact_questions"]), built.get("fact_answers", none["fact_answers"]),
            lake.gold("agg_daily_activity"))
    return built


def _digests(tables: dict[str, DataFrame]) -> DataFrame | None:
    """(table_name, key, digest of the whole row) for every row of the tables.

    Digests are compared only between two rows of one key, so 64 bits tell them apart.
    """
    rows = None
    for name, table in tables.items():
        whole = F.to_json(F.struct(*sorted(table.columns)), {"ignoreNullFields": "false"})
        part = table.select(F.lit(name).alias("table_name"), F.col(TABLE_KEYS[name]).cast("string").alias("key"),
                            F.xxhash64(whole).alias("digest"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def refresh_change_report(spark: SparkSession, questions: DataFrame, answers: DataFrame, since: str,
                          root: str) -> DataFrame:
    """Rows added, removed, changed and unchanged per table when the snapshots from `since` on are added.

    The tables under `root` are built from the earlier snapshots and then replaced by those of all
    snapshots. Only a digest per row is kept of the first build. `since` is written as in snapshot
    names (2024-07-01T00-00-00), so that scans can skip files by it.
    """
    lake = refresh.LakePaths(root)
    first = _rebuild(questions.where(F.col("snapshot") < f"questions_{since}"),
                     answers.where(F.col("snapshot") < f"answers_{since}"), lake)
    digests = _digests(first)
    before = None if digests is None else written(digests, "before_refresh")[0]
    after = _digests(_rebuild(questions, answers, lake))
    if before is None:
        before = after.limit(0)
    b, a = before.alias("b"), after.alias("a")
    matched = b.join(a, (F.col("b.table_name") == F.col("a.table_name")) & F.col("b.key").eqNullSafe(F.col("a.key")),
                     "full_outer")
    old, new = F.col("b.digest"), F.col("a.digest")
    counts = matched.groupBy(F.coalesce("a.table_name", "b.table_name").alias("table_name")).agg(
        F.count_if(old.isNull()).alias("added"), F.count_if(new.isNull()).alias("removed"),
        F.count_if(old != new).alias("changed"), F.count_if(old == new).alias("unchanged"),
    )
    return written(counts, "refresh_changes")[0]


def landed_json_refresh(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """From stored responses to silver: land JSON files, read them back, replace both silver tables.

    Files of responses with wrongly typed items are landed but not used, and listed in the quarantine
    table. An endpoint without any keyed record leaves its silver table as it was. A failed gate raises
    before anything is replaced. Returns one row per silver row built.
    """
    lake = refresh.LakePaths(root)
    classified, _ = written(api.classify_pages(pages), "classified_pages")
    write_table(api.quarantined(classified), lake.path("quarantine", "api_pages"))
    jobs = [("questions", QUESTION_RECORD, "question_id", refresh.build_silver_questions, lake.silver_questions),
            ("answers", ANSWER_RECORD, "answer_id", refresh.build_silver_answers, lake.silver_answers)]
    result = None
    for endpoint, record, key, build, path in jobs:
        landed = api.landed_pages(classified, endpoint)
        usable = landed.where(F.col("outcome") == "ok").select("snapshot")
        if usable.isEmpty():
            continue
        files = lake.path("bronze", endpoint)
        api.land_snapshot_files(landed, files)
        bronze = read_bronze_json(spark, files, record, mode="PERMISSIVE").drop("_corrupt_record").join(
            usable, "snapshot", "left_semi")
        if bronze.where(F.col(key).isNotNull()).isEmpty():
            continue
        part = _outline(build(bronze, path), endpoint)
        result = part if result is None else result.unionByName(part)
    if result is None:
        result = _outline(silver.silver_questions(spark.createDataFrame([], QUESTION_SNAPSHOTS)),
                          "questions")
    return result


def _outline(silver_rows: DataFrame, endpoint: str) -> DataFrame:
    """Silver questions and answers in the columns that both can fill."""
    question = endpoint == "questions"
    return silver_rows.select(
        F.lit("question" if question else "answer").alias("entity"),
        F.col("question_id" if question else "answer_id").alias("id"), "question_id",
        (F.col("title") if question else F.lit(None).cast("string")).alias("title"),
        (F.col("tags") if question else F.lit(None).cast("array<string>")).alias("tags"),
        "score", (F.lit(None).cast("boolean") if question else F.col("is_accepted")).alias("is_accepted"),
        "creation_date", "last_activity_date", "date", "owner_user_id", "owner_display_name", "owner_reputation",
    )
