"""Incremental maintenance of the date-partitioned tables: upsert of new snapshots, backfill of
a date range, compaction of small files and a restartable refresh.

Upserts and backfills rewrite only the dates that they touch, and switch all of them in one step (see
`sources.versions`). So a table is never read half changed, and a write that was stopped is simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.operators.dedup import latest_per_key, version_order
from qalake.operators.quality import GateSpec, enforce_gate
from qalake.plans import gold, refresh, silver
from qalake.session import free_shuffles, remove_written
from qalake.sources.versions import VersionedTable


def _version_key(lad: Column, cd: Column, ties: list[Column] | None = None) -> Column:
    """Silver version order as one comparable value: a struct compares field by field and a
    null field ranks below any value, matching descending order with nulls last."""
    return F.struct(lad, cd, *(ties or []))


def winning_versions(table: VersionedTable, key: str, candidates: DataFrame, carry: tuple[str, ...] = (),
                     tie: str | None = None) -> DataFrame:
    """Candidates (typed silver rows) that win over the stored row of their key.

    A candidate wins if its key is new or it is not older in the silver order: activity, then
    creation, then, when the table keeps it, the snapshot name `tie` and the remaining fields.
    On a full tie the candidate wins, so replays change nothing. Stale re-reads never win. The result is
    checkpointed and carries `old_exists`, `old_date` and the stored row's `old_<c>` for c in `carry`.
    """
    tie_break = silver.typed_tie_break(silver.QUESTION_TIE_BREAK if key == "question_id" else silver.ANSWER_TIE_BREAK)
    order = [F.col("last_activity_date").desc_nulls_last(), F.col("creation_date").desc_nulls_last()]
    if tie is not None:
        order.append(F.col(tie).desc_nulls_last())
    order += [F.col(c).desc_nulls_last() for c in tie_break]
    latest = latest_per_key(candidates, [key], order)
    # Without a snapshot column in the table, candidates come from later snapshots than any
    # stored row, so they win every tie on the two times.
    tie_cols = [F.col(tie)] + [F.col(c) for c in tie_break] if tie is not None else []
    current = table.read().select(
        key, _version_key(F.col("last_activity_date"), F.col("creation_date"), tie_cols).alias("old_key"),
        F.lit(True).alias("old_exists"), *[F.col(c).alias(f"old_{c}") for c in ("date", *carry)],
    )
    compared = latest.join(current, key, "left")
    return compared.where(
        F.col("old_key").isNull()
        | (_version_key(F.col("last_activity_date"), F.col("creation_date"), tie_cols) >= F.col("old_key"))
    ).drop("old_key").withColumn("old_exists", F.coalesce("old_exists", F.lit(False))).checkpoint(eager=True)


def apply_winners(table: VersionedTable, key: str, winners: DataFrame, gate: GateSpec) -> None:
    """Write winning versions into the table: only dates that hold a replaced or inserted row are
    rewritten (a row whose date changed moves), and count once they have passed `gate`."""
    dates = winners.select(F.explode(F.array_compact(F.array("date", "old_date"))).alias("date")).distinct()
    touched = [r["date"] for r in dates.collect()]
    if not touched:  # nothing new: a stale or empty batch leaves the table as it is
        return
    kept = table.read_partitions(touched).join(winners.select(key), key, "left_anti")
    content = kept.select(table.schema.names).unionByName(winners.select(table.schema.names))
    table.replace(content, touched, check=partial(enforce_gate, spec=gate))


def merge_silver_answers(table: VersionedTable, new_bronze: DataFrame) -> None:
    """Merge newly landed answer snapshots into silver answers by the silver order; new answers are
    inserted, nothing is deleted, and merging a snapshot again changes nothing."""
    winners = winning_versions(table, "answer_id", silver.silver_answers(new_bronze))
    apply_winners(table, "answer_id", winners, silver.ANSWER_GATE)


def incremental_silver_merge(spark: SparkSession, bronze_answers: DataFrame, cutoff: str, root: str) -> DataFrame:
    """Build silver answers from snapshots up to `cutoff`, then merge the later snapshots in."""
    initial = silver.silver_answers(bronze_answers.where(F.col("snapshot") <= cutoff))
    table = VersionedTable(spark, f"{root}/silver/answers", initial.schema)
    table.replace(initial, check=partial(enforce_gate, spec=silver.ANSWER_GATE))
    merge_silver_answers(table, bronze_answers.where(F.col("snapshot") > cutoff))
    return table.read()


def date_range(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def lake_tables(spark: SparkSession, root: str, bronze_questions: DataFrame, bronze_answers: DataFrame) -> dict[str, VersionedTable]:
    """The silver tables, both facts and the daily mart under `root`."""
    frames = _derived(silver.silver_questions(bronze_questions), silver.silver_answers(bronze_answers))
    return {name: VersionedTable(spark, f"{root}/{name}", make().schema, None if name == "agg_daily_activity" else "date")
            for name, make in frames.items()}


def _derived(questions: DataFrame, answers: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    return {
        "silver_questions": lambda: questions,
        "silver_answers": lambda: answers,
        "fact_questions": lambda: gold.fact_questions(questions),
        "fact_answers": lambda: gold.fact_answers(answers),
        "agg_daily_activity": lambda: gold.agg_daily_activity(gold.fact_questions(questions), gold.fact_answers(answers)),
    }


def backfill_date_range(tables: dict[str, VersionedTable], bronze_questions: DataFrame, bronze_answers: DataFrame,
                        first: date | None = None, last: date | None = None) -> DataFrame:
    """Recompute silver, facts and the daily mart for creation dates in [first, last], or for all dates, from
    all snapshots and replace exactly those dates. Returns the mart rows in the range.

    Each table changes in one step, after the quality gate; a stop between two tables is mended by running
    the backfill again.
    """
    days = date_range(first, last) if first and last else None
    in_range = F.col("date").between(F.lit(first), F.lit(last)) if days else F.lit(True)
    for name, bronze, build, gate in (
        ("silver_questions", bronze_questions, silver.silver_questions, silver.QUESTION_GATE),
        ("silver_answers", bronze_answers, silver.silver_answers, silver.ANSWER_GATE),
    ):
        spec = gate if days is None else _allowing_none(gate)
        tables[name].replace(build(bronze).where(in_range), days, check=partial(enforce_gate, spec=spec))
    silver_rows = (tables[n].read_partitions(days) if days else tables[n].read() for n in ("silver_questions", "silver_answers"))
    derived = _derived(*silver_rows)
    for name in ("fact_questions", "fact_answers"):
        tables[name].replace(derived[name](), days)
    mart, recomputed = tables["agg_daily_activity"], derived["agg_daily_activity"]()
    mart.replace(mart.read().where(~in_range).unionByName(recomputed) if days else recomputed)
    return mart.read().where(in_range)


def _allowing_none(gate: GateSpec) -> GateSpec:
    """The same gate for a range of dates, which may be empty."""
    return replace(gate, min_rows=0)


COMMIT_SCHEMA = "entity string, batch int, path string, covers array<string>"
PUBLISHED = "tables"
#: A run merges its pending snapshots in at most this many batches.
MOST_BATCHES = 20


def _commits(spark: SparkSession, root: str, entity: str) -> list:
    """The commit log's entries of one entity, oldest first."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/_commits")
    except AnalysisException:  # nothing was committed yet
        return []
    return log.where(F.col("entity") == entity).orderBy("batch").collect()


def _commit(spark: SparkSession, root: str, entity: str, batch: int, path: str, covers: list[str]) -> None:
    """Append one entry to the commit log; an append becomes visible only when its job commits."""
    spark.createDataFrame([(entity, batch, path, covers)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/_commits"
    )


def merge_pending_snapshots(spark: SparkSession, entity: str, bronze: DataFrame, snapshot_files: DataFrame, root: str,
                            per_batch: int = 200, stop_after: int | None = None) -> str | None:
    """Merge the snapshots of 'questions' or 'answers' that the commit log lacks, in order of their names.

    The state is the latest bronze row per key so far. Every batch writes the latest rows of its own snapshots
    to a folder of its own and only then commits it together with the snapshot names it covers, so a folder left
    by a crash is never read. After the last batch the former state and these folders are merged into the new
    state, which is committed as covering no further names. So each row is written twice at most, however many
    batches there are. A batch has `per_batch` snapshots, or more if there would be over `MOST_BATCHES`, as each
    scans for its range of names. A snapshot that lands late is pending whatever came after it; merging a
    snapshot twice changes nothing. Returns the state's path, or None when stopped after `stop_after` batches.
    """
    key, tie_break = (("question_id", silver.QUESTION_TIE_BREAK) if entity == "questions"
                      else ("answer_id", silver.ANSWER_TIE_BREAK))
    log = _commits(spark, root, entity)
    names = snapshot_files.where(F.col("entity") == entity).select("snapshot").union(bronze.select("snapshot"))
    pending = sorted({r["snapshot"] for r in names.distinct().collect()} - {n for entry in log for n in entry["covers"]})
    merged = max((i for i, entry in enumerate(log) if not entry["covers"]), default=0)
    parts, batch = [entry["path"] for entry in log[merged:]], len(log)
    own = []

    def write_latest(rows: DataFrame, covers: list[str]) -> str:
        path = f"{root}/state/{entity}-{uuid.uuid4().hex}"
        latest_per_key(rows, [key], version_order(tie_break=tie_break)).write.parquet(path)
        _commit(spark, root, entity, batch + 1, path, covers)
        return path

    per_batch = max(per_batch, -(-len(pending) // MOST_BATCHES))
    for done, start in enumerate(range(0, len(pending), per_batch)):
        if done == stop_after:
            return None
        covers = pending[start:start + per_batch]
        own.append(write_latest(
            bronze.where(F.col(key).isNotNull() & F.col("snapshot").between(covers[0], covers[-1])), covers))
        batch += 1
    parts += own
    if len(parts) < 2:
        return parts[0] if parts else None
    state = write_latest(spark.read.schema(bronze.schema).parquet(*parts), [])
    for path in own:
        remove_written(spark, path)
    free_shuffles(spark)
    return state


def restartable_refresh(spark: SparkSession, bronze_questions: DataFrame, bronze_answers: DataFrame,
                        snapshot_files: DataFrame, root: str, database: str, per_batch: int = 200,
                        stop_after: int | None = None) -> str | None:
    """A full refresh that goes on where it was stopped, and takes in snapshots that landed since.

    The tables are built from the merged states into a fresh folder, which counts only once it is
    committed. Returns that folder, or None when stopped after `stop_after` batches of an entity.
    """
    states = []
    for entity, bronze in (("questions", bronze_questions), ("answers", bronze_answers)):
        state = merge_pending_snapshots(spark, entity, bronze, snapshot_files, root, per_batch, stop_after)
        if state is None:
            return None
        states.append(state)
    published = _commits(spark, root, PUBLISHED)
    if published and published[-1]["covers"] == states:
        return published[-1]["path"]
    out = f"{root}/tables-{uuid.uuid4().hex}"
    questions = spark.read.schema(bronze_questions.schema).parquet(states[0])
    answers = spark.read.schema(bronze_answers.schema).parquet(states[1])
    refresh.full_refresh(spark, questions, answers, out, database)
    _commit(spark, root, PUBLISHED, len(published) + 1, out, states)
    return out


def published_tables(spark: SparkSession, root: str) -> str | None:
    """The folder of the tables that the restartable refresh last committed under `root`, if any."""
    published = _commits(spark, root, PUBLISHED)
    return published[-1]["path"] if published else None
