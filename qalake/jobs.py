"""Runnable jobs: one function per query, each taking (spark, tables_dir).

`tables_dir` is a folder holding the landed tables as Parquet (question_snapshots,
answer_snapshots, snapshot_files, api_pages). Read-only jobs return a lazy DataFrame; write jobs
return what they wrote, read back. They replace the tables of the lake folder or database they are
given; single tables go to a fresh folder in the session's warehouse by default.
Every job pins the session time zone to UTC.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.operators.quality import enforce_gate, gate_report
from qalake.plans import (
    activity,
    changes,
    erasure,
    gold,
    history,
    incremental,
    models,
    ranking,
    reconcile,
    refresh,
    serving,
    silver,
    tags,
    titles,
    users,
)
from qalake.session import new_run_root, table_root, use_utc
from qalake.sources import api, api_audit, tables
from qalake.sources.versions import VersionedTable


class Layers:
    """Lazy bronze, silver, gold and serving frames over one tables folder; nothing is written."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = use_utc(spark)
        self.tables_dir = tables_dir

    @cached_property
    def bronze_questions(self) -> DataFrame:
        return tables.question_snapshots(self.spark, self.tables_dir)

    @cached_property
    def bronze_answers(self) -> DataFrame:
        return tables.answer_snapshots(self.spark, self.tables_dir)

    @cached_property
    def snapshot_files(self) -> DataFrame:
        return tables.snapshot_files(self.spark, self.tables_dir)

    @cached_property
    def api_pages(self) -> DataFrame:
        return tables.api_pages(self.spark, self.tables_dir)

    @cached_property
    def silver_questions(self) -> DataFrame:
        return silver.silver_questions(self.bronze_questions)

    @cached_property
    def silver_answers(self) -> DataFrame:
        return silver.silver_answers(self.bronze_answers)

    def questions(self, *columns: str) -> DataFrame:
        """Silver questions with only these columns; bronze is read no wider than they need."""
        return silver.silver_questions(self.bronze_questions, ["question_id", *columns])

    def answers(self, *columns: str) -> DataFrame:
        """Silver answers with only these columns; bronze is read no wider than they need."""
        return silver.silver_answers(self.bronze_answers, ["answer_id", *columns])

    @cached_property
    def fact_questions(self) -> DataFrame:
        return gold.fact_questions(self.silver_questions)

    @cached_property
    def fact_answers(self) -> DataFrame:
        return gold.fact_answers(self.silver_answers)

    @cached_property
    def agg_question_acceptance(self) -> DataFrame:
        return gold.agg_question_acceptance(self.answers("question_id", "is_accepted"))

    @cached_property
    def agg_daily_activity(self) -> DataFrame:
        return gold.agg_daily_activity(self.questions("date"), self.answers("date", "is_accepted"))

    @cached_property
    def golds(self) -> dict[str, DataFrame]:
        return {
            "fact_questions": self.fact_questions,
            "fact_answers": self.fact_answers,
            "agg_question_acceptance": self.agg_question_acceptance,
            "agg_daily_activity": self.agg_daily_activity,
        }

    @cached_property
    def serving(self) -> dict[str, DataFrame]:
        return serving.serving_frames(self.golds)


def _lake(spark: SparkSession, name: str, root: str | None) -> refresh.LakePaths:
    """Tables under `root`, which a run replaces; by default a fresh folder."""
    return refresh.LakePaths(root or new_run_root(spark, name))


# ---- silver and gold write jobs -------------------------------------------------------------

def silver_questions(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Build and gate silver questions, replace the table (partitioned by date), read it back."""
    layers = Layers(spark, tables_dir)
    paths = _lake(spark, "silver_questions", lake)
    return refresh.build_silver_questions(layers.bronze_questions, paths.silver_questions)


def silver_answers(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Build and gate silver answers, replace the table (partitioned by date), read it back."""
    layers = Layers(spark, tables_dir)
    paths = _lake(spark, "silver_answers", lake)
    return refresh.build_silver_answers(layers.bronze_answers, paths.silver_answers)


def fact_questions(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Write the gold question fact (partitioned by date) and read it back."""
    layers = Layers(spark, tables_dir)
    paths = _lake(spark, "fact_questions", lake)
    return refresh.build_fact_questions(layers.silver_questions, paths.gold("fact_questions"))


def fact_answers(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Write the gold answer fact (partitioned by date) and read it back."""
    layers = Layers(spark, tables_dir)
    paths = _lake(spark, "fact_answers", lake)
    return refresh.build_fact_answers(layers.silver_answers, paths.gold("fact_answers"))


def agg_question_acceptance(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Write the per-question acceptance mart and read it back."""
    layers = Layers(spark, tables_dir)
    paths = _lake(spark, "agg_question_acceptance", lake)
    return refresh.build_agg_question_acceptance(layers.answers("question_id", "is_accepted"), paths.gold("agg_question_acceptance"))


def agg_daily_activity(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Write the daily activity mart and read it back."""
    layers = Layers(spark, tables_dir)
    paths = _lake(spark, "agg_daily_activity", lake)
    return refresh.build_agg_daily_activity(
        layers.questions("date"), layers.answers("date", "is_accepted"), paths.gold("agg_daily_activity")
    )


def serving_tables(spark: SparkSession, tables_dir: str, database: str = "qalake_serving") -> DataFrame:
    """Check the serving constraints, then replace the four typed tables of `database`."""
    return serving.publish_serving_tables(
        spark, Layers(spark, tables_dir).golds, database, f"{table_root(spark, database)}/serving"
    )


def full_refresh_run(spark: SparkSession, tables_dir: str, database: str = "qalake_refresh") -> DataFrame:
    """Rebuild silver, gold and the serving tables of `database`, and write the seven ranking results."""
    layers = Layers(spark, tables_dir)
    return refresh.full_refresh(
        spark, layers.bronze_questions, layers.bronze_answers, table_root(spark, database), database
    )


# ---- quality reports ------------------------------------------------------------------------

def dq_silver_questions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver-questions gate rule with its violation count, from one pass."""
    return gate_report(Layers(spark, tables_dir).questions("creation_date"), silver.QUESTION_GATE)


def dq_silver_answers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver-answers gate rule with its violation count, from one pass."""
    return gate_report(Layers(spark, tables_dir).answers("question_id", "creation_date"), silver.ANSWER_GATE)


def dq_serving_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the serving constraints by the four gold tables."""
    return serving.serving_contract_report(Layers(spark, tables_dir).golds)


# ---- ranking queries (serving form) ---------------------------------------------------------

def busiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with the most questions created (serving agg_daily_activity)."""
    return ranking.busiest_days(Layers(spark, tables_dir).serving["agg_daily_activity"])


def best_acceptance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with answers, by rounded daily acceptance rate."""
    return ranking.best_acceptance_days(Layers(spark, tables_dir).serving["agg_daily_activity"])


def low_acceptance_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-answered fetched questions whose rounded acceptance rate is below `threshold`."""
    s = Layers(spark, tables_dir).serving
    return ranking.low_acceptance_questions(s["fact_questions"], s["agg_question_acceptance"])


def top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags with the most entries; repeats within an array count, null and empty add nothing."""
    return ranking.top_tags(Layers(spark, tables_dir).fact_questions)


def top_tags_by_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags whose questions' ingested answers have the highest rounded acceptance rate."""
    layers = Layers(spark, tables_dir)
    return ranking.top_tags_by_acceptance(layers.fact_questions, layers.agg_question_acceptance)


def most_viewed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-viewed questions with known view and answer counts; fewer answers break ties."""
    return ranking.most_viewed_questions(Layers(spark, tables_dir).serving["fact_questions"])


def unresolved_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions without an accepted answer with the most site-reported answers, then views."""
    return ranking.unresolved_questions(Layers(spark, tables_dir).serving["fact_questions"])


def newest_questions_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The n most recently created questions, newest first (the extractor's page)."""
    return ranking.newest_questions_page(Layers(spark, tables_dir).silver_questions)


def hot_questions_last_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions with the most answers created in the seven days before `as_of`; orphans kept."""
    layers = Layers(spark, tables_dir)
    return ranking.hot_questions_last_week(layers.bronze_questions, layers.answers("question_id", "creation_date"))


def top_answerers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with the most accepted answers; display name from their latest answer."""
    return ranking.top_answerers(Layers(spark, tables_dir).silver_answers)


# ---- reconciliation ---------------------------------------------------------------------



def orphan_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions referenced by answers but never fetched, with their answer counts."""
    layers = Layers(spark, tables_dir)
    return reconcile.orphan_answers(
        layers.questions(), layers.answers("question_id", "is_accepted", "creation_date")
    )


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched questions with no ingested answer, their age in whole days and the site's count."""
    layers = Layers(spark, tables_dir)
    return reconcile.unanswered_questions(
        layers.questions("date", "answer_count", "view_count", "creation_date", "closed_date"), layers.answers("question_id")
    )


def accepted_flag_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disagreements between a question's accepted_answer_id and its answers' is_accepted flags."""
    layers = Layers(spark, tables_dir)
    return reconcile.accepted_flag_mismatch(
        layers.questions("accepted_answer_id"), layers.answers("question_id", "is_accepted")
    )


def multiple_accepted_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions with two or more answers flagged accepted, with those answer ids ascending."""
    return reconcile.multiple_accepted_answers(Layers(spark, tables_dir).answers("question_id", "is_accepted"))


def answer_count_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site answer_count against ingested answers per fetched question."""
    layers = Layers(spark, tables_dir)
    return reconcile.answer_count_gap(
        layers.questions("answer_count"), layers.answers("question_id")
    )


def time_to_first_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from asking to the earliest ingested answer (ties to the smaller answer_id)."""
    layers = Layers(spark, tables_dir)
    return reconcile.time_to_first_answer(
        layers.questions("creation_date"), layers.answers("question_id", "creation_date")
    )


def time_to_accepted_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from asking to the accepted answer, and its rank by creation among the answers."""
    layers = Layers(spark, tables_dir)
    return reconcile.time_to_accepted_answer(
        layers.questions("accepted_answer_id", "creation_date"), layers.answers("question_id", "creation_date")
    )


def question_funnel_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of asking: asked, answered in ingested data, with accepted answer, closed."""
    layers = Layers(spark, tables_dir)
    return reconcile.question_funnel_by_month(
        layers.questions("date", "accepted_answer_id", "closed_date"), layers.answers("question_id")
    )


# ---- tags ---------------------------------------------------------------------------------

def question_tag_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the question-by-tag bridge partitioned by date and read it back."""
    from qalake.sources.sinks import read_parquet, write_partitioned

    bridge = tags.question_tag_bridge(Layers(spark, tables_dir).silver_questions)
    path = f"{new_run_root(spark, 'question_tag_bridge')}/gold/question_tag_bridge"
    write_partitioned(bridge, path)
    return read_parquet(spark, path, ["question_id", "position", "tag", "date"])


def tag_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions per (date, tag); a tag repeated in one array counts once."""
    return tags.tag_daily_counts(Layers(spark, tables_dir).silver_questions)


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions per unordered pair of distinct tags (tag_a < tag_b)."""
    return tags.tag_cooccurrence(Layers(spark, tables_dir).silver_questions)


def tag_acceptance_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers, accepted answers, rounded rate and contributing questions for every tag."""
    layers = Layers(spark, tables_dir)
    return tags.tag_acceptance_rates(layers.fact_questions, layers.agg_question_acceptance)


def normalized_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions and raw spellings per normalised tag (trimmed, lower case, NFC)."""
    return tags.normalized_tag_counts(Layers(spark, tables_dir).silver_questions)


def duplicate_closure_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: questions, those closed as 'Duplicate', and their share."""
    return tags.duplicate_closure_by_tag(Layers(spark, tables_dir).silver_questions)


def view_count_quantiles_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of view_count per distinct tag."""
    return tags.view_count_quantiles_by_tag(Layers(spark, tables_dir).silver_questions)


# ---- activity -----------------------------------------------------------------------------

def rolling_7day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day sums per mart date (absent days add 0)."""
    return activity.rolling_7day_activity(Layers(spark, tables_dir).agg_daily_activity)


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals by (year, month, day) with month, year and grand-total subtotals."""
    return activity.activity_rollup(Layers(spark, tables_dir).agg_daily_activity)


def answer_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers per (month of creation, accepted, score bucket)."""
    return activity.answer_score_histogram(Layers(spark, tables_dir).answers("date", "score", "is_accepted"))


def closed_questions_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed questions per (month of closing, reason) and the exact median days to close."""
    layers = Layers(spark, tables_dir)
    return activity.closed_questions_by_reason(layers.questions("closed_date", "creation_date", "closed_reason"))


def answer_rank_within_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rank (ties share, null scores last), position and answer count within each question."""
    return activity.answer_rank_within_question(Layers(spark, tables_dir).silver_answers)


def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct askers and answerers per day (HyperLogLog++), and exact posts."""
    layers = Layers(spark, tables_dir)
    return activity.daily_active_users_approx(layers.silver_questions, layers.silver_answers)


def first_answer_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of time to first answer per month of asking."""
    layers = Layers(spark, tables_dir)
    return activity.first_answer_latency_quantiles(
        layers.questions("date", "creation_date"), layers.answers("question_id", "creation_date")
    )


# ---- snapshot history ---------------------------------------------------------------------

def question_version_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed bronze row numbered in the silver version order; rank 1 is what silver keeps."""
    return history.question_version_rank(Layers(spark, tables_dir).bronze_questions)


def stale_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(question, snapshot) pairs carrying an older activity time than an earlier snapshot had."""
    return history.stale_versions(Layers(spark, tables_dir).bronze_questions)


def question_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct consecutive version of each question with its validity interval."""
    return history.question_scd2_history(Layers(spark, tables_dir).bronze_questions)


def question_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level changes between consecutive snapshots of each question (text values)."""
    return history.question_change_log(Layers(spark, tables_dir).bronze_questions)


def first_capture_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from creation (earliest seen) to the first snapshot holding each key."""
    layers = Layers(spark, tables_dir)
    return history.first_capture_lag(layers.bronze_questions, layers.bronze_answers)


def late_rows_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, rows older than taken_at minus the bound, and the largest lateness."""
    layers = Layers(spark, tables_dir)
    return history.late_rows_by_snapshot(layers.bronze_questions, layers.bronze_answers, layers.snapshot_files)


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, rows without key, distinct keys and exact repeated rows."""
    layers = Layers(spark, tables_dir)
    return history.snapshot_inventory(layers.bronze_questions, layers.bronze_answers, layers.snapshot_files)


def bronze_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and distinct counts of every bronze column and owner field of both tables."""
    layers = Layers(spark, tables_dir)
    return history.bronze_column_profile(layers.bronze_questions, layers.bronze_answers)


# ---- users --------------------------------------------------------------------------------

def user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per user from the latest sighting (a partial aggregate per user)."""
    layers = Layers(spark, tables_dir)
    return users.user_dimension(layers.bronze_questions, layers.bronze_answers)


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: questions asked, answers given and accepted, answer acceptance rate."""
    layers = Layers(spark, tables_dir)
    return users.user_activity_summary(layers.silver_questions, layers.silver_answers)


def user_answer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's answers grouped into sessions split by gaps of more than `gap_minutes`."""
    return users.user_answer_sessions(Layers(spark, tables_dir).silver_answers)


def answerer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by month of first answer, and how many answer again in each later month."""
    return users.answerer_cohort_retention(Layers(spark, tables_dir).silver_answers)


def user_reputation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's reputation at the first sighting and at every change, in time order."""
    layers = Layers(spark, tables_dir)
    return users.user_reputation_history(layers.bronze_questions, layers.bronze_answers)


def user_interaction_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of users on the weighted asker-to-answerer graph, with answers received."""
    layers = Layers(spark, tables_dir)
    return users.user_interaction_pagerank(layers.silver_questions, layers.silver_answers)


def user_interaction_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of users linked by answering each other's questions."""
    layers = Layers(spark, tables_dir)
    return users.user_interaction_components(layers.silver_questions, layers.silver_answers)


# ---- API responses ------------------------------------------------------------------------

def page_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every stored response; write the quarantined ones with their reason."""
    from qalake.sources.sinks import write_table

    classified = api.classify_pages(Layers(spark, tables_dir).api_pages)
    write_table(api.quarantined(classified), f"{new_run_root(spark, 'quarantine')}/quarantine/api_pages")
    return classified.select("page_id", "endpoint", "outcome", "items")


def parse_question_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed question records, one per item, from the usable stored questions responses."""
    return api.parse_question_pages(api.classify_pages(Layers(spark, tables_dir).api_pages))


def parse_answer_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed answer records, one per item, from the usable stored answers responses."""
    return api.parse_answer_pages(api.classify_pages(Layers(spark, tables_dir).api_pages))


def api_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (UTC day, endpoint): fetches, outcomes, items received and the lowest quota left."""
    return api.fetch_health(api.classify_pages(Layers(spark, tables_dir).api_pages))


def duplicate_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose (endpoint, body) was stored before, with the first page's id."""
    return api.duplicate_pages(Layers(spark, tables_dir).api_pages)


def _extract(spark: SparkSession, tables_dir: str, endpoint: str) -> DataFrame:
    classified = api.classify_pages(Layers(spark, tables_dir).api_pages)
    landed = api.landed_pages(classified, endpoint)
    api.land_snapshot_files(landed, f"{new_run_root(spark, 'bronze')}/bronze/{endpoint}")
    return api.snapshot_records(landed)


def extract_questions_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each stored questions response as a bronze snapshot file; return its records."""
    return _extract(spark, tables_dir, "questions")


def extract_answers_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each stored answers response as a bronze snapshot file; return its records."""
    return _extract(spark, tables_dir, "answers")


# ---- sketches, titles and models ----------------------------------------------------------

def heavy_hitter_tags_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags above `share` of all tag entries, with Misra-Gries estimates, in one bounded pass."""
    return tags.heavy_hitter_tags_approx(Layers(spark, tables_dir).silver_questions)


def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with entities decoded, NFC, trimmed and inner white space collapsed."""
    return titles.clean_titles(Layers(spark, tables_dir).silver_questions)


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of questions whose title word sets have Jaccard similarity of at least `threshold`."""
    return titles.near_duplicate_titles(Layers(spark, tables_dir).questions("title"))


def acceptance_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on four fifths of the questions, save the model, score the held-out fifth."""
    layers = Layers(spark, tables_dir)
    path = f"{new_run_root(spark, 'models')}/models/acceptance_classifier"
    return models.acceptance_classifier(layers.silver_questions, layers.silver_answers, path)


def accepted_answer_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on four fifths of the answers, save the model, score the held-out fifth."""
    layers = Layers(spark, tables_dir)
    path = f"{new_run_root(spark, 'models')}/models/accepted_answer_predictor"
    return models.accepted_answer_predictor(layers.silver_questions, layers.silver_answers, path)


def tag_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of tags linked by co-occurring on a question; lone tags stand alone."""
    return tags.tag_graph_components(Layers(spark, tables_dir).silver_questions)


# ---- incremental maintenance ---------------------------------------------------------------

def incremental_silver_merge(spark: SparkSession, tables_dir: str,
                             cutoff: str = "answers_2024-07-01T00-00-00.json") -> DataFrame:
    """Silver answers from snapshots up to `cutoff`, then the later snapshots merged in."""
    layers = Layers(spark, tables_dir)
    root = new_run_root(spark, "incremental_merge")
    return incremental.incremental_silver_merge(spark, layers.bronze_answers, cutoff, root)


def backfill_date_range(spark: SparkSession, tables_dir: str, first: str = "2024-03-01",
                        last: str = "2024-03-31", cutoff: str = "2024-07-01") -> DataFrame:
    """Tables built from snapshots taken before `cutoff`, then the dates in [first, last]
    rebuilt from all snapshots; returns the daily mart rows of the range."""
    layers = Layers(spark, tables_dir)
    bronze = layers.bronze_questions, layers.bronze_answers
    tables = incremental.lake_tables(spark, new_run_root(spark, "backfill"), *bronze)
    early = (rows.where(F.col("snapshot") < f"{entity}_{cutoff}") for entity, rows in zip(("questions", "answers"), bronze))
    incremental.backfill_date_range(tables, *early)
    return incremental.backfill_date_range(tables, *bronze, date.fromisoformat(first), date.fromisoformat(last)).select(
        "date", "total_answers", "accepted_answers", "total_questions", "accepted_answer_rate_daily")


def compact_silver_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver questions, rewrite dates that have more files than their size needs, read the table back."""
    questions = Layers(spark, tables_dir).silver_questions
    table = VersionedTable(spark, f"{new_run_root(spark, 'compact')}/silver/questions", questions.schema)
    table.replace(questions, check=partial(enforce_gate, spec=silver.QUESTION_GATE))
    table.compact()
    return table.read().select("question_id", "date", "title", "last_activity_date")


def resume_after_stop(spark: SparkSession, tables_dir: str, stop_after: int = 1) -> DataFrame:
    """Stop the restartable refresh after `stop_after` batches of snapshots, start it again, and return
    the silver questions of the finished tables."""
    layers = Layers(spark, tables_dir)
    root = new_run_root(spark, "resume")
    out = None
    for stop in (stop_after, None):
        out = out or incremental.restartable_refresh(
            spark, layers.bronze_questions, layers.bronze_answers, layers.snapshot_files, root,
            "qalake_resumed", stop_after=stop,
        )
    return spark.read.parquet(refresh.LakePaths(out).silver_questions).select(
        "question_id", "title", "tags", "view_count", "answer_count", "accepted_answer_id",
        "last_activity_date", "date",
    )


# ---- streaming ----------------------------------------------------------------------------

def _stream_silver(spark: SparkSession, layers: Layers, entity: str, root: str, deltas_dir: str | None,
                   split: str = "2024-01-01") -> DataFrame:
    """Land one snapshot table as a stream source in two arrivals (snapshots before `split`,
    then the rest) and run the silver stream after each, restarting from its checkpoint."""
    from qalake.streaming import maintain

    bronze = layers.bronze_questions if entity == "questions" else layers.bronze_answers
    source = f"{root}/stream_source/{entity}"
    table = maintain.silver_table(spark, f"{root}/silver/{entity}", entity, bronze.schema)
    boundary = f"{entity}_{split}"
    for arrival in (bronze.where(F.col("snapshot") < boundary), bronze.where(F.col("snapshot") >= boundary)):
        maintain.land_in_snapshot_order(arrival, source)
        maintain.run_silver_stream(
            spark, entity, source, bronze.schema, table, f"{root}/_checkpoints/silver_{entity}", deltas_dir
        )
    return table.read()


def streaming_silver_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver questions kept current by a restartable stream over the landed snapshot rows."""
    layers = Layers(spark, tables_dir)
    return _stream_silver(spark, layers, "questions", new_run_root(spark, "stream_questions"), None).select(
        "question_id", "title", "tags", "view_count", "answer_count", "accepted_answer_id",
        "last_activity_date", "date",
    )


def streaming_silver_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver answers kept current by a restartable stream over the landed snapshot rows."""
    layers = Layers(spark, tables_dir)
    return _stream_silver(spark, layers, "answers", new_run_root(spark, "stream_answers"), None).select(
        "answer_id", "question_id", "creation_date", "score", "is_accepted", "owner_user_id", "date",
        "last_activity_date",
    )


def streaming_question_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-question answer and acceptance counts maintained from the answer stream."""
    from qalake.streaming import maintain

    layers = Layers(spark, tables_dir)
    root = new_run_root(spark, "stream_acceptance")
    deltas = f"{root}/deltas"
    _stream_silver(spark, layers, "answers", root, deltas)
    mart = f"{root}/gold/agg_question_acceptance"
    maintain.run_mart_stream(spark, deltas, "question", mart, f"{root}/_checkpoints/mart")
    return maintain.read_mart(spark, mart, "question")


def streaming_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily activity mart maintained from both snapshot streams."""
    from qalake.streaming import maintain

    layers = Layers(spark, tables_dir)
    root = new_run_root(spark, "stream_daily")
    deltas = f"{root}/deltas"
    _stream_silver(spark, layers, "questions", root, deltas)
    _stream_silver(spark, layers, "answers", root, deltas)
    mart = f"{root}/gold/agg_daily_activity"
    maintain.run_mart_stream(spark, deltas, "daily", mart, f"{root}/_checkpoints/mart")
    return maintain.read_mart(spark, mart, "daily").select(
        "date", "total_answers", "accepted_answers", "total_questions", "accepted_answer_rate_daily"
    )


# ---- further analyses ---------------------------------------------------------------------

def answerer_response_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per answerer: answers to fetched questions and the median minutes from asking to answer."""
    layers = Layers(spark, tables_dir)
    return users.answerer_response_latency(layers.silver_questions, layers.silver_answers)


def tag_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly questions per tag and the change from the tag's previous active week."""
    return tags.tag_weekly_trend(Layers(spark, tables_dir).silver_questions)


def answer_edit_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of answering: answers active after creation and the median hours until then."""
    return activity.answer_edit_activity(
        Layers(spark, tables_dir).answers("date", "creation_date", "last_activity_date")
    )


def tag_view_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views gained per tag and month, from successive captures of each question."""
    layers = Layers(spark, tables_dir)
    return tags.tag_view_trend(layers.bronze_questions, layers.questions("tags"))


def extraction_gap_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time windows whose new posts the extract may have missed between two fetched pages."""
    return api_audit.extraction_gap_windows(api.classify_pages(Layers(spark, tables_dir).api_pages))


def api_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types seen in stored records, against the declared ones."""
    return api_audit.api_schema_drift(api.classify_pages(Layers(spark, tables_dir).api_pages))


def refresh_change_report(spark: SparkSession, tables_dir: str, since: str = "2024-07-01T00-00-00",
                          lake: str | None = None) -> DataFrame:
    """Rows added, removed, changed and unchanged per table once the snapshots from `since` on are in."""
    layers = Layers(spark, tables_dir)
    return changes.refresh_change_report(
        spark, layers.bronze_questions, layers.bronze_answers, since, lake or new_run_root(spark, "change_report")
    )


def landed_json_refresh(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Land stored responses as JSON files, read them back and replace silver questions and answers."""
    return changes.landed_json_refresh(
        spark, Layers(spark, tables_dir).api_pages, lake or table_root(spark, "landed")
    )


# ---- versions and erasure -----------------------------------------------------------------

def serving_rollback(spark: SparkSession, tables_dir: str, since: str = "2024-07-01T00-00-00",
                     database: str | None = None) -> DataFrame:
    """Publish the serving tables as of `since`, then as of now, and return readers to the first version."""
    layers = Layers(spark, tables_dir)
    root = new_run_root(spark, "rollback")
    return refresh.serving_rollback(spark, layers.bronze_questions, layers.bronze_answers, since,
                                    database or f"qalake_rollback_{root.rsplit('-', 1)[-1]}", f"{root}/serving")


def erase_users(spark: SparkSession, tables_dir: str, users: DataFrame, lake: str | None = None) -> DataFrame:
    """Erase the owner data of `users` (user_id) from copies of all stored layers; the posts stay."""
    layers = Layers(spark, tables_dir)
    return erasure.erase_users(spark, layers.bronze_questions, layers.bronze_answers, layers.api_pages, users,
                               lake or new_run_root(spark, "erasure"))
