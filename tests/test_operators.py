"""Operators: skew-safe sequencing against plain windows, text normalisation, plan shapes."""

from __future__ import annotations

import itertools
import random
from qalake.plans import silver
from qalake.schemas import QUESTION_SNAPSHOTS


def _skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else (None if i % 97 == 0 else rng.randint(2, 60))
        rows.append((key, rng.randint(0, 400), i, rng.choice([None, 1, 2, 3])))
    return spark.createDataFrame(rows, "k long, t long, id long, v long")


def test_latest_per_key_uses_group_limit(spark):
    bronze = spark.createDataFrame([], QUESTION_SNAPSHOTS)
    plan = silver.silver_questions(bronze)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
    optimized = silver.silver_questions(bronze)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized
    assert "PythonUDF" not in optimized and "BatchEvalPython" not in plan


READ_ONLY_JOBS = [
    "busiest_days", "best_acceptance_days", "low_acceptance_questions", "top_tags", "top_tags_by_acceptance",
    "most_viewed_questions", "unresolved_questions", "newest_questions_page", "hot_questions_last_week",
    "top_answerers", "orphan_answers", "unanswered_questions", "accepted_flag_mismatch",
    "multiple_accepted_answers", "answer_count_gap", "time_to_first_answer", "question_funnel_by_month",
    "tag_daily_counts", "tag_cooccurrence", "tag_acceptance_rates", "duplicate_closure_by_tag",
    "view_count_quantiles_by_tag", "rolling_7day_activity", "activity_rollup", "answer_score_histogram",
    "daily_active_users_approx", "first_capture_lag", "late_rows_by_snapshot", "snapshot_inventory",
    "bronze_column_profile", "user_dimension", "user_activity_summary", "page_validation_quarantine",
    "parse_question_pages", "parse_answer_pages", "api_fetch_health", "duplicate_api_pages",
    "dq_silver_questions_report", "dq_silver_answers_report", "dq_serving_contract", "tag_weekly_trend",
    "clean_titles", "normalized_tag_counts",
]


def test_read_only_plans_have_no_cartesian_joins_or_row_udfs(spark, sf001):
    from qalake import jobs

    for name in READ_ONLY_JOBS:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in plan, (name, bad)


def test_tag_pool_joins_per_question_aggregates(spark, sf001):
    from qalake import jobs

    plan = jobs.top_tags_by_acceptance(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [question_id" in plan[join_at:], "answers must be reduced per question before the join"
