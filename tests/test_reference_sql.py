"""Every job with reference SQL returns the same rows as that SQL, on two data sets."""

from __future__ import annotations

import pytest

from qalake import jobs
from qalake.operators.quality import DataQualityError
from qalake.plans.reference_sql import reference_sql
from tests.oracle import assert_same, duck_rows

QUESTIONS_GATE, ANSWERS_GATE = "dq_silver_questions_report", "dq_silver_answers_report"
# Jobs that write gated silver tables: they must fail when the gate fails.
GATED = {
    "silver_questions": [QUESTIONS_GATE], "silver_answers": [ANSWERS_GATE],
    "incremental_silver_merge": [ANSWERS_GATE], "resume_after_stop": [QUESTIONS_GATE, ANSWERS_GATE, "dq_serving_contract"],
    "compact_silver_files": [QUESTIONS_GATE], "backfill_date_range": [QUESTIONS_GATE, ANSWERS_GATE],
    "streaming_silver_questions": [QUESTIONS_GATE], "streaming_silver_answers": [ANSWERS_GATE],
    "streaming_question_acceptance": [ANSWERS_GATE],
    "streaming_daily_activity": [QUESTIONS_GATE, ANSWERS_GATE],
    "full_refresh_run": [QUESTIONS_GATE, ANSWERS_GATE, "dq_serving_contract"],
    "serving_tables": ["dq_serving_contract"],
    "serving_rollback": [QUESTIONS_GATE, ANSWERS_GATE, "dq_serving_contract"],
}

ORDERED = {"busiest_days", "best_acceptance_days", "top_tags",
           "top_tags_by_acceptance", "most_viewed_questions", "unresolved_questions",
           "newest_questions_page", "hot_questions_last_week", "top_answerers",
           "dq_silver_questions_report", "dq_silver_answers_report"}


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, dataset):
    tables_dir = request.getfixturevalue(dataset)
    if name in GATED:
        reports = [duck_rows(tables_dir, reference_sql()[gate])[1] for gate in GATED[name]]
        if not all(row[-1] for report in reports for row in report):
            with pytest.raises(DataQualityError):
                getattr(jobs, name)(spark, tables_dir)
            return
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, tables_dir, reference_sql()[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["page_validation_quarantine", "api_fetch_health", "duplicate_api_pages",
                                  "parse_question_pages", "parse_answer_pages"])
def test_response_jobs_on_varied_responses(spark, sf1, name):
    df = getattr(jobs, name)(spark, sf1)
    assert_same(df, sf1, reference_sql()[name])
