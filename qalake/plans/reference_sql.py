"""Registry of reference SQL (DuckDB dialect) by query name, for tests of the DataFrame plans."""

from __future__ import annotations

from qalake.plans import history_sql, refresh_sql, ranking_sql, reconcile_sql, silver_sql, tags_sql
from qalake.sources import api_sql


def reference_sql() -> dict[str, str]:
    return {
        "silver_questions": silver_sql.SILVER_QUESTIONS_SQL,
        "silver_answers": silver_sql.SILVER_ANSWERS_SQL,
        "fact_questions": silver_sql.FACT_QUESTIONS_SQL,
        "fact_answers": silver_sql.FACT_ANSWERS_SQL,
        "agg_question_acceptance": silver_sql.AGG_QUESTION_ACCEPTANCE_SQL,
        "agg_daily_activity": silver_sql.AGG_DAILY_ACTIVITY_SQL,
        "dq_silver_questions_report": silver_sql.DQ_SILVER_QUESTIONS_REPORT_SQL,
        "dq_silver_answers_report": silver_sql.DQ_SILVER_ANSWERS_REPORT_SQL,
        "busiest_days": ranking_sql.BUSIEST_DAYS_SQL,
        "best_acceptance_days": ranking_sql.BEST_ACCEPTANCE_DAYS_SQL,
        "top_tags": ranking_sql.TOP_TAGS_SQL,
        "top_tags_by_acceptance": ranking_sql.TOP_TAGS_BY_ACCEPTANCE_SQL,
        "tag_acceptance_rates": ranking_sql.TAG_ACCEPTANCE_RATES_SQL,
        "most_viewed_questions": ranking_sql.MOST_VIEWED_QUESTIONS_SQL,
        "unresolved_questions": ranking_sql.UNRESOLVED_QUESTIONS_SQL,
        "newest_questions_page": ranking_sql.NEWEST_QUESTIONS_PAGE_SQL,
        "hot_questions_last_week": ranking_sql.HOT_QUESTIONS_LAST_WEEK_SQL,
        "top_answerers": ranking_sql.TOP_ANSWERERS_SQL,
        "orphan_answers": reconcile_sql.ORPHAN_ANSWERS_SQL,
        "unanswered_questions": reconcile_sql.UNANSWERED_QUESTIONS_SQL,
        "accepted_flag_mismatch": reconcile_sql.ACCEPTED_FLAG_MISMATCH_SQL,
        "multiple_accepted_answers": reconcile_sql.MULTIPLE_ACCEPTED_ANSWERS_SQL,
        "answer_count_gap": reconcile_sql.ANSWER_COUNT_GAP_SQL,
        "time_to_first_answer": reconcile_sql.TIME_TO_FIRST_ANSWER_SQL,
        "time_to_accepted_answer": reconcile_sql.TIME_TO_ACCEPTED_ANSWER_SQL,
        "question_funnel_by_month": reconcile_sql.QUESTION_FUNNEL_BY_MONTH_SQL,
        "question_tag_bridge": tags_sql.QUESTION_TAG_BRIDGE_SQL,
        "tag_daily_counts": tags_sql.TAG_DAILY_COUNTS_SQL,
        "tag_cooccurrence": tags_sql.TAG_COOCCURRENCE_SQL,
        "duplicate_closure_by_tag": tags_sql.DUPLICATE_CLOSURE_BY_TAG_SQL,
        "rolling_7day_activity": tags_sql.ROLLING_7DAY_ACTIVITY_SQL,
        "activity_rollup": tags_sql.ACTIVITY_ROLLUP_SQL,
        "answer_score_histogram": tags_sql.ANSWER_SCORE_HISTOGRAM_SQL,
        "closed_questions_by_reason": tags_sql.CLOSED_QUESTIONS_BY_REASON_SQL,
        "answer_rank_within_question": tags_sql.ANSWER_RANK_WITHIN_QUESTION_SQL,
        "question_version_rank": history_sql.QUESTION_VERSION_RANK_SQL,
        "stale_versions": history_sql.STALE_VERSIONS_SQL,
        "question_scd2_history": history_sql.QUESTION_SCD2_HISTORY_SQL,
        "question_change_log": history_sql.QUESTION_CHANGE_LOG_SQL,
        "first_capture_lag": history_sql.FIRST_CAPTURE_LAG_SQL,
        "late_rows_by_snapshot": history_sql.LATE_ROWS_BY_SNAPSHOT_SQL,
        "snapshot_inventory": history_sql.SNAPSHOT_INVENTORY_SQL,
        "bronze_column_profile": history_sql.BRONZE_COLUMN_PROFILE_SQL,
        "user_dimension": history_sql.USER_DIMENSION_SQL,
        "user_activity_summary": history_sql.USER_ACTIVITY_SUMMARY_SQL,
        "user_answer_sessions": history_sql.USER_ANSWER_SESSIONS_SQL,
        "answerer_cohort_retention": history_sql.ANSWERER_COHORT_RETENTION_SQL,
        "user_reputation_history": history_sql.USER_REPUTATION_HISTORY_SQL,
        "page_validation_quarantine": api_sql.PAGE_VALIDATION_QUARANTINE_SQL,
        "api_fetch_health": api_sql.API_FETCH_HEALTH_SQL,
        "duplicate_api_pages": api_sql.DUPLICATE_API_PAGES_SQL,
        "parse_question_pages": api_sql.PARSE_QUESTION_PAGES_SQL,
        "parse_answer_pages": api_sql.PARSE_ANSWER_PAGES_SQL,
        "incremental_silver_merge": silver_sql.SILVER_ANSWERS_SQL,
        "resume_after_stop": refresh_sql.SILVER_QUESTION_SUMMARY_SQL,
        "compact_silver_files": refresh_sql.COMPACTED_SILVER_QUESTIONS_SQL,
        "backfill_date_range": refresh_sql.BACKFILLED_DAILY_ACTIVITY_SQL,
        "streaming_silver_questions": refresh_sql.SILVER_QUESTION_SUMMARY_SQL,
        "streaming_silver_answers": refresh_sql.SILVER_ANSWER_SUMMARY_SQL,
        "streaming_question_acceptance": silver_sql.AGG_QUESTION_ACCEPTANCE_SQL,
        "streaming_daily_activity": silver_sql.AGG_DAILY_ACTIVITY_SQL,
        "full_refresh_run": refresh_sql.REFRESHED_TABLE_COUNTS_SQL,
        "serving_tables": refresh_sql.SERVING_TABLE_COUNTS_SQL,
        "serving_rollback": refresh_sql.SERVING_VERSION_COUNTS_SQL,
        "dq_serving_contract": refresh_sql.DQ_SERVING_CONTRACT_SQL,
        "answerer_response_latency": history_sql.ANSWERER_RESPONSE_LATENCY_SQL,
        "tag_weekly_trend": tags_sql.TAG_WEEKLY_TREND_SQL,
        "normalized_tag_counts": tags_sql.NORMALIZED_TAG_COUNTS_SQL,
        "user_interaction_components": history_sql.USER_INTERACTION_COMPONENTS_SQL,
        "tag_graph_components": tags_sql.TAG_GRAPH_COMPONENTS_SQL,
        "answer_edit_activity": tags_sql.ANSWER_EDIT_ACTIVITY_SQL,
        "tag_view_trend": tags_sql.TAG_VIEW_TREND_SQL,
        "extraction_gap_windows": api_sql.EXTRACTION_GAP_WINDOWS_SQL,
        "api_schema_drift": api_sql.API_SCHEMA_DRIFT_SQL,
    }
