"""Reference SQL (DuckDB dialect) for the write, incremental and streaming jobs, whose finished
tables equal the batch layers over all snapshots."""

from qalake.plans.silver_sql import (
    AGG_DAILY_ACTIVITY_SQL,
    AGG_QUESTION_ACCEPTANCE_SQL,
    FACT_ANSWERS_SQL,
    FACT_QUESTIONS_SQL,
    SILVER_ANSWERS_SQL,
    SILVER_QUESTIONS_SQL,
)

SILVER_QUESTION_SUMMARY_SQL = f"""
SELECT question_id, title, tags, view_count, answer_count, accepted_answer_id, last_activity_date, date
FROM ({SILVER_QUESTIONS_SQL})
"""

SILVER_ANSWER_SUMMARY_SQL = f"""
SELECT answer_id, question_id, creation_date, score, is_accepted, owner_user_id, date, last_activity_date
FROM ({SILVER_ANSWERS_SQL})
"""

COMPACTED_SILVER_QUESTIONS_SQL = f"""
SELECT question_id, date, title, last_activity_date FROM ({SILVER_QUESTIONS_SQL})
"""

BACKFILLED_DAILY_ACTIVITY_SQL = f"""
SELECT * FROM ({AGG_DAILY_ACTIVITY_SQL}) WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

REFRESHED_TABLE_COUNTS_SQL = f"""
SELECT 'silver_questions' AS table_name, count(*) AS row_count FROM ({SILVER_QUESTIONS_SQL})
UNION ALL SELECT 'silver_answers', count(*) FROM ({SILVER_ANSWERS_SQL})
UNION ALL SELECT 'fact_questions', count(*) FROM ({FACT_QUESTIONS_SQL})
UNION ALL SELECT 'fact_answers', count(*) FROM ({FACT_ANSWERS_SQL})
UNION ALL SELECT 'agg_question_acceptance', count(*) FROM ({AGG_QUESTION_ACCEPTANCE_SQL})
UNION ALL SELECT 'agg_daily_activity', count(*) FROM ({AGG_DAILY_ACTIVITY_SQL})
"""

SERVING_TABLE_COUNTS_SQL = f"""
SELECT 'fact_questions' AS table_name, count(*) AS row_count FROM ({FACT_QUESTIONS_SQL})
UNION ALL SELECT 'fact_answers', count(*) FROM ({FACT_ANSWERS_SQL})
UNION ALL SELECT 'agg_question_acceptance', count(*) FROM ({AGG_QUESTION_ACCEPTANCE_SQL})
UNION ALL SELECT 'agg_daily_activity', count(*) FROM ({AGG_DAILY_ACTIVITY_SQL})
"""

SERVING_VERSION_COUNTS_SQL = f"""
WITH early AS (
  WITH question_snapshots AS (FROM main.question_snapshots WHERE snapshot < 'questions_2024-07-01T00-00-00'),
       answer_snapshots AS (FROM main.answer_snapshots WHERE snapshot < 'answers_2024-07-01T00-00-00')
  {SERVING_TABLE_COUNTS_SQL})
SELECT 1 AS version, table_name, row_count, TRUE AS is_current FROM early
UNION ALL SELECT 2, table_name, row_count, FALSE FROM ({SERVING_TABLE_COUNTS_SQL})
"""


def _contract_rows(table: str, source: str, key: str, not_null: list[str], ints: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, 'null_key' AS rule, '{key}' AS column_name, "
        f"count(*) FILTER (WHERE {key} IS NULL) AS violations FROM ({source})",
        f"SELECT '{table}', 'duplicate_key', '{key}', (SELECT count(*) FROM (SELECT {key} FROM ({source}) "
        f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))",
    ]
    parts += [f"SELECT '{table}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM ({source})"
              for c in not_null]
    parts += [f"SELECT '{table}', 'int_range', '{c}', count(*) FILTER (WHERE {c} < -2147483648 OR {c} > 2147483647) "
              f"FROM ({source})" for c in ints]
    return " UNION ALL ".join(parts)


DQ_SERVING_CONTRACT_SQL = "SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations, " \
    "violations = 0 AS passed FROM (" + " UNION ALL ".join([
        _contract_rows("fact_questions", FACT_QUESTIONS_SQL, "question_id", [], ["score", "view_count", "answer_count"]),
        _contract_rows("fact_answers", FACT_ANSWERS_SQL, "answer_id", ["question_id"], ["score", "owner_reputation"]),
        _contract_rows("agg_question_acceptance", AGG_QUESTION_ACCEPTANCE_SQL, "question_id",
                       ["total_answers", "accepted_answers", "accepted_answer_rate"],
                       ["total_answers", "accepted_answers"]),
        _contract_rows("agg_daily_activity", AGG_DAILY_ACTIVITY_SQL, "date",
                       ["total_answers", "accepted_answers", "total_questions", "accepted_answer_rate_daily"],
                       ["total_questions", "total_answers", "accepted_answers"]),
    ]) + ")"
