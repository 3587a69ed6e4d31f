"""Reference SQL (DuckDB dialect) for the silver, gold and serving layers.

Used by the tests to check the DataFrame plans: each constant states in plain SQL what the
matching layer or job returns, over the landed tables registered as views under their names.
Timestamps are naive UTC values (`make_timestamp` of microseconds).
"""

from qalake.plans.silver import ANSWER_TIE_BREAK, QUESTION_TIE_BREAK

QUESTION_VERSION_ORDER_SQL = (
    "last_activity_date DESC NULLS LAST, creation_date DESC NULLS LAST, snapshot DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in QUESTION_TIE_BREAK)
)
ANSWER_VERSION_ORDER_SQL = (
    "last_activity_date DESC NULLS LAST, creation_date DESC NULLS LAST, snapshot DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in ANSWER_TIE_BREAK)
)

SILVER_QUESTIONS_SQL = f"""
SELECT question_id, title, link, content_license, is_answered, view_count, answer_count, score, tags,
       make_timestamp(creation_date * 1000000) AS creation_date,
       make_timestamp(last_activity_date * 1000000) AS last_activity_date,
       make_timestamp(last_edit_date * 1000000) AS last_edit_date,
       make_timestamp(closed_date * 1000000) AS closed_date,
       CAST(make_timestamp(creation_date * 1000000) AS DATE) AS date,
       closed_reason, accepted_answer_id,
       owner.account_id AS owner_account_id, owner.user_id AS owner_user_id,
       owner.reputation AS owner_reputation, owner.user_type AS owner_user_type,
       owner.accept_rate AS owner_accept_rate, owner.display_name AS owner_display_name,
       owner.profile_image AS owner_profile_image, owner.link AS owner_link
FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY {QUESTION_VERSION_ORDER_SQL}) AS rn
  FROM question_snapshots WHERE question_id IS NOT NULL
) WHERE rn = 1
"""

SILVER_ANSWERS_SQL = f"""
SELECT answer_id, question_id,
       make_timestamp(creation_date * 1000000) AS creation_date,
       score, is_accepted,
       owner.user_id AS owner_user_id, owner.display_name AS owner_display_name,
       owner.reputation AS owner_reputation,
       CAST(make_timestamp(creation_date * 1000000) AS DATE) AS date,
       make_timestamp(last_activity_date * 1000000) AS last_activity_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY answer_id ORDER BY {ANSWER_VERSION_ORDER_SQL}) AS rn
  FROM answer_snapshots WHERE answer_id IS NOT NULL
) WHERE rn = 1
"""

FACT_QUESTIONS_SQL = f"""
SELECT question_id, title, tags, creation_date, date, score, view_count, answer_count,
       is_answered, accepted_answer_id
FROM ({SILVER_QUESTIONS_SQL})
"""

FACT_ANSWERS_SQL = f"""
SELECT answer_id, question_id, creation_date, last_activity_date, date, score, is_accepted,
       owner_user_id, owner_display_name, owner_reputation
FROM ({SILVER_ANSWERS_SQL})
"""

AGG_QUESTION_ACCEPTANCE_SQL = f"""
SELECT question_id, count(*) AS total_answers,
       count(*) FILTER (WHERE is_accepted) AS accepted_answers,
       (count(*) FILTER (WHERE is_accepted)) / count(*) AS accepted_answer_rate
FROM ({FACT_ANSWERS_SQL})
GROUP BY question_id
"""

AGG_DAILY_ACTIVITY_SQL = f"""
WITH a AS (
  SELECT date, count(*) AS total_answers, count(*) FILTER (WHERE is_accepted) AS accepted_answers
  FROM ({FACT_ANSWERS_SQL}) GROUP BY date),
q AS (SELECT date, count(*) AS total_questions FROM ({FACT_QUESTIONS_SQL}) GROUP BY date)
SELECT coalesce(a.date, q.date) AS date,
       coalesce(a.total_answers, 0) AS total_answers,
       coalesce(a.accepted_answers, 0) AS accepted_answers,
       coalesce(q.total_questions, 0) AS total_questions,
       CASE WHEN coalesce(a.total_answers, 0) > 0
            THEN a.accepted_answers / a.total_answers ELSE 0.0 END AS accepted_answer_rate_daily
FROM a FULL OUTER JOIN q ON a.date = q.date
"""


def rounded_rate_sql(part: str, whole: str) -> str:
    """Exact half-up rounding to 4 places, in integers, as DECIMAL(10,4)."""
    return (
        f"CASE WHEN {whole} > 0 THEN CAST(((20000 * ({part}) + ({whole})) // (2 * ({whole}))) / 10000.0 "
        f"AS DECIMAL(10,4)) END"
    )


SERVING_QUESTION_ACCEPTANCE_SQL = f"""
SELECT question_id, CAST(total_answers AS INTEGER) AS total_answers,
       CAST(accepted_answers AS INTEGER) AS accepted_answers,
       {rounded_rate_sql('accepted_answers', 'total_answers')} AS accepted_answer_rate
FROM ({AGG_QUESTION_ACCEPTANCE_SQL})
"""

SERVING_DAILY_ACTIVITY_SQL = f"""
SELECT date, CAST(total_questions AS INTEGER) AS total_questions,
       CAST(total_answers AS INTEGER) AS total_answers,
       CAST(accepted_answers AS INTEGER) AS accepted_answers,
       coalesce({rounded_rate_sql('accepted_answers', 'total_answers')}, CAST(0 AS DECIMAL(10,4)))
         AS accepted_answer_rate_daily
FROM ({AGG_DAILY_ACTIVITY_SQL})
"""

SERVING_FACT_QUESTIONS_SQL = f"""
SELECT question_id, title, tags, creation_date, date, CAST(score AS INTEGER) AS score,
       CAST(view_count AS INTEGER) AS view_count, CAST(answer_count AS INTEGER) AS answer_count,
       is_answered, accepted_answer_id
FROM ({FACT_QUESTIONS_SQL})
"""

DQ_SILVER_QUESTIONS_REPORT_SQL = f"""
WITH s AS ({SILVER_QUESTIONS_SQL}),
k AS (SELECT question_id, count(*) AS n FROM s GROUP BY question_id),
r AS (
  SELECT 1 AS ord, 'not_null' AS rule, 'question_id' AS column_name,
         (SELECT count(*) FROM s WHERE question_id IS NULL) AS violations
  UNION ALL SELECT 2, 'unique', 'question_id', (SELECT count(*) FROM k WHERE n > 1)
  UNION ALL SELECT 3, 'min_rows', '*', CASE WHEN (SELECT count(*) FROM s) < 1 THEN 1 ELSE 0 END
  UNION ALL SELECT 4, 'null_timestamp', 'creation_date', (SELECT count(*) FROM s WHERE creation_date IS NULL)
  UNION ALL SELECT 5, 'future_timestamp', 'creation_date',
         (SELECT count(*) FROM s WHERE creation_date > TIMESTAMP '2025-02-01 00:00:00'))
SELECT rule, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM r ORDER BY ord
"""

DQ_SILVER_ANSWERS_REPORT_SQL = f"""
WITH s AS ({SILVER_ANSWERS_SQL}),
k AS (SELECT answer_id, count(*) AS n FROM s GROUP BY answer_id),
r AS (
  SELECT 1 AS ord, 'not_null' AS rule, 'answer_id' AS column_name,
         (SELECT count(*) FROM s WHERE answer_id IS NULL) AS violations
  UNION ALL SELECT 2, 'unique', 'answer_id', (SELECT count(*) FROM k WHERE n > 1)
  UNION ALL SELECT 3, 'not_null', 'question_id', (SELECT count(*) FROM s WHERE question_id IS NULL)
  UNION ALL SELECT 4, 'min_rows', '*', CASE WHEN (SELECT count(*) FROM s) < 1 THEN 1 ELSE 0 END
  UNION ALL SELECT 5, 'null_timestamp', 'creation_date', (SELECT count(*) FROM s WHERE creation_date IS NULL)
  UNION ALL SELECT 6, 'future_timestamp', 'creation_date',
         (SELECT count(*) FROM s WHERE creation_date > TIMESTAMP '2025-02-01 00:00:00'))
SELECT rule, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM r ORDER BY ord
"""
