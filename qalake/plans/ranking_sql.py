"""Reference SQL (DuckDB dialect) for the ranking queries, over the landed tables as views."""

from qalake.plans.silver_sql import (
    FACT_ANSWERS_SQL,
    FACT_QUESTIONS_SQL,
    SERVING_DAILY_ACTIVITY_SQL,
    SERVING_FACT_QUESTIONS_SQL,
    SERVING_QUESTION_ACCEPTANCE_SQL,
    SILVER_ANSWERS_SQL,
    SILVER_QUESTIONS_SQL,
    rounded_rate_sql,
)

BUSIEST_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_questions DESC, date ASC) AS INTEGER) AS rank,
       date, total_questions
FROM ({SERVING_DAILY_ACTIVITY_SQL})
ORDER BY total_questions DESC, date ASC LIMIT 10
"""

BEST_ACCEPTANCE_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY accepted_answer_rate_daily DESC, total_answers DESC, date ASC)
            AS INTEGER) AS rank,
       date, total_answers, accepted_answers, accepted_answer_rate_daily
FROM ({SERVING_DAILY_ACTIVITY_SQL})
WHERE total_answers > 0
ORDER BY accepted_answer_rate_daily DESC, total_answers DESC, date ASC LIMIT 10
"""

TOP_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag ASC) AS INTEGER) AS rank,
       tag, count(*) AS total_questions_in_tag
FROM (SELECT unnest(tags) AS tag FROM ({FACT_QUESTIONS_SQL}))
GROUP BY tag
ORDER BY total_questions_in_tag DESC, tag ASC LIMIT 20
"""

TAG_POOL_SQL = f"""
WITH answered AS (
  SELECT question_id, count(*) AS given, count_if(is_accepted) AS taken
  FROM ({FACT_ANSWERS_SQL}) GROUP BY question_id),
entries AS (
  SELECT unnest(tags) AS tag, question_id, given, taken
  FROM ({FACT_QUESTIONS_SQL}) JOIN answered USING (question_id))
SELECT tag, count(DISTINCT question_id) AS questions, CAST(sum(given) AS BIGINT) AS total_answers,
       CAST(sum(taken) AS BIGINT) AS accepted_answers
FROM entries GROUP BY tag
"""

TOP_TAGS_BY_ACCEPTANCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY accepted_answer_rate DESC, total_answers DESC, tag ASC)
            AS INTEGER) AS rank, *
FROM (SELECT tag, total_answers, accepted_answers,
             {rounded_rate_sql('accepted_answers', 'total_answers')} AS accepted_answer_rate
      FROM ({TAG_POOL_SQL}))
ORDER BY accepted_answer_rate DESC, total_answers DESC, tag ASC LIMIT 5
"""

TAG_ACCEPTANCE_RATES_SQL = f"""
SELECT tag, questions, total_answers, accepted_answers,
       {rounded_rate_sql('accepted_answers', 'total_answers')} AS accepted_answer_rate
FROM ({TAG_POOL_SQL})
"""

MOST_VIEWED_QUESTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, answer_count ASC, question_id ASC) AS INTEGER)
         AS rank,
       question_id, title, tags, view_count, answer_count, score, is_answered
FROM ({SERVING_FACT_QUESTIONS_SQL})
WHERE view_count IS NOT NULL AND answer_count IS NOT NULL
ORDER BY view_count DESC, answer_count ASC, question_id ASC LIMIT 10
"""

UNRESOLVED_QUESTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY answer_count DESC NULLS FIRST, view_count DESC NULLS FIRST,
                                         question_id ASC) AS INTEGER) AS rank,
       question_id, title, tags, view_count, answer_count, score
FROM ({SERVING_FACT_QUESTIONS_SQL})
WHERE accepted_answer_id IS NULL
ORDER BY answer_count DESC NULLS FIRST, view_count DESC NULLS FIRST, question_id ASC LIMIT 10
"""

NEWEST_QUESTIONS_PAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY creation_date DESC, question_id DESC) AS INTEGER) AS rank,
       question_id, creation_date, title, tags
FROM ({SILVER_QUESTIONS_SQL})
ORDER BY creation_date DESC, question_id DESC LIMIT 100
"""

HOT_QUESTIONS_LAST_WEEK_SQL = f"""
WITH c AS (
  SELECT question_id, count(*) AS answers_7d FROM ({SILVER_ANSWERS_SQL})
  WHERE creation_date >= TIMESTAMP '2024-12-25 00:00:00' AND creation_date < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY question_id),
t AS (SELECT CAST(row_number() OVER (ORDER BY answers_7d DESC, question_id ASC) AS INTEGER) AS rank, *
      FROM c ORDER BY answers_7d DESC, question_id ASC LIMIT 20)
SELECT t.rank, t.question_id, q.title, t.answers_7d
FROM t LEFT JOIN ({SILVER_QUESTIONS_SQL}) q ON t.question_id = q.question_id
ORDER BY t.rank
"""

TOP_ANSWERERS_SQL = f"""
WITH a AS (SELECT * FROM ({SILVER_ANSWERS_SQL}) WHERE owner_user_id IS NOT NULL),
u AS (
  SELECT owner_user_id AS user_id,
         arg_max(owner_display_name, (last_activity_date IS NOT NULL, last_activity_date, answer_id))
           AS display_name,
         count(*) FILTER (WHERE is_accepted) AS accepted, count(*) AS answers
  FROM a GROUP BY owner_user_id)
SELECT CAST(row_number() OVER (ORDER BY accepted DESC, answers DESC, user_id ASC) AS INTEGER) AS rank,
       user_id, display_name, accepted, answers
FROM u ORDER BY accepted DESC, answers DESC, user_id ASC LIMIT 20
"""
