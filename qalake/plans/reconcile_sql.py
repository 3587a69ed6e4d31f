"""Reference SQL (DuckDB dialect) for the reconciliation queries, over the landed tables."""

from qalake.plans.silver_sql import SILVER_ANSWERS_SQL, SILVER_QUESTIONS_SQL

_WITH = f"WITH sq AS ({SILVER_QUESTIONS_SQL}), sa AS ({SILVER_ANSWERS_SQL})"

ORPHAN_ANSWERS_SQL = f"""{_WITH}
SELECT question_id, count(*) AS answers, count(*) FILTER (WHERE is_accepted) AS accepted,
       min(creation_date) AS first_answer_at
FROM sa WHERE question_id NOT IN (SELECT question_id FROM sq)
GROUP BY question_id
"""

UNANSWERED_QUESTIONS_SQL = f"""{_WITH}
SELECT question_id, date, answer_count, view_count,
       CAST(floor((epoch(TIMESTAMP '2025-02-01 00:00:00') - epoch(creation_date)) / 86400) AS INTEGER) AS age_days,
       closed_date IS NOT NULL AS closed
FROM sq WHERE NOT EXISTS (SELECT 1 FROM sa WHERE sa.question_id = sq.question_id)
"""

ACCEPTED_FLAG_MISMATCH_SQL = f"""{_WITH}
SELECT q.question_id, q.accepted_answer_id AS answer_id, 'accepted_not_flagged' AS kind
FROM sq q JOIN sa a ON a.answer_id = q.accepted_answer_id AND a.question_id = q.question_id
WHERE a.is_accepted IS DISTINCT FROM true
UNION ALL
SELECT q.question_id, q.accepted_answer_id, 'accepted_missing'
FROM sq q WHERE q.accepted_answer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sa a WHERE a.answer_id = q.accepted_answer_id)
UNION ALL
SELECT q.question_id, a.answer_id, 'flagged_not_accepted'
FROM sq q JOIN sa a ON a.question_id = q.question_id
WHERE a.is_accepted AND (q.accepted_answer_id IS NULL OR q.accepted_answer_id <> a.answer_id)
"""

MULTIPLE_ACCEPTED_ANSWERS_SQL = f"""{_WITH}
SELECT question_id, count(*) AS accepted, list_sort(list(answer_id)) AS answer_ids
FROM sa WHERE is_accepted GROUP BY question_id HAVING count(*) >= 2
"""

ANSWER_COUNT_GAP_SQL = f"""{_WITH}
SELECT q.question_id, q.answer_count, coalesce(c.n, 0) AS ingested, q.answer_count - coalesce(c.n, 0) AS gap
FROM sq q LEFT JOIN (SELECT question_id, count(*) AS n FROM sa GROUP BY question_id) c
  ON c.question_id = q.question_id
WHERE q.answer_count IS NOT NULL
"""

TIME_TO_FIRST_ANSWER_SQL = f"""{_WITH},
f AS (SELECT question_id, arg_min(answer_id, (creation_date, answer_id)) AS first_answer_id,
             min(creation_date) AS first_at
      FROM sa WHERE creation_date IS NOT NULL GROUP BY question_id)
SELECT q.question_id, f.first_answer_id,
       CAST(epoch(f.first_at) - epoch(q.creation_date) AS BIGINT) AS seconds
FROM sq q JOIN f ON f.question_id = q.question_id
"""

TIME_TO_ACCEPTED_ANSWER_SQL = f"""{_WITH}
SELECT q.question_id, q.accepted_answer_id,
       CAST(epoch(a.creation_date) - epoch(q.creation_date) AS BIGINT) AS seconds,
       CAST(1 + (SELECT count(*) FROM sa o WHERE o.question_id = q.question_id
                 AND o.creation_date < a.creation_date) AS INTEGER) AS answer_rank
FROM sq q JOIN sa a ON a.answer_id = q.accepted_answer_id AND a.question_id = q.question_id
"""

QUESTION_FUNNEL_BY_MONTH_SQL = f"""{_WITH}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS asked,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sa WHERE sa.question_id = sq.question_id)) AS with_answer,
       count(*) FILTER (WHERE accepted_answer_id IS NOT NULL) AS with_accepted,
       count(*) FILTER (WHERE closed_date IS NOT NULL) AS closed
FROM sq GROUP BY 1
"""
