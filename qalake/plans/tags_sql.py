"""Reference SQL (DuckDB dialect) for the tag and activity queries, over the landed tables."""

from qalake.plans.silver_sql import AGG_DAILY_ACTIVITY_SQL, SILVER_ANSWERS_SQL, SILVER_QUESTIONS_SQL

_DISTINCT_TAGS = f"""
SELECT DISTINCT question_id, date, closed_reason, view_count, tag
FROM (SELECT question_id, date, closed_reason, view_count, unnest(tags) AS tag FROM ({SILVER_QUESTIONS_SQL}))
WHERE tag IS NOT NULL
"""

QUESTION_TAG_BRIDGE_SQL = f"""
SELECT question_id, CAST(pos - 1 AS INTEGER) AS position, tags[pos] AS tag, date
FROM (SELECT question_id, tags, date, unnest(range(1, len(tags) + 1)) AS pos
      FROM ({SILVER_QUESTIONS_SQL}) WHERE tags IS NOT NULL)
"""

TAG_DAILY_COUNTS_SQL = f"""
SELECT date, tag, count(*) AS questions FROM ({_DISTINCT_TAGS}) GROUP BY date, tag
"""

TAG_COOCCURRENCE_SQL = f"""
WITH t AS ({_DISTINCT_TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM t a JOIN t b ON a.question_id = b.question_id AND a.tag < b.tag
GROUP BY 1, 2
"""

DUPLICATE_CLOSURE_BY_TAG_SQL = f"""
SELECT tag, count(*) AS questions, count(*) FILTER (WHERE closed_reason = 'Duplicate') AS duplicates,
       (count(*) FILTER (WHERE closed_reason = 'Duplicate')) / count(*) AS share
FROM ({_DISTINCT_TAGS}) GROUP BY tag
"""

ROLLING_7DAY_ACTIVITY_SQL = f"""
WITH d AS ({AGG_DAILY_ACTIVITY_SQL})
SELECT d.date, CAST(sum(w.total_questions) AS BIGINT) AS q_7d, CAST(sum(w.total_answers) AS BIGINT) AS a_7d,
       CAST(sum(w.accepted_answers) AS BIGINT) AS acc_7d,
       CASE WHEN sum(w.total_answers) > 0 THEN sum(w.accepted_answers) / sum(w.total_answers) ELSE 0.0 END
         AS rate_7d
FROM d JOIN d w ON w.date BETWEEN d.date - INTERVAL 6 DAY AND d.date
GROUP BY d.date
"""

ACTIVITY_ROLLUP_SQL = f"""
WITH d AS (SELECT year(date) AS y, month(date) AS m, day(date) AS dd, total_questions, total_answers,
                  accepted_answers FROM ({AGG_DAILY_ACTIVITY_SQL}))
SELECT CASE grouping(y, m, dd) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(dd AS INTEGER) AS day,
       CAST(sum(total_questions) AS BIGINT) AS questions, CAST(sum(total_answers) AS BIGINT) AS answers,
       CAST(sum(accepted_answers) AS BIGINT) AS accepted
FROM d GROUP BY ROLLUP (y, m, dd)
"""

ANSWER_SCORE_HISTOGRAM_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, coalesce(is_accepted, false) AS accepted,
       CASE WHEN score < 0 THEN 'neg' WHEN score = 0 THEN '0' WHEN score <= 4 THEN '1-4'
            WHEN score <= 24 THEN '5-24' ELSE '25+' END AS bucket,
       count(*) AS answers
FROM ({SILVER_ANSWERS_SQL}) WHERE score IS NOT NULL GROUP BY 1, 2, 3
"""

CLOSED_QUESTIONS_BY_REASON_SQL = f"""
SELECT CAST(date_trunc('month', closed_date) AS DATE) AS month, closed_reason, count(*) AS questions,
       median((epoch(closed_date) - epoch(creation_date)) / 86400.0) AS median_days_to_close
FROM ({SILVER_QUESTIONS_SQL}) WHERE closed_date IS NOT NULL GROUP BY 1, 2
"""

ANSWER_RANK_WITHIN_QUESTION_SQL = f"""
SELECT answer_id, question_id,
       CAST(rank() OVER (PARTITION BY question_id ORDER BY score DESC NULLS LAST) AS INTEGER) AS score_rank,
       CAST(row_number() OVER (PARTITION BY question_id
            ORDER BY score DESC NULLS LAST, creation_date ASC NULLS LAST, answer_id ASC) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY question_id) AS answers_in_question
FROM ({SILVER_ANSWERS_SQL})
"""

TAG_WEEKLY_TREND_SQL = f"""
WITH w AS (SELECT tag, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS questions
           FROM ({_DISTINCT_TAGS}) GROUP BY 1, 2)
SELECT tag, week, questions, lag(questions) OVER (PARTITION BY tag ORDER BY week) AS previous_questions,
       questions - coalesce(lag(questions) OVER (PARTITION BY tag ORDER BY week), 0) AS change
FROM w
"""

NORMALIZED_TAG_COUNTS_SQL = f"""
WITH raw AS (SELECT question_id, unnest(tags) AS raw FROM ({SILVER_QUESTIONS_SQL})),
n AS (SELECT question_id, raw, nfc_normalize(lower(trim(raw))) AS tag FROM raw WHERE raw IS NOT NULL)
SELECT tag, count(DISTINCT question_id) AS questions, count(DISTINCT raw) AS variants
FROM n WHERE tag <> '' GROUP BY tag
"""

TAG_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE t AS ({_DISTINCT_TAGS}),
e AS (SELECT x.tag AS a, y.tag AS b FROM t x JOIN t y ON x.question_id = y.question_id AND x.tag <> y.tag),
r(node, reach) AS (SELECT DISTINCT tag, tag FROM t UNION SELECT r.node, e.b FROM r JOIN e ON r.reach = e.a),
c AS (SELECT node, min(reach) AS component FROM r GROUP BY node)
SELECT node AS tag, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""

# Captures are compared one by one here, where the job compares months.
TAG_VIEW_TREND_SQL = f"""
WITH captures AS (
  SELECT question_id, snapshot, max(view_count) AS views FROM question_snapshots
  WHERE question_id IS NOT NULL AND view_count IS NOT NULL GROUP BY ALL),
gains AS (
  SELECT question_id, CAST(replace(regexp_extract(snapshot, '\\d{{4}}-\\d{{2}}'), '_', '') || '-01' AS DATE) AS month,
         views - greatest(0, coalesce(max(views) OVER (PARTITION BY question_id ORDER BY snapshot
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS gain
  FROM captures),
tagged AS (SELECT DISTINCT question_id, unnest(tags) AS tag FROM ({SILVER_QUESTIONS_SQL}))
SELECT month, tag, CAST(sum(gain) AS BIGINT) AS views_gained, count(DISTINCT question_id) AS questions
FROM gains JOIN tagged USING (question_id) WHERE gain > 0 AND tag IS NOT NULL GROUP BY month, tag
"""

ANSWER_EDIT_ACTIVITY_SQL = f"""
SELECT date, count(*) AS active_answers,
       median((epoch(last_activity_date) - epoch(creation_date)) / 3600.0) AS median_hours
FROM ({SILVER_ANSWERS_SQL}) WHERE last_activity_date > creation_date GROUP BY date
"""
