"""Reference SQL (DuckDB dialect) for the snapshot-history and user queries."""

from qalake.plans.silver_sql import QUESTION_VERSION_ORDER_SQL, SILVER_ANSWERS_SQL, SILVER_QUESTIONS_SQL
from qalake.schemas import ANSWER_SNAPSHOTS, QUESTION_SNAPSHOTS


def snapshot_time_sql(col: str) -> str:
    """Instant in a snapshot file name, as a naive UTC timestamp."""
    return (f"strptime(regexp_extract({col}, '(\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}-\\d{{2}}-\\d{{2}})', 1), "
            f"'%Y-%m-%dT%H-%M-%S')")


def ts(col: str) -> str:
    return f"make_timestamp({col} * 1000000)"


_ROW_ORDER = ("snapshot, last_activity_date NULLS FIRST, creation_date NULLS FIRST, view_count NULLS FIRST, "
              "score NULLS FIRST, answer_count NULLS FIRST, title NULLS FIRST, is_answered NULLS FIRST, "
              "accepted_answer_id NULLS FIRST, closed_date NULLS FIRST, tags NULLS FIRST")

QUESTION_VERSION_RANK_SQL = f"""
SELECT question_id,
       CAST(row_number() OVER (PARTITION BY question_id ORDER BY {QUESTION_VERSION_ORDER_SQL}) AS INTEGER)
         AS version_rank,
       snapshot, {ts('last_activity_date')} AS last_activity_date, {ts('creation_date')} AS creation_date,
       view_count,
       row_number() OVER (PARTITION BY question_id ORDER BY {QUESTION_VERSION_ORDER_SQL}) = 1 AS is_latest
FROM question_snapshots WHERE question_id IS NOT NULL
"""

STALE_VERSIONS_SQL = f"""
WITH s AS (SELECT question_id, snapshot, min(last_activity_date) AS lowest, max(last_activity_date) AS highest
           FROM question_snapshots WHERE question_id IS NOT NULL AND last_activity_date IS NOT NULL
           GROUP BY 1, 2),
w AS (SELECT *, max(highest) OVER (PARTITION BY question_id ORDER BY snapshot
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer FROM s)
SELECT question_id, snapshot, {ts('lowest')} AS last_activity_date, {ts('newer')} AS newer_activity
FROM w WHERE newer > lowest
"""

_TRACKED = "title, tags, view_count, answer_count, score, is_answered, accepted_answer_id, closed_date"

QUESTION_SCD2_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT question_id, snapshot, last_activity_date, creation_date, {_TRACKED}
           FROM question_snapshots WHERE question_id IS NOT NULL),
o AS (SELECT *, struct_pack({_TRACKED}) AS cur,
             lag(struct_pack({_TRACKED})) OVER (PARTITION BY question_id ORDER BY {_ROW_ORDER}) AS prev
      FROM r),
s AS (SELECT *, {snapshot_time_sql('snapshot')} AS valid_from FROM o
      WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT question_id,
       CAST(row_number() OVER (PARTITION BY question_id ORDER BY {_ROW_ORDER}) AS INTEGER) AS version,
       valid_from,
       lead(valid_from) OVER (PARTITION BY question_id ORDER BY {_ROW_ORDER}) AS valid_to,
       lead(valid_from) OVER (PARTITION BY question_id ORDER BY {_ROW_ORDER}) IS NULL AS is_current,
       title, tags, view_count, answer_count, score, accepted_answer_id, closed_date
FROM s
"""

_CHANGE_FIELDS = ["title", "view_count", "answer_count", "score", "is_answered", "accepted_answer_id",
                  "closed_date", "last_activity_date"]

QUESTION_CHANGE_LOG_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM question_snapshots WHERE question_id IS NOT NULL),\n"
    "o AS (SELECT question_id, snapshot, "
    + ", ".join(f"{f}, lag({f}) OVER w AS p_{f}" for f in _CHANGE_FIELDS)
    + f", row_number() OVER w AS seq FROM r WINDOW w AS (PARTITION BY question_id ORDER BY {_ROW_ORDER})),\n"
    "u AS ("
    + " UNION ALL ".join(
        f"SELECT question_id, snapshot, seq, '{f}' AS field, CAST(p_{f} AS VARCHAR) AS old_value, "
        f"CAST({f} AS VARCHAR) AS new_value, {f} IS NOT NULL AS present, p_{f} IS DISTINCT FROM {f} AS differs "
        "FROM o"
        for f in _CHANGE_FIELDS
    )
    + ")\nSELECT question_id, snapshot, field, old_value, new_value FROM u "
    "WHERE (seq = 1 AND present) OR (seq > 1 AND differs)"
)

FIRST_CAPTURE_LAG_SQL = f"""
SELECT 'question' AS entity, question_id AS id, min(snapshot) AS first_snapshot,
       CAST(epoch({snapshot_time_sql('min(snapshot)')}) AS BIGINT) - min(creation_date) AS lag_seconds
FROM question_snapshots WHERE question_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY question_id
UNION ALL
SELECT 'answer', answer_id, min(snapshot),
       CAST(epoch({snapshot_time_sql('min(snapshot)')}) AS BIGINT) - min(creation_date)
FROM answer_snapshots WHERE answer_id IS NOT NULL AND creation_date IS NOT NULL GROUP BY answer_id
"""

LATE_ROWS_BY_SNAPSHOT_SQL = """
SELECT f.snapshot, f.entity, count(r.creation_date) AS rows,
       count(*) FILTER (WHERE r.creation_date < CAST(epoch(f.taken_at) AS BIGINT) - 7 * 86400) AS late,
       max(CAST(epoch(f.taken_at) AS BIGINT) - r.creation_date) AS max_lateness_seconds
FROM snapshot_files f
LEFT JOIN (SELECT 'questions' AS entity, snapshot, creation_date FROM question_snapshots
           UNION ALL SELECT 'answers', snapshot, creation_date FROM answer_snapshots) r
  ON r.snapshot = f.snapshot AND r.entity = f.entity AND r.creation_date IS NOT NULL
GROUP BY 1, 2
"""

SNAPSHOT_INVENTORY_SQL = """
WITH g AS (
  SELECT 'questions' AS entity, snapshot, question_id AS k, n
  FROM (SELECT *, count(*) AS n FROM question_snapshots GROUP BY ALL)
  UNION ALL
  SELECT 'answers', snapshot, answer_id, n FROM (SELECT *, count(*) AS n FROM answer_snapshots GROUP BY ALL)),
s AS (SELECT entity, snapshot, sum(n) AS rows, coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
             count(DISTINCT k) AS distinct_keys, count(*) AS distinct_rows FROM g GROUP BY 1, 2)
SELECT f.snapshot, f.entity, f.taken_at, CAST(coalesce(s.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(s.null_keys, 0) AS BIGINT) AS null_keys, CAST(coalesce(s.distinct_keys, 0) AS BIGINT) AS distinct_keys,
       CAST(coalesce(s.rows, 0) - coalesce(s.distinct_rows, 0) AS BIGINT) AS repeated_rows
FROM snapshot_files f LEFT JOIN s ON s.snapshot = f.snapshot AND s.entity = f.entity
"""


def _profile_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        names = [f.name] + ([f"owner.{o.name}" for o in f.dataType.fields] if f.name == "owner" else [])
        for name in names:
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS total_rows, "
                f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


BRONZE_COLUMN_PROFILE_SQL = (
    _profile_sql("question_snapshots", QUESTION_SNAPSHOTS) + "\nUNION ALL\n"
    + _profile_sql("answer_snapshots", ANSWER_SNAPSHOTS)
)

_SIGHTINGS = f"""
SELECT owner.user_id AS user_id, {snapshot_time_sql('snapshot')} AS seen_at, 1 AS fq,
       owner.display_name AS display_name, owner.reputation AS reputation, owner.user_type AS user_type,
       owner.accept_rate AS accept_rate, owner.account_id AS account_id
FROM question_snapshots WHERE owner.user_id IS NOT NULL
UNION ALL
SELECT owner.user_id, {snapshot_time_sql('snapshot')}, 0, owner.display_name, owner.reputation,
       NULL, NULL, NULL
FROM answer_snapshots WHERE owner.user_id IS NOT NULL
"""

USER_DIMENSION_SQL = f"""
WITH s AS ({_SIGHTINGS}),
k AS (SELECT *, coalesce(reputation, -9223372036854775808) AS rk FROM s),
latest AS (SELECT user_id, arg_max(display_name, (seen_at, fq, rk, coalesce(display_name, ''))) AS display_name,
                  arg_max(reputation, (seen_at, fq, rk, coalesce(display_name, ''))) AS reputation,
                  min(seen_at) AS first_seen, max(seen_at) AS last_seen FROM k GROUP BY user_id),
lq AS (SELECT user_id, arg_max(user_type, (seen_at, rk)) AS user_type, arg_max(accept_rate, (seen_at, rk)) AS accept_rate,
              arg_max(account_id, (seen_at, rk)) AS account_id FROM k WHERE fq = 1 GROUP BY user_id)
SELECT latest.user_id, display_name, reputation, user_type, accept_rate, account_id, first_seen, last_seen
FROM latest LEFT JOIN lq ON lq.user_id = latest.user_id
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH q AS (SELECT owner_user_id AS user_id, count(*) AS questions FROM ({SILVER_QUESTIONS_SQL})
           WHERE owner_user_id IS NOT NULL GROUP BY 1),
a AS (SELECT owner_user_id AS user_id, count(*) AS answers, count(*) FILTER (WHERE is_accepted) AS accepted
      FROM ({SILVER_ANSWERS_SQL}) WHERE owner_user_id IS NOT NULL GROUP BY 1)
SELECT coalesce(q.user_id, a.user_id) AS user_id, coalesce(questions, 0) AS questions,
       coalesce(answers, 0) AS answers, coalesce(accepted, 0) AS accepted,
       CASE WHEN coalesce(answers, 0) > 0 THEN accepted / answers END AS acceptance_rate
FROM q FULL OUTER JOIN a ON q.user_id = a.user_id
"""

USER_ANSWER_SESSIONS_SQL = f"""
WITH a AS (SELECT owner_user_id AS user_id, answer_id, creation_date, coalesce(is_accepted, false) AS acc,
                  epoch(creation_date) - lag(epoch(creation_date)) OVER
                    (PARTITION BY owner_user_id ORDER BY creation_date, answer_id) AS gap
           FROM ({SILVER_ANSWERS_SQL}) WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END) OVER
                  (PARTITION BY user_id ORDER BY creation_date, answer_id) AS session FROM a)
SELECT user_id, CAST(session AS INTEGER) AS session, min(creation_date) AS started, max(creation_date) AS ended,
       count(*) AS answers, count(*) FILTER (WHERE acc) AS accepted
FROM s GROUP BY 1, 2
"""

ANSWERER_COHORT_RETENTION_SQL = f"""
WITH act AS (SELECT DISTINCT owner_user_id AS user_id, CAST(date_trunc('month', date) AS DATE) AS month
             FROM ({SILVER_ANSWERS_SQL}) WHERE owner_user_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
last AS (SELECT max(month) AS last_month FROM act),
grid AS (SELECT cohort, cohort_size, unnest(range(0, CAST(datediff('month', cohort, last_month) AS INTEGER) + 1))
                AS months_after FROM sizes, last),
active AS (SELECT c.cohort, CAST(datediff('month', c.cohort, act.month) AS INTEGER) AS months_after,
                  count(*) AS active FROM act JOIN c USING (user_id) GROUP BY 1, 2)
SELECT grid.cohort, CAST(grid.months_after AS INTEGER) AS months_after, cohort_size,
       CAST(coalesce(active.active, 0) AS BIGINT) AS active
FROM grid LEFT JOIN active ON active.cohort = grid.cohort AND active.months_after = grid.months_after
"""

USER_REPUTATION_HISTORY_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, seen_at AS observed_at, reputation FROM ({_SIGHTINGS})
           WHERE reputation IS NOT NULL),
l AS (SELECT *, lag(reputation) OVER (PARTITION BY user_id ORDER BY observed_at, reputation) AS prev FROM s)
SELECT user_id, observed_at, reputation, reputation - prev AS change
FROM l WHERE prev IS NULL OR prev <> reputation
"""

ANSWERER_RESPONSE_LATENCY_SQL = f"""
WITH t AS (SELECT a.owner_user_id AS user_id, a.creation_date,
                  (epoch(a.creation_date) - epoch(q.creation_date)) / 60.0 AS minutes
           FROM ({SILVER_ANSWERS_SQL}) a JOIN ({SILVER_QUESTIONS_SQL}) q ON a.question_id = q.question_id
           WHERE a.owner_user_id IS NOT NULL AND a.creation_date IS NOT NULL)
SELECT user_id, count(*) AS answers, median(minutes) AS median_minutes,
       min(creation_date) AS first_answer_at, max(creation_date) AS last_answer_at
FROM t GROUP BY user_id
"""

_INTERACTION_EDGES = f"""
SELECT DISTINCT q.owner_user_id AS a, x.owner_user_id AS b
FROM ({SILVER_ANSWERS_SQL}) x JOIN ({SILVER_QUESTIONS_SQL}) q ON x.question_id = q.question_id
WHERE q.owner_user_id IS NOT NULL AND x.owner_user_id IS NOT NULL AND q.owner_user_id <> x.owner_user_id
"""

USER_INTERACTION_COMPONENTS_SQL = f"""
WITH RECURSIVE d AS ({_INTERACTION_EDGES}),
e AS (SELECT a, b FROM d UNION SELECT b, a FROM d),
r(node, reach) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM r JOIN e ON r.reach = e.a),
c AS (SELECT node, min(reach) AS component FROM r GROUP BY node)
SELECT node AS user_id, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""
