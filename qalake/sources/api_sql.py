"""Reference SQL (DuckDB dialect) for the stored-response jobs, over the landed tables."""

from qalake.schemas import ANSWER_RECORD, QUESTION_RECORD
from qalake.sources.api import _numeric_fields


def _bad_item_sql(record, item: str = "x") -> str:
    top, owner = _numeric_fields(record)
    checks = []
    for name in top:
        allowed = "('BOOLEAN', 'NULL')" if name.startswith("is_") else "('BIGINT', 'UBIGINT', 'NULL')"
        checks.append(f"coalesce(json_type({item}, '$.{name}') NOT IN {allowed}, false)")
    for name in owner:
        checks.append(f"coalesce(json_type({item}, '$.owner.{name}') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)")
    return " OR ".join(checks)


CLASSIFIED_PAGES_SQL = f"""
SELECT page_id, endpoint, fetched_at, status, body,
       CASE WHEN status <> 200 THEN 'http_error'
            WHEN NOT parses THEN 'corrupt'
            WHEN coalesce(json_type(jb, '$.error_id') NOT IN ('NULL'), false) THEN 'api_error'
            WHEN coalesce(list_bool_or(list_transform(json_extract(jb, '$.items[*]'), lambda x:
                 CASE endpoint WHEN 'questions' THEN {_bad_item_sql(QUESTION_RECORD)}
                               ELSE {_bad_item_sql(ANSWER_RECORD)} END)), false) THEN 'bad_type'
            WHEN coalesce(json_array_length(jb, '$.items'), 0) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       CASE WHEN parses THEN CAST(coalesce(json_array_length(jb, '$.items'), 0) AS INTEGER) END AS items,
       CAST(json_extract(jb, '$.quota_remaining') AS BIGINT) AS quota_remaining, jb
FROM (SELECT *, CASE WHEN parses THEN body END AS jb
      FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parses
            FROM api_pages))
"""

PAGE_VALIDATION_QUARANTINE_SQL = f"""
SELECT page_id, endpoint, outcome, items FROM ({CLASSIFIED_PAGES_SQL})
"""

API_FETCH_HEALTH_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS day, endpoint, count(*) AS fetches,
       count(*) FILTER (WHERE outcome = 'ok') AS ok, count(*) FILTER (WHERE outcome = 'empty') AS empty,
       count(*) FILTER (WHERE outcome = 'http_error') AS http_error,
       count(*) FILTER (WHERE outcome = 'api_error') AS api_error,
       count(*) FILTER (WHERE outcome = 'corrupt') AS corrupt,
       count(*) FILTER (WHERE outcome = 'bad_type') AS bad_type,
       CAST(sum(items) AS BIGINT) AS items, min(quota_remaining) AS min_quota
FROM ({CLASSIFIED_PAGES_SQL}) GROUP BY 1, 2
"""

DUPLICATE_API_PAGES_SQL = """
SELECT page_id, first_value(page_id) OVER (PARTITION BY endpoint, body ORDER BY fetched_at, page_id) AS kept_page_id,
       endpoint
FROM api_pages
QUALIFY count(*) OVER (PARTITION BY endpoint, body) > 1
    AND page_id <> first_value(page_id) OVER (PARTITION BY endpoint, body ORDER BY fetched_at, page_id)
"""

_QUESTION_ITEM = """{"question_id": "BIGINT", "title": "VARCHAR", "is_answered": "BOOLEAN", "view_count": "BIGINT",
 "answer_count": "BIGINT", "score": "BIGINT", "tags": ["VARCHAR"], "creation_date": "BIGINT",
 "last_activity_date": "BIGINT", "accepted_answer_id": "BIGINT",
 "owner": {"user_id": "BIGINT", "display_name": "VARCHAR", "reputation": "BIGINT", "accept_rate": "BIGINT"}}"""

_ANSWER_ITEM = """{"answer_id": "BIGINT", "question_id": "BIGINT", "creation_date": "BIGINT",
 "last_activity_date": "BIGINT", "score": "BIGINT", "is_accepted": "BOOLEAN",
 "owner": {"user_id": "BIGINT", "display_name": "VARCHAR", "reputation": "BIGINT"}}"""


def _items_sql(endpoint: str) -> str:
    return f"""
SELECT page_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item
FROM (SELECT page_id, json_transform(json_extract(jb, '$.items[*]'), '[{_QUESTION_ITEM if endpoint == "questions" else _ANSWER_ITEM}]') AS items
      FROM ({CLASSIFIED_PAGES_SQL}) WHERE outcome = 'ok' AND endpoint = '{endpoint}')
"""


PARSE_QUESTION_PAGES_SQL = f"""
SELECT page_id, position, item.question_id, item.title, item.is_answered, item.view_count, item.answer_count,
       item.score, item.tags, item.creation_date, item.last_activity_date, item.accepted_answer_id,
       item.owner.user_id AS owner_user_id, item.owner.display_name AS owner_display_name,
       item.owner.reputation AS owner_reputation, item.owner.accept_rate AS owner_accept_rate
FROM ({_items_sql("questions")})
"""

PARSE_ANSWER_PAGES_SQL = f"""
SELECT page_id, position, item.answer_id, item.question_id, item.creation_date, item.last_activity_date,
       item.score, item.is_accepted, item.owner.user_id AS owner_user_id,
       item.owner.display_name AS owner_display_name, item.owner.reputation AS owner_reputation
FROM ({_items_sql("answers")})
"""

EXTRACTION_GAP_WINDOWS_SQL = f"""
WITH pages AS (
  SELECT endpoint, page_id, fetched_at, list_min(times) AS oldest, list_max(times) AS newest
  FROM (SELECT *, CAST(json_extract(jb, '$.items[*].creation_date') AS BIGINT[]) AS times
        FROM ({CLASSIFIED_PAGES_SQL}) WHERE outcome = 'ok')),
followed AS (
  SELECT *, max(newest) OVER (PARTITION BY endpoint ORDER BY fetched_at, page_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM pages WHERE newest IS NOT NULL)
SELECT endpoint, page_id, make_timestamp(reached * 1000000) AS gap_from, make_timestamp(oldest * 1000000) AS gap_to,
       oldest - reached AS gap_seconds
FROM followed WHERE oldest > reached
"""

API_SCHEMA_DRIFT_SQL = f"""
WITH items AS (
  SELECT endpoint, fetched_at, unnest(json_extract(jb, '$.items[*]')) AS item
  FROM ({CLASSIFIED_PAGES_SQL}) WHERE status = 200 AND jb IS NOT NULL),
top AS (
  SELECT endpoint, fetched_at, unnest(json_keys(item)) AS field, item FROM items WHERE json_type(item) = 'OBJECT'),
typed AS (
  SELECT endpoint, fetched_at, field, json_type(item, '$."' || field || '"') AS kind FROM top
  UNION ALL
  SELECT endpoint, fetched_at, 'owner.' || name, json_type(item, '$.owner."' || name || '"')
  FROM (SELECT *, unnest(json_keys(item, '$.owner')) AS name FROM top
        WHERE field = 'owner' AND json_type(item, '$.owner') = 'OBJECT')),
seen AS (
  SELECT endpoint, field, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal' ELSE lower(kind) END AS json_type,
         count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
  FROM typed GROUP BY 1, 2, 3),
known AS (
  SELECT table_name[1:1] AS initial, column_name AS field, data_type FROM (
    SELECT 'questions' AS table_name, column_name, column_type AS data_type FROM (DESCRIBE question_snapshots)
    UNION ALL SELECT 'answers', column_name, column_type FROM (DESCRIBE answer_snapshots))
  WHERE column_name <> 'snapshot'),
known_types AS (
  SELECT initial, field, CASE WHEN data_type LIKE 'STRUCT%' THEN 'object' WHEN data_type LIKE '%[]' THEN 'array'
           WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BOOLEAN' THEN 'boolean' ELSE 'integer' END AS json_type
  FROM known
  UNION ALL
  SELECT initial, 'owner.' || split_part(trim(part), ' ', 1),
         CASE WHEN part LIKE '%VARCHAR%' THEN 'string' ELSE 'integer' END
  FROM (SELECT initial, unnest(string_split(replace(regexp_replace(data_type, '^STRUCT\\(|\\)$', '', 'g'), '"', ''), ',')) AS part
        FROM known WHERE field = 'owner'))
SELECT s.endpoint, s.field, s.json_type, records, first_seen, last_seen,
       k.field IS NOT NULL AND (s.json_type = 'null' OR s.json_type = k.json_type) AS declared
FROM seen s LEFT JOIN known_types k ON k.initial = s.endpoint[1:1] AND k.field = s.field
"""
