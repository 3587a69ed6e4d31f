"""Declared schemas and column orders for every layer (bronze, silver, gold, serving)."""

from __future__ import annotations

from pyspark.sql import types as T

QUESTION_OWNER = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("reputation", T.LongType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("accept_rate", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("profile_image", T.StringType()),
        T.StructField("link", T.StringType()),
    ]
)

ANSWER_OWNER = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("reputation", T.LongType()),
    ]
)

# One question record as the site's API returns it.
QUESTION_RECORD = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("content_license", T.StringType()),
        T.StructField("is_answered", T.BooleanType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("answer_count", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("creation_date", T.LongType()),
        T.StructField("last_activity_date", T.LongType()),
        T.StructField("last_edit_date", T.LongType()),
        T.StructField("closed_date", T.LongType()),
        T.StructField("closed_reason", T.StringType()),
        T.StructField("accepted_answer_id", T.LongType()),
        T.StructField("owner", QUESTION_OWNER),
    ]
)

# One answer record as the site's API returns it.
ANSWER_RECORD = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("creation_date", T.LongType()),
        T.StructField("last_activity_date", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("is_accepted", T.BooleanType()),
        T.StructField("owner", ANSWER_OWNER),
    ]
)

SNAPSHOT_FIELD = T.StructField("snapshot", T.StringType())

# Bronze tables: one row per record per snapshot file.
QUESTION_SNAPSHOTS = T.StructType(QUESTION_RECORD.fields + [SNAPSHOT_FIELD])
ANSWER_SNAPSHOTS = T.StructType(ANSWER_RECORD.fields + [SNAPSHOT_FIELD])

SNAPSHOT_FILES = T.StructType(
    [
        T.StructField("snapshot", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("sort_by", T.StringType()),
    ]
)

API_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "question_snapshots": QUESTION_SNAPSHOTS,
    "answer_snapshots": ANSWER_SNAPSHOTS,
    "snapshot_files": SNAPSHOT_FILES,
    "api_pages": API_PAGES,
}

QUESTION_OWNER_FIELDS = [f.name for f in QUESTION_OWNER.fields]
ANSWER_OWNER_FIELDS = [f.name for f in ANSWER_OWNER.fields]

SILVER_QUESTION_COLUMNS = [
    "question_id", "title", "link", "content_license", "is_answered", "view_count",
    "answer_count", "score", "tags", "creation_date", "last_activity_date", "last_edit_date",
    "closed_date", "date", "closed_reason", "accepted_answer_id", "owner_account_id",
    "owner_user_id", "owner_reputation", "owner_user_type", "owner_accept_rate",
    "owner_display_name", "owner_profile_image", "owner_link",
]

SILVER_ANSWER_COLUMNS = [
    "answer_id", "question_id", "creation_date", "score", "is_accepted", "owner_user_id",
    "owner_display_name", "owner_reputation", "date", "last_activity_date",
]

FACT_QUESTION_COLUMNS = [
    "question_id", "title", "tags", "creation_date", "date", "score", "view_count",
    "answer_count", "is_answered", "accepted_answer_id",
]

FACT_ANSWER_COLUMNS = [
    "answer_id", "question_id", "creation_date", "last_activity_date", "date", "score",
    "is_accepted", "owner_user_id", "owner_display_name", "owner_reputation",
]

AGG_QUESTION_ACCEPTANCE_COLUMNS = [
    "question_id", "total_answers", "accepted_answers", "accepted_answer_rate",
]

AGG_DAILY_ACTIVITY_COLUMNS = [
    "date", "total_answers", "accepted_answers", "total_questions", "accepted_answer_rate_daily",
]

# Serving tables: SQL-facing types. Counts narrow to int, rates become decimal(10,4),
# timestamps become zoneless UTC values.
SERVING_DDL = {
    "fact_questions": (
        "question_id BIGINT NOT NULL, title STRING, tags ARRAY<STRING>, "
        "creation_date TIMESTAMP_NTZ, date DATE, score INT, view_count INT, answer_count INT, "
        "is_answered BOOLEAN, accepted_answer_id BIGINT"
    ),
    "fact_answers": (
        "answer_id BIGINT NOT NULL, question_id BIGINT NOT NULL, creation_date TIMESTAMP_NTZ, "
        "last_activity_date TIMESTAMP_NTZ, date DATE, score INT, is_accepted BOOLEAN, "
        "owner_user_id BIGINT, owner_display_name STRING, owner_reputation INT"
    ),
    "agg_question_acceptance": (
        "question_id BIGINT NOT NULL, total_answers INT NOT NULL, accepted_answers INT NOT NULL, "
        "accepted_answer_rate DECIMAL(10,4) NOT NULL"
    ),
    "agg_daily_activity": (
        "date DATE NOT NULL, total_questions INT NOT NULL, total_answers INT NOT NULL, "
        "accepted_answers INT NOT NULL, accepted_answer_rate_daily DECIMAL(10,4) NOT NULL"
    ),
}

SERVING_KEYS = {
    "fact_questions": "question_id",
    "fact_answers": "answer_id",
    "agg_question_acceptance": "question_id",
    "agg_daily_activity": "date",
}
