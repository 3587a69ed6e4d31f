"""Silver layer: typed, flattened, latest version per key over all bronze snapshots.

Version order per key: greatest last_activity_date (nulls last), then greatest creation_date
(nulls last), then greatest snapshot name, then the other columns in table order, so the choice is
deterministic under any partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.functions.time import epoch_to_date, epoch_to_timestamp
from qalake.operators.dedup import latest_per_key, version_order
from qalake.operators.quality import GateSpec
from qalake.schemas import (
    ANSWER_OWNER_FIELDS,
    QUESTION_OWNER_FIELDS,
    SILVER_ANSWER_COLUMNS,
    SILVER_QUESTION_COLUMNS,
)

# Final tie-breaks of the version order (bronze names), for rows that tie on both times and
# the snapshot name without being exact repeats: the other silver columns, in table order.
QUESTION_TIE_BREAK = [
    "title", "link", "content_license", "is_answered", "view_count", "answer_count", "score", "tags",
    "last_edit_date", "closed_date", "closed_reason", "accepted_answer_id", "owner.account_id",
    "owner.user_id", "owner.reputation", "owner.user_type", "owner.accept_rate", "owner.display_name",
    "owner.profile_image", "owner.link",
]
ANSWER_TIE_BREAK = [
    "question_id", "score", "is_accepted", "owner.user_id", "owner.display_name", "owner.reputation",
]


def typed_tie_break(names: list[str]) -> list[str]:
    """The tie-break columns under their silver names (owner.x becomes owner_x)."""
    return [n.replace(".", "_") for n in names]


QUESTION_GATE = GateSpec(key="question_id")
ANSWER_GATE = GateSpec(key="answer_id", not_null=("question_id",))


def flatten_struct(struct: str, fields: list[str]) -> list:
    """`struct.x` as `struct_x`; a null struct gives nulls."""
    return [F.col(f"{struct}.{f}").alias(f"{struct}_{f}") for f in fields]


def tie_break_for(tie_break: list[str], columns: Sequence[str] | None) -> list[str]:
    """The part of a tie-break that can change any of the silver `columns` (None: all of them).

    Rows that still tie after the last column in use are equal in every column in use, so the rest
    of the tie-break only makes the scan and the shuffle wider.
    """
    if columns is None:
        return tie_break
    used = [i for i, name in enumerate(typed_tie_break(tie_break)) if name in columns]
    return tie_break[: used[-1] + 1] if used else []


def latest_question_versions(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest bronze row per non-null question_id, bronze columns kept (epoch seconds)."""
    keyed = bronze.where(F.col("question_id").isNotNull())
    return latest_per_key(keyed, ["question_id"], version_order(tie_break=tie_break_for(QUESTION_TIE_BREAK, columns)))


def latest_answer_versions(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    keyed = bronze.where(F.col("answer_id").isNotNull())
    return latest_per_key(keyed, ["answer_id"], version_order(tie_break=tie_break_for(ANSWER_TIE_BREAK, columns)))


def type_question(df: DataFrame, *keep: str) -> DataFrame:
    """Bronze question columns to the 24 silver columns, then the columns `keep` as they are."""
    return df.select(
        "question_id", "title", "link", "content_license", "is_answered", "view_count",
        "answer_count", "score", "tags",
        epoch_to_timestamp("creation_date").alias("creation_date"),
        epoch_to_timestamp("last_activity_date").alias("last_activity_date"),
        epoch_to_timestamp("last_edit_date").alias("last_edit_date"),
        epoch_to_timestamp("closed_date").alias("closed_date"),
        epoch_to_date("creation_date").alias("date"),
        "closed_reason", "accepted_answer_id",
        *flatten_struct("owner", QUESTION_OWNER_FIELDS), *keep,
    )


def type_answer(df: DataFrame, *keep: str) -> DataFrame:
    """Bronze answer columns to the 10 silver columns, then the columns `keep` as they are."""
    return df.select(
        "answer_id", "question_id",
        epoch_to_timestamp("creation_date").alias("creation_date"),
        "score", "is_accepted",
        *flatten_struct("owner", ANSWER_OWNER_FIELDS),
        epoch_to_date("creation_date").alias("date"),
        epoch_to_timestamp("last_activity_date").alias("last_activity_date"), *keep,
    )


def silver_questions(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver questions (one row per question_id) from bronze question rows: all 24 columns, or only
    `columns`, which then read no more of bronze than they need."""
    latest = type_question(latest_question_versions(bronze, columns))
    return latest.select(*(SILVER_QUESTION_COLUMNS if columns is None else columns))


def silver_answers(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver answers (one row per answer_id) from bronze answer rows: all 10 columns, or only `columns`."""
    latest = type_answer(latest_answer_versions(bronze, columns))
    return latest.select(*(SILVER_ANSWER_COLUMNS if columns is None else columns))
