"""Refreshes that replace their tables: responses to silver, and what new snapshots changed."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

import pytest

from qalake.operators.quality import DataQualityError
from qalake.plans import changes, history
from qalake.schemas import ANSWER_SNAPSHOTS, API_PAGES, QUESTION_SNAPSHOTS

DAY = 86400


def _pages(spark, *bodies):
    """Responses made up for the tests, fetched a minute apart."""
    at = [datetime(2024, 1, 1, 12, minute, tzinfo=timezone.utc) for minute in range(len(bodies))]
    return spark.createDataFrame(
        [(i, "questions", at[i], 200, json.dumps({"items": items})) for i, items in enumerate(bodies)], API_PAGES)


def _question(key, created, views=1):
    return {"question_id": key, "creation_date": created, "last_activity_date": created, "view_count": views}


def test_landed_refresh_replaces_silver_unless_its_gate_fails(spark):
    root = tempfile.mkdtemp(prefix="qalake-landed-")

    def refreshed(*bodies):
        rows = changes.landed_json_refresh(spark, _pages(spark, *bodies), root).collect()
        return sorted((r["id"], str(r["date"])) for r in rows)

    # The last response holds text where a number belongs, so its file is not used.
    first = refreshed([_question(1, DAY), _question(2, 2 * DAY)], [_question(3, DAY, views="many")])
    assert first == [(1, "1970-01-02"), (2, "1970-01-03")]
    assert refreshed([_question(1, 5 * DAY)]) == [(1, "1970-01-06")]  # and no date of the first run is left
    with pytest.raises(DataQualityError):
        refreshed([_question(4, None)])
    assert [r["question_id"] for r in spark.read.parquet(f"{root}/silver/questions").collect()] == [1]


def test_change_report_without_earlier_answers(spark):
    def question(key, active, title, month):
        values = {"question_id": key, "title": title, "creation_date": DAY, "last_activity_date": active,
                  "snapshot": f"questions_2024-{month}-01T00-00-00.json"}
        return tuple(values.get(name) for name in QUESTION_SNAPSHOTS.names)

    questions = spark.createDataFrame(
        [question(1, DAY, "a", "01"), question(2, DAY, "b", "01"), question(2, 2 * DAY, "c", "08"),
         question(3, DAY, "d", "08")], QUESTION_SNAPSHOTS)
    answers = spark.createDataFrame(
        [(7, 1, DAY, DAY, 0, True, None, "answers_2024-08-01T00-00-00.json")], ANSWER_SNAPSHOTS)
    report = changes.refresh_change_report(
        spark, questions, answers, "2024-07-01T00-00-00", tempfile.mkdtemp(prefix="qalake-changes-"))
    assert {r["table_name"]: tuple(r)[1:] for r in report.collect()} == {
        "silver_questions": (1, 0, 1, 1), "fact_questions": (1, 0, 1, 1), "silver_answers": (1, 0, 0, 0),
        "fact_answers": (1, 0, 0, 0), "agg_question_acceptance": (1, 0, 0, 0), "agg_daily_activity": (0, 0, 1, 0),
    }


def test_column_profile_of_empty_tables_lists_every_column(spark):
    empty = history.bronze_column_profile(
        spark.createDataFrame([], QUESTION_SNAPSHOTS), spark.createDataFrame([], ANSWER_SNAPSHOTS)).collect()
    assert len(empty) == len(QUESTION_SNAPSHOTS) + 8 + len(ANSWER_SNAPSHOTS) + 3
    assert {tuple(r)[2:] for r in empty} == {(0, 0, 0)}
