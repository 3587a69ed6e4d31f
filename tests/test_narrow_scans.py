"""Queries that need a few columns of the latest versions read no more than those from the snapshots."""

from __future__ import annotations

import re

import pytest

from qalake import jobs

WIDE = {"title", "link", "tags", "owner", "content_license"}


@pytest.mark.parametrize("name", ["busiest_days", "best_acceptance_days", "rolling_7day_activity", "activity_rollup",
                                  "orphan_answers", "time_to_first_answer", "dq_silver_questions_report",
                                  "first_answer_latency_quantiles"])
def test_scans_leave_out_wide_columns(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read
    for schema in read:
        assert not WIDE & {field.split(":")[0] for field in schema.split(",")}
