"""Table-level checks of jobs that have no reference SQL: exact round trips and brute force."""

from __future__ import annotations

import html
import json
import unicodedata
from collections import defaultdict

import pytest
from datetime import timezone

from qalake import jobs
from qalake.plans.silver_sql import SILVER_QUESTIONS_SQL
from tests.oracle import duck


@pytest.mark.parametrize("dataset", ["sf01", "sf1"])
def test_extracted_records_round_trip_page_items(spark, request, dataset):
    sf01 = request.getfixturevalue(dataset)
    pages = duck(sf01).execute("SELECT page_id, endpoint, fetched_at, status, body FROM api_pages").fetchall()
    for endpoint in ("questions", "answers"):
        landed = {}
        for page_id, ep, fetched_at, status, body in pages:
            if ep != endpoint or status != 200:
                continue
            try:
                parsed = json.loads(body)
            except json.JSONDecodeError:
                continue
            if not isinstance(parsed, dict):
                continue
            name = f"{endpoint}_{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H-%M-%S}.json"
            owner = landed.get(name)
            if owner is None or (fetched_at, page_id) > owner[0]:
                landed[name] = ((fetched_at, page_id), parsed.get("items") or [])
        expected = sorted(
            (name, i, json.dumps(item, sort_keys=True))
            for name, (_, items) in landed.items() for i, item in enumerate(items)
        )
        df = getattr(jobs, f"extract_{endpoint}_snapshot")(spark, sf01)
        got = sorted((r["snapshot"], r["position"], json.dumps(json.loads(r["record"]), sort_keys=True))
                     for r in df.collect())
        assert got == expected


def test_clean_titles_match_python(spark, sf01):
    titles = duck(sf01).execute(f"SELECT question_id, title FROM ({SILVER_QUESTIONS_SQL})").fetchall()
    expected = {}
    for qid, title in titles:
        clean = None if title is None else " ".join(unicodedata.normalize("NFC", html.unescape(title)).split())
        expected[qid] = (clean, None if clean is None else clean != title, None if clean is None else len(clean))
    got = {r["question_id"]: (r["clean_title"], r["changed"], r["length"])
           for r in jobs.clean_titles(spark, sf01).collect()}
    for qid, (clean, changed, length) in expected.items():
        assert got[qid][0] == clean and got[qid][2] == length
        if clean is not None:
            assert got[qid][1] == changed


def test_normalized_tag_counts_match_python(spark, sf01):
    rows = duck(sf01).execute(f"SELECT question_id, tags FROM ({SILVER_QUESTIONS_SQL})").fetchall()
    questions, variants = defaultdict(set), defaultdict(set)
    for qid, tags in rows:
        for raw in tags or []:
            if raw is None:
                continue
            norm = unicodedata.normalize("NFC", raw.strip().lower())
            if norm:
                questions[norm].add(qid)
                variants[norm].add(raw)
    expected = {t: (len(questions[t]), len(variants[t])) for t in questions}
    got = {r["tag"]: (r["questions"], r["variants"]) for r in jobs.normalized_tag_counts(spark, sf01).collect()}
    assert got == expected
