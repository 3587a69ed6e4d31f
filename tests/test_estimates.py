"""Approximate, graph and learned queries against brute-force answers on small tables."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from qalake import jobs
from qalake.plans.silver_sql import SILVER_ANSWERS_SQL, SILVER_QUESTIONS_SQL
from tests.oracle import duck


def _silver(tables_dir, sql, cols):
    return duck(tables_dir).execute(f"SELECT {cols} FROM ({sql})").fetchall()


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_heavy_hitters_within_bounds(spark, request, dataset):
    sf01 = request.getfixturevalue(dataset)
    rows = _silver(sf01, SILVER_QUESTIONS_SQL, "tags")
    counts = Counter(t for (tags,) in rows if tags for t in tags if t is not None)
    n = sum(counts.values())
    got = {r["tag"]: r["estimate"] for r in jobs.heavy_hitter_tags_approx(spark, sf01).collect()}
    for tag, c in counts.items():
        if c >= 0.01 * n:
            assert tag in got
        if c < 0.005 * n:
            assert tag not in got
    for tag, est in got.items():
        assert counts[tag] - 0.001 * n <= est <= counts[tag] + 0.001 * n


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    ranks = {}
    ordered = sorted(scores)
    for i, s in enumerate(ordered):
        ranks.setdefault(s, []).append(i + 1)
    avg = {s: sum(r) / len(r) for s, r in ranks.items()}
    return (sum(avg[s] for s in pos) - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_acceptance_classifier_auc(spark, sf01):
    rows = jobs.acceptance_classifier(spark, sf01).collect()
    assert all(r["question_id"] % 5 == 0 for r in rows)
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert _auc([r["probability"] for r in rows], [r["label"] for r in rows]) >= 0.60


def test_accepted_answer_predictor_auc(spark, sf01):
    rows = jobs.accepted_answer_predictor(spark, sf01).collect()
    assert all(r["answer_id"] % 5 == 0 for r in rows)
    assert _auc([r["probability"] for r in rows], [r["label"] for r in rows]) >= 0.75


def _edges(tables_dir):
    sql = f"""
    SELECT q.owner_user_id AS src, a.owner_user_id AS dst, count(*) AS w
    FROM ({SILVER_ANSWERS_SQL}) a JOIN ({SILVER_QUESTIONS_SQL}) q ON a.question_id = q.question_id
    WHERE q.owner_user_id IS NOT NULL AND a.owner_user_id IS NOT NULL AND q.owner_user_id <> a.owner_user_id
    GROUP BY 1, 2"""
    return duck(tables_dir).execute(sql).fetchall()


def test_pagerank_matches_power_iteration(spark, sf001):
    edges = _edges(sf001)
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.0)
        for s, d, w in edges:
            new[idx[d]] += rank[idx[s]] * w / out[s]
        dangling = sum(rank[idx[u]] for u in nodes if out[u] == 0)
        new = 0.15 / n + 0.85 * (new + dangling / n)
        if np.abs(new - rank).sum() < 1e-13:
            rank = new
            break
        rank = new
    got = {r["user_id"]: (r["rank"], r["in_weight"]) for r in jobs.user_interaction_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(v[0] for v in got.values()), 1.0, abs_tol=1e-6)
    for u in nodes:
        assert math.isclose(got[u][0], rank[idx[u]], rel_tol=1e-6, abs_tol=1e-9)
    received = Counter()
    for _, d, w in edges:
        received[d] += w
    assert all(got[u][1] == received[u] for u in nodes)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    return {x: (min(m), len(m)) for m in members.values() for x in m}


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_user_components_match_union_find(spark, request, dataset):
    sf01 = request.getfixturevalue(dataset)
    expected = _components([(s, d) for s, d, _ in _edges(sf01)])
    got = {r["user_id"]: (r["component"], r["size"]) for r in jobs.user_interaction_components(spark, sf01).collect()}
    assert got == expected


def test_tag_components_match_union_find(spark, sf01):
    rows = _silver(sf01, SILVER_QUESTIONS_SQL, "tags")
    pairs, singles = [], set()
    for (tags,) in rows:
        distinct = sorted({t for t in (tags or []) if t is not None})
        singles.update(distinct)
        pairs.extend(itertools.combinations(distinct, 2))
    expected = _components(pairs)
    for t in singles:
        expected.setdefault(t, (t, 1))
    got = {r["tag"]: (r["component"], r["size"]) for r in jobs.tag_graph_components(spark, sf01).collect()}
    assert got == expected


def _rank_ok(values, q, v):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    positions = [i + 1 for i, x in enumerate(ordered) if x == v]
    return bool(positions) and min(abs(p - target) for p in positions) <= slack


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_view_count_quantiles(spark, request, dataset):
    sf01 = request.getfixturevalue(dataset)
    rows = _silver(sf01, SILVER_QUESTIONS_SQL, "question_id, view_count, tags")
    per_tag = defaultdict(list)
    for _, views, tags in rows:
        if views is None:
            continue
        for t in {t for t in (tags or []) if t is not None}:
            per_tag[t].append(views)
    got = jobs.view_count_quantiles_by_tag(spark, sf01).collect()
    assert {r["tag"] for r in got} == set(per_tag)
    for r in got:
        vals = per_tag[r["tag"]]
        assert r["questions"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.9, r["p90"])


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_daily_active_users(spark, request, dataset):
    sf01 = request.getfixturevalue(dataset)
    sql = f"""
    SELECT date, count(DISTINCT owner_user_id) AS users, count(*) AS posts FROM (
      SELECT date, owner_user_id FROM ({SILVER_QUESTIONS_SQL})
      UNION ALL SELECT date, owner_user_id FROM ({SILVER_ANSWERS_SQL})) GROUP BY date"""
    exact = {d: (u, p) for d, u, p in duck(sf01).execute(sql).fetchall()}
    got = jobs.daily_active_users_approx(spark, sf01).collect()
    assert {r["date"] for r in got} == set(exact)
    for r in got:
        users, posts = exact[r["date"]]
        assert r["posts"] == posts
        if users >= 100:
            assert abs(r["users_estimate"] - users) <= 0.05 * users
        else:
            assert abs(r["users_estimate"] - users) <= 5


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_first_answer_latency_quantiles(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    latency = jobs.time_to_first_answer(spark, tables_dir).join(
        jobs.Layers(spark, tables_dir).silver_questions.select("question_id", "date"), "question_id"
    ).collect()
    per_month = defaultdict(list)
    for r in latency:
        per_month[r["date"].replace(day=1)].append(r["seconds"])
    got = jobs.first_answer_latency_quantiles(spark, tables_dir).collect()
    assert {r["month"] for r in got} == set(per_month)
    for r in got:
        vals = per_month[r["month"]]
        assert r["questions"] == len(vals)
        for q, c in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            assert _rank_ok(vals, q, r[c])
