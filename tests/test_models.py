"""Difficulty model and knowledge tracing against brute-force versions and made-up data with known answers."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from edulake.plans import calibration as K
from edulake.plans import tracing as TR


def _numpy_fit(cells, iterations, prior_var=K.PRIOR_VAR):
    users = sorted({c[0] for c in cells})
    qs = sorted({c[1] for c in cells})
    theta = {u: 0.0 for u in users}
    b = {q: 0.0 for q in qs}
    clip = lambda x: max(-K.MAX_STEP, min(K.MAX_STEP, x))
    for _ in range(iterations):
        g = {u: 0.0 for u in users}
        h = {u: 0.0 for u in users}
        for u, q, n, k in cells:
            p = 1 / (1 + math.exp(b[q] - theta[u]))
            g[u] += k - n * p
            h[u] += n * p * (1 - p)
        theta = {u: theta[u] + clip((g[u] - theta[u] / prior_var) / (h[u] + 1 / prior_var)) for u in users}
        g = {q: 0.0 for q in qs}
        h = {q: 0.0 for q in qs}
        for u, q, n, k in cells:
            p = 1 / (1 + math.exp(b[q] - theta[u]))
            g[q] += n * p - k
            h[q] += n * p * (1 - p)
        b = {q: b[q] + clip((g[q] - b[q] / prior_var) / (h[q] + 1 / prior_var)) for q in qs}
        mean = sum(b.values()) / len(b)
        b = {q: v - mean for q, v in b.items()}
    return theta, b


def _rasch_cells(n_users=60, n_questions=25, seed=7):
    # Made-up answers drawn from a Rasch model with known parameters.
    rng = random.Random(seed)
    theta = {u: rng.gauss(0, 1) for u in range(n_users)}
    b = {q: rng.gauss(0, 1) for q in range(n_questions)}
    cells = []
    for u in theta:
        for q in b:
            n = 3
            p = 1 / (1 + math.exp(b[q] - theta[u]))
            k = sum(rng.random() < p for _ in range(n))
            cells.append((u, q, n, k))
    return cells, theta, b


def test_fit_equals_brute_force(spark):
    cells, _, _ = _rasch_cells(20, 8)
    df = spark.createDataFrame([(u, q, "w", n, k) for u, q, n, k in cells],
                               "userid bigint, questionid int, dn string, n long, k long")
    theta, diff = K.fit(df, iterations=4)
    want_t, want_b = _numpy_fit(cells, 4)
    for r in theta.collect():
        assert r.theta == pytest.approx(want_t[r.userid], abs=1e-9)
    for r in diff.collect():
        assert r.b == pytest.approx(want_b[r.questionid], abs=1e-9)


def test_fit_recovers_known_difficulties_and_predicts_held_out(spark):
    cells, true_theta, true_b = _rasch_cells()
    df = spark.createDataFrame([(u, q, "w", n, k) for u, q, n, k in cells],
                               "userid bigint, questionid int, dn string, n long, k long")
    held = F.pmod(F.xxhash64("userid", "questionid"), F.lit(5)) == 0
    theta, diff = K.fit(df.where(~held), iterations=10)
    est = {r.questionid: r.b for r in diff.collect()}
    qs = sorted(est)
    assert np.corrcoef([est[q] for q in qs], [true_b[q] for q in qs])[0, 1] > 0.9
    pred = K.predict(df.where(held), theta, diff).where("p IS NOT NULL").collect()
    hits = sum(r.k if r.p >= 0.5 else r.n - r.k for r in pred)
    total = sum(r.n for r in pred)
    base = max(sum(r.k for r in pred), total - sum(r.k for r in pred))
    assert hits > base


def _bkt_brute(seq, p_init=TR.P_INIT, l=TR.P_LEARN, s=TR.P_SLIP, g=TR.P_GUESS):
    p = p_init
    for right in seq:
        post = p * (1 - s) / (p * (1 - s) + (1 - p) * g) if right else p * s / (p * s + (1 - p) * (1 - g))
        p = post + (1 - post) * l
    return p


def test_tracing_equals_sequential_update(spark):
    rng = random.Random(3)
    rows, seqs = [], {}
    start = dt.datetime(2026, 3, 2, 8, 0, 0)
    for key in range(6):
        n = [1, 2, 5, 40, 300, 7][key]
        seq = []
        for i in range(n):
            right = rng.random() < 0.7
            seq.append(right)
            # Made-up answers spread over minutes and days, several per minute.
            t = start + dt.timedelta(seconds=i * 37 + key)
            rows.append((key, 1, 1, "1" if right else "0", t.strftime("%Y-%m-%d %H:%M"), t.strftime("%Y-%m-%d"),
                         (t, i)))
        seqs[key] = seq
    df = spark.createDataFrame(rows, "userid bigint, courseid int, pointid int, istrue string, minute string, "
                                     "day string, order struct<t: timestamp, i: int>")
    got = {r.userid: (r.answers, r.p_mastery) for r in TR.trace_rows(df.orderBy(F.rand(5))).collect()}
    for key, seq in seqs.items():
        assert got[key][0] == len(seq)
        assert got[key][1] == pytest.approx(_bkt_brute(seq), rel=1e-9)


def test_tracing_on_topic(spark, small_dir):
    out = TR.point_mastery_tracing(spark, small_dir)
    assert out.where("p_mastery < 0 OR p_mastery > 1").count() == 0
    assert out.count() > 0


def test_answers_are_dealt_to_learners_once(spark, monkeypatch):
    rows = [(u, q, "a" if u % 2 else "b", 2, (u + q) % 3) for u in range(40) for q in range(10)]  # made-up answers
    cells = spark.createDataFrame(rows, "userid bigint, questionid int, dn string, n bigint, k bigint")
    plans, checkpoint = [], type(cells).checkpoint

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(type(cells), "checkpoint", watched)
    K.fit(cells, iterations=2)
    assert sum("Exchange hashpartitioning(userid" in plan for plan in plans) == 1
