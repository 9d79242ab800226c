"""Threshold rules and ranking metrics against hand-worked cases and brute force."""

import math
import random
import re

import numpy as np
import pytest

from ledgerlens.operators import evaluation as ev

G3 = ([0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.2], [1, 1, 1, 0, 1, 0, 0, 0])
G4 = ([round(0.95 - 0.05 * i, 2) for i in range(12)], [1, 1, 1, 1, 1, 1, 1, 0, 0, 1, 0, 0])


def _df(spark, scores, labels):
    return spark.createDataFrame([(float(s), int(l)) for s, l in zip(scores, labels)], "score double, label int")


@pytest.mark.parametrize("case,ap,auc,best,target,kind,conf", [
    (G3, 0.95, 0.96875, (286, 0.400400, 0.888889, 1.0), (0.6, 1.0), "f1", (3, 1, 0, 4)),
    (G4, 0.975, 0.9375, (364, 0.600400, 0.933333, 0.875), (0.5, 1.0), "precision_target", (2, 2, 0, 8)),
])
def test_hand_worked_reports(spark, case, ap, auc, best, target, kind, conf):
    df = _df(spark, *case)
    areas = ev.ranking_areas(df)
    assert math.isclose(areas["pr_auc"], ap, abs_tol=1e-9) and math.isclose(areas["roc_auc"], auc, abs_tol=1e-9)
    b = ev.best_f1(df)
    assert (b["step"], round(b["threshold"], 6), round(b["f1"], 6), b["recall"]) == best
    pts = ev.pr_curve_points(df)
    t = ev.precision_target(pts, sum(case[1]), 0.75)
    assert (round(t["threshold"], 6), t["recall"]) == target
    r = ev.detection_report(df)
    assert r["threshold_type"] == kind and (r["tn"], r["fp"], r["fn"], r["tp"]) == conf


def _random_case(seed, n=400):
    rng = random.Random(seed)
    scores = [round(rng.uniform(0, 10), 1) for _ in range(n)]
    labels = [1 if rng.random() < 0.1 + s / 40 else rng.choice([0, 0, 2]) for s in scores]
    return scores, labels


def test_sweep_matches_brute_force(spark):
    scores, labels = _random_case(3)
    rows = ev.sweep_table(_df(spark, scores, labels))
    s, pos = np.array(scores), np.array(labels) == 1
    lo, hi = s.min(), s.max()
    for step, thr, tp, fp, fn, f1 in rows:
        expect = hi if step == 999 else lo + step * ((hi - lo) / 999)
        assert thr == expect
        pred = s >= thr
        assert (tp, fp, fn) == (int((pred & pos).sum()), int((pred & ~pos).sum()), int((~pred & pos).sum()))


def test_curve_and_areas_match_brute_force_with_many_buckets(spark):
    scores, labels = _random_case(5)
    df = _df(spark, scores, labels)
    pts = {r["threshold"]: (r["tp"], r["fp"]) for r in ev.pr_curve_points(df, n_buckets=7).collect()}
    s, pos = np.array(scores), np.array(labels) == 1
    for t in sorted(set(scores)):
        assert pts[t] == (int(((s >= t) & pos).sum()), int(((s >= t) & ~pos).sum()))
    P, N = pos.sum(), (~pos).sum()
    pairs = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in s[pos] for b in s[~pos]) / (P * N)
    ap = np.mean([((s >= v) & pos).sum() / (s >= v).sum() for v in s[pos]])
    areas = ev.ranking_areas(df)
    assert math.isclose(areas["roc_auc"], pairs, abs_tol=1e-12)
    assert math.isclose(areas["pr_auc"], ap, abs_tol=1e-12)
    approx = ev.approx_ranking_areas(df)
    assert abs(approx["roc_auc"] - pairs) <= 0.005 and abs(approx["pr_auc"] - ap) <= 0.005


def test_no_positive_labels(spark):
    df = _df(spark, [0.1, 0.2, 0.3], [0, 0, 0])
    b = ev.best_f1(df)
    assert b["step"] is None and b["threshold"] == 0.0 and b["f1"] == 0.0 and b["recall"] == 0.0
    areas = ev.ranking_areas(df)
    assert areas["pr_auc"] is None and areas["roc_auc"] is None
    assert ev.detection_report(df)["fp"] == 3


def test_flag_counts_equality(spark):
    df = _df(spark, [1.0, 2.0, 3.0], [0, 1, 1])
    assert [r["predicted_anomaly"] for r in ev.flag_anomalies(df, 2.0).orderBy("score").collect()] == [0, 1, 1]
    c = ev.confusion_matrix(df, 2.0).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (1, 0, 0, 2)


def test_approximate_areas_are_null_without_both_classes(spark):
    only_pos = ev.approx_ranking_areas(_df(spark, [0.1, 0.5, 0.9], [1, 1, 1]))
    only_neg = ev.approx_ranking_areas(_df(spark, [0.1, 0.5, 0.9], [0, 0, 0]))
    assert only_pos == {"roc_auc": None, "pr_auc": None} and only_neg == {"roc_auc": None, "pr_auc": None}


def test_sweep_with_equal_scores_and_negative_range(spark):
    rows = ev.sweep_table(_df(spark, [2.5] * 5, [1, 0, 1, 0, 0]))
    assert len(rows) == 1000 and all(r[1] == 2.5 and (r[2], r[3], r[4]) == (2, 3, 0) for r in rows)
    rng = np.random.default_rng(11)
    scores = list(np.round(rng.normal(-50, 400, 300), 2)) + [-1e6, 1e6]
    labels = list(rng.integers(0, 2, 302))
    got = ev.sweep_table(_df(spark, scores, labels))
    s, pos = np.array(scores), np.array(labels) == 1
    for step, thr, tp, fp, fn, f1 in got:
        pred = s >= thr
        assert (tp, fp) == (int((pred & pos).sum()), int((pred & ~pos).sum()))


@pytest.mark.parametrize("tied", [2_000, 20_000])
def test_approximate_areas_with_many_tied_scores(spark, tied):
    rng = random.Random(tied)
    scores = [100.0 + i for i in range(100)] + [50.0] * tied + [round(rng.uniform(0, 60), 3) for _ in range(9_000)]
    labels = [1] * 100 + [int(rng.random() < 0.05) for _ in range(tied + 9_000)]
    df = _df(spark, scores, labels)
    exact, near = ev.ranking_areas(df), ev.approx_ranking_areas(df)
    assert abs(exact["pr_auc"] - near["pr_auc"]) < 0.005 and abs(exact["roc_auc"] - near["roc_auc"]) < 0.005


def test_curve_of_an_empty_table(spark):
    empty = _df(spark, [], [])
    assert ev.pr_curve(empty).count() == 0
    assert ev.approx_ranking_areas(empty) == {"roc_auc": None, "pr_auc": None}


def test_distinct_scores_are_gathered_once(spark, monkeypatch):
    df = spark.createDataFrame([(i % 50 / 50, int(i % 7 == 0)) for i in range(300)], "score double, label int")
    collected, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda d: collected.append(d._jdf.queryExecution().analyzed().toString()) or collect(d))
    points = ev.pr_curve_points(df, n_buckets=4)
    assert collected and not any(re.search(r"Aggregate \[bucket#\d+, score#\d+", plan) for plan in collected)
    assert len(points.collect()) == 50
