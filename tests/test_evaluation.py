"""Evaluation and trial analytics against plain-Python definitions."""

import math
import random

import duckdb
import pandas as pd
import pytest

from conftest import close
from marketsignals.operators import evaluation as EV


def score_frame(spark, scores, labels, run="r", fs="base"):
    rows = [(run, fs, f"d{i}", int(y), float(s)) for i, (s, y) in enumerate(zip(scores, labels))]
    return spark.createDataFrame(rows, "run_id string, feature_set string, day string, label int, score double")


def test_known_curve(spark):
    df = score_frame(spark, [0.9, 0.9, 0.5, 0.1], [0, 1, 1, 0])
    assert close(EV.roc_auc(df).first().auc, 0.625)
    assert close(EV.pr_auc(df).first().pr_auc, 2 / 3)
    b = EV.best_f1_threshold(df).first()
    assert b.threshold == 0.5 and close(b.f1, 0.8)


def test_one_class_gives_null(spark):
    df = score_frame(spark, [0.2, 0.4], [0, 0])
    assert EV.roc_auc(df).first().auc is None
    assert EV.pr_auc(df).first().pr_auc is None


def brute_auc(s, y):
    pos = [a for a, b in zip(s, y) if b == 1]
    neg = [a for a, b in zip(s, y) if b == 0]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def brute_curve(s, y):
    P = sum(y)
    pts = []
    for t in sorted(set(s), reverse=True):
        tp = sum(1 for a, b in zip(s, y) if a >= t and b == 1)
        fp = sum(1 for a, b in zip(s, y) if a >= t and b == 0)
        pts.append((t, tp / (tp + fp), tp / P))
    return pts


@pytest.mark.parametrize("seed", [1, 2])
def test_random_scores_match_brute_force(spark, seed):
    rng = random.Random(seed)
    s = [round(rng.random(), 2) for _ in range(400)]
    y = [int(rng.random() < 0.2 + 0.5 * v) for v in s]
    df = score_frame(spark, s, y)
    assert close(EV.roc_auc(df).first().auc, brute_auc(s, y))
    pts = brute_curve(s, y)
    area, prev = 0.0, (0.0, 1.0)
    for _, p, r in pts:
        area += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    assert close(EV.pr_auc(df).first().pr_auc, area)
    got = {r.threshold: (r.precision, r.recall) for r in EV.pr_curve(df).collect()}
    assert got.pop(None) == (1.0, 0.0)
    assert all(close(got[t][0], p) and close(got[t][1], r) for t, p, r in pts)
    f1 = [(2 * p * r / (p + r) if p + r else 0.0, t) for t, p, r in pts]
    best = max(f1, key=lambda x: (x[0], -x[1]))
    assert EV.best_f1_threshold(df).first().threshold == best[1]


def test_classification_report(spark):
    df = score_frame(spark, [0.9, 0.8, 0.3, 0.6, 0.1, 0.5], [1, 0, 1, 1, 0, 0])
    rep = {r.cls: r for r in EV.classification_report(df).collect()}
    # Predictions (score > 0.5): 1, 1, 0, 1, 0, 0 -> tp 2, fp 1, fn 1, tn 2.
    assert close(rep["1"].precision, 2 / 3) and close(rep["1"].recall, 2 / 3) and rep["1"].support == 3
    assert close(rep["0"].precision, 2 / 3) and rep["0"].support == 3
    assert close(rep["accuracy"].f1, 4 / 6) and rep["accuracy"].precision is None and rep["accuracy"].support == 6
    rep_t = {r.cls: r for r in EV.classification_report(df, threshold=0.5).collect()}
    assert close(rep_t["1"].precision, 2 / 4)


def test_compare_feature_sets_margin(spark):
    a = score_frame(spark, [0.9, 0.8, 0.3, 0.2], [1, 0, 1, 0], fs="base")
    b = score_frame(spark, [0.9, 0.8, 0.3, 0.2], [1, 1, 0, 0], fs="semantic")
    out = EV.compare_feature_sets(a.unionByName(b)).first()
    assert out.semantic_wins is True and out.semantic_pr_auc > 1.05 * out.base_pr_auc


def test_regression_metrics_match_pandas(spark, odd_dir):
    path = f"{odd_dir}/volume_forecasts.parquet"
    pdf = duckdb.sql(f"SELECT * FROM '{path}'").df()
    pdf = pdf[pdf.y.notna() & pdf.yhat.notna() & ~pdf.yhat.isna()]
    pdf = pdf.drop_duplicates(subset=[c for c in pdf.columns if c != "forecast_id"])
    got = {(r.run_id, r.model): r for r in
           EV.regression_metrics(EV.clean_forecasts(spark.read.parquet(path))).collect()}
    for (run, model), g in pdf.groupby(["run_id", "model"]):
        per = []
        for _, h in g.groupby("horizon"):
            err = h.y - h.yhat
            sst = ((h.y - h.y.mean()) ** 2).sum()
            sse = (err ** 2).sum()
            r2 = 1 - sse / sst if sst > 0 else (1.0 if sse == 0 else 0.0)
            per.append((err.abs().mean(), (err ** 2).mean(), r2))
        r = got[(run, model)]
        assert close(r.mae, sum(p[0] for p in per) / len(per), 1e-9)
        assert close(r.rmse, math.sqrt(sum(p[1] for p in per) / len(per)), 1e-9)
        assert close(r.r2, sum(p[2] for p in per) / len(per), 1e-6)
        assert r.n_rows == len(g)
