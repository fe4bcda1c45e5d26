"""Classifier, oversampling, stored bundles and recurrent networks."""

import datetime as dt
import tracemalloc

import numpy as np
import pytest

from marketsignals.models import boosting as B
from marketsignals.plans import classifier_jobs as CJ
from marketsignals.plans.features import BASE_FEATURES
from marketsignals.sources.snapshots import MEASURE_COLUMNS, restated_metrics

FEATURES = ["x", "y"]


@pytest.fixture(scope="module")
def planted(spark):
    """Two series in which x above 1 causes the label."""
    rng = np.random.default_rng(5)
    rows = [(s, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(x), float(y), int(x > 1)) for s in "ab" for i,
            (x, y) in enumerate(rng.normal(size=(120, 2)))]
    return spark.createDataFrame(rows + [("lone", dt.date(2024, 1, i), float(i), 0.0, int(i == 1)) for i in range(1,
                                                                                                                  6)],
                                 "series_id string, ts date, x double, y double, target int")


def test_oversampling_balances_and_interpolates(planted):
    rows = B.oversample_minority(planted, FEATURES, k=5).collect()
    for s in "ab":
        own = [r for r in rows if r.series_id == s]
        assert sum(r.target for r in own) * 2 == len(own)
        minority = np.array([(r.x, r.y) for r in own if r.target and not r.synthetic])
        for r in own:
            if r.synthetic:
                p = np.array([r.x, r.y])
                ends = minority[:, None] - p, minority[None] - p
                on = np.abs(np.linalg.norm(ends[0], axis=2) + np.linalg.norm(ends[1],
                                                                             axis=2) - np.linalg.norm(minority[:,
                                                                                                               None] - minority[None], axis=2))
                assert on.min() < 1e-9
    assert not any(r.synthetic for r in rows if r.series_id == "lone")  # one minority row has no neighbour


def test_weights_follow_the_class_ratio(planted):
    rows = B.with_class_weight(planted.filter("series_id = 'lone'"), "target").collect()
    assert {(r.target, r.weight) for r in rows} == {(1, 4.0), (0, 1.0)}


def test_classifier_learns_and_survives_storage(spark, planted, tmp_path, monkeypatch):
    monkeypatch.setitem(CJ.FEATURE_SETS, "base", FEATURES)
    model = B.fit_stress_classifier(planted.filter("series_id = 'a'"), FEATURES, {"n_estimators": 5, "max_depth": 2},
                                    partitions=1)
    held = planted.filter("series_id = 'b'")
    found = B.score_classifier(model, held, FEATURES, keep=("ts", "target")).collect()
    assert np.mean([r.prediction == r.target for r in found]) > 0.95 and all(0 <= r.probability <= 1 for r in found)
    params = spark.createDataFrame([("baseline", "xgb", (5, 2))],
                                   "feature_set string, model string, params struct<n_estimators:int,max_depth:int>")
    CJ.save_classifier(spark, str(tmp_path / "b"), params, {"base": model}, {"base": 0.3})
    loaded, features, threshold = CJ.load_classifier(spark, str(tmp_path / "b"), "base")
    again = {r.ts: r for r in B.score_classifier(loaded, held, features, threshold).collect()}
    assert threshold == 0.3 and all(again[r.ts].probability == r.probability and again[r.ts].prediction == int(r.probability >= 0.3) for r in found)
    model.write().save(str(tmp_path / "m"))
    assert B.split_counts(str(tmp_path / "m"), spark, FEATURES).first().feature == "x"


def test_search_reports_what_it_fitted(planted, monkeypatch):
    monkeypatch.setattr(B, "BOOST_GRID", {**B.BOOST_GRID, "n_estimators": [2, 3], "max_depth": [1, 2]})
    monkeypatch.setattr(B, "sample_grid", lambda n,
                        seed: [{k: v[i % len(v)] for k, v in B.BOOST_GRID.items()} for i in range(n)])
    trials, model, best = B.tune_classifier(planted.filter("series_id < 'c'"), FEATURES, n_iter=2, folds=2,
                                            partitions=1)
    rows = trials.collect()
    assert [r.n_estimators for r in rows] == [2, 3] and model.getNumTrees == best["n_estimators"]
    assert max(r.objective for r in rows) > 0.9


def test_restated_metrics_match_pandas(spark):
    import pandas as pd
    rng, n = np.random.default_rng(8), 60
    d = pd.DataFrame({c: rng.uniform(1, 9, n) for c in MEASURE_COLUMNS})
    d["active_market_pairs"] = d["active_market_pairs"].astype(int)
    d["series_id"], d["ts"] = "s", pd.date_range("2024-01-01", periods=n, freq="h")
    d.loc[20, "total_volume_24h"], d.loc[30:45, "total_volume_24h"] = np.inf, 5.0
    got = restated_metrics(spark.createDataFrame(d)).toPandas().sort_values("ts").reset_index(drop=True)
    v = d.total_volume_24h.replace(np.inf, np.nan)
    want = {"log_total_volume_24h": np.log(v + 1), "log_market_pairs": np.log(d.active_market_pairs + 1.0),
            "vol_mean_24": v.rolling(24).mean(),
            "vol_std_12": v.rolling(12).std(), "alt_std_12": d.altcoin_volume_24h.rolling(12)
            .std(), "btc_dominance": d.btc_dominance}
    for name, values in want.items():
        np.testing.assert_allclose(got[name].astype(float), values, rtol=1e-9, atol=1e-6, err_msg=name)
    assert got.zscore_12[41:46].isna().all() and np.isinf(got.total_volume_24h[20])
    np.testing.assert_allclose(got.zscore_12[59], (v[59] - v[48:60].mean()) / v[48:60].std())


def test_balanced_rows_keep_all_features(spark, small_dir):
    rows = CJ.oversample_minority(spark, small_dir)
    assert rows.columns == ["series_id", "synthetic", "target", *BASE_FEATURES]
    counts = rows.groupBy("series_id").pivot("target", [0, 1]).count().collect()
    minority = {r.series_id: r.n for r in rows.filter("target = 1 and not synthetic").groupBy("series_id").count()
                .withColumnRenamed("count", "n").collect()}
    assert all(r["0"] == r["1"] for r in counts if minority.get(r.series_id, 0) > 1)
    assert rows.filter(" or ".join(f"`{c}` is null" for c in BASE_FEATURES)).count() == 0


def test_jobs_share_one_classifier(spark, small_dir, tmp_path, monkeypatch):
    fitted, fit = [], B.fit_stress_classifier

    def counted(*args, **kwargs):
        fitted.append(args[2])
        return fit(*args, **kwargs)

    monkeypatch.setattr(B, "fit_stress_classifier", counted)
    monkeypatch.setattr(CJ, "checkpoint_root", lambda spark: str(tmp_path))  # no models of earlier runs
    monkeypatch.setattr(CJ, "xgb_params", lambda *args: {"n_estimators": 4, "max_depth": 3, "learning_rate": 0.3})
    table = CJ.split_table(spark, small_dir)
    scores = {(r.series_id, r.ts): r for r in CJ.score_classifier(spark, small_dir).collect()}
    assert len(scores) == table.count() and all(r.prediction == int(r.probability > 0.5) for r in scores.values())
    held = CJ.fit_stress_classifier(spark, small_dir).collect()
    assert len(held) == table.filter("split = 'test'").count()
    assert all(r.probability == scores[r.series_id, r.ts].probability for r in held)
    ranked = CJ.feature_importance(spark, small_dir).collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1)) and {r.feature for r in ranked} <= set(CJ.FEATURE_SETS["semantic"])
    outlook = CJ.stress_outlook(spark, small_dir).collect()
    assert outlook and all(0 <= r.probability <= 1 and r.prediction in (0, 1) for r in outlook)
    assert not {(r.series_id, r.ts) for r in outlook} & set(scores)  # the newest day has no label yet
    assert len(fitted) == 1
    # Other training rows get a model of their own.
    CJ.stress_classifier(spark, small_dir, table.withColumn("target", 1 - table.target))
    assert len(fitted) == 2


def test_calm_validation_days_set_no_alarm_threshold(planted, monkeypatch):
    monkeypatch.setitem(CJ.FEATURE_SETS, "base", FEATURES)
    model = B.fit_stress_classifier(planted.filter("series_id = 'a'"), FEATURES, {"n_estimators": 3, "max_depth": 2}, partitions=1)
    held = planted.filter("series_id = 'b'").selectExpr("*", "'validation' as split")
    assert CJ._thresholded(model, held.filter("target = 0"), "base")[1] == 0.5
    scores, threshold = CJ._thresholded(model, held, "base")
    assert threshold == min(r.score for r in scores.collect() if r.score >= threshold)
    assert {r.label for r in scores.collect() if r.score >= threshold} == {1}


def test_a_fit_of_many_rows_is_spread_over_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [CJ.fit_partitions(spark, n) for n in (0, 500, 40_000, 10 ** 9)] == [1, 1, min(2, cores), cores]
