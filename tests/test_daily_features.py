"""Labels, daily features and diagnostics against pandas on one made-up series."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from marketsignals.functions.indicators import semantic_indicator_columns
from marketsignals.operators import events as E
from marketsignals.operators import evaluation as EV
from marketsignals.plans import features as FT
from marketsignals.plans import study as ST

N = 260


@pytest.fixture(scope="module")
def panel():
    rng = np.random.default_rng(11)
    walk = lambda start, sd: start * np.exp(np.cumsum(rng.normal(0, sd, N)))
    p = pd.DataFrame({"series_id": "s", "ts": [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(N)],
                      "btc_price": walk(4e4, .03), "btc_volume": walk(2e10, .2), "eth_price": walk(2e3, .04),
                      "eth_volume": walk(1e10, .2),
                      "fees": walk(1e7, .2), "stablecoins_supply": walk(1e11, .01), "defi_tvl": walk(5e10, .05),
                      "market_cap": walk(1e12, .03),
                      "volume": walk(6e10, .2), "fng_value": rng.integers(5, 95, N)})
    p.loc[100, "volume"] *= 1e6
    p.loc[200, "volume"] *= 1e6
    return p


@pytest.fixture(scope="module")
def table(spark, panel):
    return spark.createDataFrame(panel)


@pytest.fixture(scope="module")
def expected(panel):
    """All flags, scores and labels, computed with pandas."""
    d = panel.copy()
    for name, (measure, tail, q) in {"btc_crash": ("btc_price", "low", .05), "btc_pump": ("btc_price", "high", .95),
                                     "eth_crash": ("eth_price", "low", .05),
                                     "eth_pump": ("eth_price", "high", .95), "tvl_drop": ("defi_tvl", "low", .05),
                                     "tvl_pump": ("defi_tvl", "high", .95),
                                     "fees_spike": ("fees", "high", .95)}.items():
        change = d[measure].pct_change()
        d[name] = (change < change.quantile(q) if tail == "low" else change > change.quantile(q)).astype(int)
    for name in ("volume", "btc_volume", "eth_volume"):
        v = np.log(d[name] + 1)
        d[f"{name}_spike"] = ((v - v.mean()) / v.std() > 3).astype(int)
    d["extreme_fear"], d["extreme_greed"] = (d.fng_value < 20).astype(int), (d.fng_value > 80).astype(int)
    d["panic_score"] = d[["btc_crash", "eth_crash"]].max(axis=1) + d.volume_spike + d.extreme_fear
    d["stress_score"] = d.tvl_drop + d.fees_spike
    d["is_panic_day"], d["is_defi_stress_day"] = (d.panic_score >= 2).astype(int), (d.stress_score >= 2).astype(int)
    d["is_pure_stress_day"] = ((d.stress_score >= 2) & (d.panic_score < 2)).astype(int)
    return d


def test_flags_scores_and_labels(table, expected):
    got = E.label_events(table).toPandas().sort_values("ts").reset_index(drop=True)
    for name in ("btc_crash", "btc_pump", "eth_crash", "eth_pump", "tvl_drop", "tvl_pump", "fees_spike", "volume_spike",
                 "btc_volume_spike",
                 "eth_volume_spike", "extreme_fear", "extreme_greed", "panic_score", "stress_score", "is_panic_day",
                 "is_defi_stress_day", "is_pure_stress_day"):
        assert got[name].tolist() == expected[name].tolist(), name
    assert expected.volume_spike.sum() == 2 and expected.is_panic_day.sum() > 0
    assert got.target.tolist()[:-1] == expected.is_pure_stress_day.tolist()[1:] and pd.isna(got.target.iloc[-1])


def test_event_summaries(spark):
    days = [(3, 0), (0, 2), (2, 2), (1, 1), (2, 0), (0, 2)]
    names = ["btc_crash", "eth_crash", "volume_spike", "extreme_fear", "tvl_drop", "fees_spike"]
    rows = [("s", dt.date(2024, 1, 1 + i), p, s, int(p >= 2), int(s >= 2), int(s >= 2 and p < 2), i % 2,
             *[0] * 6) for i, (p, s) in enumerate(days)]
    df = spark.createDataFrame(rows,
                               "series_id string, ts date, panic_score int, stress_score int, is_panic_day int, is_defi_stress_day int, "
                                     "is_pure_stress_day int, panic_in_next_days int, " + ", ".join(f"{n} int" for n in names))
    first = {(r.kind, r["rank"]): r.ts.day for r in E.first_event_days(df, k=2).collect()}
    assert first == {("panic", 1): 1, ("panic", 2): 3, ("stress", 1): 2, ("stress", 2): 3}
    assert [r.ts.day for r in E.shared_event_days(df).collect()] == [3]
    o = E.overlap_summary(df).first()
    assert (o.panic_days, o.stress_days, o.shared_days) == (3, 3, 1) and abs(o.overlap_pct - 100 / 3) < 1e-9
    c = E.contingency_table(df).first()
    assert (c.n00, c.n01, c.n10, c.n11) == (3, 1, 0, 2)


def test_all_daily_features(table, panel):
    d, got = panel, FT.daily_features(E.label_events(table)).toPandas().sort_values("ts").reset_index(drop=True)
    ma = lambda c, k: d[c].rolling(k).mean()
    btc, eth = d.btc_price.pct_change(), d.eth_price.pct_change()
    want = {"btc_return_1d": btc.shift(1), "btc_return_3d": btc.shift(4), "btc_return_7d": btc.shift(8),
            "eth_return_1d": eth.shift(1), "eth_return_3d": eth.shift(4), "eth_return_7d": eth.shift(8),
            "btc_price_momentum_signal": ma("btc_price", 7) / ma("btc_price", 30),
            "eth_price_momentum_signal": ma("eth_price", 7) / ma("eth_price", 30),
            "btc_volume_momentum_signal": ma("btc_volume", 7) / ma("btc_volume", 30),
            "eth_volume_momentum_signal": ma("eth_volume", 7) / ma("eth_volume", 30),
            "tvl_momentum_signal": ma("defi_tvl", 30) / ma("defi_tvl", 90), "fees_ma_7d": ma("fees", 7),
            "volume_spike_signal": d.volume / ma("volume", 30), "fees_spike_signal": d.fees / ma("fees", 30),
            "fng_value": d.fng_value,
            "tvl_change_1d": d.defi_tvl.pct_change(), "tvl_change_7d": d.defi_tvl.pct_change(7),
            "tvl_change_30d": d.defi_tvl.pct_change(30),
            "SentimentMomentum_7d": d.fng_value.diff(7), "Capital_Efficiency": d.volume / d.defi_tvl,
            "MarketConcentration_Proxy": d.btc_price * got.btc_circulating_supply / d.market_cap}
    for name in ("volume", "btc_volume", "eth_volume"):
        want |= {f"{name}_change_{k}d": d[name].pct_change(k) for k in (1, 7)}
    for name in ("btc", "eth"):
        want |= {f"{name}_volatility_{k}d": want[f"{name}_return_1d"].rolling(k).std() for k in (7, 30)}
    want["sem_eth_volatility_30d"] = want["eth_volatility_30d"]
    want["LiquidationPressureIndex"] = want["eth_volatility_30d"] * (100 - d.fng_value)
    assert set(want) == {*FT.BASE_FEATURES, *FT.SEMANTIC_FEATURES}
    for name, values in want.items():
        np.testing.assert_allclose(got[name].astype(float), values.astype(float), rtol=1e-7, atol=1e-9, err_msg=name)


def test_feature_table_rows_balance_and_diagnostics(spark, table, panel, tmp_path):
    kept = FT.daily_feature_table(ST.stress_study(table))
    kept.write.parquet(str(tmp_path / "features"))
    kept = spark.read.parquet(str(tmp_path / "features"))
    assert kept.count() == N - 90
    assert FT.select_feature_set(kept, True).columns == ["series_id", "ts", *FT.BASE_FEATURES, *FT.SEMANTIC_FEATURES,
                                                         "target"]
    rows = {r.split: r for r in FT.class_balance(kept).collect()}
    y = [r.target for r in kept.orderBy("ts").collect()]
    cut = int((N - 90) * .8)
    assert (rows["train"].n_rows, rows["train"].n_pos, rows["test"].n_pos) == (cut, sum(y[:cut]), sum(y[cut:]))
    d = ST.market_diagnostics(table).toPandas().sort_values("ts").reset_index(drop=True)
    np.testing.assert_allclose(d.log_volume, np.log(panel.volume))
    np.testing.assert_allclose(d.tvl_to_mcap, panel.defi_tvl / panel.market_cap)
    np.testing.assert_allclose(d.fees_to_tvl, panel.fees / panel.defi_tvl)
    np.testing.assert_allclose(d.stable_growth_30, panel.stablecoins_supply.pct_change(30) * 100)


def test_market_structure_indicators(spark):
    x = {"altcoin_volume_24h": 4e10, "total_volume_24h": 1e11, "total_market_cap": 2e12, "altcoin_market_cap": 8e11,
         "btc_dominance": 55.0,
         "active_exchanges": 300.0, "active_market_pairs": 9000.0, "active_cryptocurrencies": 2000.0, "value": 30.0,
         "vol_std_12": 2e9, "vol_mean_12": 9e10, "alt_std_12": 1e9}
    r = spark.createDataFrame([x]).select(*[c.alias(k) for k, c in semantic_indicator_columns().items()]).first()
    vr, vc, pt = .4, .05, 9000 / 2001
    want = {"LCR": vr ** 2 * np.exp(-3), "MDP": vc * pt ** .5, "SVA": .4 * 2 / 90, "PCI": np.log(2001) * pt,
            "DAR": vr * .45, "ILFI": .5 * vr,
            "CME": np.log(301) * (1 - vr ** 2), "LV": (vc + .05) / 2}
    assert r.asDict() == pytest.approx(want, rel=1e-6)


def test_leaderboard_and_holdout_report(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(i, "r", "s", m, "baseline", t, h, float(h), h + e) for i,
            (m, e, h) in enumerate((m, e, h) for m, e in (("rf", .5), ("gru", .1)) for h in (1, 2, 3))]
    board = EV.model_leaderboard(spark.createDataFrame(rows,
                                                       "forecast_id long, run_id string, series_id string, model string, feature_set string, "
                                                             "origin_ts timestamp, horizon int, y double, yhat double")).collect()
    assert {(r.model, r["rank"], round(r.mae, 9)) for r in board} == {("gru", 1, .1), ("rf", 2, .5)}
    scores = [("a", "validation", 1, .6), ("a", "validation", 0, .4), ("a", "test", 1, .5), ("a", "test", 0, .7),
              ("b", "validation", 0, .9)]
    report = {(r.split, r.cls): r for r in EV.holdout_threshold_report(
        spark.createDataFrame(scores, "feature_set string, split string, label int, score double")).collect()}
    assert {r.threshold for r in report.values()} == {.6} and {r.feature_set for r in report.values()} == {"a"}
    assert report["validation", "1"].f1 == 1 and report["test", "accuracy"].f1 == 0 and report["test", "1"].support == 1
