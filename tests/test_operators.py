"""Small cases with known answers, and brute-force comparisons."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import close
from marketsignals.functions import indicators as I
from marketsignals.operators import events as E
from marketsignals.operators import windows as W


def series(spark, values, col="x", start=dt.date(2024, 1, 1), sid="a"):
    rows = [(sid, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"series_id string, ts date, {col} double")


def column(df, name):
    return [r[name] for r in df.orderBy("series_id", "ts").collect()]


def test_pct_change_divides_safely(spark):
    out = W.pct_change(series(spark, [2, 0, 3]), {"c": ("x", 1)})
    assert column(out, "c") == [None, -1.0, None]


def test_full_window_mean(spark):
    out = W.rolling_mean(series(spark, [1, 2, None, 4, 5, 6]), {"x": (2,)})
    assert column(out, "x_ma_2") == [None, 1.5, None, None, 4.5, 5.5]


def test_forward_event_flag_look_ahead(spark):
    flags = [0] * 14
    flags[2] = flags[11] = 1
    df = series(spark, flags, "is_panic_day").withColumn("is_panic_day", F.col("is_panic_day").cast("int"))
    out = W.forward_event_flag(df)
    assert column(out, "panic_in_next_days") == [0, 0, 0, 0, 0, 0, 1, 1, 1, 1, 1, 0, 0, None]


def test_lagged_returns_and_volatility_start_rows(spark):
    prices = [100 + i + (i % 3) for i in range(40)]
    df = series(spark, prices, "btc_price")
    out = W.rolling_volatility(W.lagged_returns(df, "btc"), {"btc": "btc_return_1d"}, (7, 30))
    first = {c: next(i for i, v in enumerate(column(out, c)) if v is not None)
             for c in ("btc_return_1d", "btc_return_3d", "btc_return_7d", "btc_volatility_7d", "btc_volatility_30d")}
    assert first == {"btc_return_1d": 2, "btc_return_3d": 5, "btc_return_7d": 9,
                     "btc_volatility_7d": 8, "btc_volatility_30d": 31}


def test_circulating_supply_schedule(spark):
    days = ["2016-07-08", "2016-07-09", "2020-05-10", "2020-05-11", "2024-04-19", "2024-04-20"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.to_date("d").alias("ts"))
    got = [r[0] for r in df.select(I.circulating_supply("ts")).collect()]
    assert got == [15_000_000, 15_750_000, 18_271_800, 18_375_000, 19_670_100, 19_687_500]


def test_sentiment_flags_strict(spark):
    df = spark.createDataFrame([(v,) for v in (19, 20, 80, 81)], "fng_value int")
    out = E.sentiment_flags(df).collect()
    assert [r.extreme_fear for r in out] == [1, 0, 0, 0]
    assert [r.extreme_greed for r in out] == [0, 0, 0, 1]


def test_association_tests_known_table(spark):
    t = spark.createDataFrame([("a", 30, 10, 5, 9), ("b", 0, 0, 5, 9)], "series_id string, n00 long, n01 long, n10 long, n11 long")
    chi = {r.series_id: r for r in E.chi_square_test(t).collect()}
    fis = {r.series_id: r for r in E.fisher_exact_test(t).collect()}
    assert close(chi["a"].chi2, 5.401305, 1e-6) and close(chi["a"].p_value, 0.020122, 1e-4) and chi["a"].reject
    assert close(fis["a"].odds_ratio, 5.4) and close(fis["a"].p_value, 0.010893, 1e-4) and fis["a"].reject
    assert chi["b"].chi2 is None and fis["b"].p_value is None


def test_correlation_pairwise_complete(spark):
    rows = [("a", dt.date(2024, 1, i + 1), x, y, 3.0) for i, (x, y) in
            enumerate([(1.0, 1.0), (2.0, None), (4.0, 3.0), (7.0, 2.0), (None, 9.0)])]
    df = spark.createDataFrame(rows, "series_id string, ts date, x double, y double, z double")
    r = {(o.col_a, o.col_b): o.r for o in E.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert close(r[("x", "y")], 0.5) and close(r[("y", "x")], 0.5)
    assert r[("x", "z")] is None and r[("x", "x")] == 1.0


def test_blocked_windows_match_plain_windows(spark):
    rng = random.Random(3)
    rows = []
    base = dt.datetime(2024, 1, 1)
    for sid, n in (("long", 700), ("short", 5)):
        for i in range(n):
            rows.append((sid, base + dt.timedelta(hours=i), rng.random() if i % 13 else None))
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, y double")
    plain = df.select("series_id", "ts", F.lag("y", 3).over(W.series_window()).alias("lag3"),
                      F.avg("y").over(W.series_window().rowsBetween(-5, 0)).alias("ma6"),
                      F.lead("y", 4).over(W.series_window()).alias("lead4"))
    p = W.positions(df, bucket_seconds=3600 * 24)
    h = W.halo_blocks(p, back=5, ahead=4, block_rows=50)
    w = W.block_window()
    blocked = W.own_rows(h.select("*", F.lag("y", 3).over(w).alias("lag3"),
                                  F.avg("y").over(w.rowsBetween(-5, 0)).alias("ma6"),
                                  F.lead("y", 4).over(w).alias("lead4")))
    a = {(r.series_id, r.ts): (r.lag3, r.ma6, r.lead4) for r in plain.collect()}
    b = {(r.series_id, r.ts): (r.lag3, r.ma6, r.lead4) for r in blocked.collect()}
    assert a.keys() == b.keys()
    assert all(all(close(x, y) for x, y in zip(a[k], b[k])) for k in a)
    pos = {(r.series_id, r.ts): r._pos for r in p.collect()}
    assert sorted(v for (s, _), v in pos.items() if s == "long") == list(range(700))


def test_split_and_folds_counts(spark):
    df = series(spark, list(range(100)))
    counts = {r.split: r["count"] for r in W.chronological_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 68, "validation": 12, "test": 20}
    folds = W.expanding_folds(series(spark, list(range(20))))
    starts = folds.filter(F.col("role") == "test").groupBy("fold").agg(F.min("ts").alias("t")).orderBy("fold").collect()
    assert [(r.t - dt.date(2024, 1, 1)).days for r in starts] == [5, 8, 11, 14, 17]


def test_sequence_windows_pairs_previous_rows(spark):
    rows = [("a", dt.datetime(2024, 1, 1, i), "train", float(i), float(10 * i)) for i in range(5)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, split string, f double, target_1 double")
    out = W.sequence_windows(df, ["f"], ["target_1"], 3).orderBy("ts").collect()
    assert [([v[0] for v in r.features], r.targets) for r in out] == [([0.0, 1.0, 2.0], [30.0]), ([1.0, 2.0, 3.0], [40.0])]


def test_workers_can_import_the_package(spark, small_dir):
    # A session started from any folder puts the package on its workers' path,
    # so pandas UDFs defined in the package load in every Python worker.
    import os

    from marketsignals import session as S
    S.read_table(spark, small_dir, "market_metrics")
    paths = spark.sparkContext.environment["PYTHONPATH"].split(os.pathsep)
    assert os.path.dirname(os.path.dirname(os.path.abspath(S.__file__))) in paths
    # erfc(sqrt(chi2 / 2)) at chi2 = 3.841 is the 5% tail of one degree of freedom.
    p = spark.range(1).select(E._erfc(F.sqrt(F.lit(3.841) / 2)).alias("p")).first()["p"]
    assert abs(p - 0.05) < 1e-3


def test_correlation_matches_pandas_pairwise(spark, small_dir):
    from marketsignals.plans import ingest
    panel = ingest.build_market_panel(spark.read.parquet(f"{small_dir}/feed_payloads.parquet"))
    # Knock out some values so pairs see different complete rows.
    panel = panel.withColumn("fees", F.when(F.dayofmonth("ts") % 5 == 0, None).otherwise(F.col("fees")))
    cols = list(E.PANEL_MEASURES)
    got = {(r.series_id, r.col_a, r.col_b): r.r for r in E.correlation_matrix(panel, cols).collect()}
    pdf = panel.toPandas()
    n = 0
    for sid, g in pdf.groupby("series_id"):
        want = g[cols].astype(float).corr(min_periods=2)
        for a in cols:
            for b in cols:
                w = want.loc[a, b]
                w = None if pd.isna(w) else float(w)
                assert close(got[(sid, a, b)], w, 1e-6), (sid, a, b, got[(sid, a, b)], w)
                n += 1
    assert n == len(got)
