"""Forecast-table operators, model bundle round trip and the snapshot stream."""

import datetime as dt
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import close
from marketsignals.operators import windows as W
from marketsignals.plans import forecast as FC
from marketsignals.plans import forecast_jobs as FJ
from marketsignals.sources.snapshots import MEASURE_COLUMNS, current_snapshots
from marketsignals.streaming.snapshots import read_current, upsert_snapshot_stream


def test_median_impute_example(spark):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate([1.0, float("inf"), None, 3.0])],
                               "series_id string, i int, x double")
    out = FC.median_impute(df, ["x"]).orderBy("i").collect()
    assert [r.x for r in out] == [1.0, 2.0, 2.0, 3.0]


def test_scalers_known_values(spark):
    df = spark.createDataFrame([("a", "train", v) for v in (1.0, 2.0, 4.0, 10.0)] + [("a", "test", 100.0)],
                               "series_id string, split string, x double")
    r = FC.robust_stats(df, ["x"]).first()
    s = FC.standard_stats(df, ["x"]).first()
    assert close(r.center, 3.0) and close(r.scale, 3.75)
    assert close(s.center, 4.25) and close(s.scale, 3.491060, 1e-6)
    scaled = FC.apply_scaling(df, s.asDict() and FC.standard_stats(df, ["x"]), ["x"])
    assert close(scaled.filter("split = 'test'").first().x, (100 - 4.25) / s.scale)


def complete_snapshots(spark, n=200):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        v = float(1e9 + 1e7 * np.sin(i / 5.0) + i * 1e5)
        rows.append(("a", base + dt.timedelta(hours=i), i, base + dt.timedelta(hours=i, minutes=5),
                     v, v * 0.4, 2e12, 8e11, 50.0, 100, 9000, 2000, 40,
                     float(np.log(v + 1)), 28.0, 27.0, 9.1, 1.0, 2.0, 3.0, 4.0, 5.0, 0.5))
    cols = ["series_id", "ts", "snapshot_id", "received_at", *MEASURE_COLUMNS]
    schema = ", ".join(f"{c} {t}" for c, t in zip(cols, ["string", "timestamp", "long", "timestamp"] +
                                                  ["double"] * 5 + ["long"] * 3 + ["int"] + ["double"] * 10))
    return spark.createDataFrame(rows, schema)


def test_forecast_table_rows_and_split(spark):
    snap = complete_snapshots(spark)
    table = FC.forecast_table(snap, use_semantic=True, horizon=48)
    assert table.count() == 200 - 48 - 48
    counts = {r.split: r["count"] for r in table.groupBy("split").count().collect()}
    m = int(0.8 * 104)
    assert counts == {"train": int(0.85 * m), "validation": m - int(0.85 * m), "test": 104 - m}


def test_wanted_columns_do_not_change_the_rows(spark):
    snap = complete_snapshots(spark).withColumn("alt_std_12", F.when(F.minute("received_at") + F.hour("ts") != 10, F.col("alt_std_12")))
    whole = FC.forecast_table(snap)
    for columns in ([], ["log_total_cap", "target_1"]):
        found = FC.forecast_table(snap, columns=columns)
        assert found.columns == ["series_id", "ts", "split", *columns]
        assert found.count() == whole.count() and found.exceptAll(whole.select(found.columns)).count() == 0


def test_both_feature_sets_come_from_one_table(spark):
    snap = complete_snapshots(spark, 160)
    # The second series has no cap at all, so its indicators on caps have no median.
    snap = snap.union(snap.withColumn("series_id", F.lit("b")).withColumn("altcoin_volume_24h", F.lit(0.0)).select(snap.columns))
    rows = FC.complete_rows(snap, 5)
    stats = FC.fit_scaling(W.split_by_time(rows.filter("trains")), 5)
    for semantic in (False, True):
        features = FC.feature_names(semantic)
        for horizon, found in ((0, rows), (5, rows.filter("trains"))):
            want = FC.feature_rows(snap, semantic, horizon)
            found = FC.of_feature_set(found, semantic).select(want.columns)
            assert found.count() == want.count() > 0 and found.exceptAll(want).count() == 0
        _, *apart = FC.scaled_training_table(snap, semantic, 5)
        for one, other in zip(stats[semantic], apart):
            one, other = ({(r.series_id, r.column): (r.center, r.scale) for r in t.collect()} for t in (one, other))
            assert one.keys() == other.keys() and len(one) >= len(features[:5])
            assert all(close(a, b, 1e-9) for k in one for a, b in zip(one[k], other[k]))


def test_history_features_match_pandas(spark, odd_dir):
    mm = spark.read.parquet(f"{odd_dir}/market_metrics.parquet")
    snap = current_snapshots(mm)
    got = FC.history_and_targets(snap, horizon=3, block_rows=100).select(
        "series_id", "ts", "log_total_volume_24h_lag_6", "log_total_volume_24h_std_12", "target_3")
    got = {(r.series_id, r.ts): r for r in got.collect()}
    pdf = snap.select("series_id", "ts", "log_total_volume_24h").toPandas().sort_values(["series_id", "ts"])
    for sid, g in pdf.groupby("series_id"):
        y = g.log_total_volume_24h.astype(float)
        lag6, std12, t3 = y.shift(6), y.rolling(12, min_periods=1).std(), y.shift(-3)
        for ts, a, b, c in zip(g.ts, lag6, std12, t3):
            r = got[(sid, ts)]
            for x, want in ((r.log_total_volume_24h_lag_6, a), (r.log_total_volume_24h_std_12, b), (r.target_3, c)):
                assert (x is None and np.isnan(want)) or close(x, float(want), 1e-9)


def test_inverse_scale_round_trip(spark):
    snap = complete_snapshots(spark)
    table = FC.forecast_table(snap, use_semantic=False, horizon=4)
    ts = FC.standard_stats(table, FC.target_names(4))
    scaled = FC.apply_scaling(table, ts, FC.target_names(4))
    long = FC.long_targets(scaled, 4).withColumn("yhat", F.col("y"))
    back = FC.inverse_scale(long, FC.horizon_stats(ts))
    raw = {(r.ts, r.horizon): r.y for r in FC.long_targets(table, 4).collect()}
    assert all(close(r.y, raw[(r.ts, r.horizon)]) and close(r.yhat, raw[(r.ts, r.horizon)]) for r in back.collect())


def test_score_sequences_fixed_linear_model(spark):
    rows = [("a", dt.datetime(2024, 1, 1, i), "train", float(i), float(2 * i), float(100 + i)) for i in range(6)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, split string, f0 double, f1 double, target_1 double")
    from marketsignals.operators.windows import sequence_windows
    w = sequence_windows(df, ["f0", "f1"], ["target_1"], 2)
    out = FJ.score_sequences(w, FJ.window_mean_model(1, horizon=1), 2, 2, horizon=1).orderBy("ts").collect()
    # Row i: mean of f1 over rows i-2, i-1 = 2 * (i - 1.5).
    assert [(r.y, r.yhat) for r in out] == [(100.0 + i, 2 * (i - 1.5)) for i in range(2, 6)]


def test_stream_restart_gives_current_table(spark, odd_dir, tmp_path):
    mm = spark.read.parquet(f"{odd_dir}/market_metrics.parquet")
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    os.makedirs(src)
    t = F.unix_micros("received_at")
    edges = mm.select(F.percentile_approx(t, [0.25, 0.5, 0.75], 1000)).first()[0]
    bounds = [None, *edges, None]
    slices = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= t > lo
        if hi is not None:
            cond &= t <= hi
        slices.append(mm.filter(cond))
    def deliver(i):
        d = str(tmp_path / f"stage{i}")
        slices[i].coalesce(1).write.parquet(d)
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.replace(os.path.join(d, f), os.path.join(src, f"{i}-{f}"))
    for i in (0, 1):
        deliver(i)
    upsert_snapshot_stream(spark, src, table, ckpt, mm.schema, files_per_batch=1, compact_every=2)
    for i in (2, 3):
        deliver(i)
    # Restart from the same checkpoint; a batch replayed twice changes nothing.
    upsert_snapshot_stream(spark, src, table, ckpt, mm.schema, files_per_batch=1, compact_every=2)
    got = read_current(spark, table)
    want = current_snapshots(mm)
    assert got.count() == want.count() == want.select("series_id", "ts").distinct().count()
    cols = ["series_id", "ts", "snapshot_id", "received_at"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_split_by_time_equals_the_split_by_position(spark):
    rows = [(s, dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i)) for s, n in (("a", 1), ("b", 2), ("c", 7), ("d", 53)) for i in range(n)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp")
    found = {(r.series_id, r.ts): r.split for r in W.split_by_time(df).collect()}
    assert found == {(r.series_id, r.ts): r.split for r in W.chronological_split(df).collect()}
    assert len(found) == len(rows)


def test_forecasts_are_not_shuffled_to_be_scaled_back(spark):
    pred = spark.createDataFrame([("a", 1, 2.0, 0.0), ("b", 1, 1.0, 1.0)], "series_id string, horizon int, y double, yhat double")
    stats = spark.createDataFrame([("a", 1, 5.0, 2.0)], "series_id string, horizon int, mean double, std double")
    found = FC.inverse_scale(pred, stats.groupBy("series_id", "horizon").agg(F.max("mean").alias("mean"), F.max("std").alias("std")))
    assert [tuple(r) for r in found.collect()] == [("a", 1, 9.0, 5.0)]
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_windows_tell_what_was_last_seen(spark):
    rows = [("a", dt.datetime(2024, 1, 1, h), "test", float(h)) for h in range(5)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, split string, x double")
    found = W.sequence_windows(df, ["x"], ["x"], 2, last={"seen_ts": "ts", "seen": "x"}).orderBy("ts").collect()
    assert [(r.features[-1][0], r.seen, r.seen_ts) for r in found] == [(x, x, ts) for _, ts, _, x in rows[1:4]]


def test_windows_reach_over_blocks_and_shuffle_rows_once(spark):
    # Days of one row, of many rows, and with gaps between them.
    hours = [0, 24, 25, 26, 27, 28, 29, 48, 72, 73, 240, 264, 288, 289, 290, 291, 292, 293, 294, 312]
    rows = [("a", dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), "test", float(i)) for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, split string, x double")
    for length, block_rows in ((1, 1), (3, 2), (4, 5), (9, 3), (5, 100)):
        found = W.sequence_windows(df, ["x"], ["x"], length, block_rows=block_rows)
        assert sorted((r.targets[0], [x for x, in r.features]) for r in found.collect()) == [
            (float(i), [float(k) for k in range(i - length, i)]) for i in range(length, len(rows))]
        assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


def test_windows_of_few_small_rows_are_dealt_to_all_cores(spark):
    rows = [(f"s{i}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), "test", float(h)) for i in range(60) for h in range(4)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, split string, x double")
    tasks = W.sequence_windows(df, ["x"], ["x"], 2).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks >= spark.sparkContext.defaultParallelism


def test_reloaded_forecasters_read_the_snapshots_once(spark, tmp_path, monkeypatch):
    calls, complete_rows = [], FC.complete_rows
    monkeypatch.setattr(FC, "complete_rows", lambda *args: calls.append(args) or complete_rows(*args))
    complete_snapshots(spark).write.parquet(str(tmp_path / "market_metrics.parquet"))
    spark.createDataFrame([("baseline", "gru", (2, 0.1))], "feature_set string, model string, params struct<sequence_length:int,learning_rate:double>"
                          ).write.parquet(str(tmp_path / "model_params.parquet"))
    n = len(FC.BASE_FEATURES)
    weights = {"w1": 3 * n, "u1": 3, "b1": 3, "d1": 3, "w2": 3, "u2": 3, "b2": 3, "d2": 3, "w3": 1, "b3": 1, "w4": 48, "b4": 48}
    network = {"network_id": 1, "feature_set": "baseline", "model": "gru", "sequence_length": 2, "n_features": n, "n_units_1": 1, "n_units_2": 1}
    spark.createDataFrame([network | {k: [0.1] * v for k, v in weights.items()}]).write.parquet(str(tmp_path / "sequence_networks.parquet"))
    assert FJ.load_model_bundle(spark, str(tmp_path)).count() == (200 - 48 - 2) * 48
    assert len(calls) == 1
