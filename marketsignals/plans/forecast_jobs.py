"""Forecast jobs over a folder of tables (``market_metrics``, ``model_params``).

Each job takes a session and a tables folder.  Tables that a job reuses, and
tables and models that it writes, go to a fresh folder of the session's
checkpoint root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketsignals.functions.indicators import SEMANTIC_INDICATORS
from marketsignals.models import forest as RF
from marketsignals.models import store
from marketsignals.models.ledger import Ledger
from marketsignals.models.sequences import network_function
from marketsignals.operators import evaluation as EV
from marketsignals.operators import windows as W
from marketsignals.plans import forecast as FC
from marketsignals.session import materialize, read_table, work_dir
from marketsignals.sources.snapshots import SNAPSHOT_COLUMNS, current_snapshots
from marketsignals.sources.snapshots import restated_metrics as restate

KEYS = ["series_id", "ts"]
HORIZON = 48
FEATURE_SETS = {"baseline": False, "semantic": True}
#: Partitions of the training table in a forest fit; a fit runs a job per tree level with a task for each.
FIT_PARTITIONS = 4


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current snapshots, checkpointed: every later stage reads them several times."""
    return materialize(current_snapshots(read_table(spark, tables_dir, "market_metrics")))


# ---------------------------------------------------------------- features --
def current_metric_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current snapshot table; returns it."""
    out = work_dir(spark, "current-snapshots")
    current_snapshots(read_table(spark, tables_dir, "market_metrics")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*SNAPSHOT_COLUMNS)


def restated_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the snapshot table with logs and trailing statistics that follow the revised volumes; returns it."""
    out = work_dir(spark, "restated-metrics")
    restate(snapshots(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def semantic_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.semantic_indicators(snapshots(spark, tables_dir)).select(*KEYS, *SEMANTIC_INDICATORS)


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["altcoin_volume_24h", "btc_dominance"]
    return FC.median_impute(snapshots(spark, tables_dir), cols).select(*KEYS, *cols)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.history_and_targets(snapshots(spark, tables_dir), HORIZON)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir).select(*KEYS, *[f"{FC.TARGET}_lag_{k}" for k in FC.LAGS])


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir).select(
        *KEYS, *[f"{FC.TARGET}_{s}_{k}" for k in FC.ROLLING for s in ("ma", "std")])


def horizon_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir).select(*KEYS, *FC.target_names(HORIZON))


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.forecast_table(snapshots(spark, tables_dir), use_semantic=True, columns=[]).select(*KEYS, "split")


def robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature ``log_total_cap`` in scaled units."""
    table = FC.forecast_table(snapshots(spark, tables_dir), use_semantic=True, columns=["log_total_cap"])
    return FC.apply_scaling(table, FC.robust_stats(table, ["log_total_cap"]), ["log_total_cap"]).select(*KEYS, "log_total_cap")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target one step ahead in scaled units."""
    table = FC.forecast_table(snapshots(spark, tables_dir), use_semantic=True, columns=["target_1"])
    return FC.apply_scaling(table, FC.standard_stats(table, ["target_1"]), ["target_1"]).select(*KEYS, "target_1")


def sequence_windows(spark: SparkSession, tables_dir: str, length: int = 24) -> DataFrame:
    scaled, _, _ = FC.scaled_training_table(snapshots(spark, tables_dir), use_semantic=False)
    return W.sequence_windows(scaled, FC.feature_names(False), FC.target_names(HORIZON), length)


def inverse_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled targets of all rows with the forecast 0, a series' mean, returned to log-volume units."""
    targets = FC.target_names(HORIZON)
    table = FC.forecast_table(snapshots(spark, tables_dir), use_semantic=False, columns=targets)
    stats = materialize(FC.standard_stats(table, targets))
    forecasts = FC.long_targets(FC.apply_scaling(table, stats, targets), HORIZON).withColumn("yhat", F.lit(0.0))
    return FC.inverse_scale(forecasts, FC.horizon_stats(stats)).select(*KEYS, "horizon", "y", "yhat")


# ---------------------------------------------------------- sequence models --
def score_sequences(windows: DataFrame, make_predict_fn: Callable, length: int, n_features: int,
                    horizon: int = HORIZON, batch_size: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """Apply a supplied sequence model to every window: one row per window and
    horizon with ``yhat`` (model output h) and ``y`` (window target h), and the
    columns ``keep`` of the window.

    ``make_predict_fn`` follows ``predict_batch_udf``: it returns a function
    from a batch of shape (B, length, n_features) to (B, horizon).
    """
    from pyspark.ml.functions import predict_batch_udf

    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[[length, n_features]])
    out = windows.withColumn("_yhat", udf(F.flatten("features")))
    return out.select("series_id", "ts", *keep, F.explode(F.arrays_zip(
        F.sequence(F.lit(1), F.lit(horizon)).alias("horizon"), F.col("targets").alias("y"),
        F.col("_yhat").alias("yhat"))).alias("z")).select(
        "series_id", "ts", F.col("z.horizon").cast("int").alias("horizon"), "z.y", "z.yhat", *keep)


def window_mean_model(column: int, horizon: int = HORIZON):
    """A fixed linear sequence model: every horizon predicts the window mean
    of one feature column (used to check scoring end to end)."""
    def make():
        def predict(x: np.ndarray) -> np.ndarray:
            m = x[:, :, column].mean(axis=1)
            return np.repeat(m[:, None], horizon, axis=1)
        return predict
    return make


def score_sequences_job(spark: SparkSession, tables_dir: str, length: int = 24) -> DataFrame:
    """Windows of the baseline table scored by the window-mean model of lag 1."""
    feats = FC.feature_names(False)
    windows = sequence_windows(spark, tables_dir, length)
    col = feats.index(f"{FC.TARGET}_lag_1")
    return score_sequences(windows, window_mean_model(col), length, len(feats))


def _networks(spark: SparkSession, tables_dir: str) -> list[dict]:
    """The stored networks: a fixed table of one row per feature set and model."""
    return [r.asDict() for r in read_table(spark, tables_dir, "sequence_networks").orderBy("network_id").collect()]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _network_forecasts(spark: SparkSession, tables_dir: str, snap: DataFrame) -> DataFrame:
    """Write the forecasts of every stored network for all test windows, as rows that a leaderboard can rank.

    ``seen_ts`` and ``seen`` are the time and the log volume of the window's last row, the newest that the network sees."""
    scored, path = [], work_dir(spark, "sequence-forecasts")
    networks, targets = _networks(spark, tables_dir), FC.target_names(HORIZON)
    table = W.split_by_time(FC.complete_rows(snap, HORIZON).filter("trains"))
    stats = FC.fit_scaling(table, HORIZON)
    for fs in sorted({n["feature_set"] for n in networks}):
        features, (fstats, tstats) = FC.feature_names(FEATURE_SETS[fs]), stats[FEATURE_SETS[fs]]
        rows = FC.of_feature_set(table, FEATURE_SETS[fs]).filter(F.col("split") == "test").select(*KEYS, "split", *features, *targets)
        test = materialize(FC.apply_scaling(FC.apply_scaling(rows, fstats, features), tstats, targets)
                           .join(snap.select(*KEYS, F.col(FC.TARGET).alias("volume")), KEYS))
        for n in (n for n in networks if n["feature_set"] == fs):
            windows = W.sequence_windows(test, features, targets, n["sequence_length"],
                                         last={"seen_ts": "ts", "seen": "volume"})
            found = score_sequences(windows, network_function(n), n["sequence_length"], len(features), keep=("seen_ts", "seen"))
            scored.append(FC.inverse_scale(found, FC.horizon_stats(tstats)).select(
                F.lit(n["network_id"]).alias("network_id"), F.lit(fs).alias("feature_set"), F.lit(n["model"]).alias("model"),
                "series_id", F.col("ts").alias("origin_ts"), "seen_ts", "seen", "horizon", "y", "yhat"))
    _union(scored).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sequence_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored network on all test windows; the forecasts are written for the leaderboard."""
    return EV.regression_metrics(_network_forecasts(spark, tables_dir, snapshots(spark, tables_dir)),
                                 ["network_id", "feature_set", "model"])


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stored network beats, step by step, the assumption that volume stays as it was last seen."""
    forecasts = _network_forecasts(spark, tables_dir, snapshots(spark, tables_dir))
    return EV.forecast_skill(forecasts.withColumnRenamed("seen", "naive"), ["network_id", "feature_set", "model"])


def volume_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next 48 log volumes of every series from its newest snapshots, by each stored network.

    A network reads the ``sequence_length`` complete rows before the newest
    one.  Scaling uses the statistics fitted on the series' training rows."""
    complete, out = FC.complete_rows(snapshots(spark, tables_dir), HORIZON), []
    ready, stats = {}, FC.fit_scaling(W.split_by_time(complete.filter("trains")), HORIZON)
    for fs, sem in FEATURE_SETS.items():
        features, (fstats, tstats) = FC.feature_names(sem), stats[sem]
        longest = max((n["sequence_length"] for n in _networks(spark, tables_dir) if n["feature_set"] == fs), default=0)
        newest = (W.positions(FC.of_feature_set(complete, sem).select(*KEYS, *features), ["series_id"])
                  .withColumn("age", F.col("_n") - 1 - F.col("_pos")).filter(F.col("age") <= longest))
        ready[fs] = materialize(FC.apply_scaling(newest, fstats, features)), features, tstats
    for n in _networks(spark, tables_dir):
        rows, features, tstats = ready[n["feature_set"]]
        length = n["sequence_length"]
        step = F.struct((-F.col("age")).alias("at"), F.array(*features).alias("x"))
        windows = (rows.filter(F.col("age") <= length).groupBy("series_id")
                   .agg(F.max("ts").alias("ts"), F.array_sort(F.collect_list(F.when(F.col("age") > 0, step))).alias("steps"))
                   .filter(F.size("steps") == length)
                   .select("series_id", "ts", F.transform("steps", lambda s: s["x"]).alias("features"),
                           F.array_repeat(F.lit(None).cast("double"), HORIZON).alias("targets")))
        found = score_sequences(windows, network_function(n), length, len(features))
        out.append(FC.inverse_scale(found, FC.horizon_stats(tstats), cols=("yhat",)).filter(F.col("yhat").isNotNull()).select(
            F.lit(n["network_id"]).alias("network_id"), F.lit(n["feature_set"]).alias("feature_set"), F.lit(n["model"]).alias("model"),
            *KEYS, "horizon", "yhat"))
    return _union(out)


# ------------------------------------------------------------------ forests --
def _rf_params(spark: SparkSession, tables_dir: str, feature_set: str) -> dict:
    row = (read_table(spark, tables_dir, "model_params")
           .filter((F.col("model") == "rf") & (F.col("feature_set") == feature_set)).select("params.*").first())
    return row.asDict() if row else {}


def fit_horizon_forest(spark: SparkSession, tables_dir: str, feature_set: str = "baseline") -> DataFrame:
    """Forests for horizons 1..48 on the train + validation rows with the
    tuned parameters; predictions for every test row in log-volume units."""
    scaled, _, tstats = FC.scaled_training_table(snapshots(spark, tables_dir), FEATURE_SETS[feature_set])
    scaled = materialize(scaled)
    feats = FC.feature_names(FEATURE_SETS[feature_set])
    models = RF.fit_horizon_forests(scaled.filter(F.col("split") != "test"), feats, range(1, HORIZON + 1),
                                    _rf_params(spark, tables_dir, feature_set), partitions=FIT_PARTITIONS)
    pred = RF.predict_horizons(models, scaled.filter(F.col("split") == "test"), feats)
    return FC.inverse_scale(pred, FC.horizon_stats(tstats)).select(*KEYS, "horizon", "y", "yhat")


def tune_forecaster(spark: SparkSession, tables_dir: str, feature_set: str = "baseline", n_trials: int = 30,
                    ledger: str | None = None) -> DataFrame:
    """The full search: a forest per horizon for each of ``n_trials`` configurations.

    A search that is given the ``ledger`` folder of a stopped one goes on where that was."""
    scaled, _, _ = FC.scaled_training_table(snapshots(spark, tables_dir), FEATURE_SETS[feature_set])
    return RF.tune_forecaster(materialize(scaled), FC.feature_names(FEATURE_SETS[feature_set]), range(1, HORIZON + 1),
                              n_trials=n_trials, partitions=FIT_PARTITIONS, ledger=Ledger(spark, ledger) if ledger else None)


# ------------------------------------------------------------------ bundles --
def save_forecasters(spark: SparkSession, tables_dir: str, path: str, horizons: Sequence[int] = (),
                     complete: DataFrame | None = None) -> DataFrame:
    """Store the forecasters of both feature sets in one bundle, with the scaling
    statistics they need and the tuned parameters; returns the manifest.

    The recurrent networks are always part of it.  ``horizons`` adds forests,
    fitted here on the train and validation rows, about a minute for each
    horizon and feature set.  A caller that has the ``complete_rows`` of the
    snapshots, with targets, passes them as ``complete``."""
    complete = complete or FC.complete_rows(snapshots(spark, tables_dir), HORIZON)
    table = W.split_by_time(complete.filter("trains"))
    fitted, stats, scaling = {}, {}, FC.fit_scaling(table, HORIZON)
    for fs, sem in FEATURE_SETS.items():
        fstats, tstats = scaling[sem]
        stats[fs] = {"features": fstats, "targets": tstats}
        if horizons:
            feats, targets = FC.feature_names(sem), FC.target_names(HORIZON)
            train = FC.of_feature_set(table, sem).filter(F.col("split") != "test")
            scaled = FC.apply_scaling(FC.apply_scaling(train, fstats, feats), tstats, targets)
            models = RF.fit_horizon_forests(materialize(scaled), feats, horizons,
                                            _rf_params(spark, tables_dir, fs), partitions=FIT_PARTITIONS)
            fitted[(fs, "rf")] = {"models": models, "features": feats}
    return store.save_model_bundle(spark, path, read_table(spark, tables_dir, "model_params"), fitted, stats,
                                   read_table(spark, tables_dir, "sequence_networks"))


def save_model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the volume forecasters in one folder; returns what the manifest says of each."""
    return store.manifest_rows(save_forecasters(spark, tables_dir, work_dir(spark, "bundle")))


def score_with_bundle(bundle: dict, snap: DataFrame) -> DataFrame:
    """Forecasts of every stored model for each snapshot with complete features, the newest included."""
    return score_complete_rows(bundle, FC.complete_rows(snap))


def score_complete_rows(bundle: dict, complete: DataFrame) -> DataFrame:
    """Forecasts of every stored model for each of the ``complete_rows`` of a
    snapshot table, in log-volume units: ``model, series_id, ts, horizon, yhat``
    (model is ``<model>/<feature set>``).

    A network reads the ``sequence_length`` complete rows before a snapshot; the
    first snapshots of a series, which have fewer, get no forecast from it."""
    outs = []
    used = {fs for fs, _ in bundle["models"]} | {n["feature_set"] for n in bundle["networks"]}
    for fs in sorted(used):
        features, st = FC.feature_names(FEATURE_SETS[fs]), bundle["stats"][fs]
        rows = FC.of_feature_set(complete, FEATURE_SETS[fs]).select(*KEYS, *features)
        scaled = materialize(FC.apply_scaling(rows, st["features"], features))
        found = {model: RF.predict_horizons(entry["models"], scaled, entry["features"])
                 for (of, model), entry in bundle["models"].items() if of == fs}
        for n in (n for n in bundle["networks"] if n["feature_set"] == fs):
            windows = W.sequence_windows(scaled.withColumn("split", F.lit("all")), features, [], n["sequence_length"])
            found[n["model"]] = score_sequences(windows.withColumn("targets", F.array().cast("array<double>")), network_function(n),
                                                n["sequence_length"], len(features))
        for model, pred in found.items():
            pred = FC.inverse_scale(pred, FC.horizon_stats(st["targets"]), cols=("yhat",)).filter(F.col("yhat").isNotNull())
            outs.append(pred.select(F.lit(f"{model}/{fs}").alias("model"), *KEYS, "horizon", "yhat"))
    return _union(outs)


def load_model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the volume forecasters, load them by their manifest and forecast from every current snapshot."""
    complete, path = FC.complete_rows(snapshots(spark, tables_dir), HORIZON), work_dir(spark, "bundle")
    save_forecasters(spark, tables_dir, path, complete=complete)
    return score_complete_rows(store.load_model_bundle(spark, path), complete)


def forecast_experiment(spark: SparkSession, tables_dir: str, n_trials: int = 30, out_dir: str | None = None) -> DataFrame:
    """Baseline against semantic forecasters.

    Forests: search the parameters, fit on train + validation rows and score
    the test rows in log-volume units.  The stored LSTM and GRU networks score
    their test windows.  Saves the bundle and returns one leaderboard of all.

    Finished fits are kept in ``out_dir``: an experiment that was stopped goes
    on at the first open one when it is run again with the same folder.
    """
    snap, path = snapshots(spark, tables_dir), out_dir or work_dir(spark, "forecast-experiment")
    ledger = Ledger(spark, f"{path}/ledger")
    fitted, stats, preds, best = {}, {}, [], []
    for fs, sem in FEATURE_SETS.items():
        scaled, fstats, tstats = FC.scaled_training_table(snap, sem)
        scaled, feats, horizons = materialize(scaled), FC.feature_names(sem), range(1, HORIZON + 1)
        trials = RF.tune_forecaster(scaled, feats, horizons, n_trials=n_trials, partitions=FIT_PARTITIONS, ledger=ledger)
        trials.write.mode("overwrite").parquet(f"{path}/trials/{fs}")
        params = trials.filter("objective is not null").orderBy("objective", "trial_number").first().asDict()
        models = RF.fit_horizon_forests(scaled.filter(F.col("split") != "test"), feats, horizons, params,
                                        partitions=FIT_PARTITIONS, ledger=ledger)
        fitted[(fs, "rf")], stats[fs] = {"models": models, "features": feats}, {"features": fstats, "targets": tstats}
        best.append((fs, "rf", {k: params[k] for k in RF.FOREST_SPACE}))
        found = FC.inverse_scale(RF.predict_horizons(models, scaled.filter(F.col("split") == "test"), feats), FC.horizon_stats(tstats))
        preds.append(found.select(F.lit("exp").alias("run_id"), F.lit("rf").alias("model"), F.lit(fs).alias("feature_set"),
                                  *KEYS, "horizon", "y", "yhat"))
    networks = _network_forecasts(spark, tables_dir, snap).withColumnsRenamed({"origin_ts": "ts"})
    preds.append(networks.select(F.lit("exp").alias("run_id"), *preds[0].columns[1:]))
    _union(preds).write.mode("overwrite").parquet(f"{path}/predictions")
    params = spark.createDataFrame(best, "feature_set string, model string, params struct<n_estimators:int,max_depth:int,"
                                         "min_samples_split:int,min_samples_leaf:int,max_features:string>")
    store.save_model_bundle(spark, f"{path}/bundle", params, fitted, stats)
    return EV.model_leaderboard(spark.read.parquet(f"{path}/predictions"))
