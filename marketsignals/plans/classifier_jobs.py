"""Stress-classifier jobs over a folder of tables (``feed_payloads``,
``model_params``): balancing, fitting, tuning, scoring, split counts and the
base-against-semantic experiment."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.models import boosting as B
from marketsignals.models import store
from marketsignals.models.ledger import Ledger
from marketsignals.operators import evaluation as EV
from marketsignals.operators import windows as W
from marketsignals.plans import daily_jobs as DJ
from marketsignals.plans import features as FT
from marketsignals.session import checkpoint_root, materialize, read_table, work_dir

KEYS = ["series_id", "ts"]
#: Training rows for each task of a fit; a fit runs a job per tree level and round, so small tables take one task.
FIT_ROWS = 20_000
FEATURE_SETS = {"base": FT.BASE_FEATURES, "semantic": FT.BASE_FEATURES + FT.SEMANTIC_FEATURES}
PARAM_SET = {"base": "baseline", "semantic": "semantic"}


def split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier table with train / validation / test tags per series
    (last 20% test; the last 15% of the rest is validation, used only to pick
    a decision threshold)."""
    return materialize(W.chronological_split(DJ.feature_table(spark, tables_dir)))


def fit_partitions(spark: SparkSession, rows: int) -> int:
    """Parts in which a fit reads ``rows`` training rows: no more than the cluster can read at once."""
    return max(1, min(rows // FIT_ROWS, spark.sparkContext.defaultParallelism))


def xgb_params(spark: SparkSession, tables_dir: str, feature_set: str) -> dict:
    row = (read_table(spark, tables_dir, "model_params")
           .filter((F.col("model") == "xgb") & (F.col("feature_set") == PARAM_SET[feature_set]))
           .select("params.*").first())
    return row.asDict() if row else {}


def oversample_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The train rows with their 28 base features, and synthetic rows that balance each series' classes."""
    t = split_table(spark, tables_dir)
    train = t.filter(F.col("split") != "test")
    return B.oversample_minority(train, FT.BASE_FEATURES)


def stress_classifier(spark: SparkSession, tables_dir: str, t: DataFrame, feature_set: str = "semantic") -> GBTClassificationModel:
    """The classifier of the train rows of ``t``, with the stored parameters.

    A fit takes minutes.  So the model is kept under the checkpoint root, filed
    by the rows, features and parameters that it was made from: jobs that need
    the same model load it, and changed rows get a new one."""
    features, params = FEATURE_SETS[feature_set], xgb_params(spark, tables_dir, feature_set)
    train = t.filter(F.col("split") == "train").select(*KEYS, "target", *features)
    rows = train.select(F.count("*"), F.sum(F.xxhash64(*train.columns).cast("decimal(20,0)"))).first()
    return Ledger(spark, f"{checkpoint_root(spark)}/stress-classifiers").model(
        {"rows": [str(v) for v in rows], "features": features, "params": params}, GBTClassificationModel,
        lambda: B.fit_stress_classifier(train, features, params, partitions=fit_partitions(spark, rows[0])))


def fit_stress_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day stress of the test rows, which the classifier has not seen: label, probability and prediction."""
    t = split_table(spark, tables_dir)
    return B.score_classifier(stress_classifier(spark, tables_dir, t), t.filter(F.col("split") == "test"),
                              FEATURE_SETS["semantic"], keep=(*KEYS, "target"))


def tune_classifier(spark: SparkSession, tables_dir: str, n_iter: int = 25, ledger: str | None = None) -> DataFrame:
    """Search trials (mean fold ROC AUC) on the train rows of the base set.

    A search that is given the ``ledger`` folder of a stopped one goes on where that was."""
    t = split_table(spark, tables_dir)
    return B.tune_classifier(t.filter(F.col("split") != "test"), FT.BASE_FEATURES, n_iter=n_iter,
                             partitions=fit_partitions(spark, t.count()), ledger=Ledger(spark, ledger) if ledger else None)[0]


def save_classifier(spark: SparkSession, path: str, params: DataFrame, models: dict, thresholds: dict) -> DataFrame:
    """Store classifiers by feature set with their alarm thresholds in one bundle; returns the manifest."""
    return store.save_model_bundle(spark, path, params, {
        (PARAM_SET[fs], "xgb"): {"models": {1: model}, "features": FEATURE_SETS[fs], "threshold": thresholds.get(fs)}
        for fs, model in models.items()}, {})


def load_classifier(spark: SparkSession, path: str, feature_set: str) -> tuple:
    """(model, features, threshold) of a stored classifier."""
    entry = store.load_model_bundle(spark, path)["models"][(PARAM_SET[feature_set], "xgb")]
    return entry["models"][1], entry["features"], entry["threshold"]


def score_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the classifier in a bundle, load it and score every feature row."""
    t, path = split_table(spark, tables_dir), work_dir(spark, "classifier")
    save_classifier(spark, path, read_table(spark, tables_dir, "model_params"), {"semantic": stress_classifier(spark, tables_dir, t)}, {})
    model, features, _ = load_classifier(spark, path, "semantic")
    return B.score_classifier(model, t, features)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 features that the classifier's trees split on most often."""
    path = work_dir(spark, "classifier")
    stress_classifier(spark, tables_dir, split_table(spark, tables_dir)).write().save(path)
    return B.split_counts(path, spark, FEATURE_SETS["semantic"])


def _thresholded(model, t: DataFrame, feature_set: str) -> tuple[DataFrame, float]:
    """Scores of the validation and test rows, and the threshold with the highest F1 on the validation rows.

    Validation rows in which no threshold finds a stress day tell nothing; the threshold is then 0.5."""
    scores = materialize(B.score_classifier(model, t.filter(F.col("split") != "train"), FEATURE_SETS[feature_set], keep=(*KEYS, "split", "target"))
                         .select(F.lit("experiment").alias("run_id"), F.lit(feature_set).alias("feature_set"), *KEYS, "split",
                                 F.col("target").alias("label"), F.col("probability").alias("score")))
    best = EV.best_f1_threshold(scores.filter(F.col("split") == "validation")).first()
    return scores, best["threshold"] if best and best["f1"] > 0 else 0.5


def stress_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each series' next day is a pure-stress day, from its newest panel day.

    The semantic classifier and its threshold are fitted on the labelled past,
    stored, and loaded from the bundle.  A series whose newest day lacks a
    feature is left out."""
    t, path = split_table(spark, tables_dir), work_dir(spark, "stress-outlook")
    model = stress_classifier(spark, tables_dir, t)
    save_classifier(spark, path, read_table(spark, tables_dir, "model_params"), {"semantic": model}, {"semantic": _thresholded(model, t, "semantic")[1]})
    return outlook(DJ.labelled(spark, tables_dir), *load_classifier(spark, path, "semantic"))


def outlook(labelled: DataFrame, model, features: list[str], threshold: float | None) -> DataFrame:
    """Score the newest day of every series of a labelled panel that has all features."""
    newest = labelled.groupBy("series_id").agg(F.max("ts").alias("ts"))
    days = FT.daily_features(labelled).join(newest, KEYS, "left_semi").na.drop(subset=features)
    return B.score_classifier(model, days, features, threshold)


def stress_experiment(spark: SparkSession, tables_dir: str, n_iter: int = 25, out_dir: str | None = None) -> DataFrame:
    """Base against semantic classifier.

    Per feature set: search the parameters on the train rows with class
    weights and refit the best; choose the F1 threshold on the validation rows
    and apply it to the test rows; PR and ROC AUC and the classification
    report of the test scores.  Trials, scores, reports and the bundle are
    written to ``out_dir``.  Returns one row per feature set with the verdict.

    Finished fits are kept in ``out_dir``: an experiment that was stopped goes
    on at the first open one when it is run again with the same folder.
    """
    t, out_dir = split_table(spark, tables_dir), out_dir or work_dir(spark, "stress-experiment")
    ledger = Ledger(spark, f"{out_dir}/ledger")
    models, thresholds, scores, params = {}, {}, [], []
    for fs, features in FEATURE_SETS.items():
        trials, models[fs], best = B.tune_classifier(t.filter(F.col("split") == "train"), features, n_iter=n_iter,
                                                       partitions=fit_partitions(spark, t.count()), ledger=ledger)
        trials.write.mode("overwrite").parquet(f"{out_dir}/trials/{fs}")
        found, thresholds[fs] = _thresholded(models[fs], t, fs)
        scores.append(found)
        params.append((PARAM_SET[fs], "xgb", best))
    save_classifier(spark, f"{out_dir}/bundle", spark.createDataFrame(
        params, "feature_set string, model string, params struct<n_estimators:int,max_depth:int,learning_rate:double,"
                "subsample:double,colsample_bytree:double,gamma:double>"), models, thresholds)
    scored = scores[0].unionByName(scores[1])
    scored.write.mode("overwrite").parquet(f"{out_dir}/scores")
    EV.holdout_threshold_report(scored).write.mode("overwrite").parquet(f"{out_dir}/reports")
    test = scored.filter(F.col("split") == "test")
    chosen = spark.createDataFrame(list(thresholds.items()), "feature_set string, threshold double")
    return (EV.roc_auc(test).join(EV.pr_auc(test), ["run_id", "feature_set"]).join(chosen, "feature_set", "left")
            .join(EV.compare_feature_sets(test).select("run_id", "semantic_wins"), "run_id", "left"))
