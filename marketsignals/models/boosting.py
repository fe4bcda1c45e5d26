"""Stress classifier: class weights, minority oversampling, gradient-boosted
trees, a random search over expanding time folds, scoring and split counts.

One model is fitted across all series.  Per-series work (class weights,
oversampling) is keyed by series; the daily feature table holds at most one
row per calendar day per series, so a series' minority rows always fit one
task.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketsignals.models.forest import assemble
from marketsignals.models.ledger import Ledger
from marketsignals.operators import evaluation as EV
from marketsignals.operators import windows as W
from marketsignals.session import materialize, work_dir

KEYS = ("series_id",)
SEED = 42
# Search grid of the boosting configurations (1,296 combinations).
BOOST_GRID = {
    "n_estimators": [300, 500, 700, 1000],
    "max_depth": [3, 4, 5, 6],
    "learning_rate": [0.01, 0.05, 0.1],
    "subsample": [0.7, 0.8, 0.9],
    "colsample_bytree": [0.7, 0.8, 0.9],
    "gamma": [0.0, 0.1, 0.2],
}


# ------------------------------------------------------------------ weights --
def with_class_weight(train: DataFrame, label: str = "target", keys: Sequence[str] = KEYS,
                      name: str = "weight") -> DataFrame:
    """Weight positives by negatives / positives of their series' rows, 1 otherwise."""
    per = Window.partitionBy(*keys)
    ratio = F.try_divide(F.count_if(F.col(label) == 0).over(per).cast("double"),
                         F.count_if(F.col(label) == 1).over(per))
    return train.withColumn(name, F.when(F.col(label) == 1, F.coalesce(ratio, F.lit(1.0))).otherwise(F.lit(1.0)))


# ------------------------------------------------------------- oversampling --
def oversample_minority(train: DataFrame, features: Sequence[str], label: str = "target", k: int = 5,
                        seed: int = SEED, keys: Sequence[str] = KEYS) -> DataFrame:
    """SMOTE per series: add synthetic minority rows x + u (nb - x), nb one of
    the k nearest minority rows of x by Euclidean distance, u in [0, 1], until
    both classes are equally frequent.

    Output: keys, ``synthetic``, label and the features (original rows first).
    A series whose minority has fewer than two rows gets no synthetic rows.
    Draws come from a generator seeded by ``seed`` and the series key.
    """
    keys, feats = list(keys), list(features)
    cols = [*keys, label, *feats]
    schema = T.StructType([*[train.schema[c] for c in keys], T.StructField("synthetic", T.BooleanType()),
                           T.StructField(label, T.IntegerType()), *[T.StructField(c, T.DoubleType()) for c in feats]])

    def smote(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf[label].astype(int).to_numpy()
        n1, n0 = int((y == 1).sum()), int((y == 0).sum())
        base = pdf[keys].iloc[:1]
        out = pdf[keys].copy()
        out["synthetic"] = False
        out[label] = y
        out[feats] = pdf[feats].astype(float).to_numpy()
        minority = 1 if n1 < n0 else 0
        need = abs(n1 - n0)
        x = pdf.loc[y == minority, feats].astype(float).to_numpy()
        m = len(x)
        if need == 0 or m < 2:
            return out[[*keys, "synthetic", label, *feats]]
        kk = min(k, m - 1)
        # Exact nearest neighbours, computed in row blocks to bound memory.
        nbrs = np.empty((m, kk), dtype=int)
        for s in range(0, m, 1024):
            d = ((x[s:s + 1024, None, :] - x[None, :, :]) ** 2).sum(axis=2)
            d[np.arange(d.shape[0]), np.arange(s, s + d.shape[0])] = np.inf
            nbrs[s:s + 1024] = np.argsort(d, axis=1, kind="stable")[:, :kk]
        key_hash = zlib.crc32("|".join(str(v) for v in base.iloc[0].tolist()).encode())
        rng = np.random.RandomState((seed * 1_000_003 + key_hash) % (2 ** 32))
        i = rng.randint(0, m, size=need)
        j = nbrs[i, rng.randint(0, kk, size=need)]
        u = rng.uniform(0.0, 1.0, size=(need, 1))
        synth = pd.DataFrame(x[i] + u * (x[j] - x[i]), columns=feats)
        for c in keys:
            synth[c] = base[c].iloc[0]
        synth["synthetic"] = True
        synth[label] = minority
        return pd.concat([out[[*keys, "synthetic", label, *feats]], synth[[*keys, "synthetic", label, *feats]]],
                         ignore_index=True)

    return train.select(*cols).groupBy(*keys).applyInPandas(smote, schema)


# ----------------------------------------------------------------- boosting --
def gbt_for(params: dict, label: str = "target", weight: str | None = "weight", seed: int = SEED) -> GBTClassifier:
    """MLlib boosted trees for a parameter dict in the search-grid vocabulary.

    ``gamma`` is on a different scale from MLlib's minimum information gain
    and is not used; column sampling per tree becomes sampling per node.
    """
    gbt = GBTClassifier(featuresCol="features", labelCol=label, seed=seed, maxIter=int(params.get("n_estimators") or 100),
                        maxDepth=int(params.get("max_depth") or 5), stepSize=float(params.get("learning_rate") or 0.1),
                        subsamplingRate=float(params.get("subsample") or 1.0),
                        featureSubsetStrategy=str(params.get("colsample_bytree") or "all"),
                        lossType="logistic")
    if weight:
        gbt = gbt.setWeightCol(weight)
    return gbt


def fit_stress_classifier(train: DataFrame, features: Sequence[str], params: dict, label: str = "target",
                          weighted: bool = True, keys: Sequence[str] = KEYS,
                          partitions: int | None = None) -> GBTClassificationModel:
    """Boosted trees for next-day stress, positives weighted by the class ratio.

    ``partitions`` deals the rows out evenly to so many tasks before the fit,
    which runs a job per tree level with a task for each; a small table needs one."""
    data = with_class_weight(train, label, keys) if weighted else train
    data = assemble(data.withColumn(label, F.col(label).cast("double")), features)
    if partitions:
        data = data.coalesce(1) if partitions == 1 else data.repartition(partitions)
    return gbt_for(params, label, "weight" if weighted else None).fit(data)


def score_classifier(model: GBTClassificationModel, df: DataFrame, features: Sequence[str],
                     threshold: float | None = None, keep: Sequence[str] = ("series_id", "ts")) -> DataFrame:
    """Class-1 probability and label: p > 0.5 by default, p >= t with a threshold."""
    out = model.transform(assemble(df, features))
    p = vector_to_array("probability")[1]
    pred = (p > 0.5) if threshold is None else (p >= threshold)
    return out.select(*keep, p.alias("probability"), pred.cast("int").alias("prediction"))


def sample_grid(n: int, seed: int = SEED, grid: dict = BOOST_GRID) -> list[dict]:
    """``n`` distinct seeded draws from the grid."""
    rng = np.random.RandomState(seed)
    sizes = [len(v) for v in grid.values()]
    total = int(np.prod(sizes))
    picks = rng.choice(total, size=min(n, total), replace=False)
    out = []
    for p in picks:
        cfg, rest = {}, int(p)
        for (name, values), size in zip(grid.items(), sizes):
            cfg[name] = values[rest % size]
            rest //= size
        out.append(cfg)
    return out


def tune_classifier(table: DataFrame, features: Sequence[str], n_iter: int = 25, folds: int = 5,
                    label: str = "target", seed: int = SEED, keys: Sequence[str] = KEYS, ts: str = "ts",
                    balance: str = "weight", partitions: int | None = None, ledger: Ledger | None = None,
                    parallelism: int = 5):
    """Random search scored by mean ROC AUC over expanding time folds.

    Each fold trains on all rows before its test block (oversampled inside
    the fold with ``balance='smote'``, else class-weighted); folds where the
    AUC is undefined (one class) are left out of the mean.  The best
    configuration (ties: earliest draw) is refitted on the whole table.
    Returns (trial table, refitted model, best parameters).

    ``parallelism`` folds are fitted at once.  With a ``ledger``, which must
    belong to this table, finished folds and the refitted model are taken from it.
    """
    spark = table.sparkSession
    ledger = ledger or Ledger(spark, work_dir(spark, "search"))
    setting = {"features": list(features), "folds": folds, "seed": seed, "balance": balance}
    folded = materialize(W.expanding_folds(table, folds, keys, ts))
    rows = []

    def fold_auc(cfg: dict, f: int) -> float | None:
        tr = folded.filter((F.col("fold") == f) & (F.col("role") == "train"))
        te = folded.filter((F.col("fold") == f) & (F.col("role") == "test"))
        if balance == "smote":
            tr = oversample_minority(tr, features, label, seed=seed, keys=keys).drop("synthetic")
        model = fit_stress_classifier(tr, features, cfg, label, weighted=balance != "smote", keys=keys, partitions=partitions)
        scores = score_classifier(model, te, features, keep=(*keys, ts, label)).select(
            F.lit("cv").alias("run_id"), F.lit("cv").alias("feature_set"),
            F.col(label).alias("label"), F.col("probability").alias("score"))
        return EV.roc_auc(scores).first()["auc"]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for i, cfg in enumerate(sample_grid(n_iter, seed)):
            found = pool.map(lambda f: ledger.score({**setting, "config": cfg, "fold": f}, lambda: fold_auc(cfg, f)), range(folds))
            aucs = [auc for auc in found if auc is not None]
            rows.append((i, int(cfg["n_estimators"]), int(cfg["max_depth"]), float(cfg["learning_rate"]),
                         float(cfg["subsample"]), float(cfg["colsample_bytree"]), float(cfg["gamma"]),
                         float(np.mean(aucs)) if aucs else None, len(aucs)))
    trials = spark.createDataFrame(rows, "trial_number INT, n_estimators INT, max_depth INT, learning_rate DOUBLE, "
                                         "subsample DOUBLE, colsample_bytree DOUBLE, gamma DOUBLE, "
                                         "objective DOUBLE, n_folds INT")
    scored = [r for r in rows if r[-2] is not None]
    best = max(scored, key=lambda r: (r[-2], -r[0])) if scored else rows[0]
    best_cfg = dict(zip(BOOST_GRID, best[1:1 + len(BOOST_GRID)]))
    model = ledger.model({**setting, "config": best_cfg}, GBTClassificationModel, lambda: fit_stress_classifier(
        table, features, best_cfg, label, keys=keys, partitions=partitions))
    return trials, model, best_cfg


# --------------------------------------------------------------- importance --
def split_counts(model_path: str, spark, features: Sequence[str], k: int = 25) -> DataFrame:
    """Top ``k`` features by the number of tree splits that use them, read from
    a saved tree-ensemble model's node data (leaves carry index -1)."""
    nodes = spark.read.parquet(f"{model_path.rstrip('/')}/data")
    idx = nodes.select(F.col("nodeData.split.featureIndex").alias("i")).filter(F.col("i") >= 0)
    names = spark.createDataFrame(list(enumerate(features)), "i INT, feature STRING")
    counts = idx.groupBy("i").agg(F.count(F.lit(1)).alias("n_splits")).join(names, "i")
    rank = F.row_number().over(Window.orderBy(F.col("n_splits").desc(), F.col("feature")))
    return counts.select("feature", "n_splits", rank.cast("int").alias("rank")).filter(F.col("rank") <= k)
