"""Evaluation of stored forecasts and classifier scores.

Regression metrics are two-level aggregations (per horizon, then per group).
Classifier metrics start from counts per distinct score; cumulative counts
from the top score down are built in two levels, per score bucket and
within a bucket, so no group's whole score list lands in one task.  Every
curve point then knows its predecessor from its own counts (the previous
threshold's TP and FP are this one's minus this score's), so the trapezoid
area needs no ordered pass either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsignals.functions.columns import div

SCORE_GROUP = ("run_id", "feature_set")
SCORE_BUCKETS = 1024


# --------------------------------------------------------------- forecasts --
def clean_forecasts(df: DataFrame, id_col: str = "forecast_id") -> DataFrame:
    """Rows with an observed value and a finite forecast, stored duplicates once."""
    ok = F.col("y").isNotNull() & F.col("yhat").isNotNull() & ~F.isnan("yhat") & ~F.isnan("y")
    cols = [c for c in df.columns if c != id_col]
    return df.filter(ok).dropDuplicates(cols) if id_col in df.columns else df.filter(ok)


def forecast_skill(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Mean absolute error of forecasts against that of a naive one, per group and horizon.

    ``skill`` is the share of the naive error that the forecasts save: above 0
    they are better.  NULL if the naive forecasts are all right."""
    return df.groupBy(*groups, "horizon").agg(
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"), F.avg(F.abs(F.col("y") - F.col("naive"))).alias("naive_mae"),
        F.count(F.lit(1)).alias("n_rows")).select(
        *groups, "horizon", "mae", "naive_mae", (1 - F.try_divide("mae", "naive_mae")).alias("skill"), "n_rows")


def regression_metrics(df: DataFrame, group: Sequence[str] = ("run_id", "model")) -> DataFrame:
    """MAE and MSE per horizon, R^2 = 1 - SSE/SST per horizon, then averaged
    over the horizons present; RMSE = sqrt(mean MSE).  A constant target gives
    R^2 of 1 when every forecast matches it, else 0."""
    group = list(group)
    err = F.col("y") - F.col("yhat")
    per_h = df.groupBy(*group, "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae_h"), F.avg(err * err).alias("mse_h"),
        F.sum(err * err).alias("sse"), (F.var_pop("y") * F.count("y")).alias("sst"))
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).otherwise(
        F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return per_h.withColumn("r2_h", r2).groupBy(*group).agg(
        F.avg("mae_h").alias("mae"), F.sqrt(F.avg("mse_h")).alias("rmse"), F.avg("r2_h").alias("r2"),
        F.sum("n").alias("n_rows"))


def model_leaderboard(df: DataFrame) -> DataFrame:
    """Per feature set, models ranked by MAE over all their runs (ties: name)."""
    m = regression_metrics(clean_forecasts(df), ("feature_set", "model"))
    rank = F.row_number().over(Window.partitionBy("feature_set").orderBy("mae", "model"))
    return m.select("feature_set", "model", rank.cast("int").alias("rank"), "mae", "rmse", "r2")


# ------------------------------------------------------------------ scores --
def clean_scores(df: DataFrame, key: Sequence[str] = ("run_id", "series_id", "day", "feature_set"),
                 id_col: str = "score_id") -> DataFrame:
    """Rows with a label and a score; rows stored twice for one key count once
    (the lowest id is kept)."""
    known = df.filter(F.col("label").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))
    keep = F.min_by(F.struct("label", "score", *[c for c in df.columns if c not in (*key, "label", "score")]),
                    F.col(id_col))
    out = known.groupBy(*key).agg(keep.alias("r"))
    return out.select(*key, "r.*")


def score_counts(scores: DataFrame, group: Sequence[str] = SCORE_GROUP) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return scores.groupBy(*group, "score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                               F.count_if(F.col("label") != 1).alias("neg"))


def cumulative_from_top(counts: DataFrame, group: Sequence[str] = SCORE_GROUP,
                        buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add ``tp``/``fp`` (rows scoring at or above each distinct score) and the
    group totals ``P``/``N``, in two levels: bucket offsets from a small table
    of bucket totals, plus running sums inside each bucket."""
    group = list(group)
    b = F.floor(F.greatest(F.least(F.col("score"), F.lit(1e12)), F.lit(-1e12)) * buckets)
    c = counts.withColumn("_b", b)
    tot = c.groupBy(*group, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*group).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    tot = tot.select(*group, "_b", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_ap"),
                     F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_an"),
                     F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    inside = Window.partitionBy(*group, "_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    c = c.select("*", F.sum("pos").over(inside).alias("_ip"), F.sum("neg").over(inside).alias("_in"))
    return (c.join(tot, [*group, "_b"])
            .select(*group, "score", "pos", "neg", (F.col("_ap") + F.col("_ip")).alias("tp"),
                    (F.col("_an") + F.col("_in")).alias("fp"), "P", "N"))


def roc_auc(scores: DataFrame, group: Sequence[str] = SCORE_GROUP) -> DataFrame:
    """P(score of a random positive > that of a random negative), ties half.
    NULL when the group lacks a class."""
    group = list(group)
    cum = cumulative_from_top(score_counts(scores, group), group)
    # Negatives strictly below this score = N - fp.
    term = F.col("pos") * (F.col("N") - F.col("fp")) + 0.5 * F.col("pos") * F.col("neg")
    agg = cum.groupBy(*group).agg(F.sum(term).alias("_w"), F.first("P").alias("n_pos"), F.first("N").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*group, auc.alias("auc"), F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))


def _curve(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    cum = cumulative_from_top(score_counts(scores, group), group)
    prec = div(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = div(F.col("tp"), F.col("P"))
    tp0, fp0 = F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    prec0 = F.when(tp0 + fp0 == 0, F.lit(1.0)).otherwise(div(tp0, tp0 + fp0))
    rec0 = div(tp0, F.col("P"))
    return cum.select(*group, F.col("score").alias("threshold"), prec.alias("precision"), rec.alias("recall"),
                      prec0.alias("_p0"), rec0.alias("_r0"), "P")


def pr_curve(scores: DataFrame, group: Sequence[str] = SCORE_GROUP) -> DataFrame:
    """Precision and recall at each distinct score (score >= t predicted
    positive), plus the end point (threshold NULL, recall 0, precision 1)."""
    group = list(group)
    pts = _curve(scores, group).select(*group, "threshold", "precision", "recall")
    ends = scores.select(*group).distinct().select(*group, F.lit(None).cast("double").alias("threshold"),
                                                   F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(ends)


def pr_auc(scores: DataFrame, group: Sequence[str] = SCORE_GROUP) -> DataFrame:
    """Trapezoid area under the PR curve by recall, end point included (not
    average precision).  NULL without a positive row."""
    group = list(group)
    pts = _curve(scores, group)
    area = (F.col("recall") - F.col("_r0")) * (F.col("precision") + F.col("_p0")) / 2
    agg = pts.groupBy(*group).agg(F.sum(area).alias("a"), F.first("P").alias("P"))
    return agg.select(*group, F.when(F.col("P") > 0, F.col("a")).alias("pr_auc"))


def best_f1_threshold(scores: DataFrame, group: Sequence[str] = SCORE_GROUP) -> DataFrame:
    """Threshold with the highest F1 (0 when P + R = 0); ties: lowest threshold."""
    group = list(group)
    pts = _curve(scores, group)
    pr, rc = F.coalesce("precision", F.lit(0.0)), F.coalesce("recall", F.lit(0.0))
    f1 = F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))
    pts = pts.withColumn("f1", f1)
    best = F.max_by(F.struct("threshold", "f1", "precision", "recall"), F.struct(F.col("f1"), -F.col("threshold")))
    return pts.groupBy(*group).agg(best.alias("b")).select(*group, "b.threshold", "b.f1", "b.precision", "b.recall")


def classification_report(scores: DataFrame, threshold: float | Column | None = None,
                          group: Sequence[str] = SCORE_GROUP) -> DataFrame:
    """Per class precision, recall, F1 and support; macro and weighted
    averages; accuracy.  score > 0.5 is positive by default, score >= t with
    a threshold, which may be a column.  0 on a division by zero."""
    group = list(group)
    pred = (F.col("score") > 0.5) if threshold is None else (F.col("score") >= threshold)
    y = F.col("label") == 1
    c = scores.groupBy(*group).agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                                   F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))

    def z(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    p1, r1, p0, r0 = z(tp, tp + fp), z(tp, tp + fn), z(tn, tn + fn), z(tn, tn + fp)
    f1_1, f1_0 = z(2 * p1 * r1, p1 + r1), z(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    def row(cls, p, r, f, sup):
        return F.struct(F.lit(cls).alias("cls"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        sup.alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", z(p0 * s0 + p1 * s1, n), z(r0 * s0 + r1 * s1, n), z(f1_0 * s0 + f1_1 * s1, n), n),
        row("accuracy", none, none, z(tp + tn, n), n))
    return c.select(*group, F.inline(rows)).select(*group, "cls", "precision", "recall", "f1",
                                                    F.col("support").cast("long").alias("support"))


def holdout_threshold_report(scores: DataFrame) -> DataFrame:
    """Report every feature set's validation and test scores at the threshold
    with the highest F1 on its validation scores, over all runs and series.

    Feature sets without a positive validation row are left out."""
    validation = scores.filter(F.col("split") == "validation")
    known = validation.groupBy("feature_set").agg(F.count_if(F.col("label") == 1).alias("n")).filter("n > 0").select("feature_set")
    chosen = best_f1_threshold(validation, ["feature_set"]).join(known, "feature_set").select("feature_set", "threshold")
    held = scores.filter(F.col("split").isin("validation", "test")).join(chosen, "feature_set")
    return (classification_report(held, F.col("threshold"), ["feature_set", "split", "threshold"])
            .select("feature_set", "split", "cls", "threshold", "precision", "recall", "f1", "support"))


def compare_feature_sets(scores: DataFrame, margin: float = 1.05, base: str = "base",
                         semantic: str = "semantic") -> DataFrame:
    """Per run: semantic wins when its PR AUC is strictly above margin x base."""
    a = pr_auc(scores)
    runs = scores.select("run_id").distinct()
    wide = a.groupBy("run_id").agg(
        F.max(F.when(F.col("feature_set") == base, F.col("pr_auc"))).alias("base_pr_auc"),
        F.max(F.when(F.col("feature_set") == semantic, F.col("pr_auc"))).alias("semantic_pr_auc"))
    out = runs.join(wide, "run_id", "left")
    return out.select("run_id", "base_pr_auc", "semantic_pr_auc",
                      F.when(F.col("base_pr_auc").isNotNull() & F.col("semantic_pr_auc").isNotNull(),
                             F.col("semantic_pr_auc") > margin * F.col("base_pr_auc")).alias("semantic_wins"))


# ----------------------------------------------------- reference SQL (DuckDB) --
# NaN is tested on the value's text: some stored NaN values escape DuckDB's isnan.
_CLEAN_SCORES = """
WITH s AS (
  SELECT run_id, feature_set, label, score FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, series_id, day, feature_set ORDER BY score_id) AS rn
    FROM stress_scores WHERE label IS NOT NULL AND score IS NOT NULL AND lower(CAST(score AS VARCHAR)) NOT LIKE '%nan%') WHERE rn = 1),
c AS (SELECT run_id, feature_set, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM s GROUP BY ALL),
k AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY run_id, feature_set) AS p_all,
             sum(neg) OVER (PARTITION BY run_id, feature_set) AS n_all
      FROM c WINDOW w AS (PARTITION BY run_id, feature_set ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pts AS (SELECT *, tp / (tp + fp) AS prec, CASE WHEN p_all > 0 THEN tp / p_all END AS rec,
               CASE WHEN tp - pos + fp - neg = 0 THEN 1.0 ELSE (tp - pos) / (tp - pos + fp - neg) END AS prec0,
               CASE WHEN p_all > 0 THEN (tp - pos) / p_all END AS rec0 FROM k)
"""
ROC_AUC_SQL = _CLEAN_SCORES + """
SELECT run_id, feature_set,
       CASE WHEN max(p_all) > 0 AND max(n_all) > 0
            THEN sum(pos * (n_all - fp) + 0.5 * pos * neg) / (max(p_all) * max(n_all)) END AS auc,
       CAST(max(p_all) AS BIGINT) AS n_pos, CAST(max(n_all) AS BIGINT) AS n_neg
FROM pts GROUP BY ALL
"""
PR_AUC_SQL = _CLEAN_SCORES + """
SELECT run_id, feature_set,
       CASE WHEN max(p_all) > 0 THEN sum((rec - rec0) * (prec + prec0) / 2) END AS pr_auc
FROM pts GROUP BY ALL
"""
BEST_F1_THRESHOLD_SQL = _CLEAN_SCORES + """
SELECT run_id, feature_set, score AS threshold, f1, prec AS precision, rec AS recall FROM (
  SELECT *, CASE WHEN coalesce(prec, 0) + coalesce(rec, 0) > 0
                 THEN 2 * coalesce(prec, 0) * coalesce(rec, 0) / (coalesce(prec, 0) + coalesce(rec, 0))
                 ELSE 0.0 END AS f1 FROM pts)
QUALIFY row_number() OVER (PARTITION BY run_id, feature_set ORDER BY f1 DESC, score) = 1
"""
REGRESSION_METRICS_SQL = """
WITH f AS (SELECT DISTINCT run_id, series_id, model, feature_set, origin_ts, horizon, y, yhat
           FROM volume_forecasts WHERE y IS NOT NULL AND yhat IS NOT NULL AND lower(CAST(yhat AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(y AS VARCHAR)) NOT LIKE '%nan%'),
h AS (SELECT run_id, model, horizon, count(*) AS n, avg(abs(y - yhat)) AS mae_h, avg((y - yhat) * (y - yhat)) AS mse_h,
             sum((y - yhat) * (y - yhat)) AS sse, var_pop(y) * count(y) AS sst FROM f GROUP BY ALL)
SELECT run_id, model, avg(mae_h) AS mae, sqrt(avg(mse_h)) AS rmse,
       avg(CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END) AS r2,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM h GROUP BY ALL
"""
