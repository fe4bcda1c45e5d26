"""Multi-horizon volume forecast: snapshots -> scaled training table.

Pipeline per series (one series may hold a large share of the rows, so no
step puts a whole series into one task):

1. current snapshots (``max_by`` per series and time);
2. the eight semantic indicators, gaps filled with the series median
   (exact, bounded-memory quantiles);
3. lags (1..48 rows back), trailing mean/std (6..48 rows) and targets
   (1..H rows ahead) over blocks of consecutive rows with copied margins;
4. rows with any gap dropped, then positions recomputed and each row tagged
   train / validation / test by position;
5. features scaled by median and IQR, targets by mean and population std,
   both fitted per series on train + validation rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.functions.columns import finite
from marketsignals.functions.indicators import SEMANTIC_INDICATORS, semantic_indicator_columns
from marketsignals.operators import quantiles as Q
from marketsignals.operators import windows as W
from marketsignals.session import materialize
from marketsignals.sources.snapshots import MEASURE_COLUMNS

KEYS = ("series_id",)
TARGET = "log_total_volume_24h"
INPUT_FEATURES = ["log_total_cap", "log_altcoin_cap", "btc_dominance", "active_exchanges", "log_market_pairs",
                  "zscore_12", "vol_mean_12", "vol_std_12", "vol_mean_24", "vol_std_24"]
LAGS = (1, 3, 6, 12, 24, 48)
ROLLING = (6, 12, 24, 48)
HISTORY_FEATURES = [f"{TARGET}_lag_{k}" for k in LAGS] + \
    [f"{TARGET}_{s}_{k}" for k in ROLLING for s in ("ma", "std")]
BASE_FEATURES = INPUT_FEATURES + HISTORY_FEATURES


def feature_names(use_semantic: bool) -> list[str]:
    return BASE_FEATURES + (SEMANTIC_INDICATORS if use_semantic else [])


def target_names(horizon: int = 48) -> list[str]:
    return [f"target_{h}" for h in range(1, horizon + 1)]


# Reference SQL (DuckDB): current snapshots with the forecast series, NaN as missing.
_CURRENT_Y = """
WITH cur AS (
  SELECT series_id, ts, CASE WHEN lower(CAST(log_total_volume_24h AS VARCHAR)) LIKE '%nan%' OR isinf(log_total_volume_24h) THEN NULL
                             ELSE log_total_volume_24h END AS y
  FROM market_metrics
  QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at DESC, snapshot_id DESC) = 1)
"""
LAG_FEATURES_SQL = _CURRENT_Y + "SELECT series_id, ts, " + ", ".join(
    f"lag(y, {k}) OVER (PARTITION BY series_id ORDER BY ts) AS log_total_volume_24h_lag_{k}"
    for k in (1, 3, 6, 12, 24, 48)) + " FROM cur"
ROLLING_STATS_SQL = _CURRENT_Y + "SELECT series_id, ts, " + ", ".join(
    f"avg(y) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) "
    f"AS log_total_volume_24h_ma_{k}, stddev_samp(y) OVER (PARTITION BY series_id ORDER BY ts "
    f"ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) AS log_total_volume_24h_std_{k}"
    for k in (6, 12, 24, 48)) + " FROM cur"
HORIZON_TARGETS_SQL = _CURRENT_Y + "SELECT series_id, ts, " + ", ".join(
    f"lead(y, {h}) OVER (PARTITION BY series_id ORDER BY ts) AS target_{h}" for h in range(1, 49)) + " FROM cur"


# ------------------------------------------------------------- imputation --
def median_impute(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Replace NULL, NaN and +/-infinity by the series' exact median of the rest.

    NULL where a series has no finite value of that column.
    """
    keys = list(keys)
    q = Q.group_quantiles(df, keys, cols, [0.5])
    med = Q.wide_quantiles(q, keys, {(c, 0.5): f"_med_{c}" for c in cols})
    out = df.join(_sent(med, len(cols)), keys, "left")
    return out.select(*[F.coalesce(finite(F.col(c)), F.col(f"_med_{c}")).alias(c) if c in cols else F.col(c)
                        for c in df.columns])


def semantic_indicators(snapshots: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The snapshots with the eight indicators added, gaps filled by series median."""
    out = snapshots.select("*", *[e.alias(k) for k, e in semantic_indicator_columns().items()])
    return median_impute(out, SEMANTIC_INDICATORS, keys)


# ------------------------------------------------------------ row windows --
def history_and_targets(df: DataFrame, horizon: int = 48, keys: Sequence[str] = KEYS, ts: str = "ts",
                        block_rows: int = 100_000) -> DataFrame:
    """Lags, trailing stats and targets of the forecast series, row offsets.

    Adds ``_pos`` and ``_n`` too (position within the series).  Computed over
    blocks of ``block_rows`` consecutive rows with copied margins, so a long
    series spreads over many tasks.
    """
    back, ahead = max(max(LAGS), max(ROLLING)), horizon
    p = W.positions(df, keys, ts)
    h = W.halo_blocks(p, back=back, ahead=ahead, block_rows=block_rows)
    w = W.block_window(keys)
    x = finite(F.col(TARGET))
    h = h.withColumn("_y", x)
    cols = [F.lag("_y", k).over(w).alias(f"{TARGET}_lag_{k}") for k in LAGS]
    for k in ROLLING:
        f = w.rowsBetween(1 - k, 0)
        cols += [F.avg("_y").over(f).alias(f"{TARGET}_ma_{k}"), F.stddev_samp("_y").over(f).alias(f"{TARGET}_std_{k}")]
    cols += [F.lead("_y", hh).over(w).alias(f"target_{hh}") for hh in range(1, horizon + 1)]
    return W.own_rows(h.select("*", *cols)).drop("_y")


def _present(cols: Sequence[str]) -> Column:
    """Whether every column has a finite value."""
    return reduce(and_, [finite(F.col(c).cast("double")).isNotNull() for c in cols])


def feature_rows(snapshots: DataFrame, use_semantic: bool = True, horizon: int = 0,
                 keys: Sequence[str] = KEYS, ts: str = "ts", columns: Sequence[str] | None = None) -> DataFrame:
    """Rows on which every snapshot measure and feature, and each target up to
    ``horizon``, is present (NaN and infinity count as missing).  Without a
    horizon no future value is needed, so a series' newest rows are included.

    ``columns`` are the features and targets to return, all of them by default;
    which rows are returned does not depend on it."""
    keys, feats, targets = list(keys), feature_names(use_semantic), target_names(horizon)
    wanted = [c for c in [*feats, *targets] if columns is None or c in columns]
    given = [c for c in feats if c not in HISTORY_FEATURES]
    rows = semantic_indicators(snapshots, keys) if use_semantic else snapshots
    # The history is taken over blocks of rows, which are shuffled: of the other columns only the wanted ones go along.
    rows = rows.select(*keys, ts, TARGET, *[F.col(c).cast("double").alias(c) for c in given if c in wanted],
                       _present(list(dict.fromkeys([*MEASURE_COLUMNS, *given]))).alias("_whole"))
    # Positions read their input twice, so each input is checkpointed once.
    full = history_and_targets(materialize(rows) if use_semantic else rows, horizon, keys, ts)
    return full.filter(F.col("_whole") & _present([*HISTORY_FEATURES, *targets])).select(*keys, ts, *wanted)


def forecast_table(snapshots: DataFrame, use_semantic: bool = True, horizon: int = 48,
                   keys: Sequence[str] = KEYS, ts: str = "ts", columns: Sequence[str] | None = None) -> DataFrame:
    """Unscaled training table: keys, ts, split, and the features and targets, or those among ``columns``.

    A complete series of n rows keeps n - 48 - H (see ``feature_rows``).
    The split is taken after the drop.  The rows are stored once, so callers may
    read the table several times, and each reading takes only the columns it needs.
    """
    keys = list(keys)
    kept = materialize(feature_rows(snapshots, use_semantic, horizon, keys, ts, columns))
    return W.split_by_time(kept, keys, ts).select(*keys, ts, "split", *[c for c in kept.columns if c not in (*keys, ts)])


# ----------------------------------------------------------------- scaling --
FIT_SPLITS = ("train", "validation")
#: Statistics that are sent to every task instead of shuffling the rows that they scale.
SENT_STATISTICS = 1_000_000


def _sent(stats: DataFrame, per_row: int = 1) -> DataFrame:
    """The stored statistics, marked to be sent to every task if they are few."""
    stats = materialize(stats)
    return F.broadcast(stats) if stats.count() * per_row <= SENT_STATISTICS else stats


def robust_stats(table: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEYS,
                 fit_splits: Sequence[str] = FIT_SPLITS) -> DataFrame:
    """Per series and column: median and IQR (0 counts as 1) of the fit rows,
    in long form ``keys, column, center, scale``."""
    keys = list(keys)
    fit = table.filter(F.col("split").isin(list(fit_splits)))
    q = Q.group_quantiles(fit, keys, cols, [0.25, 0.5, 0.75])
    st = q.groupBy(*keys, "column").agg(
        F.max(F.when(F.col("prob") == 0.5, F.col("q"))).alias("center"),
        (F.max(F.when(F.col("prob") == 0.75, F.col("q"))) - F.max(F.when(F.col("prob") == 0.25, F.col("q"))))
        .alias("iqr"))
    return st.select(*keys, "column", "center",
                     F.when(F.col("iqr") == 0, F.lit(1.0)).otherwise(F.col("iqr")).alias("scale"))


def standard_stats(table: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEYS,
                   fit_splits: Sequence[str] = FIT_SPLITS) -> DataFrame:
    """Per series and column: mean and population std (0 counts as 1) of the
    fit rows, in long form ``keys, column, center, scale``."""
    keys = list(keys)
    fit = table.filter(F.col("split").isin(list(fit_splits)))
    wide = fit.groupBy(*keys).agg(*[f(finite(F.col(c).cast("double"))).alias(f"{c}_{n}") for c in cols
                                    for n, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    st = wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}_mean").alias("center"), F.col(f"{c}_sd").alias("sd")) for c in cols])).alias("c"))
    return st.select(*keys, "c.column", "c.center", F.when(F.col("c.sd") == 0, F.lit(1.0)).otherwise(F.col("c.sd")).alias("scale"))


def apply_scaling(table: DataFrame, stats: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """(x - center) / scale for each column, with the series' statistics.

    The statistics are one row per series after pivoting.
    """
    keys = list(keys)
    wide = stats.groupBy(*keys).agg(*[
        F.struct(F.max(F.when(F.col("column") == c, F.col("center"))).alias("c"),
                 F.max(F.when(F.col("column") == c, F.col("scale"))).alias("s")).alias(f"_st_{i}")
        for i, c in enumerate(cols)])
    out = table.join(_sent(wide, len(cols)), keys, "left")
    idx = {c: i for i, c in enumerate(cols)}
    return out.select(*[((F.col(c) - F.col(f"_st_{idx[c]}.c")) / F.col(f"_st_{idx[c]}.s")).alias(c)
                        if c in idx else F.col(c) for c in table.columns])


def scaled_training_table(snapshots: DataFrame, use_semantic: bool = True, horizon: int = 48,
                          keys: Sequence[str] = KEYS, ts: str = "ts"):
    """(scaled table, feature statistics, target statistics)."""
    table = forecast_table(snapshots, use_semantic, horizon, keys, ts)
    feats, targets = feature_names(use_semantic), target_names(horizon)
    fstats = materialize(robust_stats(table, feats, keys))
    tstats = materialize(standard_stats(table, targets, keys))
    scaled = apply_scaling(apply_scaling(table, fstats, feats, keys), tstats, targets, keys)
    return scaled, fstats, tstats


def complete_rows(snapshots: DataFrame, horizon: int = 0, keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """The rows of both feature sets, worked out and stored once.

    All features, the targets, and ``trains``: whether every target is present.
    Gaps of an indicator are filled with the series' median, so it is missing in
    all rows of a series or in none; ``of_feature_set`` leaves such series out of
    the semantic set."""
    keys, targets = list(keys), target_names(horizon)
    given = [*INPUT_FEATURES, *SEMANTIC_INDICATORS]
    rows = semantic_indicators(snapshots, keys).select(
        *keys, ts, TARGET, *[F.col(c).cast("double").alias(c) for c in given],
        _present(list(dict.fromkeys([*MEASURE_COLUMNS, *INPUT_FEATURES]))).alias("_whole"))
    full = history_and_targets(materialize(rows), horizon, keys, ts).filter(F.col("_whole") & _present(HISTORY_FEATURES))
    trains = _present(targets) if targets else F.lit(True)
    return materialize(full.select(*keys, ts, *feature_names(True), *targets, trains.alias("trains")))


def of_feature_set(rows: DataFrame, use_semantic: bool) -> DataFrame:
    """Those of the ``complete_rows`` that have all features of the set."""
    return rows.filter(_present(SEMANTIC_INDICATORS)) if use_semantic else rows


def fit_scaling(table: DataFrame, horizon: int = 48, keys: Sequence[str] = KEYS) -> dict[bool, tuple[DataFrame, DataFrame]]:
    """(feature statistics, target statistics) of the baseline (False) and the semantic set (True).

    ``table`` holds the training rows among the ``complete_rows``, with their splits."""
    keys = list(keys)
    fstats = materialize(robust_stats(table, feature_names(True), keys))
    tstats = materialize(standard_stats(table, target_names(horizon), keys))
    lacking = materialize(fstats.filter(F.col("column").isin(SEMANTIC_INDICATORS) & F.col("center").isNull()).select(*keys).distinct())
    return {False: (fstats.filter(F.col("column").isin(BASE_FEATURES)), tstats),
            True: (fstats.join(lacking, keys, "left_anti"), tstats.join(lacking, keys, "left_anti"))}


def horizon_stats(tstats: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Target statistics keyed by horizon: ``keys, horizon, mean, std``."""
    return tstats.select(*keys, F.substring_index("column", "_", -1).cast("int").alias("horizon"),
                         F.col("center").alias("mean"), F.col("scale").alias("std"))


def inverse_scale(pred: DataFrame, stats: DataFrame, keys: Sequence[str] = KEYS,
                  cols: Sequence[str] = ("y", "yhat")) -> DataFrame:
    """Scaled (y, yhat) rows -> log-volume units: z * std + mean for that
    series and horizon.  Rows without statistics are left out."""
    keys = list(keys)
    out = pred.join(_sent(stats), [*keys, "horizon"])
    return out.select(*[(F.col(c) * F.col("std") + F.col("mean")).alias(c) if c in cols else F.col(c)
                        for c in pred.columns])


def long_targets(df: DataFrame, horizon: int, keys: Sequence[str] = KEYS, ts: str = "ts",
                 prefix: str = "target_", name: str = "y") -> DataFrame:
    """Wide ``target_h`` columns -> rows ``keys, ts, horizon, y``."""
    return df.select(*keys, ts, F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"{prefix}{h}").alias(name)) for h in range(1, horizon + 1)
    ])).alias("t")).select(*keys, ts, "t.horizon", f"t.{name}")
