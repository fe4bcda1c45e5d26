"""Anomaly flags, event labels and the stress-precedes-panic tests.

All statistics are per series over its whole history.  Daily panels hold one
row per calendar day, so every per-series window here fits one task; the
flags, scores and labels of one series are computed in a single window stage
sharing one exchange on the series key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketsignals.functions.columns import div, flag, ln1p
from marketsignals.operators import windows as W

KEYS = ("series_id",)

# Panel measures and the flags derived from their one-row change:
# name -> (measure, tail, quantile); tail 'low' flags changes strictly below
# the quantile, 'high' strictly above.
TAIL_FLAGS = {
    "btc_crash": ("btc_price", "low", 0.05), "btc_pump": ("btc_price", "high", 0.95),
    "eth_crash": ("eth_price", "low", 0.05), "eth_pump": ("eth_price", "high", 0.95),
    "tvl_drop": ("defi_tvl", "low", 0.05), "tvl_pump": ("defi_tvl", "high", 0.95),
    "fees_spike": ("fees", "high", 0.95),
}
ZSCORE_FLAGS = {"volume_spike": "volume", "btc_volume_spike": "btc_volume", "eth_volume_spike": "eth_volume"}
PANEL_MEASURES = ["btc_price", "btc_volume", "eth_price", "eth_volume", "fees", "stablecoins_supply",
                  "defi_tvl", "market_cap", "volume", "fng_value"]


def tail_flags(df: DataFrame, flags: dict[str, tuple[str, str, float]] | None = None,
               keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """Flag one-row changes in a series' lower or upper tail.

    Quantiles interpolate linearly over all non-null changes of the series.
    A missing change gives 0.
    """
    flags = flags or TAIL_FLAGS
    w = W.series_window(keys, ts)
    whole = Window.partitionBy(*keys)
    measures = sorted({m for m, _, _ in flags.values()})
    out = df.select("*", *[W.pct_change_col(m, 1, w).alias(f"_chg_{m}") for m in measures])
    quantiles = {}
    for name, (m, tail, p) in flags.items():
        quantiles.setdefault((m, p), f"_q_{m}_{int(round(p * 100))}")
    out = out.select("*", *[F.percentile(f"_chg_{m}", F.lit(p)).over(whole).alias(q)
                            for (m, p), q in quantiles.items()])
    exprs = []
    for name, (m, tail, p) in flags.items():
        chg, q = F.col(f"_chg_{m}"), F.col(quantiles[(m, p)])
        exprs.append(flag(chg < q if tail == "low" else chg > q).alias(name))
    out = out.select("*", *exprs)
    return out.drop(*[f"_chg_{m}" for m in measures], *quantiles.values())


def zscore_spikes(df: DataFrame, cols: dict[str, str] | None = None, z: float = 3.0,
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """Flag ln(x + 1) more than ``z`` sample deviations above the series mean."""
    cols = cols or ZSCORE_FLAGS
    whole = Window.partitionBy(*keys)
    exprs = []
    for name, c in cols.items():
        v = ln1p(c)
        score = div(v - F.avg(v).over(whole), F.stddev_samp(v).over(whole))
        exprs.append(flag(score > z).alias(name))
    return df.select("*", *exprs)


def sentiment_flags(df: DataFrame, col: str = "fng_value", low: float = 20, high: float = 80) -> DataFrame:
    """extreme_fear = index < low; extreme_greed = index > high (both strict)."""
    return df.select("*", flag(F.col(col) < low).alias("extreme_fear"),
                     flag(F.col(col) > high).alias("extreme_greed"))


def event_scores(df: DataFrame) -> DataFrame:
    """panic_score (0-3) and stress_score (0-2) from the component flags."""
    return df.select("*",
                     (F.greatest("btc_crash", "eth_crash") + F.col("volume_spike") + F.col("extreme_fear"))
                     .cast("int").alias("panic_score"),
                     (F.col("tvl_drop") + F.col("fees_spike")).cast("int").alias("stress_score"))


def event_labels(df: DataFrame, min_score: int = 2) -> DataFrame:
    """Panic, DeFi stress and pure-stress (stress without panic) day labels."""
    out = event_scores(df)
    return out.select("*", flag(F.col("panic_score") >= min_score).alias("is_panic_day"),
                      flag(F.col("stress_score") >= min_score).alias("is_defi_stress_day"),
                      flag((F.col("stress_score") >= min_score) & (F.col("panic_score") < min_score))
                      .alias("is_pure_stress_day"))


def label_events(panel: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts", look_ahead: int = 5) -> DataFrame:
    """Every flag, score and label of the study, plus look-ahead and target."""
    out = tail_flags(panel, keys=keys, ts=ts)
    out = zscore_spikes(out, keys=keys)
    out = sentiment_flags(out)
    out = event_labels(out)
    out = W.forward_event_flag(out, "is_panic_day", look_ahead, keys=keys, ts=ts)
    return W.next_row_label(out, "is_pure_stress_day", "target", keys=keys, ts=ts)


# -------------------------------------------------------- event summaries --
def first_event_days(labelled: DataFrame, k: int = 15, min_score: int = 2,
                     keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """The earliest ``k`` panic days and stress days of each series."""
    kinds = F.array(
        F.when(F.col("panic_score") >= min_score, F.struct(F.lit("panic").alias("kind"), F.col("panic_score").alias("score"))),
        F.when(F.col("stress_score") >= min_score, F.struct(F.lit("stress").alias("kind"), F.col("stress_score").alias("score"))))
    ev = (labelled.select("*", F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("_e"))
          .select("*", F.col("_e.kind").alias("kind"), F.col("_e.score").alias("score")))
    rank = F.row_number().over(Window.partitionBy(*keys, "kind").orderBy(ts))
    return (ev.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select(*keys, ts, "kind", "rank", F.col("score").cast("int").alias("score"), "btc_crash", "eth_crash",
                    "volume_spike", "extreme_fear", "tvl_drop", "fees_spike"))


def shared_event_days(labelled: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """Days that are both panic days and DeFi stress days."""
    return labelled.filter((F.col("is_panic_day") == 1) & (F.col("is_defi_stress_day") == 1)).select(*keys, ts)


def overlap_summary(labelled: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Panic, stress and shared day counts; overlap_pct = 100 * shared / stress."""
    return (labelled.groupBy(*keys).agg(
        F.count_if(F.col("is_panic_day") == 1).alias("panic_days"),
        F.count_if(F.col("is_defi_stress_day") == 1).alias("stress_days"),
        F.count_if((F.col("is_panic_day") == 1) & (F.col("is_defi_stress_day") == 1)).alias("shared_days"))
        .withColumn("overlap_pct", div(100.0 * F.col("shared_days"), F.col("stress_days"))))


#: The 95 % point of the chi-square distribution with one degree of freedom.
CHI_SQUARE_95 = 3.841459


def lead_profile(labelled: DataFrame, leads: int = 30, keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """Whether a pure-stress day warns of a panic day 1 to ``leads`` rows later, over all series together.

    Each series gives a 2x2 table per lead.  Their Mantel-Haenszel odds ratio
    and chi-square compare days within a series only, so series that panic more
    often than others don't look like a warning.  Leads without pairs have
    counts of 0."""
    w = Window.partitionBy(*keys).orderBy(ts)
    panic, stress = (F.coalesce(F.col(c) == 1, F.lit(False)) for c in ("is_panic_day", "is_pure_stress_day"))
    rows = labelled.select(*keys, ts, panic.alias("panic"), stress.alias("stress"))
    later = [F.struct(F.lit(d).alias("lead"), F.lead("panic", d).over(w).alias("panic")) for d in range(1, leads + 1)]
    pairs = (rows.select(*keys, "stress", F.array(*later).alias("later")).select(*keys, "stress", F.inline("later"))
             .filter("panic is not null"))
    a, b, c, e, n = map(F.col, "abcen")
    tables = pairs.groupBy(*keys, "lead").agg(
        F.count_if(F.expr("stress and panic")).cast("double").alias("a"), F.count_if(F.expr("stress and not panic")).cast("double").alias("b"),
        F.count_if(F.expr("not stress and panic")).cast("double").alias("c"),
        F.count_if(F.expr("not stress and not panic")).cast("double").alias("e")).withColumn("n", a + b + c + e)
    excess = a - (a + b) * (a + c) / n
    spread = F.when(n > 1, (a + b) * (c + e) * (a + c) * (b + e) / (n * n * (n - 1)))
    sums = tables.groupBy("lead").agg(
        F.sum(a + b).alias("n_stress"), F.sum(a).alias("stress_panic"), F.sum(c + e).alias("n_other"), F.sum(c).alias("other_panic"),
        F.sum(a * e / n).alias("_for"), F.sum(b * c / n).alias("_against"),
        F.sum(F.when(n > 1, excess)).alias("_excess"), F.sum(spread).alias("_spread"))
    chi2 = F.try_divide(F.pow(F.greatest(F.abs("_excess") - 0.5, F.lit(0.0)), F.lit(2)), F.col("_spread"))
    every = labelled.sparkSession.range(1, leads + 1).select(F.col("id").cast("int").alias("lead"))
    counts = [F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name)
              for name in ("n_stress", "stress_panic", "n_other", "other_panic")]
    return every.join(sums, "lead", "left").select(
        "lead", *counts, F.try_divide("_for", "_against").alias("odds_ratio"), chi2.alias("chi2"),
        ((F.col("_excess") > 0) & (chi2 > CHI_SQUARE_95)).alias("warns"))


def contingency_table(labelled: DataFrame, row: str = "is_pure_stress_day", col: str = "panic_in_next_days",
                      keys: Sequence[str] = KEYS) -> DataFrame:
    """2x2 counts n00, n01, n10, n11 of (row, col) over rows where both are known."""
    r, c = F.col(row), F.col(col)
    known = labelled.filter(r.isNotNull() & c.isNotNull())
    return known.groupBy(*keys).agg(*[
        F.count_if((r == a) & (c == b)).alias(f"n{a}{b}") for a in (0, 1) for b in (0, 1)])


@F.pandas_udf(T.DoubleType())
def _erfc(x: pd.Series) -> pd.Series:
    return x.map(lambda v: math.erfc(v) if v is not None and not math.isnan(v) else float("nan"))


def _full_table(t: DataFrame):
    n00, n01, n10, n11 = (F.col(f"n{a}{b}").cast("double") for a in (0, 1) for b in (0, 1))
    full = ((n00 + n01) > 0) & ((n10 + n11) > 0) & ((n00 + n10) > 0) & ((n01 + n11) > 0)
    return n00, n01, n10, n11, full


def chi_square_test(table: DataFrame, alpha: float = 0.05, keys: Sequence[str] = KEYS) -> DataFrame:
    """Yates-corrected chi-square test of a 2x2 table per series.

    chi2 = N * max(0, |n00 n11 - n01 n10| - N/2)^2 / (product of margins);
    with one degree of freedom p = erfc(sqrt(chi2 / 2)).  NULL without a full
    table.
    """
    n00, n01, n10, n11, full = _full_table(table)
    n = n00 + n01 + n10 + n11
    chi2 = n * F.pow(F.greatest(F.lit(0.0), F.abs(n00 * n11 - n01 * n10) - n / 2), 2) / \
        ((n00 + n01) * (n10 + n11) * (n00 + n10) * (n01 + n11))
    out = table.select(*keys, F.when(full, chi2).alias("chi2"))
    out = out.withColumn("p_value", F.when(F.col("chi2").isNotNull(), _erfc(F.sqrt(F.col("chi2") / 2))))
    return out.withColumn("reject", F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha))


def _upper_tail(row1: int, col1: int, n: int, x: int) -> float:
    """P(X >= x) for X hypergeometric: n items, col1 marked, row1 drawn."""
    lo, hi = max(0, row1 + col1 - n), min(row1, col1)

    def logp(k: int) -> float:
        return (math.lgamma(col1 + 1) - math.lgamma(k + 1) - math.lgamma(col1 - k + 1)
                + math.lgamma(n - col1 + 1) - math.lgamma(row1 - k + 1) - math.lgamma(n - col1 - row1 + k + 1)
                - math.lgamma(n + 1) + math.lgamma(row1 + 1) + math.lgamma(n - row1 + 1))

    if x <= lo:
        return 1.0
    terms_up = [logp(k) for k in range(max(x, lo), hi + 1)]
    if not terms_up:
        return 0.0
    m = max(terms_up)
    up = math.exp(m) * sum(math.exp(t - m) for t in terms_up)
    return min(1.0, up)


@F.pandas_udf(T.DoubleType())
def _fisher_greater(n00: pd.Series, n01: pd.Series, n10: pd.Series, n11: pd.Series) -> pd.Series:
    out = []
    for a, b, c, d in zip(n00, n01, n10, n11):
        n = int(a + b + c + d)
        out.append(_upper_tail(int(c + d), int(b + d), n, int(d)))
    return pd.Series(out, dtype="float64")


def fisher_exact_test(table: DataFrame, alpha: float = 0.05, keys: Sequence[str] = KEYS) -> DataFrame:
    """One-sided Fisher exact test per series: P(X >= n11), margins fixed.

    odds_ratio = n00 n11 / (n01 n10), NULL when the divisor is 0.  NULL
    results without a full table.
    """
    n00, n01, n10, n11, full = _full_table(table)
    out = table.select(*keys, "n00", "n01", "n10", "n11", full.alias("_full"))
    out = out.select(*keys, F.when(F.col("_full"), div(n00 * n11, n01 * n10)).alias("odds_ratio"),
                     F.when(F.col("_full"), _fisher_greater("n00", "n01", "n10", "n11")).alias("p_value"))
    return out.withColumn("reject", F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha))


# ------------------------------------------------------------ diagnostics --
def correlation_matrix(df: DataFrame, cols: Sequence[str] = tuple(PANEL_MEASURES),
                       keys: Sequence[str] = KEYS) -> DataFrame:
    """Pearson r of every ordered column pair per series, over rows where both
    are present; NULL with fewer than two rows or a zero variance.

    Each row is unpivoted into one ``(a, b, x, y)`` row per unordered pair
    and aggregated by series and pair with four ``regr_*`` sums.  The partial
    aggregation collapses the pairs of a partition before the shuffle, and
    the plan keeps four aggregates instead of four per pair.
    """
    keys = list(keys)
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y"))
        for a, b in pairs])).alias("p")).select(*keys, "p.*")
    stats = stacked.groupBy(*keys, "a", "b").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_count("y", "x").alias("n"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok, F.when(F.col("a") == F.col("b"), F.lit(1.0))
               .otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    both = F.array(F.struct(F.col("a").alias("col_a"), F.col("b").alias("col_b"), r.alias("r")),
                   F.when(F.col("a") != F.col("b"),
                          F.struct(F.col("b").alias("col_a"), F.col("a").alias("col_b"), r.alias("r"))))
    return (stats.select(*keys, F.explode(F.filter(both, lambda e: e.isNotNull())).alias("e"))
            .select(*keys, "e.col_a", "e.col_b", "e.r"))
