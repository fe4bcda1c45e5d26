"""Stress study: do pure DeFi-stress days precede market-panic days?

Panel -> tail, z-score and sentiment flags -> panic and stress scores and
labels -> five-row look-ahead flag and next-day target -> per-series 2x2
table -> Yates chi-square and one-sided Fisher tests, plus an overlap
summary.  One lazy plan; the labels of a series come out of window stages
sharing one exchange on the series key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketsignals.functions.columns import div, ln
from marketsignals.operators import events as E
from marketsignals.operators import windows as W

KEYS = ("series_id",)
LABEL_COLUMNS = ["is_panic_day", "is_defi_stress_day", "is_pure_stress_day", "panic_in_next_days", "target"]


def stress_study(panel: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts",
                 keep_flags: bool = False) -> DataFrame:
    """The labelled panel: panel columns plus the five label columns.

    ``keep_flags`` also keeps the component flags and the two scores.
    """
    out = E.label_events(panel, keys=keys, ts=ts)
    if keep_flags:
        return out
    return out.select(*[c for c in panel.columns], *LABEL_COLUMNS)


def association_tests(labelled: DataFrame, keys: Sequence[str] = KEYS, alpha: float = 0.05) -> DataFrame:
    """Per series: the 2x2 counts with chi-square and Fisher results."""
    table = E.contingency_table(labelled, keys=keys)
    chi = E.chi_square_test(table, alpha, keys).withColumnRenamed("p_value", "chi2_p_value") \
        .withColumnRenamed("reject", "chi2_reject")
    fisher = E.fisher_exact_test(table, alpha, keys).withColumnRenamed("p_value", "fisher_p_value") \
        .withColumnRenamed("reject", "fisher_reject")
    return table.join(chi, list(keys)).join(fisher, list(keys))


def run_stress_study(spark: SparkSession, panel: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the labelled panel, the association tests and the overlap summary."""
    paths = {n: os.path.join(out_dir, n) for n in ("labelled", "tests", "overlap")}
    stress_study(panel).write.mode("overwrite").parquet(paths["labelled"])
    labelled = spark.read.parquet(paths["labelled"])
    association_tests(labelled).write.mode("overwrite").parquet(paths["tests"])
    E.overlap_summary(labelled).write.mode("overwrite").parquet(paths["overlap"])
    return paths


def market_diagnostics(panel: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """Per-day diagnostic measures of the panel."""
    w = W.series_window(keys, ts)
    return panel.select(
        *keys, ts,
        ln("volume").alias("log_volume"), ln("btc_volume").alias("log_btc_volume"),
        ln("eth_volume").alias("log_eth_volume"),
        div("defi_tvl", "market_cap").alias("tvl_to_mcap"), div("fees", "defi_tvl").alias("fees_to_tvl"),
        (100 * W.pct_change_col("stablecoins_supply", 30, w)).alias("stable_growth_30"),
        "fng_value", "btc_price", "eth_price")

