"""Daily classifier features: labelled panel -> 28 base + 5 semantic features.

Every feature is a row-offset window expression over the series; they are
declared in one projection per window order, so Spark computes them in
window stages that share a single exchange on the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsignals.functions import indicators as I
from marketsignals.operators import windows as W

KEYS = ("series_id",)

BASE_FEATURES = [
    "btc_return_1d", "eth_return_1d", "btc_return_3d", "btc_return_7d", "eth_return_3d", "eth_return_7d",
    "btc_volatility_7d", "eth_volatility_7d", "btc_volatility_30d", "eth_volatility_30d",
    "btc_price_momentum_signal", "eth_price_momentum_signal", "volume_change_1d", "volume_change_7d",
    "volume_spike_signal", "btc_volume_change_1d", "btc_volume_change_7d", "eth_volume_change_1d",
    "eth_volume_change_7d", "btc_volume_momentum_signal", "eth_volume_momentum_signal",
    "tvl_change_1d", "tvl_change_7d", "tvl_change_30d", "tvl_momentum_signal", "fees_ma_7d",
    "fees_spike_signal", "fng_value",
]
# sem_eth_volatility_30d is a copy of eth_volatility_30d; Spark's column names
# ignore case, so it can't be told apart by its capitals.
SEMANTIC_FEATURES = ["MarketConcentration_Proxy", "sem_eth_volatility_30d", "LiquidationPressureIndex",
                     "SentimentMomentum_7d", "Capital_Efficiency"]
FEATURE_TABLE_COLUMNS = ["series_id", "ts", *BASE_FEATURES, *SEMANTIC_FEATURES,
                         "btc_circulating_supply", "panic_in_next_days", "target"]

# name -> (source column, row offset) of the percentage changes.
CHANGES = {
    "btc_price_chg_1": ("btc_price", 1), "eth_price_chg_1": ("eth_price", 1), "fees_chg_1": ("fees", 1),
    "volume_change_1d": ("volume", 1), "volume_change_7d": ("volume", 7),
    "btc_volume_change_1d": ("btc_volume", 1), "btc_volume_change_7d": ("btc_volume", 7),
    "eth_volume_change_1d": ("eth_volume", 1), "eth_volume_change_7d": ("eth_volume", 7),
    "tvl_change_1d": ("defi_tvl", 1), "tvl_change_7d": ("defi_tvl", 7), "tvl_change_30d": ("defi_tvl", 30),
    "stable_change_30d": ("stablecoins_supply", 30),
}
# name -> (column, short, long) of the momentum signals.
MOMENTUM = {
    "btc_price_momentum_signal": ("btc_price", 7, 30), "eth_price_momentum_signal": ("eth_price", 7, 30),
    "btc_volume_momentum_signal": ("btc_volume", 7, 30), "eth_volume_momentum_signal": ("eth_volume", 7, 30),
    "tvl_momentum_signal": ("defi_tvl", 30, 90),
}
# column -> trailing-mean sizes reported by the rolling-mean table.
ROLLING_MEANS = {"btc_price": (7, 30), "eth_price": (7, 30), "btc_volume": (7, 30), "eth_volume": (7, 30),
                 "volume": (7, 30), "fees": (7, 30), "defi_tvl": (30, 90)}


def returns_and_volatility(df: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """Lagged one-row returns and their full-window volatilities."""
    out = W.lagged_returns(df, "btc", keys=keys, ts=ts)
    out = W.lagged_returns(out, "eth", keys=keys, ts=ts)
    return W.rolling_volatility(out, {"btc": "btc_return_1d", "eth": "eth_return_1d"}, (7, 30), keys, ts)


def daily_features(labelled: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """All feature columns added to the labelled panel (no row dropped)."""
    out = returns_and_volatility(labelled, keys, ts)
    out = W.pct_change(out, {k: v for k, v in CHANGES.items() if k in BASE_FEATURES}, keys, ts)
    out = W.momentum_signal(out, MOMENTUM, keys, ts)
    out = W.spike_signal(out, {"volume_spike_signal": ("volume", 30), "fees_spike_signal": ("fees", 30)}, keys, ts)
    w = W.series_window(keys, ts)
    out = out.withColumn("fees_ma_7d", W.full_mean("fees", 7, w))
    out = W.row_diff(out, "fng_value", 7, "SentimentMomentum_7d", keys, ts)
    out = out.withColumn("btc_circulating_supply", I.circulating_supply(ts))
    return out.select(
        "*", I.market_concentration().alias("MarketConcentration_Proxy"),
        F.col("eth_volatility_30d").alias("sem_eth_volatility_30d"),
        I.liquidation_pressure().alias("LiquidationPressureIndex"),
        I.capital_efficiency().alias("Capital_Efficiency"))


def daily_feature_table(labelled: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """The classifier table: rows with no missing feature, label or panel value.

    On a complete series of n rows the first 89 rows (warm-up of the 90-row
    mean) and the last (no next-day target) drop out.
    """
    full = daily_features(labelled, keys, ts)
    required = list(dict.fromkeys([*labelled.columns, *FEATURE_TABLE_COLUMNS]))
    kept = full.na.drop(subset=required)
    return kept.select(*keys, ts, *FEATURE_TABLE_COLUMNS[2:])


def select_feature_set(table: DataFrame, use_semantic: bool = False, keys: Sequence[str] = KEYS,
                       ts: str = "ts", label: str = "target") -> DataFrame:
    """Keys, the ordered base features (plus semantic ones), then the label.

    Names absent from the table are skipped.
    """
    names = BASE_FEATURES + (SEMANTIC_FEATURES if use_semantic else [])
    present = set(table.columns)
    return table.select(*keys, ts, *[c for c in names if c in present], label)


def feature_drift(table: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts", test: float = 0.2) -> DataFrame:
    """How far each feature's newest days have moved from those a model is trained on.

    ``ks`` is the largest difference between the two splits' cumulative shares
    (Kolmogorov-Smirnov): 0 if both are distributed alike, 1 if they don't
    overlap.  Series with an empty split are left out."""
    names = [*BASE_FEATURES, *SEMANTIC_FEATURES]
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names])
    split = W.chronological_split(table, keys, ts, test=test, validation=None)
    rows = split.select(*keys, (F.col("split") == "train").alias("train"), F.inline(cells))
    group = [*keys, "feature"]
    medians = rows.groupBy(*group).agg(
        F.median(F.when(F.col("train"), F.col("value"))).alias("train_median"),
        F.median(F.when(~F.col("train"), F.col("value"))).alias("test_median"),
        F.count_if("train").alias("n_train"), F.count_if(~F.col("train")).alias("n_test"))
    upto = Window.partitionBy(*group).orderBy("value")
    curve = (rows.groupBy(*group, "value").agg(F.count_if("train").alias("train"), F.count_if(~F.col("train")).alias("test"))
             .select(*group, F.sum("train").over(upto).alias("train"), F.sum("test").over(upto).alias("test")))
    share = F.abs(F.try_divide("train", "n_train") - F.try_divide("test", "n_test"))
    return (curve.join(medians.filter("n_train > 0 and n_test > 0"), group)
            .groupBy(*group, "train_median", "test_median", "n_train", "n_test").agg(F.max(share).alias("ks"))
            .select(*group, "ks", "train_median", "test_median", "n_train", "n_test"))


def class_balance(table: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts", label: str = "target",
                  test: float = 0.2) -> DataFrame:
    """Rows per class in each series' chronological train and test splits.

    ``pos_weight`` = negatives / positives of the train split (NULL without
    positives), repeated on both rows; ``trainable`` says whether both splits
    hold both classes.
    """
    split = W.chronological_split(table, keys, ts, test=test, validation=None)
    counts = split.groupBy(*keys, "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_pos"),
        F.count_if(F.col(label) == 0).alias("n_neg"))
    per = Window.partitionBy(*keys)
    train = F.col("split") == "train"
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return counts.select(
        *keys, "split", "n_rows", "n_pos", "n_neg",
        F.max(F.when(train, F.try_divide(F.col("n_neg").cast("double"), F.col("n_pos")))).over(per).alias("pos_weight"),
        ((F.sum(F.when(both, 1).otherwise(0)).over(per) == 2)).alias("trainable"))
