"""Daily-panel jobs over a folder of tables.

Each job takes a session and a folder holding ``feed_payloads.parquet`` and
returns a lazy DataFrame.  Jobs whose work includes writing tables write them
under a fresh folder of the session's checkpoint root and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.functions import indicators as I
from marketsignals.operators import events as E
from marketsignals.operators import windows as W
from marketsignals.plans import features as FT
from marketsignals.plans import ingest as IN
from marketsignals.plans import study as ST
from marketsignals.session import materialize, read_table, work_dir
from marketsignals.sources import feeds

KEYS = ["series_id", "ts"]


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_payloads")


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IN.build_market_panel(payloads(spark, tables_dir))


def labelled(spark: SparkSession, tables_dir: str, keep_flags: bool = False) -> DataFrame:
    return ST.stress_study(panel(spark, tables_dir), keep_flags=keep_flags)


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.daily_feature_table(labelled(spark, tables_dir))


# ------------------------------------------------------------------ ingest --
def build_market_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest job: writes points, quarantine, panel (Parquet and CSV); returns the panel."""
    paths = IN.ingest(spark, payloads(spark, tables_dir), work_dir(spark, "ingest"))
    return spark.read.parquet(paths["panel"])


def panel_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a measure is missing from a series' current
    points, with the feed to fetch again; each explains panel days lost."""
    return IN.panel_gaps(materialize(feeds.daily_points(payloads(spark, tables_dir))))


def ingest_feed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest job; returns the written table of current points."""
    paths = IN.ingest(spark, payloads(spark, tables_dir), work_dir(spark, "ingest"))
    return spark.read.parquet(paths["points"])


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the quarantine table."""
    out = work_dir(spark, "quarantine")
    feeds.quarantine(feeds.parse_payloads(payloads(spark, tables_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def read_record_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_record_feed(payloads(spark, tables_dir))


def read_pair_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_pair_feed(payloads(spark, tables_dir))


def read_market_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_market_feed(payloads(spark, tables_dir))


def read_asset_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_asset_feed(payloads(spark, tables_dir))


def read_sentiment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_sentiment_feed(payloads(spark, tables_dir))


def read_supply_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_supply_feed(payloads(spark, tables_dir))


def upsert_market_panel(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Incremental panel with the cut at the median fetch time of the downloads."""
    pay = payloads(spark, tables_dir)
    cut = pay.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5, 10_000).alias("c")).first()["c"]
    cut_ts = spark.range(1).select(F.timestamp_micros(F.lit(cut)).alias("t")).first()["t"]
    return IN.upsert_market_panel(spark, pay, work_dir(spark, "panel-store"), cut_ts, batches)


# ------------------------------------------------------------------- study --
def stress_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the labelled panel, tests and overlap summary; returns the labels."""
    paths = ST.run_stress_study(spark, panel(spark, tables_dir), work_dir(spark, "stress-study"))
    return spark.read.parquet(paths["labelled"]).select(*KEYS, *ST.LABEL_COLUMNS)


def tail_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.tail_flags(panel(spark, tables_dir)).select(*KEYS, *E.TAIL_FLAGS)


def zscore_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.zscore_spikes(panel(spark, tables_dir)).select(*KEYS, *E.ZSCORE_FLAGS)


def sentiment_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.sentiment_flags(panel(spark, tables_dir)).select(*KEYS, "extreme_fear", "extreme_greed")


def event_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled(spark, tables_dir, keep_flags=True).select(
        *KEYS, "panic_score", "stress_score", "is_panic_day", "is_defi_stress_day", "is_pure_stress_day")


def forward_event_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled(spark, tables_dir).select(*KEYS, "panic_in_next_days")


def next_row_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled(spark, tables_dir).select(*KEYS, "target")


def first_event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.first_event_days(labelled(spark, tables_dir, keep_flags=True))


def shared_event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.shared_event_days(labelled(spark, tables_dir))


def overlap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.overlap_summary(labelled(spark, tables_dir))


def stress_lead_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days ahead DeFi stress warns of a market panic."""
    return E.lead_profile(labelled(spark, tables_dir))


def contingency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.contingency_table(labelled(spark, tables_dir))


def chi_square_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.chi_square_test(E.contingency_table(labelled(spark, tables_dir)))


def fisher_exact_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.fisher_exact_test(E.contingency_table(labelled(spark, tables_dir)))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.correlation_matrix(panel(spark, tables_dir))


def market_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.market_diagnostics(panel(spark, tables_dir))


# ---------------------------------------------------------------- features --
def circulating_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel(spark, tables_dir).select(*KEYS, I.circulating_supply("ts").alias("btc_circulating_supply"))


def pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.pct_change(panel(spark, tables_dir), FT.CHANGES).select(*KEYS, *FT.CHANGES)


def row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.row_diff(panel(spark, tables_dir), "fng_value", 7, "SentimentMomentum_7d") \
        .select(*KEYS, "SentimentMomentum_7d")


def lagged_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = W.lagged_returns(W.lagged_returns(panel(spark, tables_dir), "btc"), "eth")
    return out.select(*KEYS, *[f"{a}_return_{n}" for a in ("btc", "eth") for n in ("1d", "3d", "7d")])


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = W.rolling_mean(panel(spark, tables_dir), FT.ROLLING_MEANS)
    return out.select(*KEYS, *[f"{c}_ma_{k}" for c, ks in FT.ROLLING_MEANS.items() for k in ks])


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = FT.returns_and_volatility(panel(spark, tables_dir))
    return out.select(*KEYS, "btc_volatility_7d", "eth_volatility_7d", "btc_volatility_30d", "eth_volatility_30d")


def momentum_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.momentum_signal(panel(spark, tables_dir), FT.MOMENTUM).select(*KEYS, *FT.MOMENTUM)


def spike_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = W.spike_signal(panel(spark, tables_dir),
                         {"volume_spike_signal": ("volume", 30), "fees_spike_signal": ("fees", 30)})
    out = out.withColumn("fees_ma_7d", W.full_mean("fees", 7, W.series_window()))
    return out.select(*KEYS, "volume_spike_signal", "fees_spike_signal", "fees_ma_7d")


def _with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.daily_features(panel(spark, tables_dir))


def market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = panel(spark, tables_dir).withColumn("btc_circulating_supply", I.circulating_supply("ts"))
    return p.select(*KEYS, I.market_concentration().alias("MarketConcentration_Proxy"))


def liquidation_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = FT.returns_and_volatility(panel(spark, tables_dir))
    return out.select(*KEYS, I.liquidation_pressure().alias("LiquidationPressureIndex"))


def capital_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel(spark, tables_dir).select(*KEYS, I.capital_efficiency().alias("Capital_Efficiency"))


def daily_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the feature table keyed by series and day; returns it."""
    out = work_dir(spark, "daily-features")
    feature_table(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def drop_incomplete(spark: SparkSession, tables_dir: str, subset: list[str] | None = None) -> DataFrame:
    """The panel rows with no missing value in ``subset`` (all columns by default)."""
    return panel(spark, tables_dir).na.drop(subset=subset)


def select_feature_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.select_feature_set(feature_table(spark, tables_dir), use_semantic=True)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.class_balance(feature_table(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and feature, how far the newest fifth of days has moved from the rest."""
    return FT.feature_drift(feature_table(spark, tables_dir))


def expanding_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.expanding_folds(feature_table(spark, tables_dir)).select(*KEYS, "fold", "role")
