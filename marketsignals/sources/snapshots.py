"""Metric snapshots -> current state per market and time.

Snapshots are delivered again (same values, new id) and revised later; the
row with the latest ``received_at`` (ties: highest ``snapshot_id``) is the
current value.  One aggregation keyed by (series, ts) with ``max_by``; its
partial aggregation collapses redeliveries on the map side, and the key is
fine-grained, so a series holding a large share of rows still spreads over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.functions.columns import div, finite, ln1p
from marketsignals.operators import windows as W

MEASURE_COLUMNS = [
    "total_volume_24h", "altcoin_volume_24h", "total_market_cap", "altcoin_market_cap", "btc_dominance",
    "active_exchanges", "active_market_pairs", "active_cryptocurrencies", "value",
    "log_total_volume_24h", "log_total_cap", "log_altcoin_cap", "log_market_pairs",
    "vol_mean_12", "vol_std_12", "vol_mean_24", "vol_std_24", "alt_std_12", "zscore_12",
]
SNAPSHOT_COLUMNS = ["series_id", "ts", "snapshot_id", "received_at", *MEASURE_COLUMNS]


def current_snapshots(metrics: DataFrame, keys: tuple[str, ...] = ("series_id", "ts")) -> DataFrame:
    """One row per (series, ts): the latest delivery, values copied unchanged."""
    rest = [c for c in SNAPSHOT_COLUMNS if c not in keys]
    latest = F.max_by(F.struct(*rest), F.struct("received_at", "snapshot_id"))
    return metrics.groupBy(*keys).agg(latest.alias("s")).select(*keys, *[F.col(f"s.{c}").alias(c) for c in rest])


def restated_metrics(snapshots: DataFrame, keys: tuple[str, ...] = ("series_id",), ts: str = "ts") -> DataFrame:
    """Current snapshots with all logs and trailing statistics computed anew.

    The delivered ones may predate a revision of the volumes.  Statistics run
    over full windows of rows of a series; NaN and infinity count as missing,
    and a result that needs a missing value is NULL."""
    rows = W.halo_blocks(W.positions(snapshots, keys, ts), back=23, ahead=0)
    w = W.block_window(keys)
    volume, last_12 = finite("total_volume_24h"), w.rowsBetween(-11, 0)
    rows = rows.withColumns({"_volume": volume, "_alt": finite("altcoin_volume_24h")})
    mean, std = W.full_mean("_volume", 12, w), W.full_std("_volume", 12, w)
    varied = F.max("_volume").over(last_12) > F.min("_volume").over(last_12)
    restated = {
        "log_total_volume_24h": ln1p(finite("total_volume_24h")), "log_total_cap": ln1p(finite("total_market_cap")),
        "log_altcoin_cap": ln1p(finite("altcoin_market_cap")), "log_market_pairs": ln1p(F.col("active_market_pairs").cast("double")),
        "vol_mean_12": mean, "vol_std_12": std,
        "vol_mean_24": W.full_mean("_volume", 24, w), "vol_std_24": W.full_std("_volume", 24, w),
        "alt_std_12": W.full_std("_alt", 12, w),
        "zscore_12": F.when(varied, div(F.col("_volume") - mean, std)),
    }
    return W.own_rows(rows.select("_own", "_blk", *keys, ts, *[restated.get(c, F.col(c)).alias(c) for c in MEASURE_COLUMNS]))


# Reference SQL (DuckDB) for the current snapshot table.
CURRENT_SNAPSHOTS_SQL = """
SELECT series_id, ts, snapshot_id, received_at, total_volume_24h, altcoin_volume_24h, total_market_cap,
       altcoin_market_cap, btc_dominance, active_exchanges, active_market_pairs, active_cryptocurrencies, value,
       log_total_volume_24h, log_total_cap, log_altcoin_cap, log_market_pairs, vol_mean_12, vol_std_12,
       vol_mean_24, vol_std_24, alt_std_12, zscore_12
FROM market_metrics
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at DESC, snapshot_id DESC) = 1
"""
