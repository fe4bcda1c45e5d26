"""Market indicators as column expressions.

Daily panel indicators (supply, concentration, liquidation pressure, capital
efficiency, diagnostics) and the eight market-structure indicators of the
snapshot table.  All are built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.functions.columns import EPS, div, finite, ln

# Bitcoin issuance schedule, approximate: before the first listed era the
# supply is taken as 15,000,000; from each era start it grows by 144 blocks a
# day times the block reward.  (era start, supply at start, reward per block)
PRE_SCHEDULE_SUPPLY = 15_000_000.0
SUPPLY_ERAS = [
    (dt.date(2016, 7, 9), 15_750_000.0, 12.5),
    (dt.date(2020, 5, 11), 18_375_000.0, 6.25),
    (dt.date(2024, 4, 20), 19_687_500.0, 3.125),
]
BLOCKS_PER_DAY = 144


def circulating_supply(day: str | Column = "ts", eras=SUPPLY_ERAS,
                       before: float = PRE_SCHEDULE_SUPPLY) -> Column:
    """Approximate circulating BTC supply on a day (jumps at each era start)."""
    d = F.col(day) if isinstance(day, str) else day
    out = F.lit(before)
    for start, base, reward in eras:
        days = F.datediff(d, F.lit(start))
        out = F.when(d >= F.lit(start), F.lit(base) + days * BLOCKS_PER_DAY * reward).otherwise(out)
    return F.when(d.isNotNull(), out.cast("double"))


def market_concentration(price: str = "btc_price", supply: str = "btc_circulating_supply",
                         cap: str = "market_cap") -> Column:
    """BTC market value over total market cap."""
    return div(F.col(price) * F.col(supply), F.col(cap))


def liquidation_pressure(volatility: str = "eth_volatility_30d", sentiment: str = "fng_value") -> Column:
    """ETH volatility scaled by fear: volatility * (100 - sentiment)."""
    return F.col(volatility) * (100 - F.col(sentiment))


def capital_efficiency(volume: str = "volume", tvl: str = "defi_tvl") -> Column:
    """Total traded volume per unit of DeFi value locked."""
    return div(F.col(volume), F.col(tvl))


# ------------------------------------------------ snapshot indicators --
SEMANTIC_INDICATORS = ["LCR", "MDP", "SVA", "PCI", "DAR", "ILFI", "CME", "LV"]


def semantic_indicator_columns(eps: float = EPS) -> dict[str, Column]:
    """The eight market-structure indicators of a metric snapshot.

    vr = altcoin / total volume, vc = total volume / total cap and
    pt = pairs / (coins + 1) are shared terms; NaN and infinite inputs count
    as missing, and a missing or infinite result is NULL.
    """
    c = {name: finite(F.col(name).cast("double")) for name in (
        "altcoin_volume_24h", "total_volume_24h", "total_market_cap", "altcoin_market_cap",
        "btc_dominance", "active_exchanges", "active_market_pairs", "active_cryptocurrencies",
        "value", "vol_std_12", "vol_mean_12", "alt_std_12")}
    vr = div(c["altcoin_volume_24h"], c["total_volume_24h"] + eps)
    vc = div(c["total_volume_24h"], c["total_market_cap"] + eps)
    pt = div(c["active_market_pairs"], c["active_cryptocurrencies"] + 1)
    out = {
        "LCR": F.pow(vr, 2) * F.exp(-c["active_exchanges"] / 100),
        "MDP": vc * F.sqrt(pt),
        "SVA": F.abs(c["value"] - 50) / 50 * div(c["vol_std_12"], c["vol_mean_12"] + eps),
        "PCI": ln(c["active_cryptocurrencies"] + 1) * pt,
        "DAR": vr * (1 - c["btc_dominance"] / 100),
        "ILFI": div(c["alt_std_12"], c["vol_std_12"] + eps) * vr,
        "CME": ln(c["active_exchanges"] + 1) * (1 - F.pow(vr, 2)),
        "LV": (vc + div(c["altcoin_volume_24h"], c["altcoin_market_cap"] + eps)) / 2,
    }
    return {k: finite(v) for k, v in out.items()}


def with_semantic_indicators(df: DataFrame) -> DataFrame:
    return df.select("*", *[e.alias(k) for k, e in semantic_indicator_columns().items()])
