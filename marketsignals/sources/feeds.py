"""Feed downloads -> current daily points.

A download (one row of ``feed_payloads``) holds one JSON document of one feed
for one market series.  Each feed has its own explicit read schema below.
All parsing runs inside the scan's tasks: a body is parsed once, its points
are built with array functions, and one aggregation per (series, measure,
day) picks the current value.  Nothing is joined at point level, so the only
shuffle is that aggregation, which pre-combines overlapping downloads on the
map side.

Rules for a current point:

* A payload is valid when its body is JSON holding the feed's top-level field
  (a top-level array for ``stablecoins`` and ``defi_tvl``).  Invalid payloads
  are quarantined, never parsed for points.
* Epochs are milliseconds for ``btc``, ``eth`` and ``market_volume`` and
  seconds otherwise, as numbers or numeric strings; the day is the UTC day.
* Points with a missing value are ignored.  For ``btc`` and ``eth`` a point
  needs a price and a volume at the same exact epoch.
* Per series, measure and day the value comes from the valid payload with the
  latest ``fetched_at`` holding a point that day (ties: highest payload id),
  and within it from the point with the largest epoch that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketsignals.session import spread

# ---------------------------------------------------------------- schemas --
# Array elements are read as text, so an odd element drops only itself, and a
# numeric string and a bare number parse alike; numbers are converted with
# try_cast, which gives NULL for junk.
# feed -> (parsed column, type of the document, required top-level fields, epoch unit in ms)
ASSET = "struct<prices:array<string>,total_volumes:array<string>>"
FEEDS = {
    "btc": ("d_asset", ASSET, ("prices", "total_volumes"), 1),
    "eth": ("d_asset", ASSET, ("prices", "total_volumes"), 1),
    "market_volume": ("d_market", "struct<market_cap_chart:struct<market_cap:array<string>,volume:array<string>>>",
                      ("market_cap_chart",), 1),
    "fees": ("d_pairs", "struct<totalDataChart:array<string>>", ("totalDataChart",), 1000),
    "fng": ("d_sentiment", "struct<data:array<string>>", ("data",), 1000),
    "stablecoins": ("d_supply", "array<string>", (), 1000),
    "defi_tvl": ("d_record", "array<string>", (), 1000),
}

# The ten daily measures and the feed each comes from, in panel order.
MEASURES = {
    "btc_price": "btc", "btc_volume": "btc", "eth_price": "eth", "eth_volume": "eth",
    "fees": "fees", "stablecoins_supply": "stablecoins", "defi_tvl": "defi_tvl",
    "market_cap": "market_volume", "volume": "market_volume", "fng_value": "fng",
}

POINT = "struct<measure:string,e:double,v:double>"
POINTS_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("measure", T.StringType()),
    T.StructField("ts", T.DateType()), T.StructField("value", T.DoubleType()),
    T.StructField("source_payload_id", T.LongType())])
QUARANTINE_COLUMNS = ["payload_id", "series_id", "feed", "fetched_at", "reason"]


# ---------------------------------------------------------------- parsing --
def _num(x: str) -> str:
    return f"try_cast({x} AS double)"


def _pairs(arr: str) -> str:
    """['[epoch, value]', ...] -> [[epoch, value], ...]; any other element has fewer than two entries."""
    return f"transform(coalesce({arr}, array()), p -> split(replace(substring(p, 2, length(p) - 2), '\"', ''), ','))"


def _pair_points(arr: str, measure: str) -> str:
    """[[epoch, value], ...] -> array of points (entries too short give NULL)."""
    return (f"transform({_pairs(arr)}, p -> IF(size(p) >= 2, "
            f"named_struct('measure', '{measure}', 'e', {_num('p[0]')}, 'v', {_num('p[1]')}), "
            f"CAST(NULL AS {POINT})))")


def _record_points(arr: str, measure: str, fields: str, epoch: str, value: str) -> str:
    """['{...}', ...] -> array of points; each record is parsed with ``fields``."""
    return (f"transform(transform(coalesce({arr}, array()), t -> from_json(t, '{fields}')), r -> named_struct("
            f"'measure', '{measure}', 'e', {_num('r.' + epoch)}, 'v', {_num('r.' + value)}))")


def _asset_points() -> str:
    """Prices and volumes matched on the exact epoch, without a join.

    Both arrays are tagged (0 = price, 1 = volume), merged and sorted by
    (epoch, tag); a match is a price immediately followed by a volume of the
    same epoch.  One pass over the sorted array, so O(n log n) per body.
    """
    tagged = ("array_sort(concat("
              f"filter(transform({_pairs('d_asset.prices')}, p -> IF(size(p) >= 2, "
              f"named_struct('e', {_num('p[0]')}, 't', 0, 'v', {_num('p[1]')}), NULL)), "
              "x -> x.e IS NOT NULL AND x.v IS NOT NULL), "
              f"filter(transform({_pairs('d_asset.total_volumes')}, p -> IF(size(p) >= 2, "
              f"named_struct('e', {_num('p[0]')}, 't', 1, 'v', {_num('p[1]')}), NULL)), "
              "x -> x.e IS NOT NULL AND x.v IS NOT NULL)))")
    return tagged


def _matched_pairs() -> str:
    """Adjacent (price, volume) entries of ``tagged`` with the same epoch."""
    n = "greatest(size(tagged) - 1, 0)"
    return (f"filter(zip_with(slice(tagged, 1, {n}), slice(tagged, 2, {n}), "
            "(a, b) -> IF(a.e = b.e AND a.t = 0 AND b.t = 1, "
            "named_struct('e', a.e, 'price', a.v, 'volume', b.v), NULL)), m -> m IS NOT NULL)")


def _matched_points() -> str:
    return ("concat(transform(matched, m -> named_struct('measure', concat(feed, '_price'), 'e', m.e, 'v', m.price)), "
            "transform(matched, m -> named_struct('measure', concat(feed, '_volume'), 'e', m.e, 'v', m.volume)))")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each body once with its feed's schema.

    Returns ``payload_id, series_id, feed, fetched_at, reason, points`` where
    ``reason`` is NULL for a valid payload and ``points`` is an array of
    ``(measure, e, v)`` with ``e`` the raw epoch.
    """
    parsed_cols = {}
    for feed, (name, _, _, _) in FEEDS.items():
        parsed_cols.setdefault(name, []).append(feed)
    df = spread(payloads.select("payload_id", "series_id", "feed", "fetched_at", "body"))
    # One parsed column per schema; CASE keeps it to one parse per row.  The
    # body is read as the only element of an array, so text after the document
    # makes it invalid.
    type_of = {name: kind for name, kind, _, _ in FEEDS.values()}
    df = df.select("payload_id", "series_id", "feed", "fetched_at", "body", *[
        F.when(F.col("feed").isin(feeds), F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{type_of[name]}>"))
        .alias(name) for name, feeds in parsed_cols.items()])
    df = df.withColumns({name: F.when(F.size(name) == 1, F.col(name)[0]) for name in parsed_cols})

    reason = F.lit("unknown feed")
    for feed, (name, kind, fields, _) in reversed(list(FEEDS.items())):
        d, is_array = F.col(name), F.coalesce(F.col("body").rlike(r"^\s*\["), F.lit(False))
        if fields:
            r = F.when(d.isNull(), F.when(is_array, F.lit("not a JSON object")).otherwise(F.lit("not valid JSON")))
            for field in fields:
                r = r.when(d[field].isNull(), F.lit(f"missing field {field}"))
        else:
            r = F.when(~is_array, F.lit("not a JSON array")).when(d.isNull(), F.lit("not valid JSON"))
        reason = F.when(F.col("feed") == feed, r).otherwise(reason)

    df = df.withColumn("reason", reason).withColumn(
        "tagged", F.when(F.col("feed").isin("btc", "eth") & F.col("reason").isNull(),
                         F.expr(_asset_points())))
    # The matched pairs feed both the price and the volume points; one column
    # keeps the match to one pass per body.
    df = df.withColumn("matched", F.expr(_matched_pairs()))
    points = F.expr(f"""CASE
        WHEN reason IS NOT NULL THEN CAST(NULL AS array<{POINT}>)
        WHEN feed IN ('btc', 'eth') THEN {_matched_points()}
        WHEN feed = 'market_volume' THEN concat(
            {_pair_points('d_market.market_cap_chart.market_cap', 'market_cap')},
            {_pair_points('d_market.market_cap_chart.volume', 'volume')})
        WHEN feed = 'fees' THEN {_pair_points('d_pairs.totalDataChart', 'fees')}
        WHEN feed = 'fng' THEN {_record_points('d_sentiment.data', 'fng_value', 'value string, timestamp string', 'timestamp', 'value')}
        WHEN feed = 'stablecoins' THEN {_record_points(
            'd_supply', 'stablecoins_supply', 'date string, totalCirculatingUSD struct<peggedUSD:string>', 'date', 'totalCirculatingUSD.peggedUSD')}
        WHEN feed = 'defi_tvl' THEN {_record_points('d_record', 'defi_tvl', 'date string, tvl string', 'date', 'tvl')}
    END""")
    return df.select("payload_id", "series_id", "feed", "fetched_at", "reason", points.alias("points"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Payloads whose body is not a valid document of its feed."""
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _epoch_ms_factor() -> Column:
    factor = F.lit(None).cast("double")
    for feed, (_, _, _, unit_ms) in FEEDS.items():
        factor = F.when(F.col("feed") == feed, F.lit(float(unit_ms))).otherwise(factor)
    return factor


def feed_points(parsed: DataFrame, markers: bool = False) -> DataFrame:
    """Every usable point of every valid payload, one row each.

    With ``markers`` an invalid payload also yields one row with ``measure``
    NULL and its ``reason``, so quarantine rows can travel with the points.
    """
    blank = F.array(F.struct(F.lit(None).cast("string").alias("measure"),
                             F.lit(None).cast("double").alias("e"), F.lit(None).cast("double").alias("v")))
    # explode_outer, not explode: for a plain explode Spark infers a
    # ``size(points) > 0`` filter and pushes it, with the whole parse inlined,
    # below the spreading shuffle into the narrow scan task, so every body
    # would be parsed twice.  The NULL rows explode_outer adds for empty or
    # invalid payloads fail ``usable`` below.
    points = F.when(F.col("reason").isNull(), F.col("points")).otherwise(blank) if markers else F.col("points")
    rows = parsed.select("payload_id", "series_id", "feed", "fetched_at", "reason",
                         F.explode_outer(points).alias("p"))
    ms = F.col("p.e") * _epoch_ms_factor()
    day = F.expr("try_cast(floor(ms / 86400000) AS int)")
    out = (rows.select("payload_id", "series_id", "feed", "fetched_at", "reason",
                       F.col("p.measure").alias("measure"), F.col("p.e").alias("epoch"),
                       F.col("p.v").alias("value"), ms.alias("ms"))
           .withColumn("ts", F.date_from_unix_date(day)))
    usable = (F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
              & F.col("ms").isNotNull() & ~F.isnan("ms") & F.col("ts").isNotNull())
    if markers:
        usable = usable | F.col("reason").isNotNull()
    return out.filter(usable).drop("ms")


def current_points(points: DataFrame) -> DataFrame:
    """Per series, measure and day, the value of the latest download.

    Marker rows of invalid payloads (``measure`` NULL) group by payload id and
    pass through unchanged.
    """
    order = F.struct("fetched_at", "payload_id", "epoch", "value")
    qid = F.when(F.col("measure").isNull(), F.col("payload_id")).alias("_qid")
    return (points.groupBy("series_id", "measure", "ts", qid)
            .agg(F.max_by(F.struct("value", "payload_id", "fetched_at", "epoch", "feed", "reason"), order).alias("c"))
            .select("series_id", "measure", "ts", F.col("c.value").alias("value"),
                    F.col("c.payload_id").alias("source_payload_id"),
                    F.col("c.fetched_at").alias("fetched_at"), F.col("c.epoch").alias("epoch"),
                    F.col("c.feed").alias("feed"), F.col("c.reason").alias("reason")))


def daily_points(payloads: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Current daily points (``POINTS_SCHEMA`` columns) of the chosen feeds."""
    if feeds is not None:
        payloads = payloads.filter(F.col("feed").isin(list(feeds)))
    return current_points(feed_points(parse_payloads(payloads))).select(*POINTS_SCHEMA.fieldNames())


def wide(points: DataFrame, measures: list[str], keys: tuple[str, ...] = ("series_id", "ts"),
         require_all: bool = True) -> DataFrame:
    """Long points -> one column per measure; a pivot with a fixed column list."""
    out = points.groupBy(*keys).agg(*[
        F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in measures])
    if require_all:
        out = out.na.drop(subset=measures)
    if "fng_value" in measures:
        out = out.withColumn("fng_value", F.col("fng_value").cast("int"))
    return out


# ------------------------------------------------------- per-feed readers --
def read_record_feed(payloads: DataFrame) -> DataFrame:
    """Daily total value locked: ``series_id, ts, defi_tvl``."""
    return wide(daily_points(payloads, ["defi_tvl"]), ["defi_tvl"])


def read_pair_feed(payloads: DataFrame, feed: str = "fees", measure: str = "fees") -> DataFrame:
    """Daily values of an ``[epoch s, value]`` pair feed: ``series_id, ts, fees``."""
    return wide(daily_points(payloads, [feed]).filter(F.col("measure") == measure), [measure])


def read_market_feed(payloads: DataFrame) -> DataFrame:
    """Daily total market cap and volume; a day needs both."""
    return wide(daily_points(payloads, ["market_volume"]), ["market_cap", "volume"])


def read_asset_feed(payloads: DataFrame, assets: tuple[str, ...] = ("btc", "eth")) -> DataFrame:
    """Daily price and volume per asset: ``series_id, asset, ts, price, volume``."""
    pts = daily_points(payloads, list(assets))
    pts = pts.select("series_id", F.substring_index("measure", "_", 1).alias("asset"),
                     F.substring_index("measure", "_", -1).alias("measure"), "ts", "value")
    return wide(pts, ["price", "volume"], keys=("series_id", "asset", "ts"))


def read_sentiment_feed(payloads: DataFrame) -> DataFrame:
    """Daily fear-and-greed index: ``series_id, ts, fng_value`` (integer)."""
    return wide(daily_points(payloads, ["fng"]), ["fng_value"])


def read_supply_feed(payloads: DataFrame) -> DataFrame:
    """Daily USD stablecoin supply (the peggedUSD entry)."""
    return wide(daily_points(payloads, ["stablecoins"]), ["stablecoins_supply"])
