"""Feed parsing against a plain-Python parser, on the tables with odd rows."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from marketsignals.plans import ingest
from marketsignals.sources import feeds


def _num(x):
    try:
        v = float(x)
    except (TypeError, ValueError):
        return None
    return v if v == v and abs(v) != float("inf") else None


def brute_points(rows):
    """(series, measure, day) -> (value, payload_id) and the invalid payload ids."""
    best, bad = {}, set()
    required = {"btc": ("prices", "total_volumes"), "eth": ("prices", "total_volumes"),
                "market_volume": ("market_cap_chart",), "fees": ("totalDataChart",), "fng": ("data",)}
    for pid, sid, feed, fetched, body in rows:
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            bad.add(pid)
            continue
        if feed in ("stablecoins", "defi_tvl"):
            if not isinstance(doc, list):
                bad.add(pid)
                continue
        elif not isinstance(doc, dict) or any(doc.get(f) is None for f in required[feed]):
            bad.add(pid)
            continue
        pts = []
        if feed in ("btc", "eth"):
            vols = {}
            for p in doc["total_volumes"]:
                if p and len(p) >= 2 and _num(p[0]) is not None and _num(p[1]) is not None:
                    vols.setdefault(_num(p[0]), _num(p[1]))
            for p in doc["prices"]:
                if p and len(p) >= 2 and _num(p[0]) in vols and _num(p[1]) is not None:
                    pts += [(f"{feed}_price", _num(p[0]), _num(p[1]), 1),
                            (f"{feed}_volume", _num(p[0]), vols[_num(p[0])], 1)]
        elif feed == "market_volume":
            for m in ("market_cap", "volume"):
                pts += [(m, _num(p[0]), _num(p[1]), 1) for p in doc["market_cap_chart"].get(m) or [] if len(p) >= 2]
        elif feed == "fees":
            pts += [("fees", _num(p[0]), _num(p[1]), 1000) for p in doc["totalDataChart"] if len(p) >= 2]
        elif feed == "fng":
            pts += [("fng_value", _num(r.get("timestamp")), _num(r.get("value")), 1000) for r in doc["data"]]
        elif feed == "stablecoins":
            pts += [("stablecoins_supply", _num(r.get("date")),
                     _num((r.get("totalCirculatingUSD") or {}).get("peggedUSD")), 1000)
                    for r in doc]
        else:
            pts += [("defi_tvl", _num(r.get("date")), _num(r.get("tvl")), 1000) for r in doc]
        for m, e, v, unit in pts:
            if e is None or v is None:
                continue
            day = dt.date(1970, 1, 1) + dt.timedelta(days=int((e * unit) // 86_400_000))
            k, order = (sid, m, day), (fetched, pid, e)
            if k not in best or order > best[k][0]:
                best[k] = (order, v, pid)
    return {k: (v[1], v[2]) for k, v in best.items()}, bad


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_points_and_quarantine_match_plain_parser(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/feed_payloads.parquet"
    rows = duckdb.sql(f"SELECT payload_id, series_id, feed, fetched_at, body FROM '{path}'").fetchall()
    want, bad = brute_points(rows)
    pay = spark.read.parquet(path)
    got = {(r.series_id, r.measure, r.ts): (r.value, r.source_payload_id) for r in feeds.daily_points(pay).collect()}
    assert got == want
    assert {r.payload_id for r in feeds.quarantine(feeds.parse_payloads(pay)).collect()} == bad


# Made-up download bodies for the test: a valid window, a truncated body, an
# error page, an error object, and a repeat of the first download.
SAMPLE = [
    (1, "s", "btc", "2024-01-02 00:00:00",
     '{"prices":[[1704067200000,100.0],[1704110400000,101.0],[1704153600000,102]],'
     '"total_volumes":[[1704067200000,5.0],[1704110400000,6.0]]}'),
    (2, "s", "btc", "2024-01-03 00:00:00", '{"prices":[[1704067200000,1'),
    (3, "s", "fng", "2024-01-03 00:00:00", "<html><body>502</body></html>"),
    (4, "s", "defi_tvl", "2024-01-03 00:00:00", '{"message":"internal error"}'),
    (5, "s", "btc", "2024-01-02 00:00:00",
     '{"prices":[[1704067200000,100.0],[1704110400000,101.0],[1704153600000,102]],'
     '"total_volumes":[[1704067200000,5.0],[1704110400000,6.0]]}'),
    (6, "s", "fng", "2024-01-04 00:00:00",
     '{"data":[{"value":"65","timestamp":"1704153600"},{"value":70,"timestamp":1704067200}]}'),
    (7, "s", "stablecoins", "2024-01-04 00:00:00",
     '[{"date":"1704067200","totalCirculatingUSD":{"peggedUSD":1.5e11}},{"date":"1704153600","totalCirculatingUSD":{"peggedEUR":3}}]'),
]


@pytest.fixture()
def sample(spark):
    df = spark.createDataFrame(SAMPLE, "payload_id long, series_id string, feed string, fetched_at string, body string")
    return df.withColumn("fetched_at", F.to_timestamp("fetched_at"))


def test_sample_rules(spark, sample):
    pts = {(r.measure, str(r.ts)): (r.value, r.source_payload_id) for r in feeds.daily_points(sample).collect()}
    # Same-day points: the larger epoch wins; a repeat download takes the higher id.
    assert pts[("btc_price", "2024-01-01")] == (101.0, 5)
    assert pts[("btc_volume", "2024-01-01")] == (6.0, 5)
    # A price without a volume at its epoch is no point.
    assert ("btc_price", "2024-01-02") not in pts
    assert pts[("fng_value", "2024-01-01")] == (70.0, 6)
    assert pts[("fng_value", "2024-01-02")] == (65.0, 6)
    assert pts[("stablecoins_supply", "2024-01-01")] == (1.5e11, 7)
    assert ("stablecoins_supply", "2024-01-02") not in pts
    bad = {r.payload_id: r.reason for r in feeds.quarantine(feeds.parse_payloads(sample)).collect()}
    assert set(bad) == {2, 3, 4}


def test_ingest_writes_consistent_tables(spark, data_dir, tmp_path):
    pay = spark.read.parquet(f"{data_dir}/odd/feed_payloads.parquet")
    paths = ingest.ingest(spark, pay, str(tmp_path / "ingest"))
    panel = spark.read.parquet(paths["panel"])
    direct = ingest.build_market_panel(pay)
    assert panel.exceptAll(direct).count() == 0 and direct.exceptAll(panel).count() == 0
    assert panel.filter(" OR ".join(f"{c} IS NULL" for c in panel.columns)).count() == 0
    csv = ingest.read_csv_table(spark, paths["panel_csv"], panel.schema, str(tmp_path / "csv"))
    assert csv.exceptAll(panel).count() == 0 and panel.exceptAll(csv).count() == 0
    # A rerun into the same folder leaves the same tables.
    ingest.ingest(spark, pay, str(tmp_path / "ingest"))
    again = spark.read.parquet(paths["panel"])
    assert again.exceptAll(direct).count() == 0 and direct.exceptAll(again).count() == 0


def test_upsert_equals_full_build_and_survives_restart(spark, data_dir, tmp_path):
    pay = spark.read.parquet(f"{data_dir}/sf0.01/feed_payloads.parquet")
    cut = dt.datetime(2024, 3, 1)
    store = str(tmp_path / "store")
    assert ingest.upsert_market_panel(spark, pay, store, cut, batches=3, stop_after=1) is not None
    final = ingest.upsert_market_panel(spark, pay, store, cut, batches=3)
    full = ingest.build_market_panel(pay)
    assert final.exceptAll(full).count() == 0 and full.exceptAll(final).count() == 0


def test_upsert_merges_downloads_of_a_later_run(spark, data_dir, tmp_path):
    pay = spark.read.parquet(f"{data_dir}/sf0.01/feed_payloads.parquet")
    known = pay.filter(F.col("fetched_at") <= dt.datetime(2024, 3, 1))
    store = str(tmp_path / "store")
    before = ingest.upsert_market_panel(spark, known, store, batches=2).count()
    assert before == ingest.build_market_panel(known).count()
    final, full = ingest.upsert_market_panel(spark, pay, store, batches=2), ingest.build_market_panel(pay)
    assert final.exceptAll(full).count() == 0 and full.exceptAll(final).count() == 0 and full.count() > before
    # A batch that is merged again, as after a stop before its progress was recorded, changes nothing.
    number, upto = ingest.last_fetched(spark, store)
    ingest.merge_batch(spark, pay, store, number, upto)
    final = ingest.upsert_market_panel(spark, pay, store)
    assert final.exceptAll(full).count() == 0 and full.exceptAll(final).count() == 0
    bad = spark.read.parquet(f"{store}/quarantine").select("payload_id").distinct().count()
    assert bad == feeds.quarantine(feeds.parse_payloads(pay)).count()


def test_upsert_filter_reaches_the_scan(spark, data_dir, capsys):
    spark.read.parquet(f"{data_dir}/sf0.001/feed_payloads.parquet").filter(ingest._after(5,
                                                                                         10**15)).explain("formatted")
    assert "GreaterThan(fetched_at" in capsys.readouterr().out


def test_odd_elements_and_text_after_the_document(spark):
    bodies = {  # deliberately corrupted documents, made up for the test
        1: '{"totalDataChart":[[1704067200,5.5],null,7,"x",[1704153600],[[1704153600,1],2],[1704240000,"6"]]}',
        2: '{"totalDataChart":[[1704067200,9]]} <html>', 3: '{"totalDataChart":[]},{"totalDataChart":[]}',
        4: '{"totalDataChart":5}'}
    pay = spark.createDataFrame([(i, "s", "fees", dt.datetime(2024, 2, i), b) for i, b in bodies.items()],
                                "payload_id long, series_id string, feed string, fetched_at timestamp, body string")
    points = {(r.ts.day, r.value) for r in feeds.daily_points(pay).collect()}
    assert points == {(1, 5.5), (3, 6.0)}
    assert {r.payload_id for r in feeds.quarantine(feeds.parse_payloads(pay)).collect()} == {2, 3, 4}


def _brute_gaps(rows):
    """Calendar brute force: every (series, measure, day) of the span without a point, cut into runs."""
    present, span = {}, {}
    for sid, m, ts in rows:
        present.setdefault((sid, m), set()).add(ts)
        lo, hi = span.get(sid, (ts, ts))
        span[sid] = (min(lo, ts), max(hi, ts))
    out = set()
    for sid, (lo, hi) in span.items():
        for m in feeds.MEASURES:
            days, run = present.get((sid, m), set()), None
            d = lo
            while d <= hi + dt.timedelta(days=1):
                missing = d <= hi and d not in days
                if missing and run is None:
                    run = d
                if not missing and run is not None:
                    end = d - dt.timedelta(days=1)
                    out.add((sid, feeds.MEASURES[m], m, run, end, (end - run).days + 1))
                    run = None
                d += dt.timedelta(days=1)
    return out


def test_panel_gaps_match_calendar_brute_force(spark):
    day = dt.date(2024, 1, 1)
    rows = []
    # Series a: every measure on days 0..9 except a hole in fees (3..4), a late
    # start of eth_price (from day 2) and an early end of fng_value (to day 7).
    for i in range(10):
        for m in feeds.MEASURES:
            if (m == "fees" and i in (3, 4)) or (m == "eth_price" and i < 2) or (m == "fng_value" and i > 7):
                continue
            rows.append(("a", m, day + dt.timedelta(days=i)))
    # Series b: one day of one measure, so nine measures are absent over a one-day span.
    rows.append(("b", "defi_tvl", day))
    # Series c: a single measure on scattered days, holes of one and several days.
    rows += [("c", "volume", day + dt.timedelta(days=i)) for i in (0, 2, 7, 8)]
    df = spark.createDataFrame(rows, "series_id string, measure string, ts date").withColumn(
        "value", F.lit(1.0))
    got = {tuple(r) for r in ingest.panel_gaps(df).collect()}
    assert got == _brute_gaps(rows)
    assert ("a", "fees", "fees", day + dt.timedelta(days=3), day + dt.timedelta(days=4), 2) in got


def test_panel_gaps_explain_every_lost_panel_day(spark, data_dir):
    payloads = spark.read.parquet(f"{data_dir}/sf0.001/feed_payloads.parquet")
    pts = feeds.daily_points(payloads).cache()
    gaps = ingest.panel_gaps(pts)
    panel = ingest.market_panel(pts)
    span = pts.groupBy("series_id").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    calendar = span.select("series_id", F.explode(F.sequence("lo", "hi")).alias("ts"))
    lost = calendar.join(panel, ["series_id", "ts"], "left_anti")
    gap_days = gaps.select("series_id", F.explode(F.sequence("gap_start", "gap_end")).alias("ts")).distinct()
    assert lost.count() > 0
    assert lost.exceptAll(gap_days).count() == 0 and gap_days.exceptAll(lost).count() == 0
    pts.unpersist()


def test_white_space_before_an_array_is_valid(spark):
    rows = [(k, "s", "defi_tvl", dt.datetime(2024, 1, 2), space + '[{"date": 1704067200, "tvl": 5.0}]')
            for k, space in enumerate(["", " ", "\n", "\r\n\t "])]
    pay = spark.createDataFrame(rows, "payload_id long, series_id string, feed string, fetched_at timestamp, body string")
    assert feeds.quarantine(feeds.parse_payloads(pay)).count() == 0
