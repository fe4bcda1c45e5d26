"""Snapshot archive, CSV files, feature drift, stress leads and forecast skill against plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketsignals.operators import events, evaluation
from marketsignals.plans import archive, features, ingest
from marketsignals.sources.snapshots import MEASURE_COLUMNS, current_snapshots

START = dt.datetime(2024, 3, 1)


def same(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)


@pytest.fixture(scope="module")
def metrics(spark, odd_dir):
    """Snapshots with repeated and revised deliveries."""
    return spark.read.parquet(f"{odd_dir}/market_metrics.parquet")


def test_archive_is_in_time_order_from_file_to_file(spark, metrics, tmp_path):
    path = str(tmp_path / "archive")
    archive.write_time_ordered(metrics, path, slice_rows=300)
    rows = archive.read_time_ordered(spark, path)
    got = rows.orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, metrics.count() + 1))
    assert [(r.ts, r.snapshot_id) for r in got] == sorted((r.ts, r.snapshot_id) for r in metrics.collect())
    assert rows.drop("position").exceptAll(metrics).count() == 0
    ends = [(r.low, r.high) for r in rows.groupBy(F.input_file_name().alias("file"))
            .agg(F.min("position").alias("low"), F.max("position").alias("high")).orderBy("file").collect()]
    assert len(ends) > 5 and all(a[1] < b[0] for a, b in zip(ends, ends[1:]))
    one = spark.read.parquet(rows.inputFiles()[0]).select("position").collect()
    assert [r.position for r in one] == sorted(r.position for r in one)


def test_time_ranges_and_previews_open_few_files(spark, metrics, tmp_path):
    path = str(tmp_path / "archive")
    archive.write_time_ordered(metrics, path, slice_rows=300)
    times = sorted(r.ts for r in metrics.select("ts").collect())
    since, until = times[len(times) // 2], times[len(times) // 2 + 200]
    part = archive.read_time_ordered(spark, path, since, until)
    assert part.count() == sum(since <= t < until for t in times)
    files = spark.read.parquet(f"{path}/rows").select(F.input_file_name()).distinct().count()
    assert part.select(F.input_file_name()).distinct().count() <= 3 < files
    plan = part._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(slice" in plan
    first = archive.read_time_ordered(spark, path, limit=10)
    assert sorted(r.position for r in first.collect()) == list(range(1, 11))
    assert archive.read_time_ordered(spark, path, since=dt.datetime(2100, 1, 1)).count() == 0


def test_history_holds_what_was_current_at_any_time(spark, metrics):
    revised = metrics.limit(300)
    back = revised.withColumns({"received_at": F.expr("received_at + interval 3 days"), "snapshot_id": F.col("snapshot_id") + 10 ** 9})
    changed = revised.withColumns({"received_at": F.expr("received_at + interval 1 day"), "snapshot_id": F.col("snapshot_id") + 2 * 10 ** 9,
                                   "total_volume_24h": F.col("total_volume_24h") * 2})
    deliveries = metrics.union(back).union(changed).cache()
    history = archive.metric_history(deliveries).cache()
    by_key = {}
    for r in history.orderBy("series_id", "ts", "version").collect():
        by_key.setdefault((r.series_id, r.ts), []).append(r)
    for versions in by_key.values():
        assert [r.version for r in versions] == list(range(1, len(versions) + 1))
        assert all(a.valid_to == b.valid_from for a, b in zip(versions, versions[1:])) and versions[-1].valid_to is None
        assert not any(all(same(a[c], b[c]) for c in MEASURE_COLUMNS) for a, b in zip(versions, versions[1:]))
    for share in (0.3, 0.8, 1.0):
        times = sorted(r[0] for r in deliveries.select("received_at").collect())
        at = F.lit(times[int(share * (len(times) - 1))])
        known = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        want = current_snapshots(deliveries.filter(F.col("received_at") <= at))
        cols = ["series_id", "ts", *MEASURE_COLUMNS]
        assert known.select(cols).exceptAll(want.select(cols)).count() == 0 and known.count() == want.count()


def test_full_hours_take_the_newest_snapshot(spark, metrics):
    rng, rows = random.Random(4), []
    for s in range(4):
        at = START + dt.timedelta(minutes=rng.randrange(60))
        for _ in range(80):
            rows.append((f"s{s}", at, rng.random()))
            at += dt.timedelta(seconds=rng.choice((600, 3600, 3600, 1234, 20_000)), microseconds=rng.choice((0, 500_000)))
    rows += [("exact", START, 1.0), ("short", START + dt.timedelta(minutes=5), 1.0), ("short", START + dt.timedelta(minutes=9), 2.0)]
    table = spark.createDataFrame(rows, "series_id string, ts timestamp, total_volume_24h double")
    table = table.select("*", *[F.lit(None).cast("double").alias(c) for c in MEASURE_COLUMNS[1:]])
    want = {}
    for s in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == s]
        hour = START
        while hour <= own[-1][1]:
            if past := [r for r in own if r[1] <= hour]:
                want[s, hour] = past[-1][1], int((hour - past[-1][1]).total_seconds() // 1), past[-1][2]
            hour += dt.timedelta(hours=1)
    got = archive.hourly_metrics(table, block_rows=30).collect()
    assert {(r.series_id, r.ts): (r.source_ts, r.age_seconds, r.total_volume_24h) for r in got} == want
    assert len(got) == len(want) and ("exact", START) in want and not any(s == "short" for s, _ in want)


def test_csv_files_keep_every_value_and_set_bad_records_aside(spark, tmp_path):
    # Made-up series ids with everything that CSV treats specially.
    ids = ["plain", "", 'quo"te', '"', "a,b", "line\nbreak", "cr\r\nlf", " outer ", "back\\slash", '\\"', "é,\"\n\\", "null", "#x"]
    measures = ingest.PANEL_COLUMNS[2:]
    panel = spark.createDataFrame([(s, dt.date(2024, 1, 1 + k), *[random.Random(k).random() * 10 ** (k - 5)] * 9, k)
                                   for k, s in enumerate(ids)], ingest.PANEL_SCHEMA)
    assert panel.columns[2:] == measures
    files = str(tmp_path / "files")
    ingest.export_csv(panel.repartition(3), files)
    bad = ["only,2024-01-01,1.5", "x,2024-01-01" + ",1" * 10 + ",1", "x,2024-01-01" + ",n/a" + ",1" * 9, "x,2024-13-01" + ",1" * 10,
           "x,2024-01-01" + ",1" * 9 + ",1.5"]
    (tmp_path / "files" / "more.csv").write_text("header\n" + "\n".join(bad) + "\n")
    got = ingest.read_csv_table(spark, files, panel.schema, str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, panel.collect()))
    held = [r.record for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()]
    assert sorted(held) == sorted(bad)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.read_csv_table(spark, str(tmp_path / "none"), panel.schema, str(tmp_path / "out2"))


def test_feature_drift_is_the_largest_gap_between_shares(spark):
    rng = np.random.default_rng(3)
    names = [*features.BASE_FEATURES, *features.SEMANTIC_FEATURES]
    rows = [(s, dt.date(2024, 1, 1) + dt.timedelta(days=i), 0, *[float(v) for v in rng.integers(0, 6, len(names)) + (i > 70)])
            for s in "ab" for i in range(100)] + [("one", dt.date(2024, 1, 1), 0, *[1.0] * len(names))]
    table = spark.createDataFrame(rows, "series_id string, ts date, target int, " + ", ".join(f"`{n}` double" for n in names))
    got = features.feature_drift(table).collect()
    assert len(got) == 2 * len(names)
    for r in got:
        x = np.array([row[3 + names.index(r.feature)] for row in rows if row[0] == r.series_id])
        train, test = x[:80], x[80:]
        assert r.ks == pytest.approx(max(abs((train <= v).mean() - (test <= v).mean()) for v in x))
        assert (r.train_median, r.test_median, r.n_train, r.n_test) == (np.median(train), np.median(test), 80, 20)


def test_lead_profile_finds_the_planted_lead(spark):
    rng, rows = random.Random(7), []
    for s in range(6):
        stress = [int(rng.random() < 0.2) for _ in range(150)]
        for i in range(150):
            panic = stress[i - 4] if i >= 4 and rng.random() < 0.8 else int(rng.random() < 0.1)
            rows.append((f"s{s}", dt.date(2024, 1, 1) + dt.timedelta(days=i), panic, stress[i]))
    table = spark.createDataFrame(rows, "series_id string, ts date, is_panic_day int, is_pure_stress_day int")
    got = {r.lead: r for r in events.lead_profile(table, leads=160).collect()}
    assert got[4].warns and got[4].chi2 == max(r.chi2 for r in got.values() if r.chi2 is not None)
    sums = dict.fromkeys(("n_stress", "stress_panic", "n_other", "other_panic"), 0)
    ratio, excess, spread = [0.0, 0.0], 0.0, 0.0
    for s in range(6):
        own = [r for r in rows if r[0] == f"s{s}"]
        pairs = [(x[3], y[2]) for x, y in zip(own, own[4:])]
        a, b, c, e = (pairs.count(p) for p in ((1, 1), (1, 0), (0, 1), (0, 0)))
        n = a + b + c + e
        for name, v in zip(sums, (a + b, a, c + e, c)):
            sums[name] += v
        ratio = [ratio[0] + a * e / n, ratio[1] + b * c / n]
        excess += a - (a + b) * (a + c) / n
        spread += (a + b) * (c + e) * (a + c) * (b + e) / (n * n * (n - 1))
    assert {k: got[4][k] for k in sums} == sums
    assert got[4].odds_ratio == pytest.approx(ratio[0] / ratio[1])
    assert got[4].chi2 == pytest.approx(max(0, abs(excess) - 0.5) ** 2 / spread)
    assert got[155].n_stress == got[155].n_other == 0 and got[155].odds_ratio is None and got[155].warns is None


def test_forecast_skill_compares_with_the_last_value_seen(spark):
    rows = [("n", 1, 10.0, 9.0, 8.0), ("n", 1, 10.0, 10.0, 9.0), ("n", 2, 5.0, 7.0, 5.0), ("n", 2, 5.0, 5.0, 5.0)]
    got = evaluation.forecast_skill(spark.createDataFrame(rows, "model string, horizon int, y double, yhat double, naive double"),
                                    ["model"]).orderBy("horizon").collect()
    assert [tuple(r) for r in got] == [("n", 1, 0.5, 1.5, pytest.approx(2 / 3), 2), ("n", 2, 1.0, 0.0, None, 2)]
