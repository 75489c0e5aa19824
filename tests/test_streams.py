"""Streams over several landings, with late revisions and restarts from a checkpoint."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trendspark import schemas
from trendspark.operators.ema import with_ema
from trendspark.plans.pipelines import signals
from trendspark.sources import bars as sb
from trendspark.sources import ticks as tt
from trendspark.streaming import alerts as st_alerts
from trendspark.streaming import ema_state as st_ema
from trendspark.streaming import hourly as st_hourly
from trendspark.streaming import upsert as st_upsert

from .conftest import day

D0 = dt.datetime(2024, 1, 1)


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def bar(symbol, i, close, ingest_day, volume=1.0):
    ts = D0 + dt.timedelta(days=i)
    return (symbol, ts, close, close, close, close, volume, D0 + dt.timedelta(days=ingest_day, hours=6))


def wave(i):
    return 100.0 + 10.0 * math.sin(i / 9.0)


def test_ema_state_restarts_and_applies_late_revisions(spark):
    work = tempfile.mkdtemp(prefix="ema-state-")
    src, out, ck = f"{work}/landing", f"{work}/snap", f"{work}/ck"
    first = [bar(s, i, wave(i) + k, i) for k, s in enumerate("AB") for i in range(40)]
    land(spark, src, "f1", first, schemas.PRICE_BARS)
    st_ema.ema_state_stream(spark, src, out, ck, max_files_per_trigger=1)
    # Later landings: new bars, a late bar for an earlier day, a revision, and a copy.
    second = [bar("A", i, wave(i), i) for i in range(40, 60)] + [bar("B", 45, 99.0, 70)]
    third = [bar("A", 10, 150.0, 80), bar("A", 10, 150.0, 80), bar("B", 5, float("nan"), 81)]
    land(spark, src, "f2", second, schemas.PRICE_BARS)
    land(spark, src, "f3", third, schemas.PRICE_BARS)
    got = {r.symbol: r for r in st_ema.ema_state_stream(spark, src, out, ck, max_files_per_trigger=1).collect()}

    every = spark.createDataFrame(first + second + third, schemas.PRICE_BARS)
    emas = with_ema(sb.normalize_bars(every), (20, 50, 200))
    expected = {r.symbol: r for r in emas.groupBy("symbol").agg(
        F.max_by(F.struct("ts", "ema_20", "ema_50", "ema_200"), "ts").alias("l"), F.count("*").alias("bars")
    ).select("symbol", "bars", "l.*").collect()}
    assert set(got) == {"A", "B"}
    for s in "AB":
        assert got[s].bars == expected[s].bars
        assert got[s].last_ts == expected[s].ts
        for c in ("ema_20", "ema_50", "ema_200"):
            assert got[s][c] == expected[s][c]


def test_alerts_follow_revisions_without_duplicates(spark):
    work = tempfile.mkdtemp(prefix="alerts-")
    src = f"{work}/landing"
    args = (f"{work}/alerts", f"{work}/history", f"{work}/ck")
    closes = [100.0 if (i // 60) % 2 == 0 else 200.0 for i in range(240)]
    first = [bar("A", i, c, i) for i, c in enumerate(closes)]
    land(spark, src, "f1", first, schemas.PRICE_BARS)
    before = st_alerts.crossover_alert_stream(spark, src, *args, max_files_per_trigger=1).collect()
    assert before
    # A revision lifts the second low stretch, so the crosses it caused vanish.
    revision = [bar("A", i, 200.0, 300) for i in range(120, 180)]
    land(spark, src, "f2", revision, schemas.PRICE_BARS)
    after = st_alerts.crossover_alert_stream(spark, src, *args, max_files_per_trigger=1)
    # Running again with nothing new changes nothing.
    again = st_alerts.crossover_alert_stream(spark, src, *args, max_files_per_trigger=1)

    every = spark.createDataFrame(first + revision, schemas.PRICE_BARS)
    expected = signals(sb.normalize_bars(every)).events.select(
        "symbol", "ts", "event_date", "category", "category_num", "price")
    assert after.exceptAll(expected).count() == 0 and expected.exceptAll(after).count() == 0
    assert again.count() == after.count()
    log = st_alerts.read_changelog(spark, args[0])
    assert log.where(F.col("op") == "retract").count() > 0


def test_hourly_stream_closes_hours_once(spark):
    work = tempfile.mkdtemp(prefix="hourly-")
    src, bars_out, late_out, ck = (f"{work}/{x}" for x in ("landing", "bars", "late", "ck"))
    t0 = dt.datetime(2025, 5, 1, 9, 0)

    def trade(minute, seq, price, received_minute, size=1.0):
        ts = t0 + dt.timedelta(minutes=minute)
        return ("S", ts, seq, price, size, "V", t0 + dt.timedelta(minutes=received_minute))

    first = [trade(5, 1, 10.0, 6), trade(20, 2, 11.0, 21), trade(20, 2, 11.0, 25),   # a copy
             trade(70, 3, 12.0, 71)]
    second = [trade(50, 4, 13.0, 68),      # lands within its hour's allowance
              trade(10, 5, 99.0, 75),      # lands after 10:10: late
              trade(130, 6, 14.0, 135), trade(200, 7, 15.0, 205)]
    land(spark, src, "f1", first, schemas.TRADE_TICKS)
    st_hourly.hourly_bars_stream(spark, src, bars_out, late_out, ck, 10, max_files_per_trigger=1)
    land(spark, src, "f2", second, schemas.TRADE_TICKS)
    bars = st_hourly.hourly_bars_stream(spark, src, bars_out, late_out, ck, 10, max_files_per_trigger=1)
    got = {r.ts: r for r in bars.collect()}
    assert len(got) == bars.count()
    nine = got[t0]
    assert (nine.open, nine.close, nine.high, nine.trades, nine.volume) == (10.0, 13.0, 13.0, 3, 3.0)
    late = spark.read.schema(schemas.TRADE_TICKS).parquet(late_out).collect()
    assert [r.seq for r in late] == [5]
    every = spark.createDataFrame(first + second, schemas.TRADE_TICKS)
    accepted = every.where(F.col("received_at") <= tt.hour_close("ts", 10))
    expected = {r.ts: r for r in tt.build_bars(accepted, "1h").collect()}
    # The last trade landed at 12:25, which has closed the hours up to 11:00 (closing 12:10).
    assert set(got) == {dt.datetime(2025, 5, 1, h) for h in (9, 10, 11)}
    for ts, r in got.items():
        assert r == expected[ts]
    # Treating the landing as complete drains the open hours; nothing is doubled.
    drained = st_hourly.hourly_bars_stream(spark, src, bars_out, late_out, ck, 10, max_files_per_trigger=1,
                                           drain_to=f"{work}/drained")
    final = {r.ts: r for r in drained.collect()}
    assert drained.count() == len(final) == len(expected)
    assert final == expected


def test_upsert_by_ingest_day_restarts_and_is_idempotent(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "bars")
    rows = [bar("A", 0, 1.0, 0), bar("A", 1, 2.0, 1), bar("A", 0, 1.5, 2), bar("A", 1, 9.0, 0),
            bar("B", 0, 3.0, 1), bar("B", 0, 3.0, 1)]
    landed = spark.createDataFrame(rows, schemas.PRICE_BARS)
    st_upsert.upsert_by_ingest_day(spark, landed, table, days_per_commit=1, max_commits=2)
    version, last_day = st_upsert.progress(spark, table)
    assert (version, last_day) == (2, dt.date(2024, 1, 2))
    final = st_upsert.upsert_by_ingest_day(spark, landed, table, days_per_commit=1)
    expected = sb.latest_bar_versions(landed).drop("versions")
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    # Applying the landing again changes nothing.
    again = st_upsert.upsert_by_ingest_day(spark, landed, table)
    assert st_upsert.progress(spark, table)[0] == 3
    assert again.exceptAll(final).count() == 0


def test_alert_snapshots_give_the_same_alerts(spark):
    work = tempfile.mkdtemp(prefix="alerts-snap-")
    src = f"{work}/landing"
    closes = [100.0 if (i // 50) % 2 == 0 else 200.0 for i in range(300)]
    land(spark, src, "f1", [bar("A", i, c, i) for i, c in enumerate(closes[:150])], schemas.PRICE_BARS)
    land(spark, src, "f2", [bar("A", i, c, i) for i, c in enumerate(closes) if i >= 150], schemas.PRICE_BARS)
    land(spark, src, "f3", [bar("A", i, 200.0, 400) for i in range(100, 150)], schemas.PRICE_BARS)
    plain = st_alerts.crossover_alert_stream(spark, src, f"{work}/a1", f"{work}/h1", f"{work}/c1",
                                             max_files_per_trigger=1)
    snap = st_alerts.crossover_alert_stream(spark, src, f"{work}/a2", f"{work}/h2", f"{work}/c2",
                                            max_files_per_trigger=1, snapshots=f"{work}/s2", snapshot_every=1)
    assert os.path.isdir(f"{work}/s2/batch=1")
    assert plain.count() > 0
    assert plain.exceptAll(snap).count() == 0 and snap.exceptAll(plain).count() == 0


def test_upsert_merges_bars_that_land_later_on_a_merged_day(spark, tmp_path):
    landed = [("A", day(0), 1.0, 1.0, 1.0, 1.0, 1.0, day(5)), ("B", day(0), 2.0, 2.0, 2.0, 2.0, 1.0, day(5).replace(hour=3))]
    columns = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double, ingested_at timestamp_ntz"
    table = str(tmp_path / "bars")
    st_upsert.upsert_by_ingest_day(spark, spark.createDataFrame(landed[:1], columns), table)
    both = spark.createDataFrame(landed, columns)
    assert st_upsert.upsert_by_ingest_day(spark, both, table).count() == 2
    version = st_upsert.progress(spark, table)
    st_upsert.upsert_by_ingest_day(spark, both, table)
    assert st_upsert.progress(spark, table) == version


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)])
def test_hourly_stream_does_not_depend_on_the_order_of_files(spark, order):
    work = tempfile.mkdtemp(prefix="hourly-order-")
    t0 = dt.datetime(2025, 5, 1, 9, 0)

    def trade(minute, seq, price, received_minute):
        return ("S", t0 + dt.timedelta(minutes=minute), seq, price, 1.0, "V", t0 + dt.timedelta(minutes=received_minute))

    files = [
        [trade(5, 1, 10.0, 6), trade(59, 2, 12.0, 60)],
        [trade(20, 3, 50.0, 21), trade(59, 2, 12.0, 61)],  # the second is a copy
        [trade(300, 4, 20.0, 301), trade(10, 5, 99.0, 2000)],  # the second landed too late
        [trade(1500, 6, 30.0, 1501)],
    ]
    for place, k in enumerate(order):
        land(spark, f"{work}/landing", f"f{place}", files[k], schemas.TRADE_TICKS)
        bars = st_hourly.hourly_bars_stream(spark, f"{work}/landing", f"{work}/bars", f"{work}/late", f"{work}/ck",
                                            drain_to=f"{work}/drained{place}")
    every = spark.createDataFrame([t for f in files for t in f], schemas.TRADE_TICKS)
    accepted = every.where(F.col("received_at") <= tt.hour_close("ts", 10))
    assert sorted(map(tuple, bars.collect())) == sorted(map(tuple, tt.build_bars(accepted, "1h").collect()))
    assert [r.seq for r in spark.read.parquet(f"{work}/late").collect()] == [5]
