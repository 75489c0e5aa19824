import datetime as dt

from trendspark import schemas
from trendspark.sources import ticks as tt

T0 = dt.datetime(2025, 3, 4, 10, 15)


def ticks_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TRADE_TICKS)


def t(minutes, seq, price, size, received_minutes=None, symbol="S"):
    ts = T0 + dt.timedelta(minutes=minutes)
    rec = ts + dt.timedelta(minutes=1 if received_minutes is None else received_minutes)
    return (symbol, ts, seq, price, size, "V", rec)


def test_bars_from_trades_with_copies_ties_and_invalid_rows(spark):
    rows = [
        t(0, 2, 10.0, 1.0), t(0, 1, 9.0, 2.0),           # same ts: seq orders them
        t(0, 1, 9.0, 2.0, received_minutes=30),          # redelivered copy
        t(30, 3, 12.0, 0.5), t(50, 4, 11.0, 1.5),
        t(55, 5, None, 1.0), t(56, 6, -1.0, 1.0), t(57, 7, 5.0, 0.0), t(58, 8, float("nan"), 1.0),
        t(60 * 20, 9, 20.0, 3.0),                        # next day... same day 06:15 next? stays 2025-03-05
    ]
    daily = {r.ts: r for r in tt.build_bars(ticks_df(spark, rows), "1d").collect()}
    d = daily[dt.datetime(2025, 3, 4)]
    assert (d.open, d.high, d.low, d.close, d.volume, d.trades) == (9.0, 12.0, 9.0, 11.0, 5.0, 4)
    hourly = {r.ts: r for r in tt.build_bars(ticks_df(spark, rows), "1h").collect()}
    assert sorted(hourly) == [dt.datetime(2025, 3, 4, 10), dt.datetime(2025, 3, 4, 11), dt.datetime(2025, 3, 5, 6)]
    assert hourly[dt.datetime(2025, 3, 4, 10)].close == 12.0
    q = {r.seq: (r.reason, r.copies) for r in tt.tick_quarantine(ticks_df(spark, rows)).collect()}
    assert q == {5: ("missing_price", 1), 6: ("nonpositive_price", 1), 7: ("nonpositive_size", 1),
                 8: ("missing_price", 1)}
    distinct = {r.seq: r for r in tt.distinct_trades(ticks_df(spark, rows)).collect()}
    assert distinct[1].copies == 2 and distinct[1].received_at == T0 + dt.timedelta(minutes=1)


def test_late_report_uses_first_arrival(spark):
    rows = [
        t(0, 1, 1.0, 1.0, received_minutes=60),    # hour 10:00 closes 11:10; 11:15 is late
        t(0, 1, 1.0, 1.0, received_minutes=70),    # copy, later still
        t(0, 2, 1.0, 1.0, received_minutes=50),    # 11:05, on time
        t(0, 3, 1.0, 1.0, received_minutes=120),
        t(0, 3, 1.0, 1.0, received_minutes=10),    # an on-time copy makes the trade on time
    ]
    rep = tt.late_tick_report(ticks_df(spark, rows)).collect()
    assert [(r.day, r.late_trades, r.max_delay_seconds) for r in rep] == [(dt.date(2025, 3, 4), 1, 3600)]


def test_any_timeframe_matches_the_named_ones(spark):
    rows = [t(m, m, 10.0 + m, 1.0) for m in range(0, 300, 7)]
    df = ticks_df(spark, rows)
    for named, generic in (("1h", "60m"), ("1d", "24h")):
        a = tt.build_bars(df, named)
        b = tt.build_bars(df, generic)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    quarter = {r.ts: r.trades for r in tt.build_bars(df, "15m").collect()}
    assert sum(quarter.values()) == len(rows)
    assert all(ts.minute % 15 == 0 and ts.second == 0 for ts in quarter)
