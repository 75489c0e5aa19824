import datetime as dt

import pytest

from trendspark import schemas
from trendspark.sources import actions as ca
from trendspark.sources import bars as sb

I1, I2 = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 2, 6)


def landed(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_BARS)


def test_latest_version_counts_distinct_ingests(spark):
    ts = dt.datetime(2023, 12, 31)
    rows = [("S", ts, 1.0, 2.0, 0.5, 1.5, 10.0, I1), ("S", ts, 1.0, 2.0, 0.5, 1.5, 10.0, I1),
            ("S", ts, 1.0, 2.0, 0.5, float("nan"), 10.0, I2)]
    latest = sb.latest_bar_versions(landed(spark, rows)).collect()
    assert len(latest) == 1 and latest[0].versions == 2 and latest[0].ingested_at == I2
    norm = sb.normalize_bars(landed(spark, rows)).collect()[0]
    assert norm.close is None
    audit = sb.bar_revision_audit(landed(spark, rows)).collect()[0]
    assert audit.first_close == 1.5 and audit.close_changed is True


def test_quarantine_reasons_in_order(spark):
    base = dict(o=1.0, h=2.0, l=0.5, c=1.5, v=1.0)
    cases = {
        "missing_close": dict(c=None, o=None),
        "nonfinite_close": dict(c=float("inf")),
        "missing_price": dict(h=float("nan")),
        "nonpositive_price": dict(l=0.0, h=0.1),
        "high_below_low": dict(h=0.4),
        "close_outside_range": dict(c=3.0),
        "missing_volume": dict(v=None),
        "negative_volume": dict(v=-1.0),
        None: dict(v=0.0),
    }
    rows, expected = [], {}
    for i, (reason, change) in enumerate(cases.items()):
        vals = {**base, **change}
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(days=i)
        rows.append(("S", ts, vals["o"], vals["h"], vals["l"], vals["c"], vals["v"], I1))
        expected[ts] = reason
    tagged = sb.tag_bar_quality(sb.latest_bar_versions(landed(spark, rows))).collect()
    assert {r.ts: r.reason for r in tagged} == expected


def test_split_and_dividend_adjustment(spark):
    bars = spark.createDataFrame(
        [("S", dt.datetime(2024, 1, d), 100.0, 100.0, 100.0, 100.0, 10.0) for d in (1, 2, 3, 4)], schemas.BARS
    )
    acts = spark.createDataFrame([
        (1, "S", dt.date(2024, 1, 3), "split", 2.0, None, None, I1),
        (2, "S", dt.date(2024, 1, 2), " Dividend", None, 1.0, "USD", I1),
        (3, "S", dt.date(2024, 1, 2), "dividend", None, 2.0, "USD", I2),   # a later correction wins
        (4, "S", dt.date(2024, 1, 1), "dividend", None, 5.0, "USD", I1),   # no bar before: ignored
        (5, "S", dt.date(2024, 1, 4), "split", None, None, None, I1),      # null ratio: ignored
    ], schemas.PRICE_ADJUSTMENTS)
    out = {r.ts.day: r for r in ca.adjusted_bars(bars, acts).collect()}
    assert out[1].price_factor == pytest.approx(0.5 * 0.98)
    assert out[1].close == pytest.approx(100 * 0.5 * 0.98) and out[1].volume == pytest.approx(20.0)
    assert out[2].price_factor == pytest.approx(0.5)
    assert out[3].price_factor == 1.0 and out[4].price_factor == 1.0
    clean = {(r.ex_date.day, r.kind): r for r in ca.corporate_actions_clean(acts).collect()}
    assert clean[(2, "dividend")].action_id == 3 and clean[(4, "split")].usable is False


def test_stale_series_with_and_without_instrument_records(spark):
    as_of = dt.datetime(2027, 1, 1)
    rows = [("FRESH", dt.datetime(2026, 12, 30), 1.0, 1.0, 1.0, 1.0, 1.0, I1),
            ("OLD", dt.datetime(2026, 12, 20), 1.0, 1.0, 1.0, 1.0, 1.0, I1),
            ("OLD", dt.datetime(2026, 11, 20), 1.0, 1.0, 1.0, 1.0, 1.0, I1),
            ("GONE", dt.datetime(2025, 6, 1), 1.0, 1.0, 1.0, 1.0, 1.0, I1),
            ("ORPHAN", dt.datetime(2026, 1, 1), None, None, None, None, None, I1)]
    instruments = spark.createDataFrame([
        ("FRESH", "f", "crypto", None, "USD", dt.date(2020, 1, 1), None, 0.01, I1),
        ("OLD", "o", "equity", None, "USD", dt.date(2020, 1, 1), None, 0.01, I1),
        ("GONE", "g", "equity", None, "USD", dt.date(2020, 1, 1), dt.date(2025, 6, 2), 0.01, I1),
    ], schemas.INSTRUMENTS)
    got = {r.symbol: (r.last_ts, r.age_days, r.delisted)
           for r in sb.stale_series(landed(spark, rows), instruments, as_of, 5).collect()}
    assert got == {
        "OLD": (dt.datetime(2026, 12, 20), 12, False),
        "GONE": (dt.datetime(2025, 6, 1), 579, True),
        "ORPHAN": (dt.datetime(2026, 1, 1), 365, None),
    }


def test_orphan_symbols_match_exactly(spark, tmp_path):
    from trendspark.plans import jobs

    root = str(tmp_path)
    ts = dt.datetime(2026, 1, 1)
    tables = {
        "price_bars": ([("KNOWN", ts, 1.0, 1.0, 1.0, 1.0, 1.0, I1), ("known", ts, 1.0, 1.0, 1.0, 1.0, 1.0, I1),
                        ("known", ts, 1.0, 1.0, 1.0, 1.0, 1.0, I1)], schemas.PRICE_BARS),
        "trade_ticks": ([("KNOWN ", ts, 1, 1.0, 1.0, "V", ts)], schemas.TRADE_TICKS),
        "candle_pages": ([("KNOWN", 0, "ex", "[]", ts)], schemas.CANDLE_PAGES),
        "price_adjustments": ([(1, "NEW", dt.date(2026, 1, 1), "split", 2.0, None, None, ts)],
                              schemas.PRICE_ADJUSTMENTS),
        "instruments": ([("KNOWN", "k", "equity", None, "USD", dt.date(2020, 1, 1), None, 0.01, ts)],
                        schemas.INSTRUMENTS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    got = sorted(tuple(r) for r in jobs.orphan_symbols(spark, root).collect())
    assert got == [("price_adjustments", "NEW", 1), ("price_bars", "known", 2), ("trade_ticks", "KNOWN ", 1)]
