import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import bars_df
from trendspark.operators.ema import drop_incomplete, ema_chunked, with_ema
from trendspark.plans.pipelines import signals
from trendspark.sources.bars import lookback


def ema_values(spark, closes, spans, **kw):
    df = with_ema(bars_df(spark, closes, **kw), spans).orderBy("ts")
    return [[r[f"ema_{s}"] for s in spans] for r in df.collect()]


def recurrence_ema(xs, span):
    """Row-by-row recurrence with gaps, written out directly."""
    a = 2.0 / (span + 1)
    out, y, w = [], None, 1.0
    for x in xs:
        usable = x is not None and math.isfinite(x)
        if y is None:
            y = x if usable else None
            w = 1.0
        else:
            w = w * (1.0 - a)
            if usable:
                y = y if x == y else (w * y + a * x) / (w + a)
                w = 1.0
        out.append(y)
    return out


def test_basic_recursion(spark):
    got = [r[0] for r in ema_values(spark, [10.0, 20.0, 30.0, 20.0], [3])]
    assert got == [10.0, 15.0, 22.5, 21.25]


def test_flat_series_is_exact_and_has_no_events(spark):
    closes = [0.1] * 50
    rows = ema_values(spark, closes, [20, 50, 200])
    assert len(rows) == 50
    assert all(v == 0.1 for r in rows for v in r)
    assert signals(bars_df(spark, closes)).events.count() == 0


def test_gaps_carry_and_age_the_average(spark):
    closes = [None, 10.0, None, 20.0, float("inf"), 30.0]
    got = [r[0] for r in ema_values(spark, closes, [4])]
    assert got[0] is None
    assert got[1:3] == [10.0, 10.0]
    assert got[3] == pytest.approx(15.263158, abs=1e-6)
    assert got[4] == got[3]
    assert got[5] == pytest.approx(23.019391, abs=1e-6)
    kept = drop_incomplete(with_ema(bars_df(spark, closes), [4]), ["close", "ema_4"])
    assert kept.count() == 4


def test_lookback_moves_the_seed(spark):
    bars = bars_df(spark, [10.0, 20.0, 30.0, 20.0])
    window = lookback(bars, dt.datetime(2020, 1, 5), 3)
    got = [r.ema_3 for r in with_ema(window, [3]).orderBy("ts").collect()]
    assert got == [20.0, 25.0, 22.5]


def test_series_are_independent(spark):
    a = bars_df(spark, [1.0, 2.0, 3.0], symbol="A")
    b = bars_df(spark, [100.0, 50.0, 25.0, 12.5], symbol="B")
    both = with_ema(a.unionByName(b), [3]).collect()
    alone = with_ema(a, [3]).collect()
    assert sorted((r.ts, r.ema_3) for r in both if r.symbol == "A") == sorted((r.ts, r.ema_3) for r in alone)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False), st.just(float("inf"))),
                min_size=1, max_size=40),
       st.sampled_from([2, 3, 9, 20]))
def test_matches_row_by_row_recurrence_in_any_input_order(spark, closes, span):
    expected = recurrence_ema(closes, span)
    df = bars_df(spark, closes)
    shuffled = df.orderBy(F.rand(7)).repartition(3)
    got = [r[f"ema_{span}"] for r in with_ema(shuffled, [span]).orderBy("ts").collect()]
    assert got == expected
    finite = [c for c in closes if c is not None and math.isfinite(c)]
    if finite:
        lo, hi = min(finite), max(finite)
        assert all(v is None or lo - 1e-6 * abs(lo) - 1e-9 <= v <= hi + 1e-6 * abs(hi) + 1e-9 for v in got)


def test_chunked_agrees_with_exact_within_tolerance(spark):
    rng = np.random.default_rng(3)
    closes = [float(v) for v in np.cumsum(rng.normal(0, 1, 700)) + 500.0]
    bars = bars_df(spark, closes, symbol="A").unionByName(bars_df(spark, closes[:90], symbol="B"))
    exact = {(r.symbol, r.ts): r for r in with_ema(bars, [20, 50, 200]).collect()}
    chunked = ema_chunked(bars.select("symbol", "ts", "close"), chunk_days=31).collect()
    assert len(chunked) == len(exact)
    for r in chunked:
        e = exact[(r.symbol, r.ts)]
        for s in (20, 50, 200):
            assert abs(r[f"ema_{s}"] - e[f"ema_{s}"]) <= 1e-9 * abs(e[f"ema_{s}"])


def test_chunked_job_within_tolerance_on_landed_bars(spark, data_dir):
    import os

    from trendspark.functions import finite
    from trendspark.plans import jobs
    from trendspark.sources import bars as sb
    from trendspark.sources.tables import read_table

    root = os.path.join(data_dir, "sf0.01")
    bars = sb.normalize_bars(read_table(spark, root, "price_bars")).where(finite("close"))
    exact = with_ema(bars.select("symbol", "ts", "close"), (20, 50, 200)).select(
        "symbol", "ts", *[F.col(f"ema_{s}").alias(f"x_{s}") for s in (20, 50, 200)]
    )
    joined = jobs.ema_chunked(spark, root).join(exact, ["symbol", "ts"], "full")
    worst = joined.agg(
        F.count_if(F.col("ema_20").isNull() | F.col("x_20").isNull()).alias("unmatched"),
        *[F.max(F.abs(F.col(f"ema_{s}") - F.col(f"x_{s}")) / F.abs(F.col(f"x_{s}"))).alias(f"r{s}")
          for s in (20, 50, 200)],
    ).collect()[0]
    assert worst.unmatched == 0
    assert max(worst.r20, worst.r50, worst.r200) <= 1e-9


def test_chunked_ema_of_a_dense_series(spark):
    rng = np.random.default_rng(6)
    prices = (100 * np.exp(np.cumsum(rng.normal(0, 0.001, 12_000)))).tolist()
    rows = [("S", dt.datetime(2024, 1, 30) + dt.timedelta(minutes=i), p) for i, p in enumerate(prices)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")
    got = ema_chunked(bars, (1, 2, 20, 200)).orderBy("ts").toPandas()
    assert len(got) == len(prices)
    for span in (1, 2, 20, 200):
        expected = np.array(recurrence_ema(prices, span))
        assert np.max(np.abs(got[f"ema_{span}"] / expected - 1)) < 1e-9
