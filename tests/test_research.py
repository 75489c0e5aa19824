"""Jobs that judge past signals and look ahead, on small hand-made rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import bars_df, day
from trendspark import schemas
from trendspark.functions import bucket_start, price_text, whole_dollars
from trendspark.operators import early_warning as ew
from trendspark.operators.backtest import backtest_summary, tradable, trades, walk_forward, yearly_gains
from trendspark.operators.outlook import open_waits, recurrence_chances, trigger_prices
from trendspark.plans import research
from trendspark.plans.pipelines import signals
from trendspark.rules import STANDARD_RULES
from trendspark.sources.feeds import best_feed
from trendspark.sources.ticks import build_bars, build_bars_at

UP, DOWN = STANDARD_RULES[:2]


# ---------------------------------------------------------------- chances and triggers

def test_chances_equal_a_plain_product_over_lengths(spark):
    closed = [10, 10, 25, 40, 40, 90, 200]
    waiting = {"A": 5, "B": 10, "C": 60, "D": 200, "E": 300}
    category = (UP.label, UP.code)
    intervals = spark.createDataFrame([(*category, n) for n in closed], "category string, category_num int, days_between long")
    events = spark.createDataFrame(
        [(s, *category, day(-n).date()) for s, n in waiting.items()] + [("A", *category, day(-700).date())],
        "symbol string, category string, category_num int, event_date date",
    )
    last = spark.createDataFrame([(s, day(0)) for s in waiting], "symbol string, last_ts timestamp_ntz")
    every = closed + list(waiting.values())

    def chance(wait, days):
        lasting = 1.0
        for n in sorted(set(closed)):
            if wait < n <= wait + days:
                lasting *= 1 - closed.count(n) / sum(m >= n for m in every)
        return 1 - lasting

    got = recurrence_chances(open_waits(events, last), intervals).collect()
    assert {r.symbol for r in got} == set(waiting)
    for row in got:
        wait = waiting[row.symbol]
        assert row.wait_days == wait and row.longer_waits == sum(n > wait for n in every)
        assert row.chance_30 == pytest.approx(chance(wait, 30))
        assert row.chance_90 == pytest.approx(chance(wait, 90))


@pytest.mark.parametrize("gap", [0, 3])
def test_closes_around_a_trigger_decide_the_cross(spark, gap):
    closes = [100.0 + 2 * math.sin(i / 17) for i in range(230)] + [None] * gap
    bars = bars_df(spark, closes)
    complete = bars.select("symbol", "ts", "close", F.col("close").isNotNull().alias("complete"))
    found = {r.category_num: r for r in trigger_prices(complete).collect()}
    assert len(found) == 2
    for code, row in found.items():
        assert row.last_close == closes[229] and row.move == pytest.approx(row.trigger_close / row.last_close - 1)
        up = STANDARD_RULES[code - 1].direction == "up"
        for side in (1 + 1e-6, 1 - 1e-6):
            events = signals(bars_df(spark, [*closes, row.trigger_close * side])).events
            fired = events.where((F.col("ts") == F.lit(day(len(closes)))) & (F.col("category_num") == code)).count()
            assert fired == ((side > 1) == up)


def test_triggers_need_a_spread_and_a_positive_price(spark):
    flat = spark.createDataFrame([("F", day(i), 1.0, True) for i in range(30)], "symbol string, ts timestamp_ntz, close double, complete boolean")
    assert trigger_prices(flat).count() == 0
    fallen = spark.createDataFrame(
        [("G", day(i), c, True) for i, c in enumerate([1.0] * 50 + [1000.0] * 2)] + [("N", day(0), None, False)], flat.schema
    )
    rows = trigger_prices(fallen).collect()
    assert {r.symbol for r in rows} == {"G"} and all(r.trigger_close is None and r.move is None for r in rows)


# ---------------------------------------------------------------- backtest

def flagged_bars(spark, closes, crosses):
    """Bars of one series with the given crosses: number of the bar to rule codes."""
    rows = [("S", day(i), c, *[r.code in crosses.get(i, ()) for r in STANDARD_RULES]) for i, c in enumerate(closes)]
    flags = ", ".join(f"{r.flag} boolean" for r in STANDARD_RULES)
    return spark.createDataFrame(rows, f"symbol string, ts timestamp_ntz, close double, {flags}")


def test_trades_have_hand_computed_returns(spark):
    # A sale without a position and a purchase with one do nothing; the last trade stays open.
    closes = [10.0, 11.0, 10.0, 20.0, 12.0, 15.0, 30.0, 24.0, float("inf"), 48.0, 36.0]
    crosses = {1: [2], 2: [1], 3: [1], 5: [2], 7: [1, 3], 8: [2]}
    found = trades(flagged_bars(spark, closes, crosses).where(tradable()))
    rows = {(r.system, r.trade_no): r for r in found.collect()}
    assert set(rows) == {("20/50", 1), ("20/50", 2), ("50/200", 1)}
    first, second = rows["20/50", 1], rows["20/50", 2]
    assert (first.entry_date, first.entry_price, first.exit_date, first.exit_price) == (day(2).date(), 10.0, day(5).date(), 15.0)
    assert (second.entry_date, second.entry_price, second.exit_date, second.exit_price) == (day(7).date(), 24.0, None, None)
    summary = {r.system: r for r in backtest_summary(found).collect()}
    short, long = summary["20/50"], summary["50/200"]
    assert (short.trades, short.wins, long.trades, long.wins) == (2, 2, 1, 1)
    assert short.total_return == pytest.approx(15 / 10 * 36 / 24 - 1)
    assert short.max_drawdown == pytest.approx(1 - 12 / 20)
    assert long.total_return == pytest.approx(36 / 24 - 1) and long.max_drawdown == pytest.approx(1 - 36 / 48)
    assert short.hold_return == long.hold_return == pytest.approx(2.6)


def test_the_chosen_pair_never_depends_on_the_year_it_is_tested_on(spark):
    closes = [100 + 30 * math.sin(i / 40) + i / 50 for i in range(1400)]
    changed = [c if i < 1096 else 200 - c for i, c in enumerate(closes)]  # from 2023 on
    results = []
    for prices in (closes, changed):
        gains = yearly_gains(bars_df(spark, prices)).withColumn("asset_class", F.lit("made up"))
        results.append({r.year: r for r in walk_forward(gains, "asset_class", 2018, 2026).collect()})
    plain, other = results
    assert sorted(plain) == [2021, 2022, 2023]
    for year in plain:
        choice = [(r[year].fast_span, r[year].slow_span, r[year].train_score) for r in results]
        assert choice[0] == choice[1]
    assert plain[2023].test_hold == pytest.approx(math.log(closes[1399] / closes[1095]))
    assert plain[2023].test_score != other[2023].test_score


# ---------------------------------------------------------------- early warning

def test_later_bars_change_no_probability(spark):
    import random

    rng = random.Random(4)
    walks, cutoff = {}, day(700)
    for symbol in "ABCDEF":
        price = [100.0]
        for _ in range(799):
            price.append(price[-1] * math.exp(rng.gauss(0, 0.02)))
        walks[symbol] = price

    def probabilities(last, factor):
        bars = None
        for symbol, price in walks.items():
            own = bars_df(spark, [p if i <= last else p * factor for i, p in enumerate(price)], symbol)
            bars = own if bars is None else bars.unionByName(own)
        features, measures = ew.warning_features(signals(bars, narrow=True).flagged)
        return {(r.symbol, r.ts): r for r in ew.cross_probabilities(features.cache(), measures, cutoff).collect()}

    before, after = probabilities(799, 1), probabilities(750, 3)
    assert len(before) == len(after) == 600 and {r.crossed for r in before.values()} == {True, False, None}
    for key, row in before.items():
        assert 0 < row.probability < 1
        if key[1] <= day(750):
            assert row.probability == pytest.approx(after[key].probability, rel=1e-6)


def test_without_outcomes_every_bar_gets_the_same_chance(spark):
    features, measures = ew.warning_features(signals(bars_df(spark, [1.0] * 40), narrow=True).flagged)
    rows = ew.cross_probabilities(features, measures, day(20)).collect()
    assert len(rows) == 20 and len({r.probability for r in rows}) == 1 and 0 < rows[0].probability < 1


def test_a_first_close_of_zero_is_no_error(spark):
    closes = [0.0, *(100 + 30 * math.sin(i / 9) for i in range(99))]
    features, measures = ew.warning_features(signals(bars_df(spark, closes), narrow=True).flagged)
    rows = ew.cross_probabilities(features.cache(), measures, day(0)).collect()
    assert len(rows) == 100 and all(0 < r.probability < 1 for r in rows)
    assert all(m is not None for m in features.orderBy("ts").select(*measures).first())


# ---------------------------------------------------------------- feeds, candles and timeframes

def test_feeds_never_mix(spark):
    landed = bars_df(spark, [1.0, None, 3.0], "A").unionByName(bars_df(spark, [1.0], "T"))
    candles = bars_df(spark, [7.0, 8.0, 9.0], "A").unionByName(bars_df(spark, [2.0], "T"))
    trade_bars = bars_df(spark, [None, float("inf")], "N")
    feeds = {"landed": landed, "candles": candles, "trades": trade_bars}
    got = {(r.symbol, r.feed, r.close) for r in best_feed(feeds, ("ts", "close")).collect()}
    assert got == {("A", "candles", 7.0), ("A", "candles", 8.0), ("A", "candles", 9.0), ("T", "landed", 1.0)}


def test_rolled_up_bars_equal_bars_from_trades(spark):
    start = dt.datetime(2024, 2, 27, 22, 30)
    ticks = spark.createDataFrame(
        [("S", start + dt.timedelta(minutes=37 * i), i % 3, 10.0 + i % 7, 1.0 + i % 2, "v", start) for i in range(900)] * 2,
        schemas.TRADE_TICKS,
    )
    rolled = build_bars_at(ticks, ("1h", "4h", "1d", "1w"))
    for timeframe in ("1h", "4h", "1d", "1w"):
        own = rolled.where(F.col("timeframe") == timeframe).drop("timeframe")
        plain = build_bars(ticks, timeframe).select(own.columns)
        assert sorted(map(tuple, own.collect())) == sorted(map(tuple, plain.collect()))
    with pytest.raises(ValueError):
        build_bars_at(ticks, ("90m",))


def test_weeks_start_on_monday(spark):
    moments = [dt.datetime(1969, 12, 28, 23), dt.datetime(1969, 12, 29), dt.datetime(2024, 3, 3, 23, 59, 59, 999999), dt.datetime(2024, 3, 4)]
    rows = spark.createDataFrame([(m,) for m in moments], "ts timestamp_ntz").select("ts", bucket_start("ts", "1w").alias("w")).collect()
    for row in rows:
        midnight = row.ts.replace(hour=0, minute=0, second=0, microsecond=0)
        assert row.w == midnight - dt.timedelta(days=row.ts.weekday())


def test_prices_of_any_size_have_a_text(spark):
    prices = [1e15 + 0.125, -(1e15 + 0.125), 1e13 - 0.001953125, 1e19, 1234.565, float("nan")]
    rows = spark.createDataFrame([(p,) for p in prices], "p double").select(price_text("p").alias("t"), whole_dollars("p").alias("w")).collect()
    assert [r.t for r in rows] == ["$1,000,000,000,000,000.12", "$-1,000,000,000,000,000.12", "$10,000,000,000,000.00",
                                   "$10,000,000,000,000,000,000.00", f"${1234.565:,.2f}", None]
    assert [r.w for r in rows] == ["$1,000,000,000,000,000", "$-1,000,000,000,000,000", "$9,999,999,999,999",
                                   "$10,000,000,000,000,000,000", "$1,234", None]


# ---------------------------------------------------------------- whole jobs on a small folder

def test_breadth_counts_uptrends(spark, tmp_path):
    rising, falling = [100.0 + i for i in range(60)], [100.0 - i for i in range(60)]
    landed = None
    for symbol, closes in {"UP": rising, "DOWN": falling, "LONE": [1.0]}.items():
        own = bars_df(spark, closes, symbol)
        landed = own if landed is None else landed.unionByName(own)
    landed.withColumn("ingested_at", F.col("ts")).write.parquet(f"{tmp_path}/price_bars.parquet")
    spark.createDataFrame([("UP", "crypto"), ("DOWN", "crypto")], "symbol string, asset_class string").write.parquet(
        f"{tmp_path}/instruments.parquet")
    rows = {(r.date, r.asset_class): r for r in research.market_breadth_daily(spark, str(tmp_path)).collect()}
    assert len(rows) == 61
    last, start = rows[day(59).date(), "crypto"], rows[day(0).date(), None]
    assert (last.series, last.above_ema_200, last.up_20_50, last.up_50_200, last.share_up_50_200) == (2, 1, 1, 1, 0.5)
    assert (start.series, start.above_ema_200, start.up_50_200) == (1, 0, 0)


def test_a_second_refresh_replaces_and_an_empty_one_keeps(spark, tmp_path):
    closes = [100 + 20 * math.sin(i / 30) for i in range(600)]
    bars_df(spark, closes, start=dt.datetime(2024, 1, 1)).withColumn("ingested_at", F.col("ts")).write.parquet(f"{tmp_path}/price_bars.parquet")
    dates = (dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2000, 1, 1))
    spark.sql(f"CREATE SCHEMA made_up_dashboard LOCATION '{tmp_path}/catalog'")
    rows = research.dashboard_catalog_refresh(spark, str(tmp_path), "made_up_dashboard", dates).collect()
    assert len(rows) == 15
    held = {(r.run_no, r.table_name): r for r in rows}
    assert [held[n, "raw_ohlcv_emas"].rows_after for n in (1, 2, 3)] == [366, 517, 517]
    assert all(r.status == "skipped_empty" and r.rows == 0 for r in rows if r.run_no == 3)
    assert all(r.rows == r.rows_after for r in rows if r.status == "written")
    assert spark.table("made_up_dashboard.raw_ohlcv_emas").agg(F.max("date")).first()[0] == dt.date(2025, 5, 31)
