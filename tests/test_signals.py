import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import bars_df, day
from trendspark.operators.signals import crossover_events, with_cross_flags
from trendspark.plans.pipelines import signals
from trendspark.rules import CrossRule


def spread_frame(spark, spreads, volumes=None):
    """Bars whose ema_1 - ema_2 equals the given spreads (ema_2 fixed at 0)."""
    rows = [("S", day(i), 1.0, 1.0, 1.0, 1.0, 1.0 if volumes is None else volumes[i], float(s), 0.0)
            for i, s in enumerate(spreads)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, "
                                       "close double, volume double, ema_1 double, ema_2 double")


RULES = (CrossRule(1, "UP", 1, 2, "up", "up"), CrossRule(2, "DOWN", 1, 2, "down", "down"))


def fired(df):
    return [(r.ts, r.up, r.down) for r in df.orderBy("ts").collect() if r.up or r.down]


def test_crosses_are_strict(spark):
    flags = with_cross_flags(spread_frame(spark, [0, 1, -1, 0, 1, -1, 1]), RULES)
    assert fired(flags) == [(day(2), False, True), (day(5), False, True), (day(6), True, False)]
    assert flags.where(F.col("up").isNull() | F.col("down").isNull()).count() == 0


def test_dropped_bar_is_skipped(spark):
    df = spread_frame(spark, [-1, 1, 2], volumes=[1.0, None, 1.0]).where(F.col("volume").isNotNull())
    assert fired(with_cross_flags(df, RULES)) == [(day(2), True, False)]


def test_square_wave(spark):
    closes = [100.0 if (i // 200) % 2 == 0 else 200.0 for i in range(1200)]
    events = signals(bars_df(spark, closes)).events
    got = sorted(((r.ts - dt.datetime(2020, 1, 1)).days, r.category_num) for r in events.collect())
    assert got == [(400, 2), (404, 4), (600, 1), (604, 3), (800, 2), (804, 4), (1000, 1), (1004, 3)]


def test_two_events_on_one_bar_keep_the_close(spark):
    flags = spread_frame(spark, [-1, 1])
    both = flags.withColumn("ema_3", F.lit(0.0))
    rules = RULES[:1] + (CrossRule(3, "UP2", 1, 3, "up", "up2"),)
    ev = crossover_events(with_cross_flags(both, rules), rules).collect()
    assert sorted(r.category_num for r in ev) == [1, 3]
    assert {r.price for r in ev} == {1.0}


def test_row_order_and_partitioning_of_the_landing_change_nothing(spark, data_dir):
    import os

    from trendspark.plans.pipelines import cross_events, window_bars
    from trendspark.rules import DEFAULT_AS_OF
    from trendspark.sources.tables import read_table

    landed = read_table(spark, os.path.join(data_dir, "sf0.001"), "price_bars")
    shuffled = landed.orderBy(F.rand(11)).repartition(7)
    a = cross_events(window_bars(landed, DEFAULT_AS_OF))
    b = cross_events(window_bars(shuffled, DEFAULT_AS_OF))
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
