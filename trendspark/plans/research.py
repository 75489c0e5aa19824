"""Jobs that judge past signals, look ahead to the next ones, and keep the dashboard's catalog.

Like :mod:`trendspark.plans.jobs`, each takes ``(spark, root)`` with the folder of landed tables, and shares
its standard parameters.  Tables that a job writes besides its result go under ``target``, by default a new
folder under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions import finite
from trendspark.operators import backtest as bt
from trendspark.operators import early_warning as ew
from trendspark.operators import outlook as ol
from trendspark.operators.ema import ema_columns
from trendspark.operators.intervals import event_intervals
from trendspark.operators.signals import crossover_events
from trendspark.plans.jobs import AS_OF, DAYS, adjusted_bars, indicator_tables, published
from trendspark.plans.pipelines import cluster_by_series, cross_events, published_ohlcv, signals, window_bars
from trendspark.rules import STANDARD_RULES, STANDARD_SPANS
from trendspark.session import run_dir
from trendspark.sinks import materialize, publish_to_schema
from trendspark.sources.bars import VALUES, lookback, normalize_bars
from trendspark.sources.candles import flatten_candle_pages, refetch_plan
from trendspark.sources.feeds import best_feed
from trendspark.sources.tables import read_table
from trendspark.sources.ticks import build_bars, build_bars_at

RUN_DATES = (dt.datetime(2026, 12, 31), AS_OF, dt.datetime(2000, 1, 1))


def _complete():
    """Whether no value of a bar is missing."""
    complete = F.lit(True)
    for c in VALUES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return complete


def _asset_classes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments").select("symbol", "asset_class")


# ---------------------------------------------------------------- the dashboard's catalog

def dashboard_catalog_refresh(spark: SparkSession, root: str, schema: str | None = None,
                              run_dates=RUN_DATES) -> DataFrame:
    """Refreshes the five dashboard tables by name in one catalog schema, one run date after another.

    Returns a row per run and table with its status and the rows that a reader finds by name afterwards.  A
    run without bars leaves every table as it was.  Without ``schema``, a new one is made.
    """
    if schema is None:
        schema = f"dashboard_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{run_dir(spark, 'dashboard_catalog_refresh')}'")
    landed, results = read_table(spark, root, "price_bars"), []
    for run_no, as_of in enumerate(run_dates, 1):
        for row in publish_to_schema(spark, indicator_tables(landed, as_of), schema).collect():
            name = f"`{schema}`.`{row.table_name}`"
            held = spark.table(name).count() if spark.catalog.tableExists(name) else 0
            results.append((run_no, as_of.date(), row.table_name, row.status, row.rows, held))
    return spark.createDataFrame(
        results, "run_no int, as_of date, table_name string, status string, rows bigint, rows_after bigint"
    )


# ---------------------------------------------------------------- looking ahead

def cross_early_warning(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """How likely each series is to cross within ten bars, for every kept bar from ``cutoff`` on."""
    kept = signals(window_bars(read_table(spark, root, "price_bars"), AS_OF, DAYS), narrow=True).flagged
    features, measures = ew.warning_features(kept, 10)
    return ew.cross_probabilities(materialize(features), measures, cutoff)


def next_cross_outlook(spark: SparkSession, root: str) -> DataFrame:
    """The chance that a cross of each kind recurs within 30 or 90 days, given the wait so far."""
    bars = window_bars(read_table(spark, root, "price_bars"), AS_OF, DAYS)
    events = materialize(cross_events(bars))
    # A complete bar is kept once the averages exist; a series with an event has such bars.
    last_kept = bars.where(_complete()).groupBy("symbol").agg(F.max("ts").alias("last_ts"))
    chances = ol.recurrence_chances(ol.open_waits(events, last_kept), event_intervals(events))
    return chances.select(
        "symbol", "category", "category_num", "last_event_date", "wait_days", "longer_waits", "chance_30", "chance_90"
    )


def cross_trigger_prices(spark: SparkSession, root: str) -> DataFrame:
    """The close at which each series' next bar would raise its next 20/50 and 50/200 cross."""
    bars = window_bars(read_table(spark, root, "price_bars"), AS_OF, DAYS)
    return ol.trigger_prices(bars.select("symbol", "ts", "close", _complete().alias("complete")))


# ---------------------------------------------------------------- judging the past

def crossover_backtest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Holding from each up-cross to the next down-cross, per series and pair of averages.

    Bars are adjusted for splits and dividends.  Every trade is written to table ``crossover_trades``.
    """
    bars = lookback(adjusted_bars(spark, root).drop("price_factor"), AS_OF, DAYS)
    found = bt.trades(signals(bars, narrow=True).flagged.where(bt.tradable()))
    target = target or run_dir(spark, "crossover_backtest")
    return bt.backtest_summary(published(spark, {"crossover_trades": found}, "crossover_trades", target))


def walk_forward_spans(spark: SparkSession, root: str) -> DataFrame:
    """The spans that did best in past years, tested on the next, per asset class and year from 2018 to 2026."""
    bars = lookback(adjusted_bars(spark, root), AS_OF, DAYS).select("symbol", "ts", "close")
    gains = bt.yearly_gains(bars).join(_asset_classes(spark, root), "symbol", "left")
    return bt.walk_forward(gains, "asset_class", 2018, 2026)


def market_breadth_daily(spark: SparkSession, root: str) -> DataFrame:
    """How many series of each asset class are in an uptrend on each day."""
    kept = signals(window_bars(read_table(spark, root, "price_bars"), AS_OF, DAYS), narrow=True).flagged
    above = finite("close") & (F.col("close") > F.col("ema_200"))
    daily = kept.join(_asset_classes(spark, root), "symbol", "left").groupBy(F.to_date("ts").alias("date"), "asset_class").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_if(above).alias("above_ema_200"),
        F.count_if(F.col("ema_20") > F.col("ema_50")).alias("up_20_50"),
        F.count_if(F.col("ema_50") > F.col("ema_200")).alias("up_50_200"),
    )
    return daily.withColumn("share_up_50_200", F.col("up_50_200") / F.col("series"))


# ---------------------------------------------------------------- other inputs

def timeframe_signal_board(spark: SparkSession, root: str, timeframes=("1h", "4h", "1d", "1w"),
                           as_of: dt.datetime = AS_OF, days: int = 1095, target: str | None = None) -> DataFrame:
    """Each traded symbol's current signal at several bar lengths, from one reading of the trades.

    The kept bars with their averages are written as one table per timeframe, ``ohlcv_emas_<timeframe>``.
    """
    keys = ("symbol", "timeframe")
    trades = lookback(read_table(spark, root, "trade_ticks"), as_of, days)
    bars = cluster_by_series(build_bars_at(trades, timeframes).drop("trades"), keys)
    flagged = materialize(signals(bars, keys=keys).flagged)
    tables = {
        f"ohlcv_emas_{t}": published_ohlcv(flagged.where(F.col("timeframe") == t), keep_ts=True) for t in timeframes
    }
    published(spark, tables, next(iter(tables)), target or run_dir(spark, "timeframe_signal_board"))

    code, label = F.lit(None).cast("int"), F.lit(None).cast("string")
    for rule in sorted(STANDARD_RULES, key=lambda r: -r.code):
        code = F.when(F.col(rule.flag), F.lit(rule.code)).otherwise(code)
        label = F.when(F.col("category_num") == rule.code, rule.label).otherwise(label)
    board = flagged.withColumn("code", code).withColumn("cross_ts", F.when(F.col("code").isNotNull(), F.col("ts")))
    averages = ema_columns(STANDARD_SPANS)
    return board.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"),
        F.max("ts").alias("last_ts"),
        F.max_by("close", "ts").alias("last_close"),
        *[F.max_by(c, "ts").alias(c) for c in averages],
        F.max_by("code", "cross_ts").alias("category_num"),
        F.max("cross_ts").alias("cross_ts"),
    ).select(*keys, "bars", "last_ts", "last_close", *averages, label.alias("category"), "category_num", "cross_ts")


def best_feed_crossovers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Cross events of every symbol that any feed carries, from its most complete feed.

    The chosen bars with their averages are written to table ``best_feed_ohlcv_emas``.
    """
    feeds = {
        "landed": normalize_bars(read_table(spark, root, "price_bars")),
        "candles": flatten_candle_pages(read_table(spark, root, "candle_pages")),
        "trades": build_bars(read_table(spark, root, "trade_ticks"), "1d"),
    }
    window = {name: lookback(bars, AS_OF, DAYS) for name, bars in feeds.items()}
    flagged = materialize(signals(best_feed(window, ("ts", *VALUES), cluster=cluster_by_series)).flagged)
    table = published_ohlcv(flagged, keys=("symbol", "feed"))
    published(spark, {"best_feed_ohlcv_emas": table}, "best_feed_ohlcv_emas",
              target or run_dir(spark, "best_feed_crossovers"))
    return crossover_events(flagged, carry=("feed",)).select(
        "symbol", "ts", "feed", "event_date", "category", "price", "category_num"
    )


def candle_refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The date ranges that the stored exchange candles lack, as requests of 1,000 candles."""
    first, last = AS_OF.date() - dt.timedelta(days=DAYS), AS_OF.date() - dt.timedelta(days=1)
    return refetch_plan(read_table(spark, root, "candle_pages"), first, last)
