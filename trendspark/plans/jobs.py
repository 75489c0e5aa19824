"""Named jobs over a folder of landed tables: each takes ``(spark, root)``.

``root`` is the folder holding ``price_bars.parquet``, ``trade_ticks.parquet``,
``candle_pages.parquet``, ``instruments.parquet``, ``price_adjustments.parquet``
and ``signal_rules.parquet``.  Each job returns a lazy DataFrame, except the
ones that publish tables or run streams: those do their writes and return the
result table or the status per table.  Written tables go under the session's
shared folder (``spark.checkpoint.dir``).

Standard parameters: as-of 2027-01-01 00:00, a 3,650-day window, spans 20, 50
and 200, and the four standard cross rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark import schemas
from trendspark.functions import finite, ntz_literal
from trendspark.operators import intervals as iv
from trendspark.operators import reports as rp
from trendspark.operators import ema as em
from trendspark.operators.ema import ema_columns, with_ema
from trendspark.operators.signals import crossover_events, rule_events, rules_from_table, with_ema_cross_flags
from trendspark.plans.pipelines import (
    cluster_by_series,
    cross_events,
    crossover_tables,
    published_events,
    published_ohlcv,
    rerun_events,
    signals,
    window_bars,
)
from trendspark.rules import DEFAULT_AS_OF, LOOKBACK_DAYS, STANDARD_RULES, STANDARD_SPANS, rule_spans
from trendspark.session import run_dir
from trendspark.sinks import FAILED, materialize, path_exists, publish, read_table_back, write_table
from trendspark.sources import actions as ca
from trendspark.sources import bars as sb
from trendspark.sources import candles as cp
from trendspark.sources import ticks as tt
from trendspark.sources.tables import read_bars as read_landed_bars
from trendspark.sources.tables import read_table, table_path
from trendspark.streaming import alerts as st_alerts
from trendspark.streaming import ema_state as st_ema
from trendspark.streaming import hourly as st_hourly
from trendspark.streaming import upsert as st_upsert

AS_OF = DEFAULT_AS_OF
DAYS = LOOKBACK_DAYS


# ---------------------------------------------------------------- shared stages

def _landed(spark, root):
    return read_table(spark, root, "price_bars")


def _series_bars(spark, root):
    """Standard bars, hash-partitioned by series for the per-series stages.

    Copies are collapsed on (symbol, ts) first; the bars that remain are bounded
    per series by its bar periods, so partitioning them by series is safe and
    lets later per-series stages (and run copies made from them) reuse it.
    """
    return cluster_by_series(sb.normalize_bars(_landed(spark, root)))


def _window(spark, root, as_of=AS_OF, days=DAYS):
    return window_bars(_landed(spark, root), as_of, days)


def _signals(spark, root, as_of=AS_OF, days=DAYS, narrow=False):
    return signals(_window(spark, root, as_of, days), narrow=narrow)


def _events(spark, root):
    return cross_events(_window(spark, root))


def _intervals(spark, root):
    return iv.event_intervals(_events(spark, root))


def _instruments(spark, root):
    return read_table(spark, root, "instruments")


# ---------------------------------------------------------------- landed bars

def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars of every crypto instrument, unchanged, read with a declared schema."""
    crypto = _instruments(spark, root).where(F.col("asset_class") == "crypto").select("symbol")
    return read_landed_bars(spark, root, crypto)


def latest_bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every landed bar and how many versions landed."""
    return sb.latest_bar_versions(_landed(spark, root))


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    """The standard bar shape: latest version, doubles, NaN as null; nothing dropped."""
    return sb.normalize_bars(_landed(spark, root))


def bars_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Standard bars of the ten-year window before the as-of time."""
    return _window(spark, root)


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validates latest bar versions; writes clean and quarantined bars, returns the latter."""
    tagged = materialize(sb.tag_bar_quality(sb.latest_bar_versions(_landed(spark, root))))
    out = run_dir(spark, "bar_quarantine")
    write_table(tagged.where(F.col("reason").isNull()).drop("reason"), f"{out}/bars_clean")
    write_table(tagged.where(F.col("reason").isNotNull()), f"{out}/bars_quarantine")
    return tagged.where(F.col("reason").isNotNull()).select("symbol", "ts", "reason")


def bar_revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bars landed in several versions, with the first and the latest close."""
    return sb.bar_revision_audit(_landed(spark, root)).select(
        "symbol", "ts", "versions", "first_ingested_at", "last_ingested_at", "first_close",
        "last_close", "close_changed",
    )


def bar_coverage_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each landed series: span, bars, rows, revisions, gaps and lateness."""
    return sb.bar_coverage(_landed(spark, root))


def stale_series(spark: SparkSession, root: str) -> DataFrame:
    """Series whose newest bar is more than five days older than the as-of time."""
    return sb.stale_series(_landed(spark, root), _instruments(spark, root), AS_OF, 5)


def orphan_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols of the market-data tables that have no instrument record."""
    known = _instruments(spark, root).select("symbol")
    parts = []
    for source in ("price_bars", "trade_ticks", "candle_pages", "price_adjustments"):
        counts = read_table(spark, root, source).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.join(known, "symbol", "left_anti").select(F.lit(source).alias("source"), "symbol", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- averages and signals

def ema(spark: SparkSession, root: str) -> DataFrame:
    """Window bars with their 20, 50 and 200-bar EMAs of the close."""
    return _signals(spark, root).emas


def ema_drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Window bars with EMAs, without bars that lack any value (the kept bars)."""
    return _signals(spark, root).kept


def ema_custom_spans(spark: SparkSession, root: str) -> DataFrame:
    """EMAs of the close for spans 9, 21 and 100 over the window bars; nothing dropped."""
    spans = (9, 21, 100)
    return with_ema(_window(spark, root), spans).select("symbol", "ts", "close", *ema_columns(spans))


def ema_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Fast-minus-slow spreads of the averages on every kept bar."""
    return _signals(spark, root).flagged.select("symbol", "ts", "spread_20_50", "spread_50_200")


def cross_flags(spark: SparkSession, root: str) -> DataFrame:
    """The four strict cross flags on every kept bar."""
    return _signals(spark, root).flagged.select("symbol", "ts", *[r.flag for r in STANDARD_RULES])


def crossover_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per cross: bar time, date, category, close and category code."""
    return _events(spark, root)


def crossovers_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Each series' events numbered newest first, same-day events in code order."""
    return rp.newest_first(_events(spark, root)).select(
        "symbol", F.col("position").cast("int").alias("position"), "event_date", "category", "price", "category_num"
    )


def ema_chunked(spark: SparkSession, root: str) -> DataFrame:
    """EMAs over each series' whole history, solved in time chunks in parallel."""
    bars = sb.normalize_bars(_landed(spark, root)).where(finite("close"))
    return em.ema_chunked(bars.select("symbol", "ts", "close"))


def custom_rule_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """Cross events for every enabled rule of the rules table, with its code and label."""
    rules = rules_from_table(read_table(spark, root, "signal_rules"))
    flagged = with_ema_cross_flags(_window(spark, root), rule_spans(rules), rules, sb.VALUES)
    return rule_events(flagged, rules)


def adjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    """Standard bars back-adjusted for splits and cash dividends."""
    return ca.adjusted_bars(sb.normalize_bars(_landed(spark, root)), read_table(spark, root, "price_adjustments"),
                            cluster=cluster_by_series)


def adjusted_crossover_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cross events on split- and dividend-adjusted bars of the window."""
    bars = adjusted_bars(spark, root).drop("price_factor")
    return cross_events(sb.lookback(bars, AS_OF, DAYS))


def corporate_actions_clean(spark: SparkSession, root: str) -> DataFrame:
    """One authoritative row per corporate action, with kinds normalised."""
    return ca.corporate_actions_clean(read_table(spark, root, "price_adjustments"))


# ---------------------------------------------------------------- intervals

def crossover_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each cross paired with the previous one of its kind, and the days between."""
    return iv.published_intervals(_intervals(spark, root))


def intervals_for_category(spark: SparkSession, root: str) -> DataFrame:
    """The intervals of golden crosses, as one of the dashboard's interval tables."""
    return iv.for_category(crossover_intervals(spark, root), "GOLDEN CROSS (50/200)")


def crossover_interval_summary(spark: SparkSession, root: str) -> DataFrame:
    """Interval statistics per series and category."""
    return iv.interval_summary(_intervals(spark, root))


def interval_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Interval counts in 21 bins of 50 days per series and category, zeros included."""
    return iv.interval_histogram(_intervals(spark, root))


def crossover_interval_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The published histogram: a row per series and bin, a count column per category."""
    return iv.interval_distribution(_intervals(spark, root))


def interval_histogram_custom_edges(spark: SparkSession, root: str) -> DataFrame:
    """The interval histogram with bins at 0, 7, 30, 90, 180, 365 and 730 days."""
    return iv.interval_histogram(_intervals(spark, root), edges=(0, 7, 30, 90, 180, 365, 730), with_code=False)


def interval_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of intervals per category, all series pooled."""
    return iv.interval_percentiles(_intervals(spark, root))


def longest_interval(spark: SparkSession, root: str) -> DataFrame:
    """The longest interval per series and category."""
    longest = iv.longest_interval(_intervals(spark, root))
    return iv.published_intervals(longest)


def intervals_with_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each interval beside its series and category's statistics."""
    intervals = _intervals(spark, root)
    joined = iv.intervals_with_summary(intervals, iv.interval_summary(intervals))
    return joined.select(
        "symbol", "category", "category_num",
        F.date_format("prev_date", "yyyy-MM-dd").alias("prev_date"),
        F.date_format("event_date", "yyyy-MM-dd").alias("event_date"),
        "days_between", "avg_days", "median_days", "interval_count",
    )


def interval_summary_by_asset_class(spark: SparkSession, root: str) -> DataFrame:
    """Interval statistics pooled per asset class and category."""
    classes = _instruments(spark, root).select("symbol", "asset_class")
    tagged = _intervals(spark, root).join(classes, "symbol", "left")
    return iv.pooled_summary(tagged, ["asset_class"])


# ---------------------------------------------------------------- reports

def days_since_last_cross(spark: SparkSession, root: str) -> DataFrame:
    """Days from each series' latest cross to the as-of date."""
    return rp.days_since_last_cross(_events(spark, root), AS_OF.date())


def current_cross(spark: SparkSession, root: str) -> DataFrame:
    """The latest cross of each series."""
    return rp.current_cross(_events(spark, root))


def latest_event_per_category(spark: SparkSession, root: str) -> DataFrame:
    """For each series and cross kind: last date, price, count and days since."""
    return rp.latest_event_per_category(_events(spark, root), AS_OF.date())


def crossovers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Cross counts per series, year and category."""
    return rp.crossovers_by_year(_events(spark, root))


def crossovers_by_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The yearly table: a row per series and year, a count column per category."""
    return rp.crossovers_by_year_pivot(_events(spark, root))


def crossovers_in_years(spark: SparkSession, root: str) -> DataFrame:
    """The events of 2025 and 2026, computed over the full window."""
    return rp.crossovers_in_years(_events(spark, root), [2025, 2026])


def crossover_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per series: kept bars, crosses of each kind, and bars with two crosses."""
    return rp.crossover_counts(_signals(spark, root, narrow=True).flagged)


def events_with_bars(spark: SparkSession, root: str) -> DataFrame:
    """Each cross beside the bar and averages of its day."""
    carry = ["open", "high", "low", "volume", "ema_20", "ema_50", "ema_200"]
    ev = crossover_events(_signals(spark, root).flagged, STANDARD_RULES, carry=carry)
    return ev.select("symbol", "ts", "category", "category_num", "price", *carry)


def price_ema_series(spark: SparkSession, root: str) -> DataFrame:
    """Date, close and the three averages of every kept bar."""
    return rp.price_ema_series(_signals(spark, root).kept)


def first_bars(spark: SparkSession, root: str) -> DataFrame:
    """The five earliest kept bars of each series."""
    kept = _signals(spark, root).kept
    return rp.first_bars(kept, 5).select(
        "symbol", F.col("position").cast("int").alias("position"), "ts", *sb.VALUES, *ema_columns(STANDARD_SPANS)
    )


def crossover_report(spark: SparkSession, root: str) -> DataFrame:
    """The readable event listing, newest first, with formatted prices."""
    return rp.crossover_report(rp.newest_first(_events(spark, root)))


def universe_signal_board(spark: SparkSession, root: str) -> DataFrame:
    """One line per series with a cross: its current signal, age and last close."""
    board = rp.signal_board(_signals(spark, root, narrow=True).flagged)
    names = _instruments(spark, root).select("symbol", "name", "asset_class")
    return board.join(names, "symbol", "left").select(
        "symbol", "name", "asset_class", "category", "category_num", "event_date",
        F.datediff(F.lit(AS_OF.date()), F.col("event_date")).cast("long").alias("days_since"),
        "last_close",
    )


def signal_counts_by_asset_class(spark: SparkSession, root: str) -> DataFrame:
    """How many series of each asset class sit in each current cross state."""
    current = rp.current_cross(_events(spark, root)).withColumn(
        "days_since", F.datediff(F.lit(AS_OF.date()), F.col("event_date")).cast("long")
    )
    classes = _instruments(spark, root).select("symbol", "asset_class")
    return current.join(classes, "symbol", "left").groupBy("asset_class", "category", "category_num").agg(
        F.count(F.lit(1)).alias("series"),
        F.median("days_since").cast("double").alias("median_days_since"),
    )


def as_of_signal_history(spark: SparkSession, root: str) -> DataFrame:
    """The current-signal card at each month start 2024-01 to 2027-01, one windowed run each.

    All 37 runs execute as one job; runs whose window covers a series' whole
    past share one computation (see ``rerun_events``).
    """
    as_ofs = [dt.datetime(2024 + m // 12, m % 12 + 1, 1) for m in range(37)]
    ev = rerun_events(_series_bars(spark, root), as_ofs, DAYS)
    current = rp.current_cross(ev, keys=("as_of", "symbol"))
    return current.select(
        F.to_date("as_of").alias("as_of"), "symbol", "category", "category_num", "event_date",
        F.datediff(F.to_date("as_of"), F.col("event_date")).cast("long").alias("days_since"),
    )


def refresh_event_diff(spark: SparkSession, root: str) -> DataFrame:
    """Events added or removed between the 2026-12-31 and 2027-01-01 runs."""
    before, after = dt.datetime(2026, 12, 31), AS_OF
    ev = rerun_events(_series_bars(spark, root), [before, after], DAYS, run_col="run")
    is_after = F.col("run") == ntz_literal(after)
    both = ev.groupBy("symbol", "ts", "category", "category_num").agg(
        F.count_if(~is_after).alias("a"), F.count_if(is_after).alias("b"), F.any_value("price").alias("price")
    )
    return both.where(F.col("a") != F.col("b")).select(
        "symbol", "ts", "category", "category_num", "price",
        F.when(F.col("b") > 0, "added").otherwise("removed").alias("change"),
    )


# ---------------------------------------------------------------- trades

def _ticks(spark, root):
    return read_table(spark, root, "trade_ticks")


def distinct_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades without redelivered copies, with the first arrival and copy count."""
    return tt.distinct_trades(_ticks(spark, root))


def tick_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trades that cannot enter a bar; also written to a quarantine table."""
    rejected = materialize(tt.tick_quarantine(_ticks(spark, root)))
    write_table(rejected, f"{run_dir(spark, 'tick_quarantine')}/trade_quarantine")
    return rejected


def daily_bars_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV bars per symbol from valid distinct trades."""
    return tt.build_bars(_ticks(spark, root), "1d")


def hourly_bars_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars per symbol from valid distinct trades."""
    return tt.build_bars(_ticks(spark, root), "1h")


def late_tick_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day, trades first received more than ten minutes after their hour."""
    return tt.late_tick_report(_ticks(spark, root), 10)


def hourly_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """The four standard crosses on hourly bars built from trades, all hours."""
    bars = cluster_by_series(tt.build_bars(_ticks(spark, root), "1h").drop("trades"))
    return cross_events(bars).select("symbol", "ts", "category", "category_num", "price")


def hourly_ohlcv_emas(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The indicator table on hourly bars from trades; replaces table hourly_ohlcv_emas under ``target``."""
    bars = cluster_by_series(sb.lookback(tt.build_bars(_ticks(spark, root), "1h").drop("trades"), AS_OF, DAYS))
    table = published_ohlcv(signals(bars).kept, keep_ts=True)
    target = target or run_dir(spark, "hourly_ohlcv_emas")
    return published(spark, {"hourly_ohlcv_emas": table}, "hourly_ohlcv_emas", target)


def tick_crossover_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Trades to daily bars to events; quarantines invalid trades, writes tick_crossover_summary."""
    ticks = _ticks(spark, root)
    out = target or run_dir(spark, "tick_crossover_refresh")
    write_table(tt.tick_quarantine(ticks), f"{out}/trade_quarantine")
    bars = cluster_by_series(sb.lookback(tt.build_bars(ticks, "1d").drop("trades"), AS_OF, DAYS))
    events = published_events(cross_events(bars))
    return published(spark, {"tick_crossover_summary": events}, "tick_crossover_summary", out)


# ---------------------------------------------------------------- candle pages

def _pages(spark, root):
    return read_table(spark, root, "candle_pages")


def flatten_candle_pages(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily bars from candle pages; the later page wins where pages overlap."""
    return cp.flatten_candle_pages(_pages(spark, root))


def candle_page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Candle pages whose payload cannot be parsed."""
    return cp.candle_page_quarantine(_pages(spark, root))


def page_overlap_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Candles served on several pages with different values."""
    return cp.page_overlap_conflicts(_pages(spark, root))


def _candle_bars(spark, root):
    return cluster_by_series(sb.lookback(cp.flatten_candle_pages(_pages(spark, root)).drop("page_no"), AS_OF, DAYS))


def candle_crossover_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cross events from the exchange candle feed."""
    return cross_events(_candle_bars(spark, root))


def candle_pages_ohlcv_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The fetch job: candle pages to a published table of daily bars with averages."""
    pages = _pages(spark, root)
    out = target or run_dir(spark, "candle_pages_ohlcv_refresh")
    write_table(cp.candle_page_quarantine(pages), f"{out}/candle_page_quarantine")
    table = published_ohlcv(signals(_candle_bars(spark, root)).kept)
    return published(spark, {"exchange_ohlcv_emas": table}, "exchange_ohlcv_emas", out)


def feed_close_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Days where the landed bar feed and the candle feed disagree on the close."""
    landed = sb.normalize_bars(_landed(spark, root)).select("symbol", "ts", F.col("close").alias("landed_close"))
    candles = cp.flatten_candle_pages(_pages(spark, root)).select("symbol", "ts", F.col("close").alias("candle_close"))
    lc, cc = F.col("landed_close"), F.col("candle_close")
    differ = finite(lc) & finite(cc) & (F.abs(cc - lc) > 0.01 * F.abs(lc))
    one_null = lc.isNull() != cc.isNull()
    rel = F.when(lc.isNotNull() & cc.isNotNull() & (lc != 0), (cc - lc) / lc)
    return landed.join(candles, ["symbol", "ts"]).where(differ | one_null).select(
        "symbol", "ts", "landed_close", "candle_close", rel.alias("rel_diff")
    )


# ---------------------------------------------------------------- publishing

def published(spark: SparkSession, tables: dict, name: str, target: str) -> DataFrame:
    """Replaces ``tables`` under ``target`` and returns the rows that table ``name`` then holds.

    The status of each table is kept in table ``publish_status`` beside them; a failed one is an error.
    """
    status = publish(spark, tables, target)
    write_table(status, f"{target}/publish_status")
    failed = [row.table_name for row in status.collect() if row.status == FAILED]
    if failed:
        raise RuntimeError(f"not written, with the previous rows left in place: {', '.join(failed)}")
    path, table = f"{target}/{name}", tables[name]
    return read_table_back(spark, path, table.schema) if path_exists(spark, path) else table


def indicator_tables(landed: DataFrame, as_of: dt.datetime, days: int = DAYS) -> dict:
    """The five dashboard tables from one read of the landed bars.

    The kept bars with their averages and flags, and the events, are computed
    once and materialised; the indicator table and the four crossover tables
    are derived from them.
    """
    sig = signals(window_bars(landed, as_of, days))
    flagged = materialize(sig.flagged)
    kept = flagged.select(*sig.kept.columns)
    events = materialize(crossover_events(flagged, STANDARD_RULES))
    return {"raw_ohlcv_emas": published_ohlcv(kept), **crossover_tables(events)}


def raw_ohlcv_emas_refresh(spark: SparkSession, root: str, target: str | None = None,
                           as_of: dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """The indicator job: replaces raw_ohlcv_emas under ``target`` and returns the published rows."""
    table = published_ohlcv(_signals(spark, root, as_of, days).kept)
    target = target or run_dir(spark, "raw_ohlcv_emas_refresh")
    return published(spark, {"raw_ohlcv_emas": table}, "raw_ohlcv_emas", target)


def crossover_tables_refresh(spark: SparkSession, root: str, target: str | None = None,
                             as_of: dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """The crossover job: replaces the four crossover tables under ``target``, returns the event table."""
    events = materialize(cross_events(_window(spark, root, as_of, days)))
    target = target or run_dir(spark, "crossover_tables_refresh")
    return published(spark, crossover_tables(events), "crossover_summary", target)


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the five dashboard tables; returns a status per table."""
    return publish(spark, indicator_tables(_landed(spark, root), AS_OF), run_dir(spark, "publish_tables"))


def daily_signal_refresh(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                         target: str | None = None) -> DataFrame:
    """The scheduled daily rerun for ``as_of``: rebuild and publish all five tables.

    Reruns are idempotent: every table is replaced whole from the same inputs.
    """
    target = target or run_dir(spark, "daily_signal_refresh")
    return publish(spark, indicator_tables(_landed(spark, root), as_of), target)


def publish_empty_window(spark: SparkSession, root: str) -> DataFrame:
    """The daily rerun for an as-of date before any bar: every table is skipped.

    Publishes a standard run first, then the empty run into the same folder, and
    checks that every table published earlier still holds its rows.
    """
    target = run_dir(spark, "publish_empty_window")
    before = {r.table_name: r.rows for r in daily_signal_refresh(spark, root, AS_OF, target).collect()}
    status = daily_signal_refresh(spark, root, dt.datetime(2000, 1, 1), target)
    for name, rows in before.items():
        if rows and spark.read.parquet(f"{target}/{name}").count() != rows:
            raise RuntimeError(f"publishing an empty {name} changed the published table")
    return status


def write_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Writes the indicator table in overwrite mode and reads it back with its schema."""
    table = published_ohlcv(_signals(spark, root).kept)
    path = f"{run_dir(spark, 'write_table_roundtrip')}/raw_ohlcv_emas"
    write_table(table, path)
    write_table(table, path)
    return read_table_back(spark, path, schemas.RAW_OHLCV_EMAS)


# ---------------------------------------------------------------- streams and incremental loads

def ema_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams landed bars into per-series EMA state; returns the state once caught up."""
    out = run_dir(spark, "ema_state_stream")
    return st_ema.ema_state_stream(spark, table_path(root, "price_bars"), f"{out}/snapshots",
                                   f"{out}/checkpoint", base_path=root)


def crossover_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams landed bars into cross alerts with retractions; returns the standing alerts."""
    out = run_dir(spark, "crossover_alert_stream")
    return st_alerts.crossover_alert_stream(spark, table_path(root, "price_bars"), f"{out}/alerts",
                                            f"{out}/history", f"{out}/checkpoint", base_path=root,
                                            snapshots=f"{out}/snapshots", snapshot_every=10)


def hourly_bars_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams trades into hourly bars closed ten minutes after each hour; returns the bars.

    The landed table is complete, so hours still open at its end are drained.
    """
    out = run_dir(spark, "hourly_bars_stream")
    return st_hourly.hourly_bars_stream(spark, table_path(root, "trade_ticks"), f"{out}/bars",
                                        f"{out}/late_trades", f"{out}/checkpoint", 10, base_path=root,
                                        drain_to=f"{out}/drained")


def bar_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges landed bars into a keyed bars table by ingest day; returns the table."""
    table = f"{run_dir(spark, 'bar_upsert')}/bars"
    return st_upsert.upsert_by_ingest_day(spark, _landed(spark, root), table)


# ---------------------------------------------------------------- further views of the signal data

def tick_feed_close_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Days where daily bars built from trades and the landed bar feed disagree on the close.

    Same rule as the candle comparison: both finite and more than 1% apart, or
    exactly one of them missing.
    """
    landed = sb.normalize_bars(_landed(spark, root)).select("symbol", "ts", F.col("close").alias("landed_close"))
    built = tt.build_bars(_ticks(spark, root), "1d").select("symbol", "ts", F.col("close").alias("tick_close"))
    lc, tc = F.col("landed_close"), F.col("tick_close")
    differ = finite(lc) & finite(tc) & (F.abs(tc - lc) > 0.01 * F.abs(lc))
    one_null = lc.isNull() != tc.isNull()
    rel = F.when(lc.isNotNull() & tc.isNotNull() & (lc != 0), (tc - lc) / lc)
    return landed.join(built, ["symbol", "ts"]).where(differ | one_null).select(
        "symbol", "ts", "landed_close", "tick_close", rel.alias("rel_diff")
    )


def signal_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """The dates on which each series' current signal changed category."""
    return rp.signal_state_changes(_events(spark, root))


def crossover_forward_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each cross with the close 20 kept bars later and the return to it."""
    return rp.crossover_forward_returns(_signals(spark, root, narrow=True).flagged, 20)


def crossover_return_summary(spark: SparkSession, root: str) -> DataFrame:
    """Forward returns of crosses 5, 20 and 60 kept bars later, pooled per category."""
    return rp.crossover_return_summary(_signals(spark, root, narrow=True).flagged, (5, 20, 60))


def multi_timeframe_confirmation(spark: SparkSession, root: str) -> DataFrame:
    """Daily crosses confirmed by an hourly cross of the same kind on the same day.

    Daily events come from the landed bars (standard window); hourly events from
    hourly bars built from trades (all hours).  Both are small event tables, so
    this is an equi-join on (symbol, date, category); ``hourly_ts`` is the first
    confirming hour.
    """
    daily = _events(spark, root)
    bars = cluster_by_series(tt.build_bars(_ticks(spark, root), "1h").drop("trades"))
    first_hour = cross_events(bars).groupBy("symbol", F.to_date("ts").alias("event_date"), "category_num").agg(
        F.min("ts").alias("hourly_ts")
    )
    return daily.join(first_hour, ["symbol", "event_date", "category_num"]).select(
        "symbol", "event_date", "category", "category_num", "price", "hourly_ts"
    )
