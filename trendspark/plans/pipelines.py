"""The indicator and crossover jobs as compositions of operators, plus their building blocks.

* Indicator job: landed bars -> latest version -> window -> EMAs -> drop
  incomplete -> the published ``raw_ohlcv_emas`` table.
* Crossover job: the same kept bars -> spreads -> strict crosses -> events ->
  intervals -> summary and histogram tables.

Filters on the window are applied before the EMA (the window's first bar seeds
the averages); report filters such as a year are applied after the events.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions import ntz_literal
from trendspark.operators.ema import drop_incomplete, ema_columns, with_ema
from trendspark.operators.intervals import (
    event_intervals,
    interval_distribution,
    interval_summary,
    published_intervals,
)
from trendspark.operators.signals import crossover_events, with_cross_flags, with_ema_cross_flags
from trendspark.rules import LOOKBACK_DAYS, STANDARD_EDGES, STANDARD_RULES, STANDARD_SPANS
from trendspark.sources.bars import VALUES, lookback, normalize_bars


@dataclass(frozen=True)
class Signals:
    """The lazily evaluated stages of the signal computation."""

    emas: DataFrame      # every input bar with its averages
    kept: DataFrame      # bars with no missing value, with their averages
    flagged: DataFrame   # kept bars with spreads and one flag per rule
    events: DataFrame    # one row per bar and fired rule


def signals(bars: DataFrame, spans=STANDARD_SPANS, rules=STANDARD_RULES, keys=("symbol",), ts: str = "ts",
            narrow: bool = False) -> Signals:
    """EMAs, kept bars, flags and events of ``bars`` (unique per keys and ts).

    Kept bars, spreads and flags come from one pandas pass per series
    (:func:`with_ema_cross_flags`); ``emas`` (every bar, kept or not) is a
    separate stage that only runs when used.  With ``narrow`` only the keys,
    ``ts``, ``close`` and a completeness flag computed on the JVM cross into
    Python, for callers that need flags and events but not the other values.
    """
    spreads = sorted({f"spread_{r.fast}_{r.slow}" for r in rules})
    if narrow:
        complete = F.lit(True)
        for c in VALUES:
            complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
        slim = bars.select(*keys, ts, "close", complete.alias("_complete"))
        flagged = with_ema_cross_flags(slim, spans, rules, ("_complete",), keys=keys, ts=ts).drop("_complete")
    else:
        flagged = with_ema_cross_flags(bars, spans, rules, VALUES, keys=keys, ts=ts)
    kept = flagged.drop(*spreads, *[r.flag for r in rules])
    events = crossover_events(flagged, rules, keys, ts)
    return Signals(with_ema(bars, spans, keys=keys, ts=ts), kept, flagged, events)


def cross_events(bars: DataFrame, spans=STANDARD_SPANS, rules=STANDARD_RULES, keys=("symbol",),
                 ts: str = "ts", carry=()) -> DataFrame:
    """Only the events of ``bars``: the same as ``signals(bars, narrow=True).events``.

    The pandas stage returns just the bars where a rule fired, so the return
    trip carries events, not every kept bar.  ``carry`` names bar columns to
    keep beside each event.
    """
    complete = F.lit(True)
    for c in VALUES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    slim = bars.select(*keys, ts, "close", *carry, complete.alias("_complete"))
    fired = with_ema_cross_flags(slim, spans, rules, ("_complete",), keys=keys, ts=ts, fired_only=True)
    return crossover_events(fired, rules, keys, ts, carry=carry)


def signals_from_emas(emas: DataFrame, spans=STANDARD_SPANS, rules=STANDARD_RULES, keys=("symbol",),
                      ts: str = "ts") -> Signals:
    """Kept bars, flags and events from already computed averages, with native windows."""
    kept = drop_incomplete(emas, [*VALUES, *ema_columns(spans)])
    flagged = with_cross_flags(kept, rules, keys, ts)
    events = crossover_events(flagged, rules, keys, ts)
    return Signals(emas, kept, flagged, events)


def cluster_by_series(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Hash-partition bars by series into ``spark.sql.shuffle.partitions`` partitions.

    The per-series pandas stage that follows reuses this partitioning.  The
    count is explicit because the bars are small in bytes but costly to
    process: adaptive execution would otherwise merge them into a few tasks.
    """
    setting = bars.sparkSession.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return bars.repartition(int(setting), *keys)
    except (TypeError, ValueError):
        return bars.repartition(*keys)


def window_bars(landed: DataFrame, as_of: dt.datetime, days: int = LOOKBACK_DAYS, keys=("symbol",)) -> DataFrame:
    """Latest versions of landed bars within ``[as_of - days, as_of)``, clustered by series.

    Versions are reduced on (series, ts) first, with map-side partial
    aggregation, so even a bar landed a huge number of times is collapsed
    before the shuffle by series.  The window predicate reaches the scan.
    """
    return cluster_by_series(lookback(normalize_bars(landed, keys), as_of, days), keys)


def published_ohlcv(kept: DataFrame, spans=STANDARD_SPANS, keys=("symbol",), ts: str = "ts",
                    keep_ts: bool = False) -> DataFrame:
    """The published indicator table: the bar's date, OHLCV and the averages."""
    time_cols = [ts] if keep_ts else []
    return kept.select(*keys, *time_cols, F.to_date(ts).alias("date"), *VALUES, *ema_columns(spans))


def ohlcv_with_emas(landed: DataFrame, as_of: dt.datetime, days: int = LOOKBACK_DAYS,
                    spans=STANDARD_SPANS) -> DataFrame:
    """The indicator job: ``raw_ohlcv_emas`` from landed bars."""
    return published_ohlcv(signals(window_bars(landed, as_of, days), spans).kept, spans)


def published_events(events: DataFrame, keys=("symbol",)) -> DataFrame:
    """The published event table: date, category, price and code."""
    return events.select(*keys, "event_date", "category", "price", "category_num")


def crossover_tables(events: DataFrame, rules=STANDARD_RULES, edges=STANDARD_EDGES, keys=("symbol",),
                     ts: str = "ts") -> dict:
    """The four published crossover tables, by name, from the events."""
    intervals = event_intervals(events, keys, ts)
    return {
        "crossover_summary": published_events(events, keys),
        "crossover_intervals": published_intervals(intervals, keys),
        "crossover_interval_summary": interval_summary(intervals, keys),
        "crossover_interval_distribution": interval_distribution(intervals, rules, edges, keys),
    }


def runs_by_as_of(bars: DataFrame, as_ofs, days: int = LOOKBACK_DAYS, ts: str = "ts",
                  run_col: str = "as_of") -> DataFrame:
    """Copies each bar into every run whose window ``[as_of - days, as_of)`` holds it.

    Rerunning the windowed job for several as-of times then becomes one job
    keyed by (run, series): each bar is copied at most ``len(as_ofs)`` times.
    """
    stamps = F.array(*[ntz_literal(a) for a in as_ofs])
    t = F.col(ts)
    holding = F.filter(stamps, lambda a: (t >= F.timestamp_add("DAY", F.lit(-days), a)) & (t < a))
    lo = min(as_ofs) - dt.timedelta(days=days)
    hi = max(as_ofs)
    pruned = bars.where((t >= ntz_literal(lo)) & (t < ntz_literal(hi)))
    return pruned.select(F.explode(holding).alias(run_col), *bars.columns)


# Run key of the computation shared by all runs whose window covers a series' whole past.
_SHARED_RUN = dt.datetime(1900, 1, 1)


def rerun_events(bars: DataFrame, as_ofs, days: int = LOOKBACK_DAYS, keys=("symbol",), ts: str = "ts",
                 run_col: str = "as_of") -> DataFrame:
    """Events of the windowed job rerun at each as-of time, keyed by (``run_col``, keys).

    Equal to computing ``cross_events`` separately on each run's window
    ``[as_of - days, as_of)``, with less work: a run whose window starts at or
    before a series' first bar sees a prefix of that series' full history, and
    events at a bar depend only on bars up to it, so all such runs share one
    computation from the first bar; its events are handed to each sharing run
    up to that run's as-of time.  Only runs whose window cuts into a series'
    history are computed on their own.  ``bars`` should be clustered by series
    (see :func:`cluster_by_series`); the per-series first bar is then a window
    without a shuffle and the run copies are never shuffled.
    """
    stamps = sorted(as_ofs)
    arr = F.array(*[ntz_literal(a) for a in stamps])
    t, first = F.col(ts), F.col("_first")

    def start(a):
        return F.timestamp_add("DAY", F.lit(-days), a)

    framed = bars.where((t >= ntz_literal(stamps[0] - dt.timedelta(days=days))) & (t < ntz_literal(stamps[-1])))
    framed = framed.withColumn("_first", F.min(ts).over(Window.partitionBy(*keys)))
    own = F.filter(arr, lambda a: (start(a) > first) & (t >= start(a)) & (t < a))
    shares = F.exists(arr, lambda a: (start(a) <= first) & (t < a))
    run_keys = F.when(shares, F.concat(F.array(ntz_literal(_SHARED_RUN)), own)).otherwise(own)
    copies = framed.select(F.explode(run_keys).alias("_run"), *bars.columns, "_first")
    ev = cross_events(copies, keys=("_run", *keys), ts=ts, carry=("_first",))

    shared = ev.where(F.col("_run") == ntz_literal(_SHARED_RUN))
    handed = shared.select(
        F.explode(F.filter(arr, lambda a: (start(a) <= first) & (t < a))).alias(run_col), *ev.columns
    )
    alone = ev.where(F.col("_run") != ntz_literal(_SHARED_RUN)).withColumn(run_col, F.col("_run"))
    return handed.unionByName(alone).drop("_run", "_first")
