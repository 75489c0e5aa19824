"""Landed daily bars: latest versions, the standard bar shape, validation and profiles.

A bar can land many times (exact copies and later revisions).  Every job first
reduces the landing to one version per (symbol, ts): the one with the greatest
``ingested_at``.  That reduction is one hash aggregation on (symbol, ts) with
map-side partial aggregation, so a symbol holding a large share of the rows is
spread over as many tasks as it has bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions import finite, nan_to_null, ntz_literal

VALUES = ("open", "high", "low", "close", "volume")


def latest_bar_versions(landed: DataFrame, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """One row per (keys, ts): the values of the latest ``ingested_at``, and ``versions``.

    ``versions`` counts distinct ``ingested_at`` values, so exact copies count once.
    Values are copied as landed, including null, NaN and infinity.
    """
    # One max_by per column: rows tied on ingested_at are identical copies, so the
    # picks agree, and scalar buffers keep this a hash aggregation.
    latest = [F.max_by(c, "ingested_at").alias(c) for c in VALUES]
    return (
        landed.groupBy(*keys, ts)
        .agg(*latest, F.max("ingested_at").alias("ingested_at"), F.count_distinct("ingested_at").alias("versions"))
        .select(*keys, ts, *VALUES, "ingested_at", "versions")
    )


def normalize_bars(landed: DataFrame, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """The standard bar shape: latest version, double values, NaN turned into null.

    Infinities, zero and negative prices stay; no row is dropped.
    """
    latest = latest_bar_versions(landed, keys, ts)
    return latest.select(*keys, ts, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in VALUES])


def lookback(bars: DataFrame, as_of: dt.datetime, days: int, ts: str = "ts") -> DataFrame:
    """Bars with ``as_of - days <= ts < as_of``.

    Apply this before the EMA: the window's first bar seeds the averages.  The
    predicate is on ``ts`` only, so Catalyst pushes it through the version
    reduction down to the Parquet scan.
    """
    start = as_of - dt.timedelta(days=days)
    lo = ntz_literal(start)
    hi = ntz_literal(as_of)
    return bars.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(c)


# Validation checks of a bar, tested in this order; the first that holds is the reason.
def bar_reason():
    o, h, l, c, v = (F.col(x) for x in VALUES)
    inf = F.lit(float("inf"))
    return (
        F.when(_missing("close"), "missing_close")
        .when(F.abs(c) == inf, "nonfinite_close")
        .when(_missing("open") | _missing("high") | _missing("low"), "missing_price")
        .when((o <= 0) | (h <= 0) | (l <= 0) | (c <= 0), "nonpositive_price")
        .when(h < l, "high_below_low")
        .when((c > h) | (c < l), "close_outside_range")
        .when(_missing("volume"), "missing_volume")
        .when(v < 0, "negative_volume")
    )


def tag_bar_quality(latest: DataFrame) -> DataFrame:
    """Adds ``reason``: null for a valid bar, else the first failed check."""
    return latest.withColumn("reason", bar_reason())


def bar_revision_audit(landed: DataFrame, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Bars that landed in two or more versions, with the first and latest close."""
    agg = landed.groupBy(*keys, ts).agg(
        F.count_distinct("ingested_at").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min_by("close", "ingested_at").alias("first_close"),
        F.max_by("close", "ingested_at").alias("last_close"),
    )
    return agg.where(F.col("versions") >= 2).withColumn(
        # Null-safe equality; Spark also treats NaN as equal to NaN.
        "close_changed", ~F.col("first_close").eqNullSafe(F.col("last_close"))
    )


def bar_coverage(landed: DataFrame, late_after_days: int = 7, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Per series: span, distinct bars, landed rows, revised, missing-close and late bars.

    Two aggregations: one per (series, ts) that also reduces the landing to its
    latest version, then one per series over that much smaller result.
    """
    per_bar = landed.groupBy(*keys, ts).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingested_at").alias("versions"),
        F.max_by("close", "ingested_at").alias("close"),
        F.max("ingested_at").alias("ingested_at"),
    )
    late = F.col("ingested_at") > F.timestamp_add("DAY", F.lit(late_after_days), F.col(ts))
    return per_bar.groupBy(*keys).agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("rows").alias("landed_rows"),
        F.count_if(F.col("versions") > 1).alias("revised_bars"),
        F.count_if(~finite(F.col("close"))).alias("missing_close"),
        F.count_if(late).alias("late_bars"),
    )


def stale_series(landed: DataFrame, instruments: DataFrame, as_of: dt.datetime, max_age_days: int) -> DataFrame:
    """Series whose newest bar is older than ``as_of - max_age_days``.

    ``delisted`` comes from the instrument record: true when it has a delisting
    date, false when it has none, null when there is no record.
    """
    cutoff = ntz_literal(as_of - dt.timedelta(days=max_age_days))
    newest = landed.groupBy("symbol").agg(F.max("ts").alias("last_ts")).where(F.col("last_ts") < cutoff)
    listed = instruments.select("symbol", F.col("delisted_on").isNotNull().alias("delisted"))
    return newest.join(listed, "symbol", "left").select(
        "symbol",
        "last_ts",
        F.datediff(F.lit(as_of.date()), F.to_date("last_ts")).cast("long").alias("age_days"),
        "delisted",
    )
