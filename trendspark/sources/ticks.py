"""Raw trades: deduplication, validation, and OHLCV bars at a chosen timeframe.

Trades are identified by (symbol, ts, seq); redelivered copies are identical.
Deduplication is an aggregation on the trade id, whose keys are spread evenly
even when one symbol carries a large share of the trades.  Bars are a second
aggregation on (symbol, bucket) whose inputs are first combined map-side, so
the shuffle carries at most one partial row per task and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions import bucket_start, day_start, hour_start, timeframe_seconds, trade_order

TRADE_ID = ("symbol", "ts", "seq")


def distinct_trades(ticks: DataFrame) -> DataFrame:
    """One row per trade id: its values, the earliest ``received_at`` and ``copies``."""
    return ticks.groupBy(*TRADE_ID).agg(
        F.any_value("price").alias("price"),
        F.any_value("size").alias("size"),
        F.any_value("venue").alias("venue"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(c)


def trade_reason():
    """The first failed check of a trade, or null for a valid one."""
    return (
        F.when(_missing("price"), "missing_price")
        .when(_missing("size"), "missing_size")
        .when(F.col("price") <= 0, "nonpositive_price")
        .when(F.col("size") <= 0, "nonpositive_size")
    )


def valid_trade():
    return trade_reason().isNull()


def tick_quarantine(ticks: DataFrame) -> DataFrame:
    """Distinct trades that cannot enter a bar, with the reason and copy count.

    Only numeric columns are carried, so the deduplication stays a hash
    aggregation (a text column such as the venue would force a sort).
    """
    trades = ticks.groupBy(*TRADE_ID).agg(
        F.any_value("price").alias("price"), F.any_value("size").alias("size"), F.count(F.lit(1)).alias("copies")
    )
    return trades.withColumn("reason", trade_reason()).where(F.col("reason").isNotNull()).select(
        *TRADE_ID, "reason", "copies"
    )


BUCKETS = {"1d": day_start, "1h": hour_start}


def build_bars(ticks: DataFrame, timeframe: str = "1d") -> DataFrame:
    """OHLCV bars per symbol and UTC bucket ('1d', '1h', or any '<n>m', '<n>h', '<n>d').

    Open and close are the prices of the first and last trade by (ts, seq); high
    and low the extreme prices; volume the sum of sizes, whose last digits can depend
    on the order of the rows; ``trades`` counts distinct trades.  Copies of a trade
    count once.
    """
    bucket = BUCKETS.get(timeframe) or (lambda ts: bucket_start(ts, timeframe))
    trades = (
        ticks.where(valid_trade())
        .groupBy(*TRADE_ID)
        .agg(F.any_value("price").alias("price"), F.any_value("size").alias("size"))
    )
    order = trade_order("ts", "seq")
    return (
        trades.withColumn("bucket", bucket("ts"))
        .groupBy("symbol", "bucket")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("size").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .withColumnRenamed("bucket", "ts")
    )


def build_bars_at(ticks: DataFrame, timeframes, base: str = "1h") -> DataFrame:
    """Bars at several timeframes from one reading of the trades, told apart by column ``timeframe``.

    Trades are reduced to ``base`` bars once.  Every timeframe is made of whole ``base`` bars, which
    roll up to it exactly: the first open, the last close, the extremes and the sums.
    """
    seconds = {t: timeframe_seconds(t) for t in (base, *timeframes)}
    if any(s % seconds[base] for s in seconds.values()):
        raise ValueError(f"every timeframe must be a multiple of {base}")
    buckets = F.array(*[F.struct(F.lit(t).alias("timeframe"), bucket_start("ts", t).alias("bucket")) for t in timeframes])
    return (
        build_bars(ticks, base)
        .select("*", F.inline(buckets))
        .groupBy("symbol", "timeframe", "bucket")
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("trades").alias("trades"),
        )
        .withColumnRenamed("bucket", "ts")
    )


def hour_close(ts, allowance_minutes: int):
    """When the hour holding ``ts`` closes: its end plus the lateness allowance."""
    return F.timestamp_add("MINUTE", F.lit(60 + allowance_minutes), hour_start(ts))


def late_tick_report(ticks: DataFrame, allowance_minutes: int = 10) -> DataFrame:
    """Per symbol and day, distinct trades first received after their hour closed."""
    first_seen = ticks.groupBy(*TRADE_ID).agg(F.min("received_at").alias("received_at"))
    late = first_seen.where(F.col("received_at") > hour_close("ts", allowance_minutes))
    return late.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("late_trades"),
        F.max(F.timestamp_diff("SECOND", F.col("ts"), F.col("received_at"))).alias("max_delay_seconds"),
    )
