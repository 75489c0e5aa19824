"""Hourly bars from the trade stream, each hour closed after a lateness allowance.

A trade is accepted when it lands (``received_at``) no later than the end of its UTC hour plus the
allowance; later trades go to a late-trades table.  An hour closes, and its bars are written, once some
trade has landed after that time.

Files can be read in another order than the one in which trades landed, so an accepted trade of an
hour that has closed may still turn up.  No watermark can tell how much later, and dropping the trade would
falsify its bar.  Accepted trades are therefore kept by day beside the checkpoint, and each batch
rewrites the bars of the closed hours it touches from all of their trades.  Whatever the order and the
split into files, the newest version of every bar is the same.

Every folder a batch writes carries the number of the batch, so a batch that is repeated after a restart
replaces its own output and nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark import schemas
from trendspark.functions import hour_start, ntz_literal
from trendspark.sinks import path_exists
from trendspark.sources.ticks import build_bars, hour_close, valid_trade
from trendspark.streaming import landed_stream, run_to_completion

HOURLY_BARS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("trades", T.LongType()),
])

_BATCH = T.StructField("batch", T.LongType())
_ACCEPTED = T.StructType([*schemas.TRADE_TICKS.fields, _BATCH, T.StructField("day", T.DateType())])
_CLOCK = T.StructType([T.StructField("landed_until", T.TimestampNTZType()), _BATCH])
# Before any trade.
_START = dt.datetime(1000, 1, 2)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The folders that batches have written under ``path``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _landed_until(spark: SparkSession, checkpoint: str, before_batch: int | None = None) -> dt.datetime:
    """The latest landing time that batches (those before ``before_batch``) have seen."""
    clock = _read(spark, f"{checkpoint}/clock", _CLOCK)
    if before_batch is not None:
        clock = clock.where(F.col("batch") < before_batch)
    return clock.agg(F.max("landed_until")).first()[0] or _START


def _batch_writer(bars_out: str, late_out: str, checkpoint: str, allowance_minutes: int):
    closes = hour_close("ts", allowance_minutes)

    def write(batch: DataFrame, number: int) -> None:
        spark, on_time = batch.sparkSession, F.col("received_at") <= closes
        batch.where(~on_time).write.mode("overwrite").parquet(f"{late_out}/batch={number}")
        batch.where(on_time & valid_trade()).withColumn("day", F.to_date("ts")).write.mode("overwrite").partitionBy(
            "day").parquet(f"{checkpoint}/accepted/batch={number}")
        batch.agg(F.max("received_at").alias("landed_until")).write.mode("overwrite").parquet(
            f"{checkpoint}/clock/batch={number}")

        before = _landed_until(spark, checkpoint, number)
        now = max(before, _landed_until(spark, checkpoint, number + 1))
        accepted = _read(spark, f"{checkpoint}/accepted", _ACCEPTED).where(F.col("batch") <= number)
        new = accepted.where(F.col("batch") == number)
        # One value for each day that the batch has trades of: whole days are read or skipped.
        days = [row.day for row in new.select("day").distinct().collect()]
        closed = accepted.where(closes <= ntz_literal(now)).withColumn("hour", hour_start("ts"))
        since = before.date() - dt.timedelta(days=1)
        closing = closed.where((F.col("day") >= since) & (closes > ntz_literal(before)))
        touched = new.select("symbol", hour_start("ts").alias("hour")).distinct()
        reopened = closed.where(F.col("day").isin(days) & (closes <= ntz_literal(before))).join(
            touched, ["symbol", "hour"], "left_semi")
        build_bars(closing.unionByName(reopened), "1h").write.mode("overwrite").parquet(f"{bars_out}/batch={number}")

    return write


def closed_bars(spark: SparkSession, bars_out: str) -> DataFrame:
    """The newest version of every bar that the stream has written."""
    written = _read(spark, bars_out, T.StructType([*HOURLY_BARS.fields, _BATCH]))
    values = HOURLY_BARS.fieldNames()[2:]
    return written.groupBy("symbol", "ts").agg(*[F.max_by(c, "batch").alias(c) for c in values])


def hourly_bars_stream(spark: SparkSession, source: str, bars_out: str, late_out: str, checkpoint: str,
                       allowance_minutes: int = 10, base_path: str | None = None,
                       max_files_per_trigger=None, drain_to: str | None = None) -> DataFrame:
    """Process everything landed so far; returns the hourly bars closed so far.

    With ``drain_to`` set, the landing is treated as complete: hours still open
    are computed in batch, written to ``drain_to`` and included in the result.
    """
    trades = landed_stream(spark, source, schemas.TRADE_TICKS, base_path, max_files_per_trigger)
    run_to_completion(
        trades.writeStream.foreachBatch(_batch_writer(bars_out, late_out, checkpoint, allowance_minutes))
        .option("checkpointLocation", f"{checkpoint}/progress")
        .trigger(availableNow=True)
        .start()
    )
    closed = closed_bars(spark, bars_out)
    if drain_to is None:
        return closed
    until = ntz_literal(_landed_until(spark, checkpoint))
    accepted = _read(spark, f"{checkpoint}/accepted", _ACCEPTED)
    build_bars(accepted.where(hour_close("ts", allowance_minutes) > until), "1h").write.mode("overwrite").parquet(drain_to)
    return closed.unionByName(spark.read.schema(HOURLY_BARS).parquet(drain_to))
