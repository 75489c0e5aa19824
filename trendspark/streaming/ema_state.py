"""Keep each series' EMAs current as bars land.

State per series lives in the stream checkpoint: the latest version of every bar
seen so far (time, ingest time, close).  A landing that touches a series merges
into that history, keeping the latest ``ingested_at`` per bar, and the averages
are recomputed over the history in one vectorised pass.  A late or revised bar
is therefore handled exactly as if every bar had arrived in time order in its
latest version.  The state of a series is bounded by its number of bar periods
(about 4,700 for 13 years of daily bars), not by the number of landings.

Output is an append-only log of snapshots (series, last bar, bar count, the
averages and a per-series version); :func:`current_ema_state` reads the newest
snapshot of each series.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from trendspark import schemas
from trendspark.rules import STANDARD_SPANS
from trendspark.streaming import landed_stream, run_to_completion

_EPOCH = dt.datetime(1970, 1, 1)


def _snapshot_schema(spans) -> T.StructType:
    return T.StructType(
        [T.StructField("symbol", T.StringType()), T.StructField("last_ts", T.TimestampNTZType()),
         T.StructField("bars", T.LongType())]
        + [T.StructField(f"ema_{s}", T.DoubleType()) for s in spans]
        + [T.StructField("version", T.LongType())]
    )


_STATE = T.StructType([
    T.StructField("ts_us", T.ArrayType(T.LongType())),
    T.StructField("ingested_us", T.ArrayType(T.LongType())),
    T.StructField("close", T.ArrayType(T.DoubleType())),
    T.StructField("version", T.LongType()),
])


def _update_function(spans):
    # Self-contained so that executors only need pandas and the standard library.
    spans = tuple(spans)
    epoch = _EPOCH

    def micros(values):
        """Zone-less timestamps as microseconds since the epoch."""
        return pd.Series(pd.to_datetime(values).to_numpy(dtype="datetime64[us]").astype("int64"))

    def update(key, batches, state):
        parts = [pd.DataFrame({"ts_us": pd.Series(s[0], dtype="int64"),
                               "ingested_us": pd.Series(s[1], dtype="int64"),
                               "close": pd.Series(s[2], dtype="float64")})
                 for s in ([state.get] if state.exists else [])]
        for pdf in batches:
            parts.append(pd.DataFrame({
                "ts_us": micros(pdf["ts"]),
                "ingested_us": micros(pdf["ingested_at"]),
                "close": pdf["close"].astype("float64"),
            }))
        hist = pd.concat(parts, ignore_index=True)
        # Latest version per bar; copies with the same ingest time are identical.
        hist = hist.sort_values(["ts_us", "ingested_us"], kind="mergesort").drop_duplicates("ts_us", keep="last")
        hist = hist.reset_index(drop=True)
        version = (state.get[3] if state.exists else 0) + 1
        state.update((hist["ts_us"].tolist(), hist["ingested_us"].tolist(),
                      [None if pd.isna(c) else float(c) for c in hist["close"]], version))
        row = {"symbol": [key[0]],
               "last_ts": [epoch + dt.timedelta(microseconds=int(hist["ts_us"].iloc[-1]))],
               "bars": [len(hist)]}
        for s in spans:
            value = hist["close"].ewm(span=s, adjust=False).mean().iloc[-1]
            row[f"ema_{s}"] = [None if pd.isna(value) else float(value)]
        row["version"] = [version]
        yield pd.DataFrame(row)

    return update


def start_ema_state(spark: SparkSession, source: str, output: str, checkpoint: str,
                    spans=STANDARD_SPANS, base_path: str | None = None, max_files_per_trigger=None,
                    available_now: bool = True):
    """Start the stream from landed bar files at ``source``; returns the query."""
    bars = landed_stream(spark, source, schemas.PRICE_BARS, base_path, max_files_per_trigger)
    snapshots = bars.select("symbol", "ts", "close", "ingested_at").groupBy("symbol").applyInPandasWithState(
        _update_function(spans), _snapshot_schema(spans), _STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = snapshots.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def current_ema_state(spark: SparkSession, output: str, spans=STANDARD_SPANS) -> DataFrame:
    """The newest snapshot of each series from the snapshot log."""
    log = spark.read.schema(_snapshot_schema(spans)).parquet(output)
    cols = [c for c in log.columns if c not in ("symbol", "version")]
    newest = F.max_by(F.struct(*cols), "version").alias("s")
    return log.groupBy("symbol").agg(newest).select("symbol", "s.*")


def ema_state_stream(spark: SparkSession, source: str, output: str, checkpoint: str, spans=STANDARD_SPANS,
                     base_path: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Process everything landed so far, then return the current state per series."""
    run_to_completion(start_ema_state(spark, source, output, checkpoint, spans, base_path, max_files_per_trigger))
    return current_ema_state(spark, output, spans)
