"""Crosses as a trading rule: trades, compounded capital, and spans chosen on past years only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.functions import finite
from trendspark.rules import STANDARD_RULES

# Pairs of fast and slow spans that the search over past years compares.
SPAN_PAIRS = tuple((fast, slow) for fast in (10, 20, 50) for slow in (50, 100, 200) if fast < slow)


def tradable(price="close") -> Column:
    """A price at which one can trade: finite and above 0."""
    return finite(price) & (F.col(price) > 0)


def trades(flagged: DataFrame, rules=STANDARD_RULES, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """One row per series, system and trade.

    Each pair of spans is a system of its own, named '<fast>/<slow>': an up-cross buys at that bar's close
    if the system holds nothing, a down-cross sells if it holds the instrument, and all capital is
    reinvested.  A position is thus open exactly when the latest cross was an up-cross, which one
    window per series tells for every bar.  ``flagged`` holds only bars that can be traded.

    ``exit_date`` and ``exit_price`` are null while a trade is open; ``last_price`` is then the latest close.
    ``capital`` is the system's capital after the trade, from 1, and ``deepest_fall`` its largest fall
    below its highest earlier value on any bar of the trade.  ``hold_return`` is that of the series itself.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = sorted({(r.fast, r.slow) for r in rules})
    sides = {(r.fast, r.slow, r.direction): F.col(r.flag) for r in rules}

    bars = flagged.withColumns({
        "step": F.coalesce(F.col("close") / F.lag("close").over(w), F.lit(1.0)),
        "hold_return": F.last("close").over(whole) / F.first("close").over(whole) - 1,
        **{
            f"held_{fast}_{slow}": F.coalesce(
                F.last(
                    F.when(sides[fast, slow, "up"], True).when(sides[fast, slow, "down"], False), ignorenulls=True
                ).over(so_far),
                F.lit(False),
            )
            for fast, slow in pairs
        },
    })
    bars = bars.withColumns(
        {f"before_{f}_{s}": F.coalesce(F.lag(f"held_{f}_{s}").over(w), F.lit(False)) for f, s in pairs}
    )
    bars = bars.withColumns({
        name: column
        for f, s in pairs
        for name, column in {
            f"capital_{f}_{s}": F.product(F.when(F.col(f"before_{f}_{s}"), F.col("step")).otherwise(1.0)).over(so_far),
            f"trade_{f}_{s}": F.count_if(F.col(f"held_{f}_{s}") & ~F.col(f"before_{f}_{s}")).over(so_far),
        }.items()
    })
    bars = bars.withColumns({f"peak_{f}_{s}": F.max(f"capital_{f}_{s}").over(so_far) for f, s in pairs})

    systems = F.array_compact(F.array(*[
        F.when(
            F.col(f"held_{f}_{s}") | F.col(f"before_{f}_{s}"),
            F.struct(
                F.lit(f"{f}/{s}").alias("system"),
                F.col(f"trade_{f}_{s}").alias("trade_no"),
                F.col(f"held_{f}_{s}").alias("held"),
                F.col(f"capital_{f}_{s}").alias("capital"),
                (1 - F.col(f"capital_{f}_{s}") / F.col(f"peak_{f}_{s}")).alias("fall"),
            ),
        )
        for f, s in pairs
    ]))
    found = bars.select(*keys, ts, "close", "hold_return", F.inline(systems)).groupBy(*keys, "system", "trade_no").agg(
        F.to_date(F.min(ts)).alias("entry_date"),
        F.min_by("close", ts).alias("entry_price"),
        F.to_date(F.max(ts)).alias("last_date"),
        F.max_by("close", ts).alias("last_price"),
        F.max_by("held", ts).alias("open"),
        F.max_by("capital", ts).alias("capital"),
        F.max("fall").alias("deepest_fall"),
        F.any_value("hold_return").alias("hold_return"),
    )
    return found.select(
        *keys, "system", "trade_no", "entry_date", "entry_price",
        F.when(~F.col("open"), F.col("last_date")).alias("exit_date"),
        F.when(~F.col("open"), F.col("last_price")).alias("exit_price"),
        "last_price", "capital", "deepest_fall", "hold_return",
    )


def backtest_summary(trade_rows: DataFrame, keys=("symbol",)) -> DataFrame:
    """Trades, wins and returns of each series and system, beside simply holding the instrument."""
    return trade_rows.groupBy(*keys, "system").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("last_price") > F.col("entry_price")).alias("wins"),
        (F.max_by("capital", "trade_no") - 1).alias("total_return"),
        F.max("deepest_fall").alias("max_drawdown"),
        F.any_value("hold_return").alias("hold_return"),
    )


def _gain(fast: int, slow: int) -> str:
    return f"gain_{fast}_{slow}"


def yearly_gains(bars: DataFrame, pairs=SPAN_PAIRS, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Per series and year, the logarithmic return of holding, and of each pair of spans.

    A pair gains the step from one bar to the next if its fast average exceeded its slow one before
    the step.  All pairs come from one pass over the series, which returns one row a year.
    """
    spans = sorted({s for pair in pairs for s in pair})
    columns = ["hold", *[_gain(*pair) for pair in pairs]]
    schema = T.StructType(
        [bars.schema[k] for k in keys]
        + [T.StructField("year", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in columns]
    )
    keys = list(keys)

    # Self-contained so that executors only need pandas and numpy.
    def run(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values(ts, kind="mergesort")
        close = pdf["close"].astype("float64").reset_index(drop=True)
        averages = {s: close.ewm(span=s, adjust=False).mean().to_numpy() for s in spans}
        price = close.to_numpy()
        traded = np.flatnonzero(np.isfinite(price) & (price > 0))
        before = traded[:-1]
        step = np.diff(np.log(price[traded]))
        gains = {"year": pd.to_datetime(pdf[ts]).dt.year.to_numpy()[traded[1:]], "hold": step}
        for (fast, slow), name in zip(pairs, columns[1:]):
            gains[name] = np.where(averages[fast][before] > averages[slow][before], step, 0.0)
        years = pd.DataFrame(gains).groupby("year", as_index=False).sum()
        for k in keys:
            years[k] = pdf[k].iloc[0]
        return years[keys + ["year"] + columns]

    return bars.groupBy(*keys).applyInPandas(run, schema)


def walk_forward(gains: DataFrame, group: str, first_year: int, last_year: int, pairs=SPAN_PAIRS,
                 standard=((20, 50), (50, 200))) -> DataFrame:
    """For each ``group`` and year, the pair that gained most in earlier years, and what it gained in that year.

    Ties go to the smaller fast, then slow span.  The choice never depends on the year it is tested on.
    Gains are rounded to nine decimals, so the order in which they were added does not matter.
    """
    yearly = gains.groupBy(group, "year").agg(*[F.sum(c).alias(c) for c in ["hold", *[_gain(*p) for p in pairs]]])
    earlier = Window.partitionBy(group).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    scores = [
        F.struct(
            F.round(F.sum(_gain(*p)).over(earlier), 9).alias("train_score"),
            F.lit(-p[0]).alias("fast"),
            F.lit(-p[1]).alias("slow"),
            F.round(_gain(*p), 9).alias("test_score"),
        )
        for p in pairs
    ]
    return (
        yearly.withColumn("best", F.array_max(F.array(*scores)))
        .where(F.col("best.train_score").isNotNull() & F.col("year").between(first_year, last_year))
        .select(
            group,
            "year",
            (-F.col("best.fast")).alias("fast_span"),
            (-F.col("best.slow")).alias("slow_span"),
            "best.train_score",
            "best.test_score",
            *[F.round(_gain(*p), 9).alias(f"test_{p[0]}_{p[1]}") for p in standard],
            F.round("hold", 9).alias("test_hold"),
        )
    )
