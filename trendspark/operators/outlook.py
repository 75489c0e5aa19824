"""What may come next: how long waits between crosses last, and which close would raise one.

Waits that are still open count too: a symbol that has waited 300 days for its next golden cross
says something about long waits, though its wait has no length yet.  The estimate is the
product-limit one: of all waits that reach a length, the share that ends there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.functions import days_between
from trendspark.operators.ema import ema_columns
from trendspark.operators.intervals import CATEGORY
from trendspark.rules import STANDARD_RULES, rule_spans


def open_waits(events: DataFrame, last_bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """The wait since the latest event of each series and category, up to the series' ``last_ts``."""
    latest = events.groupBy(*keys, *CATEGORY).agg(F.max("event_date").alias("last_event_date"))
    return latest.join(last_bars, [*keys]).select(
        *keys, *CATEGORY, "last_event_date", days_between("last_event_date", "last_ts").alias("wait_days")
    )


def recurrence_chances(waiting: DataFrame, intervals: DataFrame, horizons=(30, 90)) -> DataFrame:
    """Adds to each open wait how many waits were longer and the chance that it ends within each horizon.

    Waits are pooled over all series of a category.  The curve has one row per category and length in
    days, so its windows stay small however many series there are.
    """
    group = Window.partitionBy(*CATEGORY).orderBy("wait_days")
    lengths = (
        intervals.select(*CATEGORY, F.col("days_between").alias("wait_days"), F.lit(1).alias("ended"))
        .unionByName(waiting.select(*CATEGORY, "wait_days", F.lit(0).alias("ended")))
        .groupBy(*CATEGORY, "wait_days")
        .agg(F.sum("ended").alias("ended"), F.count(F.lit(1)).alias("waits"))
        .withColumn("reached", F.sum("waits").over(group.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("lasting", 1 - F.col("ended") / F.col("reached"))
    )
    curve = lengths.select(
        *CATEGORY,
        "wait_days",
        (F.col("reached") - F.col("waits")).alias("longer_waits"),
        *[
            (1 - F.coalesce(F.product("lasting").over(group.rangeBetween(1, days)), F.lit(1.0))).alias(f"chance_{days}")
            for days in horizons
        ],
    )
    return waiting.join(curve, [*CATEGORY, "wait_days"])


def series_ends(bars: DataFrame, spans=(20, 50, 200), keys=("symbol",), ts: str = "ts") -> DataFrame:
    """One row per series with a kept bar: where its averages stand after its last bar.

    ``bars`` has ``close`` and ``complete`` (no value of the bar is missing).  ``ema_<span>`` are the
    averages after the last bar, ``missing`` how many bars without a usable close came since the last
    usable one, ``kept_ema_<span>`` the averages on the last kept bar, and ``last_close`` the last usable close.
    """
    spans = tuple(int(s) for s in spans)
    fields = [*ema_columns(spans), *ema_columns(spans, "kept_ema_"), "last_close"]
    schema = T.StructType(
        [bars.schema[k] for k in keys]
        + [T.StructField(f, T.DoubleType()) for f in fields]
        + [T.StructField("missing", T.LongType())]
    )
    keys = list(keys)

    # Self-contained so that executors only need pandas and numpy.
    def run(pdf):
        import numpy as np

        pdf = pdf.sort_values(ts, kind="mergesort").reset_index(drop=True)
        close = pdf["close"].astype("float64")
        usable = np.flatnonzero(np.isfinite(close))
        kept = np.flatnonzero(pdf["complete"].to_numpy(bool) & (np.arange(len(pdf)) >= (usable[:1].sum())))
        if not len(usable) or not len(kept):
            return pdf.head(0).reindex(columns=keys + fields + ["missing"])
        row = pdf.loc[[0], keys]
        for span in spans:
            average = close.ewm(span=span, adjust=False).mean()
            row[f"ema_{span}"] = average.iloc[-1]
            row[f"kept_ema_{span}"] = average.iloc[kept[-1]]
        row["last_close"] = close.iloc[usable[-1]]
        row["missing"] = len(pdf) - 1 - usable[-1]
        return row[keys + fields + ["missing"]]

    return bars.groupBy(*keys).applyInPandas(run, schema)


def _next_average(span: int) -> tuple[Column, Column]:
    """The next average as a sum: what the present one adds, and the weight of the next close."""
    a = 2.0 / (span + 1)
    carried = F.pow(F.lit(1.0 - a), F.col("missing") + 1)
    return carried * F.col(f"ema_{span}") / (carried + a), a / (carried + a)


def trigger_prices(bars: DataFrame, rules=STANDARD_RULES, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """The close at which each series' next bar would raise its next cross.

    The averages of a bar are linear in its close, so the close that makes a fast and a slow average
    equal has a closed form.  A series whose fast average is below its slow one awaits the rule with
    direction 'up', raised by any close above ``trigger_close``; above it, the rule 'down'.  Pairs that are
    equal on the last kept bar have no row.  ``trigger_close`` is null if no price above 0 does it.
    """
    pending = []
    for rule in rules:
        spread = F.col(f"kept_ema_{rule.fast}") - F.col(f"kept_ema_{rule.slow}")
        (fast, fast_weight), (slow, slow_weight) = _next_average(rule.fast), _next_average(rule.slow)
        price = (slow - fast) / (fast_weight - slow_weight)
        pending.append(
            F.when(
                spread < 0 if rule.direction == "up" else spread > 0,
                F.struct(
                    F.lit(rule.label).alias("category"),
                    F.lit(rule.code).cast("int").alias("category_num"),
                    F.when(price > 0, price).alias("trigger_close"),
                ),
            )
        )
    ends = series_ends(bars, rule_spans(rules), keys, ts)
    return ends.select(*keys, "last_close", F.inline(F.array_compact(F.array(*pending)))).select(
        *keys,
        *CATEGORY,
        "trigger_close",
        "last_close",
        F.when(F.col("last_close") > 0, F.col("trigger_close") / F.col("last_close") - 1).alias("move"),
    )
