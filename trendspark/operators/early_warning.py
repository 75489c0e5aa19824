"""Early warning of crosses: how likely a series is to cross within its next bars.

A cross needs the two averages to meet, so what matters is how far apart they are against how much
the price moves in a day, and whether they are closing in.  A logistic regression, trained by Spark
on bars whose outcome was known before a cut-off date, turns these measures into a probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions import finite, ntz_literal
from trendspark.rules import STANDARD_RULES

# Bars over which price moves and the approach of the averages are measured.
MOVES, APPROACH = 20, 5
# Probabilities stay at least this far from 0 and 1.
MARGIN = 1e-6
# How strongly weights are held small.  Neighbouring bars are so alike that a few series teach less than
# their number of bars suggests.
RIDGE = 0.03
# Distances between averages, in typical daily moves, from which on the chance may bend.
BENDS = (0.25, 0.5, 1.0, 2.0, 4.0)


def _bounded(value: Column, low: float, high: float) -> Column:
    """``value`` within bounds; 0 where it is missing or not a number."""
    return F.when(value.isNotNull() & ~F.isnan(value), F.greatest(F.lit(low), F.least(F.lit(high), value))).otherwise(0.0)


def warning_features(flagged: DataFrame, horizon: int = 10, rules=STANDARD_RULES, keys=("symbol",),
                     ts: str = "ts") -> tuple[DataFrame, list[str]]:
    """The measures of every kept bar, their names, whether a cross followed, and when that was known.

    ``crossed`` is true if any rule fired on one of the next ``horizon`` kept bars, and null if fewer
    follow; ``known_ts`` is the time of the last of them.  Measures look back only.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    recent, ahead = w.rowsBetween(1 - MOVES, 0), w.rowsBetween(1, horizon)
    pairs = sorted({(r.fast, r.slow) for r in rules})
    fired = F.greatest(*[F.col(r.flag).cast("int") for r in rules], F.lit(0))
    price = F.when(finite("close") & (F.col("close") > 0), F.col("close"))

    bars = flagged.select(
        *keys, ts, fired.alias("fired"), price.alias("price"),
        # A series that opens with a close of 0 has averages of 0, and no gap yet.
        *[(F.try_divide(f"ema_{f}", f"ema_{s}") - 1).alias(f"gap_{f}_{s}") for f, s in pairs],
    )
    bars = bars.withColumn("step", F.log(F.col("price") / F.lag("price").over(w)))
    bars = bars.withColumns({
        "move": F.sqrt(F.avg(F.col("step") * F.col("step")).over(recent)),
        "crossed": F.when(F.count(F.lit(1)).over(ahead) == horizon, F.max("fired").over(ahead) == 1),
        "known_ts": F.lead(ts, horizon).over(w),
        **{f"closing_{f}_{s}": F.col(f"gap_{f}_{s}") - F.lag(f"gap_{f}_{s}", APPROACH).over(w) for f, s in pairs},
    })
    # A price that never moves cannot cross.
    measures = {"still": (F.coalesce(F.col("move"), F.lit(0.0)) < 1e-9).cast("double")}
    move = F.greatest(F.col("move"), F.lit(1e-9))
    for f, s in pairs:
        gap, closing = F.col(f"gap_{f}_{s}"), F.col(f"closing_{f}_{s}")
        distance = F.abs(gap) / move
        coming = -F.signum(gap) * closing / move * (horizon / APPROACH)
        measures[f"distance_{f}_{s}"] = F.log1p(_bounded(distance, 0, 1e3))
        measures[f"coming_{f}_{s}"] = _bounded(coming, -5, 5)
        # The distance left after ``horizon`` bars if the averages go on as they do.
        left = distance - coming
        measures[f"left_{f}_{s}"] = _bounded(left, -5, 10)
        for k, bend in enumerate(BENDS):
            measures[f"near_{k}_{f}_{s}"] = _bounded(bend - distance, 0, bend)
            measures[f"left_{k}_{f}_{s}"] = _bounded(bend - F.abs(left), 0, bend)
    return bars.select(*keys, ts, "crossed", "known_ts", *[m.alias(n) for n, m in measures.items()]), list(measures)


def cross_probabilities(bars: DataFrame, measures: list[str], cutoff: dt.datetime, keys=("symbol",),
                        ts: str = "ts") -> DataFrame:
    """``probability`` and ``crossed`` of every bar from ``cutoff`` on.

    ``bars`` comes from :func:`warning_features`, stored, since it is read several times.  The model
    learns only from bars whose outcome was known before ``cutoff``.  With outcomes of one kind alone
    there is nothing to learn, and every bar gets their smoothed share.
    """
    vectors = VectorAssembler(inputCols=measures, outputCol="measures").transform(bars)
    known = vectors.where(F.col("known_ts") < ntz_literal(cutoff)).select("measures", F.col("crossed").cast("double").alias("label"))
    asked = vectors.where(F.col(ts) >= ntz_literal(cutoff))
    n, crossed = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < crossed < n:
        model = LogisticRegression(featuresCol="measures", labelCol="label", regParam=RIDGE, maxIter=100).fit(known)
        asked = model.transform(asked)
        chance = vector_to_array("probability")[1]
    else:
        chance = F.lit((crossed + 1) / (n + 2))
    return asked.select(*keys, ts, _bounded(chance, MARGIN, 1 - MARGIN).alias("probability"), "crossed")
