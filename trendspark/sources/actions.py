"""Corporate actions and back-adjusted bars.

Adjustment is an as-of problem: each bar takes the product of the factors of
every action whose ex-date is after it, and a dividend's factor needs the close
of the last bar before its ex-date.  Both are answered without a join: bars and
actions are unioned into one frame per symbol and scanned by two windows, one
forward (last bar close before each action) and one backward (running product
of factors).  The frame per symbol is the symbol's bar history plus its actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions import finite

ACTION_KINDS = ("split", "dividend")


def corporate_actions_clean(actions: DataFrame) -> DataFrame:
    """One row per (symbol, ex_date, kind): the latest announcement, with ``usable``.

    Kinds are trimmed and lower-cased; other kinds are dropped.  Ties on
    ``announced_at`` go to the greater ``action_id``.
    """
    kind = F.lower(F.trim("kind"))
    latest = F.max_by(
        F.struct("action_id", "ratio", "amount", "currency", "announced_at"),
        F.struct("announced_at", "action_id"),
    ).alias("a")
    clean = (
        actions.withColumn("kind", kind)
        .where(F.col("kind").isin(*ACTION_KINDS))
        .groupBy("symbol", "ex_date", "kind")
        .agg(latest)
        .select("symbol", "ex_date", "kind", "a.*")
    )
    usable = F.when(F.col("kind") == "split", F.coalesce(F.col("ratio") > 0, F.lit(False))).otherwise(
        F.coalesce(F.col("amount") > 0, F.lit(False))
    )
    return clean.withColumn("usable", usable)


def adjusted_bars(bars: DataFrame, actions: DataFrame, cluster=None) -> DataFrame:
    """Back-adjust prices and volume of ``bars`` for the usable ``actions``.

    A split with ratio r scales earlier prices by 1/r and volume by r.  A dividend
    d scales earlier prices by 1 - d/c, with c the close of the last bar before
    the ex-date; it is ignored without such a bar or when c is not finite or
    c <= d.  Bars on or after an ex-date are unchanged by that action.
    ``price_factor`` is the product applied to open, high, low and close.
    """
    acts = corporate_actions_clean(actions).where("usable").select(
        "symbol",
        F.col("ex_date").cast("timestamp_ntz").alias("t"),
        F.lit(0).alias("is_bar"),
        "kind", "ratio", "amount",
    )
    rows = bars.select(
        "symbol", F.col("ts").alias("t"), F.lit(1).alias("is_bar"),
        "open", "high", "low", "close", "volume",
    )
    if cluster is not None:
        # Partition both sides alike so the union keeps the partitioning and the
        # per-symbol windows (and a per-symbol stage after them) need no shuffle.
        rows, acts = cluster(rows), cluster(acts)
    frame = rows.unionByName(acts, allowMissingColumns=True)

    # Forward scan: for each action, the last bar strictly before its ex-date.
    # Actions sort before bars of the same time.
    fwd = Window.partitionBy("symbol").orderBy("t", "is_bar").rowsBetween(Window.unboundedPreceding, 0)
    prev = F.last(F.when(F.col("is_bar") == 1, F.struct(F.col("close").alias("c"))), ignorenulls=True).over(fwd)
    frame = frame.withColumn("prev", F.when(F.col("is_bar") == 0, prev))

    c, amount = F.col("prev.c"), F.col("amount")
    dividend_ok = F.col("prev").isNotNull() & finite(c) & (c > amount)
    price_f = (
        F.when(F.col("is_bar") == 1, F.lit(1.0))
        .when(F.col("kind") == "split", 1.0 / F.col("ratio"))
        .when(dividend_ok, 1.0 - amount / c)
        .otherwise(F.lit(1.0))
    )
    volume_f = F.when((F.col("is_bar") == 0) & (F.col("kind") == "split"), F.col("ratio")).otherwise(F.lit(1.0))
    frame = frame.withColumn("pf", price_f).withColumn("vf", volume_f)

    # Backward scan: running product of the factors of later actions.  Bars sort
    # before actions of the same time, so an action leaves its ex-date bar alone.
    # Factors multiply from the latest action back, same-day actions in kind order,
    # so the product does not depend on how rows arrive.
    bwd = Window.partitionBy("symbol").orderBy(F.desc("t"), F.desc("is_bar"), "kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    frame = frame.withColumn("price_factor", F.product("pf").over(bwd)).withColumn(
        "volume_factor", F.product("vf").over(bwd)
    )
    pf = F.col("price_factor")
    return frame.where(F.col("is_bar") == 1).select(
        "symbol",
        F.col("t").alias("ts"),
        *[(F.col(x) * pf).alias(x) for x in ("open", "high", "low", "close")],
        (F.col("volume") * F.col("volume_factor")).alias("volume"),
        "price_factor",
    )
