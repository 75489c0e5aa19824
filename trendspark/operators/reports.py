"""Dashboard views over events, kept bars and intervals.

Most are single aggregations per series; "latest" and "first" lookups use
``max_by`` / ``min_by`` on a composite ordering instead of a sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions import price_text, whole_dollars
from trendspark.rules import STANDARD_RULES, column_name


def newest_first(events: DataFrame, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Numbers each series' events 1, 2, ... by date descending, then category code."""
    w = Window.partitionBy(*keys).orderBy(F.desc("event_date"), "category_num", F.desc(ts))
    return events.withColumn("position", F.row_number().over(w))


def current_cross(events: DataFrame, keys=("symbol",)) -> DataFrame:
    """The latest event per series; on a shared date the lowest category code wins."""
    order = F.struct(F.col("event_date"), -F.col("category_num"))
    latest = F.max_by(F.struct("event_date", "category", "category_num", "price"), order)
    return events.groupBy(*keys).agg(latest.alias("e")).select(*keys, "e.*")


def days_since_last_cross(events: DataFrame, as_of: dt.date, keys=("symbol",)) -> DataFrame:
    """Calendar days from each series' latest event to ``as_of``."""
    return events.groupBy(*keys).agg(F.max("event_date").alias("last_event_date")).withColumn(
        "days_since", F.datediff(F.lit(as_of), F.col("last_event_date")).cast("long")
    )


def latest_event_per_category(events: DataFrame, as_of: dt.date, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Per series and category: last date, its price, event count and days since."""
    return events.groupBy(*keys, "category", "category_num").agg(
        F.max("event_date").alias("last_event_date"),
        F.max_by("price", ts).alias("price"),
        F.count(F.lit(1)).alias("events"),
    ).withColumn("days_since", F.datediff(F.lit(as_of), F.col("last_event_date")).cast("long"))


def crossovers_by_year(events: DataFrame, keys=("symbol",)) -> DataFrame:
    """Event counts per series, calendar year and category."""
    return events.groupBy(*keys, F.year("event_date").alias("year"), "category", "category_num").agg(
        F.count(F.lit(1)).alias("n")
    )


def crossovers_by_year_pivot(events: DataFrame, rules=STANDARD_RULES, keys=("symbol",)) -> DataFrame:
    """One row per series and year, one count column per rule, and their total."""
    counts = [F.count_if(F.col("category_num") == r.code).alias(column_name(r.label)) for r in rules]
    names = [column_name(r.label) for r in rules]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return (
        events.groupBy(*keys, F.year("event_date").alias("year"))
        .agg(*counts)
        .withColumn("total", total)
    )


def crossovers_in_years(events: DataFrame, years) -> DataFrame:
    """The events of chosen calendar years.

    Apply to events computed over the full window: filtering bars by year before
    the averages would move their starting point.
    """
    return events.where(F.year("event_date").isin([int(y) for y in years]))


def crossover_counts(flagged: DataFrame, rules=STANDARD_RULES, keys=("symbol",),
                     names=("bullish", "bearish", "golden", "death")) -> DataFrame:
    """Kept bars, events per rule and bars with two or more events, per series.

    Counted straight from the flag columns in one aggregation, with no join back
    to the events.
    """
    fired = sum((F.col(r.flag).cast("int") for r in rules[1:]), F.col(rules[0].flag).cast("int"))
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("kept_bars"),
        *[F.count_if(F.col(r.flag)).alias(n) for r, n in zip(rules, names)],
        F.count_if(fired >= 2).alias("double_event_bars"),
    )


def first_bars(kept: DataFrame, n: int = 5, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """The ``n`` earliest kept bars of each series, numbered 1..n.

    The filter on ``row_number`` lets Spark cut each group to ``n`` rows before
    the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    return kept.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def price_ema_series(kept: DataFrame, spans=(20, 50, 200), keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Date, close and the averages: the data behind the price chart."""
    return kept.select(*keys, F.to_date(ts).alias("date"), "close", *[f"ema_{s}" for s in spans])


def crossover_report(numbered: DataFrame, keys=("symbol",)) -> DataFrame:
    """The readable event listing: 'yyyy-MM-dd | CATEGORY | Price: $1,234.12'.

    ``price_whole`` is the price truncated toward zero, e.g. '$-1,234'.  Both are
    null for a non-finite price.
    """
    text = price_text("price")
    line = F.when(
        text.isNotNull(),
        F.concat_ws(" | ", F.date_format("event_date", "yyyy-MM-dd"), F.col("category"),
                    F.concat(F.lit("Price: "), text)),
    )
    return numbered.select(*keys, F.col("position").cast("int").alias("position"), line.alias("line"),
                           whole_dollars("price").alias("price_whole"))


def last_kept_close(kept: DataFrame, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """The close of each series' newest kept bar."""
    return kept.groupBy(*keys).agg(F.max_by("close", ts).alias("last_close"))


def signal_board(flagged: DataFrame, rules=STANDARD_RULES, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Per series: the current cross and the close of the newest kept bar, in one pass.

    Works on the flagged kept bars directly: each bar's lowest-coded fired rule
    is its candidate event, and one aggregation takes both the newest candidate
    and the newest close, so the bars are not split into two branches.  The
    candidate is ranked by one fixed-width key (bar time, then lower code
    first), which keeps the aggregation hash-based.
    """
    code = F.lit(None).cast("int")
    for r in sorted(rules, key=lambda r: -r.code):
        code = F.when(F.col(r.flag), F.lit(r.code)).otherwise(code)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    rank = micros.cast("decimal(38,0)") * F.lit(str(10**12)).cast("decimal(38,0)") - code.cast("decimal(38,0)")
    board = (
        flagged.withColumn("_code", code)
        .withColumn("_rank", F.when(F.col("_code").isNotNull(), rank))
        .groupBy(*keys)
        .agg(
            F.max_by(ts, "_rank").alias("_event_ts"),
            F.max_by("_code", "_rank").alias("category_num"),
            F.max_by("close", "_rank").alias("price"),
            F.max_by("close", ts).alias("last_close"),
        )
        .where(F.col("_event_ts").isNotNull())
    )
    label = F.lit(None).cast("string")
    for r in rules:
        label = F.when(F.col("category_num") == r.code, F.lit(r.label)).otherwise(label)
    return board.select(*keys, F.to_date("_event_ts").alias("event_date"), label.alias("category"),
                        F.col("category_num").cast("int").alias("category_num"), "price", "last_close")


def signal_state_changes(events: DataFrame, keys=("symbol",)) -> DataFrame:
    """The dates on which a series' current signal changed category.

    The state after a day is that day's lowest-coded event, as the current-signal
    card shows it; a row is written for the first state and for every day whose
    state differs from the one before, with the days the previous state lasted.
    """
    daily = events.groupBy(*keys, "event_date").agg(
        F.min_by(F.struct("category", "category_num"), "category_num").alias("s")
    )
    w = Window.partitionBy(*keys).orderBy("event_date")
    prev = F.lag("s").over(w)
    changed = (
        daily.withColumn("prev", prev)
        .where(F.col("prev").isNull() | (F.col("prev.category_num") != F.col("s.category_num")))
    )
    last_change = F.lag("event_date").over(w)
    return changed.select(
        *keys, "event_date", F.col("s.category").alias("category"), F.col("s.category_num").alias("category_num"),
        F.col("prev.category").alias("previous_category"),
        F.datediff("event_date", last_change).cast("long").alias("days_in_previous"),
    )


def crossover_forward_returns(flagged: DataFrame, horizon: int = 20, rules=STANDARD_RULES, keys=("symbol",),
                              ts: str = "ts") -> DataFrame:
    """Each cross with the close ``horizon`` kept bars later and the return to it.

    ``close_after`` is null when the series has fewer later kept bars; the
    return is null unless both closes are finite and the event's close is not 0.
    """
    from trendspark.functions import finite
    from trendspark.operators.signals import crossover_events

    w = Window.partitionBy(*keys).orderBy(ts)
    ahead = flagged.withColumn("close_after", F.lead("close", horizon).over(w))
    ev = crossover_events(ahead, rules, keys, ts, carry=["close_after"])
    ok = finite("price") & finite("close_after") & (F.col("price") != 0)
    return ev.select(
        *keys, ts, "category", "category_num", "price", "close_after",
        F.when(ok, F.col("close_after") / F.col("price") - 1.0).alias("forward_return"),
    )


def crossover_return_summary(flagged: DataFrame, horizons=(5, 20, 60), rules=STANDARD_RULES, keys=("symbol",),
                             ts: str = "ts", accuracy: int = 10000) -> DataFrame:
    """Forward returns of crosses pooled over all series, per category and horizon.

    For each horizon h, each event's return to the close h kept bars later (see
    :func:`crossover_forward_returns`); per (category, h): how many events have
    one, their mean, an approximate median (a mergeable quantile sketch, rank
    error at most 1/accuracy of the count) and the share that are positive.
    """
    from trendspark.functions import finite
    from trendspark.operators.signals import crossover_events

    w = Window.partitionBy(*keys).orderBy(ts)
    ahead = flagged.withColumns({f"_after_{h}": F.lead("close", h).over(w) for h in horizons})
    ev = crossover_events(ahead, rules, keys, ts, carry=[f"_after_{h}" for h in horizons])
    per_horizon = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_after_{h}").alias("after"))
                            for h in horizons])
    long = ev.select("category", "category_num", "price", F.inline(per_horizon))
    ok = finite("price") & finite("after") & (F.col("price") != 0)
    returns = long.where(ok).withColumn("r", F.col("after") / F.col("price") - 1.0)
    return returns.groupBy("category", "category_num", "horizon").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("r").alias("mean_return"),
        F.percentile_approx("r", 0.5, accuracy).alias("median_return"),
        (F.count_if(F.col("r") > 0) / F.count(F.lit(1))).alias("share_positive"),
    )
