"""Spreads, cross flags and cross events.

A cross is a strict sign change of ``fast EMA - slow EMA`` between a kept bar
and the kept bar just before it in the same series: up when the previous spread
was negative and this one is positive, down for the mirror image.  A spread
going -, 0, + raises nothing, and the first kept bar of a series never fires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.rules import STANDARD_RULES, CrossRule


def series_window(keys=("symbol",), ts: str = "ts"):
    return Window.partitionBy(*keys).orderBy(ts)


def with_spreads(df: DataFrame, rules=STANDARD_RULES, prefix: str = "ema_") -> DataFrame:
    """Adds ``spread_<fast>_<slow>`` = fast EMA - slow EMA for each pair the rules use."""
    pairs = sorted({(r.fast, r.slow) for r in rules})
    return df.withColumns(
        {f"spread_{f}_{s}": F.col(f"{prefix}{f}") - F.col(f"{prefix}{s}") for f, s in pairs}
    )


def cross_above(spread: str, w) -> Column:
    """True when the previous row's spread is negative and this row's is positive."""
    prev = F.lag(spread).over(w)
    return F.coalesce((prev < 0) & (F.col(spread) > 0), F.lit(False))


def cross_below(spread: str, w) -> Column:
    """True when the previous row's spread is positive and this row's is negative."""
    prev = F.lag(spread).over(w)
    return F.coalesce((prev > 0) & (F.col(spread) < 0), F.lit(False))


def rule_flag(rule: CrossRule, w) -> Column:
    if rule.direction == "up":
        return cross_above(rule.spread, w)
    if rule.direction == "down":
        return cross_below(rule.spread, w)
    raise ValueError(f"unknown direction {rule.direction!r} for rule {rule.code}")


def with_cross_flags(kept: DataFrame, rules=STANDARD_RULES, keys=("symbol",), ts: str = "ts",
                     prefix: str = "ema_") -> DataFrame:
    """Adds the spreads and one never-null boolean flag column per rule.

    ``kept`` must already hold only kept bars, so that the previous row is the
    previous kept bar.  All flags share one window, so one sort per series.
    """
    w = series_window(keys, ts)
    df = with_spreads(kept, rules, prefix)
    return df.withColumns({r.flag: rule_flag(r, w) for r in rules})


def crossover_events(flagged: DataFrame, rules=STANDARD_RULES, keys=("symbol",), ts: str = "ts",
                     price: str = "close", carry=()) -> DataFrame:
    """One row per bar and true flag: ``event_date``, ``category``, ``price``, ``category_num``.

    Built with a single ``explode`` over the fired rules, so the bars are read
    once however many rules there are.  ``carry`` names extra columns of the bar
    to keep beside each event.
    """
    fired = F.array_compact(
        F.array(*[
            F.when(F.col(r.flag), F.struct(F.lit(r.label).alias("category"),
                                           F.lit(r.code).cast("int").alias("category_num")))
            for r in rules
        ])
    )
    return flagged.select(*keys, ts, price, *carry, F.explode(fired).alias("e")).select(
        *keys,
        ts,
        F.to_date(ts).alias("event_date"),
        F.col("e.category").alias("category"),
        F.col(price).alias("price"),
        F.col("e.category_num").alias("category_num"),
        *carry,
    )


def rules_from_table(rules_df: DataFrame) -> tuple[CrossRule, ...]:
    """The enabled rules of a rules table, however many there are.

    The rules table is configuration, written by people: it decides which averages the plan
    computes, so it is read on the driver.
    """
    rows = rules_df.where(F.col("enabled")).select("code", "label", "fast_span", "slow_span", "direction").collect()
    return tuple(
        CrossRule(int(r.code), r.label, int(r.fast_span), int(r.slow_span), r.direction.strip().lower(),
                  f"rule_{int(r.code)}")
        for r in sorted(rows, key=lambda r: r.code)
    )


def rule_events(flagged: DataFrame, rules, keys=("symbol",), ts: str = "ts", price: str = "close") -> DataFrame:
    """Cross events of arbitrary rules, labelled with the rule's ``code`` and ``label``."""
    ev = crossover_events(flagged, rules, keys, ts, price)
    return ev.select(*keys, ts, "event_date", F.col("category_num").alias("code"),
                     F.col("category").alias("label"), "price")


def with_ema_cross_flags(bars: DataFrame, spans, rules=STANDARD_RULES, required=("open", "high", "low", "close",
                         "volume"), value: str = "close", keys=("symbol",), ts: str = "ts",
                         prefix: str = "ema_", fired_only: bool = False) -> DataFrame:
    """EMAs, kept bars, spreads and cross flags of each series in one pandas pass.

    Returns only the kept bars: rows where every ``required`` column holds a
    value (null and NaN count as missing; a boolean column must be true) and
    every average exists.  The averages are those of
    :func:`trendspark.operators.ema.with_ema` over all input rows, so a dropped
    bar still shapes later averages; spreads and strict flags then compare each
    kept bar with the kept bar before it, as :func:`with_cross_flags` does.

    Doing the three steps in the stage that already holds each series in time
    order saves the shuffle a ``lag`` window would need after it.  With
    ``fired_only`` only bars where some rule fired come back, which is all an
    event job needs and keeps the return trip from Python small.
    """
    spans = tuple(int(s) for s in spans)
    emas = [f"{prefix}{s}" for s in spans]
    pairs = sorted({(r.fast, r.slow) for r in rules})
    spreads = [f"spread_{f}_{s}" for f, s in pairs]
    flags = [(r.flag, f"spread_{r.fast}_{r.slow}", r.direction) for r in rules]
    for r in rules:
        if r.direction not in ("up", "down"):
            raise ValueError(f"unknown direction {r.direction!r} for rule {r.code}")
    schema = T.StructType(
        bars.schema.fields
        + [T.StructField(c, T.DoubleType(), True) for c in emas + spreads]
        + [T.StructField(f, T.BooleanType(), False) for f, _, _ in flags]
    )
    bool_required = [c for c in required if isinstance(bars.schema[c].dataType, T.BooleanType)]
    value_required = [c for c in required if c not in bool_required]

    # Self-contained so that executors only need pandas and numpy.
    def run(pdf):
        import numpy as np

        pdf = pdf.sort_values(ts, kind="mergesort").reset_index(drop=True)
        x = pdf[value].astype("float64")
        for span, name in zip(spans, emas):
            pdf[name] = x.ewm(span=span, adjust=False).mean()
        keep = np.ones(len(pdf), dtype=bool)
        for c in value_required + emas:
            keep &= pdf[c].notna().to_numpy()
        for c in bool_required:
            keep &= pdf[c].fillna(False).astype(bool).to_numpy()
        kept = pdf[keep].reset_index(drop=True)
        for (fast, slow), name in zip(pairs, spreads):
            kept[name] = kept[f"{prefix}{fast}"] - kept[f"{prefix}{slow}"]
        for flag, spread, direction in flags:
            now, prev = kept[spread], kept[spread].shift(1)
            fired = (prev < 0) & (now > 0) if direction == "up" else (prev > 0) & (now < 0)
            kept[flag] = fired.fillna(False).astype(bool)
        if fired_only:
            kept = kept[kept[[f for f, _, _ in flags]].any(axis=1)]
        return kept

    return bars.groupBy(*keys).applyInPandas(run, schema)
