"""Exponential moving averages.

The EMA is recursive: each value depends on the one before,
``y = (1 - a) * y_prev + a * x`` with ``a = 2 / (span + 1)``, seeded with the
first usable close.  No built-in window aggregate expresses that, so
:func:`with_ema` runs one Arrow-batched pandas stage per series
(``groupBy(keys).applyInPandas``), computing every span in the same pass.  Its
input is bars unique per (keys, ts), so a series holds at most one row per bar
period of its window (3,650 daily or 87,600 hourly bars for ten years) however
large the landed data grows; series are spread over tasks by hash.

:func:`ema_chunked` is for series too long for one worker.  Within a time chunk
the recursion is an affine map ``y -> r^m * y + B``; such maps compose, so the
chunks are solved in parallel with native window sums and a short per-series
fold over one row per block, then joined back.  It is exact up to floating-point
rounding, not bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ema_columns(spans, prefix: str = "ema_") -> list[str]:
    return [f"{prefix}{s}" for s in spans]


def with_ema(
    bars: DataFrame,
    spans=(20, 50, 200),
    value: str = "close",
    keys=("symbol",),
    ts: str = "ts",
    prefix: str = "ema_",
) -> DataFrame:
    """Adds one EMA column per span, computed per series in ``ts`` order.

    A value is usable when it is not null and finite.  The EMA is null before the
    first usable value and equals it there.  A later usable value after ``g``
    unusable rows uses ``r = (1-a)^(g+1)`` and ``y = (r*y_prev + a*x)/(r + a)``;
    an unusable value carries ``y_prev`` forward.  If ``x == y_prev`` the value
    is kept exactly, so a flat series has a spread of exactly zero.  Steps count
    rows, not elapsed time, and no warm-up rows are dropped.  This is pandas'
    ``ewm(span, adjust=False).mean()``, which the function calls.
    """
    spans = tuple(int(s) for s in spans)
    out_cols = ema_columns(spans, prefix)
    schema = T.StructType(bars.schema.fields + [T.StructField(c, T.DoubleType(), True) for c in out_cols])
    order_col = ts

    # Self-contained so that executors only need pandas.
    def smooth(pdf):
        pdf = pdf.sort_values(order_col, kind="mergesort").reset_index(drop=True)
        x = pdf[value].astype("float64")
        for span, name in zip(spans, out_cols):
            pdf[name] = x.ewm(span=span, adjust=False).mean()
        return pdf

    return bars.groupBy(*keys).applyInPandas(smooth, schema)


def drop_incomplete(df: DataFrame, columns) -> DataFrame:
    """Rows with a value in every one of ``columns``; infinities are kept."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return df.where(cond)


# Rows that are solved together.  Powers of 1 - a stay far from the limits of a double over so many.
BLOCK_ROWS = 256


def _carries(keys, spans):
    """For each block of a series, in time order, the averages that enter it.

    Self-contained so that executors only need pandas and numpy.
    """
    keys, spans = list(keys), list(spans)

    def run(pdf):
        import numpy as np

        pdf = pdf.sort_values(["_chunk", "_block"]).reset_index(drop=True)
        for span in spans:
            factors = (1.0 - 2.0 / (span + 1)) ** pdf["m"].to_numpy(float)
            average, entering = float(pdf["first_x"].iloc[0]), np.empty(len(pdf))
            for k, (factor, last) in enumerate(zip(factors.tolist(), pdf[f"last_{span}"].tolist())):
                entering[k] = average
                average = factor * average + last
            pdf[f"_carry_{span}"] = entering
        return pdf[[*keys, "_chunk", "_block", *[f"_carry_{s}" for s in spans]]]

    return run


def ema_chunked(
    bars: DataFrame,
    spans=(20, 50, 200),
    value: str = "close",
    keys=("symbol",),
    ts: str = "ts",
    chunk_days: int = 31,
    prefix: str = "ema_",
) -> DataFrame:
    """EMAs of series of any length and density without holding a series in one task.

    Input rows must have a usable (finite) ``value``; the first one seeds the average.  Rows are cut
    into chunks of ``chunk_days`` days per series, which spreads a series over tasks, and chunks into blocks of
    BLOCK_ROWS rows.  With ``r = 1 - a``, row ``j`` of a block (1-based) is
    ``y_j = r^j * carry + local_j``, where ``local_j = sum_i a*x_i*r^(j-i)`` is a running window sum inside
    the block and ``carry`` is the average entering it.  Each block of ``m`` rows is thus reduced to the map
    ``y -> r^m * y + local_m``.  Folding these maps in time order, one row per block, gives the carries.
    """
    spans = tuple(int(s) for s in spans)
    long = tuple(s for s in spans if s > 1)  # an average of span 1 is the value itself
    chunk = F.floor(F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) / chunk_days).cast("long")
    row = F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(ts)) - 1
    df = bars.withColumn("_chunk", chunk).withColumn("_row", row).withColumns(
        {"_block": F.floor(F.col("_row") / BLOCK_ROWS).cast("int"), "_j": F.col("_row") % BLOCK_ROWS + 1}
    )
    running = Window.partitionBy(*keys, "_chunk", "_block").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    x = F.col(value).cast("double")
    rates = {s: 2.0 / (s + 1) for s in long}
    df = df.withColumns({
        f"_local_{s}": F.pow(F.lit(1 - a), F.col("_j")) * F.sum(a * x * F.pow(F.lit(1 - a), -F.col("_j"))).over(running)
        for s, a in rates.items()
    })
    blocks = df.groupBy(*keys, "_chunk", "_block").agg(
        F.count(F.lit(1)).alias("m"),
        F.min_by(x, ts).alias("first_x"),
        *[F.max_by(f"_local_{s}", "_j").alias(f"last_{s}") for s in long],
    )
    schema = T.StructType(
        [blocks.schema[c] for c in (*keys, "_chunk", "_block")] + [T.StructField(f"_carry_{s}", T.DoubleType()) for s in long]
    )
    out = df.join(blocks.groupBy(*keys).applyInPandas(_carries(keys, long), schema), [*keys, "_chunk", "_block"])
    averages = {
        s: F.pow(F.lit(1 - a), F.col("_j")) * F.col(f"_carry_{s}") + F.col(f"_local_{s}") for s, a in rates.items()
    }
    return out.select(*bars.columns, *[averages.get(s, x).alias(f"{prefix}{s}") for s in spans])
