"""trendspark: exponential-moving-average crossover signals on Spark.

From landed price bars, raw trades or exchange candle pages for any number of
series, the library computes exponential moving averages (EMAs), finds where a
fast average crosses a slow one, measures the calendar days between crosses of
the same kind, and publishes event, interval, summary and histogram tables for a
dashboard.  Every operator is a function from DataFrame to DataFrame that runs in
parallel across series; the only step that leaves the JVM is the recursive EMA,
which runs as one Arrow-batched pandas stage per series.
"""

__version__ = "0.1.0"
