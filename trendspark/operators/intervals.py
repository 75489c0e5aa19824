"""Days between successive crosses of the same kind, and their statistics.

Intervals come from one ``lag`` over events partitioned by series and category.
Summaries and histograms are single hash aggregations whose aggregates all
combine map-side (counts, sums, extremes; the exact median merges value-count
maps whose size is bounded by the distinct day values), so a hot series does not
funnel its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions import days_between, round_half_even
from trendspark.rules import STANDARD_EDGES, STANDARD_RULES, bin_labels, column_name

CATEGORY = ("category", "category_num")


def event_intervals(events: DataFrame, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Pairs each event with the previous one of the same category.

    Keeps ``prev_date`` and ``event_date`` as dates and ``days_between`` as a
    long; the first event of each category gives no row.
    """
    w = Window.partitionBy(*keys, *CATEGORY).orderBy(ts)
    return (
        events.select(*keys, *CATEGORY, ts, "event_date")
        .withColumn("prev_date", F.lag("event_date").over(w))
        .where(F.col("prev_date").isNotNull())
        .select(*keys, *CATEGORY, "prev_date", "event_date",
                days_between("prev_date", "event_date").alias("days_between"))
    )


def published_intervals(intervals: DataFrame, keys=("symbol",)) -> DataFrame:
    """The published interval table: dates as 'yyyy-MM-dd' text."""
    return intervals.select(
        *keys, *CATEGORY,
        F.date_format("prev_date", "yyyy-MM-dd").alias("prev_date"),
        F.date_format("event_date", "yyyy-MM-dd").alias("event_date"),
        "days_between",
    )


def for_category(df: DataFrame, category: str) -> DataFrame:
    """The rows of one cross category, as the dashboard's per-category tables show them."""
    return df.where(F.col("category") == category)


def interval_summary(intervals: DataFrame, keys=("symbol",)) -> DataFrame:
    """Mean, exact median, extremes, sample deviation and count per series and category.

    Mean and deviation are rounded to one decimal with ties to even; the median
    is the exact interpolated one; the deviation is null for a single interval.
    """
    d = F.col("days_between")
    return intervals.groupBy(*keys, *CATEGORY).agg(
        round_half_even(F.avg(d)).alias("avg_days"),
        F.median(d).cast("double").alias("median_days"),
        F.min(d).alias("min_days"),
        F.max(d).alias("max_days"),
        round_half_even(F.stddev_samp(d)).alias("stddev_days"),
        F.count(F.lit(1)).alias("interval_count"),
    )


def bin_index(days, edges=STANDARD_EDGES):
    """Index of the left-closed bin holding ``days``; the last bin is open-ended."""
    edge_array = F.array(*[F.lit(int(e)) for e in edges])
    return (F.size(F.filter(edge_array, lambda e: e <= days)) - 1).cast("int")


def interval_histogram(intervals: DataFrame, edges=STANDARD_EDGES, keys=("symbol",),
                       with_code: bool = True) -> DataFrame:
    """Counts per series, category and bin, with every bin present (zeros included).

    One aggregation computes all bin counts of a group as an array; ``posexplode``
    then gives one row per bin.  No join and no cross product is needed.
    """
    labels = bin_labels(edges)
    b = bin_index(F.col("days_between"), edges)
    counts = F.array(*[F.count_if(b == i) for i in range(len(labels))])
    label_array = F.array(*[F.lit(x) for x in labels])
    group = [*keys, *CATEGORY] if with_code else [*keys, "category"]
    return (
        intervals.groupBy(*group)
        .agg(counts.alias("counts"))
        .select(*group, F.posexplode("counts").alias("bin_index", "n"))
        .select(*group, F.col("bin_index").cast("int").alias("bin_index"),
                F.get(label_array, F.col("bin_index")).alias("days_range"), "n")
    )


def interval_distribution(intervals: DataFrame, rules=STANDARD_RULES, edges=STANDARD_EDGES,
                          keys=("symbol",)) -> DataFrame:
    """The published histogram: one row per series and bin, one count column per rule.

    Column names come from the rule labels (see :func:`trendspark.rules.column_name`).
    Every rule has a column, zero when the series has none of its intervals.
    Counts are taken per (series, rule, bin) cell in a narrow aggregation; the
    at most rules x bins cells of a series are then gathered into a map, from
    which every bin row is read with zeros for empty cells.
    """
    labels = bin_labels(edges)
    nbins = len(labels)
    position = F.lit(None).cast("int")
    for i, r in enumerate(rules):
        position = F.when(F.col("category_num") == r.code, F.lit(i)).otherwise(position)
    cell = (position * nbins + bin_index(F.col("days_between"), edges)).alias("cell")
    cells = intervals.groupBy(*keys, cell).agg(F.count(F.lit(1)).alias("n")).where(F.col("cell").isNotNull())
    per_series = cells.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("m"))
    names = [column_name(r.label) for r in rules]
    rows = F.array(*[
        F.struct(
            F.lit(b).alias("bin_index"),
            F.lit(label).alias("days_range"),
            *[F.coalesce(F.element_at("m", F.lit(i * nbins + b)), F.lit(0).cast("long")).alias(n)
              for i, n in enumerate(names)],
        )
        for b, label in enumerate(labels)
    ])
    return per_series.select(*keys, F.inline(rows))


def longest_interval(intervals: DataFrame, keys=("symbol",)) -> DataFrame:
    """The longest interval per series and category; ties go to the latest event."""
    best = F.max_by(F.struct("prev_date", "event_date", "days_between"), F.struct("days_between", "event_date"))
    return intervals.groupBy(*keys, *CATEGORY).agg(best.alias("b")).select(*keys, *CATEGORY, "b.*")


def interval_percentiles(intervals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per category, pooled over all series.

    Uses a mergeable quantile sketch (``percentile_approx``), whose rank error is
    at most 1/accuracy of the count, so memory does not grow with the data.
    """
    q = F.percentile_approx("days_between", [0.5, 0.9], accuracy)
    return intervals.groupBy(*CATEGORY).agg(
        F.count(F.lit(1)).alias("interval_count"), q.alias("q")
    ).select(*CATEGORY, "interval_count", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))


def intervals_with_summary(intervals: DataFrame, summary: DataFrame, keys=("symbol",)) -> DataFrame:
    """Each interval beside its series and category's statistics.

    An equi-join on the group key; Spark measures the summary at run time and
    broadcasts it only when it is small enough.
    """
    stats = summary.select(*keys, *CATEGORY, "avg_days", "median_days", "interval_count")
    return intervals.join(stats, [*keys, *CATEGORY], "inner")


def pooled_summary(intervals: DataFrame, group) -> DataFrame:
    """Series count, interval count, rounded mean and exact median per ``group`` and category."""
    d = F.col("days_between")
    return intervals.groupBy(*group, *CATEGORY).agg(
        F.count_distinct("symbol").alias("series"),
        F.count(F.lit(1)).alias("interval_count"),
        round_half_even(F.avg(d)).alias("avg_days"),
        F.median(d).cast("double").alias("median_days"),
    )
