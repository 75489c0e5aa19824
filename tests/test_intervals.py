import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from trendspark.operators import intervals as iv
from trendspark.operators import reports as rp
from trendspark.rules import STANDARD_RULES

D = dt.date
EVENT_DATES = {
    1: [D(2015, 1, 1), D(2015, 2, 19), D(2015, 4, 10), D(2018, 1, 3), D(2020, 9, 29)],
    2: [D(2020, 1, 1), D(2020, 1, 13), D(2020, 1, 25), D(2020, 2, 6), D(2020, 2, 19)],
    3: [D(2019, 12, 20), D(2020, 9, 29)],
    4: [D(2016, 6, 1)],
}


def events_df(spark):
    labels = {r.code: r.label for r in STANDARD_RULES}
    rows = [("S", dt.datetime(d.year, d.month, d.day), d, labels[c], 10.0 * c, c)
            for c, dates in EVENT_DATES.items() for d in dates]
    return spark.createDataFrame(
        rows, "symbol string, ts timestamp_ntz, event_date date, category string, price double, category_num int"
    )


def test_gaps_and_summary(spark):
    ivs = iv.event_intervals(events_df(spark))
    gaps = {}
    for r in ivs.collect():
        gaps.setdefault(r.category_num, []).append(r.days_between)
    assert {k: sorted(v) for k, v in gaps.items()} == {1: [49, 50, 999, 1000], 2: [12, 12, 12, 13], 3: [284]}
    s = {r.category_num: r for r in iv.interval_summary(ivs).collect()}
    assert set(s) == {1, 2, 3}
    assert (s[1].avg_days, s[1].median_days, s[1].stddev_days) == (524.5, 524.5, 548.5)
    assert (s[2].avg_days, s[2].median_days, s[2].stddev_days) == (12.2, 12.0, 0.5)
    assert (s[3].avg_days, s[3].median_days, s[3].stddev_days, s[3].interval_count) == (284.0, 284.0, None, 1)


def test_histogram_bins_and_zero_fill(spark):
    ivs = iv.event_intervals(events_df(spark))
    hist = iv.interval_histogram(ivs).collect()
    assert len(hist) == 3 * 21
    nonzero = sorted((r.category_num, r.days_range, r.n) for r in hist if r.n)
    assert nonzero == [(1, "0-49", 1), (1, "1000+", 1), (1, "50-99", 1), (1, "950-999", 1),
                       (2, "0-49", 4), (3, "250-299", 1)]
    summary = {r.category_num: r.interval_count for r in iv.interval_summary(ivs).collect()}
    for code, count in summary.items():
        assert sum(r.n for r in hist if r.category_num == code) == count


def test_distribution_has_every_category_column(spark):
    ivs = iv.event_intervals(events_df(spark))
    dist = iv.interval_distribution(ivs).orderBy("bin_index").collect()
    assert len(dist) == 21
    assert dist[0].BULLISH_CROSS_20_50 == 1 and dist[0].BEARISH_CROSS_20_50 == 4
    assert all(r.DEATH_CROSS_50_200 == 0 for r in dist)
    assert dist[20].days_range == "1000+" and dist[20].BULLISH_CROSS_20_50 == 1


def test_custom_edges(spark):
    ivs = iv.event_intervals(events_df(spark))
    edges = (0, 7, 30, 90, 180, 365, 730)
    hist = iv.interval_histogram(ivs, edges=edges, with_code=False).collect()
    got = sorted((r.category, r.days_range, r.n) for r in hist if r.n)
    assert ("BULLISH CROSS (20/50)", "730+", 2) in got
    assert ("BEARISH CROSS (20/50)", "7-29", 4) in got
    assert ("GOLDEN CROSS (50/200)", "180-364", 1) in got


def test_cards(spark):
    ev = events_df(spark)
    since = rp.days_since_last_cross(ev, dt.date(2020, 10, 9)).collect()[0]
    assert since.days_since == 10
    current = rp.current_cross(ev).collect()[0]
    assert current.category_num == 1
    by_year = {(r.year, r.category_num): r.n for r in rp.crossovers_by_year(ev).collect()}
    assert (by_year[(2020, 1)], by_year[(2020, 2)], by_year[(2020, 3)]) == (1, 5, 1)
    pivot = {r.year: r for r in rp.crossovers_by_year_pivot(ev).collect()}
    assert pivot[2020].total == 7


def test_longest_interval_ties_go_to_latest(spark):
    rows = [("S", "X", 1, D(2020, 1, 1), D(2020, 1, 11), 10), ("S", "X", 1, D(2020, 1, 11), D(2020, 1, 21), 10)]
    ivs = spark.createDataFrame(rows, "symbol string, category string, category_num int, prev_date date, "
                                      "event_date date, days_between long")
    best = iv.longest_interval(ivs).collect()
    assert [(r.event_date, r.days_between) for r in best] == [(D(2020, 1, 21), 10)]


def test_percentiles_within_one_percent_of_ranks(spark):
    values = list(range(1, 1001)) + [5000] * 10
    rows = [("S", "X", 1, D(2020, 1, 1), D(2020, 1, 1), v) for v in values]
    ivs = spark.createDataFrame(rows, "symbol string, category string, category_num int, prev_date date, "
                                      "event_date date, days_between long")
    r = iv.interval_percentiles(ivs).collect()[0]
    ordered = sorted(values)
    n = len(ordered)
    for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
        import math
        target, slack = math.ceil(q * n), math.ceil(0.01 * n)
        allowed = set(ordered[max(target - slack, 1) - 1:min(target + slack, n)])
        assert got in allowed
    assert r.interval_count == n


def test_one_interval_fewer_than_events_per_category(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from trendspark.plans import jobs

    root = os.path.join(data_dir, "sf0.01")
    events = jobs.crossover_summary(spark, root).groupBy("symbol", "category").agg(F.count("*").alias("e"))
    intervals = jobs.crossover_intervals(spark, root).groupBy("symbol", "category").agg(F.count("*").alias("i"))
    joined = events.join(intervals, ["symbol", "category"], "left").fillna(0, ["i"])
    assert joined.where(F.col("i") != F.col("e") - 1).count() == 0
    hist = jobs.interval_histogram(spark, root).groupBy("symbol", "category").agg(F.sum("n").alias("n"))
    assert hist.join(intervals, ["symbol", "category"]).where(F.col("n") != F.col("i")).count() == 0


def test_return_summary_against_a_direct_computation(spark, data_dir):
    import math
    import os

    from trendspark.plans import jobs

    root = os.path.join(data_dir, "sf0.01")
    per_event = jobs.crossover_forward_returns(spark, root).collect()
    got = {(r.category_num, r.horizon): r for r in jobs.crossover_return_summary(spark, root).collect()}
    returns = {}
    for r in per_event:
        if r.forward_return is not None:
            returns.setdefault(r.category_num, []).append(r.forward_return)
    for code, values in returns.items():
        row = got[(code, 20)]
        assert row.events == len(values)
        assert math.isclose(row.mean_return, sum(values) / len(values), rel_tol=1e-12, abs_tol=1e-15)
        assert math.isclose(row.share_positive, sum(v > 0 for v in values) / len(values))
        ordered = sorted(values)
        n, target = len(ordered), math.ceil(0.5 * len(ordered))
        slack = math.ceil(0.01 * n)
        assert row.median_return in ordered[max(target - slack, 1) - 1:min(target + slack, n)]



@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 4000)), min_size=1, max_size=40, unique=True))
def test_histogram_and_intervals_add_up_for_any_events(spark, picks):
    labels = {r.code: r.label for r in STANDARD_RULES}
    start = dt.date(2010, 1, 1)
    rows = [("S", dt.datetime.combine(start + dt.timedelta(days=d), dt.time()), start + dt.timedelta(days=d),
             labels[c], 1.0, c) for c, d in picks]
    ev = spark.createDataFrame(
        rows, "symbol string, ts timestamp_ntz, event_date date, category string, price double, category_num int"
    )
    ivs = iv.event_intervals(ev)
    per_code = {}
    for c, _ in picks:
        per_code[c] = per_code.get(c, 0) + 1
    counts = {r.category_num: r.interval_count for r in iv.interval_summary(ivs).collect()}
    assert counts == {c: n - 1 for c, n in per_code.items() if n > 1}
    hist = iv.interval_histogram(ivs).collect()
    assert len(hist) == 21 * len(counts)
    for c, n in counts.items():
        assert sum(r.n for r in hist if r.category_num == c) == n
    dist = iv.interval_distribution(ivs).collect()
    assert sum(r.BULLISH_CROSS_20_50 + r.BEARISH_CROSS_20_50 + r.GOLDEN_CROSS_50_200 + r.DEATH_CROSS_50_200
               for r in dist) == sum(counts.values())
