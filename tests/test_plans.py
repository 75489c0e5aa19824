"""Plan shape: filters reach the scan, one Python stage, no single-partition window."""

import os

import pytest

from trendspark.plans import jobs
from trendspark.sources.tables import read_bars


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, root):
    text = plan(jobs.bars_lookback(spark, root))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in text


def test_symbol_filter_reaches_the_scan(spark, root):
    text = plan(read_bars(spark, root, ["A", "B"]))
    assert "PushedFilters: [In(symbol" in text or "PushedFilters: [IsNotNull(symbol), In(symbol" in text
    # Symbols from a table are joined, however many there are.
    text = plan(jobs.read_bars(spark, root))
    assert "LeftSemi" in text and "IsNotNull(asset_class), EqualTo(asset_class,crypto)" in text


def test_events_need_one_python_stage_and_no_global_window(spark, root):
    text = plan(jobs.crossover_summary(spark, root))
    assert text.count("FlatMapGroupsInPandas") == 1
    assert "SinglePartition" not in text


def test_scan_reads_only_needed_columns(spark, root):
    text = plan(jobs.stale_series(spark, root))
    scan = [line for line in text.splitlines() if "price_bars" in line and "ReadSchema" in line]
    assert scan and "close" not in scan[0]


def _exchanges(df):
    return plan(df).count("Exchange ")


def test_events_shuffle_bars_twice_at_most(spark, root):
    assert _exchanges(jobs.crossover_summary(spark, root)) <= 2
    assert _exchanges(jobs.custom_rule_crossovers(spark, root)) <= 2


def test_large_aggregations_are_hash_based(spark, root):
    for name in ("latest_bar_versions", "normalize_bars", "daily_bars_from_ticks", "hourly_bars_from_ticks",
                 "flatten_candle_pages", "bar_coverage_by_symbol"):
        text = plan(getattr(jobs, name)(spark, root))
        assert "SortAggregate" not in text, name
