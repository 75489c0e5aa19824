"""Results do not depend on the session time zone: landed times are zone-less UTC."""

import os

import pytest

from trendspark.plans import jobs

NAMES = ["bars_lookback", "crossover_summary", "hourly_bars_from_ticks", "flatten_candle_pages", "late_tick_report",
         "stale_series", "as_of_signal_history"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_another_session_zone(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = getattr(jobs, name)(spark, root).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = getattr(jobs, name)(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, utc), key=repr) == sorted(map(tuple, other), key=repr)
