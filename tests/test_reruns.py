"""Reruns of the windowed job at several as-of times equal separate runs."""

import datetime as dt
import math

from tests.conftest import bars_df
from trendspark.plans.pipelines import cluster_by_series, cross_events, rerun_events
from trendspark.sources.bars import lookback


def test_shared_and_own_runs_equal_separate_runs(spark):
    wave = [100.0 + 15.0 * math.sin(i / 11.0) + (i % 7) * 0.3 for i in range(700)]
    old = bars_df(spark, wave, symbol="OLD", start=dt.datetime(2020, 1, 1))       # windows cut into it
    young = bars_df(spark, wave[:300], symbol="YOUNG", start=dt.datetime(2021, 3, 1))  # every window covers it
    bars = old.unionByName(young)
    as_ofs = [dt.datetime(2021, 6, 1), dt.datetime(2021, 9, 1), dt.datetime(2021, 12, 1)]
    days = 400
    got = rerun_events(cluster_by_series(bars), as_ofs, days).collect()

    expected = []
    for a in as_ofs:
        for r in cross_events(lookback(bars, a, days)).collect():
            expected.append((a, *r))
    cols = ["symbol", "ts", "event_date", "category", "price", "category_num"]
    assert sorted((r.as_of, *[r[c] for c in cols]) for r in got) == sorted(expected)
    assert {r.symbol for r in got} == {"OLD", "YOUNG"}
