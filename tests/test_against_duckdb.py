"""Each job with a DuckDB statement returns the same rows as that statement."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from trendspark.plans import jobs
from trendspark.plans.duckdb_sql import oracle_queries

TABLES = ("price_bars", "trade_ticks", "candle_pages", "instruments", "price_adjustments", "signal_rules")

# End-to-end, stream and multi-run jobs: their building blocks are compared on
# the odd tables too, so on those tables they are left out to keep the run short.
END_TO_END = {
    "hourly_ohlcv_emas", "hourly_crossovers", "hourly_bars_stream", "as_of_signal_history", "refresh_event_diff",
    "ema_state_stream", "crossover_alert_stream", "publish_tables", "daily_signal_refresh", "bar_upsert",
    "write_table_roundtrip", "raw_ohlcv_emas_refresh", "crossover_tables_refresh", "candle_pages_ohlcv_refresh",
    "tick_crossover_refresh",
}
CASES = [("sf0.01", name) for name in sorted(oracle_queries())] + [
    ("odd", name) for name in sorted(oracle_queries()) if name not in END_TO_END
]

_CONNECTIONS = {}


def _connection(root):
    if root not in _CONNECTIONS:
        c = duckdb.connect()
        for t in TABLES:
            c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        _CONNECTIONS[root] = c
    return _CONNECTIONS[root]


def _canonical(df):
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("folder,name", CASES)
def test_job_matches_duckdb(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    expected = _canonical(_connection(root).execute(oracle_queries()[name]).df())
    got = _canonical(getattr(jobs, name)(spark, root).toPandas())
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    for c in expected.columns:
        x, y = got[c], expected[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            # Sizes are added in any order, so volumes may differ in their last digits.
            same = np.isclose(xv, yv, rtol=1e-12, atol=0) if c == "volume" else xv == yv
            assert ((np.isnan(xv) & np.isnan(yv)) | same).all(), c
        else:
            assert x.astype(str).tolist() == y.astype(str).tolist(), c
